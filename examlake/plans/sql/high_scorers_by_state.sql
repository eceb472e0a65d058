-- Per state of a region (first parameter), the students at or above a score (second parameter).
WITH states AS (
    SELECT co_uf, nome AS uf FROM uf WHERE regiao = ?
), per_course AS (
    SELECT co_curso, count(*) AS students, max(nt_ger) AS best_in_course
    FROM estudante JOIN notas USING (co_nota)
    WHERE nt_ger >= ?
    GROUP BY co_curso
)
SELECT co_uf, uf, sum(students) AS total, max(best_in_course) AS best
FROM per_course
JOIN curso USING (co_curso)
JOIN municipio USING (co_municipio)
JOIN states USING (co_uf)
GROUP BY co_uf, uf
