-- Five standard listings; a quick way to see that a stored model answers queries.

-- Students over 25.
SELECT co_estudante, nu_idade FROM estudante WHERE nu_idade > 25;

-- The municipalities of the south-east, with their states.
WITH south_east AS (SELECT co_uf, nome AS uf, regiao FROM uf WHERE regiao = 'Sudeste')
SELECT nome AS municipio, uf, regiao FROM municipio JOIN south_east USING (co_uf);

-- Each student's modality and institution category. Courses meet institutions first, so that
-- students are joined once; adaptive execution splits a dominant course among tasks.
WITH offer AS (SELECT co_curso, modalidade, co_categad FROM curso JOIN ies USING (co_ies))
SELECT co_estudante, modalidade, co_categad FROM estudante JOIN offer USING (co_curso);

-- Students per municipality name. They are counted per course before any join.
WITH enrolment AS (SELECT co_curso, count(*) AS students FROM estudante GROUP BY co_curso)
SELECT nome AS municipio, sum(students) AS total_estudantes
FROM enrolment JOIN curso USING (co_curso) JOIN municipio USING (co_municipio)
GROUP BY nome
ORDER BY total_estudantes DESC, municipio;

-- The on-site courses of institution 1.
SELECT co_curso FROM curso WHERE co_ies = 1 AND modalidade = 'Presencial';
