"""Independent DuckDB SQL reference queries used to test the analyses."""

from __future__ import annotations

from examlake.ingest.equivalent_sql import FLAT_CTES, RELEASE_CTES

LOCATED_SCORES = """estudante JOIN notas USING (co_nota) JOIN curso USING (co_curso)
    JOIN municipio USING (co_municipio) JOIN uf USING (co_uf)"""
_WITH_INSTITUTION = "estudante JOIN curso USING (co_curso) JOIN ies USING (co_ies)"

STUDENTS_OVER_25 = "SELECT co_estudante, nu_idade FROM estudante WHERE nu_idade > 25"

LARGE_ON_SITE_COURSES = """
SELECT co_curso, qtd_vagas FROM curso WHERE qtd_vagas >= 80 AND modalidade = 'Presencial'
ORDER BY qtd_vagas DESC, co_curso
"""

COURSES_OF_INSTITUTION = (
    "SELECT co_curso FROM curso WHERE co_ies = 1 AND modalidade = 'Presencial'"
)

HIGH_SCORES = (
    "SELECT co_nota, nt_ger FROM notas WHERE nt_ger >= 70 ORDER BY nt_ger DESC, co_nota"
)

EASY_ITEMS = f"""{RELEASE_CTES}
SELECT co_item, parametro_b, item_mantido FROM item_record
WHERE parametro_b < 0 AND item_mantido = 1 ORDER BY parametro_b, co_item
"""

PROFICIENT_STUDENTS = """
SELECT co_estudante, proficiencia FROM estudante JOIN notas USING (co_nota)
WHERE proficiencia > 1.5 ORDER BY proficiencia DESC, co_estudante
"""

MUNICIPALITIES_IN_REGION = """
SELECT municipio.nome AS municipio, uf.nome AS uf, regiao FROM municipio JOIN uf USING (co_uf)
WHERE regiao = 'Sudeste'
"""

COURSE_MUNICIPALITIES = """
SELECT co_curso, nome AS municipio FROM curso JOIN municipio USING (co_municipio)
ORDER BY nome, co_curso
"""

COURSES_BY_DEVELOPMENT_INDEX = """
SELECT co_curso, nome AS municipio, idh FROM curso JOIN municipio USING (co_municipio)
ORDER BY idh DESC NULLS LAST, co_curso
"""

STUDENT_MODALITY_CATEGORY = (
    f"SELECT co_estudante, modalidade, co_categad FROM {_WITH_INSTITUTION}"
)
STUDENT_MODALITY_PREVIEW = f"{STUDENT_MODALITY_CATEGORY} ORDER BY co_estudante LIMIT 20"
STUDENT_INSTITUTION = (
    f"SELECT co_estudante, co_categad, co_orgacad FROM {_WITH_INSTITUTION}"
)
STUDENT_SCORE_REGION = f"SELECT co_estudante, regiao, nt_ger FROM {LOCATED_SCORES}"

NUMBERED_SCORE_LISTING = f"""
SELECT row_number() OVER (ORDER BY regiao, nt_ger DESC NULLS LAST, co_estudante) AS linha,
    regiao, nt_ger, co_estudante
FROM {LOCATED_SCORES}
"""

BOOKLET_ITEMS = f"""{RELEASE_CTES}
SELECT co_caderno, co_item, posicao, parametro_b
FROM new_composicao JOIN item_record USING (co_item) ORDER BY co_caderno, posicao, co_item
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS tabela, count(*) AS linhas FROM {table}"
    for table in ("uf", "municipio", "ies", "curso", "notas", "estudante")
)

STUDENTS_PER_MUNICIPALITY = """
SELECT nome AS municipio, count(*) AS total_estudantes
FROM estudante JOIN curso USING (co_curso) JOIN municipio USING (co_municipio)
GROUP BY nome ORDER BY total_estudantes DESC, nome
"""
TOP_MUNICIPALITIES = f"{STUDENTS_PER_MUNICIPALITY} LIMIT 15"

PROFICIENCY_BY_REGION = f"""
SELECT regiao, count(*) AS total, round(avg(proficiencia), 3) AS prof_media FROM {LOCATED_SCORES}
GROUP BY regiao ORDER BY prof_media DESC NULLS LAST, regiao
"""

MEAN_SCORE_BY_REGION = f"""
SELECT regiao, round_even(avg(nt_ger) * 10, 0) / 10 AS nt_ger FROM {LOCATED_SCORES}
WHERE nt_ger IS NOT NULL GROUP BY regiao ORDER BY regiao
"""

STUDENTS_BY_INSTITUTION_TYPE = f"""
SELECT coluna, codigo, count(*) AS total
FROM (UNPIVOT ({STUDENT_INSTITUTION}) ON co_categad, co_orgacad INTO NAME coluna VALUE codigo)
GROUP BY coluna, codigo ORDER BY coluna, codigo
"""

GEOGRAPHY_ROLLUP = f"""
SELECT CASE WHEN co_municipio IS NOT NULL THEN 'municipio' WHEN co_uf IS NOT NULL THEN 'uf'
            WHEN regiao IS NOT NULL THEN 'regiao' ELSE 'total' END AS nivel,
    regiao, co_uf, co_municipio, count(*) AS students, count(DISTINCT co_curso) AS courses,
    avg(nt_ger) AS mean_nt_ger, avg(proficiencia) AS mean_proficiencia
FROM {LOCATED_SCORES} GROUP BY ROLLUP (regiao, co_uf, co_municipio) HAVING count(*) > 0
"""

COURSE_RANKING = f"""
SELECT *, rank() OVER (ORDER BY high_share DESC) AS national_rank,
    rank() OVER (PARTITION BY co_uf ORDER BY high_share DESC) AS state_rank
FROM (
    SELECT co_curso, co_uf, count(*) AS students, count(nt_ger) AS scored,
        avg(nt_ger) AS mean_nt_ger, count(*) FILTER (nt_ger >= 70) / count(nt_ger) AS high_share
    FROM {LOCATED_SCORES} GROUP BY co_curso, co_uf HAVING scored > 0)
"""

COURSE_TRENDS = f"""{FLAT_CTES}, yearly AS (
    SELECT co_curso, nu_ano, count(*) AS scored, avg(nt_ger) AS mean_nt_ger,
        avg(nt_ger) - any_value(national) AS lead
    FROM (SELECT *, avg(nt_ger) OVER (PARTITION BY nu_ano) AS national FROM survivor
          WHERE co_curso IS NOT NULL AND nu_ano IS NOT NULL AND nt_ger IS NOT NULL)
    GROUP BY co_curso, nu_ano
)
SELECT later.*, earlier.nu_ano AS previous_year, later.lead - earlier.lead AS lead_change
FROM yearly AS later ASOF LEFT JOIN yearly AS earlier
    ON later.co_curso = earlier.co_curso AND later.nu_ano > earlier.nu_ano
"""

AREA_SCORES_BY_CATEGORY = " UNION ALL ".join(
    f"""SELECT co_categad, {area}::BIGINT AS area, count(*) AS students,
        avg(qt_acerto_a_{area}) AS mean_hits, stddev_samp(qt_acerto_a_{area}) AS sd_hits
    FROM {_WITH_INSTITUTION} JOIN notas USING (co_nota)
    WHERE co_categad IS NOT NULL AND qt_acerto_a_{area} IS NOT NULL GROUP BY co_categad"""
    for area in range(1, 6)
)

SCORE_HISTOGRAM = """
SELECT bin_low, bin_low + 5 AS bin_high, format('({}, {}]', bin_low, bin_low + 5) AS faixa,
    count(nt_ger) AS total
FROM range(0, 100, 5) AS bins(bin_low) LEFT JOIN notas ON nt_ger > bin_low AND nt_ger <= bin_low + 5
GROUP BY bin_low ORDER BY bin_low
"""

AGE_HISTOGRAM = f"""
WITH older AS ({STUDENTS_OVER_25})
SELECT nu_idade, count(co_estudante) AS total
FROM (SELECT unnest(generate_series(min(nu_idade), max(nu_idade))) AS nu_idade FROM older)
LEFT JOIN older USING (nu_idade) GROUP BY nu_idade ORDER BY nu_idade
"""

MEDIAN_SCORE_BY_REGION = f"""
SELECT regiao, median(nt_ger) AS mediana FROM {LOCATED_SCORES}
GROUP BY regiao ORDER BY mediana NULLS LAST, regiao
"""

_SCORES_WITH_FENCES = f"""
WITH score AS ({STUDENT_SCORE_REGION} WHERE nt_ger IS NOT NULL), box AS (
    SELECT regiao, quantile_cont(nt_ger, 0.25) AS q1, median(nt_ger) AS mediana,
        quantile_cont(nt_ger, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM score GROUP BY regiao
)"""

SCORE_BOX_STATS = f"""{_SCORES_WITH_FENCES}
SELECT regiao, count(*) AS scored, q1, mediana, q3,
    least(q1, min(nt_ger) FILTER (nt_ger >= low)) AS whisker_low,
    greatest(q3, max(nt_ger) FILTER (nt_ger <= high)) AS whisker_high,
    count(*) FILTER (nt_ger < low OR nt_ger > high) AS outliers
FROM score JOIN box USING (regiao) GROUP BY regiao, q1, mediana, q3 ORDER BY mediana, regiao
"""

SCORE_OUTLIERS = f"""{_SCORES_WITH_FENCES}
SELECT co_estudante, regiao, nt_ger, if(nt_ger > high, 'high', 'low') AS side
FROM score JOIN box USING (regiao) WHERE nt_ger NOT BETWEEN low AND high
"""

CUTOFF_MATCH_COUNTS = RELEASE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS coluna, tenths AS cutoff_tenths,
        (SELECT count(*) FROM {relation} WHERE {column} {operator} tenths / 10) AS total
    FROM generate_series({series}) AS cutoffs(tenths)"""
    for column, operator, series, relation in (
        ("nu_idade", ">", "250, 250", "estudante"),
        ("nt_ger", ">=", "0, 1000, 50", "notas"),
        ("proficiencia", ">", "-40, 25", "estudante JOIN notas USING (co_nota)"),
        ("parametro_b", "<", "-40, 40, 5", "(FROM item_record WHERE item_mantido = 1)"),
    )
)

STUDENT_PERCENTILES = """
WITH measured AS (
    UNPIVOT (SELECT co_estudante, co_curso, co_uf, COLUMNS('nt_ger|qt_acerto_a_.')::DOUBLE
             FROM estudante JOIN notas USING (co_nota) LEFT JOIN curso USING (co_curso)
             LEFT JOIN municipio USING (co_municipio))
    ON COLUMNS('nt_ger|qt_acerto_a_.') INTO NAME medida VALUE valor)
SELECT co_estudante, medida, co_curso, co_uf, valor, {} AS course_percentile,
    if(co_uf IS NULL, NULL, {}) AS state_percentile, {} AS national_percentile
FROM measured
""".format(
    *(
        f"""50 * (rank() OVER (PARTITION BY {partition_keys} ORDER BY valor) - 1
            + count(*) OVER (PARTITION BY {partition_keys} ORDER BY valor))
            / count(*) OVER (PARTITION BY {partition_keys})"""
        for partition_keys in ("medida, co_curso", "medida, co_uf", "medida")
    )
)
