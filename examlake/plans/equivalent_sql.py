"""Independent DuckDB reference queries that the tests use to verify job output."""

from __future__ import annotations

from examlake.analytics import equivalent_sql as analytics
from examlake.ingest.equivalent_sql import FLAT_CTES, RELEASE_CTES
from examlake.quality.equivalent_sql import ARCHIVE_CTES
from examlake.schema import BOOKLET_SIZES, FLAT, VECTORS

_NULL_CELLS = "coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT AS null_cells"


def _null_flags(query: str) -> str:
    return f"(SELECT (COLUMNS(*) IS NULL)::INT FROM ({query}))"


LOAD_SUMMARY = RELEASE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS tabela, count(*) - count(*) FILTER ({reject_condition}) AS linhas,
        count(*) FILTER ({reject_condition}) AS rejected
    FROM {source}"""
    for table, source, reject_condition in (
        ("uf", "new_uf", "false"),
        ("municipio", "new_municipio", "co_uf IS NULL"),
        ("ies", "new_ies", "false"),
        ("curso", "new_curso", "co_ies IS NULL OR co_municipio IS NULL"),
        ("caderno", "new_caderno", "false"),
        ("item_prova", "item_record", "item_mantido NOT IN (0, 1)"),
        ("notas", "results_raw", "false"),
        ("vetores", "results_raw", "false"),
        ("estudante", "new_estudante", "co_curso IS NULL"),
        ("composicao", "new_composicao", "false"),
        ("resposta", "range(0)", "false"),
    )
)

RELEASE_RULE_VIOLATIONS = f"""{RELEASE_CTES}
SELECT *, max(violations) OVER () = 0 AS published FROM (
    SELECT 'municipio' AS tabela, 'co_uf' AS coluna, count(*) AS violations
    FROM new_municipio WHERE co_uf IS NULL
    UNION ALL SELECT 'curso', 'co_ies', count(*) FROM new_curso WHERE co_ies IS NULL
    UNION ALL SELECT 'curso', 'co_municipio', count(*) FROM new_curso WHERE co_municipio IS NULL
    UNION ALL SELECT 'estudante', 'co_curso', count(*) FROM new_estudante WHERE co_curso IS NULL
    UNION ALL SELECT 'item_prova', 'item_mantido', count(*)
    FROM item_record WHERE item_mantido NOT IN (0, 1))
"""

RESPONSE_SUMMARY = f"""{RELEASE_CTES}
SELECT co_item, count(co_vetor) AS responses, count(*) FILTER (acerto = 1) AS correct,
    count(co_vetor) FILTER (acerto IS NULL) AS unscored,
    count(*) FILTER (status = 'INVALID') AS invalid, max(co_vetor) FILTER (acerto = 1) AS last_vetor
FROM item_record LEFT JOIN new_resposta USING (co_item) GROUP BY co_item
"""

RELEASE_PROFICIENCY_BY_REGION = f"""{RELEASE_CTES}
SELECT regiao, count(*) AS total, round(avg(proficiencia), 3) AS prof_media
FROM result_record JOIN new_curso USING (co_curso) JOIN new_municipio USING (co_municipio)
JOIN new_uf USING (co_uf)
WHERE co_ies IS NOT NULL GROUP BY regiao ORDER BY prof_media DESC NULLS LAST, regiao
"""

COURSES_WITH_PLACEHOLDERS = f"""{RELEASE_CTES}
SELECT *, false AS placeholder FROM new_curso
UNION ALL
SELECT DISTINCT co_curso, NULL, NULL, NULL, NULL, true
FROM result_record ANTI JOIN new_curso USING (co_curso) WHERE co_curso IS NOT NULL
"""

MERGED_COURSES = f"""{RELEASE_CTES}, incoming AS (
    FROM new_curso WHERE co_ies IS NOT NULL AND co_municipio IS NOT NULL
)
SELECT *, 'inserted' AS outcome FROM incoming ANTI JOIN curso USING (co_curso)
UNION ALL
SELECT co_curso, modalidade, qtd_vagas, co_ies, co_municipio, 'unchanged'
FROM curso ANTI JOIN incoming USING (co_curso)
UNION ALL
SELECT co_curso, c.modalidade, c.qtd_vagas, i.co_ies, i.co_municipio,
    if(c.co_ies = i.co_ies AND c.co_municipio = i.co_municipio, 'unchanged', 'updated')
FROM curso AS c JOIN incoming AS i USING (co_curso)
"""

ENRICHMENT_COVERAGE = RELEASE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS tabela, '{column}' AS coluna, 0::BIGINT AS kept,
        count({table}.{column}) AS filled, count(*) - count({table}.{column}) AS missing
    FROM (FROM new_{table} WHERE COLUMNS('^co_') IS NOT NULL)
    LEFT JOIN {table} USING (co_{table})"""
    for table, column in (
        ("curso", "modalidade"),
        ("curso", "qtd_vagas"),
        ("municipio", "idh"),
    )
)

NORMALIZED_TABLE_SIZES = FLAT_CTES + " UNION ALL ".join(
    f" SELECT '{table}' AS tabela, count(*) AS linhas, {_NULL_CELLS} FROM {_null_flags(query)}"
    for table, query in (
        *(
            (name, f"FROM flat_{name}")
            for name in ("uf", "municipio", "ies", "curso", "caderno")
        ),
        ("notas", "SELECT COLUMNS('acerto'), proficiencia, nt_ger FROM survivor"),
        ("vetores", "SELECT nu_ano, COLUMNS('ds_vt') FROM survivor"),
        (
            "estudante",
            f"SELECT {', '.join(FLAT.columns[:9])}, co_caderno FROM survivor",
        ),
    )
)

_STORED_FLAT_COLUMNS = [
    c for c in FLAT.columns if c not in (*BOOKLET_SIZES, "nu_ano", *VECTORS)
]

FLATTENED_MODEL = f"""
SELECT {", ".join(_STORED_FLAT_COLUMNS)}
FROM estudante LEFT JOIN notas USING (co_nota) LEFT JOIN curso USING (co_curso)
LEFT JOIN ies USING (co_ies)
LEFT JOIN (SELECT *, nome AS municipio_nome FROM municipio) USING (co_municipio)
LEFT JOIN (SELECT *, nome AS uf_nome FROM uf) USING (co_uf)
"""

FLATTENED_RELEASE = f"""{RELEASE_CTES}
SELECT {", ".join(FLAT.columns)}
FROM new_estudante JOIN new_notas USING (co_nota) JOIN new_vetores USING (co_vetor)
JOIN new_caderno USING (co_caderno) LEFT JOIN new_curso USING (co_curso)
LEFT JOIN new_ies USING (co_ies)
LEFT JOIN (SELECT *, nome AS municipio_nome FROM new_municipio) USING (co_municipio)
LEFT JOIN (SELECT *, nome AS uf_nome FROM new_uf) USING (co_uf)
"""

REPORT_RESULT_SIZES = " UNION ALL ".join(
    f"SELECT {query_number}::BIGINT AS consulta, count(*) AS linhas, {_NULL_CELLS} FROM {_null_flags(query)}"
    for query_number, query in enumerate(
        (
            analytics.STUDENTS_OVER_25,
            analytics.LARGE_ON_SITE_COURSES,
            analytics.MUNICIPALITIES_IN_REGION,
            f"FROM ({analytics.PROFICIENT_STUDENTS}) WHERE proficiencia > 600",
            analytics.COURSES_BY_DEVELOPMENT_INDEX,
            analytics.STUDENT_MODALITY_PREVIEW,
            analytics.STUDENT_SCORE_REGION,
            analytics.BOOKLET_ITEMS,
            analytics.STUDENTS_PER_MUNICIPALITY,
            analytics.PROFICIENCY_BY_REGION,
        ),
        start=1,
    )
)

SCRIPT_RESULT_SIZES = " UNION ALL ".join(
    f"""SELECT {query_number}::BIGINT AS consulta, count(*) AS linhas,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM ({query}))) AS distinct_rows, {_NULL_CELLS}
    FROM {_null_flags(query)}"""
    for query_number, query in enumerate(
        (
            analytics.STUDENTS_OVER_25,
            analytics.MUNICIPALITIES_IN_REGION,
            analytics.STUDENT_MODALITY_CATEGORY,
            analytics.STUDENTS_PER_MUNICIPALITY,
            analytics.COURSES_OF_INSTITUTION,
        ),
        start=1,
    )
)

HIGH_SCORERS_BY_STATE = f"""
SELECT co_uf, uf.nome AS uf, count(*) AS total, max(nt_ger) AS best
FROM {analytics.LOCATED_SCORES} WHERE regiao = 'Sudeste' AND nt_ger >= 70 GROUP BY co_uf, uf.nome
"""

DASHBOARD_FIGURES = " UNION ALL ".join(
    f"SELECT {figure_expr} AS figure, {label_expr}::VARCHAR AS caption, {value_expr}::DOUBLE AS amount"
    f" FROM ({query})"
    for figure_expr, label_expr, value_expr, query in (
        ("'table_row_counts'", "tabela", "linhas", analytics.TABLE_ROW_COUNTS),
        ("'high_scores'", "'count'", "count(*)", analytics.HIGH_SCORES),
        ("'easy_items'", "'count'", "count(*)", analytics.EASY_ITEMS),
        (
            "'students_above_proficiency'",
            "'count'",
            "count(*)",
            analytics.PROFICIENT_STUDENTS,
        ),
        ("'score_histogram'", "faixa", "total", analytics.SCORE_HISTOGRAM),
        ("'mean_score_by_region'", "regiao", "nt_ger", analytics.MEAN_SCORE_BY_REGION),
        (
            "'top_municipalities'",
            "municipio",
            "total_estudantes",
            analytics.TOP_MUNICIPALITIES,
        ),
        (
            "'proficiency_by_region'",
            "regiao",
            "prof_media",
            analytics.PROFICIENCY_BY_REGION,
        ),
        ("'students_by_region'", "regiao", "total", analytics.PROFICIENCY_BY_REGION),
        ("coluna", "codigo", "total", analytics.STUDENTS_BY_INSTITUTION_TYPE),
    )
)

REPAIRED_RESPONSES = f"""{ARCHIVE_CTES},
slots AS (
    SELECT co_caderno, posicao, max(co_item) AS co_item
    FROM (SELECT co_caderno, co_item, min(posicao) AS posicao FROM composicao
          WHERE co_item IS NOT NULL AND posicao > 0 GROUP BY ALL)
    GROUP BY ALL),
expected AS (
    SELECT co_vetor, co_item, nullif(ds_vt_esc_obj[posicao], '') AS alternativa_marcada,
        CASE ds_vt_ace_obj[posicao] WHEN '1' THEN 1 WHEN '0' THEN 0 END::BIGINT AS acerto,
        if(alternativa_marcada IN ('A', 'B', 'C', 'D', 'E'), 'OK', 'INVALID') AS status
    FROM (FROM vetores QUALIFY count(*) OVER (PARTITION BY co_vetor) = 1)
    JOIN (FROM estudante QUALIFY count(*) OVER (PARTITION BY co_vetor) = 1) USING (co_vetor)
    JOIN slots USING (co_caderno)
    WHERE posicao <= greatest(length(ds_vt_esc_obj), length(ds_vt_ace_obj)))
SELECT e.*, CASE
    WHEN count(r.co_vetor) = 0 THEN 'inserted'
    WHEN count(*) = 1 AND bool_and(
        r.alternativa_marcada IS NOT DISTINCT FROM e.alternativa_marcada
        AND r.acerto IS NOT DISTINCT FROM e.acerto AND r.status IS NOT DISTINCT FROM e.status)
    THEN 'unchanged' ELSE 'updated' END AS outcome
FROM expected AS e LEFT JOIN resposta AS r ON r.co_vetor = e.co_vetor AND r.co_item = e.co_item
GROUP BY ALL
"""

STUDENTS_OF_TWO_EDITIONS = f"""{RELEASE_CTES}, offsets AS (
    SELECT greatest(0, (SELECT max(greatest(co_estudante, co_nota, co_vetor)) FROM estudante),
            (SELECT max(co_nota) FROM notas), (SELECT max(co_vetor) FROM vetores),
            (SELECT max(co_vetor) FROM resposta)) AS student,
        greatest(0, (SELECT max(co_item) FROM resposta), (SELECT max(co_item) FROM exam_catalog
            WHERE section IN ('item_prova', 'composicao'))) AS item,
        greatest(0, (SELECT max(co_caderno) FROM estudante), (SELECT max(co_caderno)
            FROM exam_catalog WHERE section IN ('caderno', 'composicao'))) AS booklet
), moved AS (
    SELECT co_caderno, booklet + row_number() OVER (ORDER BY co_caderno) AS code, student, item
    FROM new_caderno, offsets
), students AS (
    SELECT co_estudante, co_curso, co_caderno, co_nota, co_vetor, false AS appended FROM estudante
    UNION ALL
    SELECT co_estudante + student, co_curso, code, co_nota + student, co_vetor + student, true
    FROM new_estudante JOIN moved USING (co_caderno) WHERE co_curso IS NOT NULL
), scores AS (
    SELECT co_nota, nt_ger FROM notas
    UNION ALL SELECT co_nota + student, nt_ger FROM new_notas, offsets
), vector_counts AS (
    SELECT co_vetor, count(*) AS vectors FROM (
        SELECT co_vetor FROM vetores UNION ALL SELECT co_vetor + student FROM new_vetores, offsets)
    GROUP BY co_vetor
), last_items AS (
    SELECT co_caderno, max(co_item) AS last_item FROM (
        SELECT co_caderno, co_item FROM exam_catalog WHERE section = 'composicao'
        UNION ALL SELECT code, co_item + item FROM new_composicao JOIN moved USING (co_caderno))
    GROUP BY co_caderno
), courses AS (
    FROM curso UNION ALL BY NAME FROM new_curso ANTI JOIN curso USING (co_curso)
    WHERE co_ies IS NOT NULL AND co_municipio IS NOT NULL
), places AS (
    FROM municipio UNION ALL BY NAME
    FROM new_municipio ANTI JOIN municipio USING (co_municipio) WHERE co_uf IS NOT NULL
), institutions AS (FROM ies UNION ALL BY NAME FROM new_ies ANTI JOIN ies USING (co_ies)
), states AS (FROM uf UNION ALL BY NAME FROM new_uf ANTI JOIN uf USING (co_uf))
SELECT students.*, nt_ger, co_categad, regiao, coalesce(vectors, 0) AS vectors, last_item
FROM students LEFT JOIN scores USING (co_nota) LEFT JOIN vector_counts USING (co_vetor)
LEFT JOIN last_items USING (co_caderno) LEFT JOIN courses USING (co_curso)
LEFT JOIN institutions USING (co_ies) LEFT JOIN places USING (co_municipio)
LEFT JOIN states USING (co_uf)
"""
