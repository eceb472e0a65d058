"""Independent DuckDB SQL implementations of the ingestion queries, used as test references."""

from __future__ import annotations

from examlake.functions.equivalent_sql import (
    blank_to_null,
    raw_integer,
    raw_real,
    strip_whitespace,
    title_case,
)
from examlake.functions.geography import STATE_NAMES
from examlake.schema import FLAT, RAW_COURSES, RAW_ITEMS, RAW_RESULTS, RawTable


def _parse_numbers_sql(table: RawTable) -> str:
    integer_exprs = [f"{raw_integer(name)} AS {name}" for name in table.integers]
    return ", ".join(
        integer_exprs + [f"{raw_real(name)} AS {name}" for name in table.reals]
    )


# One CTE per transformation step from the raw tables to the model tables.
RELEASE_CTES = f"""
WITH course_record AS (
    FROM (SELECT file_pos, {_parse_numbers_sql(RAW_COURSES)} FROM courses_raw) WHERE co_curso IS NOT NULL
), item_record AS (
    SELECT row_number() OVER (ORDER BY file_pos) AS co_item, {_parse_numbers_sql(RAW_ITEMS)} FROM items_raw
), result_record AS (
    SELECT * REPLACE (if(co_caderno <> 0, co_caderno, 1) AS co_caderno) FROM (
        SELECT file_pos, row_number() OVER (ORDER BY file_pos) AS record_id,
            {_parse_numbers_sql(RAW_RESULTS)}, {blank_to_null("tp_pr_ger")} AS tp_pr_ger,
            coalesce(ds_vt_gab_obj, '') AS ds_vt_gab_obj,
            coalesce(ds_vt_ace_obj, '') AS ds_vt_ace_obj,
            coalesce(ds_vt_esc_obj, '') AS ds_vt_esc_obj
        FROM results_raw)
), place_name AS (
    SELECT DISTINCT ON (co_municipio) co_municipio, {title_case("cell")} AS nome FROM (
        SELECT row_no, {blank_to_null("name_cell")} AS cell,
            try_cast(regexp_extract({strip_whitespace("code_cell")}, '^[+-]?[0-9]+$') AS BIGINT)
                AS co_municipio
        FROM municipality_sheet)
    WHERE co_municipio IS NOT NULL AND cell IS NOT NULL ORDER BY row_no DESC
), new_uf AS (
    SELECT DISTINCT ON (co_uf_curso) co_uf_curso AS co_uf,
        coalesce(MAP {STATE_NAMES}[co_uf_curso], 'UF ' || co_uf_curso) AS nome,
        CASE co_regiao_curso WHEN 1 THEN 'Norte' WHEN 2 THEN 'Nordeste' WHEN 3 THEN 'Sudeste'
            WHEN 4 THEN 'Sul' ELSE 'Centro-Oeste' END AS regiao
    FROM course_record WHERE co_uf_curso IS NOT NULL ORDER BY file_pos
), new_municipio AS (
    SELECT DISTINCT ON (co_munic_curso) co_munic_curso AS co_municipio,
        coalesce(nome, 'N/D') AS nome, NULL::DOUBLE AS idh, co_uf_curso AS co_uf
    FROM course_record LEFT JOIN place_name ON co_munic_curso = place_name.co_municipio
    WHERE co_munic_curso IS NOT NULL ORDER BY file_pos
), new_ies AS (
    SELECT DISTINCT ON (co_ies) co_ies, co_categad, co_orgacad
    FROM course_record WHERE co_ies IS NOT NULL ORDER BY file_pos
), new_curso AS (
    SELECT DISTINCT ON (co_curso) co_curso, NULL::VARCHAR AS modalidade, NULL::BIGINT AS qtd_vagas,
        co_ies, co_munic_curso AS co_municipio
    FROM course_record ORDER BY file_pos
), new_caderno AS (
    SELECT DISTINCT ON (co_caderno) co_caderno, nu_item, nu_item_x, nu_item_z
    FROM result_record ORDER BY file_pos
), item_position AS (
    SELECT 1::BIGINT AS co_caderno, nu_item_prova_1 AS posicao, * FROM item_record
    UNION ALL SELECT 2, nu_item_prova_2, * FROM item_record
), new_composicao AS (
    SELECT co_caderno, co_item, posicao FROM item_position
    WHERE posicao IS NOT NULL AND co_caderno IN (SELECT co_caderno FROM result_record)
), question AS (
    SELECT DISTINCT ON (co_caderno, posicao) co_caderno, posicao, co_item, parametro_b, item_mantido
    FROM item_position WHERE posicao > 0 ORDER BY co_item DESC
), answer AS (
    SELECT record_id, proficiencia, question.*,
        nullif(substr(ds_vt_esc_obj, least(posicao, 2000000000), 1), '') AS mark,
        nullif(substr(ds_vt_ace_obj, least(posicao, 2000000000), 1), '') AS grade,
        CASE WHEN grade IN ('0', '1') THEN (grade = '1')::BIGINT END AS acerto
    FROM result_record JOIN question USING (co_caderno)
), new_resposta AS (
    SELECT record_id AS co_vetor, co_item, mark AS alternativa_marcada, acerto,
        if(mark IN ('A', 'B', 'C', 'D', 'E'), 'OK', 'INVALID') AS status
    FROM answer WHERE mark IS NOT NULL OR grade IS NOT NULL
), new_notas AS (
    SELECT record_id AS co_nota, qt_acerto_area_1 AS qt_acerto_a_1,
        qt_acerto_area_2 AS qt_acerto_a_2, qt_acerto_area_3 AS qt_acerto_a_3,
        qt_acerto_area_4 AS qt_acerto_a_4, qt_acerto_area_5 AS qt_acerto_a_5,
        proficiencia, nt_ger, per_acerto_enare
    FROM result_record
), new_vetores AS (
    SELECT record_id AS co_vetor, nu_ano, ds_vt_gab_obj, ds_vt_ace_obj, ds_vt_esc_obj
    FROM result_record
), new_estudante AS (
    SELECT record_id AS co_estudante, '1' AS tp_inscricao, NULL::VARCHAR AS tp_sexo,
        NULL::BIGINT AS nu_idade, NULL::BIGINT AS ano_fim_em, NULL::BIGINT AS ano_in_grad,
        NULL::BIGINT AS co_turno_grad, tp_pr_ger, co_curso, co_caderno,
        record_id AS co_nota, record_id AS co_vetor
    FROM result_record
)"""

RECORD_IDS = "SELECT file_pos, row_number() OVER (ORDER BY file_pos) AS record_id FROM results_raw"
PARSED_NUMBERS = f"SELECT file_pos, {_parse_numbers_sql(RAW_RESULTS)} FROM results_raw"
NAME_DICTIONARY = f"{RELEASE_CTES} SELECT * FROM place_name"
STATES = f"{RELEASE_CTES} SELECT * FROM new_uf"
MUNICIPALITIES = f"{RELEASE_CTES} SELECT * FROM new_municipio"
INSTITUTIONS = f"{RELEASE_CTES} SELECT * FROM new_ies"
COURSES = f"{RELEASE_CTES} SELECT * FROM new_curso"
BOOKLETS = f"{RELEASE_CTES} SELECT * FROM new_caderno"
BOOKLET_COMPOSITION = f"{RELEASE_CTES} SELECT * FROM new_composicao"
SCORES = f"{RELEASE_CTES} SELECT * FROM new_notas"
ANSWER_VECTORS = f"{RELEASE_CTES} SELECT * FROM new_vetores"
STUDENTS = f"{RELEASE_CTES} SELECT * FROM new_estudante"
RESPONSES = f"{RELEASE_CTES} SELECT * FROM new_resposta"
ITEMS = f"""{RELEASE_CTES}
SELECT co_item, outfit, infit, cor_bisserial, parametro_b, item_mantido FROM item_record
"""


def _label_lookup_sql(column: str) -> str:
    code = blank_to_null(f"{column}::VARCHAR")
    lookup = f"SELECT arg_max(rotulo, row_no) FROM label WHERE name = '{column}' AND code = {code}"
    return f"CASE WHEN {code} IS NOT NULL THEN coalesce(({lookup}), 'N/D') END AS {column}_rotulo"


STUDENT_LABELS = f"""
WITH label AS (
    SELECT row_no, lower({strip_whitespace("variavel")}) AS name, {strip_whitespace("codigo")} AS code,
        {blank_to_null("rotulo")} AS rotulo
    FROM code_labels
)
SELECT co_estudante, {_label_lookup_sql("tp_inscricao")}, {_label_lookup_sql("tp_sexo")}, {_label_lookup_sql("co_turno_grad")},
    {_label_lookup_sql("tp_pr_ger")}, {_label_lookup_sql("co_categad")}, {_label_lookup_sql("co_orgacad")}
FROM estudante LEFT JOIN curso USING (co_curso) LEFT JOIN ies USING (co_ies)
"""

# CTEs for the deduplicated flat table and the dimensions derived from it.
FLAT_CTES = f"""
WITH survivor AS (
    SELECT * FROM student_flat WHERE co_estudante IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY co_estudante ORDER BY {" NULLS FIRST, ".join(FLAT.columns)} NULLS FIRST) = 1
), flat_curso AS (
    SELECT DISTINCT ON (co_curso) co_curso, modalidade, qtd_vagas, co_ies, co_municipio
    FROM survivor WHERE co_curso IS NOT NULL ORDER BY co_estudante
), flat_ies AS (
    SELECT DISTINCT ON (co_ies) co_ies, co_categad, co_orgacad
    FROM survivor WHERE co_ies IS NOT NULL ORDER BY co_estudante
), flat_municipio AS (
    SELECT DISTINCT ON (co_municipio) co_municipio, municipio_nome, idh, co_uf
    FROM survivor WHERE co_municipio IS NOT NULL ORDER BY co_estudante
), flat_uf AS (
    SELECT DISTINCT ON (co_uf) co_uf, uf_nome, regiao
    FROM survivor WHERE co_uf IS NOT NULL ORDER BY co_estudante
), flat_caderno AS (
    SELECT DISTINCT ON (co_caderno) co_caderno, nu_item, nu_item_x, nu_item_z
    FROM survivor WHERE co_caderno IS NOT NULL ORDER BY co_estudante
)"""

CONSISTENT_FLAT_TABLE = f"""{FLAT_CTES}
SELECT {", ".join(FLAT.columns)}
FROM (
    SELECT * EXCLUDE (modalidade, qtd_vagas, co_ies, co_municipio, co_categad, co_orgacad,
        municipio_nome, idh, co_uf, uf_nome, regiao, nu_item, nu_item_x, nu_item_z)
    FROM survivor)
LEFT JOIN flat_curso USING (co_curso) LEFT JOIN flat_ies USING (co_ies)
LEFT JOIN flat_municipio USING (co_municipio) LEFT JOIN flat_uf USING (co_uf)
LEFT JOIN flat_caderno USING (co_caderno)
"""
