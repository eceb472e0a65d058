"""Independent DuckDB SQL implementations of the audits, used as references in tests."""

from __future__ import annotations

from examlake.functions.equivalent_sql import raw_integer, raw_real, strip_whitespace
from examlake.ingest.equivalent_sql import RELEASE_CTES
from examlake.schema import RAW_RESULTS

_REGIONS = "('Norte', 'Nordeste', 'Sudeste', 'Sul', 'Centro-Oeste')"

FLAT_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabela, '{key}' AS coluna, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS violations, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
    FROM (SELECT count(*) AS n FROM (SELECT {projection} FROM student_flat)
          WHERE {key} IS NOT NULL GROUP BY {key})"""
    for table, key, projection in (
        ("estudante", "co_estudante", "co_estudante"),
        (
            "curso",
            "co_curso",
            "DISTINCT co_curso, modalidade, qtd_vagas, co_ies, co_municipio",
        ),
        ("ies", "co_ies", "DISTINCT co_ies, co_categad, co_orgacad"),
        (
            "municipio",
            "co_municipio",
            "DISTINCT co_municipio, municipio_nome, idh, co_uf",
        ),
        ("uf", "co_uf", "DISTINCT co_uf, uf_nome, regiao"),
        ("caderno", "co_caderno", "DISTINCT co_caderno, nu_item, nu_item_x, nu_item_z"),
    )
)

FLAT_NULL_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabela, '{column}' AS coluna, count(*) AS checked,
        count(*) - count({column}) AS violations
    FROM student_flat WHERE {predicate}"""
    for table, predicate, columns in (
        ("estudante", "true", ("co_estudante", "co_curso", "co_caderno")),
        ("curso", "co_curso IS NOT NULL", ("co_ies", "co_municipio")),
        ("municipio", "co_municipio IS NOT NULL", ("municipio_nome", "co_uf")),
        ("uf", "co_uf IS NOT NULL", ("uf_nome", "regiao")),
    )
    for column in columns
)

DOMAIN_VIOLATIONS = f"""{RELEASE_CTES}
SELECT 'uf' AS tabela, 'regiao' AS coluna, count(regiao) AS checked,
    count(*) FILTER (regiao NOT IN {_REGIONS}) AS violations
FROM student_flat
UNION ALL
SELECT 'item_prova', 'item_mantido', count(item_mantido),
    count(*) FILTER (item_mantido NOT IN (0, 1))
FROM item_record
UNION ALL
SELECT 'resposta', 'acerto', coalesce(sum(length(ds_vt_ace_obj)), 0)::BIGINT,
    coalesce(sum(length(regexp_replace(ds_vt_ace_obj, '[01]', '', 'g'))), 0)::BIGINT
FROM results_raw
"""

ORPHAN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{child}' AS tabela, '{key}' AS coluna, '{parent}' AS parent,
        (SELECT count({key}) FROM {child}) AS checked,
        count({key}) AS violations, count(DISTINCT {key}) AS missing_keys
    FROM {child} ANTI JOIN {parent} USING ({key})"""
    for child, key, parent in (
        ("estudante", "co_curso", "curso"),
        ("estudante", "co_nota", "notas"),
        ("curso", "co_ies", "ies"),
        ("curso", "co_municipio", "municipio"),
        ("municipio", "co_uf", "uf"),
    )
)

ARCHIVE_CTES = "WITH " + ", ".join(
    f"{section} AS (FROM exam_catalog WHERE section = '{section}')"
    for section in ("caderno", "item_prova", "composicao")
)

_STORED_RULES = (
    ("uf", ("co_uf",), ("nome", "regiao")),
    ("municipio", ("co_municipio",), ("nome", "co_uf")),
    ("ies", ("co_ies",), ()),
    ("curso", ("co_curso",), ("co_ies", "co_municipio")),
    ("notas", ("co_nota",), ()),
    ("estudante", ("co_estudante", "co_nota", "co_vetor"), ("co_curso", "co_caderno")),
    ("caderno", ("co_caderno",), ()),
    ("item_prova", ("co_item",), ()),
    ("vetores", ("co_vetor",), ()),
    ("composicao", ("co_caderno,co_item",), ()),
    ("resposta", ("co_vetor,co_item",), ()),
)

STORED_RULE_VIOLATIONS = ARCHIVE_CTES + " UNION ALL ".join(
    (
        f"SELECT tabela, 'foreign_key' AS regra, coluna, violations FROM ({ORPHAN_COUNTS})",
        *(
            f"""SELECT '{child}', 'foreign_key', '{key}', count({key})
            FROM {child} ANTI JOIN {parent} USING ({key})"""
            for child, key, parent in (
                ("estudante", "co_caderno", "caderno"),
                ("estudante", "co_vetor", "vetores"),
                ("composicao", "co_caderno", "caderno"),
                ("composicao", "co_item", "item_prova"),
                ("resposta", "co_vetor", "vetores"),
                ("resposta", "co_item", "item_prova"),
            )
        ),
        *(
            f"""SELECT '{table}', 'domain', '{column}', count(*)
            FROM {table} WHERE {column} NOT IN {allowed_values}"""
            for table, column, allowed_values in (
                ("uf", "regiao", _REGIONS),
                ("item_prova", "item_mantido", (0, 1)),
                ("resposta", "acerto", (0, 1)),
            )
        ),
        *(
            f"SELECT '{table}', 'not_null', '{column}', count(*) - count({column}) FROM {table}"
            for table, keys, required_columns in _STORED_RULES
            for column in ",".join(keys + required_columns).split(",")
        ),
        *(
            f"""SELECT '{table}', 'unique', '{key}', count(*)
            FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)
            WHERE COLUMNS(*) IS NOT NULL"""
            for table, keys, _ in _STORED_RULES
            for key in keys
        ),
    )
)

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{field}' AS coluna, count(*) FILTER (absent) AS missing, count(number) AS parsed,
        count(*) FILTER (NOT absent AND number IS NULL) AS junk,
        min(number)::DOUBLE AS lowest, max(number)::DOUBLE AS highest
    FROM (SELECT coalesce({strip_whitespace(field)}, '') IN ('', '.', ',') AS absent,
              {parser(field)} AS number
          FROM results_raw)"""
    for parser, fields in (
        (raw_integer, RAW_RESULTS.integers),
        (raw_real, RAW_RESULTS.reals),
    )
    for field in fields
)

MISSING_COURSES = f"""{RELEASE_CTES}
SELECT co_curso, count(*) AS results, min(file_pos) AS first_file_pos
FROM result_record ANTI JOIN new_curso USING (co_curso) WHERE co_curso IS NOT NULL GROUP BY co_curso
"""

COURSE_RECORD_COUNTS = f"""
WITH e AS (SELECT {raw_integer("co_curso")} AS code, count(*) AS n FROM courses_raw GROUP BY 1),
     r AS (SELECT {raw_integer("co_curso")} AS code, count(*) AS n FROM results_raw GROUP BY 1)
SELECT coalesce(e.code, r.code) AS co_curso, coalesce(e.n, 0) AS enrolled,
    coalesce(r.n, 0) AS results, coalesce(r.n, 0) - coalesce(e.n, 0) AS difference
FROM e FULL JOIN r ON e.code IS NOT DISTINCT FROM r.code
"""

DIMENSION_CONFLICTS = RELEASE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS tabela, codigo, count(*) AS records, count(DISTINCT said) AS variants,
        count(*) FILTER (said IS DISTINCT FROM said_first) AS overruled
    FROM (SELECT {key} AS codigo, [{fields}] AS said,
              first_value([{fields}]) OVER (PARTITION BY {key} ORDER BY file_pos) AS said_first
          FROM course_record WHERE {key} IS NOT NULL)
    GROUP BY codigo HAVING variants > 1"""
    for table, key, fields in (
        ("curso", "co_curso", "co_ies, co_munic_curso"),
        ("ies", "co_ies", "co_categad, co_orgacad"),
        ("municipio", "co_munic_curso", "co_uf_curso"),
        ("uf", "co_uf_curso", "co_regiao_curso"),
    )
)

DUPLICATE_RESULTS = f"""
SELECT {raw_integer("co_curso")} AS co_curso, first_file_pos, last_file_pos, copies,
    regexp_matches(coalesce(ds_vt_esc_obj, ''), '[A-Ea-e]') AS answered
FROM (
    SELECT * EXCLUDE (file_pos), min(file_pos) AS first_file_pos, max(file_pos) AS last_file_pos,
        count(*) AS copies
    FROM results_raw GROUP BY ALL)
WHERE copies > 1
"""

RELEASE_CHANGES = RELEASE_CTES + " UNION ALL ".join(
    f"""(
    WITH judged AS (SELECT *, nullif({reject_reason}, '') AS reason FROM new_{table}),
    loaded AS (FROM judged WHERE reason IS NULL)
    SELECT '{table}' AS tabela, {key} AS codigo, 'changed' AS change,
        concat_ws(',', if(s.{col_a} IS DISTINCT FROM n.{col_a}, '{col_a}', NULL),
            if(s.{col_b} IS DISTINCT FROM n.{col_b}, '{col_b}', NULL)) AS colunas, reason
    FROM {table} AS s JOIN loaded AS n USING ({key}) WHERE colunas <> ''
    UNION ALL SELECT '{table}', {key}, if(reason IS NULL, 'added', 'refused'), NULL, reason
    FROM judged ANTI JOIN {table} USING ({key})
    UNION ALL SELECT '{table}', {key}, 'removed', NULL, reason
    FROM {table} ANTI JOIN loaded USING ({key}) LEFT JOIN judged USING ({key}))"""
    for table, key, col_a, col_b, reject_reason in (
        (
            "curso",
            "co_curso",
            "co_ies",
            "co_municipio",
            """concat_ws(', ', if(co_ies IS NULL, 'not_null(co_ies)', NULL),
                if(co_municipio IS NULL, 'not_null(co_municipio)', NULL))""",
        ),
        ("ies", "co_ies", "co_categad", "co_orgacad", "''"),
        (
            "municipio",
            "co_municipio",
            "nome",
            "co_uf",
            "if(co_uf IS NULL, 'not_null(co_uf)', '')",
        ),
        ("uf", "co_uf", "nome", "regiao", "''"),
    )
)
