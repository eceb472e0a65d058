"""Independent DuckDB SQL reference queries for testing the closed-form analyses."""

from __future__ import annotations

from examlake.ingest.equivalent_sql import RELEASE_CTES

SCORED_ANSWERS = """
SELECT file_pos, len(places) AS keyed, len([i FOR i IN places IF marks[i] = keys[i]]) AS hits,
    len([i FOR i IN places IF grades[i] = if(marks[i] = keys[i], '0', '1')]) AS disagreements
FROM (
    SELECT *, [i FOR i IN range(1, length(keys) + 1) IF keys[i] IN ('A', 'B', 'C', 'D', 'E')] places
    FROM (SELECT file_pos, coalesce(ds_vt_gab_obj, '') AS keys,
              coalesce(ds_vt_esc_obj, '') AS marks, coalesce(ds_vt_ace_obj, '') AS grades
          FROM results_raw))
"""

ITEM_OPTION_COUNTS = f"""{RELEASE_CTES}
SELECT co_item, if(mark IN ('A', 'B', 'C', 'D', 'E'), mark, 'INVALID') AS alternativa,
    count(*) AS marks, count(*) / sum(count(*)) OVER (PARTITION BY co_item) AS mark_share,
    avg(proficiencia) AS mean_proficiencia
FROM answer WHERE mark IS NOT NULL GROUP BY co_item, alternativa
"""

ITEM_STATISTICS = f"""{RELEASE_CTES}
SELECT co_item, count(*) AS responses, avg(acerto) AS hit_rate,
    avg(acerto) FILTER (co_caderno = 1) AS hit_rate_1,
    avg(acerto) FILTER (co_caderno = 2) AS hit_rate_2,
    CASE WHEN min(acerto) < max(acerto) AND min(total) < max(total)
        THEN corr(acerto, total) END AS point_biserial
FROM (SELECT *, sum(acerto) OVER (PARTITION BY record_id) AS total
      FROM answer WHERE acerto IS NOT NULL)
GROUP BY co_item
"""

ITEM_FIT_STATISTICS = f"""{RELEASE_CTES}
SELECT co_item, count(*) AS responses, avg((acerto - p) ** 2 / (p * (1 - p))) AS outfit,
    sum((acerto - p) ** 2) / sum(p * (1 - p)) AS infit
FROM (SELECT *, 1 / (1 + exp(parametro_b - proficiencia)) AS p FROM answer
      WHERE acerto IS NOT NULL AND abs(parametro_b) <= 10 AND abs(proficiencia) <= 10)
GROUP BY co_item
"""

BOOKLET_RELIABILITY = f"""{RELEASE_CTES}, attempt AS (
    SELECT co_caderno, record_id, co_item, coalesce(acerto, 0) AS hit FROM answer
    WHERE item_mantido = 1 AND record_id IN (
        SELECT record_id FROM result_record WHERE regexp_matches(ds_vt_ace_obj, '[01]'))
), over_students AS (
    SELECT co_caderno, count(*) AS students, avg(total) AS mean_hits, var_pop(total) AS v
    FROM (SELECT co_caderno, sum(hit) AS total FROM attempt GROUP BY co_caderno, record_id)
    GROUP BY co_caderno
), over_items AS (
    SELECT co_caderno, count(*) AS k, sum(p * (1 - p)) AS s
    FROM (SELECT co_caderno, avg(hit) AS p FROM attempt GROUP BY co_caderno, co_item)
    GROUP BY co_caderno
)
SELECT co_caderno, students, k AS item_count, mean_hits,
    CASE WHEN k > 1 AND v > 0 THEN k / (k - 1) * (1 - s / v) END AS kr20
FROM over_students JOIN over_items USING (co_caderno)
"""

ITEM_BIAS = f"""{RELEASE_CTES}, response AS (
    SELECT co_item, acerto, co_categad = 1 AS focal, sum(acerto) OVER (PARTITION BY record_id) total
    FROM answer JOIN result_record USING (record_id) JOIN new_curso USING (co_curso)
    JOIN new_ies USING (co_ies)
    WHERE acerto IS NOT NULL AND co_categad IS NOT NULL
), stratum AS (
    SELECT co_item, count(*) AS n,
        count(*) FILTER (NOT focal AND acerto = 1) AS a,
        count(*) FILTER (NOT focal AND acerto = 0) AS b,
        count(*) FILTER (focal AND acerto = 1) AS c,
        count(*) FILTER (focal AND acerto = 0) AS d
    FROM response GROUP BY co_item, total
)
SELECT co_item, sum(c + d)::BIGINT AS focal_responses, sum(a + b)::BIGINT AS other_responses,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
    -2.35 * ln(nullif(odds_ratio, 0)) AS delta
FROM stratum GROUP BY co_item
"""

COURSE_ITEM_RATES = """
WITH responses AS (
    SELECT co_vetor, co_item, min(acerto) AS acerto FROM resposta
    WHERE acerto IN (0, 1) AND co_item IN (
        SELECT co_item FROM exam_catalog WHERE section = 'item_prova' AND item_mantido = 1)
    GROUP BY ALL HAVING count(DISTINCT acerto) = 1)
SELECT DISTINCT co_curso, co_item, regiao, count(*) OVER course AS responses,
    avg(acerto) OVER course AS hit_rate,
    if(regiao IS NULL, NULL, avg(acerto) OVER (PARTITION BY regiao, co_item)) AS region_rate,
    avg(acerto) OVER (PARTITION BY co_item) AS national_rate
FROM responses JOIN estudante USING (co_vetor) LEFT JOIN curso USING (co_curso)
LEFT JOIN municipio USING (co_municipio) LEFT JOIN uf USING (co_uf)
WINDOW course AS (PARTITION BY co_curso, co_item)
"""
