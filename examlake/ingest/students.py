"""Split result records into students, scores, answer vectors and booklets.

The source data has no student key, so `record_id` is the surrogate key of the student, score and
answer vector rows derived from each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.numbers import raw_integer
from examlake.ingest.parsing import default_booklet
from examlake.operators.dedupe import first_per_key
from examlake.schema import (
    ANSWER_VECTOR,
    AREA_HITS,
    BOOKLET_SIZES,
    RAW_AREA_HITS,
    SCORE,
    STUDENT,
)

# Enrolment type for graduating students, the only students included in a results file.
GRADUATING = "1"


def with_model_columns(results: DataFrame) -> DataFrame:
    """Add the data model's keys and column names to results that have a `record_id`."""
    return results.selectExpr(
        "*",
        "record_id AS co_estudante",
        "record_id AS co_nota",
        "record_id AS co_vetor",
        f"'{GRADUATING}' AS tp_inscricao",
        *(f"{raw} AS {name}" for raw, name in zip(RAW_AREA_HITS, AREA_HITS)),
    )


def build_students(results: DataFrame) -> DataFrame:
    """Build the `estudante` table. Demographics are null because their files have no join key."""
    return STUDENT.conform(with_model_columns(results))


def build_scores(results: DataFrame) -> DataFrame:
    """Build the `notas` table from the published values, without rounding or range checks."""
    return SCORE.conform(with_model_columns(results))


def build_answer_vectors(results: DataFrame) -> DataFrame:
    """Build the `vetores` table."""
    return ANSWER_VECTOR.conform(with_model_columns(results))


def build_booklets(results_raw: DataFrame) -> DataFrame:
    """Build the `caderno` table from the question counts on each booklet's first record.

    The raw fields have few distinct values, so they are deduplicated before parsing.
    """
    fields = ("co_caderno", *BOOKLET_SIZES)
    deduplicated = results_raw.groupBy(*fields).agg(F.expr("min(file_pos) AS file_pos"))
    parsed = deduplicated.withColumns({name: raw_integer(name) for name in fields})
    booklets = parsed.withColumn("co_caderno", default_booklet())
    return first_per_key(booklets, "co_caderno", BOOKLET_SIZES, "file_pos")
