"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.summaries import create_inline_table

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal or output columns, plus edge cases like `a.b`.
COLLIDING_COLUMNS = (
    "key _key found _found _fields spread place column_0 _salt _hot host parts words start size "
    "score spans items statistics fingerprint copy copies n_words width a.b".split()
)

_SYLLABLES = {
    "de": "sch ein keit ung ber ge lich ä ü tz".split(),
    "en": "th ing wh ed ly sh ea on the and".split(),
    "es": "ción ado ñ ez que os ll í ra mente".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic pseudo-words from the syllables of `lang`."""
    rng = random.Random(str(seed))
    tokens = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(tokens)


# Covers nulls in every column, empty and very long texts, a duplicate row, and a reused doc_id.
EDGE_CASE_ROWS = [
    (9001, None, "en", "odd"),
    (9002, "", "en", "odd"),
    (9003, " \t\r\n\x0b\x0c", None, None),
    (9004, "12 ?! 😀", None, "odd"),
    (9005, generate_text("long", 40_000), "en", "odd"),
    (9006, generate_text("twice", 30), "en", "odd"),
    (9006, generate_text("twice", 30), "en", "odd"),
    (9006, generate_text("same id", 30, "de"), "de", None),
    (None, generate_text("no id", 30, "es"), "es", "odd"),
    (None, None, None, None),
    (-(2**63), "Ünï code İ \0 x", None, "odd"),
]


def with_colliding_columns(rows: DataFrame) -> DataFrame:
    """Add `COLLIDING_COLUMNS`, each set to its own name, and a map column, which Spark can't compare."""
    extra_columns = {name: F.lit(name) for name in COLLIDING_COLUMNS}
    return rows.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang, source])` rows and add colliding columns."""
    docs = create_inline_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_DDL
    )
    return with_colliding_columns(docs.repartition(num_partitions))


def bag(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows, or the selected columns of a DataFrame, as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns).collect()
    return Counter(map(tuple, rows))


def assert_extra_columns_preserved(result: DataFrame, *output_cols: str) -> None:
    """Assert that, apart from `output_cols`, colliding columns are unchanged and no column is added."""
    row = result.first().asDict()
    assert all(
        row[name] == name for name in COLLIDING_COLUMNS if name not in output_cols
    )
    base_cols = {"doc_id", "text", "lang", "source", "page_id", "url", "html", "tags"}
    assert set(row) - base_cols == {
        *COLLIDING_COLUMNS,
        *output_cols,
    } - base_cols and len(row) == len(result.columns)
