"""Shared helpers for operators on document tables.

A document table has a bigint `doc_id` and a string `text`. Both are nullable, ids and entire rows
may be duplicated, and extra columns are allowed. Operators preserve extra columns, overwrite those
that share a name with an output column, and use temporary names that avoid collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.text import quoted
from examlake.operators.joins import join_dimension

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the word count as a bigint, or 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same or a null id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")
    )


def content_key(data: Column | str) -> Column:
    """Return the SHA-256 hash truncated to 128 bits. Collisions are negligible at corpus scale."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a column name based on `name` that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating the struct only once."""
    struct_col = unused_column_name(df, "fields")
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    how: str = "left",
    *,
    spread_by: Column | None = None,
    may_broadcast: bool = True,
    once: bool = False,
) -> tuple[DataFrame, Column]:
    """Join a lookup table to `df`, adding the matched values as a struct column.

    `lookup` must be unique on its `key` column. Returns the joined DataFrame and the added column:
    a struct of the non-key columns of `lookup`, null for unmatched rows. If `may_broadcast` is set
    and `lookup` passes the size check, it is broadcast to avoid shuffling the texts. Otherwise `df`
    is shuffled, and skewed keys are salted by `spread_by`.

    With `once`, rows are deduplicated by key deterministically. Spark drops duplicates within each
    task before the shuffle, and the join needs no second shuffle.
    """
    match_col = unused_column_name(df, "found")
    # Positional aliases prevent the caller's column names from colliding with the join's own.
    aliases = {f"column_{i}": name for i, name in enumerate(df.columns)}
    keyed = df.select(
        *(F.col(quoted(name)).alias(alias) for alias, name in aliases.items()),
        # Stored structs have nullable fields. Casting inside the join would lose the partitioning.
        key.cast(lookup.schema["key"].dataType).alias("key"),
        (F.lit(0) if spread_by is None else spread_by).alias("spread"),
    )
    if once:
        sort_cols = (
            F.col(alias).cast("string")
            for alias, name in aliases.items()
            if name != "text"
        )
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(*sort_cols))
        keyed = keyed.withColumn("place", row_number).where("place = 1")
    values = F.struct(*(name for name in lookup.columns if name != "key"))
    joined = join_dimension(
        keyed,
        lookup.select("key", values.alias("found")),
        "key",
        how,
        spread_by=None if spread_by is None else "spread",
        may_broadcast=may_broadcast,
    )
    restored = joined.select(
        *(F.col(alias).alias(name) for alias, name in aliases.items()),
        F.col("found").alias(match_col),
    )
    return restored, F.col(match_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` reads it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def merge_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive spans for which `should_merge(previous, current)` is true.

    `spans` is a sorted array of structs with `start` and `end`. A merged span takes `end` from its
    last span and all other fields from its first.
    """

    def merge(spans: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~F.coalesce(
                should_merge(F.get(spans, i - 1), F.get(spans, i)), F.lit(False)
            )

        first_spans = F.filter(spans, lambda _, i: is_boundary(i))
        last_spans = F.filter(spans, lambda _, i: is_boundary(i + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last.end),
        )

    return bind_once(spans, merge)
