"""Helpers for building small report tables and profiling whole tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from examlake.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Embed a few rows in the plan as a local relation, so reading them needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def prepend_literal_columns(df: DataFrame, **literals: str | int) -> DataFrame:
    """Prepend literal string or bigint columns to `df`."""
    literal_cols = [
        F.lit(value).cast("bigint" if isinstance(value, int) else "string").alias(name)
        for name, value in literals.items()
    ]
    return df.select(*literal_cols, "*")


def sum_or_zero(expression: str) -> Column:
    """Return the bigint sum of a SQL expression, or 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({expression}), 0L)")


def aggregate_reports(
    df: DataFrame, reports: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one row per report in a single pass. A report maps column names to SQL aggregates.

    Aggregating once and then unpivoting avoids replicating the input for each report. Without `by`,
    every report produces a row even if the input is empty.
    """
    structs = (
        ", ".join(f"'{name}', {sql}" for name, sql in report.items())
        for report in reports
    )
    array_items = ", ".join(f"named_struct({fields})" for fields in structs)
    aggregated_df = df.groupBy(*by).agg(F.expr(f"array({array_items}) AS _reports"))
    return aggregated_df.selectExpr(*by, "inline(_reports)")


def match_count(df: DataFrame) -> DataFrame:
    """Return one row with the row count of `df` as `linhas`."""
    return df.selectExpr("count(*) AS linhas")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name (`tabela`) and row count (`linhas`) of each table, including empty ones."""
    return union_all(
        prepend_literal_columns(match_count(df), tabela=name)
        for name, df in tables.items()
    )


def _null_count_expr(df: DataFrame) -> str:
    return " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)


def size_profile(df: DataFrame) -> DataFrame:
    """Return one row with the row count (`linhas`) and the null value count (`null_cells`)."""
    return df.agg(
        F.count("*").alias("linhas"),
        sum_or_zero(_null_count_expr(df)).alias("null_cells"),
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return the `size_profile` metrics plus a `distinct_rows` count, treating nulls as equal."""
    distinct_df = df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return distinct_df.agg(
        sum_or_zero("_copies").alias("linhas"),
        F.count("*").alias("distinct_rows"),
        sum_or_zero(f"_copies * ({_null_count_expr(df)})").alias("null_cells"),
    )
