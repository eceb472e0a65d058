"""Validate a flat export against the model's constraints before normalising it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examlake.ingest.flat import DIMENSIONS, flat_columns
from examlake.operators.summaries import prepend_literal_columns, union_all
from examlake.quality.rules import count_duplicate_keys, count_violations, not_null_rule
from examlake.schema import FLAT, STUDENT


def check_keys(flat_df: DataFrame) -> DataFrame:
    """Count the duplicate keys for each target table.

    Dimension attributes are expected to repeat for each student, so only conflicting values are
    violations. Each student should appear once, so exact duplicates are violations too.
    """
    candidates = {STUDENT.name: ("co_estudante", flat_df)}
    for table in DIMENSIONS:
        candidates[table.name] = (
            table.key[0],
            flat_df.selectExpr(flat_columns(table)).distinct(),
        )
    return union_all(
        prepend_literal_columns(
            count_duplicate_keys(df, [key]), tabela=table_name, coluna=key
        )
        for table_name, (key, df) in candidates.items()
    )


def check_required(flat_df: DataFrame) -> DataFrame:
    """Count nulls per required column, checking a dimension only where its key is not null."""
    rules = [
        not_null_rule(STUDENT.name, name)
        for name in STUDENT.not_null
        if name in FLAT.types
    ]
    for table in DIMENSIONS:
        rules += [
            not_null_rule(table.name, flat_name, applies=f"{table.key[0]} IS NOT NULL")
            for name, flat_name in zip(table.columns, flat_columns(table))
            if name in table.not_null and name not in table.key
        ]
    return count_violations(flat_df, rules).drop("regra")
