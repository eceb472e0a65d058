"""Run user-supplied SQL against the stored tables."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from importlib.resources import files
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.summaries import (
    distinct_profile,
    prepend_literal_columns,
    union_all,
)
from examlake.sources.archive import open_all_tables
from examlake.sources.files import Location
from examlake.sources.store import Draft, TableStore, open_output_store
from examlake.sources.tables import Tables

_BUNDLED_SQL_DIR = files(__package__) / "sql"
STANDARD_LISTINGS = (_BUNDLED_SQL_DIR / "standard_listings.sql").read_text("utf-8")
HIGH_SCORERS_BY_STATE = (_BUNDLED_SQL_DIR / "high_scorers_by_state.sql").read_text(
    "utf-8"
)

# Semicolons inside comments or quoted text do not terminate a statement.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)

# Temporary views are session-scoped, so concurrent calls must be serialised.
_TEMP_VIEW_LOCK = RLock()


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons, because Spark executes one statement at a time."""
    fragments = _STATEMENT.findall(script)
    return [
        text.strip()
        for text in fragments
        if re.sub(_COMMENT, "", text, flags=re.DOTALL).strip()
    ]


@contextmanager
def _scoped_temp_views(
    spark: SparkSession, tables: Tables, text: str
) -> Iterator[None]:
    """Register the tables referenced in `text` as temporary views for the duration of the block.

    On exit, all temporary views named in `text` are restored to their previous state. This also
    drops views created by a script, so one call's tables cannot leak into the next.
    """
    tokens = set(re.findall(r"\w+", text.lower()))
    catalog = spark._jsparkSession.sessionState().catalog()

    def get_referenced_views() -> set[str]:
        return tokens.intersection(catalog.getTempViewNames().mkString(" ").split())

    with _TEMP_VIEW_LOCK:
        original_views = {
            name: catalog.getRawTempView(name).get() for name in get_referenced_views()
        }
        try:
            for name in tables:
                if name.lower() in tokens:
                    catalog.dropTempView(name)
                    tables[name].createTempView(name)
            yield
        finally:
            for name in get_referenced_views():
                catalog.dropTempView(name)
            for name, view in original_views.items():
                catalog.createTempView(name, view, True)


def run_sql(
    spark: SparkSession, tables: Tables, sql: str, values: Sequence = ()
) -> DataFrame:
    """Run one query, binding `values` to its `?` placeholders to prevent SQL injection."""
    # A bound value can reference a table through `IDENTIFIER(?)`.
    with _scoped_temp_views(spark, tables, " ".join([sql, *map(str, values)])):
        return spark.sql(sql, args=list(values) or None)


def _with_unique_names(df: DataFrame) -> DataFrame:
    """Add suffixes to duplicate column names, which a join can produce but Parquet can't store."""
    unique_names: list[str] = []
    for column in df.columns:
        name, suffix = column, 1
        while name.lower() in map(str.lower, unique_names):
            suffix += 1
            name = f"{column}_{suffix}"
        unique_names.append(name)
    return df.toDF(*unique_names)


def run_script(store: TableStore, tables: Tables, script: str) -> dict[int, DataFrame]:
    """Run the statements in order and publish each result as `consulta_<number>`.

    Statements without a result set, such as `CREATE TEMP VIEW`, are numbered but write no table.
    """
    draft, results = Draft(store), {}
    with _scoped_temp_views(store.spark, tables, script):
        for number, statement in enumerate(split_statements(script), start=1):
            result_df = store.spark.sql(statement)
            if result_df.columns:
                results[number] = draft.write(
                    f"consulta_{number}", _with_unique_names(result_df)
                )
    if not results:
        raise ValueError("The script holds no query.")
    draft.publish()
    return results


def run_sql_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Run the SQL file at `script` (default: the standard listings); return each result's size."""
    script_text = (
        STANDARD_LISTINGS if script is None else Location(spark, script).read_text()
    )
    store = open_output_store(spark, output_dir, "script")
    results = run_script(store, open_all_tables(spark, data_dir), script_text)
    return union_all(
        prepend_literal_columns(distinct_profile(df), consulta=number)
        for number, df in results.items()
    )


def run_parameterised_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str | None = None,
    values: list | None = None,
) -> DataFrame:
    """Run a query with `?` placeholders (default: south-east students scoring 70+, by state)."""
    if sql is None:
        sql = HIGH_SCORERS_BY_STATE
        values = values or ["Sudeste", 70]
    return run_sql(spark, open_all_tables(spark, data_dir), sql, values or ())
