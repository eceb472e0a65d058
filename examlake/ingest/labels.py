"""Decode categorical columns using the labels in the release's code list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.text import blank_to_null
from examlake.operators.dedupe import last_per_key
from examlake.operators.joins import join_dimension_chain, lookup_with_default
from examlake.schema import CODE_LABELS
from examlake.sources.tables import Tables

CODED_COLUMNS = (
    "tp_inscricao",
    "tp_sexo",
    "co_turno_grad",
    "tp_pr_ger",
    "co_categad",
    "co_orgacad",
)


def _label_key(column_name: Column, code: Column) -> Column:
    return F.struct(column_name.alias("variavel"), code.alias("codigo"))


def _build_label_lookup(code_labels: DataFrame) -> DataFrame:
    cleaned = code_labels.withColumns(
        {name: blank_to_null(name) for name in CODE_LABELS.fields}
    )
    keyed = cleaned.dropna().withColumn(
        "_entry", _label_key(F.lower("variavel"), F.col("codigo"))
    )
    return last_per_key(keyed, "_entry", ["rotulo"], "row_no")


def decode_categories(
    df: DataFrame, code_labels: DataFrame, columns: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Add a `<column>_rotulo` label per coded column: `N/D` for unknown codes, null for blanks.

    Codes are compared as trimmed strings, and the last label listed for a code is used. All columns
    join to the same lookup table on the same key, so Spark builds and broadcasts it once.
    """
    label_lookup = _build_label_lookup(code_labels)
    dtypes = dict(df.dtypes)
    for name in columns:
        code = (
            blank_to_null(name)
            if dtypes[name] == "string"
            else F.expr(f"string({name})")
        )
        keyed = df.withColumn("_entry", _label_key(F.lit(name), code))
        joined = lookup_with_default(
            keyed, label_lookup, "_entry", "rotulo", spread_by=spread_by
        )
        df = joined.selectExpr(
            "* EXCEPT (_entry, rotulo)",
            f"IF(_entry.codigo IS NULL, NULL, rotulo) AS {name}_rotulo",
        )
    return df


def label_students(model: Tables, code_labels: DataFrame) -> DataFrame:
    """Return the labels for the coded attributes of each student and their institution."""
    join_chain = {"co_curso": model["curso"], "co_ies": model["ies"]}
    students = join_dimension_chain(
        model["estudante"], join_chain, "left", spread_by="co_estudante"
    )
    decoded = decode_categories(
        students, code_labels, CODED_COLUMNS, spread_by="co_estudante"
    )
    return decoded.selectExpr(
        "co_estudante", *(f"{name}_rotulo" for name in CODED_COLUMNS)
    )
