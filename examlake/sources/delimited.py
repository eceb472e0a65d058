"""Read `;`-delimited microdata.

A path may be a single file or a directory of part files that all have the same header. Large files
are split across tasks, even when quoted fields contain line breaks.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.numbers import raw_integer, raw_real
from examlake.functions.text import quoted
from examlake.schema import FLAT, NAME_SHEET, require_columns
from examlake.session import Stage, materialize
from examlake.sources.records import DelimitedText, count_fields

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Quotes are escaped by doubling. By default, Spark also treats NUL as an escape character.
_CSV_OPTIONS = {"sep": ";", "escape": '"', "charToEscapeQuoteEscaping": '"'}


def _parse_fields(places: Iterable[int], records: DataFrame) -> DataFrame:
    """Replace `record` with its fields at the indices `places`. Unquoted records are just split."""
    places = sorted(set(places))
    schema = ", ".join(f"_c{i} string" for i in range(max(places, default=0) + 1))
    has_quotes = F.col("record").contains('"')
    parsed_columns = {
        "_plain": F.when(~has_quotes, F.split("record", _CSV_OPTIONS["sep"])),
        "_quoted": F.when(has_quotes, F.from_csv("record", schema, _CSV_OPTIONS)),
    }
    return records.withColumns(parsed_columns).selectExpr(
        "* EXCEPT (record, _plain, _quoted)",
        *(f"coalesce(get(_plain, {i}), _quoted._c{i}, '') AS _c{i}" for i in places),
    )


def get_column_indices(source: DelimitedText) -> dict[str, int]:
    """Map each header name, stripped and lowercased, to its column index."""
    names = next(
        csv.reader(
            [source.header.lstrip(_BYTE_ORDER_MARK)], delimiter=_CSV_OPTIONS["sep"]
        )
    )
    return {name.strip().lower(): i for i, name in enumerate(names)}


def read_microdata(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    encoding: str = "UTF-8",
    number: str | None = None,
    stage: Stage = materialize,
    multiline: bool = True,
    readers: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Read `columns` (default: all) as raw strings, matching header names in any order or case.

    A byte order mark and blank lines are skipped, empty fields are read as empty strings, and
    quoted line breaks are normalized to LF. A part file with a mismatched header or an unterminated
    quote fails the read instead of shifting columns or records.

    If `number` is set, a leading column of that name holds the 1-based record number in file order.
    The input is scanned once and materialized with `stage`. If you don't need record numbers and no
    field contains a line break, disable `multiline` to read one record per line without staging.

    `readers` maps columns to parsers applied in the same scan; each takes the input column's name.
    """
    source = DelimitedText(spark, path, encoding, has_header=True)
    column_indices = get_column_indices(source)
    selected = list(column_indices) if columns is None else columns
    require_columns(str(path), column_indices, selected)
    raw_names = {name: f"_c{column_indices[name]}" for name in selected}
    typed_columns = {
        raw_names[name]: parse(raw_names[name])
        for name, parse in (readers or {}).items()
    }
    if multiline or number:
        selected_indices = [column_indices[name] for name in selected]
        parsed_df = source.read(
            lambda records: _parse_fields(selected_indices, records).withColumns(
                typed_columns
            ),
            stage,
        )
    else:
        reader = spark.read.options(**_CSV_OPTIONS, encoding=encoding)
        raw_df = reader.csv(str(path), header=True, enforceSchema=False)
        positional_df = raw_df.toDF(*(f"_c{i}" for i in range(len(raw_df.columns))))
        parsed_df = positional_df.fillna("").withColumns(typed_columns)
    number_exprs = [f"number AS {number}"] if number else []
    return parsed_df.selectExpr(
        *number_exprs, *(f"{raw_names[name]} AS {quoted(name)}" for name in selected)
    )


def ragged_records(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Find records whose field count differs from the header's, which a read would pad or truncate.

    Returns `record_no`, the counts `fields` and `header_fields`, and the raw `record`. Too few
    fields indicate a truncated record; too many, an unquoted delimiter. Raw text is staged only for
    these malformed records.
    """
    source = DelimitedText(spark, path, encoding, has_header=True)
    expected_count = count_fields(F.lit(source.header.lstrip(_BYTE_ORDER_MARK)))

    def flag_ragged_records(records: DataFrame) -> DataFrame:
        counts_df = records.withColumn("_c0", count_fields(F.col("record")))
        ragged_record = F.when(F.col("_c0") != expected_count, F.col("record"))
        return counts_df.withColumn("_c1", ragged_record).drop("record")

    ragged_df = (
        source.read(flag_ragged_records)
        .where("_c1 IS NOT NULL")
        .select("number", "_c0", expected_count, "_c1")
    )
    return ragged_df.toDF("record_no", "fields", "header_fields", "record")


def read_name_sheet(
    spark: SparkSession, path: str, encoding: str = "UTF-8", stage: Stage = materialize
) -> DataFrame:
    """Read a delimited export of the place name sheet: codes in column B, names in column C."""
    source = DelimitedText(spark, path, encoding, has_header=False)
    parsed_df = source.read(partial(_parse_fields, (1, 2)), stage)
    return parsed_df.replace("", None).toDF(NAME_SHEET.order, *NAME_SHEET.fields)


def read_flat_file(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", multiline: bool = True
) -> DataFrame:
    """Read the one-row-per-student export with its 36-column schema; empty fields become null."""
    parsers_by_type = {
        "bigint": raw_integer,
        "double": raw_real,
        "string": lambda name: F.expr(f"nullif({name}, '')"),
    }
    parsers = {name: parsers_by_type[sql_type] for name, sql_type in FLAT.types.items()}
    return read_microdata(
        spark, path, FLAT.columns, encoding, multiline=multiline, readers=parsers
    )
