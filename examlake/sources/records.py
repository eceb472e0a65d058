"""Parse delimited text into numbered records in one parallel scan, without shuffling the text.

Usually each line is one record, so lines are parsed and staged as they are read, while an observed
metric detects any line that ends inside quotes. If one does, `examlake.sources.splits` assembles
multiline records within each split instead, and only fragments at the boundaries are shuffled.

In both cases, a record's number is its position in its split plus the records in earlier splits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import dropwhile, takewhile

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from examlake.operators.ordering import sum_before
from examlake.session import ObservedMetrics, Stage, materialize
from examlake.sources.splits import FRAGMENTS_DDL, cut_splits

# Without a limit, a stray quote closed by a later one would merge all records between them.
MAX_RECORD_LINES_SETTING = "spark.examlake.maxRecordLines"
_DEFAULT_MAX_RECORD_LINES = 10_000
# Per-split statistics are only a few numbers. The default limit covers 256 TiB of text.
MAX_BROADCAST_SPLITS_SETTING = "spark.examlake.maxBroadcastSplits"
_DEFAULT_MAX_BROADCAST_SPLITS = 1 << 21
_HEADER_PEEK_LINES = 200

# An opening quote must start its field. Inside a quoted field, quotes are escaped by doubling.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^;]*+;)*+{_QUOTED_FIELD_PATTERN}\z'
)
_SPLIT_COLUMNS = ["_file", "_split"]
_SPLIT_KEY_EXPR = "xxhash64(_file, _split) AS _key"
# Positions depend on the scan plan, so they are materialized once, together with the records.
_POSITION_EXPR = "monotonically_increasing_id() AS _place"
_HEADER_MISMATCH_EXPR = (
    "max(IF(_headers = 1 AND NOT _is_header, _file, NULL)) AS other_header"
)

# Replaces the `record` column with the parsed fields to store, named `_c0`, `_c1` and so on.
RecordParser = Callable[[DataFrame], DataFrame]


class MalformedTextError(ValueError):
    """Raised when delimited text can't be parsed into records with consistent columns."""


class UnclosedQuoteError(MalformedTextError):
    """Raised when a quote is still open at end of file or after `MAX_RECORD_LINES_SETTING` lines."""


def _ends_in_quotes(starts_in_quotes: bool) -> Column:
    line = F.concat(F.lit('"' * starts_in_quotes), "line")
    return F.when(
        F.col("line").contains('"'), line.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).otherwise(starts_in_quotes)


def count_fields(record: Column) -> Column:
    """Count the fields in a record, ignoring delimiters inside quotes."""
    unquoted = F.regexp_replace(record, rf'(?<![^;]){_QUOTED_FIELD_PATTERN}"', "")
    stripped = F.when(record.contains('"'), unquoted).otherwise(record)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(";"))) + 1
    ).cast("long")


def _split_sort_key() -> Column:
    """Build a natural sort key for splits, so that `part-9` sorts before `part-10`."""
    padded_digits = r"regexp_replace(_file, r'(\d+)', repeat('0', 20) || '$1')"
    return F.struct(
        F.expr(rf"regexp_replace({padded_digits}, r'0*(\d{{20}})', '$1')"),
        *_SPLIT_COLUMNS,
    )


def _extract_first_record(lines: Sequence[Row]) -> str | None:
    """Return the first record in the files' leading lines, or None if it is missing or incomplete."""
    lines, in_quotes = list(dropwhile(lambda row: not row["_filled"], lines)), False
    for i, row in enumerate(
        takewhile(lambda row: row["_file"] == lines[0]["_file"], lines)
    ):
        if not (in_quotes := row[f"_after_{in_quotes:d}"]):
            return "\n".join(row.line for row in lines[: i + 1])
    return None


def _with_initial_quote_state(splits: DataFrame) -> DataFrame:
    """Add `_inside`, the actual quote state at each split's start, from the `_after_*` end states."""
    file_window = Window.partitionBy("_file").orderBy("_split")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    toggle_parity = (
        F.count_if(F.expr("_after_0 AND NOT _after_1")).over(running_window) % 2 == 1
    )
    reset_state = F.last(
        F.expr("IF(_after_0 = _after_1, _after_0 != _flipped, NULL)"), True
    ).over(running_window)
    return (
        splits.withColumn("_flipped", toggle_parity)
        .withColumn(
            "_after", F.coalesce(reset_state, F.lit(False)) != F.col("_flipped")
        )
        .withColumn("_inside", F.lag("_after", 1, False).over(file_window))
    )


class DelimitedText:
    """Reader for a delimited text file, or a folder of part files that share the same header.

    LF, CRLF and a lone CR each end a line, and are normalized to LF inside quotes. Blank lines
    between records are skipped. Input that would shift columns or records raises `MalformedTextError`.
    """

    def __init__(
        self, spark: SparkSession, path: str, encoding: str, has_header: bool
    ) -> None:
        self._spark, self._has_header = spark, has_header
        self._max_lines = int(
            spark.conf.get(MAX_RECORD_LINES_SETTING, str(_DEFAULT_MAX_RECORD_LINES))
        )
        is_utf8 = encoding.upper().replace("-", "") == "UTF8"
        line = (
            F.col("value")
            if is_utf8
            else F.decode(F.col("value").cast("binary"), encoding)
        )
        lines = spark.read.text(str(path)).select(
            line.alias("line"),
            F.expr("_metadata.file_path AS _file"),
            F.expr("_metadata.file_block_start AS _split"),
            F.expr(_POSITION_EXPR),
        )
        self._lines = lines.withColumns(
            {
                "_after_0": _ends_in_quotes(False),
                "_after_1": _ends_in_quotes(True),
                "_filled": F.expr(r"line >= '!' OR line RLIKE r'[^\x00-\x20]'"),
            }
        )

    @cached_property
    def _leading_lines(self) -> list[Row]:
        return self._lines.where("_split = 0").take(_HEADER_PEEK_LINES)

    @cached_property
    def header(self) -> str:
        """The header text, or an empty string if there is no header."""
        if not self._has_header:
            return ""
        if (first_record := _extract_first_record(self._leading_lines)) is None:
            lines = self._lines.orderBy(*_SPLIT_COLUMNS, "_place").take(self._max_lines)
            first_record = _extract_first_record(lines)
            non_blank = [row for row in lines if row["_filled"]]
            if first_record is None and non_blank:
                raise UnclosedQuoteError(
                    f"A quote in the header of {non_blank[0]['_file']} is open."
                )
        return first_record or ""

    def read(self, parse: RecordParser, stage: Stage = materialize) -> DataFrame:
        """Return each record's 1-based `number` in file order and the fields produced by `parse`.

        The fields are passed to `stage` as the text is scanned. A second scan is needed only if
        the first quoted line break occurs after the leading lines.
        """
        if not any(row["_after_0"] for row in self._leading_lines):
            observation = ObservedMetrics("any(_open) AS open")
            lines = stage(parse(self._one_record_per_line()), "lines", observation)
            if not observation.read(lines)["open"]:
                splits = self._shared(self._line_splits(lines), "line-splits", stage)
                number_in_split = F.expr("_place - _first + 1")
                return self._numbered(
                    lines.join(splits, "_key").withColumn("_count", number_in_split)
                )
        return self._joined_records(parse, stage)

    def count(self) -> int:
        """Count the records. Without multiline records, this takes one scan and stages nothing."""
        if not any(row["_after_0"] for row in self._leading_lines):
            splits = self._line_splits(self._one_record_per_line())
            totals = splits.selectExpr(
                "sum(_rows)", "any(_open) AS open", _HEADER_MISMATCH_EXPR
            ).first()
            if not totals.open:
                self._check_headers(totals.other_header)
                return totals[0] or 0
        return self._joined_records(lambda df: df.drop("record"), materialize).count()

    def _is_header(self) -> Column:
        header = F.lit(self.header)
        same_length = F.octet_length("record") == F.octet_length(header)
        return same_length & (F.lower("record") == F.lower(header))

    @staticmethod
    def _check_headers(mismatched_file: str | None) -> None:
        if mismatched_file:
            raise MalformedTextError(
                f"{mismatched_file} and another part have different headers."
            )

    def _one_record_per_line(self) -> DataFrame:
        columns = (
            "line AS record",
            "_after_0 AS _open",
            *_SPLIT_COLUMNS,
            _SPLIT_KEY_EXPR,
            _POSITION_EXPR,
        )
        records = self._lines.where("_filled").selectExpr(*columns)
        return records.withColumn("_is_header", self._is_header())

    def _line_splits(self, lines: DataFrame) -> DataFrame:
        split_stats = lines.groupBy(*_SPLIT_COLUMNS).agg(
            F.expr("count(*) AS _records"),
            F.expr("min(_place) AS _first"),
            F.expr("min_by(_is_header, _place) AS _is_header"),
            F.expr("any(_open) AS _open"),
        )
        return self._with_offsets(split_stats)

    def _piece_splits(self, fragments: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(sql)
            for state in (0, 1)
            for sql in (
                f"coalesce(max(_count_{state}), 0) AS _records_{state}",
                f"every(IF(_count_{state} = 1, _is_header, NULL)) AS _is_header_{state}",
                f"max_by(_open, IF(_count_{state} >= 0, _place, NULL)) IS TRUE AS _after_{state}",
            )
        )
        split_stats = _with_initial_quote_state(
            fragments.groupBy(*_SPLIT_COLUMNS).agg(*agg_exprs)
        ).selectExpr(
            *_SPLIT_COLUMNS,
            "_inside",
            *(
                f"IF(_inside, {name}_1, {name}_0) AS {name}"
                for name in ("_records", "_is_header")
            ),
        )
        return self._with_offsets(split_stats)

    def _with_offsets(self, splits: DataFrame) -> DataFrame:
        """Add each split's record offsets: `_in_file` (header included) and `_start` (global)."""
        contains_header = f"{self._has_header} AND _in_file = 0 AND _records > 0"
        return (
            splits.withColumn("_in_file", sum_before("_records", "_split", ["_file"]))
            .selectExpr(
                "*",
                f"int({contains_header}) AS _headers",
                "_records - _headers AS _rows",
            )
            .withColumn(
                "_start", sum_before("_rows", _split_sort_key()) - F.col("_headers")
            )
        )

    def _shared(self, splits: DataFrame, label: str, stage: Stage) -> DataFrame:
        """Stage and validate split statistics, add the join key `_key`, and broadcast if small."""
        observation = ObservedMetrics("count(*) AS splits", _HEADER_MISMATCH_EXPR)
        staged_df = stage(splits, label, observation)
        metrics = observation.read(staged_df)
        self._check_headers(metrics["other_header"])
        keyed_df = staged_df.selectExpr("*", _SPLIT_KEY_EXPR).drop(
            *_SPLIT_COLUMNS, "_is_header", "_open"
        )
        broadcast_limit = int(
            self._spark.conf.get(
                MAX_BROADCAST_SPLITS_SETTING, str(_DEFAULT_MAX_BROADCAST_SPLITS)
            )
        )
        return (
            F.broadcast(keyed_df) if metrics["splits"] <= broadcast_limit else keyed_df
        )

    def _numbered(self, records: DataFrame) -> DataFrame:
        fields = (name for name in records.columns if name.removeprefix("_c").isdigit())
        data_records = records.where(f"_in_file + _count > {self._has_header:d}")
        return data_records.selectExpr("_start + _count AS number", *fields)

    def _joined_records(self, parse: RecordParser, stage: Stage) -> DataFrame:
        raw_fragments = self._lines.mapInArrow(
            partial(cut_splits, max_lines=self._max_lines), FRAGMENTS_DDL
        )
        keyed_df = raw_fragments.selectExpr("*", _SPLIT_KEY_EXPR).withColumn(
            "_is_header", self._is_header()
        )
        # The limit determines which fragments are too long, so a run with another limit can't reuse them.
        label = f"records-of-{self._max_lines}-lines"
        staged_df = stage(parse(keyed_df), label)
        splits = self._shared(self._piece_splits(staged_df), f"{label}-splits", stage)
        number_in_split = F.expr("IF(_inside, _count_1, _count_0)")
        fragments = staged_df.join(splits, "_key").withColumn("_count", number_in_split)

        observation = ObservedMetrics(
            "max(IF(_open, _file, NULL)) AS unclosed",
            f"max(IF(_lines > {self._max_lines}, _file, NULL)) AS overlong",
            _HEADER_MISMATCH_EXPR,
        )
        boundary_records = stage(
            parse(self._mended(fragments)), f"{label}-edges", observation
        )
        errors = observation.read(boundary_records)
        if file := errors["unclosed"]:
            raise UnclosedQuoteError(f"A quote in {file} is never closed.")
        if file := errors["overlong"]:
            raise UnclosedQuoteError(
                f"A quote in {file} is open for over {self._max_lines} lines."
            )
        self._check_headers(errors["other_header"])
        return self._numbered(fragments.where("_whole")).union(
            self._numbered(boundary_records)
        )

    def _mended(self, fragments: DataFrame) -> DataFrame:
        """Reassemble records that span split or batch boundaries. Overlong records stay empty."""
        fragment_expr = (
            f"IF(_total <= {self._max_lines}, struct(_split, _place, fragment), NULL)"
        )
        return (
            fragments.where("NOT _whole AND _count IS NOT NULL")
            .selectExpr("*", "_in_file + _count AS _record")
            .selectExpr("*", "sum(_lines) OVER (PARTITION BY _file, _record) AS _total")
            .groupBy("_file", "_record")
            .agg(
                F.expr("min(_start + _count) AS _start"),
                F.expr("sum(_lines) AS _lines"),
                F.expr("every(_open) AS _open"),
                F.expr(
                    f"sort_array(collect_list({fragment_expr})).fragment AS _fragments"
                ),
            )
            .selectExpr(
                "* EXCEPT (_record, _fragments)",
                "_record AS _in_file",
                "0 AS _count",
                f"int({self._has_header} AND _record = 1) AS _headers",
                r"array_join(_fragments, '\n') AS record",
            )
            .withColumn("_is_header", self._is_header())
        )
