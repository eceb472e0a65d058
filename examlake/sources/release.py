"""Discover, validate and read the files of an extracted release."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from fnmatch import fnmatchcase
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.summaries import (
    prepend_literal_columns,
    create_inline_table,
    union_all,
)
from examlake.schema import NAME_SHEET, RAW_COURSES, RAW_ITEMS, RAW_RESULTS, RELEASE
from examlake.session import Stage, materialize, run_concurrently
from examlake.sources.delimited import (
    get_column_indices,
    ragged_records,
    read_microdata,
    read_name_sheet,
)
from examlake.sources.files import (
    Location,
    fingerprint,
    compute_listing_digest,
    escape_glob,
)
from examlake.sources.records import DelimitedText
from examlake.sources.store import NothingPublishedError, TableStore, open_tables
from examlake.sources.tables import Tables
from examlake.sources.workbook import read_workbook_names

# Lowercase glob patterns for a release's files, where `*` matches the exam and year.
FILE_NAMES = {
    "courses": "microdados*_arq1.txt",
    "results": "microdados*_arq3.txt",
    "items": "microdados*_parametros_itens.txt",
    "names": "munic?pios.csv",
    "dictionary": "dicion*.xlsx",
}

DATA_FILES = {"courses": RAW_COURSES, "results": RAW_RESULTS, "items": RAW_ITEMS}


class ReleaseError(ValueError):
    """Raised when a folder doesn't contain exactly one release."""


def _classify_file(name: str) -> str | None:
    """Return the kind of release file that `name` matches, or None."""
    kinds = (
        kind
        for kind, pattern in FILE_NAMES.items()
        if fnmatchcase(name.lower(), pattern)
    )
    return next(kinds, None)


class ReleaseFolder:
    """A release's three data files and optional place names, found recursively under a folder.

    A data file may be a single file or a folder of part files with the same name. Place names come
    from a delimited export of their sheet if present, otherwise from the first Excel data dictionary.
    """

    def __init__(
        self, spark: SparkSession, folder: str, encoding: str = "UTF-8"
    ) -> None:
        self._spark = spark
        self._encoding = encoding
        self._paths: dict[str, str] = {}
        root = Location(spark, folder)
        self._files = list(root.find(_classify_file))
        for file in self._files:
            kind, path = _classify_file(file.path.rpartition("/")[2]), escape_glob(
                file.path
            )
            if self._paths.setdefault(kind, path) != path and kind in DATA_FILES:
                raise ReleaseError(f"Two {kind} files: {self._paths[kind]} and {path}")
        missing_files = [
            f"{kind} ({FILE_NAMES[kind]})"
            for kind in DATA_FILES
            if kind not in self._paths
        ]
        if missing_files:
            raise ReleaseError(
                f"{root.path} lacks the files: {', '.join(missing_files)}"
            )

    @cached_property
    def fingerprint(self) -> str:
        """A fingerprint that changes when any release file changes."""
        return fingerprint(
            compute_listing_digest(self._spark, self._files), self._encoding
        )

    def read(self, stage: Stage = materialize) -> Tables:
        """Read the release as raw tables, parsing each file once and storing it through `stage`.

        Records are numbered during parsing, so `file_pos` and `record_id` both hold the record number.
        """

        def make_prefixed_stage(kind: str) -> Stage:
            return lambda df, label, observation=None: stage(
                df, f"{kind}-{label}", observation
            )

        def load_data_file(kind: str) -> DataFrame:
            path = self._paths[kind]
            fields = DATA_FILES[kind].fields
            records = read_microdata(
                self._spark,
                path,
                fields,
                self._encoding,
                "file_pos",
                make_prefixed_stage(kind),
            )
            return records.selectExpr("*", "file_pos AS record_id")

        def load_name_sheet() -> DataFrame:
            path = self._paths["names"]
            return read_name_sheet(
                self._spark, path, self._encoding, make_prefixed_stage("names")
            )

        loaders = {
            table.name: partial(load_data_file, kind)
            for kind, table in DATA_FILES.items()
        }
        if "names" in self._paths:
            loaders[NAME_SHEET.name] = load_name_sheet
        elif "dictionary" in self._paths:
            names_df = read_workbook_names(self._spark, self._paths["dictionary"])
            loaders[NAME_SHEET.name] = partial(stage, names_df, "names")
        return run_concurrently(self._spark, lambda name: loaders[name](), loaders)

    def validate(self, expected_records: Mapping[str, int | None]) -> DataFrame:
        """Return one row per data file with its record count, missing columns and `passed` flag.

        A file without an expected record count is validated on its header only.
        """

        def validate_file(kind: str) -> tuple:
            reader = DelimitedText(
                self._spark, self._paths[kind], self._encoding, has_header=True
            )
            header = get_column_indices(reader)
            record_count = reader.count()
            expected_count = expected_records.get(kind)
            missing_columns = sorted(set(DATA_FILES[kind].fields) - set(header))
            passed = not missing_columns and expected_count in (None, record_count)
            return (
                kind,
                record_count,
                expected_count,
                len(header),
                ",".join(missing_columns),
                passed,
            )

        ddl = (
            "arquivo string, records bigint, expected_records bigint, header_columns bigint, "
            "missing_columns string, passed boolean"
        )
        return create_inline_table(
            self._spark,
            run_concurrently(self._spark, validate_file, DATA_FILES).values(),
            ddl,
        )

    def ragged_records(self) -> DataFrame:
        """Return records with too few or too many fields, labeled by data file in `arquivo`."""

        def find_ragged_records(kind: str) -> DataFrame:
            ragged_df = ragged_records(self._spark, self._paths[kind], self._encoding)
            return prepend_literal_columns(ragged_df, arquivo=kind)

        return union_all(
            run_concurrently(self._spark, find_ragged_records, DATA_FILES).values()
        )


class ReleaseTables:
    """A release whose files have already been converted to raw Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = open_tables(spark, folder)
        self._store = TableStore(spark, folder)

    @cached_property
    def fingerprint(self) -> str:
        """A fingerprint that changes when any raw table changes."""
        parquet_paths = (self._store.root / f"{name}.parquet" for name in RELEASE)
        return fingerprint(
            self._store.current()
            or compute_listing_digest(self._store.spark, parquet_paths)
        )

    def read(self, stage: Stage = materialize) -> Tables:
        """Return the raw tables. They are already columnar and ordered, so `stage` is unused."""
        return self._tables


def open_release(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> ReleaseFolder | ReleaseTables:
    """Open the release in a folder from its raw tables, falling back to its delimited files."""
    with suppress(NothingPublishedError):
        parquet_release = ReleaseTables(spark, folder)
        if RAW_RESULTS.name in parquet_release.read():
            return parquet_release
    return ReleaseFolder(spark, folder, encoding)
