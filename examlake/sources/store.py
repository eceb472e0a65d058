"""Publish multiple Parquet tables atomically.

Overwriting tables in place would expose a partially written model whenever a job fails. Instead,
each job writes to a new version folder and adds a manifest as its last step::

    model/v00000001-3fa85f64/uf/ ... _MANIFEST.json    visible to readers
    model/v00000002-9c0e1b2d/notas/                    unfinished, ignored by readers

The current version is the latest one with a manifest. Nothing is overwritten or deleted;
`TableStore.unused_folders` lists what a retention job can delete.

Writers use optimistic concurrency control, and a version has at most one successor. Before writing
its manifest, a job claims the successor marker of its base version, so the second of two concurrent
jobs fails instead of causing a lost update. This is guaranteed where folder renames are atomic, as
on local disks and HDFS. On a plain object store, two simultaneous publishes can still both succeed.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable
from types import EllipsisType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.operators.dedupe import last_per_key
from examlake.operators.summaries import prepend_literal_columns, union_all
from examlake.schema import MODEL, RELEASE
from examlake.session import ObservedMetrics, Stage, run_concurrently, make_scratch_path
from examlake.sources.catalog import open_catalog_tables
from examlake.sources.files import Location, escape_glob
from examlake.sources.tables import LazyTables, Tables

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"

_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")
_MANIFEST_FILE = "_MANIFEST.json"
_JOB_FILE = "_JOB.json"
_ABANDONED = "_ABANDONED"
_SUCCESSOR = "_SUCCESSOR"
_STAGED_PREFIX = "staged-"


class NothingPublishedError(FileNotFoundError):
    """Raised when a folder contains no complete set of tables."""


class ConflictError(RuntimeError):
    """Raised when a concurrent job published first. None of this job's writes are visible."""


class TableStore:
    """A versioned set of tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.root = Location(spark, folder)

    def versions(self) -> list[str]:
        """Return the names of all version folders, newest first."""
        return [
            name
            for name in reversed(self.root.names())
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def current(self) -> str | None:
        """Return the latest published version, or None if there is none."""
        published = (
            name
            for name in self.versions()
            if (self.root / name / _MANIFEST_FILE).exists()
        )
        return next(published, None)

    def new_version(self) -> str:
        """Generate a version name that sorts after all existing versions."""
        latest = max(
            (int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self.versions()),
            default=0,
        )
        return f"v{latest + 1:08d}-{uuid.uuid4().hex[:8]}"

    def drafts(self) -> list[str]:
        """Return the unpublished versions newer than the current one, newest first."""
        current = self.current() or ""
        return [name for name in self.versions() if name > current]

    def unfinished(self) -> list[str]:
        """Return the `drafts` not marked as abandoned, whose jobs are running or were interrupted."""
        return [
            name
            for name in self.drafts()
            if not (self.root / name / _ABANDONED).exists()
        ]

    def job(self, version: str) -> dict:
        """Return the metadata recorded by the job that created a version, or an empty dict."""
        job_file = self.root / version / _JOB_FILE
        return json.loads(job_file.read_text()) if job_file.exists() else {}

    def manifest(self, version: str | None = None) -> dict:
        """Read the given or current version's manifest: `tables`, each with `folders` and `schema`."""
        version = version or self.current()
        if version is None:
            raise NothingPublishedError(
                f"{self.root.path} holds no complete set of tables."
            )
        return json.loads((self.root / version / _MANIFEST_FILE).read_text())

    def read(self) -> Tables:
        """Return a snapshot of the current tables that stays readable after later publishes."""
        return _open(self, self.manifest()["tables"])

    def replace(self, tables: Tables, batch: int | None = None) -> Tables:
        """Publish a new version containing only `tables`, and return the stored tables."""
        draft = Draft(self)
        draft.write_all(tables)
        return draft.publish(batch)

    def begin_with(self, build_tables: Callable[[Stage], Tables]) -> None:
        """Publish an initial version if none exists, never replacing one published concurrently."""
        if self.current() is None:
            draft = Draft(self, base=None)
            draft.write_all(build_tables(draft.stage))
            draft.publish()

    def unused_folders(self) -> list[str]:
        """Return the folders that neither the current version nor an unfinished job needs."""
        current = self.current() or ""
        entries = self.manifest(current)["tables"].values() if current else ()
        live_folders = {folder for entry in entries for folder in entry["folders"]}
        live_versions = {
            current,
            *(folder.partition("/")[0] for folder in live_folders),
        } - {""}
        unused = [
            name
            for name in set(self.versions()) - live_versions
            if name < current or (self.root / name / _ABANDONED).exists()
        ]
        for version in live_versions:
            subfolders = (
                name
                for name in (self.root / version).names()
                if not name.startswith("_")
            )
            unused += {f"{version}/{name}" for name in subfolders} - live_folders
        return sorted((self.root / folder).path for folder in unused)


class SingleWriterStore(TableStore):
    """A store for a single long-running writer that lists its folder once and caches the result.

    A stream adds one version per batch, so relisting them would make each batch slower.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._recent = super().versions()

    def versions(self) -> list[str]:
        return self._recent

    def new_version(self) -> str:
        current = self.current() or ""
        self._recent = [
            super().new_version(),
            *(name for name in self._recent if name >= current),
        ]
        return self._recent[0]


class Draft:
    """A version being written, invisible to readers until it is published.

    `inputs` is a fingerprint of the job's input data. If given, the draft reuses tables that
    unfinished drafts completed from the same inputs, so a restarted job only does the remaining work.
    It also records the job's `options`, which a restart can read through `TableStore.job`.
    With `keep_current`, existing tables that the draft doesn't write are inherited unchanged.

    The draft can only be published as the successor of `base`, which defaults to the current
    version. Pass the version that the job has already read instead, or None for an empty store.
    """

    def __init__(
        self,
        store: TableStore,
        inputs: str | None = None,
        *,
        options: dict | None = None,
        keep_current: bool = False,
        base: str | None | EllipsisType = ...,
    ) -> None:
        self.store = store
        self._base = store.current() if base is ... else base
        self._inherited = store.manifest(self._base)["tables"] if keep_current else {}
        self._entries = dict(self._inherited)
        self._version = store.new_version()
        self._attempts: list[str] = []
        self._job = {"inputs": inputs, **(options or {})}
        if inputs is not None:
            self._attempts = [
                v for v in store.unfinished() if store.job(v).get("inputs") == inputs
            ]
            (store.root / self._version / _JOB_FILE).write_text(
                json.dumps(self._job, indent=1)
            )

    def stored(self) -> Tables:
        """Return the inherited tables as they were when the draft was created."""
        return _open(self.store, self._inherited)

    def _save(
        self, name: str, df: DataFrame, observation: ObservedMetrics | None = None
    ) -> dict:
        attempt_paths = (f"{version}/{name}" for version in self._attempts)
        completed_paths = (
            path
            for path in attempt_paths
            if (self.store.root / path / "_SUCCESS").exists()
        )
        folder = next(completed_paths, None)
        if folder is None:
            folder = f"{self._version}/{name}"
            (observation.attach(df) if observation else df).write.parquet(
                (self.store.root / folder).path
            )
        else:
            log.info("Took over %s from an unfinished run.", folder)
        return {"folders": [folder], "schema": df.schema.jsonValue()}

    def stage(
        self, df: DataFrame, label: str, observation: ObservedMetrics | None = None
    ) -> DataFrame:
        """Stage an intermediate result that is reusable after a restart but hidden from readers."""
        return _scan(self.store, self._save(_STAGED_PREFIX + label, df, observation))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        self._entries[name] = self._save(name, df)
        return _scan(self.store, self._entries[name])

    def write_all(self, tables: Tables) -> None:
        """Write multiple tables concurrently."""
        entries = run_concurrently(
            self.store.spark, lambda name: self._save(name, tables[name]), tables
        )
        self._entries.update(entries)

    def write_and_count(self, tables: Tables) -> dict[str, int]:
        """Write tables like `write_all` and return the row counts observed during the writes."""

        def write_table(name: str) -> int:
            observation = ObservedMetrics("count(*) AS rows")
            entry = self._entries[name] = self._save(name, tables[name], observation)
            return observation.read(lambda: _scan(self.store, entry))["rows"]

        return run_concurrently(self.store.spark, write_table, tables)

    def append(self, name: str, df: DataFrame) -> None:
        """Append to a table, or create it. Existing files are kept; missing columns read as null."""
        old_entry = self._entries.get(name, {"folders": [], "schema": {"fields": []}})
        if "key" in old_entry:
            raise ValueError(
                f"{name} is patched by key, so rows can't just be added to it."
            )
        new_entry = self._save(name, df)
        fields = {
            f["name"]: f
            for entry in (old_entry, new_entry)
            for f in entry["schema"]["fields"]
        }
        self._entries[name] = {
            "folders": old_entry["folders"] + new_entry["folders"],
            "schema": new_entry["schema"] | {"fields": list(fields.values())},
        }

    def append_all(self, tables: Tables) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.store.spark, lambda name: self.append(name, tables[name]), tables
        )

    def remove_rows(self, name: str, condition: Column) -> tuple[int, int]:
        """Delete the rows matching `condition` and return the retained and deleted row counts.

        For a table built with `append`, only folders with both retained and deleted rows are rewritten.
        """
        entry = self._entries[name]
        should_delete = condition.eqNullSafe(True)
        if "key" in entry:
            raise ValueError(
                f"{name} is patched by key, so rows can't just be left out of it."
            )
        folder_dfs = {
            folder: _scan(self.store, {**entry, "folders": [folder]})
            for folder in entry["folders"]
        }
        agg_exprs = (
            F.count_if(~should_delete).alias("staying"),
            F.count_if(should_delete).alias("going"),
        )
        count_dfs = (
            prepend_literal_columns(df.agg(*agg_exprs), folder=folder)
            for folder, df in folder_dfs.items()
        )
        counts = union_all(count_dfs).collect()
        folders = [row.folder for row in counts if not row.going]
        rewrite_dfs = [
            folder_dfs[row.folder] for row in counts if row.going and row.staying
        ]
        if rewrite_dfs or not folders:
            folders += self._save(
                name,
                union_all(rewrite_dfs or folder_dfs.values()).where(~should_delete),
            )["folders"]
        self._entries[name] = {**entry, "folders": folders}
        return sum(row.staying for row in counts), sum(row.going for row in counts)

    def patch(self, name: str, df: DataFrame, key: str) -> None:
        """Upsert the rows of `df` by their unique `key`, with low write amplification.

        The rows form a merge-on-read layer that overrides older layers. It is compacted with
        preceding layers that are at most twice its size, which keeps the layer count logarithmic.
        """
        entry = self._entries[name]
        folders, size = list(entry["folders"]), df.count()
        sizes = list(entry.get("sizes") or [_scan(self.store, entry).count()])
        layers = [df]
        while sizes and sizes[-1] <= 2 * size:
            size += sizes.pop()
            layers.insert(0, _scan(self.store, {**entry, "folders": [folders.pop()]}))
        new_entry = self._save(name, _merge_layers(layers, key))
        self._entries[name] = new_entry | {
            "folders": folders + new_entry["folders"],
            "sizes": [*sizes, size],
            "key": key,
        }

    def abandon(self, reason: str) -> None:
        """Mark this version and interrupted attempts of the same job as abandoned, so none resumes."""
        matching_attempts = (
            version
            for version in self._attempts
            if self.store.job(version) == self._job
        )
        for version in (*matching_attempts, self._version):
            (self.store.root / version / _ABANDONED).write_text(reason)

    def publish(self, batch: int | None = None) -> Tables:
        """Commit this version as the current one and return its tables.

        A streaming job records its `batch` here, so the tables and its progress commit atomically.
        Raises `ConflictError` if the draft's base version already has another successor.
        """
        manifest = {
            "version": self._version,
            "tables": dict(self._entries),
            "batch": batch,
        }
        if (published_version := self.store.current()) == self._base:
            base = self.store.root / self._base if self._base else self.store.root
            successor_manifest = (base / _SUCCESSOR).claim(
                json.dumps(manifest, indent=1)
            )
            published_version = json.loads(successor_manifest)["version"]
            # Complete a competing job's commit too: one that stopped after its claim would block the store.
            (self.store.root / published_version / _MANIFEST_FILE).write_text(
                successor_manifest
            )
        if published_version != self._version:
            if self._job["inputs"] is None:
                self.abandon(f"{published_version} was published first.")
            raise ConflictError(
                f"A job that began {'later' if published_version > self._version else 'earlier'} has "
                f"published {published_version} in {self.store.root.path}. Run this one again."
            )
        log.info("Published %s in %s.", self._version, self.store.root.path)
        return _open(self.store, manifest["tables"])


def _open(store: TableStore, entries: dict[str, dict]) -> Tables:
    return LazyTables.of(entries, lambda name: _scan(store, entries[name]))


def _merge_layers(layers: list[DataFrame], key: str) -> DataFrame:
    if len(layers) == 1:
        return layers[0]
    columns = layers[0].columns
    union_df = union_all(
        df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layers)
    )
    return last_per_key(
        union_df, key, [c for c in columns if c != key], "_layer"
    ).select(columns)


def _scan(store: TableStore, entry: dict) -> DataFrame:
    paths = [escape_glob((store.root / folder).path) for folder in entry["folders"]]
    reader = store.spark.read.schema(StructType.fromJson(entry["schema"]))
    if "key" in entry:
        return _merge_layers([reader.parquet(path) for path in paths], entry["key"])
    return reader.parquet(*paths)


def open_output_store(
    spark: SparkSession, folder: str | None, label: str
) -> TableStore:
    """Open the store at `folder`, or a new one in the shared scratch folder if none is given."""
    return TableStore(spark, folder or make_scratch_path(spark, label))


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a folder's published tables, falling back to one table per `<name>.parquet`.

    Model and release tables are read with their declared schemas, which saves a job per table.
    Pass `catalog:<database>` instead of a folder to open the tables of a catalog database.
    """
    if str(folder).startswith(CATALOG_PREFIX):
        return open_catalog_tables(spark, folder.removeprefix(CATALOG_PREFIX))
    store = TableStore(spark, folder)
    names = store.root.names()
    if any(map(_VERSION_PATTERN.fullmatch, names)) and store.current():
        return store.read()
    table_names = [
        name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
    ]
    if not table_names:
        raise NothingPublishedError(
            f"{store.root.path} holds no complete set of tables."
        )

    def read_table(name: str) -> DataFrame:
        table_spec = MODEL.get(name) or RELEASE.get(name)
        reader = spark.read.schema(table_spec.ddl) if table_spec else spark.read
        return reader.parquet(escape_glob((store.root / f"{name}.parquet").path))

    return LazyTables.of(table_names, read_table)
