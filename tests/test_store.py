"""Tests for publishing table versions and for the shared directory of intermediate results."""

from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from examlake.session import (
    ObservedMetrics,
    materialize,
    run_concurrently,
    get_shared_dir,
)
from examlake.sources.files import Location
from examlake.sources.store import (
    ConflictError,
    Draft,
    NothingPublishedError,
    SingleWriterStore,
    TableStore,
    open_tables,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "a [store]")


def test_new_version_replaces_all_tables_and_keeps_old_snapshot_readable(spark, store):
    old_tables = store.replace({"a": spark.range(1), "b": spark.range(2)})
    store.replace({"a": spark.range(3)})
    current_tables = open_tables(spark, store.root.path)
    assert list(current_tables) == ["a"] and current_tables["a"].count() == 3
    assert old_tables["b"].count() == 2
    assert store.unused_folders() == [(store.root / store.versions()[-1]).path]


def test_failed_job_leaves_previous_version_current(spark, store):
    store.replace({"a": spark.range(1)})
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(1).selectExpr("int(raise_error('on purpose')) AS id")
        store.replace({"a": spark.range(5), "b": failing_df})
    assert store.read()["a"].count() == 1
    assert len(store.unfinished()) == 1


def test_unpublished_first_version_is_not_readable(spark, store):
    Draft(store).write("a", spark.range(1))
    with pytest.raises(NothingPublishedError):
        open_tables(spark, store.root.path)


def test_unpublished_version_does_not_shadow_unversioned_tables(spark, store):
    spark.range(2).write.parquet((store.root / "a.parquet").path)
    Draft(store).write("a", spark.range(1))
    assert open_tables(spark, store.root.path)["a"].count() == 2


def test_stale_draft_fails_to_publish(spark, store):
    stale_draft = Draft(store)
    stale_draft.write("a", spark.range(1))
    store.replace({"a": spark.range(2)})
    with pytest.raises(RuntimeError, match="began later"):
        stale_draft.publish()


@pytest.mark.parametrize("keep_current", [True, False])
def test_write_conflict_rejects_second_draft_and_preserves_published_tables(
    spark, store, keep_current
):
    store.replace({"a": spark.range(1)})
    first_draft = Draft(store)
    first_draft.write("a", spark.range(2))
    second_draft = Draft(store, keep_current=keep_current)
    second_draft.write("b", spark.range(1))
    first_draft.publish()
    with pytest.raises(ConflictError, match="began earlier"):
        second_draft.publish()
    assert {name: df.count() for name, df in store.read().items()} == {"a": 2}
    assert store.unfinished() == []


def test_exactly_one_concurrent_publish_succeeds(spark, store, monkeypatch):
    barrier = Barrier(6)
    original_claim = Location.claim

    def claim_after_barrier(location, text):
        barrier.wait()
        return original_claim(location, text)

    def try_publish(i):
        try:
            return drafts[i].publish(batch=i) is not None
        except ConflictError:
            return False

    monkeypatch.setattr(Location, "claim", claim_after_barrier)
    for _ in range(3):
        drafts = [Draft(store) for _ in range(6)]
        published = [
            i for i, ok in run_concurrently(spark, try_publish, range(6)).items() if ok
        ]
        assert published == [store.manifest()["batch"]]


def test_store_recovers_from_crash_after_claim(spark, store, monkeypatch):
    original_claim = Location.claim

    def claim_and_exit(location, text):
        original_claim(location, text)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Location, "claim", claim_and_exit)
        store.replace({"a": spark.range(1)})
    with pytest.raises(ConflictError):
        store.replace({})
    assert list(store.read()) == ["a"] and list(store.replace({})) == []


def test_metrics_are_observed_during_staging_and_recomputed_after_restart(spark, store):
    observed = ObservedMetrics("sum(id) AS total")
    recomputed = ObservedMetrics("sum(id) AS total")
    Draft(store, "monday").stage(spark.range(5), "numbers", observed)
    assert observed.read(stored=None) == {"total": 10}
    reused_df = Draft(store, "monday").stage(spark.range(0), "numbers", recomputed)
    assert recomputed.read(reused_df) == {"total": 10}


def test_draft_reuses_only_completed_writes_with_same_inputs(spark, store):
    Draft(store, "monday").write("a", spark.range(1))
    Draft(store, "tuesday").write("b", spark.range(1))
    draft = Draft(store, "monday")
    draft.write_all({"a": spark.range(9), "b": spark.range(9)})
    assert {name: df.count() for name, df in draft.publish().items()} == {
        "a": 1,
        "b": 9,
    }


def test_append_preserves_existing_files_and_tables(spark, store):
    before = store.replace({"a": spark.range(1), "b": spark.range(2)})
    draft = Draft(store, keep_current=True)
    draft.append("a", spark.range(5, 6).selectExpr("id", "true AS added"))
    after = draft.publish()
    assert collect_sorted_rows(after["a"]) == [(0, None), (5, True)]
    assert set(before["a"].inputFiles()) < set(after["a"].inputFiles())
    assert after["b"].count() == 2 and store.unused_folders() == []
    draft = Draft(store, keep_current=True)
    draft.append("a", spark.range(6, 7))
    assert collect_sorted_rows(draft.publish()["a"]) == [
        (0, None),
        (5, True),
        (6, None),
    ]


def test_remove_rows_rewrites_only_partially_matching_parts(spark, store):
    original_files = store.replace({"a": spark.range(2)})["a"].inputFiles()
    for start in (2, 4):
        draft = Draft(store, keep_current=True)
        draft.append("a", spark.range(start, start + 2))
        draft.publish()
    draft = Draft(store, keep_current=True)
    assert draft.remove_rows("a", F.col("id") > 2) == (3, 3)
    remaining_df = draft.publish()["a"]
    assert collect_sorted_rows(remaining_df) == [(0,), (1,), (2,)] and set(
        original_files
    ) < set(remaining_df.inputFiles())
    draft = Draft(store, keep_current=True)
    assert (
        draft.remove_rows("a", F.lit(True)) == (0, 3) and draft.publish()["a"].isEmpty()
    )


def test_old_folders_are_retained_while_referenced_by_current_version(spark, store):
    store.replace({"kept": spark.range(1), "replaced": spark.range(1)})
    draft = Draft(store, keep_current=True)
    draft.write("replaced", draft.stage(spark.range(2), "step"))
    draft.publish()
    Draft(store).write("unfinished", spark.range(1))
    _, current_version, old_version = store.versions()
    unused = [f"{old_version}/replaced", f"{current_version}/staged-step"]
    assert store.unused_folders() == [(store.root / folder).path for folder in unused]


def test_missing_table_error_includes_table_name(spark, store):
    with pytest.raises(KeyError, match="No table 'notas' among: a"):
        store.replace({"a": spark.range(1)})["notas"]


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///shared"


def test_concurrent_jobs_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("examlake.test", "inherited")
    actual = run_concurrently(
        spark, lambda key: context.getLocalProperty("examlake.test"), "ab"
    )
    assert actual == {"a": "inherited", "b": "inherited"}


def test_single_writer_store_lists_versions_once(spark, store, monkeypatch):
    store.replace({"a": spark.range(1)})
    single_writer = SingleWriterStore(spark, store.root.path)
    with monkeypatch.context() as patch:
        patch.delattr(Location, "names")
        for num_rows in (2, 3, 4):
            single_writer.replace({"a": spark.range(num_rows)})
    assert len(single_writer.versions()) == 2 and len(store.versions()) == 4
    assert store.current() == single_writer.current() and store.read()["a"].count() == 4


def test_patch_upserts_by_key_without_rewriting_base_files(spark, store):
    base_files = store.replace({"a": spark.range(100).selectExpr("id", "0 AS turn")})[
        "a"
    ].inputFiles()
    for iteration in (1, 2, 3):
        draft = Draft(store, keep_current=True)
        updates_df = spark.range(97 + iteration, 99 + iteration).selectExpr(
            "id", f"{iteration} AS turn"
        )
        draft.patch("a", updates_df, "id")
        patched_df = draft.publish()["a"]
    assert collect_sorted_rows(patched_df)[97:] == [
        (97, 0),
        (98, 1),
        (99, 2),
        (100, 3),
        (101, 3),
    ]
    assert set(base_files) < set(patched_df.inputFiles())
    assert len(store.manifest()["tables"]["a"]["folders"]) == 2
