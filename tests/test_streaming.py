"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

import os
import time

import pytest

from examlake.sources.store import TableStore
from examlake.streaming import ingest, queries
from examlake.streaming.feed import Feed
from tests.awkward_tables import write_table, write_tables
from tests.comparison import collect_sorted_rows


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "out")


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes each record to the inbox as a separate Parquet file."""

    def write_records(table, *records):
        for record in records:
            file_index = len(list(tmp_path.glob("inbox/*")))
            write_table(tmp_path / "inbox" / f"{file_index}.parquet", table, [record])

    return write_records


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Return a helper that fails a job between the batch write and the checkpoint commit."""

    def run_with_failure(job):
        original_replace = TableStore.replace

        def replace_and_fail(*args):
            original_replace(*args)
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(TableStore, "replace", replace_and_fail)
            job()

    return run_with_failure


def test_results_ingest_is_idempotent_and_quarantines_missing_course(
    spark, folders, deliver
):
    record = {
        "co_curso": " 7",
        "co_caderno": "0",
        "nt_ger": "55,5",
        "tp_pr_ger": "555\t",
    }
    deliver(
        "results_raw", {"file_pos": 30, **record}, {"file_pos": 20, "co_curso": "NA"}
    )
    assert queries.follow_results(spark, *folders, files_per_batch=1).count() == 1
    deliver("results_raw", {"file_pos": 10, **record})
    expected = [(pos, None, 7, 1, "555", None, 55.5) for pos in (10, 30)]
    assert collect_sorted_rows(queries.follow_results(spark, *folders)) == expected
    assert collect_sorted_rows(queries.follow_results(spark, *folders)) == expected
    quarantined_df = ingest.read_quarantined_results(spark, folders[1]).select(
        "file_pos", "verdict"
    )
    assert quarantined_df.collect() == [(20, "no_course")]


def test_course_upsert_keeps_lowest_file_pos_regardless_of_arrival_order(
    spark, folders, deliver, crash_after_publishing
):
    deliver(
        "courses_raw",
        {"file_pos": 50, "co_curso": "1", "co_ies": "5", "co_munic_curso": "5"},
        {"file_pos": 60, "co_curso": "2", "co_ies": "6", "co_munic_curso": "6"},
    )
    crash_after_publishing(lambda: queries.follow_courses(spark, *folders))
    deliver(
        "courses_raw",
        {"file_pos": 10, "co_curso": "01", "co_munic_curso": "1"},
        {"file_pos": 70, "co_curso": "2", "co_ies": "7"},
        {"file_pos": 5, "co_ies": "9"},
    )
    courses_df = queries.follow_courses(spark, *folders, files_per_batch=2)
    assert collect_sorted_rows(courses_df) == [(1, None, 1, 10), (2, 6, 6, 60)]


def test_regional_aggregates_do_not_double_count_on_batch_replay(
    spark, folders, deliver, crash_after_publishing, tmp_path
):
    model_tables = {
        "uf": [{"co_uf": 1, "regiao": "Sul"}],
        "municipio": [{"co_municipio": 1, "co_uf": 1}],
        "curso": [{"co_curso": 1, "co_municipio": 1}],
        "estudante": [
            {"co_estudante": i, "co_nota": i, "co_curso": 1} for i in (1, 2, 3)
        ],
    }
    args = (spark, *folders, write_tables(tmp_path / "model", model_tables))
    deliver(
        "notas",
        {"co_nota": 1, "proficiencia": 1.0},
        {"co_nota": 9, "proficiencia": 9.0},
    )
    crash_after_publishing(lambda: queries.follow_proficiency_by_region(*args))
    stored_df = TableStore(spark, folders[1]).read()["proficiency_by_region"]
    assert stored_df.collect() == [("Sul", 1, 1, 1.0)]
    deliver("notas", {"co_nota": 2, "proficiencia": 2.0}, {"co_nota": 3})
    assert queries.follow_proficiency_by_region(*args).collect() == [("Sul", 3, 2, 1.5)]


def test_histogram_includes_late_arriving_years(spark, folders, deliver):
    deliver(
        "results_raw",
        {"nu_ano": "2025", "nt_ger": "5"},
        {"nu_ano": "2025", "nt_ger": "0"},
    )
    assert queries.follow_score_histogram(spark, *folders).collect() == [(2025, 0, 1)]
    deliver(
        "results_raw",
        {"nu_ano": "2019", "nt_ger": "100"},
        {"nu_ano": "2025", "nt_ger": "0,1"},
        {"nt_ger": "5,1"},
    )
    histogram_df = queries.follow_score_histogram(spark, *folders, files_per_batch=2)
    assert collect_sorted_rows(histogram_df) == [
        (None, 5, 1),
        (2019, 95, 1),
        (2025, 0, 2),
    ]


def test_running_query_ingests_late_file_with_old_mtime(
    spark, folders, deliver, tmp_path
):
    inbox, output_dir = folders
    deliver("results_raw", {"file_pos": 2, "co_curso": "1"})
    archived_path = tmp_path / "archived.parquet"
    write_table(archived_path, "results_raw", [{"file_pos": 1, "co_curso": "1"}])
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(archived_path, (one_year_ago, one_year_ago))

    query = ingest.start_results_ingest(
        spark, Feed(inbox, interval="100 milliseconds"), output_dir
    )
    try:
        query.processAllAvailable()
        os.link(archived_path, f"{inbox}/archived.parquet")
        # The first call may return based on a directory listing started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        ingest.read_ingested_results(spark, output_dir).select("file_pos")
    ) == [(1,), (2,)]


def test_batch_without_course_changes_skips_write(spark, folders, deliver):
    deliver("courses_raw", {"file_pos": 1, "co_curso": "1", "co_ies": "5"})
    files_before = queries.follow_courses(spark, *folders).inputFiles()
    deliver("courses_raw", {"file_pos": 2, "co_curso": "1", "co_ies": "6"})
    assert queries.follow_courses(spark, *folders).inputFiles() == files_before
    assert len(TableStore(spark, folders[1]).versions()) == 1
