"""Tests for records spanning lines and input splits. All data, valid or malformed, is synthetic."""

import csv
import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from examlake.plans.load import ReleaseLoad
from examlake.session import materialize
from examlake.sources.delimited import ragged_records, read_microdata
from examlake.sources.records import (
    MAX_BROADCAST_SPLITS_SETTING,
    MAX_RECORD_LINES_SETTING,
    DelimitedText,
    MalformedTextError,
    UnclosedQuoteError,
)
from examlake.sources.store import TableStore
from tests.comparison import collect_sorted_rows
from tests.releases import write_release


@pytest.fixture
def split_every(configure):
    def configure_splits(split_bytes, batch_lines=10_000):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        configure("spark.sql.files.openCostInBytes", 1)
        configure("spark.sql.files.maxPartitionNum", 4)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)

    return configure_splits


def write_records(path, records, header=("A", "B")):
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=";").writerows([header, *records])
    return [
        tuple(re.sub("\r\n?", "\n", field) for field in record) for record in records
    ]


def add_row_numbers(records):
    return [(row_number, *record) for row_number, record in enumerate(records, 1)]


@pytest.mark.parametrize(
    "split_bytes, batch_lines", [(7, 10_000), (97, 3), (900, 10_000)]
)
def test_records_and_row_numbers_are_independent_of_split_and_batch_size(
    spark, split_every, configure, tmp_path, split_bytes, batch_lines
):
    split_every(split_bytes, batch_lines)
    configure(MAX_BROADCAST_SPLITS_SETTING, 100)
    rng, expected = random.Random(split_bytes), []
    for part in range(3):
        fields = [
            "".join(rng.choices('";\n\ré a', k=rng.randrange(7))) for _ in range(160)
        ]
        # Lines with one quote are ambiguous: parses starting inside and outside quotes never converge.
        records = [*zip(fields[::2], fields[1::2]), *[("\n", "\n")] * 30]
        expected += write_records(tmp_path / f"part-{part + 9}", records, ("A\nA", "B"))
    (tmp_path / "part-0").write_text("\n \n")
    assert collect_sorted_rows(
        read_microdata(spark, tmp_path, number="n")
    ) == add_row_numbers(expected)


def test_only_split_boundary_fragments_are_shuffled(
    spark, split_every, as_if_large, tmp_path
):
    split_every(4000)
    records = [(f"note {i}\n" + "x" * 40, str(i)) for i in range(2000)]
    expected = write_records(tmp_path / "data.txt", records)
    staged_dfs = []
    plans = []

    def capture_stage(df, label, metrics=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        staged_dfs.append(materialize(df, label, metrics))
        return staged_dfs[-1]

    actual_df = read_microdata(spark, tmp_path, number="n", stage=capture_stage)
    assert collect_sorted_rows(actual_df) == add_row_numbers(expected)
    shuffle_pattern = re.compile(r"\bExchange")
    assert not shuffle_pattern.search(
        plans[0] + actual_df._jdf.queryExecution().executedPlan().toString()
    )
    assert ["FileScan text" in plan for plan in plans] == [True, False, False]
    num_fragments, num_splits, num_boundary_rows = (df.count() for df in staged_dfs)
    assert (
        0 < num_boundary_rows < num_splits < 40
        and num_fragments < 2000 + 2 * num_splits
    )


def test_clean_release_is_scanned_once_and_numbered_without_shuffle(
    spark, as_if_large, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    release = write_release(tmp_path / "in")
    ReleaseLoad(TableStore(spark, tmp_path / "model"), release).write(["notas"])
    scans = [plan for plan in plans if "FileScan text" in plan]
    assert len(scans) == 3 and all("CollectMetrics" in plan for plan in scans)
    assert not re.search(r"\bExchange|Arrow", "".join([*scans, plans[-1]]))


def test_detects_multiline_record_late_in_file(spark, tmp_path):
    records = [*[("plain", "x")] * 500, ("two\n9;lines", "y"), ("A", "B")]
    expected = write_records(tmp_path / "data.txt", records)
    assert collect_sorted_rows(
        read_microdata(spark, tmp_path, number="n")
    ) == add_row_numbers(expected)
    assert DelimitedText(spark, tmp_path, "UTF-8", has_header=True).count() == 502


def test_quoted_field_can_span_splits_up_to_line_limit(
    spark, split_every, configure, tmp_path
):
    split_every(20)
    expected = write_records(
        tmp_path / "data.txt", [("1", "line\n" * 29), *[("2", "x")] * 99]
    )
    configure(MAX_RECORD_LINES_SETTING, 30)
    assert collect_sorted_rows(
        read_microdata(spark, tmp_path, number="n")
    ) == add_row_numbers(expected)
    configure(MAX_RECORD_LINES_SETTING, 29)
    with pytest.raises(UnclosedQuoteError, match="over 29 lines"):
        read_microdata(spark, tmp_path)


def test_headers_are_validated_for_multiline_input(spark, tmp_path):
    write_records(tmp_path / "one.txt", [("1\n", "2")])
    write_records(tmp_path / "two.txt", [("2", "1\n")], ("B", "A"))
    with pytest.raises(MalformedTextError, match="different headers"):
        read_microdata(spark, tmp_path)
    (tmp_path / "open.txt").write_text('A;"B\n1;2\n')
    with pytest.raises(UnclosedQuoteError, match="header"):
        read_microdata(spark, tmp_path / "open.txt")


def test_reports_records_with_wrong_field_count(spark, split_every, tmp_path):
    split_every(16)
    lines = [
        '"A;";B',
        "1;2",
        "short",
        '"a;b";"c"";"',
        "",
        '5" disk;x";y',
        '"two\n;lines"',
        ";;",
    ]
    (tmp_path / "data.txt").write_text("\n".join(lines))
    assert collect_sorted_rows(ragged_records(spark, tmp_path)) == [
        (2, 1, 2, "short"),
        (4, 3, 2, '5" disk;x";y'),
        (5, 1, 2, '"two\n;lines"'),
        (6, 3, 2, ";;"),
    ]
