"""Tests for the generic operators against brute-force results on skewed and edge-case data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from examlake.operators.dedupe import (
    first_per_key,
    last_per_key,
    resolve_duplicate_keys,
    smallest_per_key,
)
from examlake.operators.histograms import Bins, binned_histogram, integer_histogram
from examlake.operators.joins import (
    join_dimension,
    join_dimension_chain,
    lookup_with_default,
)
from examlake.operators.ordering import (
    cumulative_counts,
    descending_ranks,
    rank_by_position,
    sort_and_number,
)
from examlake.operators.quantiles import BoxPlot, exact_quantiles
from examlake.operators.sizing import is_small, ensure_parallelism
from examlake.operators.summaries import (
    distinct_profile,
    size_profile,
    create_inline_table,
)
from tests.comparison import collect_sorted_rows


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a fact table (1/3 key 0, 1/3 null keys) and a dimension table missing some keys."""
    fact_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    )
    return fact_df, spark.range(900).selectExpr("id AS key", "id * 2 AS label")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimension_join_salts_hot_keys(skewed, as_if_large, how):
    fact_df, dim_df = skewed
    unsalted_df = fact_df.join(dim_df, "key", how)
    salted_df = join_dimension(fact_df, dim_df, "key", how, spread_by="id")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert largest_partition_share(unsalted_df) > 1 / 3
    assert largest_partition_share(salted_df) < 1 / 4


@pytest.mark.parametrize("threshold", [100, 1000, 10_000])
def test_dimension_chain_result_is_independent_of_broadcast_threshold(
    spark, skewed, as_if_large, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    fact_df, dim_df = skewed
    labels_df = spark.range(100).selectExpr("id AS label", "id % 7 AS kind")
    kinds_df = spark.range(5).selectExpr("id AS kind", "-id AS grade")
    baseline_df = fact_df.join(dim_df, "key", "left").join(labels_df, "label", "left")
    chain = {"key": dim_df, "label": labels_df, "kind": kinds_df}
    joined_df = join_dimension_chain(fact_df, chain, "left", spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        baseline_df.join(kinds_df, "kind", "left")
    )


def test_is_small_returns_false_for_unknown_size(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**9))
    assert not is_small(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    )


def test_ensure_parallelism_repartitions_only_underpartitioned_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    for df in (spark.range(10), spark.range(0, 10**7, 1, cores), spark.range(10**12)):
        assert ensure_parallelism(df, "id") is df
    assert (
        largest_partition_share(
            ensure_parallelism(spark.range(0, 2 * 10**6, 1, 1), "id")
        )
        <= 2 / cores
    )


def test_lookup_falls_back_to_default(spark):
    df = create_inline_table(spark, [(1,), (2,), (None,)], "code bigint")
    lookup_df = create_inline_table(spark, [(1, "One")], "code bigint, name string")
    result = lookup_with_default(df, lookup_df, "code", "name", spread_by=None)
    assert collect_sorted_rows(result) == [(None, "N/D"), (1, "One"), (2, "N/D")]
    no_lookup_result = lookup_with_default(df, None, "code", "name", spread_by=None)
    assert {row.name for row in no_lookup_result.collect()} == {"N/D"}


def test_first_and_last_per_key_select_whole_rows(spark):
    records = [(1, 4, 3, 20), (1, None, 2, 10), (None, 7, 7, 5)]
    df = create_inline_table(
        spark, records, "key bigint, a bigint, b bigint, at bigint"
    )
    assert collect_sorted_rows(first_per_key(df, "key", ["a", "b"], "at")) == [
        (1, None, 2)
    ]
    assert collect_sorted_rows(last_per_key(df, "key", ["a", "b"], "at")) == [(1, 4, 3)]


def test_deduplication_accounts_for_all_rows_with_non_null_keys(spark):
    records = [
        (1, "b"),
        (1, None),
        (1, None),
        (1, "b"),
        (2, "é"),
        (2, "z"),
        (3, "x"),
        (None, "n"),
    ]
    df = create_inline_table(spark, records, "key bigint, text string")
    deduplicated_df = smallest_per_key(df, "key")
    assert collect_sorted_rows(deduplicated_df) == [
        (1, None, 4),
        (2, "z", 2),
        (3, "x", 1),
    ]
    resolved_df = resolve_duplicate_keys(df, "key")
    assert collect_sorted_rows(resolved_df.where("wins").select("key", "text")) == [
        (1, None),
        (2, "z"),
        (3, "x"),
    ]
    duplicates_df = resolved_df.selectExpr(
        "key", "text", "copies - int(wins) AS lost"
    ).where("lost > 0")
    assert collect_sorted_rows(duplicates_df) == [
        (1, None, 1),
        (1, "b", 2),
        (2, "é", 1),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_positions_are_ranked_across_blocks_and_zones(spark, as_if_large, partitions):
    rng = random.Random(3)
    positions = {-(2**63), 2**63 - 1, *range(2**18 - 5, 2**18 + 5)}
    positions |= {
        rng.randint(-(2**bits), 2**bits) for bits in (20, 38, 62) for _ in range(300)
    }
    df = create_inline_table(
        spark, [(pos,) for pos in positions], "at bigint"
    ).repartition(partitions)
    expected = [(pos, rank) for rank, pos in enumerate(sorted(positions), start=1)]
    assert collect_sorted_rows(rank_by_position(df, "at", "rank")) == expected


def test_sort_and_number_assigns_row_numbers_in_sort_order(spark, as_if_large):
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 3 = 0, 1, pmod(hash(id), 50)) AS score"
    )
    numbered_df = sort_and_number(df, [F.desc("score"), F.asc("id")], "line")
    expected = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert numbered_df.collect() == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]
    assert largest_partition_share(numbered_df) < 1 / 4


def test_cumulative_counts_splits_skewed_group_across_partitions(spark, as_if_large):
    df = spark.range(20_000).selectExpr("'one' AS team", "double(hash(id)) AS value")
    assert largest_partition_share(cumulative_counts(df, "value", ["team"])) < 1 / 4


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rng = random.Random(4)
    groups = {
        "smooth": [rng.gauss(0, 1) for _ in range(3001)],
        "tied": [float(rng.randint(0, 3)) for _ in range(500)],
        "single": [7.0],
        None: [1.0, 2.0],
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_inline_table(
        spark, [*records, ("empty", None)], "team string, value double"
    )
    levels = {"least": 0, "low": 0.1, "middle": 0.5, "most": 1}
    actual = {
        row[0]: row[1:]
        for row in exact_quantiles(df, "team", "value", levels).collect()
    }
    assert actual.pop("empty") == (0, None, None, None, None)
    assert actual == {
        name: pytest.approx((len(values), *np.quantile(values, list(levels.values()))))
        for name, values in groups.items()
    }


def test_box_plot_whiskers_never_end_inside_box(spark):
    records = [("a", x) for x in (1, 2, 3, 4, 100)] + [("b", x) for x in (1, 2, 4, 100)]
    df = create_inline_table(spark, records, "team string, value double")
    plot = BoxPlot(df, "team", "value")
    assert collect_sorted_rows(plot.stats()) == [
        ("a", 5, 2, 3, 4, 1, 4, 1),
        ("b", 4, 1.75, 3, 28, 1, 28, 1),
    ]
    assert collect_sorted_rows(plot.outliers(spread_by="value")) == [
        ("a", 100, "high"),
        ("b", 100, "high"),
    ]


def test_descending_ranks_leave_gaps_after_ties(spark):
    df = create_inline_table(spark, [(0.9,), (0.5,), (0.5,), (0.1,)], "share double")
    assert collect_sorted_rows(descending_ranks(df, "share", "rank")) == [
        (0.1, 4),
        (0.5, 2),
        (0.9, 1),
    ]


def test_bins_are_closed_on_the_right(spark):
    values = (0, 5e-324, 5, 5.000000000000001, 100, 100.1, -1, 1e300, None)
    df = create_inline_table(spark, [(value,) for value in values], "score double")
    bins = binned_histogram(df, "score", Bins()).collect()
    assert [row.bin_low for row in bins] == list(range(0, 100, 5))
    non_empty_bins = {row.faixa: row.total for row in bins if row.total}
    assert non_empty_bins == {"(0, 5]": 2, "(5, 10]": 1, "(95, 100]": 1}


def test_bin_width_must_evenly_divide_range():
    with pytest.raises(ValueError, match="width"):
        Bins(0, 100, 7)


def test_integer_histogram_includes_empty_bins(spark):
    ages_df = create_inline_table(spark, [(26,), (28,), (28,), (None,)], "age bigint")
    assert integer_histogram(ages_df, "age").collect() == [(26, 1), (27, 0), (28, 2)]
    assert integer_histogram(ages_df.where("age > 90"), "age").collect() == []


def test_profiles_count_duplicates_and_nulls(spark):
    df = create_inline_table(
        spark, [(1, None), (1, None), (2, "x")], "`a.b` bigint, c string"
    )
    assert size_profile(df).first() == (3, 2)
    assert distinct_profile(df).first() == (3, 2, 2)
    assert distinct_profile(df.where("false")).first() == (0, 0, 0)
