"""Chart statistics: histograms, quantiles, box plots and slider counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.analytics import links
from examlake.analytics.listings import AGE_LIMIT, students_older_than
from examlake.operators.histograms import Bins, binned_histogram, integer_histogram
from examlake.operators.quantiles import QUARTILES, BoxPlot, exact_quantiles
from examlake.operators.summaries import aggregate_reports, union_all
from examlake.sources.tables import Tables

SCORE_BINS = Bins(low=0, high=100, width=5)

# Dashboard slider positions, in tenths.
SCORE_CUTOFFS = range(0, 1001, 50)
PROFICIENCY_CUTOFFS = range(-40, 26)
DIFFICULTY_CUTOFFS = range(-40, 41, 5)

# Maps each estimate in `approx_distinct_counts` to its key column in the flat table.
_ENTITY_KEYS = {
    "students": "co_estudante",
    "courses": "co_curso",
    "institutions": "co_ies",
    "municipalities": "co_municipio",
}


def score_histogram(model: Tables, bins: Bins = SCORE_BINS) -> DataFrame:
    """Count overall scores in right-closed bins, which excludes scores of exactly 0."""
    return binned_histogram(model["notas"], "nt_ger", bins)


def age_histogram(model: Tables, age: int = AGE_LIMIT) -> DataFrame:
    """Count students older than `age` per year of age, filling gaps with 0."""
    return integer_histogram(students_older_than(model, age), "nu_idade")


def median_score_by_region(scores: DataFrame) -> DataFrame:
    """Return the exact median `nt_ger` per `regiao`, ascending; null and last if unscored."""
    medians = exact_quantiles(scores, "regiao", "nt_ger", {"mediana": 0.5})
    return medians.drop("scored").orderBy(F.asc_nulls_last("mediana"), "regiao")


def score_box_plot(scores: DataFrame, whisker: float = 1.5) -> BoxPlot:
    """Build the box plot of `nt_ger` per `regiao`."""
    return BoxPlot(scores, "regiao", "nt_ger", whisker)


def score_box_stats(plot: BoxPlot) -> DataFrame:
    """Return the box plot statistics per region, lowest median first."""
    return plot.stats().orderBy("mediana", "regiao")


def score_outliers(plot: BoxPlot) -> DataFrame:
    """Return students whose score is outside their region's IQR fences."""
    return plot.outliers(spread_by="co_estudante")


def approx_score_quartiles(model: Tables, accuracy: int = 2000) -> DataFrame:
    """Estimate score quartiles per state with a mergeable sketch (rank error <= 1/`accuracy`)."""
    quartiles = F.percentile_approx("nt_ger", list(QUARTILES.values()), accuracy)
    return (
        links.scores_with_location(model)
        .where("nt_ger IS NOT NULL")
        .groupBy("co_uf")
        .agg(F.expr("count(*) AS scored"), quartiles.alias("quartiles"))
        .selectExpr(
            "co_uf",
            "scored",
            *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        )
    )


def approx_distinct_counts(flat_df: DataFrame, precision: int = 15) -> DataFrame:
    """Return the row count and approximate distinct entity counts per exam year of a flat export.

    Each estimate uses a HyperLogLog sketch of 2**`precision` buckets, with a standard error of
    about 0.6% by default. Only the sketches are shuffled.
    """
    estimates = (
        F.expr(f"hll_sketch_estimate(hll_sketch_agg({key}, {precision:d})) AS {name}")
        for name, key in _ENTITY_KEYS.items()
    )
    return flat_df.groupBy("nu_ano").agg(F.expr("count(*) AS linhas"), *estimates)


def _count_cutoff_matches(
    df: DataFrame, column: str, operator: str, cutoffs_tenths: Iterable[int]
) -> DataFrame:
    cutoff_aggs = (
        {
            "coluna": f"'{column}'",
            "cutoff_tenths": f"{cutoff}L",
            "total": f"count_if({column} {operator} {cutoff / 10}D)",
        }
        for cutoff in cutoffs_tenths
    )
    return aggregate_reports(df, cutoff_aggs)


def cutoff_match_counts(model: Tables) -> DataFrame:
    """Count the rows matching the age filter and each slider position, in one pass per filter."""
    proficiencies = links.with_scores(model, model["estudante"])
    retained_items = model["item_prova"].where("item_mantido = 1")
    return union_all(
        (
            _count_cutoff_matches(
                model["estudante"], "nu_idade", ">", [10 * AGE_LIMIT]
            ),
            _count_cutoff_matches(model["notas"], "nt_ger", ">=", SCORE_CUTOFFS),
            _count_cutoff_matches(
                proficiencies, "proficiencia", ">", PROFICIENCY_CUTOFFS
            ),
            _count_cutoff_matches(
                retained_items, "parametro_b", "<", DIFFICULTY_CUTOFFS
            ),
        )
    )
