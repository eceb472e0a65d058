"""Item and ability analysis queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.ingest.model import build_model
from examlake.operators.joins import join_dimension
from examlake.operators.sizing import ensure_parallelism
from examlake.operators.summaries import create_inline_table
from examlake.psychometrics import classical, courses, rasch
from examlake.psychometrics.bias import item_bias
from examlake.psychometrics.calibration import calibrate
from examlake.psychometrics.layout import ExamLayout, prepare_answer_sheets
from examlake.psychometrics.rasch import MAX_PLAUSIBLE_LOGITS
from examlake.psychometrics.recalibration import (
    FitThresholds,
    UnstableCalibrationError,
    combine_estimates,
    recalibrate,
)
from examlake.schema import RAW_RESIT
from examlake.session import materialize
from examlake.sources.archive import open_all_tables
from examlake.sources.store import open_tables, open_output_store


def _load_exam(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ExamLayout]:
    release = open_tables(spark, data_dir)
    return prepare_answer_sheets(release["results_raw"]), ExamLayout.read(
        release["items_raw"]
    )


def score_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student's responses against the answer key and compare with the published scoring."""
    return classical.score_answers(
        ensure_parallelism(open_tables(spark, data_dir)["results_raw"], "file_pos")
    )


def item_option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a distractor analysis: each option's frequency and the ability of students who chose it."""
    return classical.item_option_counts(*_load_exam(spark, data_dir))


def item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's observed correct-response rates and discrimination."""
    return classical.item_statistics(*_load_exam(spark, data_dir))


def booklet_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booklet's mean score and internal consistency over the retained items."""
    sheets, layout = _load_exam(spark, data_dir)
    return classical.booklet_reliability(sheets, layout.kept())


def item_bias_by_category(
    spark: SparkSession, data_dir: str, category: int = 1
) -> DataFrame:
    """Measure differential item functioning for one institution category (1 is public) vs. the rest."""
    model = build_model(open_tables(spark, data_dir), stage=materialize)
    institutions = model["ies"].where("co_categad IS NOT NULL")
    courses = join_dimension(
        model["curso"], institutions, "co_ies", spread_by="co_curso"
    )
    groups = courses.selectExpr("co_curso", f"co_categad = {category:d} AS focal")
    return item_bias(*_load_exam(spark, data_dir), groups)


def course_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each course's correct-response rate per retained item with regional and national rates."""
    return courses.course_item_report(open_all_tables(spark, data_dir))


def item_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's outfit and infit from the published abilities and difficulties."""
    sheets, layout = _load_exam(spark, data_dir)
    valid_ability = F.expr(
        f"IF(abs(proficiencia) <= {MAX_PLAUSIBLE_LOGITS}D, proficiencia, NULL)"
    )
    return rasch.item_fit(
        sheets.withColumn("ability", valid_ability),
        layout.within(MAX_PLAUSIBLE_LOGITS),
        "ability",
    )


def estimate_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each student's ability from their responses to the retained items."""
    sheets, layout = _load_exam(spark, data_dir)
    estimates = rasch.estimate_abilities(
        sheets, layout.kept().within(MAX_PLAUSIBLE_LOGITS)
    )
    return estimates.select("file_pos", "responses", "hits", "theta")


def calibrate_item_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate the difficulties of the retained items from all responses."""
    sheets, layout = _load_exam(spark, data_dir)
    ddl = "co_item bigint, responses bigint, hits bigint, difficulty double"
    return create_inline_table(spark, calibrate(sheets, layout.kept()).items, ddl)


def recalibrate_exam(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_fit: float = FitThresholds.min_fit,
    max_fit: float = FitThresholds.max_fit,
    min_correlation: float = FitThresholds.min_correlation,
    min_coverage: float = FitThresholds.min_coverage,
    all_items: bool = False,
    with_resit: bool = True,
) -> DataFrame:
    """Drop misfitting items, publish new item parameters and scores, and return all new estimates.

    The resit is included if `with_resit` is set and the directory has a `resit_raw` table. An
    unstable calibration is never published: it raises `UnstableCalibrationError` if `output_dir`
    is set, and is only returned otherwise.
    """
    release = open_tables(spark, data_dir)
    thresholds = FitThresholds(min_fit, max_fit, min_correlation, min_coverage)
    resit = release.get(RAW_RESIT.name) if with_resit else None
    results = release["results_raw"]
    items = release["items_raw"]
    tables, is_stable = recalibrate(results, items, thresholds, resit, all_items)
    if is_stable:
        tables = open_output_store(spark, output_dir, "recalibration").replace(tables)
    elif output_dir:
        raise UnstableCalibrationError(
            f"The calibration is unstable; {output_dir} is unchanged."
        )
    return combine_estimates(tables)
