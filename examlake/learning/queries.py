"""Query entry points that run the models on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.analytics.listings import HIGH_SCORE
from examlake.learning import classification
from examlake.learning.clustering import cluster_profiles
from examlake.learning.features import FEATURES, student_features
from examlake.learning.regression import fit_least_squares
from examlake.schema import AREA_HITS
from examlake.sources.store import open_tables


def fit_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the overall score on age, municipal HDI, course size, modality and ownership."""
    students = student_features(open_tables(spark, data_dir), "inner")
    return fit_least_squares(students, "nt_ger", list(FEATURES))


def predict_high_score(
    spark: SparkSession, data_dir: str, cutoff: float = HIGH_SCORE
) -> DataFrame:
    """Predict each student's probability of a high score from pre-exam features."""
    return classification.predict_high_score(open_tables(spark, data_dir), cutoff)


def cluster_area_profiles(
    spark: SparkSession, data_dir: str, profiles: int = 4
) -> DataFrame:
    """Cluster students into profiles by their correct answers in the five subject areas."""
    return cluster_profiles(
        open_tables(spark, data_dir)["notas"], "co_nota", AREA_HITS, profiles
    )
