"""Predict which students reach a high score from pre-exam features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.analytics.listings import HIGH_SCORE
from examlake.learning.features import FEATURES, student_features
from examlake.session import materialize
from examlake.sources.tables import Tables


def predict_high_score(
    tables: Tables, cutoff: float = HIGH_SCORE, hold_out_every: int = 5
) -> DataFrame:
    """Return each student's `probability` of scoring at least `cutoff` and actual `high_score`.

    Trains a logistic regression on all students with a score, except those `held_out` for
    evaluation, whose ids are multiples of `hold_out_every`. Null features, including those from
    unmatched joins, are imputed with the training means, so every student gets a probability.
    """
    examples = student_features(tables, "left").selectExpr(
        "co_estudante",
        f"co_estudante % {hold_out_every:d} = 0 AS held_out",
        f"nt_ger >= {float(cutoff)}D AS high_score",
        *FEATURES,
    )
    examples = materialize(examples, "examples")
    probability = _train(examples.where("high_score IS NOT NULL AND NOT held_out"))
    return examples.withColumn("probability", probability).drop(*FEATURES)


def _train(training: DataFrame) -> Column:
    """Fit the classifier and return it as an expression, so that scoring stays in codegen."""
    base_rate, *means = training.selectExpr(
        "avg(int(high_score))", *(f"coalesce(avg({name}), 0)" for name in FEATURES)
    ).first()
    if base_rate in (None, 0.0, 1.0):
        return F.lit(0.5 if base_rate is None else base_rate)

    impute_exprs = {
        name: f"coalesce({name}, {mean!r}D)" for name, mean in zip(FEATURES, means)
    }
    imputed = training.selectExpr(
        "double(high_score) AS label",
        *(f"{expr} AS {name}" for name, expr in impute_exprs.items()),
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        imputed
    )
    model = LogisticRegression(maxIter=50, tol=1e-5).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    terms = " + ".join(
        f"{weight!r}D * {expr}" for weight, expr in zip(weights, impute_exprs.values())
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {terms})))")
