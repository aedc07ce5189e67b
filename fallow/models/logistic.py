"""Logistic regression scored as a native column expression, and ROC AUC evaluation."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, try_divide, when, zeroifnull

# Round coefficients so that scores do not depend on task completion order.
_COEFFICIENT_DIGITS = 6
# Round scores to this many decimals before ranking to bound the size of their histogram.
_SCORE_DIGITS = 5


def fit_logistic_regression(
    training: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: str | None = None,
    reg_param: float = 1e-3,
) -> Column:
    """Fit a model for a boolean label and return its predicted probability as a column expression.

    Features should be roughly unit scale. If a class is missing or all features are constant,
    return the Laplace-smoothed positive rate instead.
    """
    weights = col(weight).cast("double") if weight else lit(1.0)
    positive_weight, total_weight, *variance_flags = training.agg(
        zeroifnull(F.sum(when(col(label_col), weights))),
        zeroifnull(F.sum(weights)),
        *(F.min(feature) < F.max(feature) for feature in feature_cols),
    ).first()
    non_constant_cols = [
        feature
        for feature, has_variance in zip(feature_cols, variance_flags)
        if has_variance
    ]
    if not non_constant_cols or not 0 < positive_weight < total_weight:
        return lit((positive_weight + 1) / (total_weight + 2))

    examples = (
        VectorAssembler(inputCols=non_constant_cols, outputCol="features")
        .transform(training)
        .select(
            "features",
            col(label_col).cast("double").alias("label"),
            weights.alias("weight"),
        )
    )
    model = LogisticRegression(regParam=reg_param, weightCol="weight").fit(examples)

    log_odds = lit(round(model.intercept, _COEFFICIENT_DIGITS))
    for feature, coefficient in zip(non_constant_cols, model.coefficients):
        log_odds += round(float(coefficient), _COEFFICIENT_DIGITS) * col(feature)
    return 1 / (1 + exp(-log_odds))


def compute_roc_auc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> dict[str, float | None]:
    """Return the ROC AUC of each score column, counting ties as half.

    Scores should be probabilities, fractions or small integers. The AUC is None unless both classes are present.
    """
    rounded_scores = [
        F.round(col(score).cast("double"), _SCORE_DIGITS).alias(score)
        for score in score_cols
    ]
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("score").orderBy("value"))
        - negatives / 2
    )
    auc_by_score = (
        df.select(label_col, *rounded_scores)
        .unpivot(label_col, list(score_cols), "score", "value")
        .groupBy("score", "value")
        .agg(
            count_if(label_col).cast("double").alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn("outranked", negatives_below)
        .groupBy("score")
        .agg(
            try_divide(
                F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
            )
        )
    )
    return dict.fromkeys(score_cols) | dict(auc_by_score.collect())
