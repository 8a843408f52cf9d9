"""Logistic regression on numeric columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from peerloom.functions.linear import weighted_sum_sql


def fit_probability(
    training_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression that predicts the boolean `label` from the SQL expressions in `features`.

    Returns the probability as a column expression that can score any DataFrame with those features.
    Falls back to a smoothed base rate if the training data does not contain both classes.
    """
    positives, total = training_df.selectExpr(f"count_if({label})", "count(*)").first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    feature_array = expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    vectors = training_df.select(
        array_to_vector(feature_array).alias("features"),
        expr(f"double({label}) AS label"),
    )
    model = LogisticRegression(regParam=1 / total, tol=1e-5).fit(vectors)
    return expr(
        f"1 / (1 + exp(-({model.intercept}D + {weighted_sum_sql(model.coefficients, features)})))"
    )
