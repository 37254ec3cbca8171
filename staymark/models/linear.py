"""Ridge-penalised logistic regression on a small set of feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.models.folds import ClassCounts
from staymark.sources.workspace import materialize

RIDGE_PENALTY = 0.0005


def fit_logistic(
    members: DataFrame,
    features: Sequence[Column],
    label_col: str,
    balanced: bool = False,
    standardize: bool = False,
) -> Column:
    """Minimise mean log loss plus ``RIDGE_PENALTY`` times the squared coefficients.

    Returns the predicted probability as an expression over ``features``, usable on any DataFrame
    with their columns. With ``balanced``, positives are reweighted so both classes have equal weight.
    """
    train_df = materialize(
        members.select(
            F.col(label_col).alias("churn"),
            array_to_vector(F.array(*features)).alias("x"),
        )
    )
    class_counts = ClassCounts.of(train_df).require_both_classes(label_col)
    estimator = LogisticRegression(
        featuresCol="x",
        labelCol="churn",
        weightCol="weight",
        regParam=2 * RIDGE_PENALTY,
        standardization=standardize,
        tol=1e-14,
        maxIter=500,
    )
    model = estimator.fit(
        train_df.withColumn(
            "weight", class_counts.weights() if balanced else F.lit(1.0)
        )
    )
    terms = [
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients, strict=True)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
