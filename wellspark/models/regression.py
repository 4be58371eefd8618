"""Linear regression that returns its prediction as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame, label: Column, features: Sequence[Column], untrained: Column
) -> Column:
    """Fit on rows with a non-null label and return the prediction, or ``untrained`` if none exist.

    The normal equation solver needs no iterations. A small ridge penalty keeps the equations
    solvable when features are collinear.
    """
    train_df = df.filter(label.isNotNull()).select(
        label.alias("label"), array_to_vector(F.array(*features)).alias("features")
    )
    if train_df.isEmpty():
        return untrained
    model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))
