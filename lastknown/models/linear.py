"""Shared helpers for linear models. Examples store their features in the array column ``inputs``."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lastknown.session import create_small_dataframe

INPUTS = "inputs"


def build_training_set(
    examples: DataFrame, label: Column, prior: list[tuple[list[float], float]]
) -> DataFrame:
    """Convert examples to MLlib format. The ``prior`` pseudo-observations keep the fit well-defined on little data."""
    prior_df = create_small_dataframe(
        examples.sparkSession, prior, f"{INPUTS} array<double>, label double"
    ).coalesce(1)
    observed_df = examples.select(INPUTS, label.cast("double").alias("label"))
    return observed_df.union(prior_df).select(
        array_to_vector(INPUTS).alias("features"), "label"
    )


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor as a native expression, which avoids ML vectors and stays in whole-stage codegen."""
    terms = (
        col(INPUTS)[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))
