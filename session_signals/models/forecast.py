"""Walk-forward validation of session features as predictors of the next index return."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, sqrt, when
from pyspark.sql.types import IntegerType

from session_signals.schemas import DOUBLE, LONG, schema
from session_signals.sources.lookups import create_local_df

_COEFFICIENT_COLUMNS = ("intercept", "mean_weight", "std_weight", "log_count_weight")
COEFFICIENTS_SCHEMA = schema(
    year=IntegerType(), train_count=LONG, **dict.fromkeys(_COEFFICIENT_COLUMNS, DOUBLE)
)


def _predictor_columns() -> list[Column]:
    return [lit(1.0), col("sent_mean"), col("sent_std"), log("news_count")]


def fit_yearly_models(
    observations: DataFrame, penalty: float = 1.0, min_rows: int = 10
) -> DataFrame:
    """Fit one ridge regression of ``next_return`` per year, trained on all earlier years.

    Spark aggregates the variables' cross products per year in one pass. Each year's coefficients
    are then solved from the cumulative sums as a 4 x 4 system. The intercept is not penalised.
    """
    variables = [*_predictor_columns(), col("next_return")]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    has_return = col("next_return").isNotNull()
    cross_products = [
        F.sum(when(has_return, variables[i] * variables[j]).otherwise(0.0))
        for i, j in index_pairs
    ]
    yearly_sums = (
        observations.groupBy(F.year("session")).agg(array(*cross_products)).collect()
    )

    penalty_matrix = np.diag([0.0] + [penalty] * (len(_COEFFICIENT_COLUMNS) - 1))
    gram_matrix = np.zeros((len(variables), len(variables)))
    models = []
    for year, totals in sorted(yearly_sums):
        train_count = int(gram_matrix[0, 0])
        if train_count >= min_rows:
            weights = np.linalg.solve(
                gram_matrix[:-1, :-1] + penalty_matrix, gram_matrix[:-1, -1]
            )
            models.append((year, train_count, *weights.tolist()))
        for (i, j), total in zip(index_pairs, totals):
            gram_matrix[i, j] = gram_matrix[j, i] = gram_matrix[i, j] + total
    return create_local_df(observations.sparkSession, models, COEFFICIENTS_SCHEMA)


def predict_returns(observations: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Predict each session's next return with its year's model, dropping years without one."""
    prediction = sum(
        col(weight) * value
        for weight, value in zip(_COEFFICIENT_COLUMNS, _predictor_columns())
    )
    return (
        observations.withColumn("year", F.year("session"))
        .join(coefficients, "year")
        .select(
            "session",
            "train_count",
            prediction.alias("predicted_return"),
            "next_return",
        )
    )


def compute_yearly_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the yearly RMSE of the predictions and of a zero-return baseline."""
    actual = col("next_return")
    return (
        predictions.groupBy(F.year("session").alias("year"))
        .agg(
            count(actual).alias("sessions"),
            sqrt(avg((col("predicted_return") - actual) ** 2)).alias("rmse"),
            sqrt(avg(actual**2)).alias("no_change_rmse"),
        )
        .orderBy("year")
    )
