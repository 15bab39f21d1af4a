"""Feature engineering helpers that tolerate missing values and unseen categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, datediff, expr, lit, when

from crewledger.operators.keyed import lookup
from crewledger.session import materialize


def build_feature_vector(numeric_features: Sequence[Column]) -> Column:
    """Assemble a vector of the features, with nulls imputed as 0, plus a missing-value indicator for each."""
    imputed = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in numeric_features
    ]
    return array_to_vector(
        array(
            *imputed, *(feature.isNull().cast("double") for feature in numeric_features)
        )
    )


def add_category_effects(
    df: DataFrame, priors: Mapping[str, float], residual: Column, weight: Column
) -> DataFrame:
    """Add `effect`, the part of `residual` explained by the categorical columns (smoothed target encoding).

    `residual` must be null outside the training rows. Columns are fitted in the order of `priors`: each
    category gets the weighted mean of the remaining residual, shrunk towards zero by the column's prior
    weight. The means are joined back as a lookup table, so high-cardinality columns are supported.
    Categories not seen in training have zero effect.
    """
    df = df.withColumns({"_residual": residual, "_weight": weight, "effect": lit(0.0)})
    for category_col, prior in priors.items():
        smoothed_mean = F.sum(expr("_weight * (_residual - effect)")) / (
            F.sum("_weight") + prior
        )
        category_means = materialize(
            df.dropna(subset=["_residual"])
            .groupBy(category_col)
            .agg(smoothed_mean.alias("_mean"))
        ).rows
        df = lookup(df, category_means, category_col, nulls_match=True)
        df = df.withColumn("effect", expr("effect + coalesce(_mean, 0)")).drop("_mean")
    return df.drop("_residual", "_weight")


def years_between(start: Column | str, end: Column) -> Column:
    """Return the fractional years from `start` to `end`, or 0 if `end` is earlier."""
    days = datediff(end, start)
    return when(days < 0, 0).otherwise(days) / 365.25
