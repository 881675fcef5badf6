"""Imputation of missing order profit.

The margin is modelled as a per-category intercept plus linear terms for the discount and log units.
Weighted least squares needs only sums of products, which are computed in a single aggregation.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.missing import finite
from tallymill.operators.cleaning import replace_nan_with_null
from tallymill.operators.joins import lookup_join
from tallymill.staging import collect_or_stage

# Absolute margin at which a row's weight is one half. Weights drop steeply beyond it so that
# outliers, such as mistyped amounts, cannot distort the fit.
_OUTLIER_MARGIN = 2.0
# Weight, in rows, of the prior that shrinks each category's intercept towards the global one.
_PRIOR_WEIGHT = 0.5
# Round fitted parameters to remove floating-point noise that depends on row order.
_DECIMAL_PLACES = 9


@dataclass(frozen=True)
class ProfitModel:
    """A fitted profit margin model.

    Attributes:
        levels: Per-category intercepts, i.e. the margin at the mean feature values.
        overall_level: The fallback intercept for unseen categories.
        centres: The weighted mean of each feature, also used to impute missing values.
        slopes: The change in margin per unit of each feature.
    """

    levels: DataFrame
    overall_level: float
    centres: list[float]
    slopes: list[float]

    def fill(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_profit`` and ``filled_profit`` (recorded profit, else the prediction)."""
        intercept = F.coalesce("_level", F.lit(self.overall_level))
        margin = intercept + _compute_feature_effect(
            _build_features(), self.centres, self.slopes
        )
        prepared_df = replace_nan_with_null(orders).withColumn(
            "_category", _normalize_category()
        )
        return (
            lookup_join(
                prepared_df, self.levels, "_category", match_nulls=True, stored=True
            )
            .withColumn("predicted_profit", F.col("sales") * margin)
            .withColumn("filled_profit", F.coalesce("profit", "predicted_profit"))
            .drop("_category", "_level")
        )


def fit_profit_model(training_df: DataFrame) -> ProfitModel:
    """Fit on rows with ``sales`` and ``profit``, using category, discount and units as features."""
    moments = collect_or_stage(
        _aggregate_category_moments(training_df), "profit-moments"
    )
    n_features = len(_build_features())
    pooled = moments.agg(
        F.array([_pooled_mean(i) for i in range(n_features)]).alias("centres"),
        F.array(
            [F.sum(F.col("scatter")[i]) for i in range(n_features * (n_features + 1))]
        ).alias("scatter"),
        F.try_divide(F.sum("margin_sum"), F.sum("rows")).alias("level"),
    ).first()

    scatter = np.array([value or 0.0 for value in pooled["scatter"]]).reshape(
        n_features, n_features + 1
    )
    solution = np.linalg.solve(
        scatter[:, :n_features] + 1e-6 * np.eye(n_features), scatter[:, n_features]
    )
    slopes = solution.round(_DECIMAL_PLACES).tolist()
    means = [round(value or 0.0, _DECIMAL_PLACES) for value in pooled["centres"]]
    global_intercept = round(pooled["level"] or 0.0, _DECIMAL_PLACES)

    explained = sum(
        slope * (F.zeroifnull(F.col("sums")[i]) - F.col("counts")[i] * mean)
        for i, (mean, slope) in enumerate(zip(means, slopes))
    )
    residual = F.col("margin_sum") - explained
    intercept = (residual + _PRIOR_WEIGHT * global_intercept) / (
        F.col("rows") + _PRIOR_WEIGHT
    )
    intercepts_df = moments.select(
        "_category", F.round(intercept, _DECIMAL_PLACES).alias("_level")
    )
    return ProfitModel(intercepts_df, global_intercept, means, slopes)


def _normalize_category() -> Column:
    """Trim and lowercase the category so that case and padding variants match."""
    return F.lower(F.trim("category"))


def _build_features() -> list[Column]:
    """Return the discount fraction and log units. Each is null if its input is missing or invalid."""
    discount = F.col("discount")
    is_fraction = discount.between(0, 1)
    is_percent = discount.between(1, 100)
    fraction = F.when(is_fraction, discount).when(is_percent, discount / 100)
    return [fraction.cast("double"), F.log1p(F.abs(F.col("units").cast("double")))]


def _compute_feature_effect(
    features: list[Column], means: list[float], slopes: list[float]
) -> Column:
    return sum(
        slope * F.coalesce(feature - mean, F.lit(0.0))
        for feature, mean, slope in zip(features, means, slopes)
    )


def _aggregate_category_moments(training_df: DataFrame) -> DataFrame:
    """Compute each category's weighted sums, and its scatter matrix over rows with all features."""
    margin = finite(
        F.try_divide(F.col("profit").cast("double"), F.col("sales").cast("double"))
    )
    weight = 1 / (1 + (margin / _OUTLIER_MARGIN) ** 4)
    features = _build_features()
    complete_weight = F.when(sum(features).isNotNull(), weight)

    def co_moment(x: Column, y: Column) -> Column:
        product_of_sums = F.sum(complete_weight * x) * F.sum(complete_weight * y)
        return F.sum(complete_weight * x * y) - F.try_divide(
            product_of_sums, F.sum(complete_weight)
        )

    scatter = [
        co_moment(feature, other)
        for feature in features
        for other in [*features, margin]
    ]
    return (
        training_df.filter(margin.isNotNull())
        .groupBy(_normalize_category().alias("_category"))
        .agg(
            F.sum(weight).alias("rows"),
            F.sum(weight * margin).alias("margin_sum"),
            F.array([F.sum(weight * feature) for feature in features]).alias("sums"),
            F.array(
                [
                    F.sum(weight * feature.isNotNull().cast("int"))
                    for feature in features
                ]
            ).alias("counts"),
            F.array(scatter).alias("scatter"),
        )
    )


def _pooled_mean(feature_index: int) -> Column:
    return F.try_divide(
        F.sum(F.col("sums")[feature_index]), F.sum(F.col("counts")[feature_index])
    )
