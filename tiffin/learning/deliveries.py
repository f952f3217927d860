"""Predict delivery duration and the probability of a low rating.

Restaurants, couriers and districts have too high a cardinality for one-hot encoding. They are target-encoded with the
smoothed mean label of their training deliveries, and the encodings stay in distributed tables. Only the few
coefficients that combine the encoded features are fitted with Spark ML.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.payouts import PAY_TIERS
from tiffin.functions.times import timestamp_ntz_lit, seconds_between
from tiffin.operators.lookup import lookup
from tiffin.operators.scratch import materialize

# A longer gap between order and delivery means that one of the timestamps is wrong.
MAX_DELIVERY_MINUTES = 12 * 60

_CATEGORICAL_FEATURES = ("restaurant_key", "courier_key", "district", "order_hour")
# Smoothing pseudo-count: each category is encoded as if it had this many extra deliveries at the global mean.
_PRIOR_DELIVERIES = 5
_NUM_FOLDS = 10


def predict_minutes(deliveries: DataFrame, train_before: date) -> DataFrame:
    """Train on deliveries ordered before `train_before`, and predict the duration in minutes of the rest.

    Deliveries with invalid durations are excluded. Delays are multiplicative, so the model fits the log duration;
    exponentiating the prediction estimates the median.
    """
    examples = (
        _extract_features(deliveries)
        .where(_has_valid_duration())
        .withColumn("label", F.log("minutes"))
    )
    scored = _fit_and_score(examples, train_before, ["log_sum"], "gaussian")
    predicted = F.least(F.exp("prediction"), F.lit(float(MAX_DELIVERY_MINUTES)))
    return scored.select(
        "delivery_key",
        F.col("minutes").alias("actual_minutes"),
        predicted.alias("predicted_minutes"),
    )


def predict_low_rating(deliveries: DataFrame, train_before: date) -> DataFrame:
    """Train on deliveries ordered before `train_before`, and predict the risk of a lowest-tier rating for the rest."""
    is_low = F.col("rate") < PAY_TIERS[0].below_rating
    columns = {
        "is_low": is_low,
        "label": is_low.cast("double"),
        "log_minutes": F.when(_has_valid_duration(), F.log("minutes")).otherwise(0.0),
        "misdated": (~_has_valid_duration()).cast("double"),
    }
    examples = _extract_features(deliveries).withColumns(columns)
    scored = _fit_and_score(
        examples,
        train_before,
        ["log_sum", "log_minutes", "misdated"],
        "binomial",
        ["log_minutes"],
    )
    return scored.select(
        "delivery_key", "courier_key", "is_low", F.col("prediction").alias("risk")
    )


def _extract_features(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "delivery_key",
        "restaurant_key",
        "courier_key",
        "order_ts",
        "rate",
        F.substring_index("address", ",", 1).alias("district"),
        F.hour("order_ts").alias("order_hour"),
        F.log1p("delivery_sum").alias("log_sum"),
        (
            seconds_between(F.col("order_ts"), F.col("delivery_ts")).cast("double") / 60
        ).alias("minutes"),
    )


def _has_valid_duration() -> Column:
    return (F.col("minutes") > 0) & (F.col("minutes") <= MAX_DELIVERY_MINUTES)


def _fit_and_score(
    examples: DataFrame,
    train_before: date,
    numeric_cols: Sequence[str],
    family: str,
    baseline_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a model on the examples before `train_before`, and return the rest with a `prediction` of their `label`.

    Encodings are also computed for `baseline_cols`, so the model can compare a value with its per-category mean.
    """
    is_training = F.col("order_ts") < timestamp_ntz_lit(train_before)
    target_cols = ["label", *baseline_cols]
    materialized = materialize(
        examples,
        label_spread=F.stddev_pop(F.when(is_training, F.col("label"))),
        **{name: F.avg(F.when(is_training, F.col(name))) for name in target_cols},
    )
    train_stats = materialized.metrics
    if not train_stats["label_spread"]:
        scored = materialized.rows.where(~is_training).withColumn(
            "prediction", F.lit(train_stats["label"]).cast("double")
        )
        return scored.where("prediction IS NOT NULL")

    fold = F.when(
        is_training, F.pmod(F.xxhash64("delivery_key"), _NUM_FOLDS)
    ).otherwise(-1)
    encoded = with_folds = materialized.rows.withColumn("fold", fold)
    deviations = {
        name: F.when(is_training, F.col(name) - train_stats[name])
        for name in target_cols
    }
    for category in _CATEGORICAL_FEATURES:
        encoded = lookup(
            encoded,
            _compute_target_encodings(with_folds, category, deviations),
            [category, "fold"],
            "left",
        )

    feature_cols = [
        *numeric_cols,
        *(
            f"{category}_{name}"
            for category in _CATEGORICAL_FEATURES
            for name in target_cols
        ),
    ]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        materialize(encoded).rows
    )
    model = GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-3).fit(
        assembled.where(is_training)
    )
    return model.transform(assembled.where(~is_training))


def _compute_target_encodings(
    examples: DataFrame, category: str, deviations: Mapping[str, Column]
) -> DataFrame:
    """Compute the smoothed out-of-fold mean of each of the `deviations`, per `category` value and `fold`.

    A training row's encoding must exclude its own label, or the model would overfit small groups. Leave-one-out
    encoding is not enough: within a large group, the label still leaks through the shift its removal causes in the mean.
    """
    fold_stats = examples.groupBy(category, "fold").agg(
        F.count(deviations["label"]).alias("size"),
        *(
            F.zeroifnull(F.sum(deviation)).alias(name)
            for name, deviation in deviations.items()
        ),
    )

    def sum_other_folds(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(category)) - F.col(name)

    encodings = {
        name: sum_other_folds(name) / (sum_other_folds("size") + _PRIOR_DELIVERIES)
        for name in deviations
    }
    return fold_stats.select(
        category,
        "fold",
        *(encoding.alias(f"{category}_{name}") for name, encoding in encodings.items()),
    )
