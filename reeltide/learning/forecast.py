"""Forecast each tracked video's view gain over the next 24 hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    desc,
    expm1,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    row_number,
    struct,
    when,
)

from reeltide.functions.times import (
    MICROS_PER_DAY,
    instant,
    micros_between,
    whole_days_between,
)
from reeltide.learning.store import model_path, write_model_card
from reeltide.metrics.deltas import READING_FIELDS, view_series
from reeltide.runtime.scratch import materialize

# Ridge penalty expressed as a number of pseudo-examples, so regularisation weakens as the training set grows.
_PRIOR_EXAMPLES = 10
# View counts are 64-bit integers, so the natural log of a gain cannot exceed this value.
_MAX_LOG_GAIN = 44.0


def _log_gain(gain: Column) -> Column:
    return log1p(when(gain < 0, 0.0).otherwise(gain))


def _log_daily_view_rate(earlier: Column, later: Column) -> Column:
    """Return log1p of the views gained per 24 hours between two snapshots. A zero view count is treated as missing."""
    days = micros_between(earlier["fetched_at"], later["fetched_at"]) / MICROS_PER_DAY
    gain = later["view_count"].cast("double") - earlier["view_count"]
    return when(
        (days > 0) & (earlier["view_count"] > 0) & (gain >= 0), _log_gain(gain / days)
    )


def _build_daily_examples(snapshots_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one example per video and 24-hour period up to the cutoff, with recent view rates and the next day's gain."""
    snapshot = struct(*READING_FIELDS)
    daily_df = (
        view_series(snapshots_df)
        .filter((col("fetched_at") <= instant(cutoff)) & col("view_count").isNotNull())
        .groupBy(
            "external_id",
            whole_days_between("fetched_at", instant(cutoff)).alias("days_ago"),
        )
        .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
    )
    window = Window.partitionBy("external_id").orderBy(desc("days_ago"))
    last = col("last")
    last_lag1 = lag("last").over(window)
    last_lag2 = lag("last", 2).over(window)
    has_next_day = lead("days_ago").over(window) == col("days_ago") - 1
    next_gain = lead("last.view_count").over(window).cast("double") - last["view_count"]
    return daily_df.select(
        "external_id",
        "days_ago",
        last["view_count"].alias("last_views"),
        row_number().over(window).alias("days_tracked"),
        _log_daily_view_rate(col("first"), last).alias("within_day"),
        _log_daily_view_rate(last_lag1, last).alias("over_day"),
        _log_daily_view_rate(last_lag2, last_lag1).alias("day_before"),
        when(has_next_day, _log_gain(next_gain)).alias("label"),
    )


def _best_available_view_rate() -> Column:
    return coalesce("within_day", "over_day", "day_before")


def _features() -> list[Column]:
    """Build features from the recent view rate, its trend and days tracked, falling back to view count without a rate."""
    log_rate = _best_available_view_rate()
    log_views = _log_gain(col("last_views"))
    inverse_age = 1 / col("days_tracked")
    rate_terms = [
        lit(1),
        log_rate,
        inverse_age,
        log_views,
        col("over_day") - log_rate,
        col("day_before") - log_rate,
    ]
    fallback_terms = [lit(1), log_views, inverse_age]
    terms = [
        *(when(log_rate > 0, term) for term in rate_terms),
        *(when(log_rate.isNull(), term) for term in fallback_terms),
        log_rate == 0,
        col("last_views") == 0,
    ]
    return [coalesce(term.cast("double"), lit(0.0)) for term in terms]


def forecast_gains(
    snapshots_df: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Return ``last_views`` and ``predicted_gain`` for each video with a snapshot in the 24 hours up to ``cutoff``.

    A ridge regression is fitted over the full history on the residual between the log gain and the video's recent log
    view rate, so with little training data the forecast stays close to that rate. The day ending at the cutoff is held
    out, and its mean absolute error is saved with the model. Snapshots after the cutoff are ignored.
    """
    features = _features()
    baseline = coalesce(_best_available_view_rate(), lit(0.0))
    examples_df = materialize(
        _build_daily_examples(snapshots_df, cutoff), "video-days"
    ).withColumns(
        {
            "features": array_to_vector(array(*features)),
            "departure": col("label") - baseline,
        }
    )
    train_df = examples_df.filter(
        (col("days_ago") > 1) & col("label").isNotNull()
    ).select("features", "departure")
    n_training = train_df.count()
    parameters = {
        "regParam": _PRIOR_EXAMPLES / (n_training + 1),
        "solver": "normal",
        "fitIntercept": False,
        "standardization": False,
    }
    # An all-zero row does not affect the coefficients, and keeps the fit from failing on an empty training set.
    zeros = array_to_vector(array_repeat(lit(0.0), len(features)))
    zero_row_df = snapshots_df.sparkSession.range(1, numPartitions=1).select(
        zeros, lit(0.0)
    )
    LinearRegression(labelCol="departure", **parameters).fit(
        train_df.union(zero_row_df)
    ).save(model_path(model_dir))
    predictions_df = LinearRegressionModel.load(model_path(model_dir)).transform(
        examples_df
    )
    log_gain = least(
        greatest(baseline + col("prediction"), lit(0.0)), lit(_MAX_LOG_GAIN)
    )

    held_out_df = predictions_df.filter(col("days_ago") == 1)
    n_held_out, mae = held_out_df.agg(
        count("label"), avg(F.abs(log_gain - col("label")))
    ).first()
    card = {
        "parameters": parameters,
        "cutoff": cutoff.isoformat(),
        "n_training": n_training,
        "n_held_out": n_held_out,
        "held_out_log_error": mae,
    }
    write_model_card(snapshots_df.sparkSession, model_dir, card)
    current_df = predictions_df.filter(col("days_ago") == 0)
    return current_df.select(
        "external_id", "last_views", expm1(log_gain).alias("predicted_gain")
    )
