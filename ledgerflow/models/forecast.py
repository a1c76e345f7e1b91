"""Forecast hourly transaction counts for capacity planning.

Each hourly count is modelled as a daily level times a seasonal share for the hour. Levels depend on
the weekday and a linear trend. Spikes, outages and duplicate deliveries of a day are one-off
events, so outlier hours are excluded from the fit and days are aggregated with medians.

Two seasonal periods are fitted: daily, which averages out more noise, and weekly, which suits a
service with different weekend traffic. The one with the lower error on the validation week (the
week before the forecast) is used.

A single scan counts the rows; the fit then runs on one row per hour of history.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lit,
    median,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from ledgerflow.functions.values import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    transaction_day,
)
from ledgerflow.operators.trends import count_by_step
from ledgerflow.schemas import BIGINT, DOUBLE, INT, columns
from ledgerflow.sources.literals import create_empty_df
from ledgerflow.workspace import materialize

FORECAST_SCHEMA = columns(step=INT, actual_count=BIGINT, forecast_count=DOUBLE)

_MIN_HISTORY_WEEKS = 2


def forecast_last_week(txns: DataFrame) -> DataFrame:
    """Return actual and forecast counts for the last 168 steps, training on all earlier steps.

    History starts at step 1; the result is empty with less than two weeks of training history.
    Empty weeks before the last two training weeks are treated as missing data, not zero demand.
    """
    counts = materialize(count_by_step(txns))
    last_step = counts.agg(F.max("step")).first()[0] or 0
    if last_step < (_MIN_HISTORY_WEEKS + 1) * HOURS_PER_WEEK:
        return create_empty_df(txns.sparkSession, FORECAST_SCHEMA)

    # Fit each period twice: hold out the last week to forecast, and the last two to validate.
    fit_inputs = (
        _fill_missing_hours(counts, last_step)
        .withColumn("period", explode(lit([HOURS_PER_DAY, HOURS_PER_WEEK])))
        .withColumn("target_week", explode(lit([0, 1])))
        .withColumn("seen", expr("if(weeks_back > target_week, actual_count, NULL)"))
        .withColumns({"day": transaction_day(), "hour": expr("step % period")})
    )
    forecasts = _with_forecast(_mask_outliers(fit_inputs)).filter(
        "weeks_back = target_week"
    )
    forecasts = materialize(
        forecasts.select("period", "target_week", *FORECAST_SCHEMA.names)
    )
    error = F.sum(F.abs(col("forecast_count") - col("actual_count"))).alias("error")
    validation_errors = forecasts.filter("target_week = 1").groupBy("period").agg(error)
    is_best = (
        col("period") == validation_errors.orderBy("error", "period").first().period
    )
    return forecasts.filter(is_best & (col("target_week") == 0)).select(
        *FORECAST_SCHEMA.names
    )


def _fill_missing_hours(counts: DataFrame, last_step: int) -> DataFrame:
    """Return ``step``, ``actual_count`` and ``weeks_back`` per hour, filling missing counts with 0.

    Covers the forecast week, the minimum training history and any earlier week that has data.
    """
    week_end = last_step - col("weeks_back") * HOURS_PER_WEEK
    steps = explode(sequence(greatest(week_end - HOURS_PER_WEEK + 1, lit(1)), week_end))
    return (
        counts.selectExpr(f"({last_step} - step) div {HOURS_PER_WEEK} AS weeks_back")
        .union(counts.sparkSession.range(_MIN_HISTORY_WEEKS + 1, numPartitions=1))
        .distinct()
        .withColumn("step", steps)
        .join(counts, "step", "left")
        .selectExpr("int(step)", "zeroifnull(txn_count) AS actual_count", "weeks_back")
    )


def _seasonal_window(*key: str | Column) -> WindowSpec:
    """Return a window partitioned by fit (``period``, ``target_week``) and ``key``."""
    return Window.partitionBy("period", "target_week", *key)


def _mask_outliers(hours: DataFrame) -> DataFrame:
    """Set ``seen`` to null where it is far from an estimate based on hourly and daily medians."""
    observed, baseline = col("seen"), col("usual")
    expected = baseline * col("rough_level")
    is_outlier = F.abs(observed - expected) > 0.3 * expected + 4 * sqrt(expected + 1)
    # The discrete median picks the lower of two counts; averaging them would keep half of a spike.
    low_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seen)")
    rough_level = median(try_divide(observed, baseline)).over(_seasonal_window("day"))
    return (
        hours.withColumn("usual", low_median.over(_seasonal_window("hour")))
        .withColumn("rough_level", coalesce(rough_level, lit(1.0)))
        .withColumn("seen", when(~is_outlier, observed))
    )


def _with_forecast(hours: DataFrame) -> DataFrame:
    """Add ``forecast_count`` for every ``step``, fitted on the non-null counts in ``seen``."""
    is_observed = col("seen").isNotNull()

    def observed_per(unit_col: str, window: WindowSpec) -> Column:
        denominator = F.sum(when(is_observed, col(unit_col))).over(window)
        return try_divide(F.sum("seen").over(window), denominator)

    level, trend = col("level"), col("trend")
    hour_of_week_window = _seasonal_window(col("step") % HOURS_PER_WEEK).orderBy("step")
    weeks_between = lag("weeks_back").over(hour_of_week_window) - col("weeks_back")
    weekly_growth = zeroifnull(median("growth").over(_seasonal_window()))
    expected_level = (
        median(level - trend).over(_seasonal_window(col("day") % DAYS_PER_WEEK)) + trend
    )
    forecast = coalesce(col("share") * expected_level, "usual")
    return (
        hours.withColumn("share", observed_per("rough_level", _seasonal_window("hour")))
        .withColumn(
            "level", when(is_observed, observed_per("share", _seasonal_window("day")))
        )
        .withColumn(
            "growth", (level - lag(level).over(hour_of_week_window)) / weeks_between
        )
        .withColumn("trend", weekly_growth * col("day") / DAYS_PER_WEEK)
        .withColumn("forecast_count", F.round(greatest(forecast, lit(0.0)), 6))
    )
