"""Day-ahead forecasts of each request group's hourly load.

The model is multiplicative: a group's daily level, times a weekday or weekend factor, times each
hour's share. Individual groups are bursty, so the factor is pooled across all groups. The hourly
profile is also pooled, except to the extent that a group deviates from it consistently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmeter.functions.ticks import DAY_MS, HOUR_MS, floor_div, floor_to, midnight_ms
from hitmeter.operators.request_log import deduplicate_requests

BASELINE_MEAN_DAYS = 14
METHODS = ("forecast_requests", "day_before", "fortnight_mean")


def count_hourly_requests(request_log: DataFrame) -> DataFrame:
    """Count deduplicated `requests` by request group and arrival hour."""
    return (
        deduplicate_requests(
            request_log.dropna(subset="request_group"), "request_group", "arrival_ms"
        )
        .groupBy("request_group", floor_to("arrival_ms", HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("requests"))
    )


def forecast_day(hourly_counts: DataFrame, date: dt.date) -> DataFrame:
    """Return the `METHODS` forecasts and `actual_requests` per known group and hour of `date`.

    Forecasts use all hours before `date` and no later data.
    """
    day_start_ms = midnight_ms(date)
    age_days = F.col("age")
    requests = F.col("requests")
    counts_with_age = hourly_counts.withColumns(
        {
            "age": -floor_div(F.col("hour_ms") - day_start_ms, DAY_MS),
            "time_ms": F.pmod("hour_ms", F.lit(DAY_MS)),
        }
    )
    is_history = age_days > 0

    def sum_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, requests))

    hourly_totals = counts_with_age.groupBy("request_group", "time_ms").agg(
        sum_requests_if(age_days == 0).alias("actual_requests"),
        sum_requests_if(age_days == 1).alias("day_before"),
        sum_requests_if(age_days.between(1, BASELINE_MEAN_DAYS)).alias("fortnight"),
        sum_requests_if(is_history & (age_days % 2 == 1)).alias("odd_days"),
        sum_requests_if(is_history & (age_days % 2 == 0)).alias("even_days"),
    )
    hour_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.lit(DAY_MS - HOUR_MS), F.lit(HOUR_MS)
    )
    group_hour_grid = (
        counts_with_age.filter(is_history)
        .select("request_group")
        .distinct()
        .withColumn("time_ms", F.explode(hour_offsets))
        .join(hourly_totals, ["request_group", "time_ms"], "left")
    )

    history_total, expected_total = _past_and_expected_total(
        counts_with_age.filter(is_history), date
    )
    pooled_profile = (
        counts_with_age.filter(is_history)
        .groupBy("time_ms")
        .agg((F.sum(requests) / history_total).alias("share"))
    )

    group_window = Window.partitionBy("request_group")

    def compute_residual(column: str) -> Column:
        return F.col(column) - F.sum(column).over(group_window) * F.col("share")

    odd_residual = F.col("odd_departure")
    even_residual = F.col("even_departure")
    residual_exprs = {
        "odd_departure": compute_residual("odd_days"),
        "even_departure": compute_residual("even_days"),
    }
    # Split-half reliability: how consistent a group's residuals are between odd and even days.
    signal_variance = 4 * F.sum(odd_residual * even_residual).over(group_window)
    total_variance = F.sum((odd_residual + even_residual) ** 2).over(group_window)
    reliability = F.try_divide(signal_variance, total_variance)
    observed = F.col("odd_days") + F.col("even_days")
    smoothed = observed - (1 - F.greatest(reliability, F.lit(0.0))) * (
        odd_residual + even_residual
    )
    scale = expected_total / history_total
    return (
        group_hour_grid.join(pooled_profile, "time_ms", "left")
        .fillna(0)
        .withColumns(residual_exprs)
        .select(
            "request_group",
            (F.col("time_ms") + day_start_ms).alias("hour_ms"),
            "actual_requests",
            F.greatest(smoothed * scale, F.lit(0.0)).alias("forecast_requests"),
            F.col("day_before").cast("double"),
            (F.avg("fortnight").over(group_window) / BASELINE_MEAN_DAYS).alias(
                "fortnight_mean"
            ),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics for the model and the two naive baselines, one row per `method`."""
    error = F.col("predicted") - F.col("actual_requests")
    return (
        forecasts.unpivot("actual_requests", list(METHODS), "method", "predicted")
        .groupBy("method")
        .agg(
            F.sum(error * error).alias("squared_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def _past_and_expected_total(history: DataFrame, date: dt.date) -> tuple[int, float]:
    """Return the historical request total and the expected total for `date`, across all groups.

    The expected total is the mean over days of the same type (weekday or weekend), falling back
    to all days. A day with no requests is treated as missing data rather than zero load.
    """
    is_weekend = F.pmod(date.weekday() - F.col("age"), F.lit(7)) >= 5
    day_type_mean = F.avg(
        F.when(is_weekend == (date.weekday() >= 5), F.col("requests"))
    )
    history_total, expected_total = (
        history.groupBy("age")
        .agg(F.sum("requests").alias("requests"))
        .agg(F.sum("requests"), F.coalesce(day_type_mean, F.avg("requests")))
        .first()
    )
    return history_total or 1, expected_total or 0.0
