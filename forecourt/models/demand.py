"""Weekly booking forecasts per dealer group.

Most groups have too few bookings to estimate their own trend. The forecast is therefore top-down:
it fits one network-wide trend and allocates it by each group's recent share of bookings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import total
from forecourt.functions.periods import Weeks
from forecourt.operators.dedup import keep_first
from forecourt.plans.history import VERSION_ORDER, filter_dated_versions
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.tables import Source, load_table
from forecourt.storage.scratch import materialise

# Exponential decay factor: the weight of each historical week relative to the following week.
WEEKLY_DECAY = 0.93


def forecast_network_trend(
    weeks: int, volume: float, age_weighted_volume: float, horizon: int
) -> list[float]:
    """Forecast bookings for ``horizon`` weeks from a weighted linear fit to the past ``weeks``.

    A week of age k (1-based) has weight ``WEEKLY_DECAY ** k``. ``volume`` is the weighted sum of
    bookings, and ``age_weighted_volume`` is the weighted sum of bookings times age. A ridge penalty
    shrinks the slope when the history is short relative to the horizon.
    """
    # Closed-form sums of weight, weight * k and weight * k**2, including weeks with no bookings.
    tail_weight = WEEKLY_DECAY ** (weeks + 1)
    decay_rate = 1 - WEEKLY_DECAY
    weight_sum = (WEEKLY_DECAY - tail_weight) / decay_rate
    age_sum = (weight_sum - weeks * tail_weight) / decay_rate
    age_sq_sum = (2 * age_sum - weight_sum - weeks**2 * tail_weight) / decay_rate

    mean_age = age_sum / weight_sum
    slope = (mean_age * volume - age_weighted_volume) / (
        age_sq_sum - mean_age * age_sum + horizon**2
    )
    return [
        max(volume / weight_sum + slope * (mean_age + step), 0.0)
        for step in range(horizon)
    ]


def weekly_demand_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE,
    first_week: date | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Return forecast and actual weekly bookings per dealer group, fitted on earlier data.

    If ``first_week`` is omitted, backtests on the last complete weeks, whose actuals are known.
    """
    start_week = first_week or Weeks.before(settings.as_of, weeks).first
    horizon = Weeks(start_week, Weeks.opening_day(start_week, weeks - 1))
    return forecast_bookings(load_table(spark, source, "reservations"), horizon)


def forecast_bookings(reservations: DataFrame, weeks: Weeks) -> DataFrame:
    """Return one row per week in ``weeks`` for each dealer group with a booking before them."""
    versions = filter_dated_versions(reservations).select(
        "reservation_id", "group_id", *VERSION_ORDER
    )
    weekly_counts = materialise(
        keep_first(versions, ["reservation_id"], VERSION_ORDER)
        .filter("group_id IS NOT NULL")
        .groupBy("group_id", weeks.index_of(F.col("created_at")).alias("week"))
        .count()
    )
    week = F.col("week")
    is_past = week < 0
    decayed_count = F.col("count") * F.pow(WEEKLY_DECAY, -week)
    volume = total(decayed_count, where=is_past)
    history_weeks = F.greatest(F.max(-week), F.lit(1))
    network_stats = weekly_counts.agg(
        history_weeks, volume.alias("volume"), total(-week * decayed_count, is_past)
    ).first()

    share = volume / (network_stats.volume or 1)
    forecast_structs = (
        F.struct(
            F.lit(week_start).alias("week_start"),
            total("count", where=week == week_index).alias("actual_count"),
            F.round(share * network_forecast, 6).alias("forecast_count"),
        )
        for week_index, (week_start, network_forecast) in enumerate(
            zip(
                weeks.days(),
                forecast_network_trend(*network_stats, len(weeks)),
                strict=True,
            )
        )
    )
    return (
        weekly_counts.groupBy("group_id")
        .agg(
            F.min("week").alias("first_week"),
            F.array(*forecast_structs).alias("outlook"),
        )
        .filter("first_week < 0")
        .select("group_id", F.inline("outlook"))
    )
