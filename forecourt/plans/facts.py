"""Booking facts: the rows counted by the weekly booking reports.

A fact is one combination of an active reservation version, a vehicle assigned to the reservation
at a reportable station, a model that the vehicle has had, that model's standard model, and a rate
plan that the vehicle is offered under. Duplicate keys fan out at every join, so facts outnumber
reservations, and one reservation with many versions and assignments can produce billions.

Reports therefore never materialize the facts. They pre-aggregate a reservation's active
``versions`` and a vehicle's ``weight`` (models times rate plans), and multiply the two. Only
:func:`build_fact_rows` performs the row-level join, for callers that need individual facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.aggregates import alias_columns
from forecourt.functions.records import (
    RENTAL_END,
    RENTAL_START,
    band_conditions,
    is_active,
)
from forecourt.operators.joins import skew_join, union_by_name
from forecourt.operators.numbering import add_row_numbers
from forecourt.operators.salting import salted_join
from forecourt.plans import dimensions
from forecourt.settings import EXAMPLE, CountingRules, Settings
from forecourt.sources.tables import Source, Tables, load_table, load_tables

RATE_PLAN_TABLES = ("rental_vehicles", "locations", "chargevehicle", "charge")
ASSIGNMENT_TABLES = (*RATE_PLAN_TABLES, "vehicles", "vehicle_models")
FACT_TABLES = ("reservations", *ASSIGNMENT_TABLES)


def booked_at_agg(settings: Settings) -> Column:
    """Return an aggregate for the earliest ``created_at`` from go-live to the reporting week's end.

    Any version can set the booking time, even a deleted or cancelled one, so apply this to all of
    a reservation's versions.
    """
    return F.min(F.when(_is_in_booking_window(settings), F.col("created_at"))).alias(
        "booked_at"
    )


def active_version_count_agg() -> Column:
    return F.count_if(is_active()).alias("versions")


def band_version_count_aggs(rules: CountingRules) -> list[Column]:
    """Return aggregates that count the active versions in each rental duration band."""
    active = is_active()
    bands = band_conditions(rules.band_starts)
    return alias_columns(
        {band: F.count_if(active & in_band) for band, in_band in bands.items()}
    )


def build_bookings(
    reservations: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Return one row per booked, active reservation.

    Each row has ``booked_at``, a ``this_week`` flag, the number of active ``versions``, and the
    aggregates in ``extra_aggs``.
    """
    summary = reservations.groupBy("reservation_id").agg(
        booked_at_agg(settings), active_version_count_agg(), *extra_aggs
    )
    return _filter_active_bookings(summary, settings)


def build_bookings_per_group(
    reservations: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Like :func:`build_bookings`, but with one row per dealer group in the active versions."""
    summary = reservations.groupBy("reservation_id", "group_id").agg(
        booked_at_agg(settings), active_version_count_agg(), *extra_aggs
    )
    # Versions are already aggregated, so each window partition holds one row per dealer group.
    earliest_booked_at = F.min("booked_at").over(Window.partitionBy("reservation_id"))
    return _filter_active_bookings(
        summary.withColumn("booked_at", earliest_booked_at), settings
    )


def compute_vehicle_weights(tables: Tables, settings: Settings, *by: str) -> DataFrame:
    """Compute each vehicle's ``weight``: its number of facts per assignment and active version.

    Pass ``"standard_model"`` to get one weight per vehicle and standard model.
    """
    return (
        _get_vehicles_with_models(tables, settings)
        .groupBy("vehicle_id", *by)
        .agg(F.count("*").alias("model_count"))
        .join(dimensions.count_rate_plans_per_vehicle(tables), "vehicle_id")
        .selectExpr("vehicle_id", *by, "model_count * plan_count AS weight")
    )


def assignment_weights(tables: Tables, settings: Settings, *by: str) -> DataFrame:
    """Sum the weights from :func:`compute_vehicle_weights` over each reservation's assignments."""
    return _sum_weights_per_reservation(
        tables, settings, compute_vehicle_weights(tables, settings, *by), *by
    )


def plan_weights(tables: Tables, settings: Settings) -> DataFrame:
    """Like :func:`assignment_weights`, but for counting rules that ignore models."""
    return _sum_weights_per_reservation(
        tables, settings, _get_rate_plan_weights(tables)
    )


def compute_report_weights(tables: Tables, settings: Settings) -> DataFrame:
    """Compute the weights for the weekly reports in a single pass over the assignments.

    Rows where ``by_model`` is true match :func:`assignment_weights` per standard model. If the
    rules count rental durations without models, the remaining rows match :func:`plan_weights`.
    """
    model_weights = compute_vehicle_weights(tables, settings, "standard_model")
    weight_dfs = [model_weights.withColumn("by_model", F.lit(True))]
    if not settings.rules.bands_need_model:
        weight_dfs.append(
            _get_rate_plan_weights(tables).withColumn("by_model", F.lit(False))
        )
    return _sum_weights_per_reservation(
        tables, settings, union_by_name(weight_dfs), "standard_model", "by_model"
    )


def build_facts_per_reservation(
    tables: Tables, settings: Settings, *by: str
) -> DataFrame:
    """Join bookings to their weights. Each row represents ``versions * weight`` facts."""
    weights = assignment_weights(tables, settings, *by)
    return build_bookings(tables["reservations"], settings).join(
        weights, "reservation_id"
    )


def build_facts_per_vehicle(
    tables: Tables, settings: Settings, *time_keys: Column | str
) -> DataFrame:
    """Return ``versions`` and ``weight`` per vehicle, standard model and booking ``time_keys``.

    This is cheaper for reports by model that need no per-reservation metrics: assignments are
    aggregated before the join with models, instead of being shuffled once per model.
    """
    bookings = build_bookings(tables["reservations"], settings)
    return (
        skew_join(
            _get_assignments_with_stations(tables, settings), bookings, "reservation_id"
        )
        .groupBy("vehicle_id", *time_keys)
        .agg(F.sum("versions").alias("versions"))
        .join(compute_vehicle_weights(tables, settings, "standard_model"), "vehicle_id")
    )


def weighted_fact_count(versions_col: str = "versions") -> Column:
    """Return the number of facts that a weighted row represents."""
    return F.expr(f"{versions_col} * weight")


def build_fact_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per fact. Tables that share a join key are shuffled on it only once."""
    active = tables["reservations"].filter(is_active())
    pickups = _get_assignments_with_stations(tables, settings)
    models = _get_vehicles_with_models(tables, settings)
    offers = dimensions.get_rate_plan_offers(tables)
    assignments = dimensions.get_assignments(tables)
    vehicle_key_sources = [assignments, tables["vehicles"], tables["chargevehicle"]]
    assigned_vehicles = salted_join(
        [pickups, models, offers], "vehicle_id", like=vehicle_key_sources
    )
    booked_times = _get_booking_times(tables["reservations"], settings)
    facts = salted_join(
        [active, booked_times, assigned_vehicles],
        "reservation_id",
        like=[active, assignments],
    )
    return facts.select(
        "id",
        "reservation_id",
        "reservation_status",
        RENTAL_START,
        RENTAL_END,
        "vehicle_id",
        "pickup_station_id",
        "station_name",
        "model_id",
        "local_model",
        "standard_model",
        "booked_at",
    )


def reservation_facts(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return all booking facts with station, vehicle, local and standard model and booking time."""
    return build_fact_rows(load_tables(spark, source, *FACT_TABLES), settings)


def facts_newest_first(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return all booking facts with row numbers in descending order of booking time."""
    facts = reservation_facts(spark, source, settings).select(
        "booked_at", "id", "reservation_id", "vehicle_id", "standard_model"
    )
    tiebreakers = map(F.asc_nulls_last, ("id", "vehicle_id", "standard_model"))
    return add_row_numbers(facts, [F.desc_nulls_last("booked_at"), *tiebreakers])


def booking_times(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the booking time of each reservation, even if it was later cancelled or deleted."""
    return _get_booking_times(load_table(spark, source, "reservations"), settings)


def _get_booking_times(reservations: DataFrame, settings: Settings) -> DataFrame:
    versions = reservations.filter(
        F.isnotnull("reservation_id") & _is_in_booking_window(settings)
    )
    return versions.groupBy("reservation_id").agg(
        F.min("created_at").alias("booked_at")
    )


def _is_in_booking_window(settings: Settings) -> Column:
    return settings.week.span(since=settings.booking_epoch).contains("created_at")


def _get_rate_plan_weights(tables: Tables) -> DataFrame:
    return dimensions.count_rate_plans_per_vehicle(tables).withColumnRenamed(
        "plan_count", "weight"
    )


def _filter_active_bookings(summary: DataFrame, settings: Settings) -> DataFrame:
    bookings = summary.filter(
        "reservation_id IS NOT NULL AND booked_at IS NOT NULL AND versions > 0"
    )
    return bookings.withColumn("this_week", settings.week.span().contains("booked_at"))


def _get_vehicles_with_models(tables: Tables, settings: Settings) -> DataFrame:
    vehicle_models = dimensions.get_vehicle_model_pairs(tables, settings.rules)
    return vehicle_models.join(dimensions.get_model_hierarchy(tables), "model_id")


def _get_assignments_with_stations(tables: Tables, settings: Settings) -> DataFrame:
    stations = dimensions.get_pickup_stations(tables, settings)
    return dimensions.get_assignments(tables, settings.rules).join(
        stations, "pickup_station_id"
    )


def _sum_weights_per_reservation(
    tables: Tables, settings: Settings, vehicle_weights: DataFrame, *by: str
) -> DataFrame:
    # A vehicle has at most one weight per model, so only the assignments can cause key skew.
    skew_sources = [dimensions.get_assignments(tables)]
    return (
        salted_join(
            [_get_assignments_with_stations(tables, settings), vehicle_weights],
            "vehicle_id",
            like=skew_sources,
        )
        .groupBy("reservation_id", *by)
        .agg(F.sum("weight").alias("weight"))
    )
