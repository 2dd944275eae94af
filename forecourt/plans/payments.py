"""Bookings by payment channel: online or offline (paid at the desk).

A reservation's channel comes from its latest non-deleted initial payment (a single payment or a
first instalment), by arrival order. Unlike the other booking reports, these count each
reservation once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.aggregates import sum_columns
from forecourt.functions.records import is_active, is_not_deleted
from forecourt.functions.spans import Span, timestamp_ntz_literal
from forecourt.operators.joins import skew_join, union_by_name
from forecourt.operators.salting import salted_join
from forecourt.operators.series import fill_missing_periods, explode_by_period
from forecourt.plans import dimensions
from forecourt.plans.facts import build_bookings
from forecourt.settings import EXAMPLE, Settings
from forecourt.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS
from forecourt.sources.tables import Source, Tables, load_tables
from forecourt.storage.files import Path
from forecourt.storage.reports import publish_bundle
from forecourt.storage.scratch import materialise, new_scratch_folder

PAYMENT_TABLES = ("reservations", "business", "payment")

ONLINE, OFFLINE = "Online", "Offline"


def filter_initial_payments(payments_df: DataFrame) -> DataFrame:
    """Return non-deleted initial payments. Any non-null gateway id, even if empty, means online."""
    return payments_df.filter(
        is_not_deleted() & F.col("reservation_count").between(0, 1)
    ).selectExpr(
        "reservation_id", "seq AS payment_seq", "pg_tid IS NOT NULL AS paid_online"
    )


def channel_name(paid_online: Column) -> Column:
    """Map ``paid_online`` to a channel name, defaulting to offline when there is no payment."""
    return F.when(paid_online, ONLINE).otherwise(OFFLINE).alias("channel")


def last_paid_online_agg() -> Column:
    """Return an aggregate expression for whether the latest initial payment was made online."""
    return F.max_by("paid_online", "payment_seq")


def is_sale(settings: Settings) -> Column:
    """Return a predicate for active reservation versions created at or after go-live."""
    return is_active() & (
        F.col("created_at") >= timestamp_ntz_literal(settings.booking_epoch)
    )


def build_bookings_with_sales(
    tables: Tables, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Build bookings with an ``is_sold`` flag.

    The flag is true if any version matches :func:`is_sale` and has a non-deleted dealer group.
    """
    dealer_groups_df = dimensions.get_dealer_groups(tables).selectExpr(
        "group_id", "true AS group_is_live"
    )
    is_sold = F.bool_or(is_sale(settings) & F.col("group_is_live")).alias("is_sold")
    versions_df = tables["reservations"].join(dealer_groups_df, "group_id", "left")
    return build_bookings(versions_df, settings, is_sold, *extra_aggs)


def with_channel(sales_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add a ``channel`` column to a DataFrame with one row per reservation."""
    latest_payments_df = (
        filter_initial_payments(payments_df)
        .groupBy("reservation_id")
        .agg(last_paid_online_agg().alias("paid_online"))
    )
    joined_df = sales_df.join(latest_payments_df, "reservation_id", "left")
    return joined_df.select(channel_name(F.col("paid_online")), *sales_df.columns)


def get_weekly_channels(bookings_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Return the channel of each reservation in ``bookings_df`` sold in the reporting week."""
    sales_df = bookings_df.filter("is_sold AND this_week")
    return with_channel(sales_df.select("reservation_id").distinct(), payments_df)


def count_by_channel(channels_df: DataFrame) -> DataFrame:
    return channels_df.groupBy("channel").agg(F.count("*").alias("reservation_count"))


def build_channel_extract(
    payments_df: DataFrame, history: DataFrame, detail: DataFrame
) -> DataFrame:
    """Left-join initial payments to their reservation's history and detail rows, keeping duplicates.

    This matches the fleet database's payment export. The reports skip both joins because the
    fan-out cannot change a reservation's channel.
    """
    join_key_dfs = (df.select("reservation_id") for df in (history, detail))
    extract_df = salted_join(
        [filter_initial_payments(payments_df), *join_key_dfs],
        "reservation_id",
        how="left",
    )
    return extract_df.select(
        "payment_seq", "reservation_id", channel_name(F.col("paid_online"))
    )


def payment_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE,
    output: Path | None = None,
) -> DataFrame:
    """Publish the channel extract and the paid reservations, and return row counts.

    Both are written to ``payment_extract_<run date>``. The source must have a ``payment_history``
    table. The result has one row per paid reservation, with its row counts in each source table
    and in the extract.
    """
    table_names = ("payment", "payment_history", "reservation_short")
    tables = load_tables(
        spark, source, *table_names, schemas={**SCHEMAS, **OPTIONAL_SCHEMAS}
    )
    initial_payments_df = filter_initial_payments(tables["payment"])
    datasets = {
        "channels": build_channel_extract(*tables.values()),
        "paid_reservations": initial_payments_df.select("reservation_id").distinct(),
    }
    output = output or new_scratch_folder(spark)
    published_df = publish_bundle(
        datasets, output, "payment_extract", settings.run_date
    )["channels"]
    dfs_by_metric = {
        "payment_count": initial_payments_df,
        "history_count": tables["payment_history"].filter("reservation_id IS NOT NULL"),
        "detail_count": tables["reservation_short"].filter(
            "reservation_id IS NOT NULL"
        ),
        "online_rows": published_df.filter(F.col("channel") == ONLINE),
        "offline_rows": published_df.filter(F.col("channel") == OFFLINE),
    }
    indicator_dfs = (
        df.selectExpr("reservation_id", f"1 AS {metric}")
        for metric, df in dfs_by_metric.items()
    )
    return (
        union_by_name(indicator_dfs)
        .groupBy("reservation_id")
        .agg(*sum_columns(*dfs_by_metric))
        .filter("payment_count > 0")
    )


def payment_channel_detail(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the reporting week's bookings with their payment channel.

    A reservation booked in the week must have a version created in it. Those ids are selected
    first with a pushed-down filter, and a semi join drops all other history before aggregation.
    """
    tables = dict(load_tables(spark, source, *PAYMENT_TABLES))
    week_versions_df = tables["reservations"].filter(
        settings.week.span().contains("created_at")
    )
    candidate_ids_df = materialise(week_versions_df.select("reservation_id").distinct())
    for table_name in ("reservations", "payment"):
        tables[table_name] = skew_join(
            tables[table_name], candidate_ids_df, "reservation_id", how="left_semi"
        )
    return get_weekly_channels(
        build_bookings_with_sales(tables, settings), tables["payment"]
    )


def payment_channel_counts(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count the reporting week's bookings per payment channel."""
    return count_by_channel(payment_channel_detail(spark, source, settings))


def payment_channel_backfill(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE
) -> DataFrame:
    """Backfill weekly online and offline booking counts, and the online share, since go-live."""
    tables = load_tables(spark, source, *PAYMENT_TABLES)
    sales_df = with_channel(
        build_bookings_with_sales(tables, settings).filter("is_sold"), tables["payment"]
    )
    weekly_df, _ = explode_by_period(
        sales_df, Span.of("booked_at", "booked_at"), settings.past_weeks
    )
    counts_df = weekly_df.groupBy("week_start").agg(
        F.count_if(F.col("channel") == ONLINE).alias("online_count"),
        F.count_if(F.col("channel") == OFFLINE).alias("offline_count"),
    )
    online_share = F.expr("try_divide(online_count, online_count + offline_count)")
    return fill_missing_periods(counts_df, settings.past_weeks).withColumn(
        "online_share", online_share
    )
