"""SQL queries for the weekly bundles in long format and the weekly bookings backfill."""

from forecourt.plans.sql import bookings, fleet, payments, utilisation
from forecourt.plans.sql.common import FACTS_CTE, WEEKS_CTE

_BAND_COLUMNS = "up_to_1_week, up_to_1_month, months_1_to_3, over_3_months, total"
_DEALER_KEY = """concat_ws('|',
    country_name, dealer_group, strftime(dealer_group_created_at, '%Y-%m-%d %H:%M:%S'),
    dealership, strftime(dealership_created_at, '%Y-%m-%d %H:%M:%S'))"""


def _unpivot_report_sql(
    report: str, statement: str, row_key: str, measures: str
) -> str:
    return f"""
    SELECT '{report}' AS report, {row_key} AS row_key, measure, value
    FROM ({statement}) UNPIVOT (value FOR measure IN ({measures}))"""


def _bundle_sql(
    bands_name: str, bands_sql: str, by_model_sql: str, by_type_sql: str
) -> str:
    report_specs = (
        (bands_name, bands_sql, "''", _BAND_COLUMNS),
        (
            "reservations_by_model",
            by_model_sql,
            "standard_model",
            "week_count, total_count",
        ),
        (
            "fleet_by_country_model",
            fleet.FLEET_BY_COUNTRY_MODEL,
            "country_name || '|' || standard_model",
            "vehicle_count",
        ),
        ("fleet_by_dealer", fleet.FLEET_BY_DEALER, _DEALER_KEY, "vehicle_count"),
        (
            "payment_channel_counts",
            payments.PAYMENT_CHANNEL_COUNTS,
            "channel",
            "reservation_count",
        ),
        (
            "reservations_by_registration_type",
            by_type_sql,
            "registration_type",
            "reservation_count, booked_at_count",
        ),
        (
            "weekly_reserved_days",
            utilisation.WEEKLY_RESERVED_DAYS,
            "''",
            "reserved_days",
        ),
    )
    return " UNION ALL ".join(_unpivot_report_sql(*spec) for spec in report_specs)


WEEKLY_BUNDLE = _bundle_sql(
    "rental_duration_bands",
    bookings.RENTAL_DURATION_BANDS,
    bookings.RESERVATIONS_BY_MODEL,
    bookings.RESERVATIONS_BY_REGISTRATION_TYPE,
)

WEEKLY_BUNDLE_REGIONAL = _bundle_sql(
    "rental_duration_bands_regional",
    bookings.RENTAL_DURATION_BANDS_REGIONAL,
    bookings.RESERVATIONS_BY_MODEL_REGIONAL,
    bookings.RESERVATIONS_BY_REGISTRATION_TYPE_REGIONAL,
)

WEEKLY_BOOKINGS_BACKFILL = f"""
WITH {FACTS_CTE}, {WEEKS_CTE}
SELECT week_start, standard_model,
       count(*) FILTER (booked_at >= opens) AS week_count, count(*) AS total_count
FROM weeks JOIN facts ON booked_at <= closes
WHERE standard_model IS NOT NULL GROUP BY ALL
"""
