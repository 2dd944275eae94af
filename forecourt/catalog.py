"""Batch job registry. Each job is called as ``job(spark, source, ...)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.ingest import extracts, snapshot
from forecourt.models import bookings as booking_models
from forecourt.models import demand, issue_types, segments
from forecourt.plans import (
    bookings,
    distinct_bookings,
    estimates,
    facts,
    fleet,
    fleet_history,
    history,
    issue_trends,
    issues,
    master_data,
    monthly,
    occupancy,
    payments,
    reserved_days,
    vehicle_use,
    weekly,
)
from forecourt.quality import (
    consistency,
    follow_ups,
    join_audits,
    timeliness,
    validation,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        snapshot.source_snapshot,
        extracts.assignments_per_station,
        weekly.weekly_bundle,
        weekly.weekly_bundle_regional,
        weekly.weekly_bookings_backfill,
        facts.reservation_facts,
        facts.facts_newest_first,
        facts.booking_times,
        bookings.rental_duration_bands,
        bookings.rental_duration_bands_regional,
        bookings.duration_bands_by_dealer_group,
        bookings.reservations_by_model,
        bookings.reservations_by_country_model,
        bookings.reservations_by_registration_type,
        bookings.top_dealerships_per_country,
        distinct_bookings.distinct_bookings_by_model,
        fleet.fleet_by_country_model,
        fleet.fleet_by_dealer,
        fleet.fleet_rollup,
        fleet.rentable_fleet,
        fleet_history.weekly_fleet_history,
        fleet_history.vehicle_transfers,
        master_data.first_assignments,
        master_data.last_vehicle_versions,
        master_data.newest_local_models,
        master_data.model_mapping,
        master_data.rate_plans_per_vehicle,
        payments.payment_channel_detail,
        payments.payment_channel_counts,
        payments.payment_channel_backfill,
        payments.payment_extract,
        reserved_days.weekly_reserved_days,
        reserved_days.reserved_days_detail,
        reserved_days.reserved_days_backfill,
        reserved_days.weekly_utilisation_by_dealership,
        monthly.regional_registrations,
        monthly.monthly_fleet_size,
        monthly.monthly_available_time,
        monthly.monthly_reserved_time,
        monthly.monthly_utilisation,
        monthly.monthly_utilisation_backfill,
        issues.issue_status_report,
        issues.rejected_issues,
        issues.issue_report_profile,
        issues.approx_issue_profile,
        issues.issues_of_reporter,
        issues.values_in_use,
        issue_trends.issue_status_by_region,
        issue_trends.issue_resolution_times,
        issue_trends.issue_backlog_weekly,
        history.reservation_version_history,
        history.reservation_status_transitions,
        history.report_restatement,
        history.booking_cohort_outcomes,
        vehicle_use.vehicle_monthly_utilisation,
        vehicle_use.vehicle_idle_gaps,
        vehicle_use.double_booked_vehicles,
        vehicle_use.booking_conflict_clusters,
        vehicle_use.station_sharing_pools,
        vehicle_use.peak_concurrent_rentals,
        vehicle_use.vehicle_state_at_pickup,
        occupancy.daily_station_occupancy,
        estimates.approx_vehicles_rented,
        estimates.approx_duration_quantiles,
        validation.reservation_validation,
        join_audits.audit_row_counts,
        join_audits.audit_fleet_row_counts,
        join_audits.dropped_reservation_reasons,
        join_audits.fact_fanout_audit,
        consistency.orphan_reference_audit,
        consistency.status_reconciliation,
        consistency.excluded_location_leaks,
        follow_ups.payment_audit,
        follow_ups.overdue_rentals,
        timeliness.late_arrivals,
        booking_models.cancellation_risk_model,
        booking_models.registration_type_model,
        demand.weekly_demand_forecast,
        issue_types.issue_type_classifier,
        segments.dealership_segments,
    )
}
