"""Job settings: reporting dates and business rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from forecourt.functions.periods import Months, Weeks
from forecourt.sources.tables import Source

# Maps the tracker's standard workflow statuses to their labels in the issue report.
STATUS_LABELS = {
    "Closed": "Done",
    "Customer Review": "Awaiting confirmation",
    "Clarification Required": "In review",
    "New": "In review",
    "Under Review": "In review",
}


@dataclass(frozen=True)
class CountingRules:
    """Rules for counting bookings in the weekly reports.

    Attributes:
        band_starts: Inclusive lower bound, in days, of each of the four rental-length bands.
        distinct_assignments: Deduplicate assignments of the same vehicle to a reservation.
        live_vehicles_only: Look up models in non-deleted vehicle versions only.
        bands_need_model: Exclude vehicles without a known model from the rental-length report.
    """

    band_starts: Sequence[int] = (0, 7, 30, 90)
    distinct_assignments: bool = False
    live_vehicles_only: bool = False
    bands_need_model: bool = True

    def __post_init__(self) -> None:
        if len(self.band_starts) != 4 or list(self.band_starts) != sorted(
            set(self.band_starts)
        ):
            raise ValueError(
                f"band_starts must be four ascending day counts: {self.band_starts}"
            )


STANDARD_RULES = CountingRules()
REGIONAL_RULES = CountingRules(
    band_starts=(0, 7, 29, 90),
    distinct_assignments=True,
    live_vehicles_only=True,
    bands_need_model=False,
)


@dataclass(frozen=True)
class Region:
    """Configuration for one region of the monthly job.

    Attributes:
        name: Label for the region's output rows.
        per_rate_plan: Count a vehicle once for each rate plan it is offered under.
        source: Region-specific source tables. Defaults to the job's source.
    """

    name: str
    per_rate_plan: bool = False
    source: Source | None = None


def today_utc() -> date:
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Settings:
    """All job configuration other than the source tables.

    Attributes:
        as_of: Reports cover the last complete week or month before this date. It only selects the
            period: statuses and deletions always reflect the current state of the tables.
        run_date: Date used in the names of published folders.
        excluded_locations: Exact names of internal sites to exclude from the weekly reports.
        booking_epoch: Service go-live time. Earlier versions are ignored when deriving a
            booking's time.
        rules: Counting rules for the weekly job.
        regional_rules: Counting rules for the regional weekly job.
        monthly_excluded_locations: Exact names of sites to exclude from the monthly job.
        fleet_epoch: Vehicles registered before this time are excluded from the monthly fleet.
        regions: Regions processed by the monthly job.
        reporter_labels: Mapping from tracker user name to organisation.
        status_labels: Mapping from tracker status to reported status.
        train_before: Training cutoff. Models train on data before this date and score the rest.
            Defaults to the start of the reporting week.
        extracted_on: Date the tables were extracted from their databases, if different from the
            run date. Rows dated after it are invalid.
    """

    as_of: date = field(default_factory=today_utc)
    run_date: date = field(default_factory=today_utc)
    excluded_locations: Sequence[str] = ()
    booking_epoch: datetime = datetime(2020, 9, 20, 22)
    rules: CountingRules = STANDARD_RULES
    regional_rules: CountingRules = REGIONAL_RULES
    monthly_excluded_locations: Sequence[str] = ()
    fleet_epoch: datetime = datetime(2020, 1, 1)
    regions: Sequence[Region] = (Region("all"),)
    reporter_labels: Mapping[str, str] = field(default_factory=dict)
    status_labels: Mapping[str, str] = field(default_factory=STATUS_LABELS.copy)
    train_before: date | None = None
    extracted_on: date | None = None

    def __post_init__(self) -> None:
        names = [region.name for region in self.regions]
        if not names or len(set(names)) != len(names):
            raise ValueError(
                f"regions must be one or more, each with its own name: {names}"
            )
        for excluded in (self.excluded_locations, self.monthly_excluded_locations):
            if isinstance(excluded, str):
                raise ValueError(
                    f"Excluded locations must be a list of names: {excluded!r}"
                )
        for epoch in (self.booking_epoch, self.fleet_epoch):
            if not isinstance(epoch, datetime) or epoch.tzinfo is not None:
                raise ValueError(
                    f"An epoch must be a date and time without a zone: {epoch}"
                )

    @property
    def week(self) -> Weeks:
        """The last complete week."""
        return Weeks.before(self.as_of)

    @property
    def month(self) -> Months:
        """The last complete month."""
        return Months.before(self.as_of)

    @property
    def past_weeks(self) -> Weeks:
        """Every complete week since the service went live."""
        return Weeks.since(self.booking_epoch, self.as_of)

    @property
    def training_cutoff(self) -> date:
        return self.train_before or self.week.first


# Settings for the example deployment, and the default for every job. The dates are fixed so that
# results are reproducible. Scheduled runs pass their own settings.
EXAMPLE = Settings(
    as_of=date(2021, 10, 4),
    run_date=date(2021, 10, 4),
    excluded_locations=("Test", "Headquarters"),
    monthly_excluded_locations=("Headquarters",),
    regions=(Region("A"), Region("B", per_rate_plan=True)),
    reporter_labels={f"user{number}": f"ORG_{number % 4}" for number in range(11)},
    status_labels={
        **STATUS_LABELS,
        "Core in progress": "In development(Core)",
        "In Progress (Apps)": "In development(Apps)",
    },
    train_before=date(2021, 7, 1),
    extracted_on=date(2021, 10, 13),
)
