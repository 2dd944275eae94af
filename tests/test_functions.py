from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.functions import text
from forecourt.functions.bitsets import BLOCK_BITS, has_bit, range_bits
from forecourt.functions.periods import Months, Weeks
from forecourt.functions.spans import Span, format_timestamp
from forecourt.session import temporary_conf
from forecourt.settings import EXAMPLE, CountingRules, Region, Settings
from tests.helpers import ts, frame, collect_rows


@pytest.mark.parametrize("as_of", [date(2021, 10, 4), date(2021, 10, 10)])
def test_weeks_before_returns_last_complete_week(as_of):
    week = Weeks.before(as_of)
    assert (week.start, week.end) == (ts("2021-09-27"), ts("2021-10-03 23:59:59"))


@pytest.mark.parametrize(
    ("as_of", "start", "end"),
    [
        (date(2022, 1, 15), "2021-12-01", "2021-12-31 23:59:59"),
        (date(2024, 3, 31), "2024-02-01", "2024-02-29 23:59:59"),
        (date(2021, 10, 1), "2021-09-01", "2021-09-30 23:59:59"),
    ],
)
def test_months_before_returns_last_complete_month(as_of, start, end):
    month = Months.before(as_of)
    assert (month.start, month.end) == (ts(start), ts(end))


def test_past_weeks_start_on_first_monday_from_go_live():
    assert (EXAMPLE.past_weeks.first, len(EXAMPLE.past_weeks)) == (
        date(2020, 9, 21),
        54,
    )
    assert Weeks.since(ts("2021-09-20"), EXAMPLE.as_of).first == date(2021, 9, 20)
    assert Weeks.since(ts("2021-09-20 00:00:01"), EXAMPLE.as_of).first == date(
        2021, 9, 27
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Weeks(date(2021, 9, 21), date(2021, 9, 27)),
        lambda: Weeks(date(2021, 9, 27), date(2021, 9, 20)),
        lambda: CountingRules(band_starts=(0, 30, 7, 90)),
        lambda: Settings(regions=(Region("A"), Region("A"))),
        lambda: Settings(excluded_locations="Test"),
        lambda: Settings(booking_epoch=ts("2020-09-20 22:00+02:00")),
    ],
)
def test_invalid_parameters_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def test_fractional_second_after_week_end_maps_to_next_week(spark):
    weeks = Weeks(date(2021, 9, 20), date(2021, 9, 27))
    expected = [
        (ts("2020-01-01"), 0),
        (ts("2021-09-26 23:59:59"), 0),
        (ts("2021-09-26 23:59:59.000001"), 1),
        (ts("2021-10-03 23:59:59.5"), 2),
        (None, 2),
    ]
    df = frame(spark, "t timestamp_ntz", [row[:1] for row in expected])
    assert collect_rows(df.select("t", weeks.first_ending_from(F.col("t")))) == expected


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_durations_use_wall_clock_time_in_any_time_zone(spark, zone):
    expected = {
        ("2021-09-27 23:00:00", "2021-09-28 01:00"): (1, 1, 7_200),
        ("2021-09-27 10:00:00", "2021-09-28 10:00"): (1, 2, 86_400),
        ("2021-09-27 01:00:00", "2021-09-27 23:00:00.9"): (0, 1, 79_200),
        ("2021-03-28 02:30:00", "2021-03-29 02:30"): (1, 2, 86_400),
    }
    spans_df = frame(
        spark, "a timestamp_ntz, b timestamp_ntz", [(ts(a), ts(b)) for a, b in expected]
    )
    span = Span.of("a", "b")
    with temporary_conf(spark, {"spark.sql.session.timeZone": zone}):
        duration_cols = span.calendar_days(), span.started_days(), span.whole_seconds()
        actual = collect_rows(
            spans_df.select(format_timestamp(span.start), *duration_cols)
        )
    assert actual == [(start, *durations) for (start, _), durations in expected.items()]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.key_number,
            {
                "TASK-007": 7,
                "🚗A\nK-12": 12,
                "TASK-": None,
                "TASK-7\n": None,
                "TASK-٧": None,
            },
        ),
        (
            text.leading_date,
            {
                "2021-09-05 x": date(2021, 9, 5),
                "2021-02-30": None,
                "2021-9-5": None,
                "": None,
            },
        ),
        (
            text.exact_timestamp,
            {
                "2021-09-05": ts("2021-09-05"),
                "2021-09-05 10:11": ts("2021-09-05 10:11"),
                "2021-09-05 24:00": None,
                "2021-09-05 10:11 ": None,
            },
        ),
        (text.fold_ascii, {"  TeST ": "test", "É\t": "É\t", None: None}),
        (
            lambda column: text.recode(column, {"a": "b", "b": "c"}),
            {"a": "b", "A": "A", None: None},
        ),
        (lambda column: text.recode(column, {}), {"a": "a"}),
        (
            lambda column: text.format_report_date(text.leading_date(column)),
            {"2021-09-05": "05-Sep-2021"},
        ),
    ],
)
def test_text_functions(spark, function, expected):
    df = frame(spark, "value string", [(value,) for value in expected])
    assert dict(collect_rows(df.select("value", function("value")))) == expected


def test_range_bits_sets_only_bits_in_range(spark):
    boundaries = [
        -5,
        0,
        1,
        BLOCK_BITS - 1,
        BLOCK_BITS,
        BLOCK_BITS + 1,
        2 * BLOCK_BITS,
        1_000,
    ]
    ranges_df = frame(
        spark, "start int, stop int", [(a, b) for a in boundaries for b in boundaries]
    )
    blocks = F.array(
        *(range_bits(F.col("start"), F.col("stop"), block) for block in range(2))
    )
    positions = F.sequence(F.lit(0), F.lit(2 * BLOCK_BITS - 1))
    set_bits = F.filter(positions, lambda position: has_bit(blocks, position))
    for start, stop, actual in collect_rows(ranges_df.select("*", set_bits)):
        assert actual == list(range(max(start, 0), min(stop, 2 * BLOCK_BITS)))
