"""Tests for the date dimension (checked against Python's calendar) and daily and hourly activity."""

from calendar import monthrange
from datetime import date, timedelta

from bidlens.operators import calendar
from tests.rows import at, bid
from tests.support import create_input_df, values


def month_end(year, month):
    return date(year, month, monthrange(year, month)[1])


def expected_date_row(day):
    iso_year, week, weekday = day.isocalendar()
    quarter = (day.month + 2) // 3
    quarter_start = date(day.year, 3 * quarter - 2, 1)
    suffix = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}.get(
        day.day, "th"
    )
    return {
        "date_dim_id": int(f"{day:%Y%m%d}"),
        "date_actual": day,
        "epoch": (day - date(1970, 1, 1)).total_seconds(),
        "day_suffix": f"{day.day}{suffix}",
        "day_name": f"{day:%A}".ljust(9),
        "day_of_week": weekday,
        "day_of_month": day.day,
        "day_of_quarter": (day - quarter_start).days + 1,
        "day_of_year": day.timetuple().tm_yday,
        "week_of_month": (day.day + 6) // 7,
        "week_of_year": week,
        "week_of_year_iso": f"{day.year}-W{week:02d}-{weekday}",
        "month_actual": day.month,
        "month_name": f"{day:%B}".ljust(9),
        "month_name_abbreviated": f"{day:%b}",
        "quarter_actual": quarter,
        "quarter_name": ["First", "Second", "Third", "Fourth"][quarter - 1],
        "year_actual": iso_year,
        "first_day_of_week": date.fromisocalendar(iso_year, week, 1),
        "last_day_of_week": date.fromisocalendar(iso_year, week, 7),
        "first_day_of_month": day.replace(day=1),
        "last_day_of_month": month_end(day.year, day.month),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": month_end(day.year, 3 * quarter),
        "first_day_of_year": date(iso_year, 1, 1),
        "last_day_of_year": date(iso_year, 12, 31),
        "mmyyyy": f"{day:%m%Y}",
        "mmddyyyy": f"{day:%m%d%Y}  ",
        "weekend_indr": weekday > 5,
    }


def test_date_dimension_matches_python_calendar(spark):
    days = calendar.date_dimension(spark).toArrow().to_pylist()
    assert len(days) == 29_220
    for offset, row in enumerate(days):
        assert list(row.items()) == list(
            expected_date_row(date(1970, 1, 1) + timedelta(offset)).items()
        )


def test_padding_can_be_disabled(spark):
    day_df = calendar.date_dimension(
        spark, date(2021, 5, 3), date(2021, 5, 3), padded=False
    )
    assert values(day_df, "day_name", "month_name", "mmddyyyy") == [
        ("Monday", "May", "05032021")
    ]


def test_daily_activity_includes_days_without_bids(spark):
    bids_df = create_input_df(
        spark, "bid_history", [bid(1, None, 0), bid(2, "al", 7 * 86_400)]
    )
    daily_df = calendar.daily_activity(bids_df).orderBy("date_actual")
    expected = [(1, 0, 1)] + [(0, 0, 1)] * 6 + [(1, 1, 1)]
    assert values(daily_df, "count_bids", "new_bidders", "bids_last_7_days") == expected


def test_concurrency_counts_running_auctions_in_hours_without_bids(spark):
    spans = {"1": (600, 7200), "2": (7200, 7300), "3": (18_000,)}
    bids = [
        bid(1, seconds=offset, auction_id=auction_id)
        for auction_id, span in spans.items()
        for offset in span
    ]
    hourly_df = calendar.concurrent_auctions(
        create_input_df(spark, "bid_history", bids), workers_per_host=1
    )
    assert sorted(values(hourly_df)) == [
        (at(0), 1, 1, at(600), 1),
        (at(3600), 1, 1, at(3600), 1),
        (at(7200), 2, 2, at(7200), 2),
        (at(18_000), 1, 1, at(18_000), 1),
    ]
