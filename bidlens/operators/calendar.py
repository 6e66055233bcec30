"""The date dimension and daily and hourly site activity reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.stats import mean
from bidlens.functions.times import (
    HOUR,
    date_of,
    iso_weekday,
    period_index,
    period_start,
)
from bidlens.operators.auctions import filter_won_auctions
from bidlens.sources.scratch import materialize

FIRST_DATE = date(1970, 1, 1)
LAST_DATE = date(2049, 12, 31)


def _format_ordinal(number: Column) -> Column:
    last_digit_suffix = F.get(F.lit(["th", "st", "nd", "rd"]), number % 10)
    suffix = F.coalesce(F.when(~number.between(11, 13), last_digit_suffix), F.lit("th"))
    return F.concat(number.cast("string"), suffix)


def calendar_columns(day: Column, padded: bool = True) -> list[Column]:
    """Derive the 29 date dimension columns from a date column.

    Two conventions are kept for compatibility with existing reports. First, the year columns use
    the ISO week-year while ``week_of_year_iso`` starts with the calendar year, so that label is not
    unique around New Year. Second, day names, month names and ``mmddyyyy`` are right-padded with
    spaces to a fixed width unless ``padded`` is False.
    """

    def format_date(pattern: str, width: int) -> Column:
        formatted = F.date_format(day, pattern)
        return F.rpad(formatted, width, " ") if padded else formatted

    weekday = iso_weekday(day)
    week = F.weekofyear(day)
    monday = F.trunc(day, "week")
    quarter_start = F.trunc(day, "quarter")
    iso_year = F.year(F.date_add(monday, 3))
    columns = {
        "date_dim_id": F.date_format(day, "yyyyMMdd").cast("int"),
        "date_actual": day,
        "epoch": F.unix_date(day).cast("long") * 86_400,
        "day_suffix": _format_ordinal(F.dayofmonth(day)),
        "day_name": format_date("EEEE", 9),
        "day_of_week": weekday,
        "day_of_month": F.dayofmonth(day),
        "day_of_quarter": F.datediff(day, quarter_start) + 1,
        "day_of_year": F.dayofyear(day),
        "week_of_month": F.ceil(F.dayofmonth(day) / 7).cast("int"),
        "week_of_year": week,
        "week_of_year_iso": F.format_string(
            "%04d-W%02d-%d", F.year(day), week, weekday
        ),
        "month_actual": F.month(day),
        "month_name": format_date("MMMM", 9),
        "month_name_abbreviated": F.date_format(day, "MMM"),
        "quarter_actual": F.quarter(day),
        "quarter_name": F.element_at(
            F.lit(["First", "Second", "Third", "Fourth"]), F.quarter(day)
        ),
        "year_actual": iso_year,
        "first_day_of_week": monday,
        "last_day_of_week": F.date_add(monday, 6),
        "first_day_of_month": F.trunc(day, "month"),
        "last_day_of_month": F.last_day(day),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": F.last_day(F.add_months(quarter_start, 2)),
        "first_day_of_year": F.make_date(iso_year, F.lit(1), F.lit(1)),
        "last_day_of_year": F.make_date(iso_year, F.lit(12), F.lit(31)),
        "mmyyyy": F.date_format(day, "MMyyyy"),
        "mmddyyyy": format_date("MMddyyyy", 10),
        "weekend_indr": weekday >= 6,
    }
    return [column.alias(name) for name, column in columns.items()]


def date_dimension(
    spark: SparkSession,
    start_date: date = FIRST_DATE,
    end_date: date = LAST_DATE,
    padded: bool = True,
) -> DataFrame:
    """Build the date dimension, one row per day from ``start_date`` to ``end_date`` inclusive."""
    date_spine = spark.range((end_date - start_date).days + 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    return date_spine.select(calendar_columns(F.col("day"), padded))


def bid_calendar(bids: DataFrame, padded: bool = True) -> DataFrame:
    """Return the bid count for each date with bids, plus date dimension columns to slice by."""
    counts = bids.groupBy(date_of("retrieval_time").alias("day")).agg(
        F.count("*").alias("n")
    )
    return counts.select(
        *calendar_columns(F.col("day"), padded), F.col("n").alias("count_bids")
    )


def daily_activity(bids: DataFrame) -> DataFrame:
    """Count bids, auctions and bidders for every calendar day from the first bid to the last."""
    date_col = "date_actual"
    bid_counts = materialize(
        bids.groupBy(
            date_of("retrieval_time").alias(date_col), "auction_id", "bidder"
        ).count()
    )
    daily_totals = bid_counts.groupBy(date_col).agg(
        F.sum("count").alias("count_bids"),
        F.count_distinct("auction_id").alias("count_auctions"),
        F.count_distinct("bidder").alias("count_bidders"),
    )
    first_bid_dates = bid_counts.groupBy("bidder").agg(F.min(date_col).alias(date_col))
    new_bidder_counts = first_bid_dates.groupBy(date_col).agg(
        F.count("bidder").alias("new_bidders")
    )
    date_spine = bid_counts.select(
        F.explode(F.sequence(F.min(date_col), F.max(date_col))).alias("day")
    )
    # One row per calendar day, so a single partition is enough.
    rolling_7d_window = Window.orderBy(date_col).rowsBetween(-6, 0)
    return (
        date_spine.select(calendar_columns(F.col("day"), padded=False))
        .select(date_col, "week_of_year", "weekend_indr")
        .join(daily_totals, date_col, "left")
        .join(new_bidder_counts, date_col, "left")
        .fillna(0)
        .withColumn("bids_last_7_days", F.sum("count_bids").over(rolling_7d_window))
    )


def hour_of_week_prices(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Compute average winning prices and bidder counts by closing weekday and hour."""
    auction_stats = bids.groupBy("auction_id").agg(
        F.max("retrieval_time").alias("closed_at"),
        F.count_distinct("bidder").alias("bidders"),
    )
    price_share = F.col("win_price").cast("double") / F.col("actual_price")
    return (
        filter_won_auctions(auctions)
        .where(F.col("actual_price") > 0)
        .join(auction_stats, "auction_id")
        .groupBy(
            iso_weekday("closed_at").alias("day_of_week"),
            F.hour("closed_at").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("count_auctions"),
            mean("win_price").alias("avg_win_price"),
            F.avg(price_share).alias("avg_price_share"),
            F.avg("bidders").alias("avg_bidders"),
        )
    )


def _count_active_at_hour_start(events: DataFrame) -> DataFrame:
    """Count the auctions active at the start of each hour, omitting hours with none."""
    # One row per hour, so a single partition is enough.
    window = Window.orderBy("hour")
    return (
        events.groupBy("hour")
        .agg(F.sum(F.col("starts") - F.col("ends")).alias("change"))
        .withColumns(
            {
                "running": F.sum("change").over(window),
                "next": F.lead("hour").over(window),
            }
        )
        .where(F.col("running") > 0)
        .select(
            F.explode(F.sequence(F.col("hour") + 1, "next")).alias("hour"), "running"
        )
    )


def concurrent_auctions(raw_bids: DataFrame, workers_per_host: int = 15) -> DataFrame:
    """Compute peak concurrent auctions per hour and the number of hosts needed to monitor them.

    A sweep line processes each hour independently. Auctions that are already active are carried
    over as start events at the beginning of the hour.
    """
    endpoints = F.posexplode(F.array(F.min("retrieval_time"), F.max("retrieval_time")))
    events = materialize(
        raw_bids.groupBy("auction_id")
        .agg(endpoints.alias("is_end", "time"))
        .groupBy(period_index("time", HOUR).alias("hour"), "time")
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    carryover_events = _count_active_at_hour_start(events).select(
        "hour", period_start("hour", HOUR), "running", F.lit(0)
    )
    hour_window = Window.partitionBy("hour").orderBy("time")
    ended_before = F.sum("ends").over(hour_window) - F.sum("ends").over(
        hour_window.rangeBetween(0, 0)
    )
    peak_concurrency = F.max("running")
    return (
        events.union(carryover_events)
        .withColumn("running", F.sum("starts").over(hour_window) - ended_before)
        .groupBy("hour")
        .agg(
            period_start("hour", HOUR).alias("hour_start"),
            F.sum("starts").alias("count_auctions"),
            peak_concurrency.alias("peak_auctions"),
            F.min(F.struct(-F.col("running"), "time")).time.alias("peak_at"),
            F.ceil(peak_concurrency / workers_per_host).alias("hosts_needed"),
        )
        .drop("hour")
    )
