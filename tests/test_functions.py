"""Edge case tests for column expressions. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from bidlens.functions import csv_text, stats, text, times
from bidlens.functions.money import price_bitmask, price_bitmap_bucket
from tests.rows import money
from tests.support import values


def apply_column_function(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"value": list(inputs)}))
    return values(df, function(F.col("value")))


def assert_cases(spark, function, cases):
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_parses_displayed_prices(spark):
    valid = {
        "$0.16": money(16),
        "\xa0$1,299.00\n": money(129_900),
        "€7": 7,
        "$0.500": money(50),
    }
    invalid = [
        "$0.105",
        "$-1",
        "$1e2",
        "$ 1",
        "$",
        "",
        "free",
        "$12345678901",
        "$١",
        None,
    ]
    assert_cases(spark, text.shown_money, valid | dict.fromkeys(invalid))


def test_link_validation_agrees_with_link_parsing(spark):
    valid = ["a-1US-C7-ring", "-123-C-", "a-1😀😀-C7-b-c", "a\n-1\n\n-\n-"]
    invalid = [
        "a-1US-C7",
        "a-US-C7-b",
        "a-12-C7-b",
        "a-1US--b",
        "a-b-1US-C7-c",
        "a-1xUS-C-b",
        "",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, "a-1😀-C7-b", "a-١US-C7-b"], False
    )
    assert_cases(spark, text.is_auction_link, cases)
    assert_cases(spark, lambda link: text.link_pieces(link).isNotNull(), cases)


def test_countdown_seconds(spark):
    valid = {"01:02:03": 3723, "00:99:00": 5940, " 0:0:7\n": 7}
    invalid = [
        "Ended",
        "02:03",
        "1:2:3:4",
        "0:-1:0",
        "0: 1:0",
        "999999:00:00",
        "",
        None,
    ]
    assert_cases(spark, text.countdown_seconds, valid | dict.fromkeys(invalid))


def test_archive_fields_are_parsed_strictly(spark):
    assert_cases(
        spark,
        text.unsigned_int,
        {"07": 7} | dict.fromkeys(["+7", " 7", "7\n", "2147483648"]),
    )
    assert_cases(
        spark,
        text.plain_money,
        {"0.1": money(10)} | dict.fromkeys(["0.100", "$1", "1e1", "-1"]),
    )
    assert_cases(
        spark,
        text.true_or_false,
        {"TRUE": True, "false": False, "1": None, "true ": None},
    )
    dst_gap = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    invalid = [
        "2021-02-30 00:00:00",
        "2021-01-01T00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01",
    ]
    assert_cases(spark, text.clock_time, dst_gap | dict.fromkeys(invalid))


def test_parses_link_components(spark):
    valid = {
        "http://a.example/auction-1207US-C9-red-kite?x=1": (
            "1207",
            "C9",
            "red-kite?x=1",
        ),
        "auction-007US-C9-": ("007", "C9", None),
    }
    invalid = [
        "auction-1US-C9",
        "auction-US-C9-a",
        "auction-1US--a",
        "my-host/auction-1US-C9-a",
    ]
    assert_cases(spark, text.link_pieces, valid | dict.fromkeys(invalid))


def test_reversed_number(spark):
    cases = {"123450": "54321", "0012": "21", "000": "0", "1a": None}
    assert_cases(spark, text.reversed_number, cases | {"1" * 30 + "2": "2" + "1" * 30})


def test_csv_splitting_matches_stdlib(spark):
    rng = random.Random(1)

    def make_random_record():
        return [
            "".join(rng.choices('a ,"\r\n\\ž', k=rng.randint(0, 4))) for _ in range(3)
        ]

    def serialize(records):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        return buffer.getvalue()

    def parse(content):
        records = F.array_remove(csv_text.split_records(content), "")
        return F.transform(records, csv_text.split_fields)

    objects = [[make_random_record() for _ in range(4)] for _ in range(300)]
    objects.append([['"x,\n' * 50_000, "long field"]])
    assert apply_column_function(spark, parse, map(serialize, objects)) == objects


def test_unterminated_quote_does_not_consume_later_records(spark):
    assert_cases(spark, csv_text.split_records, {'1,"a\r\n2,b\n': ['1,"a', "2,b", ""]})


def test_time_arithmetic_ignores_daylight_saving(spark):
    before = F.lit("2021-03-14 01:59:59.9").cast("timestamp_ntz")
    after = F.lit("2021-03-14 03:00:00").cast("timestamp_ntz")
    results = values(
        spark.range(1),
        times.add_seconds(before, 3600),
        times.seconds_between(before, after),
        times.seconds_between(after, before),
    )
    assert results == [(datetime(2021, 3, 14, 2, 59, 59, 900_000), 3600, -3600)]


def test_each_price_maps_to_unique_bitmap_position(spark):
    prices = [money(cents) for cents in [*range(-130, 130), 999_999_999_999]]
    positions = apply_column_function(
        spark,
        lambda _: F.struct(price_bitmap_bucket("value"), price_bitmask("value")),
        prices,
    )
    assert len(set(positions)) == len(prices)


def test_ratios_round_half_up(spark):
    flags_df = spark.range(400).select(F.when(F.col("id") < 201, True).alias("flag"))
    assert values(flags_df, stats.flag_ratio("flag")) == [Decimal("0.503")]


def test_stddev_of_equal_values_is_exactly_zero(spark):
    df = spark.range(1001).select(
        (F.col("id") == 0).alias("alone"), F.lit(0.1).alias("value")
    )
    stddev_df = df.groupBy("alone").agg(stats.sample_stddev("value"))
    assert dict(values(stddev_df)) == {True: None, False: 0.0}
