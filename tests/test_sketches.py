"""Check that approximate reports match exact results within their error bounds."""

import pytest
from pyspark.sql import functions as F

from bidlens.operators import sketches
from bidlens.plans import bidders, sql
from bidlens.sources.store import VersionedTable
from tests.support import run_duckdb_query, values


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def query_exact_values(query, data_dir):
    """Run a DuckDB query and return each row's last column, keyed by the preceding columns."""
    rows = [
        tuple(row.values()) for row in run_duckdb_query(query, data_dir).to_pylist()
    ]
    return {row[:-1]: row[-1] for row in rows}


def test_distinct_bidders_from_stored_sketches(spark, data_dir, tmp_path):
    bidders.approx_item_bidders(spark, data_dir, str(tmp_path))
    sketches_df = VersionedTable(spark, str(tmp_path / "item_week_sketches")).read()
    estimates = {
        row[1:3]: row[3] for row in values(sketches.approx_item_bidders(sketches_df))
    }
    exact_counts = query_exact_values(
        f"""SELECT item_id, date_trunc('week', retrieval_time)::DATE AS week, count(DISTINCT bidder)
            FROM bid_history JOIN ({sql.build_statement("clean_auctions")}) USING (auction_id)
            WHERE bidder IS NOT NULL GROUP BY ROLLUP (item_id, week)""",
        data_dir,
    )
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_response_quantiles_are_within_rank_error_bound(spark, data_dir):
    responses = query_exact_values(
        f"""SELECT bidder, list(response) FROM (
                SELECT bidder, date_sub('second', lag(retrieval_time) OVER (
                    PARTITION BY auction_id ORDER BY price), retrieval_time) AS response
                FROM ({sql.build_statement("clean_bids")}))
            WHERE bidder IS NOT NULL AND response IS NOT NULL GROUP BY ALL HAVING count(*) >= 50""",
        data_dir,
    )
    estimates = values(bidders.approx_response_quantiles(spark, data_dir))
    assert len(estimates) == len(responses) > 0
    for bidder, count, *quantiles in estimates:
        times = responses[bidder,]
        assert count == len(times)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in times
            assert sum(time < value for time in times) / count <= probability + 0.01
            assert sum(time <= value for time in times) / count >= probability - 0.01


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    bidder = (
        F.when(bucket < 10, "one percent")
        .when(bucket < 14, "under half a percent")
        .when(bucket < 348, "")
        .otherwise(F.col("id").cast("string"))
    )
    noon = F.lit("2021-03-01 12:00:00").cast("timestamp_ntz")
    bids = spark.range(200_000).select(
        bidder.alias("bidder"), noon.alias("retrieval_time")
    )
    heavy_hitters = dict(
        values(sketches.approx_heavy_bidders(bids), "bidder", "approx_rows")
    )
    assert heavy_hitters == pytest.approx({"one percent": 2_000, "": 66_800}, abs=1_000)
