"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from bidlens.operators import bidders, captures, cleaning, pages, rivalry, skew
from bidlens.plans.registry import all_jobs
from bidlens.sources.scratch import materialize
from bidlens.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "operator", [cleaning.clean_bids, bidders.bid_activity, rivalry.bidding_duels]
)
def test_bids_are_cleaned_ordered_and_grouped_in_one_shuffle(
    spark, awkward_dir, plan_of, operator
):
    plan = plan_of(operator(read_table(spark, awkward_dir, "bid_history")))
    assert count("Exchange", plan) == 1


def test_capture_bids_are_extracted_in_one_shuffle(spark, awkward_dir, plan_of):
    parsed_pages = materialize(
        pages.parse_auction_pages(read_table(spark, awkward_dir, "auction_pages"))
    )
    assert count("Exchange", plan_of(captures.extract_capture_bids(parsed_pages))) == 1


def test_sessions_are_numbered_and_aggregated_in_one_shuffle(
    spark, awkward_dir, plan_of
):
    sessions = bidders.bidder_sessions(read_table(spark, awkward_dir, "bid_history"))
    assert count("Exchange", plan_of(sessions)) == 1


def test_spread_does_not_execute_shuffle_to_count_partitions(spark):
    failing_df = (
        spark.range(5).selectExpr("raise_error('was run') AS id").repartition(2)
    )
    assert skew.spread(failing_df) is failing_df


@pytest.mark.parametrize(
    "job, unread",
    [
        ("capture_health", "html"),
        ("auction_keys", "html"),
        ("audit_missing_bids", "bidder"),
        ("item_summary", "bid_number"),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, plan_of, job, unread):
    scans = re.findall("ReadSchema: .*", plan_of(all_jobs()[job](spark, awkward_dir)))
    assert scans and not any(unread in scan for scan in scans)


@pytest.mark.parametrize("job", ["auction_outcomes", "visible_bids", "discover_links"])
def test_pages_are_parsed_once(spark, awkward_dir, plan_of, job):
    assert count("MapInArrow", plan_of(all_jobs()[job](spark, awkward_dir))) == 1


@pytest.mark.parametrize(
    "job", ["cohort_z_scores", "freshness_check", "item_price_trend"]
)
def test_scalar_and_range_conditions_avoid_nested_loop_joins(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(all_jobs()[job](spark, awkward_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
