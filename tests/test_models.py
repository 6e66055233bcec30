"""Check k-NN, clustering and PCA against reference results, and forecasts on holdout data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidlens.functions.times import HOUR, WEEK, add_seconds
from bidlens.operators import forecasts, neighbours, segments
from bidlens.plans.inputs import read_auctions, read_bids
from bidlens.sources.scratch import materialize
from tests.rows import auction, bid, money
from tests.support import create_input_df, values, write_tables


def create_points_df(spark, points):
    names = [f"u{i:03d}" for i in range(len(points))]
    return (
        spark.createDataFrame(pa.table({"bidder": names, "point": points.tolist()})),
        names,
    )


def test_neighbours_are_exact_across_cells_with_duplicate_points(spark):
    random_points = np.random.default_rng(1).integers(-8, 9, (120, 3)) / 4
    points = np.vstack([random_points, np.zeros((60, 3))])
    points_df, names = create_points_df(spark, points)
    neighbours_df = neighbours.nearest_neighbours(
        points_df, dimensions=3, count=5, cell_size=24
    )

    expected = []
    for name, point in zip(names, points):
        candidates = sorted(zip(np.sqrt(((points - point) ** 2).sum(axis=1)), names))
        nearest = [
            (other, distance) for distance, other in candidates if other != name
        ][:5]
        expected += [
            (name, rank, *entry) for rank, entry in enumerate(nearest, start=1)
        ]
    assert sorted(values(neighbours_df)) == expected


def test_approximate_neighbours_stay_within_approximation_factor(spark):
    points = np.random.default_rng(4).normal(size=(1000, 10))
    points_df, _ = create_points_df(spark, points)
    neighbours_df = neighbours.nearest_neighbours(
        points_df, dimensions=10, cell_size=64, slack=neighbours.APPROXIMATION_FACTOR
    )
    distances = np.reshape(
        values(neighbours_df.orderBy("bidder", "neighbour_rank"), "distance"), (-1, 5)
    )
    exact_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, 1:6]
    assert (
        1.001 < (distances / exact_distances).max() <= neighbours.APPROXIMATION_FACTOR
    )
    assert np.mean(distances <= 1.2 * exact_distances) >= 0.98


@pytest.mark.parametrize("size", [1, 3])
def test_small_cohort_returns_all_other_bidders_as_neighbours(spark, size):
    points_df, _ = create_points_df(spark, np.arange(float(size))[:, None])
    assert neighbours.nearest_neighbours(points_df, dimensions=1).count() == size * (
        size - 1
    )


def test_segments_recover_clusters_regardless_of_partitioning(spark):
    true_labels = np.repeat(np.arange(5), 20)
    points = 3 * np.eye(5)[true_labels] + np.random.default_rng(2).normal(
        0, 0.1, (100, 5)
    )
    points_df, _ = create_points_df(spark, points)
    first, second = (
        segments.bidder_segments(df, dimensions=5).orderBy("bidder").toPandas()
        for df in (points_df, points_df.repartition(7))
    )
    assert first.segment.nunique() == len(set(zip(true_labels, first.segment))) == 5
    assert list(first.segment) == list(second.segment)
    centroids = points.reshape(5, 20, 5).mean(axis=1)[true_labels]
    assert list(first.distance) == pytest.approx(
        np.linalg.norm(points - centroids, axis=1)
    )


def test_fewer_distinct_points_than_segments(spark):
    points_df, _ = create_points_df(
        spark, np.array([[0.0, 1.0], [0.0, 1.0], [2.0, 1.0]])
    )
    labels = values(
        segments.bidder_segments(points_df, dimensions=2).orderBy("bidder"), "segment"
    )
    assert labels[0] == labels[1] != labels[2]
    assert segments.bidder_components(points_df, dimensions=2).isEmpty()


def test_principal_components_match_svd(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(1, 1, (80, 4)) @ rng.normal(0, 1, (4, 4))
    points_df, _ = create_points_df(spark, points)
    actual = (
        segments.bidder_components(points_df, dimensions=4).orderBy("bidder").toPandas()
    )

    centred = points - points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred)
    for i, (axis, singular_value) in enumerate(zip(axes[:2], singular_values), start=1):
        axis = axis * np.sign(max(axis, key=abs))
        assert list(actual[f"pc{i}"]) == pytest.approx(centred @ axis)
        assert actual[f"pc{i}_share"][0] == pytest.approx(
            singular_value**2 / (singular_values**2).sum()
        )


def build_synthetic_history():
    """Generate five weeks of synthetic auctions and bids.

    Higher-priced items receive more bids, and only regular bidders return. The data includes
    duplicates, nulls, a non-numeric voucher and items that are sold only once.
    """
    rng, auctions, bids = random.Random(8), [], []
    for auction_id in range(420):
        item_price = rng.choice([4, 12, 40])
        bid_count = max(1, round(item_price * rng.lognormvariate(0, 0.25)))
        participants = [f"regular{rng.randrange(50)}" for _ in range(3)] + [
            f"visitor{auction_id}",
            None,
        ]
        auction_row = auction(
            auction_id,
            item_id=f"C{item_price}" if auction_id % 20 else f"once{auction_id}",
            winner=rng.choice([participants[0]] * 18 + [None, "No Winner"]),
            win_price=money(bid_count),
            actual_price=money(100 * item_price),
            voucher=rng.choice([None, None, " 5", "many"]),
        )
        auctions += [auction_row] * rng.choice([1, 2])
        for cents in range(1, bid_count + 1):
            bid_row = bid(
                cents, rng.choice(participants), 2 * HOUR * auction_id + cents
            )
            bid_row.update(
                auction_id=str(auction_id), bid_method=rng.choice(["BidOMatic", None])
            )
            bids += [bid_row] * rng.choice([1, 1, 2])
    return {"auction": auctions, "bid_history": bids}


@pytest.fixture(scope="module", params=["built", "sample"])
def history(request, spark, data_root, tmp_path_factory):
    if request.param == "built":
        data_dir = write_tables(
            tmp_path_factory.mktemp("history"), **build_synthetic_history()
        )
    else:
        data_dir = str(data_root / "sf0.01")
    return materialize(read_auctions(spark, data_dir)), materialize(
        read_bids(spark, data_dir)
    )


def area_under_curve(scored, label_col):
    ranks = scored.probability.rank()
    n_pos = scored[label_col].sum()
    return (ranks[scored[label_col]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scored) - n_pos)
    )


def test_price_model_beats_baseline_without_target_leakage(history):
    auctions, bids = history
    scored = forecasts.win_price_model(auctions, bids).orderBy("auction_id").toPandas()
    model_error, baseline_error = (
        np.sqrt((np.log(predicted / scored.win_price.astype(float)) ** 2).mean())
        for predicted in (scored.predicted_price, scored.baseline_price)
    )
    assert model_error <= 0.9 * baseline_error

    is_holdout = F.col("auction_id").isin(list(scored.auction_id))
    altered_auctions = auctions.withColumn(
        "win_price", F.when(is_holdout, 9).otherwise(F.col("win_price"))
    )
    rescored = forecasts.win_price_model(altered_auctions, bids).orderBy("auction_id")
    assert values(rescored, "predicted_price") == pytest.approx(
        list(scored.predicted_price)
    )


def test_price_model_predicts_null_without_training_data(spark):
    auctions = create_input_df(spark, "auction", [auction()])
    bids = create_input_df(spark, "bid_history", [bid(1)])
    scored = forecasts.win_price_model(auctions, bids)
    assert values(scored, "predicted_price", "baseline_price") == [(None, None)]


def test_final_bid_model_meets_auc_and_calibration_bounds(history):
    scored = forecasts.final_bid_model(*history).toPandas()
    assert scored.probability.between(0, 1).all()
    assert area_under_curve(scored, "is_final") >= 0.7
    assert 0.5 <= scored.probability.mean() / scored.is_final.mean() <= 2


def test_final_bid_model_has_no_leakage_from_outcomes_or_later_bids(history):
    auctions, bids = history
    scored = materialize(forecasts.final_bid_model(auctions, bids))
    is_holdout = F.col("auction_id").isin(set(values(scored, "auction_id")))
    is_later = is_holdout & (F.col("price") > money(3))
    outcomes = {"win_price": money(2), "winner": "someone else"}
    altered_auctions = auctions.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in outcomes.items()
        }
    )
    # Keep the latest bid, since its timestamp determines the start date of the holdout period.
    is_last = F.col("retrieval_time") == bids.select(F.max("retrieval_time")).scalar()
    rescored = forecasts.final_bid_model(
        altered_auctions, materialize(bids.where(~is_later | is_last))
    )

    def get_early_scores(df):
        return values(df.where(~is_later).orderBy("auction_id", "price"), "probability")

    assert get_early_scores(scored) and get_early_scores(rescored) == pytest.approx(
        get_early_scores(scored), abs=1e-6
    )


def test_return_model_meets_auc_threshold_without_target_leakage(history):
    _, bids = history
    scored = forecasts.bidder_return_model(bids).orderBy("bidder").toPandas()
    assert area_under_curve(scored, "returned") >= 0.85

    cutoff = bids.select(add_seconds(F.max("retrieval_time"), -WEEK)).scalar()
    masked_bids = bids.withColumn(
        "bidder", F.when(F.col("retrieval_time") < cutoff, F.col("bidder"))
    )
    rescored = forecasts.bidder_return_model(masked_bids).orderBy("bidder")
    assert values(rescored, "probability") == pytest.approx(
        list(scored.probability), abs=1e-9
    )
