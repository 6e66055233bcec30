"""Train models on historical data and score them on a time-based holdout set.

The cutoff is ``holdout_days`` before the latest bid. Auctions that span it are excluded from both
sets, so no data after the cutoff leaks into training.
"""

from __future__ import annotations

from math import pi

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.stats import clamp
from bidlens.functions.times import DAY, add_seconds, date_of, seconds_between
from bidlens.operators.auctions import get_bid_time_ranges, filter_won_auctions
from bidlens.operators.bidders import filter_known_bidders
from bidlens.operators.skew import attach
from bidlens.rules import AUTOMATIC_BID
from bidlens.sources.scratch import materialize

# Shrinkage priors: an item's own history gets 50% weight at this many auctions.
_PRICE_PRIOR_AUCTIONS = 8
_ENDING_PRIOR_AUCTIONS = 10

_LOT_COLUMNS = ["item_id", "actual_price", "voucher", "bidomatic_on"]


def _cutoff_time(df: DataFrame, time_col: str, days: int) -> Column:
    return df.select(add_seconds(F.max(time_col), -days * DAY)).scalar()


def _train_test_split(
    auctions: DataFrame, bids: DataFrame, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split won auctions into train (closed before the cutoff) and test (opened at or after it)."""
    time_ranges = materialize(get_bid_time_ranges(bids))
    with_cutoff = time_ranges.withColumn(
        "cut", _cutoff_time(time_ranges, "closed_at", holdout_days)
    )
    won_auctions = materialize(
        filter_won_auctions(auctions).join(with_cutoff, "auction_id")
    )
    cutoff = F.col("cut")
    return won_auctions.where(F.col("closed_at") < cutoff), won_auctions.where(
        F.col("opened_at") >= cutoff
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def _log_amount(amount: Column) -> Column:
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def _lot_features(hour: Column) -> list[Column]:
    angle = hour * (2 * pi / 24)
    return [
        _log_amount(F.col("actual_price")),
        _indicator(F.isnotnull("voucher")),
        _log_amount(F.trim("voucher").try_cast("int")),
        _indicator(F.col("bidomatic_on")),
        F.sin(angle),
        F.cos(angle),
    ]


def _fit_linear_score(
    estimator: Estimator, train_df: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a linear model and return its score as a plain column expression."""
    vector = array_to_vector(F.array(*features))
    model = estimator.fit(train_df.withColumns({"features": vector, "label": label}))
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return sum(terms, F.lit(model.intercept))


def _sum_cases_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("cases"))))


def _fit_log_odds(train_df: DataFrame, features: list[Column], label: Column) -> Column:
    """Fit a logistic regression weighted by ``cases`` and return its log-odds expression.

    Falls back to the smoothed base rate if either class is missing from the training data.
    """
    positives, negatives = train_df.select(
        _sum_cases_where(label), _sum_cases_where(~label)
    ).first()
    if not (positives and negatives):
        return F.log(F.lit((positives + 1) / (negatives + 1)))
    estimator = LogisticRegression(
        weightCol="cases", regParam=1 / (positives + negatives), maxIter=30, tol=1e-4
    )
    return _fit_linear_score(estimator, train_df, features, _indicator(label))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def win_price_model(
    auctions: DataFrame, bids: DataFrame, holdout_days: int = 7
) -> DataFrame:
    """Predict holdout winning prices, with the training set's geometric mean as a baseline.

    Regresses log price on the lot features and the hour at which bidding starts.
    Each item's mean residual is added, shrunk toward zero for items with few auctions.
    """
    train_df, test_df = (
        split.where(F.col("win_price") > 0)
        for split in _train_test_split(auctions, bids, holdout_days)
    )
    label = F.log("win_price")
    min_label, mean_label, max_label = train_df.select(
        F.min(label), F.avg(label), F.max(label)
    ).first()
    baseline = prediction = F.lit(mean_label).cast("double")
    if min_label != max_label:
        regression = LinearRegression(regParam=0.01, solver="normal")
        score = _fit_linear_score(
            regression, train_df, _lot_features(F.hour("opened_at")), label
        )
        effect = F.sum(label - score) / (F.count("*") + _PRICE_PRIOR_AUCTIONS)
        item_effects = train_df.groupBy("item_id").agg(effect.alias("effect"))
        test_df = attach(test_df, item_effects, ["item_id"], "left")
        prediction = clamp(score + F.zeroifnull("effect"), min_label, max_label)
    return test_df.select(
        "auction_id",
        "win_price",
        F.exp(prediction).alias("predicted_price"),
        F.exp(baseline).alias("baseline_price"),
    )


def final_bid_model(
    auctions: DataFrame, bids: DataFrame, holdout_days: int = 7
) -> DataFrame:
    """Predict the probability that each bid in the holdout auctions is the final bid.

    A logistic regression uses the bid's price, method, hour and lock state plus the lot features.
    Its odds are then scaled per item by the ratio of observed to expected final bids. Bids with
    identical features are pre-aggregated, so training iterations do not scan every bid.
    """
    bids = materialize(bids.drop("bid_number", "bidder", "seconds_remaining"))
    derived_columns = {
        "depth": F.rint(_log_amount(F.col("price").cast("double") * 100) * 10) / 10,
        "is_locked": F.col("lock_state"),
        "is_automatic": F.col("bid_method") == AUTOMATIC_BID,
        "hour": F.hour("retrieval_time"),
        "is_final": F.col("price") == F.col("win_price"),
    }
    train_df, test_df = (
        attach(bids, split, ["auction_id"]).withColumns(derived_columns)
        for split in _train_test_split(auctions, bids, holdout_days)
    )
    train_df = materialize(
        train_df.groupBy(*_LOT_COLUMNS, *derived_columns).agg(
            F.count("*").alias("cases")
        )
    )
    depth = F.col("depth")
    is_final = F.col("is_final")
    features = [
        depth,
        (depth - _log_amount(F.col("actual_price"))) ** 2,
        _indicator(F.col("is_locked")),
        _indicator(F.col("is_automatic")),
        *_lot_features(F.col("hour")),
    ]
    log_odds = _fit_log_odds(train_df, features, is_final)
    observed = _sum_cases_where(is_final)
    expected = F.sum(F.col("cases") * _sigmoid(log_odds))
    effect = F.log(
        (observed + _ENDING_PRIOR_AUCTIONS) / (expected + _ENDING_PRIOR_AUCTIONS)
    )
    item_effects = train_df.groupBy("item_id").agg(effect.alias("effect"))
    probability = _sigmoid(log_odds + F.zeroifnull("effect"))
    return attach(test_df, item_effects, ["item_id"], "left").select(
        "auction_id", "price", "is_final", probability.alias("probability")
    )


def _build_return_features(
    visits: DataFrame, periods_back: int, period_days: int
) -> DataFrame:
    """Build per-bidder features from the history before period ``periods_back`` (0 is the latest),
    labelled with whether the bidder placed a bid in that period."""
    is_before_cutoff = F.col("periods_back") > periods_back
    days_ago = F.when(
        is_before_cutoff, F.col("days_ago") - (periods_back + 1) * period_days
    )
    return (
        visits.groupBy("bidder")
        .agg(
            F.sum(F.when(is_before_cutoff, F.col("bids"))).alias("prior_bids"),
            F.count_if(is_before_cutoff).alias("visits"),
            F.min(days_ago).alias("days_silent"),
            F.max(days_ago).alias("days_known"),
            F.sum(F.exp(-days_ago / period_days)).alias("recent_visits"),
            F.bool_or(F.col("periods_back") == periods_back).alias("returned"),
        )
        .where(F.col("visits") > 0)
    )


def bidder_return_model(bids: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Predict the return probability of each bidder seen before the cutoff, with the actual label.

    The model is trained on recency and frequency features with the cutoff one period earlier.
    """
    bids = materialize(bids.select("auction_id", "bidder", "retrieval_time"))
    days_ago = seconds_between("retrieval_time", "latest") / DAY
    periods_back = F.when(days_ago <= holdout_days, 0).when(
        days_ago <= 2 * holdout_days, 1
    )
    visits = materialize(
        filter_known_bidders(bids)
        .withColumn("latest", _cutoff_time(bids, "retrieval_time", 0))
        .groupBy(
            "bidder",
            "auction_id",
            date_of("retrieval_time").alias("bid_date"),
            periods_back.otherwise(2).alias("periods_back"),
        )
        .agg(F.count("*").alias("bids"), F.min(days_ago).alias("days_ago"))
    )
    recency = F.col("days_silent")
    tenure = F.col("days_known")
    visits_missed = recency * F.col("visits") / (tenure - recency + holdout_days)
    raw_features = [
        F.col("visits"),
        F.col("recent_visits"),
        recency,
        tenure,
        tenure - recency,
        visits_missed,
    ]
    features = [_log_amount(feature) for feature in raw_features]
    train_df = materialize(_build_return_features(visits, 1, holdout_days)).withColumn(
        "cases", F.lit(1)
    )
    log_odds = _fit_log_odds(train_df, features, F.col("returned"))
    return _build_return_features(visits, 0, holdout_days).select(
        "bidder", "prior_bids", "returned", _sigmoid(log_odds).alias("probability")
    )
