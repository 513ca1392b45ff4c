"""Test that models beat naive baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SCHEMAS,
    assert_same_rows,
    parse_timestamp,
    make_event,
    query_duckdb,
    read_rows,
    collect_sorted_rows,
    shop,
)
from tillwise.jobs import predictions, get_reference_sql
from tillwise.jobs.registry import JOBS
from tillwise.models import fitting


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def altered(tables, awkward):
    """Return a factory that copies the edge-case tables, applying optional per-table transforms."""
    return lambda **transforms: tables(
        **{
            name: transforms.get(name, list)(read_rows(awkward, name))
            for name in SCHEMAS
        }
    )


def make_cutoff_filter(cutoff: str):
    return lambda rows: [
        row for row in rows if row[2] and row[2] < parse_timestamp(cutoff)
    ]


def brier_ratio(outcomes: list[bool], probabilities: list[float]) -> float:
    """Return the Brier score divided by that of the best constant prediction."""
    return np.mean((np.array(probabilities) - outcomes) ** 2) / np.var(outcomes)


def test_collapsing_duplicate_examples_preserves_predictions(spark):
    features = fitting.feature_columns({"size": "id % 7", "kind": "id % 2"})
    examples_df = spark.range(2000).selectExpr(
        "pmod(hash(id), 12) < 1 + id % 7 + id % 2 AS outcome", *features
    )
    collapsed_df = fitting.collapse_duplicate_examples(examples_df, "outcome")
    unweighted, weighted = (
        fitting.fit_logistic_regression(df, "outcome")
        for df in (examples_df, collapsed_df)
    )
    assert collapsed_df.count() == 28
    assert collapsed_df.select(F.max(F.abs(unweighted - weighted))).first()[0] < 1e-5


def test_forecast_beats_seasonal_naive_baseline(spark, source, sample):
    results = collect_sorted_rows(predictions.forecast_shop_payments(spark, source))
    known_shops = {row[0] for row in read_rows(source, "shop_info")}
    daily_counts = Counter(
        (shop_id, ts.date())
        for _, shop_id, ts, _ in read_rows(source, "user_pay")
        if ts and shop_id in known_shops
    )
    start = date(2016, 11, 17)
    assert [row[:4] for row in results] == [
        (
            shop_id,
            start + timedelta(day),
            daily_counts[shop_id, start + timedelta(day)],
            daily_counts[shop_id, start + timedelta(day % 7 - 7)],
        )
        for shop_id in sorted({shop_id for shop_id, day in daily_counts if day < start})
        for day in range(14)
    ]
    assert all(0 <= row[4] < float("inf") for row in results)
    if source == sample:
        weights = [
            1
            / (
                1
                + sum(
                    daily_counts[row[0], start - timedelta(day + 1)]
                    for day in range(28)
                )
                / 28
            )
            for row in results
        ]
        actual, baseline, forecast = np.array([row[2:] for row in results]).T
        assert np.dot((forecast - actual) ** 2, weights) <= 0.8 * np.dot(
            (baseline - actual) ** 2, weights
        )


def test_forecast_has_no_leakage_from_holdout_period(spark, awkward, altered):
    full_df = predictions.forecast_shop_payments(spark, awkward)
    truncated_df = predictions.forecast_shop_payments(
        spark, altered(user_pay=make_cutoff_filter("2016-11-17"))
    )
    assert collect_sorted_rows(full_df.drop("actual")) == collect_sorted_rows(
        truncated_df.drop("actual")
    )


def test_churn_model_beats_base_rate(spark, source, sample):
    results = collect_sorted_rows(predictions.predict_payer_churn(spark, source))
    assert [row[:3] for row in results] == query_duckdb(
        source,
        """SELECT user_id, count(DISTINCT time_stamp::DATE) FILTER (strftime(time_stamp, '%Y-%m') = '2016-10') AS days,
          count(*) FILTER (strftime(time_stamp, '%Y-%m') = '2016-11') = 0
        FROM user_pay WHERE user_id IS NOT NULL GROUP BY user_id HAVING days > 0""",
    )
    assert all(0 <= row[3] <= 1 for row in results)
    assert (
        source != sample
        or brier_ratio([row[2] for row in results], [row[3] for row in results]) <= 0.9
    )


def test_churn_model_has_no_leakage_from_holdout_month(spark, awkward, altered):
    truncated_source = altered(
        user_pay=make_cutoff_filter("2016-11-01"),
        user_view=make_cutoff_filter("2016-11-01"),
    )
    assert_same_rows(
        *(
            collect_sorted_rows(
                predictions.predict_payer_churn(spark, source).drop("churned")
            )
            for source in (awkward, truncated_source)
        )
    )


def test_conversion_model_beats_base_rate(spark, source, sample):
    results = collect_sorted_rows(predictions.predict_view_conversion(spark, source))
    assert [row[:4] for row in results] == query_duckdb(
        source,
        """SELECT *, EXISTS (FROM user_pay p WHERE p.user_id = v.user_id AND p.shop_id = v.shop_id
                             AND p.time_stamp BETWEEN v.opened AND v.opened + INTERVAL 24 HOUR)
        FROM (SELECT user_id, shop_id, min(time_stamp) AS opened FROM user_view JOIN shop_info USING (shop_id)
              WHERE user_id IS NOT NULL AND time_stamp::DATE BETWEEN '2016-11-01' AND '2016-11-29'
              GROUP BY user_id, shop_id, time_stamp::DATE) v""",
    )
    assert all(0 <= row[4] <= 1 for row in results)
    assert (
        source != sample
        or brier_ratio([row[3] for row in results], [row[4] for row in results]) <= 0.8
    )


def test_conversion_model_ignores_events_at_or_after_view_time(spark, awkward, altered):
    truncated_source = altered(
        user_pay=make_cutoff_filter("2016-11-06 01:00"),
        user_view=make_cutoff_filter("2016-11-06 01:00:00.000001"),
    )
    full_results, truncated_results = (
        collect_sorted_rows(
            predictions.predict_view_conversion(spark, source).drop("converted")
        )
        for source in (awkward, truncated_source)
    )
    assert truncated_results
    assert_same_rows(
        truncated_results,
        [row for row in full_results if row[2] <= parse_timestamp("2016-11-06 01:00")],
    )


def test_recommendations_exclude_visited_shops_and_beat_popularity_baseline(
    spark, source, sample
):
    known_shops = {row[0] for row in read_rows(source, "shop_info")}
    shops_by_user = defaultdict(set)
    holdout_pairs = set()
    for user_id, shop_id, ts, _ in read_rows(source, "user_pay"):
        if (
            user_id is not None
            and shop_id in known_shops
            and ts
            and ts < parse_timestamp("2016-11-01")
        ):
            shops_by_user[user_id].add(shop_id)
        elif ts and (ts.year, ts.month) == (2016, 11):
            holdout_pairs.add((user_id, shop_id))
    payer_counts = Counter(
        shop_id for shops in shops_by_user.values() for shop_id in shops
    )
    ranked_shops = sorted(
        payer_counts, key=lambda shop_id: (-payer_counts[shop_id], shop_id)
    )
    baseline = [
        (user_id, shop_id)
        for user_id, visited in shops_by_user.items()
        for shop_id in [
            candidate for candidate in ranked_shops if candidate not in visited
        ][:5]
    ]

    results = collect_sorted_rows(predictions.recommend_shops(spark, source))
    assert [row[:2] for row in results] == [
        (user_id, index + 1)
        for user_id in sorted(shops_by_user)
        for index in range(min(5, len(payer_counts) - len(shops_by_user[user_id])))
    ]
    assert len({(row[0], row[2]) for row in results}) == len(results)
    assert all(
        shop_id in payer_counts
        and shop_id not in shops_by_user[user_id]
        and hit == ((user_id, shop_id) in holdout_pairs)
        for user_id, _, shop_id, hit in results
    )
    assert source != sample or sum(row[3] for row in results) >= 1.2 * len(
        holdout_pairs.intersection(baseline)
    )


def test_recommends_remaining_shops_when_few_are_unvisited(spark, tables):
    payments = [
        make_event(1 if shop_id < 98 else 2, shop_id, "2016-01-01")
        for shop_id in range(100)
    ]
    source = tables(
        shop_info=[shop(shop_id) for shop_id in range(101)], user_pay=payments
    )
    result_df = predictions.recommend_shops(spark, source)
    assert collect_sorted_rows(result_df, "user_id", "shop_id") == [
        (1, 98),
        (1, 99),
        *((2, shop_id) for shop_id in range(5)),
    ]


def test_hourly_profile_clusters_converge_and_beat_six_hour_bucket_baseline(
    spark, source
):
    results = collect_sorted_rows(predictions.cluster_shop_rhythms(spark, source))
    shop_hours = query_duckdb(
        source,
        """SELECT shop_id, list(hour(time_stamp))
        FROM user_pay JOIN shop_info USING (shop_id) WHERE time_stamp IS NOT NULL GROUP BY ALL""",
    )
    assert [row[:2] for row in results] == [
        (shop_id, len(hours)) for shop_id, hours in shop_hours
    ]
    counts = np.array([np.bincount(hours, minlength=24) for _, hours in shop_hours])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_centroid_distances(labels) -> tuple[np.ndarray, np.ndarray]:
        unique_labels, assignments = np.unique(labels, return_inverse=True)
        squared_distances = np.array(
            [
                ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in unique_labels
            ]
        )
        return squared_distances[
            assignments, np.arange(len(assignments))
        ], squared_distances.min(axis=0)

    clusters = np.array([row[2] for row in results])
    assigned_distances, nearest_distances = compute_centroid_distances(clusters)
    assert set(clusters) == {0, 1, 2, 3}
    assert [row[3] for row in results] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= nearest_distances) >= 0.98
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances(
            counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
        )[0].sum()
    )


def test_clustering_separates_four_peak_hours_despite_outlier(spark, tables):
    peak_hours = {shop_id: (7, 13, 16, 21)[shop_id % 4] for shop_id in range(40)}
    payments = [
        make_event(
            1, shop_id, parse_timestamp("2016-10-01") + timedelta(hours=peak + offset)
        )
        for shop_id, peak in peak_hours.items()
        for offset in (0, 0, 0, 1, -1, shop_id % 3 - 1)
    ]
    source = tables(
        shop_info=[shop(shop_id) for shop_id in range(41)],
        user_pay=[*payments, make_event(None, 40, "2016-10-01 03:00")],
    )
    clusters = dict(
        collect_sorted_rows(
            predictions.cluster_shop_rhythms(spark, source), "shop_id", "cluster_id"
        )
    )
    assert {(peak, clusters[shop_id]) for shop_id, peak in peak_hours.items()} == {
        (7, 0),
        (13, 1),
        (16, 2),
        (21, 3),
    }


def test_rating_estimates_beat_mean_baseline(spark, source, sample):
    results = collect_sorted_rows(predictions.estimate_missing_scores(spark, source))
    assert [row[:2] for row in results] == query_duckdb(
        source, "SELECT shop_id, IF(score BETWEEN 0 AND 5, score, NULL) FROM shop_info"
    )
    assert all(
        0 <= estimate <= 5 and imputed == (estimate if observed is None else observed)
        for _, observed, estimate, imputed in results
    )
    observed, estimate = np.array([row[1:3] for row in results if row[1] is not None]).T
    assert source != sample or np.mean((observed - estimate) ** 2) <= 0.9 * np.var(
        observed
    )


def test_shop_rating_does_not_leak_into_its_own_estimate(spark, awkward, altered):
    modified_source = altered(
        shop_info=lambda rows: [(*rows[0][:4], 0, *rows[0][5:]), *rows[1:]]
    )
    original, modified = (
        dict(
            collect_sorted_rows(
                predictions.estimate_missing_scores(spark, source),
                "shop_id",
                "estimate",
            )
        )
        for source in (awkward, modified_source)
    )
    changed_shop = read_rows(awkward, "shop_info")[0][0]
    assert original[changed_shop] == modified[changed_shop] and original != modified


def test_popularity_index_imputes_missing_ratings_and_preserves_valid_ones(
    spark, awkward
):
    results = collect_sorted_rows(
        predictions.popularity_with_estimated_scores(spark, awkward)
    )
    reference_rows = query_duckdb(awkward, get_reference_sql("shop_popularity_all"))
    valid_scores = dict(
        query_duckdb(
            awkward, "SELECT shop_id, score FROM shop_info WHERE score BETWEEN 0 AND 5"
        )
    )
    assert [row[0] for row in results] == [row[0] for row in reference_rows]
    for (shop_id, score, is_estimated, index), (*_, average, maximum, _) in zip(
        results, reference_rows
    ):
        assert (
            is_estimated == (shop_id not in valid_scores)
            and 0 <= score == valid_scores.get(shop_id, score) <= 5
        )
        is_defined = average is not None and maximum
        assert index == (
            pytest.approx(0.7 * score / 5 + 0.3 * average / maximum)
            if is_defined
            else None
        )


def test_detects_injected_fraud_rings_among_legitimate_payers(spark, tables):
    """All accounts and their behaviour are synthetic test data."""
    rng = random.Random(5)
    start = parse_timestamp("2016-06-01 11:50")

    def make_payment_bursts(accounts, shop_ids, days) -> list[tuple]:
        return [
            make_event(
                account,
                shop_id,
                start + timedelta(days=day, hours=day % 5, minutes=rng.randrange(20)),
            )
            for account in accounts
            for shop_id in shop_ids
            for day in days
        ]

    background_payments = [
        make_event(
            user_id,
            rng.choice([1, 1, 1, 2]),
            start + timedelta(days=rng.randrange(60), minutes=rng.randrange(480)),
        )
        for user_id in [*range(300), 1000, 1001, 2000]
        for _ in range(10)
    ]
    one_off_group = make_payment_bursts(range(3000, 3010), [2, 3], [7])
    couple = make_payment_bursts([4000, 4001], [2], range(20))
    colleagues = make_payment_bursts(range(5000, 5003), [2], [20, 21, 22])
    colleagues += [
        row
        for day in range(30, 60)
        for row in make_payment_bursts([5000 + day % 3], [2], [day])
    ]
    ring_payments = make_payment_bursts(
        range(1000, 1005), [1, 4], [3, 9, 10, 22, 31, 40]
    ) + make_payment_bursts(range(2000, 2003), [5], [1, 2, 4, 8])
    source = tables(
        shop_info=[shop(shop_id) for shop_id in range(1, 6)],
        user_pay=[
            *background_payments,
            *one_off_group,
            *couple,
            *colleagues,
            *ring_payments,
            make_event(7, 4, start),
            make_event(None, 4, None),
        ],
        user_view=[make_event(1000, 4, start)],
    )
    result_df = predictions.detect_rank_gaming(spark, source)
    assert collect_sorted_rows(
        result_df, "ring_id", "user_id", "shop_id", "ring_accounts", "ring_shops"
    ) == [
        *(
            (1000, account, shop_id, 5, 2)
            for account in range(1000, 1005)
            for shop_id in (1, 4)
        ),
        *((2000, account, 5, 3, 1) for account in range(2000, 2003)),
    ]
    evidence_df = result_df.filter("user_id = 1000 AND shop_id = 4")
    assert collect_sorted_rows(
        evidence_df,
        "payments",
        "views",
        "turnover_added",
        "turnover_place",
        "turnover_fair_place",
    ) == [(6, 1, 60, 3, 4)]


@pytest.mark.parametrize("pool", [25_000, 10**9])
def test_detects_small_fraud_ring_in_high_traffic_shop(spark, tables, pool):
    """Background traffic is synthetic: repeat payers who visit about every fifth day, or one-time payers."""
    rng = random.Random(2)
    ring_user_ids = range(-5, 0)
    payments = [
        make_event(
            user_id,
            1,
            parse_timestamp("2016-06-01 12:00")
            + timedelta(day, minutes=rng.randrange(10 if user_id < 0 else 60)),
        )
        for day in range(10)
        for user_id in [*ring_user_ids, *rng.sample(range(pool), 5000)]
    ]
    result_df = predictions.detect_rank_gaming(
        spark, tables(shop_info=[shop(1)], user_pay=payments)
    )
    assert collect_sorted_rows(result_df, "ring_id", "user_id", "joint_visits") == [
        (-5, user_id, 10) for user_id in ring_user_ids
    ]


def test_conversion_training_includes_older_examples(spark, tables):
    """Existing customers always convert and other users never do, but only the August data has this signal."""
    view_times = [
        *(parse_timestamp("2016-08-01 12:00") + timedelta(day) for day in range(3)),
        parse_timestamp("2016-11-05 12:00"),
    ]
    views = [make_event(user_id, 1, ts) for user_id in range(200) for ts in view_times]
    payment_times = [
        parse_timestamp("2016-07-01"),
        *(ts + timedelta(minutes=5) for ts in view_times[:-1]),
    ]
    payments = [
        make_event(user_id, 1, ts) for user_id in range(100) for ts in payment_times
    ]
    result_df = predictions.predict_view_conversion(
        spark, tables(shop_info=[shop(1)], user_pay=payments, user_view=views)
    )
    probabilities = [
        probability
        for _, probability in collect_sorted_rows(result_df, "user_id", "probability")
    ]
    assert min(probabilities[:100]) > 0.9 and max(probabilities[100:]) < 0.1


def test_recommendations_cover_all_shops_in_large_cluster(spark, tables):
    """Thirty small shops share their payers with shop 0. Forty more popular shops share none."""
    cluster_payments = [
        make_event(100 + shop_id, paid_shop_id, "2016-01-01")
        for shop_id in range(1, 31)
        for paid_shop_id in (0, shop_id)
    ]
    unrelated_payments = [
        make_event(1000 + 3 * shop_id + n, shop_id, "2016-01-01")
        for shop_id in range(50, 90)
        for n in range(3)
    ]
    source = tables(
        shop_info=[shop(n) for n in range(90)],
        user_pay=[
            make_event(1, 0, "2016-01-01"),
            *cluster_payments,
            *unrelated_payments,
        ],
    )
    result_df = predictions.recommend_shops(spark, source, n=30).filter("user_id = 1")
    assert collect_sorted_rows(result_df, "shop_id") == [
        (shop_id,) for shop_id in range(1, 31)
    ]


@pytest.mark.parametrize("wide_users", [0, 3])
def test_recommendations_match_exact_jaccard_reference(spark, tables, wide_users):
    rng = random.Random(1)
    shops_by_user = {
        user_id: set(rng.sample(range(90), 70 if user_id < wide_users else 5))
        for user_id in range(120)
    }
    payers = {
        shop_id: {
            user_id for user_id in shops_by_user if shop_id in shops_by_user[user_id]
        }
        for shop_id in range(90)
    }
    payers = {shop_id: users for shop_id, users in payers.items() if users}
    clusters = {shop_id: {shop_id} for shop_id in payers}
    for shop_id, users in payers.items():
        _, nearest_shop = min(
            (-len(users & other_users) / len(users | other_users), other)
            for other, other_users in payers.items()
            if other != shop_id
        )
        merged_cluster = clusters[shop_id] | clusters[nearest_shop]
        clusters |= dict.fromkeys(merged_cluster, merged_cluster)

    def get_top_recommendations(visited: set[int]) -> list[int]:
        def sort_key(shop_id: int) -> tuple:
            share = len(payers[shop_id]) / sum(
                len(payers[other]) for other in clusters[shop_id]
            )
            return (
                -len(visited & clusters[shop_id]) * share,
                -len(payers[shop_id]),
                shop_id,
            )

        return sorted(payers.keys() - visited, key=sort_key)[:5]

    payments = [
        make_event(user_id, shop_id, "2016-01-01")
        for user_id, visited in shops_by_user.items()
        for shop_id in visited
    ]
    result_df = predictions.recommend_shops(
        spark, tables(shop_info=[shop(n) for n in range(90)], user_pay=payments)
    )
    assert collect_sorted_rows(result_df, "user_id", "place", "shop_id") == [
        (user_id, *ranked_shop)
        for user_id, visited in shops_by_user.items()
        for ranked_shop in enumerate(get_top_recommendations(visited), 1)
    ]
