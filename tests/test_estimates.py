"""Test that estimates stay within their error bounds of the exact values."""

import math

import pytest

from tests.support import (
    NO_BROADCAST,
    query_duckdb,
    sort_rows,
    read_rows,
    collect_sorted_rows,
)
from tillwise.jobs import estimates
from tillwise.operators import sketches
from tillwise.sources.stores import FolderStore

KNOWN_VIEWS = "user_view JOIN shop_info USING (shop_id) WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL"


@pytest.fixture(params=["large", "awkward"])
def source(request, data_dir, awkward, settings):
    if request.param == "large":
        return data_dir / "sf0.1"
    settings(NO_BROADCAST)
    return awkward


def assert_within_tolerance(errors_and_sizes: list[tuple[int, int]]) -> None:
    """Assert that all errors are within max(5, 15% of size) and at least 95% are within max(2, 5% of size)."""
    assert all(abs(error) <= max(5, 0.15 * size) for error, size in errors_and_sizes)
    assert sum(
        abs(error) <= max(2, 0.05 * size) for error, size in errors_and_sizes
    ) >= 0.95 * len(errors_and_sizes)


def test_approx_payers_per_shop_within_tolerance(spark, source):
    actual = collect_sorted_rows(estimates.approx_spend_per_payer(spark, source))
    expected = query_duckdb(
        source,
        """SELECT shop_id, count(*), count(DISTINCT user_id), per_pay
        FROM user_pay JOIN shop_info USING (shop_id) GROUP BY ALL""",
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert_within_tolerance(
        [
            (row[2] - exact_row[2], exact_row[2])
            for row, exact_row in zip(actual, expected)
        ]
    )
    for (_, payments, payers, spend), (_, _, exact_payers, price) in zip(
        actual, expected
    ):
        assert payers <= payments and (payers == 0) == (exact_payers == 0)
        assert spend == (
            price * payments / payers if payers and price is not None else None
        )


def test_viewer_reach_from_daily_sketches(spark, source, tmp_path):
    actual = collect_sorted_rows(
        estimates.approx_viewer_rollup(spark, source, tmp_path)
    )
    expected = query_duckdb(
        source,
        f"""SELECT cate_3_code, grain, date_trunc(nullif(grain, 'all'), time_stamp)::DATE,
          count(*), count(DISTINCT user_id)
        FROM unnest(['day', 'week', 'month', 'all']) AS grains(grain), {KNOWN_VIEWS} GROUP BY ALL""",
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert_within_tolerance(
        [
            (row[4] - exact_row[4], exact_row[4])
            for row, exact_row in zip(actual, expected)
        ]
    )
    assert (
        FolderStore(spark, tmp_path)
        .read("daily_viewer_sketches")
        .filter("length(viewers) > 5000")
        .isEmpty()
    )


def test_monthly_retention_from_sketches(spark, source):
    actual = collect_sorted_rows(estimates.approx_monthly_retention(spark, source))
    monthly_rows = query_duckdb(
        source,
        f"""SELECT shop_id, year(time_stamp) * 12 + month(time_stamp), list(DISTINCT user_id)
        FROM {KNOWN_VIEWS} GROUP BY ALL""",
    )
    viewers = {(shop_id, month): set(users) for shop_id, month, users in monthly_rows}
    assert [(row[0], row[1].year * 12 + row[1].month) for row in actual] == list(
        viewers
    )
    errors = []
    for (_, _, viewer_count, retained, rate), ((shop_id, month), users) in zip(
        actual, viewers.items()
    ):
        next_month_users = viewers.get((shop_id, month + 1), set())
        assert (
            0 <= retained <= (viewer_count if next_month_users else 0)
            and rate == retained / viewer_count
        )
        errors.append(
            (
                max(
                    abs(viewer_count - len(users)),
                    abs(retained - len(users & next_month_users)),
                ),
                len(users | next_month_users),
            )
        )
    assert_within_tolerance(errors)


def test_spend_quantiles(spark, source):
    spend_query = """SELECT cate_3_code, per_pay * count(*) AS spend FROM user_pay JOIN shop_info USING (shop_id)
        WHERE user_id IS NOT NULL AND per_pay IS NOT NULL GROUP BY cate_3_code, per_pay, shop_id, user_id"""
    spends = dict(
        query_duckdb(
            source, f"SELECT cate_3_code, list(spend) FROM ({spend_query}) GROUP BY ALL"
        )
    )
    actual = collect_sorted_rows(estimates.approx_spend_quantiles(spark, source))
    assert [row[:3] for row in actual] == [
        (category, pct, len(values))
        for category, values in spends.items()
        for pct in (25, 50, 75, 90, 99)
    ]
    for category, pct, count, estimate in actual:
        assert estimate in spends[category]
        assert (
            sum(spend < estimate for spend in spends[category]) / count
            <= pct / 100 + 0.005
        )
        assert (
            sum(spend <= estimate for spend in spends[category]) / count
            >= pct / 100 - 0.005
        )


def test_heavy_hitters(spark, source):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_most_viewed(spark, source))
    }
    exact_counts = query_duckdb(
        source,
        """SELECT date_trunc('month', time_stamp)::DATE AS start, shop_id,
          sum(count(*)) OVER (PARTITION BY start), count(*)
        FROM user_view WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY start, shop_id""",
    )
    for month_start, shop_id, month_views, views in exact_counts:
        reported = actual.pop((month_start, shop_id), None)
        if reported is None:
            assert views < 0.005 * month_views
        else:
            assert views >= 0.004 * month_views
            assert reported == (
                month_views,
                pytest.approx(views, abs=0.001 * month_views),
            )
    assert not actual


def test_panel_is_unbiased_ten_percent_sample_with_full_histories(
    spark, sample, tmp_path
):
    panel = {
        user_id: counts
        for user_id, *counts in collect_sorted_rows(
            estimates.user_panel_sample(spark, sample, tmp_path)
        )
    }
    payments = read_rows(sample, "user_pay")
    views = read_rows(sample, "user_view")
    payers = {row[0] for row in payments} - {None}
    users = sorted((payers | {row[0] for row in views}) - {None})
    for group in (
        set(users),
        payers,
        set(users) - payers,
        set(users[: len(users) // 2]),
    ):
        assert (
            abs(len(group & panel.keys()) - len(group) / 10)
            <= 1.5 * math.sqrt(len(group)) + 1
        )
    for column_index, (table, rows) in enumerate(
        {"panel_payments": payments, "panel_views": views}.items()
    ):
        expected = sort_rows(row for row in rows if row[0] in panel)
        assert collect_sorted_rows(FolderStore(spark, tmp_path).read(table)) == expected
        assert sum(counts[column_index] for counts in panel.values()) == len(expected)


def test_panel_membership_depends_only_on_user_and_seed(spark, sample, tables):
    def get_panel_users(source, **options) -> set:
        return {
            user_id
            for (user_id,) in collect_sorted_rows(
                estimates.user_panel_sample(spark, source, **options), "user_id"
            )
        }

    event_subset = read_rows(sample, "user_pay")[::-7]
    assert get_panel_users(tables(user_view=event_subset)) == get_panel_users(
        sample
    ) & {row[0] for row in event_subset}
    assert get_panel_users(sample, seed=1) != get_panel_users(sample)


def test_viewer_reach_is_independent_of_query_plan(spark, data_dir, settings):
    with_broadcasts = collect_sorted_rows(
        estimates.approx_viewer_rollup(spark, data_dir / "sf0.1")
    )
    settings(
        NO_BROADCAST
        | {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_rows(estimates.approx_viewer_rollup(spark, data_dir / "sf0.1"))
        == with_broadcasts
    )


def test_monthly_retention_when_viewers_exceed_sketch_capacity(spark):
    timestamp_expr = "IF(id < 60000, TIMESTAMP_NTZ '2016-09-05', TIMESTAMP_NTZ '2016-10-05') AS time_stamp"
    views_df = spark.range(120_000).selectExpr(
        "IF(id < 60000, id, id - 24000) AS user_id", "1L AS shop_id", timestamp_expr
    )
    result_df = sketches.estimate_monthly_retention(
        sketches.build_monthly_viewer_sketches(views_df, spark.range(2).toDF("shop_id"))
    )
    (_, _, viewers, retained, _), _ = collect_sorted_rows(result_df)
    assert viewers != 60_000
    assert (viewers, retained) == (
        pytest.approx(60_000, rel=0.05),
        pytest.approx(24_000, rel=0.1),
    )


def test_heavy_hitters_when_shops_exceed_sketch_capacity(spark):
    shop_id_expr = "CASE WHEN id % 10 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 WHEN id % 300 = 3 THEN -3 ELSE id END AS shop_id"
    views_df = spark.range(300_000).selectExpr(
        shop_id_expr, "TIMESTAMP_NTZ '2016-10-05' AS time_stamp"
    )
    actual = collect_sorted_rows(
        sketches.find_heavy_hitters(views_df, min_share=0.005, max_error=0.001),
        "shop_id",
        "views_estimate",
    )
    assert actual == [
        (-2, pytest.approx(1500, abs=300)),
        (-1, pytest.approx(30_000, abs=300)),
    ]
