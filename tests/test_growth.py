"""Test that task count, rather than task size, scales with the input and that shuffles per event stay bounded."""

import math
import random
from collections import defaultdict
from datetime import timedelta

from tests.support import (
    NO_BROADCAST,
    assert_matches_reference_sql,
    parse_timestamp,
    make_event,
    collect_sorted_rows,
    shop,
    shuffle_sizes,
    stage_tasks,
)
from tillwise.jobs.registry import JOBS
from tillwise.models import conversion
from tillwise.plans import sizing
from tillwise.sources.marketplace import Marketplace

SHOPS = [shop(shop_id) for shop_id in range(100)]


def random_events(count: int, seed: int = 1) -> list[tuple]:
    """Generate random events over one year for 1,000 users, each limited to two shops."""
    rng = random.Random(seed)
    start = parse_timestamp("2015-12-01")
    return [
        make_event(
            user_id,
            (user_id + rng.randrange(2)) % 100,
            start + timedelta(minutes=rng.randrange(525_600)),
        )
        for user_id in rng.choices(range(1000), k=count)
    ]


def test_solo_visits_do_not_inflate_shuffle_volume(spark, tables, settings):
    """The fraud ring is synthetic test data."""
    settings(NO_BROADCAST)
    timestamps = [
        parse_timestamp("2016-06-01") + timedelta(days=day) for day in range(8)
    ]
    payments = random_events(20_000) + [
        make_event(user_id, 1, ts) for user_id in range(-5, 0) for ts in timestamps
    ]
    source = tables(shop_info=SHOPS, user_pay=payments)
    with shuffle_sizes(spark) as sizes:
        actual = collect_sorted_rows(
            JOBS["detect_rank_gaming"](spark, source),
            "ring_id",
            "user_id",
            "joint_visits",
        )
    assert actual == [(-5, user_id, 8) for user_id in range(-5, 0)]
    assert sum(sizes) <= 5 * len(payments)


def assert_tasks_scale_with_input(spark, tables, monkeypatch, job: str) -> None:
    source = tables(
        shop_info=SHOPS,
        user_pay=random_events(5000),
        user_view=random_events(3000, seed=2),
    )
    min_tasks = 2 * spark.sparkContext.defaultParallelism + 8
    monkeypatch.setattr(
        sizing,
        "_BYTES_PER_TASK",
        (source / "user_pay.parquet").stat().st_size // min_tasks,
    )
    with stage_tasks(spark) as task_counts:
        assert_matches_reference_sql(JOBS[job](spark, source), job, source)
    assert max(task_counts) >= min_tasks


def test_effective_price_turnover_tasks_scale_with_input(spark, tables, monkeypatch):
    assert_tasks_scale_with_input(
        spark, tables, monkeypatch, "turnover_at_price_in_force"
    )


def test_rolling_week_turnover_tasks_scale_with_input(spark, tables, monkeypatch):
    assert_tasks_scale_with_input(spark, tables, monkeypatch, "rolling_week_turnover")


def test_conversion_features_bound_shuffle_volume_and_keep_full_history_under_skew(
    spark, tables
):
    payments = random_events(10_000)
    views = random_events(6000, seed=2) + [
        (-1, *view[1:]) for view in random_events(2000, seed=3)
    ]
    marketplace = Marketplace.open(
        spark, tables(shop_info=SHOPS, user_pay=payments, user_view=views)
    )
    with shuffle_sizes(spark) as sizes:
        feature_rows = conversion.build_conversion_features(
            marketplace.payments, marketplace.views, marketplace.shops
        ).collect()
    shop_days_by_user = defaultdict(set)
    for user_id, shop_id, ts, _ in views:
        shop_days_by_user[user_id].add((shop_id, ts.date()))
    assert len(feature_rows) == sum(map(len, shop_days_by_user.values()))
    for row in feature_rows:
        assert round(math.expm1(row.x_user_viewed)) == sum(
            day < row.day for _, day in shop_days_by_user[row.user_id]
        )
    assert sum(sizes) <= 5 * (len(payments) + len(views))


def test_conversion_limits_payment_replication_in_shuffle(spark, tables):
    payments = random_events(10_000)
    views = random_events(2000, seed=2)
    source = tables(
        shop_info=SHOPS,
        user_pay=payments + 5000 * payments[:1],
        user_view=views + 5000 * views[:1],
    )
    with shuffle_sizes(spark) as sizes:
        assert_matches_reference_sql(
            JOBS["view_to_pay_conversion"](spark, source),
            "view_to_pay_conversion",
            source,
        )
    assert max(sizes) <= 1.2 * len(payments) + len(views)


def test_shop_daily_activity_tasks_scale_with_input(spark, tables, monkeypatch):
    assert_tasks_scale_with_input(spark, tables, monkeypatch, "shop_daily_activity")
