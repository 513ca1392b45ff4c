"""Test price, market and payer analyses on small tables with hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.support import (
    parse_timestamp,
    make_shop_change,
    make_event,
    collect_sorted_rows,
    shop,
)
from tillwise.jobs import audience, payers, turnover, upkeep


def paid(user_id: int, shop_id: int, *timestamps: str) -> list[tuple]:
    return [make_event(user_id, shop_id, ts) for ts in timestamps]


def test_price_change_response_compares_days_before_and_after(spark, tables):
    source = tables(
        shop_info=[shop(1, per_pay=10)],
        shop_changes=[
            make_shop_change(1, 1, "2016-10-10 08:00", per_pay=99),
            make_shop_change(2, 1, "2016-10-10 09:00", per_pay=30),
            make_shop_change(3, 1, "2016-10-19", per_pay=5),
            make_shop_change(4, 1, "2016-10-21", deleted=True),
            make_shop_change(5, 2, "2016-09-01", per_pay=1),
            make_shop_change(6, 2, "2016-10-20", per_pay=2),
        ],
        user_pay=paid(
            1, 1, *(f"2016-10-{day:02}" for day in (7, 8, 9, 9, 10, 12, 13, 20))
        ),
    )
    result_df = upkeep.price_change_response(spark, source, span_days=2)
    assert collect_sorted_rows(result_df) == [
        (1, date(2016, 10, 10), True, 10, 30, 2, 3, 1, 1, False, pytest.approx(-0.4)),
        (1, date(2016, 10, 19), True, 30, 5, 0, 0, 1, 1, True, None),
        (2, date(2016, 10, 20), False, 1, 2, 0, 0, 0, 0, False, None),
    ]


def test_market_shares_group_by_normalized_city_and_category(spark, tables):
    source = tables(
        shop_info=[
            shop(1, 10),
            shop(2, 30, city_code="10"),
            shop(3, category=2),
            shop(4, city_code="?"),
            shop(5, 0),
        ],
        user_pay=[make_event(None, shop_id, None) for shop_id in range(1, 7)],
    )
    assert collect_sorted_rows(turnover.local_market_shares(spark, source)) == [
        (10, 1, 1, 2, 30, 2, 0.75),
        (10, 1, 2, 1, 10, 2, 0.25),
        (10, 2, 1, 3, 10, 1, 1.0),
    ]


def test_survival_counts_payers_at_risk_only_while_churn_is_observable(spark, tables):
    churned = paid(1, 1, "2016-01-01") + paid(2, 1, "2016-01-01", "2016-01-15")
    censored = paid(3, 1, "2016-08-24", "2016-10-31") + paid(
        4, 1, "2016-08-01", "2016-09-01"
    )
    too_recent = paid(5, 1, "2016-09-01")
    assert collect_sorted_rows(
        payers.payer_survival(
            spark, tables(shop_info=[shop(1)], user_pay=churned + censored + too_recent)
        )
    ) == [
        (1, 0, 4, 1, 0.75),
        (1, 1, 3, 0, 0.75),
        (1, 2, 2, 1, 0.375),
        (1, 4, 1, 0, 0.375),
    ]


def test_survival_is_zero_when_all_payers_pay_once(spark, tables):
    payments = [
        make_event(day, 1, parse_timestamp("2016-07-01") + timedelta(day))
        for day in range(122)
    ]
    assert collect_sorted_rows(
        payers.payer_survival(spark, tables(shop_info=[shop(1)], user_pay=payments))
    ) == [(1, 0, 61, 61, 0)]


def test_view_retention_keeps_shops_without_base_day_views(spark, tables):
    views = paid(1, 1, "2016-10-01", "2016-10-02", "2016-10-02") + paid(
        1, 2, "2016-10-05"
    )
    assert collect_sorted_rows(
        audience.view_volume_retention(
            spark, tables(shop_info=[shop(1), shop(2)], user_view=views)
        )
    ) == [
        (1, date(2016, 10, 1), 1, 100.0),
        (1, date(2016, 10, 2), 2, 200.0),
        (2, date(2016, 10, 5), 1, None),
    ]


def test_favourite_shop_switches_compare_only_consecutive_months(spark, tables):
    retained = paid(1, 1, "2016-09-01", "2016-10-01") + paid(1, 2, "2016-10-02")
    switched = paid(2, 1, "2016-09-01", "2016-10-01") + paid(
        2, 2, "2016-10-02", "2016-10-03"
    )
    skipped_month = paid(3, 1, "2016-08-01") + paid(3, 2, "2016-10-01")
    source = tables(
        shop_info=[shop(1), shop(2)], user_pay=retained + switched + skipped_month
    )
    assert collect_sorted_rows(payers.favourite_shop_switches(spark, source)) == [
        (1, 1, 1, 2, 1)
    ]


def test_payer_flows_report_churn_in_months_without_payers(spark, tables):
    payments = paid(1, 1, "2016-07-31", "2016-08-01", "2016-10-01") + paid(
        2, 1, "2016-07-01"
    )
    assert collect_sorted_rows(
        payers.shop_payer_flows(spark, tables(shop_info=[shop(1)], user_pay=payments))
    ) == [
        (1, date(2016, 7, 1), 2, 2, 0, 0, 0),
        (1, date(2016, 8, 1), 1, 0, 1, 0, 1),
        (1, date(2016, 9, 1), 0, 0, 0, 0, 1),
        (1, date(2016, 10, 1), 1, 0, 0, 1, 0),
    ]


def test_rolling_week_counts_distinct_payers(spark, tables):
    payments = paid(1, 1, "2016-10-01", "2016-10-07", "2016-10-08") + paid(
        2, 1, "2016-10-01"
    )
    assert collect_sorted_rows(
        turnover.rolling_week_turnover(
            spark, tables(shop_info=[shop(1)], user_pay=payments)
        )
    ) == [
        (1, date(2016, 10, 1), 2, 1, 2, 20.0, 10.0),
        (1, date(2016, 10, 7), 3, 2, 2, 15.0, 15.0),
        (1, date(2016, 10, 8), 2, 2, 1, 10.0, 20.0),
    ]


def test_24_hour_conversion_window_includes_both_bounds(spark, tables):
    timestamps = (
        "2016-10-01 11:59:59",
        "2016-10-01 12:00",
        "2016-10-02 12:00",
        "2016-10-02 12:00",
        "2016-10-02 12:00:01",
    )
    source = tables(
        shop_info=[shop(1)],
        user_pay=paid(1, 1, "2016-10-02 12:00"),
        user_view=[make_event(1, 1, ts) for ts in timestamps],
    )
    result_df = audience.view_to_pay_conversion(spark, source)
    assert collect_sorted_rows(result_df) == [
        (1, date(2016, 10, 1), 4, 2, 0.5, pytest.approx(12 * 3600))
    ]


@pytest.mark.parametrize("hours", [1, 24, 200])
def test_conversion_counts_each_view_once_across_days_and_ignores_nulls(
    spark, tables, hours
):
    timestamps = [
        parse_timestamp("2016-10-01 23:30") + timedelta(days=day) for day in range(20)
    ]
    invalid_events = [
        make_event(None, 1, timestamps[0]),
        make_event(1, None, timestamps[0]),
        make_event(1, 1, None),
        make_event(1, 9, timestamps[0]),
    ]
    views = [make_event(user_id, 1, ts) for user_id, ts in enumerate(2 * timestamps)]
    max_delay = timedelta(hours=hours)
    late_delay = timedelta(hours=hours, microseconds=1)
    payments = [
        make_event(user_id, 1, ts + (max_delay if user_id < 20 else late_delay))
        for user_id, _, ts, _ in views
    ]
    source = tables(
        shop_info=[shop(1)],
        user_pay=2 * (payments + invalid_events),
        user_view=2 * (views + invalid_events),
    )
    result_df = audience.view_to_pay_conversion(spark, source, within_hours=hours)
    assert collect_sorted_rows(result_df) == [
        (1, date(2016, 10, 1), 40, 20, 0.5, hours * 3600)
    ]
