"""Test the standard reports and their supporting steps on small tables with hand-computed results."""

import uuid
from datetime import date

import pytest

from tests.support import make_event, collect_sorted_rows, shop
from tillwise.jobs import audience, popularity, turnover
from tillwise.sources.schemas import InputError
from tillwise.sources.stores import FolderStore


def make_daily_events(shop_id: int, days: int) -> list[tuple]:
    return [
        make_event(1, shop_id, date.fromordinal(736_000 + day).isoformat())
        for day in range(days)
    ]


def test_popularity_with_anonymous_payers_and_non_positive_prices(spark, tables):
    def make_payments(shop_id):
        return [
            make_event(user_id, shop_id, "2016-10-01")
            for user_id in (1, 1, 1, 1, 2, None)
        ]

    source = tables(
        shop_info=[
            shop(1, 10, 5),
            shop(2, 20, 5),
            shop(3, 0),
            shop(4, -10),
            shop(5, score=None),
            shop(6),
        ],
        user_pay=[
            *(row for shop_id in range(1, 6) for row in make_payments(shop_id)),
            make_event(None, 6, None),
        ],
    )
    assert collect_sorted_rows(popularity.shop_popularity_all(spark, source)) == [
        (1, 6, 2, 30.0, 40, pytest.approx(0.925)),
        (2, 6, 2, 60.0, 80, pytest.approx(0.925)),
        (3, 6, 2, 0.0, 0, None),
        (4, 6, 2, -30.0, 0, None),
        (5, 6, 2, 30.0, 40, None),
        (6, 1, 0, None, 0, None),
    ]


def test_viewer_retention_tracks_cohort_and_fills_missing_dates(spark, tables):
    base_day, next_day = "2016-10-01", "2016-10-02"
    source = tables(
        shop_info=[shop(1), shop(2)],
        user_pay=[make_event(1, 1, base_day), make_event(1, 2, base_day)],
        user_view=[
            make_event(user_id, 1, base_day) for user_id in (1, 1, 2, 3, 4, None)
        ]
        + [
            make_event(1, 1, next_day),
            make_event(9, 1, next_day),
        ],
    )
    assert collect_sorted_rows(
        audience.viewer_retention_top_three(spark, source, last_day=date(2016, 10, 3))
    ) == [
        (1, date(2016, 10, 1), 4, 4, 100.0, 0.0),
        (1, date(2016, 10, 2), 4, 1, 25.0, 75.0),
        (1, date(2016, 10, 3), 4, 0, 0.0, 100.0),
        *((2, date(2016, 10, day), 0, 0, None, None) for day in (1, 2, 3)),
    ]


@pytest.mark.parametrize("shop_id", ["1197", "1 OR 1=1", 1.5, True, None])
def test_one_shop_views_rejects_non_integer_shop_id(spark, awkward, shop_id):
    with pytest.raises(TypeError, match="integer"):
        audience.one_shop_views(spark, awkward, shop_id=shop_id)


def test_writes_one_table_per_category(spark, awkward, tmp_path):
    popularity.popular_shops_per_category(spark, awkward, tmp_path)
    for category in (1, 2):
        assert set(
            collect_sorted_rows(
                FolderStore(spark, tmp_path).read(f"popular_shops_{category}"),
                "cate_3_code",
            )
        ) == {(category,)}


class RecordingStore(FolderStore):
    """Test store that records written table names and raises ConnectionError on the `fail_at` table."""

    def __init__(self, spark, path, fail_at=None):
        super().__init__(spark, path)
        self.written, self._fail_at = [], fail_at

    def _write(self, name, df, keep_old):
        if name == self._fail_at:
            raise ConnectionError(name)
        super()._write(name, df, keep_old)
        self.written.append(name)
