"""Test the nightly refresh and typed database output against the report definitions."""

from datetime import datetime

import pytest

from tests.support import (
    make_shop_change,
    connect,
    make_event,
    collect_sorted_rows,
    shop,
)
from tillwise.jobs import nightly


def test_nightly_refresh_diffs_against_previous_run(spark, tables, tmp_path):
    def run_refresh(**input_tables) -> list[tuple]:
        source = tables(
            shop_info=[shop(1, category=9)],
            user_pay=[make_event(1, 1, datetime(2016, 5, 1))],
            **input_tables
        )
        return collect_sorted_rows(
            nightly.nightly_report_refresh(spark, source, tmp_path).filter(
                "table_name = 'top10avgpay'"
            )
        )

    assert run_refresh(event_lines=[(1, "pay", "a.csv", "2,1,")]) == [
        ("top10avgpay", 1, "", "changed", 10, 20)
    ]
    assert run_refresh(
        shop_changes=[make_shop_change(1, 1, "2016-06-01", per_pay=50)]
    ) == [("top10avgpay", 1, "", "changed", 20, 100)]
