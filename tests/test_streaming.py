"""Streaming jobs produce the same tables regardless of input order, batch boundaries and restarts."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    parse_timestamp,
    make_event,
    collect_sorted_rows,
    shop,
)
from tillwise.jobs import streams
from tillwise.sources.marketplace import Marketplace
from tillwise.sources.stores import FolderStore
from tillwise.streaming import journeys

# Maps each streaming job to the last table it writes in a micro-batch.
LAST_WRITTEN_TABLES = {
    "stream_ingest_lines": "quarantined_lines",
    "stream_unique_payments": "unidentified_payments",
    "stream_turnover_top_ten": "turnover_leaders",
    "stream_daily_views": "late_views",
    "stream_city_turnover_windows": "city_turnover_windows",
    "stream_payment_attribution": "attribution_events",
    "stream_browsing_sessions": "session_shops",
    "stream_viewer_retention": "retention_visits",
    "stream_shop_silences": "open_silences",
}

SIDE_TABLES = {
    "unidentified_payments": "SELECT * FROM user_pay WHERE user_id IS NULL OR shop_id IS NULL OR time_stamp IS NULL",
    "late_views": "SELECT * FROM user_view SEMI JOIN shop_info USING (shop_id) WHERE load_date - time_stamp::DATE > 3",
}


def write_landing_file(landing_dir: Path, table: str, rows: list[tuple]) -> None:
    table_dir = landing_dir / table
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("job", LAST_WRITTEN_TABLES)
def test_stream_without_input_files_returns_empty_table(spark, awkward, tmp_path, job):
    for table in ("user_pay", "user_view", "event_lines"):
        (tmp_path / table).mkdir()
    shutil.copy(awkward / "shop_info.parquet", tmp_path)
    assert getattr(streams, job)(spark, tmp_path).isEmpty()


def test_replayed_payments_are_deduplicated(spark, tmp_path):
    payments = [
        make_event(1, 1, "2016-10-01"),
        make_event(1, 1, "2016-10-01", loaded="2016-11-20"),
        make_event(1, 1, "2010-01-01"),
    ]
    for _ in range(2):
        write_landing_file(tmp_path, "user_pay", payments)
        deduplicated = streams.stream_unique_payments(
            spark, tmp_path, tmp_path / "target"
        )
        assert collect_sorted_rows(deduplicated) == [
            (1, 1, parse_timestamp("2010-01-01")),
            (1, 1, parse_timestamp("2016-10-01")),
        ]


def test_stream_reads_load_date_from_partition_directories(spark, awkward, tmp_path):
    FolderStore(spark, awkward).read("user_view").write.partitionBy(
        "load_date"
    ).parquet(str(tmp_path / "user_view"))
    shutil.copy(awkward / "shop_info.parquet", tmp_path)
    assert_matches_reference_sql(
        streams.stream_daily_views(spark, tmp_path), "stream_daily_views", awkward
    )


def test_late_view_merges_sessions_across_month_boundary(spark, tmp_path):
    views = [
        make_event(1, 1, "2016-09-30 23:15"),
        make_event(1, 1, "2016-10-01 00:15"),
        make_event(1, 2, "2016-10-01 00:45"),
    ]
    write_landing_file(tmp_path, "user_view", views)
    assert (
        streams.stream_browsing_sessions(spark, tmp_path, tmp_path / "target").count()
        == 2
    )
    write_landing_file(tmp_path, "user_view", [make_event(1, None, "2016-09-30 23:45")])
    sessions = streams.stream_browsing_sessions(spark, tmp_path, tmp_path / "target")
    assert collect_sorted_rows(sessions) == [
        (
            1,
            parse_timestamp("2016-09-30 23:15"),
            parse_timestamp("2016-10-01 00:45"),
            4,
            2,
        )
    ]


def test_late_view_updates_attribution_across_month_boundary(spark, tmp_path):
    write_landing_file(tmp_path, "user_pay", [make_event(1, 1, "2016-10-01 00:30")])
    write_landing_file(tmp_path, "user_view", [make_event(1, 1, "2016-10-01 00:10")])
    streams.stream_payment_attribution(spark, tmp_path, tmp_path / "target")
    write_landing_file(
        tmp_path,
        "user_view",
        [make_event(1, 1, "2016-09-30 23:30"), make_event(1, 1, "2016-09-30 23:29:59")],
    )
    attributed = streams.stream_payment_attribution(
        spark, tmp_path, tmp_path / "target"
    )
    assert collect_sorted_rows(attributed) == [
        (
            1,
            1,
            parse_timestamp("2016-10-01 00:30"),
            2,
            parse_timestamp("2016-10-01 00:10"),
        )
    ]


def test_late_payments_retract_and_close_inactivity_periods(spark, tmp_path):
    def day(offset: int):
        return parse_timestamp("2016-10-01") + timedelta(offset)

    write_landing_file(tmp_path, "shop_info", [shop(1), shop(2)])
    payments = [
        make_event(1, 1, day(0)),
        make_event(1, 1, day(14)),
        make_event(1, 2, day(0)),
        make_event(1, 9, day(99)),
    ]
    write_landing_file(tmp_path, "user_pay", payments)
    assert collect_sorted_rows(
        streams.stream_shop_silences(spark, tmp_path, tmp_path / "target")
    ) == [
        (1, day(0), day(14), 336),
        (2, day(0), None, 336),
    ]
    write_landing_file(
        tmp_path, "user_pay", [make_event(None, 1, day(7)), make_event(1, 2, day(8))]
    )
    assert collect_sorted_rows(
        streams.stream_shop_silences(spark, tmp_path, tmp_path / "target")
    ) == [(2, day(0), day(8), 192)]


def test_late_views_merge_sessions_across_week_boundary(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "user_view",
        [make_event(1, 1, "2016-10-05 23:15"), make_event(1, 2, "2016-10-06 00:45")],
    )
    streams.stream_browsing_sessions(spark, tmp_path, tmp_path / "target")
    write_landing_file(
        tmp_path,
        "user_view",
        [make_event(1, 2, "2016-10-05 23:45"), make_event(1, 1, "2016-10-06 00:15")],
    )
    streams.stream_browsing_sessions(spark, tmp_path, tmp_path / "target")
    stored_sessions = FolderStore(spark, tmp_path / "target").read("browsing_sessions")
    assert collect_sorted_rows(stored_sessions) == [
        (
            1,
            parse_timestamp("2016-10-05 23:15"),
            parse_timestamp("2016-10-06 00:45"),
            4,
            2,
        )
    ]


def test_sessionization_scans_first_batch_and_stored_state_once(
    spark, tmp_path, monkeypatch
):
    views_read, state_rows_read = (spark.sparkContext.accumulator(0) for _ in range(2))

    def with_row_counter(df, counter):
        return df.filter(
            F.udf(lambda: counter.add(1) is None, "boolean").asNondeterministic()()
        )

    original_stream = Marketplace.stream
    original_lookup = journeys.lookup
    monkeypatch.setattr(
        Marketplace,
        "stream",
        lambda *args: with_row_counter(original_stream(*args), views_read),
    )
    monkeypatch.setattr(
        journeys,
        "lookup",
        lambda *args: with_row_counter(original_lookup(*args), state_rows_read),
    )
    write_landing_file(
        tmp_path,
        "user_view",
        [make_event(1, 1, "2016-10-01 12:00"), make_event(1, 1, "2016-10-01 12:10")],
    )
    assert (
        streams.stream_browsing_sessions(spark, tmp_path, tmp_path / "target").count()
        == 1
    )
    assert views_read.value == 2
    write_landing_file(tmp_path, "user_view", [make_event(1, 2, "2016-10-01 12:20")])
    assert (
        streams.stream_browsing_sessions(spark, tmp_path, tmp_path / "target").count()
        == 1
    )
    assert state_rows_read.value == 1


def test_sessions_count_duplicates_and_null_shops_but_skip_null_user_or_timestamp(
    spark, tmp_path
):
    start = parse_timestamp("2016-10-01 12:00")
    end = parse_timestamp("2016-10-01 12:30")
    invalid_views = [make_event(None, 1, start), make_event(1, 1, None)]
    views = (
        2 * [make_event(1, 1, start), make_event(1, None, start)]
        + [make_event(2, 1, start), make_event(2, 1, end)]
        + invalid_views
    )
    for batch_index, rows in enumerate([invalid_views, views, views]):
        write_landing_file(tmp_path, "user_view", rows)
        expected = (
            [(1, start, start, 4 * batch_index, 1), (2, start, end, 2 * batch_index, 1)]
            if batch_index
            else []
        )
        assert (
            collect_sorted_rows(
                streams.stream_browsing_sessions(spark, tmp_path, tmp_path / "target")
            )
            == expected
        )


@pytest.mark.parametrize(
    "job", [job for job in LAST_WRITTEN_TABLES if job != "stream_ingest_lines"]
)
def test_late_events_have_bounded_write_amplification(spark, tmp_path, job):
    def run_and_list_files() -> set[Path]:
        getattr(streams, job)(spark, tmp_path, tmp_path / "target")
        return set((tmp_path / "target").rglob("*.parquet"))

    start = parse_timestamp("2016-10-01")
    tables = ("user_pay", "user_view")
    write_landing_file(tmp_path, "shop_info", [shop(shop_id) for shop_id in range(300)])
    for table in tables:
        write_landing_file(
            tmp_path,
            table,
            [
                make_event(n % 900, n % 300, start + timedelta(n // 900 * 9, n * 20))
                for n in range(3000)
            ],
        )
    existing_files = run_and_list_files()
    for table in tables:
        write_landing_file(
            tmp_path,
            table,
            [
                make_event(7, 7, "2016-10-10 05:10"),
                make_event(5000, 8, "2016-10-01 12:00"),
            ],
        )
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in run_and_list_files() - existing_files
        )
        <= 20
    )
