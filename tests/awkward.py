"""A small marketplace dataset of edge cases. All of it, including the malformed lines, is synthetic test data.

Timestamps cluster around the boundaries the jobs are sensitive to: exact multiples of their window lengths, plus or
minus a microsecond, month and year boundaries, and the hours that daylight saving skips or repeats.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import parse_timestamp, write_tables

HOT_SHOP, HOT_USER = 1197, 7
SHOP_IDS = [HOT_SHOP, 0, -1, 2**40, *range(1, 87)]
UNLISTED_SHOP_IDS = [-7, 500, 501]

_ANCHOR_TIMES = [
    parse_timestamp(time)
    for time in (
        "2015-10-01 00:00",
        "2015-11-20 12:00",
        "2015-12-31 23:30",
        "2016-01-01 00:00",
        "2016-02-29 23:45",
        "2016-03-13 02:00",
        "2016-08-15 08:00",
        "2016-09-30 23:30",
        "2016-10-01 00:00",
        "2016-10-01 12:00",
        "2016-10-08 16:00",
        "2016-10-15 04:00",
        "2016-10-31 23:30",
        "2016-11-06 01:00",
        "2016-11-20 12:00",
    )
]
_TIME_STEPS = [
    timedelta(minutes=minutes) for minutes in (0, 1, 15, 30, 60, 24 * 60, 168 * 60)
]
_TIME_JITTERS = [
    timedelta(microseconds=micros)
    for micros in (0, 0, 0, 0, 1, -1, 1_000_000, -1_000_000)
]

_CITY_CODES = [
    "010",
    "10",
    " 010 ",
    "020",
    "021",
    "0755",
    "0100",
    "0",
    "",
    "n/a",
    "０１０",
    "010\n",
    "0000000010",
    None,
]
_RAW_IDS = [
    "7",
    "007",
    " 12 ",
    "",
    "\\N",
    "9" * 18,
    "9" * 19,
    "-1",
    "+1",
    "1.0",
    "１２",
    "guest",
    "\t3",
    "3\n",
    "\\n",
]
_RAW_TIMESTAMPS = [
    "2016-11-24 10:00:00",
    " 2016-03-13 02:30:00\r",
    "2016-02-29 23:59:59",
    "1900-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "",
    "\\N",
    "2015-02-29 00:00:00",
    "1899-12-31 23:59:59",
    "2016-11-24 24:00:00",
    "2016-11-24 10:00:60",
    "2016-13-01 00:00:00",
    "2016-11-24T10:00:00",
    "2016/11/24 10:00:00",
    "2016-11-24 10:00",
    "2016-11-24 10:00:00.5",
    "2016-11-24 10:00:00\n",
    "2016-1-24 10:00:00",
    "time_stamp",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    changes = [_random_shop_change(rng, change_id) for change_id in range(-20, 300)]
    return write_tables(
        folder,
        shop_info=[
            (HOT_SHOP, "010", "城", 23, 4, 1, "茶"),
            *((shop_id, *_random_shop_attributes(rng)) for shop_id in SHOP_IDS[1:]),
        ],
        shop_changes=rng.sample(changes + changes[:30], len(changes) + 30),
        user_pay=_random_events(rng, 4000, SHOP_IDS[:-4]),
        user_view=_random_events(rng, 3000, SHOP_IDS[:-8] + SHOP_IDS[-2:]),
        event_lines=[_line(rng, line_id) for line_id in range(600)],
    )


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.003:
        return rng.choice(
            [
                parse_timestamp("2010-01-01 00:00"),
                parse_timestamp("1969-12-31 23:59:59.5"),
            ]
        )
    return (
        rng.choice(_ANCHOR_TIMES)
        + rng.choice(_TIME_STEPS) * rng.randint(-2, 2)
        + rng.choice(_TIME_JITTERS)
    )


def _random_shop_attributes(rng: random.Random) -> tuple:
    return (
        rng.choice(_CITY_CODES),
        rng.choice(["澜京", " 汐浦 ", "", "  ", "\t", None]),
        rng.choice([1, 10, 10, 23, 41, 2**31 - 1, 0, -1, -23, None]),
        rng.choice([0, 1, 3, 5, 5, -1, 9, None]),
        rng.choice([1, 1, 1, 2, 2, 3, None]),
        rng.choice(["茶", 'it\'s "hot", 🍜' * 400, "", None]),
    )


def _random_events(rng: random.Random, count: int, shop_ids: list[int]) -> list[tuple]:
    """Generate skewed events: a third are at one hot shop, and a quarter come from three users who visit any shop."""
    rows = []
    for _ in range(count):
        is_heavy_user = rng.random() < 0.25
        user_id = (
            rng.choice([HOT_USER, HOT_USER, -3, 2**50])
            if is_heavy_user
            else rng.randrange(10, 150)
        )
        candidate_shops = (
            shop_ids[user_id % 9 * 9 :][: 4 + user_id % 7]
            if 10 <= user_id < 150
            else shop_ids + UNLISTED_SHOP_IDS
        )
        shop_id = HOT_SHOP if rng.random() < 0.33 else rng.choice(candidate_shops)
        event_time = _random_timestamp(rng)
        load_date = max(event_time, _ANCHOR_TIMES[0]).date() + timedelta(
            rng.choice([0, 0, 0, 0, -1, 1, 3, 4, 40])
        )
        row = [
            None if rng.random() < 0.04 else value
            for value in (user_id, shop_id, event_time)
        ]
        n_copies = rng.choice([1] * 8 + [2, 3])
        rows += [
            (*row, load_date + timedelta(rng.choice([0, 0, 2])))
            for _ in range(n_copies)
        ]
    null_user_shop = SHOP_IDS[-4]
    null_time_shop = SHOP_IDS[-3]
    rows += [
        (None, null_user_shop, _ANCHOR_TIMES[8], _ANCHOR_TIMES[8].date()),
        (HOT_USER, null_time_shop, None, _ANCHOR_TIMES[8].date()),
    ]
    rng.shuffle(rows)
    return rows


def _random_shop_change(rng: random.Random, change_id: int) -> tuple:
    shop_id = (
        HOT_SHOP
        if rng.random() < 0.33
        else rng.choice(SHOP_IDS[:40] + UNLISTED_SHOP_IDS[:2])
    )
    is_deleted = rng.random() < 0.15
    return (
        change_id,
        shop_id,
        _random_timestamp(rng),
        is_deleted,
        *_random_shop_attributes(rng),
    )


def _line(rng: random.Random, line_id: int) -> tuple:
    def sample_field(values: list[str]) -> str:
        return rng.choice(values[:5] if rng.random() < 0.6 else values)

    line = ",".join(
        [sample_field(_RAW_IDS), sample_field(_RAW_IDS), sample_field(_RAW_TIMESTAMPS)]
    )
    line = rng.choice(
        [line] * 20 + [None, "", line + ",", line.replace(",", "\t"), line * 500, ",,"]
    )
    feed = rng.choice(["pay", "view"] * 8 + ["Pay", " view"])
    return line_id, feed, rng.choice(["a.csv", "A.csv", "b.csv"]), line
