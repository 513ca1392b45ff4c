"""Reference implementations of the jobs, computed row by row in plain Python without Spark or SQL.

Each public function is named after a job and takes the `Tables` that the job reads.
"""

import math
import re
from collections import Counter, defaultdict, namedtuple
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

from tests.support import SCHEMAS, read_rows

Shop = namedtuple("Shop", SCHEMAS["shop_info"].names)
Change = namedtuple("Change", SCHEMAS["shop_changes"].names)
Event = namedtuple("Event", "user shop time load day")


class Tables:
    def __init__(self, folder):
        self.shops = {row[0]: Shop(*row) for row in read_rows(folder, "shop_info")}
        self.changes = [Change(*row) for row in read_rows(folder, "shop_changes")]
        self.sources = {
            name: [
                Event(*row, row[2] and row[2].date()) for row in read_rows(folder, name)
            ]
            for name in ("user_pay", "user_view")
        }
        self.pays, self.views = self.sources.values()
        self.paid, self.viewed = (
            _group_by(self.listed(rows), lambda row: row.shop)
            for rows in (self.pays, self.views)
        )

    def listed(self, rows, *required_fields):
        return [
            row for row in _drop_nulls(rows, *required_fields) if row.shop in self.shops
        ]

    def turnover(self, shop_id, payments):
        price = self.shops[shop_id].per_pay if shop_id in self.shops else None
        return None if price is None else price * payments

    def takings(self, rows):
        return sum(self.shops[row.shop].per_pay or 0 for row in rows)

    def category(self, row):
        return self.shops[row.shop].cate_3_code


def _drop_nulls(rows, *fields):
    return [
        row for row in rows if all(getattr(row, field) is not None for field in fields)
    ]


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def _distinct_users(rows):
    return {row.user for row in rows} - {None}


def _days(rows):
    return {row.day for row in rows} - {None}


def _safe_divide(part, total):
    return None if part is None or not total else part / total


def _month_start(day, later=0):
    year, month = divmod(day.year * 12 + day.month - 1 + later, 12)
    return date(year, month + 1, 1)


def _places(values):
    """Rank keys by value descending, nulls last, breaking ties by key."""
    sorted_keys = sorted(
        values, key=lambda key: (values[key] is None, -(values[key] or 0), key)
    )
    return {key: rank for rank, key in enumerate(sorted_keys, 1)}


def _parse_city_code(shop):
    code = (shop.city_code or "").strip(" ")
    return int(code) if re.fullmatch("[0-9]{1,9}", code) else None


def _popularity_index(data, shop, score_weight, spend_weight):
    if shop.per_pay is None or shop.score is None:
        return None
    rows = data.paid[shop.shop_id]
    max_spend = max(
        0 if user is None else shop.per_pay * n
        for user, n in Counter(row.user for row in rows).items()
    )
    spend_ratio = _safe_divide(
        _safe_divide(shop.per_pay * len(rows), len(_distinct_users(rows))), max_spend
    )
    if spend_ratio is None:
        return None
    index = score_weight * (shop.score / 5) + spend_weight * spend_ratio
    return float(Decimal(repr(index)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _top_five_by_popularity(data, group_key, weights):
    for key, shops in _group_by(
        [data.shops[shop_id] for shop_id in data.paid], group_key
    ).items():
        popularity = {
            shop.shop_id: _popularity_index(data, shop, *weights)
            for shop in shops
            if None not in key
        }
        yield from (
            (*key, rank, shop_id, popularity[shop_id])
            for shop_id, rank in _places(popularity).items()
            if rank <= 5
        )


def load_shop_list(data):
    for shop in data.shops.values():
        violations = {
            "city": _parse_city_code(shop) is None,
            "price": (shop.per_pay or 0) <= 0,
            "score": shop.score not in range(6),
            "category": shop.cate_3_code is None,
            "name": not all(
                (name or "").strip(" ") for name in (shop.city_name, shop.cate_3_name)
            ),
        }
        yield shop.shop_id, _parse_city_code(shop), *shop[2:], ",".join(
            filter(violations.get, violations)
        )


def shop_database_roundtrip(data):
    for shop_id, shop in data.shops.items():
        payments = len(data.paid.get(shop_id, []))
        yield shop_id, shop.city_name, shop.cate_3_name, shop.per_pay, payments, data.turnover(
            shop_id, payments
        )


def publish_save_modes(data):
    for shop_id, incoming in _group_by(
        data.listed(data.views, "day"), lambda row: row.shop
    ).items():
        existing = [row for row in incoming if row.load <= date(2016, 10, 31)]
        for mode, batches in {
            "overwrite": [incoming],
            "append": [existing, incoming],
            "ignore": [existing],
            "error": [existing],
        }.items():
            if any(batches):
                yield mode, shop_id, sum(len(_days(rows)) for rows in batches), sum(
                    map(len, batches)
                ), mode == "error"


def input_quality_audit(data):
    for source, events in data.sources.items():
        seen = set()
        for load_date, rows in sorted(_group_by(events, lambda row: row.load).items()):
            keys = [row[:3] for row in _drop_nulls(rows, "user", "shop", "time")]
            n_duplicates = len(keys) - len(set(keys) - seen)
            seen.update(keys)
            null_counts = [
                len(rows) - len(_drop_nulls(rows, field))
                for field in ("user", "shop", "time")
            ]
            n_unlisted = len(_drop_nulls(rows, "shop")) - len(data.listed(rows))
            n_unpriced = sum(
                (data.shops[row.shop].per_pay or 0) <= 0 for row in data.listed(rows)
            )
            yield source, load_date, len(
                rows
            ), *null_counts, n_unlisted, n_unpriced, n_duplicates


def unlisted_shop_events(data):
    for shop_id, rows in _group_by(
        _drop_nulls(data.pays + data.views, "shop"), lambda row: row.shop
    ).items():
        if shop_id not in data.shops:
            counts = [
                sum(row.shop == shop_id for row in events)
                for events in (data.pays, data.views)
            ]
            times = [row.time for row in _drop_nulls(rows, "time")] or [None]
            has_changes = any(change.shop_id == shop_id for change in data.changes)
            yield shop_id, *counts, len(_distinct_users(rows)), min(times), max(
                times
            ), has_changes


def late_arrival_profile(data):
    for source, events in data.sources.items():
        delays = [(row.load - row.day).days for row in _drop_nulls(events, "day")]
        for delay, count in Counter(delays).items():
            yield source, delay, count, sum(other <= delay for other in delays) / len(
                delays
            )


def shop_turnover_all(data):
    for shop_id, rows in data.paid.items():
        turnover, day_counts = data.turnover(shop_id, len(rows)), [
            len(_days(rows)),
            len(_days(data.viewed.get(shop_id, []))),
        ]
        yield shop_id, len(rows), turnover, *day_counts, *(
            _safe_divide(turnover, count) for count in day_counts
        )


def turnover_per_view_day_leaders(data):
    shop_metrics = {
        row[0]: (row[2], row[4], row[6]) for row in shop_turnover_all(data) if row[4]
    }
    ranks = _places({shop_id: metrics[-1] for shop_id, metrics in shop_metrics.items()})
    return [
        (rank, shop_id, *shop_metrics[shop_id])
        for shop_id, rank in ranks.items()
        if rank <= 3
    ]


def user_shop_spend(data):
    counts = Counter((row.shop, row.user) for row in data.listed(data.pays, "user"))
    return [
        (shop_id, user, count, data.turnover(shop_id, count))
        for (shop_id, user), count in counts.items()
    ]


def monthly_turnover_leaderboard(data):
    metrics, ranks = defaultdict(dict), {}
    monthly_pays = _group_by(
        data.listed(data.pays, "day"), lambda row: (_month_start(row.day), row.shop)
    )
    for (month, shop_id), rows in monthly_pays.items():
        if (turnover := data.turnover(shop_id, len(rows))) is not None:
            metrics[month][shop_id] = (
                turnover,
                len(_days(rows)),
                turnover / len(_days(rows)),
            )
    for month in sorted(metrics):
        ranks[month] = _places(
            {
                shop_id: shop_metrics[-1]
                for shop_id, shop_metrics in metrics[month].items()
            }
        )
        for shop_id, rank in ranks[month].items():
            if rank <= 10:
                yield month, rank, shop_id, *metrics[month][shop_id], ranks.get(
                    _month_start(month, -1), {}
                ).get(shop_id)


def shop_turnover_growth(data):
    counts = Counter(
        (row.shop, _month_start(row.day)) for row in data.listed(data.pays, "day")
    )
    for shop_id, month in counts:
        current, *baselines = (
            data.turnover(shop_id, counts[shop_id, _month_start(month, -lag)])
            for lag in (0, 1, 12)
        )
        yield shop_id, month, current, *baselines, *(
            _safe_divide(current, baseline) for baseline in baselines
        )


def daily_payment_spikes(data):
    for (shop_id, day), rows in _group_by(
        data.listed(data.pays, "day"), lambda row: (row.shop, row.day)
    ).items():
        ages = [(day - row.day).days for row in _drop_nulls(data.paid[shop_id], "day")]
        n_trailing = sum(1 <= age <= 28 for age in ages)
        if len(rows) >= 10 and 28 * len(rows) > 3 * n_trailing and max(ages) >= 28:
            yield shop_id, day, len(rows), len(
                _distinct_users(rows)
            ), n_trailing / 28, _safe_divide(len(rows), n_trailing / 28)


def shop_daily_activity(data):
    daily_pays, daily_views = (
        _group_by(data.listed(rows, "day"), lambda row: (row.shop, row.day))
        for rows in (data.pays, data.views)
    )
    for key in daily_pays | daily_views:
        pays = daily_pays.get(key, [])
        views = daily_views.get(key, [])
        user_sets = (
            _distinct_users(pays),
            _distinct_users(views),
            _distinct_users(pays) & _distinct_users(views),
        )
        yield *key, len(pays), len(views), *map(len, user_sets), data.turnover(
            key[0], len(pays)
        )


def city_category_totals(data):
    grouping_sets = {
        "both": lambda shop: (_parse_city_code(shop), shop.cate_3_code),
        "city": lambda shop: (_parse_city_code(shop), None),
        "category": lambda shop: (None, shop.cate_3_code),
        "all": lambda shop: (None, None),
    }
    for level, group_key in grouping_sets.items():
        for key, shops in _group_by(data.shops.values(), group_key).items():
            pays, views = (
                [row for shop in shops for row in by_shop.get(shop.shop_id, [])]
                for by_shop in (data.paid, data.viewed)
            )
            yield level, *key, len(shops), len(pays), len(views), len(
                _distinct_users(pays)
            ), data.takings(pays)


def weekday_hour_profile(data):
    events = [data.listed(rows, "day") for rows in (data.pays, data.views)]
    totals = [Counter(map(data.category, rows)) for rows in events]
    hourly_counts = [
        Counter(
            (data.category(row), row.day.isoweekday(), row.time.hour) for row in rows
        )
        for rows in events
    ]
    for key in hourly_counts[0] | hourly_counts[1]:
        shares = [
            _safe_divide(counts[key], total[key[0]])
            for counts, total in zip(hourly_counts, totals)
        ]
        yield *key, *(counts[key] for counts in hourly_counts), *shares


def popular_shops_per_city(data):
    return _top_five_by_popularity(
        data, lambda shop: (_parse_city_code(shop), shop.cate_3_code), (0.7, 0.3)
    )


def popularity_weight_sweep(data):
    for weight in range(11):
        top_shops = _top_five_by_popularity(
            data, lambda shop: (shop.cate_3_code,), (weight / 10, (10 - weight) / 10)
        )
        yield from ((weight, *row) for row in top_shops)


def views_by_period(data):
    truncators = {
        "day": lambda day: day,
        "week": lambda day: day - timedelta(day.weekday()),
        "month": _month_start,
    }
    for grain, truncate in truncators.items():
        periods = _group_by(
            data.listed(data.views),
            lambda row, truncate=truncate: (row.shop, row.day and truncate(row.day)),
        )
        yield from (
            (grain, *key, len(rows), len(_distinct_users(rows)))
            for key, rows in periods.items()
        )


def viewed_shop_ranking(data):
    view_counts = {shop_id: len(rows) for shop_id, rows in data.viewed.items()}
    for shop_id, rank in _places(view_counts).items():
        pays = data.paid.get(shop_id, [])
        share = view_counts[shop_id] / sum(view_counts.values())
        avg_spend = _safe_divide(
            data.turnover(shop_id, len(pays)), len(_distinct_users(pays))
        )
        yield shop_id, rank, view_counts[shop_id], share, data.shops[
            shop_id
        ].city_name, len(pays), len(_distinct_users(pays)), avg_spend


def crawler_adjusted_views(data):
    user_days = _group_by(
        _drop_nulls(data.views, "user", "shop", "day"), lambda row: (row.user, row.day)
    )
    crawlers = {
        user
        for (user, _), rows in user_days.items()
        if len({row.shop for row in rows}) >= 20
    }
    raw_counts = {}
    crawler_counts = {}
    clean_counts = {}
    for shop_id, rows in data.viewed.items():
        human_views = [row for row in rows if row.user not in crawlers]
        dedup_keys = [row[:3] for row in _drop_nulls(human_views, "user", "time")]
        raw_counts[shop_id], crawler_counts[shop_id] = len(rows), len(rows) - len(
            human_views
        )
        clean_counts[shop_id] = (
            len(human_views) - len(dedup_keys) + len(set(dedup_keys))
        )
    for shop_id, rank in _places(clean_counts).items():
        if rank <= 50:
            yield shop_id, rank, _places(raw_counts)[shop_id], raw_counts[
                shop_id
            ], crawler_counts[shop_id], clean_counts[shop_id]


def payer_cohort_matrix(data):
    cells = defaultdict(list)
    histories = _group_by(
        data.listed(data.pays, "user", "day"),
        lambda row: (data.category(row), row.user),
    )
    for (category, _), rows in histories.items():
        cohort = _month_start(min(_days(rows)))
        for row in rows:
            cells[
                category,
                cohort,
                (row.day.year - cohort.year) * 12 + row.day.month - cohort.month,
            ].append(row)
    for (category, cohort, month_offset), rows in cells.items():
        cohort_size = len(_distinct_users(cells[category, cohort, 0]))
        n_active = len(_distinct_users(rows))
        if category is not None:
            yield category, cohort, month_offset, cohort_size, n_active, n_active / cohort_size, data.takings(
                rows
            )


def turnover_at_price_in_force(data):
    changes_by_shop = _group_by(
        sorted(data.changes, key=lambda change: (change.changed_at, change.change_id)),
        lambda change: change.shop_id,
    )

    def get_effective_price(row):
        prior_changes = [
            change
            for change in changes_by_shop.get(row.shop, [])
            if change.changed_at <= row.time
        ]
        if not prior_changes:
            return data.turnover(row.shop, 1)
        return None if prior_changes[-1].is_deleted else prior_changes[-1].per_pay

    for key, rows in _group_by(
        _drop_nulls(data.pays, "shop", "day"),
        lambda row: (row.shop, _month_start(row.day)),
    ).items():
        prices = [get_effective_price(row) for row in rows]
        yield *key, len(rows), prices.count(None), sum(
            filter(None, prices)
        ), data.turnover(key[0], len(rows))


def payer_value_segments(data):
    valid_pays = data.listed(data.pays, "user", "day")
    as_of_date = max(_days(valid_pays))
    rfm_by_user = {
        user: ((max(_days(rows)) - as_of_date).days, len(rows), data.takings(rows))
        for user, rows in _group_by(valid_pays, lambda row: row.user).items()
    }
    for user, rfm in rfm_by_user.items():
        counts_below = [
            sum(other[metric] < rfm[metric] for other in rfm_by_user.values())
            for metric in range(3)
        ]
        yield user, -rfm[0], *rfm[1:], *(
            1 + 5 * count // len(rfm_by_user) for count in counts_below
        )


def loyal_core(data):
    edges = {
        (("user", row.user), ("shop", row.shop))
        for row in data.listed(data.pays, "user")
    }
    core, previous_core = edges, None
    while core != previous_core:
        core_degrees = Counter(node for edge in core for node in edge)
        core, previous_core = {
            (user, shop)
            for user, shop in core
            if core_degrees[user] >= 3 and core_degrees[shop] >= 10
        }, core
    total_degrees = Counter(node for edge in edges for node in edge)
    return [
        (*node, degree, total_degrees[node]) for node, degree in core_degrees.items()
    ]


def repeat_payment_gaps(data):
    for shop_id, rows in _group_by(
        data.listed(data.pays, "user", "day"), lambda row: row.shop
    ).items():
        payer_days = [
            sorted(_days(user_rows))
            for user_rows in _group_by(rows, lambda row: row.user).values()
        ]
        gaps = sorted(
            (later - earlier).days
            for days in payer_days
            for earlier, later in pairwise(days)
        )
        percentiles = [
            gaps[math.ceil(decile * len(gaps) / 10) - 1] if gaps else None
            for decile in (5, 9)
        ]
        n_repeat_payers = sum(len(days) > 1 for days in payer_days)
        yield shop_id, len(payer_days), n_repeat_payers, len(gaps), _safe_divide(
            sum(gaps), len(gaps)
        ), *percentiles


def viewer_return_rates(data):
    daily_views = _group_by(
        data.listed(data.views, "user", "day"), lambda row: (row.shop, row.day)
    )
    as_of_date = max(day for _, day in daily_views)
    for (shop_id, day), rows in daily_views.items():
        return_dates = [day + timedelta(days) for days in (1, 7, 30)]
        return_counts = [
            (
                len(
                    _distinct_users(rows)
                    & _distinct_users(daily_views.get((shop_id, return_date), []))
                )
                if return_date <= as_of_date
                else None
            )
            for return_date in return_dates
        ]
        yield shop_id, day, len(_distinct_users(rows)), *return_counts


def rolling_active_users(data):
    user_days = {
        (row.user, row.day)
        for row in _drop_nulls(data.pays + data.views, "user", "day")
    }
    for as_of_date in {day for _, day in user_days}:
        counts = [
            len(
                {
                    user
                    for user, day in user_days
                    if 0 <= (as_of_date - day).days < window
                }
            )
            for window in (1, 7, 30)
        ]
        yield as_of_date, *counts, counts[0] / counts[2]


def next_viewed_shops(data):
    ordered_views = sorted(
        {
            (row.user, row.time, row.shop)
            for row in data.listed(data.views, "user", "time")
        }
    )
    transitions = defaultdict(Counter)
    for (user, time, shop_id), (next_user, next_time, next_shop) in pairwise(
        ordered_views
    ):
        if (
            user == next_user
            and shop_id != next_shop
            and next_time - time <= timedelta(minutes=30)
        ):
            transitions[shop_id][next_shop] += 1
    for shop_id, counts in transitions.items():
        for next_shop, rank in _places(counts).items():
            if rank <= 3:
                yield shop_id, rank, next_shop, counts[next_shop], counts[
                    next_shop
                ] / counts.total()


def repair_shop_codes(data):
    def most_frequent(values):
        return min(
            values, key=lambda value: (-values.count(value), value), default=None
        )

    def repair_pairs(codes, names):
        pairs = [
            (code, (name or "").strip(" ") or None) for code, name in zip(codes, names)
        ]
        complete_pairs = [pair for pair in pairs if None not in pair]
        for source_code, source_name in pairs:
            code = (
                most_frequent(
                    [code for code, name in complete_pairs if name == source_name]
                )
                if source_code is None
                else source_code
            )
            yield code, most_frequent(
                [name for pair_code, name in complete_pairs if pair_code == code]
            ) or source_name, code != source_code

    shops = data.shops.values()
    cities = repair_pairs(
        map(_parse_city_code, shops), [shop.city_name for shop in shops]
    )
    categories = repair_pairs(
        [shop.cate_3_code for shop in shops], [shop.cate_3_name for shop in shops]
    )
    for shop_id, (*city, city_filled), (*category, category_filled) in zip(
        data.shops, cities, categories
    ):
        yield shop_id, *city, *category, city_filled, category_filled
