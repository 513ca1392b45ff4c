"""Shop payer overlap is exact for any high-degree user threshold, and browse rank matches exact PageRank."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import pytest

from tests.support import (
    assert_matches_reference_sql,
    make_event,
    exact_page_rank,
    read_rows,
    collect_sorted_rows,
    shop,
    shuffle_sizes,
)
from tillwise.jobs import audience
from tillwise.jobs.registry import JOBS
from tillwise.operators import network, overlap
from tillwise.operators.events import distinct_payer_shop_pairs
from tillwise.operators.overlap import PayerOverlap
from tillwise.sources.marketplace import Marketplace


@pytest.fixture
def roaming(tables):
    """Build a dataset where twelve high-degree users make up most of each shop's payers and dominate the overlaps."""
    rng = random.Random(3)
    pairs = [
        (user_id, shop_id)
        for user_id in range(12)
        for shop_id in range(70)
        if shop_id < 11 or rng.random() < 2 / (1 + user_id)
    ]
    pairs += [
        (user_id, rng.randrange(50))
        for user_id in range(100, 160)
        for _ in range(user_id % 4)
    ]
    return tables(
        shop_info=[shop(shop_id) for shop_id in range(72)],
        user_pay=[make_event(*pair, None) for pair in pairs],
    )


@pytest.mark.parametrize("narrow_shops", [0, 25])
def test_similar_shops_are_independent_of_high_degree_threshold(
    spark, roaming, narrow_shops
):
    data = Marketplace.open(spark, roaming)
    result = network.find_similar_shops(data.payments, data.shops, 5, narrow_shops)
    assert_matches_reference_sql(result, "shared_payer_neighbours", roaming)


def test_high_degree_users_alone_can_link_shops(spark, roaming):
    data = Marketplace.open(spark, roaming)
    result = network.find_trade_areas(
        data.payments, data.shops, 3, Fraction(1, 10), narrow_shops=2
    )
    assert_matches_reference_sql(result, "shop_trade_areas", roaming)


def test_link_graph_stays_sparse_with_high_degree_users(spark, tables):
    hub_pairs = [
        (user_id, shop_id)
        for user_id in range(4)
        for shop_id in range(600)
        if shop_id % 7 != user_id
    ]
    local_pairs = [
        (100 + shop_id // 2 * 50 + i, shop_id)
        for shop_id in range(600)
        for i in range(shop_id % 5 * 9)
    ]
    source = tables(
        shop_info=[shop(shop_id) for shop_id in range(602)],
        user_pay=[make_event(*pair, None) for pair in hub_pairs + local_pairs],
    )
    data = Marketplace.open(spark, source)
    areas = network.find_trade_areas(data.payments, data.shops, 3, Fraction(1, 10))
    assert_matches_reference_sql(areas, "shop_trade_areas", source)
    edges = PayerOverlap(
        distinct_payer_shop_pairs(data.payments, data.shops)
    ).link_graph(3, Fraction(1, 10))
    assert (
        edges.count() < 2000
        and sum(links for (links,) in collect_sorted_rows(areas, "links")) > 50_000
    )


def test_overlap_is_independent_of_payer_list_threshold(spark, roaming, monkeypatch):
    monkeypatch.setattr(overlap, "LISTED_PAYERS", 5)
    data = Marketplace.open(spark, roaming)
    assert_matches_reference_sql(
        network.find_similar_shops(data.payments, data.shops, 5, 2),
        "shared_payer_neighbours",
        roaming,
    )


@pytest.mark.parametrize("job", ["shared_payer_neighbours", "shop_trade_areas"])
def test_shuffle_size_is_linear_in_shop_count_with_high_degree_users(
    spark, tables, job
):
    rng, max_shuffle_sizes = random.Random(4), []
    for num_shops in (300, 600):
        pairs = [
            (user_id, shop_id)
            for user_id in range(24)
            for shop_id in range(num_shops)
            if rng.random() < 0.5
        ]
        pairs += [
            (100 + 20 * shop_id + i, shop_id)
            for shop_id in range(num_shops)
            for i in range(20)
        ]
        source = tables(
            shop_info=[shop(n) for n in range(num_shops)],
            user_pay=[make_event(*pair, None) for pair in pairs],
        )
        with shuffle_sizes(spark) as sizes:
            assert_matches_reference_sql(JOBS[job](spark, source), job, source)
        max_shuffle_sizes.append(max(sizes))
    assert max_shuffle_sizes[1] < 2.3 * max_shuffle_sizes[0]


def test_high_degree_users_alone_can_form_large_frequent_itemsets(spark, roaming):
    data = Marketplace.open(spark, roaming)
    result = network.find_frequent_itemsets(
        data.payments, data.shops, 10, narrow_shops=2
    )
    assert_matches_reference_sql(result, "frequent_shop_sets", roaming)
    assert max(collect_sorted_rows(result, "set_size")) >= (11,)


def test_browse_rank_matches_exact_page_rank_within_tolerance(spark, sample):
    shop_ids = [row[0] for row in read_rows(sample, "shop_info")]
    views = read_rows(sample, "user_view")
    distinct_views = sorted(
        {
            (user, time, shop_id)
            for user, shop_id, time, _ in views
            if user and time and shop_id in shop_ids
        }
    )
    transitions = [
        (view[2], next_view[2], 1)
        for view, next_view in pairwise(distinct_views)
        if view[0] == next_view[0]
        and view[2] != next_view[2]
        and next_view[1] - view[1] <= timedelta(minutes=30)
    ]
    expected_ranks = exact_page_rank(shop_ids, transitions, 0.85)
    in_degree = Counter(edge[1] for edge in transitions)
    out_degree = Counter(edge[0] for edge in transitions)
    assert collect_sorted_rows(audience.shop_browse_rank(spark, sample)) == [
        (
            shop_id,
            in_degree[shop_id],
            out_degree[shop_id],
            pytest.approx(expected_ranks[shop_id], rel=0.001),
        )
        for shop_id in sorted(shop_ids)
    ]
