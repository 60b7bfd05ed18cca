"""Check generic operators against brute-force results on random data with skew, ties and nulls."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from playmart.operators import joins, ranking
from playmart.operators.communities import detect_bipartite_communities
from playmart.operators.graph import connected_components, page_rank
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.numbering import number_rows
from playmart.operators.similarity import nearest_by_jaccard
from playmart.operators.spelling import nearest_within_one_edit
from playmart.storage.scratch import Scratch
from tests.building import collect_multiset, get_final_plan, make_df
from tests.comparing import edit_distance


@pytest.fixture(scope="module")
def groups():
    """Time-ordered (time, value) pairs for one large, one small and two tiny groups."""
    rng = random.Random(3)
    return {
        key: [
            (time, rng.randrange(-2, 3))
            for time in sorted(rng.sample(range(-200, 200), size))
        ]
        for key, size in {1: 200, 2: 15, 3: 1, 4: 2}.items()
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    return make_df(spark, "key int, time int, value int", records)


def test_ids_follow_sort_order_across_tasks_and_rolled_files(
    spark, as_if_large, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": 20})
    shuffled_df = spark.range(500).repartition(5)
    numbered_df = number_rows(
        shuffled_df, "number", Scratch(spark), order=["id"], start=100, step=3
    )
    assert collect_multiset(numbered_df) == {(100 + 3 * n, n): 1 for n in range(500)}


def test_first_per_group_sorts_nulls_last(spark):
    df = make_df(
        spark, "k int, a string, b int", [(1, None, 0), (1, "x", None), (1, "x", 5)]
    )
    assert collect_multiset(ranking.first_per_group(df, ["k"], ["a", "b"])) == {
        (1, "x", 5): 1
    }


def test_broadcast_respects_size_threshold(rows, as_if_large):
    batch_df = rows.where("key = 2")
    assert "Broadcast" in get_final_plan(
        rows.join(joins.broadcast_if_small(batch_df), "time")
    )
    assert "Broadcast" not in get_final_plan(
        rows.join(joins.broadcast_if_small(batch_df, 100), "time")
    )


def test_key_filter_has_no_false_negatives_even_when_undersized(spark):
    history_df = spark.range(20_000)
    batch_df = spark.range(0, 20_000, 100)
    assert collect_multiset(
        joins.narrow_to_keys(history_df, batch_df, ["id"])
    ) == collect_multiset(batch_df)
    candidates = collect_multiset(
        joins.narrow_to_keys(history_df, batch_df, ["id"], words=32)
    )
    assert collect_multiset(batch_df) <= candidates and candidates.total() < 2_000


def test_mismatched_join_key_types_raise_type_error(rows):
    with pytest.raises(TypeError, match="both int and bigint"):
        joins.skew_join(rows, rows.select(col("key").cast("bigint")), "key")


def test_fuzzy_match_finds_all_names_within_one_edit(spark):
    rng = random.Random(5)
    words = {
        "".join(rng.choices("ab:1\U0001f3b5", k=rng.randint(1, 6))) for _ in range(400)
    }
    dictionary = sorted(words)[::9]
    matches_df = nearest_within_one_edit(
        make_df(spark, "text string", [(word,) for word in words]),
        make_df(
            spark,
            "text string, name string",
            [(word, word[::-1]) for word in dictionary],
        ),
    )
    nearest = {
        word: min((edit_distance(word, w), w[::-1]) for w in dictionary)
        for word in words
    }
    assert collect_multiset(matches_df) == {
        (word, name, d): 1 for word, (d, name) in nearest.items() if d <= 1
    }


@pytest.mark.parametrize(
    ("ordinary_items", "mask_bits"),
    [(1000, 63), (10, 1), (10, 2), (10, 63), (2, 63)],
    ids=[
        "all expanded",
        "one masked",
        "masked and salted",
        "large masked",
        "most masked",
    ],
)
def test_jaccard_neighbours_are_exact_for_every_basket_strategy(
    spark, ordinary_items, mask_bits
):
    rng = random.Random(7)
    sizes = [60, 50, 40, 25] + [rng.randint(1, 5) for _ in range(120)]
    basket_items = [
        (b, item)
        for b, size in enumerate(sizes)
        for item in rng.sample(range(70), size)
    ]
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)

    expected = []
    for item, baskets in baskets_by_item.items():
        candidates = sorted(
            (
                -len(baskets & other_baskets) / len(baskets | other_baskets),
                other,
                len(baskets & other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
            if other != item and len(baskets & other_baskets) >= 2
        )
        for position, (neg_similarity, other, overlap) in enumerate(
            candidates[:3], start=1
        ):
            expected.append((item, position, other, overlap, -neg_similarity))

    df = make_df(spark, "basket int, item int", basket_items + basket_items[:30])
    neighbours_df = nearest_by_jaccard(df, 3, 2, ordinary_items, mask_bits)
    assert collect_multiset(neighbours_df) == dict.fromkeys(expected, 1)


def test_frequent_itemsets_are_exact_at_every_size(spark):
    rng = random.Random(19)
    sizes = [12, 10, 9] + [rng.randint(1, 6) for _ in range(60)]
    baskets = [sorted(rng.sample(range(12), size)) for size in sizes]
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(2, len(items) + 1)
        for subset in itertools.combinations(items, size)
    )
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, "basket int, item int", basket_items), 6
    )
    assert sorted((tuple(items), n) for items, n in itemsets_df.collect()) == sorted(
        (subset, n) for subset, n in support_counts.items() if n >= 6
    )


def test_large_basket_of_frequent_items_counts_towards_support(spark):
    large_basket = [(-1, item) for item in range(3000)]
    basket_items = [*large_basket, *[(item, item) for item in range(3000)], (7, 8)]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, "basket int, item int", basket_items), 2
    )
    assert itemsets_df.collect() == [([7, 8], 2)]


def test_each_large_basket_increments_support_of_every_pair(spark):
    rng = random.Random(23)
    baskets = [sorted(rng.sample(range(3000), 8)) for _ in range(4000)] + [
        [1, 2, 3]
    ] * 4
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    expected = {pair: n + 6 for pair, n in pair_counts.items() if n >= 4} | {
        (1, 2, 3): 10
    }
    baskets += [range(3000)] * 6
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, "basket int, item int", basket_items), 10
    )
    assert {tuple(items): n for items, n in itemsets_df.collect()} == expected


def test_min_support_is_enforced_when_large_basket_count_exceeds_it(spark):
    identical_baskets = [range(30)] * 5
    large_baskets = [[-1, -2, *range(1000 * n, 1000 * n + 201)] for n in range(1, 13)]
    singletons = [[item] for items in [range(30), *large_baskets] for item in items] * 9
    basket_items = [
        (n, item)
        for n, items in enumerate(identical_baskets + large_baskets + singletons)
        for item in items
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, "basket int, item int", basket_items), 10
    )
    assert itemsets_df.collect() == [([-2, -1], 12)]


def test_jaccard_neighbours_are_exact_when_every_basket_is_large(spark):
    incidence = np.random.default_rng(29).random((1500, 40)) < 0.8
    df = make_df(
        spark, "item int, basket int", map(tuple, np.argwhere(incidence).tolist())
    )
    overlap = incidence.astype(float) @ incidence.T
    similarity = overlap / (
        incidence.sum(axis=1) + incidence.sum(axis=1)[:, None] - overlap
    )
    np.fill_diagonal(similarity, -1)
    expected = np.argsort(-similarity, axis=1, kind="stable")[:, :10]
    neighbours_pdf = (
        nearest_by_jaccard(df, 10, 2).toPandas().sort_values(["item", "position"])
    )
    assert np.array_equal(neighbours_pdf.other.to_numpy().reshape(-1, 10), expected)


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    chain = random.Random(11).sample(range(1000, 1300), 300)
    edges = [*zip(chain, chain[1:]), *[(50, leaf) for leaf in range(100)], (500, 500)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    expected = [(node, 1000) for node in range(1001, 1300)] + [
        (node, 0) for node in range(1, 100)
    ]
    assert collect_multiset(components_df) == dict.fromkeys(expected, 1)


def test_page_rank_is_within_tolerance_with_dangling_nodes_and_rank_sinks(spark):
    rng, num_nodes = random.Random(13), 40
    weights = {
        (rng.randrange(30), rng.randrange(35)): rng.randint(1, 9) for _ in range(90)
    }
    weights |= {(0, 35): 1, (35, 36): 1, (36, 35): 1}
    edges = [(*edge, w) for edge, w in weights.items()] + [
        (n, None, 1) for n in range(num_nodes)
    ]
    scores = dict(
        page_rank(make_df(spark, "source int, target int, weight int", edges)).collect()
    )

    transition_matrix = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        expected, rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_community_detection_is_robust_to_hub_item(spark):
    rng = random.Random(17)
    edges = [
        (member, 10 * (member % 3) + item, 1 + rng.random())
        for member in range(45)
        for item in rng.sample(range(10), 8)
    ]
    edges += [(member, 99, 1.0) for member in range(45)]
    communities_df = detect_bipartite_communities(
        make_df(spark, "member int, item int, weight double", edges)
    )
    labels = {
        (row.item // 10, row.label)
        for row in communities_df.collect()
        if row.item != 99
    }
    assert len(labels) == len({label for _, label in labels}) == 3


def test_fuzzy_match_index_is_not_broadcast_even_for_small_dictionary(spark):
    with Scratch(spark) as scratch:
        dictionary_df = scratch.keep(
            make_df(spark, "text string, name string", [("band a", "Band A")])
        )
        matches_df = nearest_within_one_edit(
            make_df(spark, "text string", [("bend a",)]), dictionary_df
        )
        assert "Broadcast" not in get_final_plan(matches_df)
        assert collect_multiset(matches_df) == {("bend a", "Band A", 1): 1}


def test_page_rank_iterates_on_numeric_ids_and_returns_names(spark, monkeypatch):
    join_dtypes = set()

    def skew_join_spy(left, right, on):
        if "share" in left.columns:
            join_dtypes.update(dtype for _, dtype in left.dtypes + right.dtypes)
        return joins.skew_join(left, right, on)

    monkeypatch.setattr("playmart.operators.graph.skew_join", skew_join_spy)
    edges_df = make_df(
        spark,
        "source string, target string, weight int",
        [("a", "b", 1), ("b", "a", 2)],
    )
    assert dict(page_rank(edges_df).collect()) == pytest.approx({"a": 0.5, "b": 0.5})
    assert join_dtypes == {"bigint", "double"}
