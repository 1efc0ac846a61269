"""Compare connected components, spelling clusters and frequent pairs with brute-force implementations."""

import itertools
import random
from collections import Counter

import pytest

from ordermill.analytics.queries import product_name_clusters
from ordermill.operators import cooccurrence
from ordermill.operators.components import connected_components
from ordermill.operators.cooccurrence import OWNERS_PER_WORD, find_frequent_pairs
from ordermill.operators.spelling import cluster_spelling_variants
from ordermill.sources.snapshot import read_snapshot
from tests.comparison import to_multiset, to_tuples
from tests.plain_python import find_connected_components, within_one_edit
from tests.rows import make_df


def _brute_force_clusters(members):
    normalized_names = {
        member_id: name.strip(" ").lower() for member_id, name in members
    }
    pairs = itertools.combinations_with_replacement(normalized_names, 2)
    roots = find_connected_components(
        pair
        for pair in pairs
        if within_one_edit(normalized_names[pair[0]], normalized_names[pair[1]])
    )
    cluster_sizes = Counter(roots.values())
    return Counter(
        (member_id, name, roots[member_id], cluster_sizes[roots[member_id]])
        for member_id, name in members
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*itertools.pairwise(chain), *((1000, leaf) for leaf in range(900, 1000))]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    components_df = connected_components(
        make_df(
            spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
        )
    )
    assert sorted(to_tuples(components_df)) == sorted(
        item for item in find_connected_components(edges).items() if item[0] != item[1]
    )


def test_clusters_of_similar_unicode_names_match_brute_force(spark):
    rng = random.Random(0)
    names = {"".join(rng.choices("аБб😀 \n", k=rng.randint(0, 7))) for _ in range(400)}
    members = list(
        zip(rng.sample(range(-500, 500), len(names)), sorted(names), strict=True)
    )
    assert to_multiset(
        cluster_spelling_variants(make_df(spark, members, "id long, name string"))
    ) == _brute_force_clusters(members)


def test_product_name_clusters_match_brute_force(spark, any_dir):
    members = to_tuples(read_snapshot(spark, any_dir, "dim_product_name"))
    assert to_multiset(product_name_clusters(spark, any_dir)) == _brute_force_clusters(
        members
    )


@pytest.mark.parametrize(
    ("min_owners", "max_words"), [(1, 32), (3, 1), (3, 32), (5, 32)]
)
def test_frequent_pairs_are_exact_across_basket_sizes_and_blocks(
    spark, min_owners, max_words
):
    rng = random.Random(min_owners)
    basket_sizes = [90, 80, 60, 40] + [
        rng.randint(1, 14) for _ in range(2 * OWNERS_PER_WORD)
    ]
    baskets = [sorted(rng.sample(range(90), size)) for size in basket_sizes]
    owner_items = [
        (owner, item) for owner, items in enumerate(baskets) for item in items
    ]
    df = make_df(spark, owner_items * 2, "who int, what int")
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    pairs_df = find_frequent_pairs(
        df, "who", "what", min_owners, block_size=4, max_words=max_words
    ).drop("lift")
    assert to_multiset(pairs_df) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_owners
    )


def test_frequent_pairs_avoid_full_expansion_of_many_large_baskets(spark, monkeypatch):
    rng = random.Random(0)
    expanded_counts = []
    original_basket_pairs = cooccurrence._basket_pairs

    def spy_basket_pairs(*args):
        pairs_df = original_basket_pairs(*args)
        expanded_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(cooccurrence, "_basket_pairs", spy_basket_pairs)
    owners_by_item = [
        {rng.randrange(65), rng.randrange(65, 130), rng.randrange(130, 200)}
        for _ in range(6000)
    ]
    df = make_df(
        spark,
        [
            (owner, item)
            for item, owners in enumerate(owners_by_item)
            for owner in owners
        ],
        "who int, what int",
    )
    baskets = (
        [item for item, owners in enumerate(owners_by_item) if owner in owners]
        for owner in range(200)
    )
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    actual = to_multiset(find_frequent_pairs(df, "who", "what", 3).drop("lift"))
    assert actual and actual == Counter(
        (*pair, 3) for pair, count in pair_counts.items() if count == 3
    )
    assert sum(expanded_counts) < pair_counts.total() / 3
