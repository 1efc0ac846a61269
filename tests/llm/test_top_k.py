import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ordermill.llm.queries import nearest_embeddings
from ordermill.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from ordermill.llm.top_k import TilingConfig, quantize, top_k_inner_products
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import run_corpus_sql, with_conflicting_columns
from tests.rows import make_df

LONG_MAX = 2**63 - 1


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    def clamped_inner_product(left, right):
        return max(
            -LONG_MAX,
            min(LONG_MAX, sum(a * b for a, b in zip(left, right, strict=False))),
        )

    return Counter(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-clamped_inner_product(query, vector), vec_id)
                for vec_id, vector in candidates
                if vec_id != query_id
            )[:k],
            start=1,
        )
    )


def test_embeddings_match_sql(spark, data_dir):
    actual = nearest_embeddings(spark, data_dir).toArrow()
    expected = run_corpus_sql(NEAREST_EMBEDDINGS_SQL, data_dir)
    assert actual.schema.types == expected.schema.types and to_multiset(
        actual
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(20, 30, 3, 8, fan_in=2)], ids=str
)
def test_ties_and_edge_case_vectors_match_brute_force(spark, tiling):
    rng = random.Random(0)
    rows = [
        (n, rng.choices([-1, 0, 1], k=4) if n % 3 else [1, 1, 0, 0])
        for n in range(-150, 150)
    ]
    rows += [
        (700, []),
        (707, [2]),
        (714, [0] * 5000 + [9]),
        (721, [2**31 + 1] * 2),
        (728, [2**30 + 1, 2**30 + 3]),
    ]
    rows += [(735, [0, 0, -(2**62)]), (742, [0, 0, 2**62]), (749, [0, 0, 2**62])]
    ignored_rows = [(None, [9] * 4), (800, None), (805, [9, None]), rows[5], (707, [3])]
    vectors_df = make_vectors_df(spark, rows + ignored_rows)
    actual_df = top_k_inner_products(
        vectors_df.where("vec_id % 7 = 0"), vectors_df, 5, tiling
    )
    assert to_multiset(actual_df) == brute_force_top_k(
        [row for row in rows if row[0] % 7 == 0], rows, 5
    )


@pytest.mark.parametrize("base", [0, 2**11 - 2, 2**12, 2**27, 2**40])
def test_wide_tiles_match_brute_force_at_every_precision(spark, base):
    rng = random.Random(base)
    num_rows = 500 * spark.sparkContext.defaultParallelism
    rows = [(n, [base + rng.randint(-1, 1) for _ in range(4)]) for n in range(num_rows)]
    queries = [
        *rows[:10],
        rows[-1],
        (-1, [-base - 1] * 4),
        (-2, [0] * 4),
        (-3, [1, -1]),
    ]
    actual_df = top_k_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, rows),
        5,
        TilingConfig(tile_queries=2),
    )
    assert to_multiset(actual_df) == brute_force_top_k(queries, rows, 5)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_than_k_candidates(spark, size):
    rows = [(n, [n, -n]) for n in range(size)]
    assert to_multiset(
        top_k_inner_products(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5
        )
    ) == brute_force_top_k(rows, rows, 5)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0039], [], None, [1.0, None], [math.nan], [-math.inf]]
    actual_df = make_df(
        spark, [(vector,) for vector in vectors], "v array<float>"
    ).select(quantize(col("v")))
    assert to_tuples(actual_df) == [([128, -1, 0],), ([],)] + [(None,)] * 4
