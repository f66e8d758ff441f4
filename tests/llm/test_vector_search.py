import random

import pytest

from emberline.llm.vector_search import top_k
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


@pytest.mark.parametrize("reach", [2, 2**29])
def test_top_k_matches_full_sort_across_tiles_and_merge_levels(spark, reach):
    rng = random.Random(reach)
    corpus = [
        (n, [rng.randint(-reach, reach) for _ in range(4)]) for n in range(-50, 150)
    ]
    queries = corpus[::4]
    result = top_k(
        make_vectors_df(spark, queries),
        with_clashing_columns(make_vectors_df(spark, corpus)),
        7,
        100,
        fan_in=3,
    )
    assert_same_rows(result.collect(), plain.top_k(queries, corpus, 7))


def test_top_k_handles_invalid_short_and_duplicate_vectors(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [-1, 0, 0, 9])]
    corpus = make_vectors_df(
        spark, [*valid_rows, valid_rows[1], (None, [9]), (5, None), (6, [None, 9])]
    )
    assert_same_rows(
        top_k(corpus, corpus).collect(), plain.top_k(valid_rows, valid_rows, 10)
    )
    assert (
        top_k(corpus, corpus.limit(0)).count()
        == top_k(corpus.limit(0), corpus).count()
        == 0
    )


def test_scores_stay_exact_when_products_overflow(spark):
    large_value = 2**62
    corpus = make_vectors_df(
        spark,
        [
            (1, [large_value, 1 - large_value]),
            (2, [large_value, large_value]),
            (3, [-large_value, 0]),
        ],
    )
    result = top_k(
        make_vectors_df(spark, [(0, [large_value, large_value])]), corpus
    ).collect()
    assert_same_rows(
        result, [(0, 1, 2, 2**63 - 1), (0, 2, 1, large_value), (0, 3, 3, 1 - 2**63)]
    )
