import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from emberline.llm import prefix_tree, shingles
from emberline.llm.jaccard_join import jaccard_groups
from emberline.llm.prefix_tree import PrefixTree
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    prose,
    with_clashing_columns,
)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(17, 20), Fraction(1)])
@pytest.mark.parametrize("tokens", [6, 400])
def test_prefix_tree_matches_brute_force(monkeypatch, tokens, threshold):
    monkeypatch.setattr(prefix_tree, "MAX_PROBE_CELLS", tokens * 25)
    rng = random.Random(tokens)
    densities = rng.choices([0.3, 0.9, 0.97, 1], k=60)
    sets = [
        {0, *(n for n in range(tokens) if rng.random() < density)}
        for density in densities
    ]
    sizes = np.array([len(token_set) + rng.choice([0, 0, 2]) for token_set in sets])
    arrays = [np.array(sorted(token_set)) for token_set in sets]
    matches = PrefixTree(arrays, sizes).similar(
        arrays, sizes, threshold, np.ones(tokens, bool)
    )
    assert sorted((i, j) for i, neighbours in matches for j in neighbours) == [
        (i, j)
        for i in range(60)
        for j in range(60)
        if (overlap := len(sets[i] & sets[j]))
        and Fraction(overlap, int(sizes[i] + sizes[j]) - overlap) >= threshold
    ]


def test_sets_with_common_prefix_share_a_path():
    sets = [np.array(tokens) for tokens in ([1, 2, 3], [1, 2], [1, 2, 4, 5], [7])]
    shared_root, leaf_root = PrefixTree(sets, np.array([3, 2, 4, 1])).roots
    assert (
        shared_root.edge.tolist(),
        shared_root.ending_here,
        shared_root.longest_rest,
    ) == ([1, 2], [1], 2)
    assert [child.edge.tolist() for child in shared_root.children] == [[3], [4, 5]]
    assert leaf_root.ending_here == [3]


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (1, "0.5")])
def test_groups_near_duplicates_across_blocks_and_tiles(spark, width, threshold):
    texts = [apply_random_edits(prose(1, 120), seed, seed % 5) for seed in range(150)]
    texts += [f"{prose(2, 60)} {prose(seed, seed % 30)}" for seed in range(200, 260)]
    source_words = prose(3, 200).split()
    texts += [" ".join(source_words[start : start + 60]) for start in range(0, 140, 4)]
    df = with_clashing_columns(documents(spark, texts))
    result_df = jaccard_groups(
        df, width, float(threshold), block_bytes=9_000, slice_tokens=2_500
    )
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links").collect(),
        plain.near_duplicate_groups(
            {"documents": [*enumerate(texts)]}, width, Fraction(threshold)
        ),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "k l m", "k l m n", "", ""]
    rows = collect_sorted_by_id(
        jaccard_groups(documents(spark, texts), shingle_words=1)
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 5]
    assert [row.doc_id for row in rows if not row.is_representative] == [1]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_groups(documents(spark, []), threshold=0)


def test_block_is_split_into_words_in_batches(monkeypatch):
    texts = ["", *(prose(seed, 1_000) for seed in range(400)), " "]
    block = pa.table({"document": range(len(texts)), "text": texts})
    original_split = pc.ascii_split_whitespace
    batch_sizes = []

    def spy_split(batch):
        batch_sizes.append(batch.nbytes)
        return original_split(batch)

    monkeypatch.setattr(pc, "ascii_split_whitespace", spy_split)
    packed = shingles._pack_block(block, seed=0)
    assert max(batch_sizes) < block.nbytes / 3

    monkeypatch.setattr(shingles, "_TEXT_BYTES_AT_ONCE", block.nbytes)
    assert packed == shingles._pack_block(block, seed=0)


def test_handles_block_with_no_words(spark):
    blank_df = spark.createDataFrame(
        [(1, None), (2, ""), (3, " ")], "doc_id long, text string"
    )
    actual = [
        (row.n_shingles, row.component_id)
        for row in collect_sorted_by_id(jaccard_groups(blank_df))
    ]
    assert actual == [(0, 1), (0, 2), (0, 3)]
