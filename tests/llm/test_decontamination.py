import random

import numpy as np
import pytest

from emberline.llm.decontamination import decontaminate
from emberline.llm.fm_index import FMIndex, suffix_array
from tests.llm import plain
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_df,
    with_clashing_columns,
)

SHAPES = [(1, 1), (63, 1), (127, 2), (700, 3), (700, 5_000)]


@pytest.mark.parametrize(("size", "alphabet"), SHAPES)
def test_suffixes_are_sorted(size, alphabet):
    symbols = [*random.Random(size).choices(range(1, alphabet + 1), k=size), 0]
    expected = sorted(range(size + 1), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize(("size", "alphabet"), SHAPES)
def test_fm_index_locates_every_occurrence(size, alphabet):
    rng = random.Random(size)
    text = rng.choices(range(1, alphabet + 1), k=size)
    phrases = text + rng.choices(range(alphabet + 3), k=200)
    starts = np.arange(0, len(phrases) - 6, 3)
    lengths = starts % 5 + 1
    index = FMIndex(np.array(text), sample_rate=7)
    bounds = index.search(np.array(phrases), starts, lengths)
    for start, length, low, high in zip(starts, lengths, *bounds, strict=True):
        phrase = phrases[start : start + length]
        expected = [n for n in range(size) if text[n : n + length] == phrase]
        assert sorted(index.locate(np.arange(low, high))) == expected


def test_contaminated_spans_are_merged_and_removed(spark):
    cases = {
        "é😀 A b, C d! then b-c-d.": "é😀 […]! then […].",
        "a b c solo x": "[…] x",
        "a b solo c": "a b […] c",
        "ends with a b": "ends with a b",
        "c d begins the next": "c d begins the next",
        None: None,
    }
    benchmark_df = make_df(spark, "benchmark", [(10, "a b c d"), (9, "SOLO")])
    rows = collect_sorted_by_id(
        decontaminate(with_clashing_columns(documents(spark, cases)), benchmark_df, 3)
    )
    assert {row.text: row.cleaned for row in rows} == cases
    assert rows[0].removals == [(1, 5, 3, 11), (6, 9, 18, 23)]
    assert (rows[1]["items"], rows[1].n_hit, rows[1].found) == (["10", "9"], 4, "mine")


def test_matches_reference_with_small_shards_and_chunked_benchmark(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abcde", k=size)) for size in (0, 3, 9, 40, 41, 500, 7)
    ]
    items = [(n % 9, " ".join(rng.choices("abcdef", k=3 + n % 5))) for n in range(20)]
    benchmark_df = make_df(spark, "benchmark", items)
    result_df = decontaminate(
        documents(spark, texts),
        benchmark_df,
        4,
        shard_words=20,
        max_benchmark_bytes=100,
    )
    expected = plain.benchmark_overlap(
        {"documents": enumerate(texts), "benchmark": items}, 4
    )
    assert [
        (
            row.n_words,
            row.n_hit,
            len(row["items"]),
            plain.digest(",".join(row["items"])),
        )
        for row in collect_sorted_by_id(result_df)
    ] == [row[1:5] for row in expected]


def test_empty_benchmark_removes_nothing(spark):
    [row] = decontaminate(
        documents(spark, ["a b"]), make_df(spark, "benchmark", [])
    ).collect()
    assert (row.n_words, row.n_hit, row.cleaned) == (2, 0, "a b")
