"""Find and remove passages in training documents that overlap with benchmark items.

Each task builds an FM-index over each shard of its documents and searches it for all benchmark
windows (word n-grams). The corpus is never shuffled.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from emberline.functions.binding import pushdown_barrier
from emberline.llm import arrays
from emberline.llm.fm_index import FMIndex
from emberline.llm.frames import (
    limit_arrow_batches,
    pack_input_columns,
    clean_text,
    unpack_with_results,
)
from emberline.llm.spans import replace_spans
from emberline.sources.scratch import checkpoint_rows

WINDOW_WORDS = 10
SHARD_WORDS = 400_000
MAX_BENCHMARK_BYTES = 4 * 1024**2
# The ellipsis counts as a word, so the words around a removed span never form a new window.
OMISSION_MARKER = "[…]"

_BYTES_PER_WORD = 5
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# This byte never occurs in UTF-8, so as a sentinel word it stops windows from spanning two texts.
_END_OF_TEXT = b" \xff "
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: int, end: int>>"


class Words(NamedTuple):
    """The concatenated, lowercased words of a batch of texts, with a sentinel after each text."""

    numbered: pa.DictionaryArray
    text_offsets: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        lowercased = pc.ascii_lower(texts).cast(pa.binary())
        data, byte_offsets = arrays.from_binary_array(
            pc.binary_join_element_wise(lowercased, _END_OF_TEXT, b""), np.uint8
        )
        is_word = _IS_WORD_BYTE[data]
        bounds = np.flatnonzero(np.diff(is_word, prepend=False)).reshape(-1, 2)
        words = arrays.to_binary_array(
            data[is_word], arrays.lengths_to_offsets(bounds[:, 1] - bounds[:, 0])
        )
        text_offsets = bounds[:, 0].searchsorted(byte_offsets)
        return cls(words.dictionary_encode(), text_offsets, data, byte_offsets, bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return self.text_offsets.searchsorted(positions, "right") - 1

    def characters(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> list[np.ndarray]:
        """Convert word spans to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offset - continuation_offsets.searchsorted(byte_offset)
            for byte_offset in (
                self.byte_offsets[self.text_of(word_starts)],
                self.byte_bounds[word_starts, 0],
                self.byte_bounds[word_ends - 1, 1],
            )
        )
        return [
            (start - text_start).astype(np.int32),
            (end - text_start).astype(np.int32),
        ]


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Find and remove the spans of each `text` that overlap with benchmark `(item_id, text)` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any `window_words` consecutive words of an item, or all words of a shorter item. Adds
    `n_words`, `removals` (merged matching spans, with `first_word`, `end_word`, and `start` and
    `end` in code points), `n_hit` (the number of words in those spans), `items` (distinct matching
    item ids, as sorted strings) and `cleaned` (the text with each span replaced by
    `OMISSION_MARKER`).

    The benchmark is measured and broadcast in chunks of about `max_benchmark_bytes`, with one pass
    over the documents per chunk. Each input row produces one output row, even with a null or
    duplicate id. Null texts have no words and stay null, and a text longer than a shard spans
    several shards. Matches for an item with a null id are removed but not listed in `items`. Other
    columns are preserved unless an output column has the same name. An empty benchmark removes
    nothing, and empty input returns an empty result.
    """
    limit_arrow_batches(documents.sparkSession)
    items = benchmark.select(
        col("item_id").cast("string"), clean_text().alias("text")
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_chunks = max(math.ceil(benchmark_bytes / max_benchmark_bytes), 1)
    annotated = pack_input_columns(
        documents,
        removals=array().cast(_SPANS_TYPE),
        items=array().cast("array<string>"),
    )
    for chunk_index in range(num_chunks):
        chunk = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_index
        )
        search = _make_search_function(chunk, window_words, shard_words)
        annotated = (
            (checkpoint_rows(annotated) if chunk_index else annotated)
            .select(
                "row",
                "items",
                pushdown_barrier(found=search(clean_text("row.text"), "removals")),
            )
            .withColumn("items", array_union("items", array_compact("found.items")))
            .select("row", "items", "found.n_words", "found.removals")
        )
    removals = col("removals")
    cleaned = replace_spans(
        clean_text("row.text"), removals, lambda _: lit(OMISSION_MARKER)
    )
    return unpack_with_results(
        annotated,
        "n_words",
        _count_span_words(removals).alias("n_hit"),
        "removals",
        sort_array("items").alias("items"),
        when(size(removals) > 0, cleaned).otherwise(col("row.text")).alias("cleaned"),
    )


def _count_span_words(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )


def _make_search_function(items: DataFrame, window_words: int, shard_words: int):
    """Build a UDF that searches texts for `items` and merges the matches with prior removals."""
    table = items.toArrow()
    words = Words.of(table["text"].combine_chunks())
    word_counts = np.diff(words.text_offsets) - 1
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
    )
    broadcast_windows = items.sparkSession.sparkContext.broadcast(
        {
            "item_ids": table["item_id"].combine_chunks(),
            "words": words.numbered,
            "starts": arrays.concat_ranges(words.text_offsets[:-1], window_counts),
            "lengths": np.repeat(np.minimum(word_counts, window_words), window_counts),
            "items": np.repeat(np.arange(len(table)), window_counts),
        }
    )

    @arrow_udf(f"struct<n_words: long, removals: {_SPANS_TYPE}, items: array<string>>")
    @arrays.releasing
    def search(texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        sizes = arrays.byte_lengths(texts) + _BYTES_PER_WORD
        shards = arrays.bounded_slices(sizes, shard_words * _BYTES_PER_WORD)
        return pa.concat_arrays(
            [
                _find_contaminated_spans(
                    texts[shard],
                    prior_spans[shard],
                    broadcast_windows.value,
                    shard_words,
                )
                for shard in shards
            ]
        )

    return search


def _find_contaminated_spans(
    texts: pa.Array, prior_spans: pa.Array, windows: dict, shard_words: int
) -> pa.Array:
    words = Words.of(texts)
    symbols = words.numbered.indices.to_numpy() + 1
    symbol_lookup = pc.index_in(
        windows["words"].dictionary, words.numbered.dictionary
    ).fill_null(-1)
    benchmark_symbols = symbol_lookup.take(windows["words"].indices).to_numpy() + 1
    text_starts = np.repeat(words.text_offsets[:-1], arrays.list_lengths(prior_spans))
    starts = [text_starts + prior_spans.flatten().field("first_word").to_numpy()]
    ends = [text_starts + prior_spans.flatten().field("end_word").to_numpy()]
    text_item_pairs = []

    # Overlap shards by a window so that matches crossing a shard boundary are not missed.
    overlap = windows["lengths"].max(initial=1) - 1
    for shard_start in range(0, len(symbols), shard_words):
        index = FMIndex(symbols[shard_start : shard_start + shard_words + overlap])
        low, high = index.search(
            benchmark_symbols, windows["starts"], windows["lengths"]
        )
        # Deduplicate windows shared by several items so that each is located only once.
        matches = np.stack([low, high, windows["lengths"]])[:, low < high]
        distinct_matches, match_indices = np.unique(
            matches, axis=1, return_inverse=True
        )
        counts = distinct_matches[1] - distinct_matches[0]
        positions = shard_start + index.locate(
            arrays.concat_ranges(distinct_matches[0], counts)
        )
        starts.append(positions)
        ends.append(positions + np.repeat(distinct_matches[2], counts))
        match_text_pairs = np.repeat(np.arange(len(counts)), counts), words.text_of(
            positions
        )
        text_item_pairs.append(
            _join_pairs_on_key(
                match_text_pairs, (match_indices, windows["items"][low < high])
            )
        )

    starts, ends = _merge_intervals(np.concatenate(starts), np.concatenate(ends))
    text_starts = words.text_offsets[words.text_of(starts)]
    removals = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts, *words.characters(starts, ends)],
        ["first_word", "end_word", "start", "end"],
    )
    text_indices, item_indices = _distinct_pairs(
        *np.concatenate(text_item_pairs, axis=1)
    )
    item_offsets = text_indices.searchsorted(np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [
            np.diff(words.text_offsets) - 1,
            arrays.to_list_array(removals, starts.searchsorted(words.text_offsets)),
            arrays.to_list_array(windows["item_ids"].take(item_indices), item_offsets),
        ],
        ["n_words", "removals", "items"],
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), dtype=bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)


def _join_pairs_on_key(left: tuple, right: tuple) -> np.ndarray:
    """Deduplicate two `(keys, values)` inputs, inner join on key and return the value pairs."""
    (left_keys, left_values), (right_keys, right_values) = _distinct_pairs(
        *left
    ), _distinct_pairs(*right)
    starts = right_keys.searchsorted(left_keys)
    counts = right_keys.searchsorted(left_keys, "right") - starts
    return np.stack(
        [
            np.repeat(left_values, counts),
            right_values[arrays.concat_ranges(starts, counts)],
        ]
    )
