"""Build each document's set of word n-grams (shingles), ordered by ascending document frequency.

Adjacent documents are packed into blocks. Shingle counts are pre-aggregated per block before the
shuffle, so even a shingle found in every document is only one entry per block. Each block then
receives a one-byte approximate document frequency per shingle. Shingles are compared by 64-bit
hashes.
"""

import math
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from emberline.llm import arrays
from emberline.llm.frames import (
    limit_arrow_batches,
    row_key,
    repartition_by_keys,
    clean_text,
)

BLOCK_BYTES = 6 * 1024**2
_TEXT_BYTES_AT_ONCE = 512 * 1024
_ROW_OVERHEAD = 32
_HASH_BITS = 57
_BLOCK_COLUMNS = (
    "block long, documents array<struct<doc_id: long, row_key: struct<id: long, content: long>>>,"
    " lengths binary, slots binary, words binary"
)
_SET_COLUMNS = (
    "doc_id long, row_key struct<id: long, content: long>, n_shingles long,"
    " fingerprint binary, tokens binary, prefix array<long>"
)


def build_ordered_shingle_sets(
    documents: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with `doc_id`, `row_key` and `n_shingles`.

    Documents with enough shared shingles to possibly reach the similarity `threshold` also have:

    - `fingerprint`: a hash of the shingle set, equal for equal sets,
    - `tokens`: the shared shingles in the global order, as 64-bit integers,
    - `prefix`: the leading tokens for prefix filtering; prefixes of similar sets must overlap.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(
        struct(
            col("doc_id").cast("long").alias("doc_id"),
            row_key(clean_text()).alias("row_key"),
        ).alias("document"),
        clean_text().alias("text"),
    )
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(math.ceil(total_bytes / block_bytes), 1)

    def pack_blocks(batches):
        blocks = arrays.rebatch(
            batches,
            lambda batch: arrays.byte_lengths(batch["text"]) + _ROW_OVERHEAD,
            block_bytes,
        )
        for block_index, block in enumerate(blocks):
            yield _pack_block(
                block, seed=TaskContext.get().partitionId() << 32 | block_index
            )
        arrays.release_memory()

    def count_shingles(batches):
        for batch in batches:
            for block in batch.to_struct_array():
                yield _counts_by_bucket(block, shingle_words, n_buckets)
        arrays.release_memory()

    @arrays.releasing
    def order_shingles(block: pa.Table, frequency_levels: pa.Table) -> pa.Table:
        [row] = block.to_struct_array()
        return _order_shingles_by_frequency(
            row, frequency_levels, shingle_words, threshold
        )

    # Sort so that a retried task builds the same blocks regardless of input row order.
    blocks = repartition_by_keys(
        texts.sortWithinPartitions("document").mapInArrow(pack_blocks, _BLOCK_COLUMNS),
        "block",
    )
    frequency_levels = (
        blocks.mapInArrow(
            count_shingles, "bucket long, block long, hashes binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            arrays.releasing(_frequency_levels),
            "block long, bucket long, levels binary",
        )
    )
    cogrouped = blocks.groupBy("block").cogroup(frequency_levels.groupBy("block"))
    return cogrouped.applyInArrow(order_shingles, _SET_COLUMNS)


def _dictionary_encode_words(texts: pa.ChunkedArray) -> pa.ListArray:
    """Split each text into lowercase words and dictionary-encode them."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    is_word = arrays.byte_lengths(word_lists.flatten()) > 0
    encoded_words = word_lists.flatten().filter(is_word).dictionary_encode()
    return arrays.to_list_array(
        encoded_words, arrays.lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    chunks = arrays.bounded_slices(
        arrays.byte_lengths(words) + _ROW_OVERHEAD, _TEXT_BYTES_AT_ONCE
    )
    word_bytes = (
        words[chunk].cast(pa.binary()).to_numpy(zero_copy_only=False)
        for chunk in chunks
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(word_bytes)), np.uint64
    )


def _pack_block(block: pa.Table, seed: int) -> pa.RecordBatch:
    """Pack a block into one row with its distinct word hashes and each word's dictionary index."""
    # Splitting uses many times the memory of the text, so process the block in small slices.
    texts = arrays.map_slices(
        _dictionary_encode_words, block["text"], _TEXT_BYTES_AT_ONCE
    )
    encoded_words = texts.values
    lengths = arrays.list_lengths(texts)
    word_hashes = _word_hashes(encoded_words.dictionary).tobytes()
    documents = arrays.to_list_array(
        block["document"].combine_chunks(), np.array([0, len(block)])
    )
    return pa.record_batch(
        {
            "block": [xxhash.xxh3_64_intdigest(word_hashes, seed) >> 1],
            "documents": documents,
            "lengths": [arrays.compress_integers(lengths)],
            "slots": [arrays.compress_integers(encoded_words.indices.to_numpy())],
            "words": [word_hashes],
        }
    )


def _shingle_sets(
    block: pa.StructScalar, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each document's sorted, distinct shingle hashes, and its offsets."""
    word_hashes = np.frombuffer(block["words"].as_py(), np.uint64)
    word_hashes = word_hashes[arrays.decompress_integers(block["slots"].as_py())]
    lengths = arrays.decompress_integers(block["lengths"].as_py()).astype(np.int64)
    # Zero-pad non-empty texts shorter than a shingle so they produce exactly one.
    padding = np.where(lengths > 0, np.maximum(shingle_words - lengths, 0), 0)
    word_hashes = np.insert(
        word_hashes, np.repeat(arrays.lengths_to_offsets(lengths)[1:], padding), 0
    )
    hashes = np.zeros(max(len(word_hashes) - shingle_words + 1, 0), np.uint64)
    for position in range(shingle_words):
        hashes ^= word_hashes[position : position + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    del word_hashes
    counts = np.maximum(lengths + padding - shingle_words + 1, 0)
    # Keep each document's own shingles and drop the trailing ones that cross into the next.
    run_lengths = np.column_stack([counts, lengths + padding - counts]).ravel()
    hashes = hashes[
        np.repeat(np.tile([True, False], len(counts)), run_lengths)[: len(hashes)]
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = arrays.run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], offsets - np.flatnonzero(~is_first).searchsorted(offsets)


def _dense_ranks(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's zero-based dense rank, using far less memory than `np.unique`."""
    order = np.argsort(hashes)
    is_first = arrays.run_start_mask(hashes[order])
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return ranks


def _counts_by_bucket(
    block: pa.StructScalar, shingle_words: int, n_buckets: int
) -> pa.RecordBatch:
    hashes, counts = np.unique(
        _shingle_sets(block, shingle_words)[0], return_counts=True
    )
    bucket_ids = ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    (bucket_starts,) = arrays.run_start_mask(bucket_ids).nonzero()
    offsets = np.append(bucket_starts, len(hashes))
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "block": pa.repeat(block["block"], len(bucket_starts)),
            "hashes": arrays.to_binary_array(hashes, offsets),
            "counts": arrays.to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return each block's shingle frequency levels: the bit length of (document frequency - 1)."""
    hashes, offsets = arrays.from_binary_array(bucket["hashes"], np.uint64)
    counts, _ = arrays.from_binary_array(bucket["counts"], np.uint32)
    ranks = _dense_ranks(hashes)
    _, levels = np.frexp(np.bincount(ranks, counts) - 1)
    levels = arrays.to_binary_array(levels.astype(np.uint8)[ranks], offsets)
    return bucket.select(["block", "bucket"]).append_column("levels", levels)


def _order_shingles_by_frequency(
    block: pa.StructScalar,
    frequency_levels: pa.Table,
    shingle_words: int,
    threshold: Fraction,
) -> pa.Table:
    hashes, offsets = _shingle_sets(block, shingle_words)
    ranks = _dense_ranks(hashes)
    levels, _ = arrays.from_binary_array(
        frequency_levels.sort_by("bucket")["levels"], np.uint8
    )
    if len(levels) != ranks.max(initial=-1) + 1:
        raise RuntimeError(
            "The documents changed while their shingles were being counted"
        )
    levels = levels[ranks]
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = (
        np.diff(arrays.lengths_to_offsets(levels > 0)[offsets]) - min_overlap + 1
    )

    fingerprints, token_lists, prefixes = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & (prefix_lengths > 0)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        # Store the frequency level in the high bits so a numeric sort gives the global order.
        tokens = levels[doc_slice].astype(np.uint64) << _HASH_BITS | hashes[
            doc_slice
        ] >> (64 - _HASH_BITS)
        tokens = np.sort(tokens[levels[doc_slice] > 0]).view(np.int64)
        fingerprints[row] = xxhash.xxh3_128_digest(hashes[doc_slice])
        token_lists[row], prefixes[row] = (
            tokens.tobytes(),
            tokens[: prefix_lengths[row]],
        )
    documents = block["documents"].values
    return pa.table(
        {
            "doc_id": documents.field("doc_id"),
            "row_key": documents.field("row_key"),
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "tokens": pa.array(token_lists, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
