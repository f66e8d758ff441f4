"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join.

Shuffling one row per word would move several times the corpus size and cause skew on hot keys such
as "the". Instead, adjacent documents are grouped into dictionary-encoded blocks, where a word's
slot is its index in the block's dictionary. Only the dictionaries are joined to the word table, so
even the most frequent word produces one row per block. The token ids are then regrouped by block
and looked up by slot.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from emberline.functions.binding import let
from emberline.llm import arrays
from emberline.llm.frames import (
    struct_except,
    repartition_by_keys,
    clean_text,
    unpack_with_results,
)
from emberline.llm.tokenizer import SharedTokenizer

BLOCK_WORDS = 7_000_000
_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_LATIN_LETTER = r"[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]"
_ROWS_PER_BATCH = 200_000
_WORDS_PER_ROW = 48
_IDS_PER_ROW = 8
_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, lengths binary, slots binary, words binary"
)


def encode(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Encode `(doc_id, text)` exactly as the tokenizer would, without adding special tokens.

    Returns `doc_id`, `ids` and `packed_ids` (the ids as little-endian unsigned 32-bit integers).
    Each input row produces one output row, even with a null or duplicate id. Null, empty or blank
    text produces no token ids. Documents are never split across blocks, so a long one can push a
    block arbitrarily far past `block_words`. Other columns are ignored, and empty input returns an
    empty result.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    words = split("text", _word_boundary_pattern(tokenizer))
    word_chunks = (
        documents.select(col("doc_id").cast("long"), clean_text().alias("text"))
        # Sort so that a retried task builds the same blocks regardless of input row order.
        .sortWithinPartitions("doc_id", "text").select(
            _explode_chunks(struct("doc_id"), words, _WORDS_PER_ROW)
        )
    )
    pack_blocks = _make_block_packer(block_words, tokenizer.ignores_case)
    blocks = repartition_by_keys(
        word_chunks.mapInArrow(pack_blocks, _BLOCK_SCHEMA), "block"
    )
    word_slots = repartition_by_keys(
        blocks.mapInArrow(_emit_block_words, "word string, slot int, block long"),
        "word",
    )
    block_token_ids = (
        word_slots.join(
            encode_distinct_words(word_slots, tokenizer).hint("merge"), "word"
        )
        .select("block", "slot", "ids")
        .sortWithinPartitions("block", "slot")
        .mapInArrow(
            _compress_ids_by_block,
            "block long, slots binary, lengths binary, ids binary",
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(block_token_ids.groupBy("block"))
        .applyInArrow(
            _assemble_token_ids, "doc_id long, ids array<int>, packed_ids binary"
        )
    )


def encode_distinct_words(
    word_slots: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    """Encode each distinct word in `(word, slot, block)` rows once and return `(word, ids)`."""

    @arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        return tokenizer.encoder().encode_words(words)

    # The count references every column of `word_slots` to prevent column pruning. Otherwise this
    # side of the join would need its own shuffle instead of reusing the other side's exchange.
    distinct_words = word_slots.groupBy("word").agg(
        expr("count(slot, block)").alias("blocks")
    )
    return distinct_words.where("blocks > 0").select(
        "word", encode_words("word").alias("ids")
    )


def decode(
    encoded: DataFrame, tokenizer_path: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`, including special tokens.

    Each id is joined to its token string. The vocabulary is broadcast, so a document's tokens stay
    contiguous and are concatenated without a shuffle. Null and empty arrays decode to an empty
    string, and null or unknown ids are skipped. All rows and other columns are preserved; an
    existing `decoded` column is replaced, and `ids` is dropped unless `keep_ids` is set.
    """
    spark = encoded.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path).encoder().tokenizer
    if tokenizer.decoder is not None:
        raise ValueError(
            "Only tokenizers that decode to their pieces, spaced apart, are supported"
        )
    vocabulary = tokenizer.get_vocab()
    token_lookup = spark.createDataFrame(
        pa.table(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
        )
    )
    # An array in `row` would make Arrow's writer rescan all the null rows after it for each new row.
    # Pass the ids in the chunks instead, and only record in `row` whether `ids` was non-null.
    row_with_ids_flag = struct("*").withField("ids", isnotnull("ids"))
    row = row_with_ids_flag if keep_ids else struct_except(encoded, "ids")
    # Per-row transfer overhead far exceeds the cost of the join, so pack several ids into each row.
    id_chunks = _explode_chunks(col("whole"), col("ids"), _IDS_PER_ROW)
    joined = encoded.select(row.alias("whole"), "ids").select(id_chunks)
    for position in range(_IDS_PER_ROW):
        joined = joined.withColumn("id", get("run", position))
        joined = joined.join(
            broadcast(token_lookup.toDF("id", f"piece_{position}")), "id", "left"
        )
    chunk_text = concat_ws(
        " ", *(f"piece_{position}" for position in range(_IDS_PER_ROW))
    )
    tokens = joined.select("row", chunk_text.alias("pieces"), "run")
    schema = StructType([tokens.schema["row"]]).add("decoded", StringType())
    if not keep_ids:
        return unpack_with_results(
            tokens.drop("run").mapInArrow(_concat_document_parts, schema), "decoded"
        )
    decoded = tokens.mapInArrow(
        _concat_document_parts, schema.add("ids", tokens.schema["run"].dataType)
    )
    restored_row = col("row").withField("ids", when(col("row.ids"), col("ids")))
    return unpack_with_results(decoded.withColumn("row", restored_row), "decoded")


def _word_boundary_pattern(tokenizer: SharedTokenizer) -> str:
    """Return the word-splitting regex. The tokenizer splits further with its own Unicode tables."""
    punctuation = tokenizer.separate_marks
    return (
        f"{_WHITE_SPACE}|(?=[{punctuation}])(?<={_LATIN_LETTER})"
        if punctuation
        else _WHITE_SPACE
    )


def _explode_chunks(row: Column, items: Column, chunk_size: int) -> Column:
    """Explode an array into one or more `(row, run)` rows of at most `chunk_size` elements each.

    `row` is only set on the first chunk, to avoid copying it for each one.
    """

    def split_into_chunks(items: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            row_if_first = when(start == 1, row)
            return struct(
                row_if_first.alias("row"),
                F.slice(items, start, chunk_size).alias("run"),
            )

        last_index = greatest(array_size(items), lit(1))
        return transform(sequence(lit(1), last_index, lit(chunk_size)), build_chunk)

    return inline_outer(let(items, split_into_chunks))


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, ...]]:
    """Group chunks by document into rows and a list per column; a non-null `row` starts a group."""

    def group_chunks(pending: list[pa.RecordBatch]) -> tuple[pa.Array, ...]:
        rows, *chunk_columns = pa.concat_batches(pending).columns
        offsets = np.append(np.flatnonzero(rows.is_valid()), len(rows))
        return rows.drop_null(), *(
            arrays.to_list_array(column, offsets) for column in chunk_columns
        )

    pending = []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["row"].is_valid())
        if len(doc_starts) and (pending or doc_starts[-1]):
            yield group_chunks([*pending, batch[: doc_starts[-1]]])
            pending, batch = [], batch[doc_starts[-1] :]
        pending.append(batch)
    if pending:
        yield group_chunks(pending)


def _make_block_packer(block_words: int, fold_case: bool):
    def pack_blocks(batches):
        parts, seed = [], TaskContext.get().partitionId() << 32
        for rows, chunks in _reassemble_documents(batches):
            lengths = np.diff(chunks.values.offsets.take(chunks.offsets))
            parts.append(
                (
                    rows.field("doc_id"),
                    lengths,
                    chunks.values.flatten().dictionary_encode(),
                )
            )
            if sum(len(words) for *_, words in parts) >= block_words:
                yield from _pack_block(parts, fold_case, seed)
                parts, seed = [], seed + 1
        if parts:
            yield from _pack_block(parts, fold_case, seed)
            parts.clear()
        arrays.release_memory()

    return pack_blocks


def _pack_block(
    parts: list[tuple], fold_case: bool, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of word slots per block part; only the first row includes the dictionary."""
    all_words = pa.concat_arrays([words.dictionary for *_, words in parts]).cast(
        pa.string()
    )
    if fold_case:
        is_latin = pc.match_substring_regex(all_words, f"^{_LATIN_LETTER}+$")
        all_words = pc.if_else(is_latin, pc.utf8_lower(all_words), all_words)
    encoded_words = all_words.dictionary_encode()
    distinct_words = arrays.to_list_array(
        encoded_words.dictionary, np.array([0, len(encoded_words.dictionary)])
    )
    compressed_words = zstandard.compress(
        pc.binary_join(distinct_words, " ")[0].as_buffer()
    )
    block_id = xxhash.xxh3_64_intdigest(compressed_words, seed) >> 1
    offset = 0
    for doc_ids, lengths, words in parts:
        slots = encoded_words.indices[offset:].take(words.indices).to_numpy()
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": arrays.to_list_array(doc_ids, np.array([0, len(doc_ids)])),
                "lengths": [arrays.compress_integers(lengths)],
                "slots": [arrays.compress_integers(slots)],
                "words": pa.array([None if offset else compressed_words], pa.binary()),
            }
        )
        offset += len(words.dictionary)


def _emit_block_words(batches):
    for batch in batches:
        dictionaries = batch.select(["block", "words"]).drop_null()
        for block_id, compressed_words in zip(*dictionaries.columns, strict=True):
            joined_words = pa.array(
                [zstandard.decompress(compressed_words.as_py())]
            ).cast(pa.string())
            words = pc.split_pattern(joined_words, " ").flatten()
            slots = np.arange(len(words), dtype=np.int32)
            word_slots = pa.table(
                {"word": words, "slot": slots, "block": pa.repeat(block_id, len(words))}
            )
            yield from word_slots.to_batches(_ROWS_PER_BATCH)
    arrays.release_memory()


def _compress_ids_by_block(batches):
    """Compress the token ids of each block, to a third of their size as individual rows."""

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return arrays.list_lengths(batch["ids"]) + 1

    for table in arrays.rebatch(batches, get_row_sizes, _ROWS_PER_BATCH):
        block_ids, slots = table["block"].to_numpy(), table["slot"].to_numpy()
        lengths = arrays.list_lengths(table["ids"])
        ids = pc.list_flatten(table["ids"]).to_numpy()
        (block_starts,) = arrays.run_start_mask(block_ids).nonzero()
        split_indices = block_starts[1:]
        columns = {
            "slots": (
                np.diff(part, prepend=0) for part in np.split(slots, split_indices)
            ),
            "lengths": np.split(lengths, split_indices),
            "ids": np.split(ids, arrays.lengths_to_offsets(lengths)[split_indices]),
        }
        compressed_columns = {
            name: [*map(arrays.compress_integers, parts)]
            for name, parts in columns.items()
        }
        yield pa.record_batch({"block": block_ids[block_starts], **compressed_columns})
    arrays.release_memory()


@arrays.releasing
def _assemble_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    def decompress_column(table: pa.Table, name: str) -> Iterator[np.ndarray]:
        return (arrays.decompress_integers(data.as_py()) for data in table[name])

    if not len(answers):
        raise RuntimeError("The documents changed while they were being encoded")
    matched_slots = np.concatenate(
        [*map(np.cumsum, decompress_column(answers, "slots"))]
    )
    ids_by_slot = arrays.to_list_array(
        np.concatenate([*decompress_column(answers, "ids")]).view(np.int32),
        arrays.lengths_to_offsets(
            np.concatenate([*decompress_column(answers, "lengths")])
        ),
    ).take(np.argsort(matched_slots))

    def build_batch(
        doc_ids: pa.ListScalar, lengths: np.ndarray, slots: np.ndarray
    ) -> pa.RecordBatch:
        ids_per_word = ids_by_slot.take(slots)
        ids = ids_per_word.flatten().to_numpy().copy()
        offsets = ids_per_word.offsets.to_numpy()[arrays.lengths_to_offsets(lengths)]
        columns = [
            doc_ids.values,
            arrays.to_list_array(ids, offsets),
            arrays.to_binary_array(ids, offsets),
        ]
        return pa.record_batch(columns, ["doc_id", "ids", "packed_ids"])

    batches = map(
        build_batch,
        block["doc_ids"],
        decompress_column(block, "lengths"),
        decompress_column(block, "slots"),
    )
    return pa.Table.from_batches(batches)


def _concat_document_parts(batches):
    for rows, chunks, *id_columns in _reassemble_documents(batches):
        is_nonempty = arrays.byte_lengths(chunks.values) > 0
        chunk_offsets = arrays.lengths_to_offsets(is_nonempty)[
            chunks.offsets.to_numpy()
        ]
        nonempty_chunks = arrays.to_list_array(
            chunks.values.filter(is_nonempty).cast(pa.string()), chunk_offsets
        )
        columns = {"row": rows, "decoded": pc.binary_join(nonempty_chunks, " ")}
        for ids in id_columns:
            id_offsets = ids.values.offsets.take(ids.offsets).to_numpy()
            columns["ids"] = arrays.to_list_array(ids.values.values, id_offsets)
        yield pa.record_batch(columns)
    arrays.release_memory()
