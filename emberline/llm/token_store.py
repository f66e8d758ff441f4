"""On-disk store for a tokenised corpus, entropy-coded in independently decodable blocks.

A store is a directory containing three Parquet tables:

    frequencies  the rANS frequency of each token id, computed over the whole corpus
    blocks       one `rans` frame per row, with the ids and lengths of its documents
    shards       the global offset of each file's first token; written last as a completion marker
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from emberline.llm import arrays, rans
from emberline.llm.frames import read_table, releasing_shuffles, materialize, clean_text
from emberline.llm.tokenizer import SharedTokenizer
from emberline.operators.skew import sorted_evenly

BLOCK_TOKENS = 2 * 1024**2
_TEXT_BYTES_AT_ONCE = 8 * 1024**2
_BLOCK_SCHEMA = "shard int, offset long, size long, doc_ids array<long>, lengths array<long>, frame binary"


def write_token_store(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise `(doc_id, text)` rows, append `end_id` to each and write them sorted by `doc_id`.

    Null or empty text is stored as just `end_id`. Rows are not deduplicated. Null ids sort first,
    and rows with the same id are ordered by a hash of their tokens. Documents are never split, so
    one longer than `block_tokens` gets its own block. Extra columns are ignored, and empty input
    produces an empty store. Fails if the store already exists.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    if not 0 <= end_id < tokenizer.size:
        raise ValueError(f"{end_id} is not an id of the tokenizer")
    id_dtype = np.min_scalar_type(tokenizer.size - 1)
    # Materialize to tokenise only once: counting, choosing range bounds and sorting all read the ids.
    tokens_df = materialize(
        _tokenize_documents(documents, tokenizer, end_id, id_dtype), "token-ids"
    )
    freq_table = rans.FrequencyTable.from_counts(
        _count_token_ids(tokens_df, tokenizer.size, id_dtype)
    )
    frequencies = {
        "id": np.arange(tokenizer.size),
        "frequency": freq_table.frequencies.astype(np.int64),
    }
    _write_single_parquet(spark, frequencies, f"{path}/frequencies.parquet")

    sorted_df = sorted_evenly(
        tokens_df.withColumn("tie", xxhash64("ids")), ["doc_id", "tie"]
    )
    blocks = sorted_df.select(
        spark_partition_id().alias("shard"), "doc_id", "ids"
    ).mapInArrow(_make_block_encoder(freq_table, id_dtype, block_tokens), _BLOCK_SCHEMA)
    with releasing_shuffles(spark):
        blocks.write.parquet(f"{path}/blocks.parquet", compression="none")

    # Small enough to collect: one row per task that wrote a file.
    shard_sizes = (
        read_table(spark, path, "blocks")
        .groupBy("shard")
        .agg(F.sum("size").alias("size"))
    )
    shard_sizes = shard_sizes.toArrow().sort_by("shard")
    shard_starts = arrays.lengths_to_offsets(shard_sizes["size"].to_numpy())[:-1]
    _write_single_parquet(
        spark,
        {"shard": shard_sizes["shard"], "start": shard_starts},
        f"{path}/shards.parquet",
    )


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**62
) -> DataFrame:
    """Read the documents whose first token has a global offset in `[start, stop)`.

    Returns `doc_id`, `start` (the token count of all preceding documents), `n_tokens` and `ids` as
    little-endian unsigned 32-bit integers. Only the required segments are decoded. A checksum
    mismatch in a block fails the job with `rans.CorruptBlockError`.
    """
    frequencies = (
        read_table(spark, path, "frequencies").toArrow().sort_by("id")["frequency"]
    )
    freq_table = rans.FrequencyTable(frequencies.to_numpy())
    block_start = col("start") + col("offset")
    blocks = (
        read_table(spark, path, "blocks")
        .join(broadcast(read_table(spark, path, "shards")), "shard")
        .where((block_start < stop) & (block_start + col("size") > start))
        .select(block_start.alias("first"), "doc_ids", "lengths", "frame")
    )

    def decode_blocks(batches):
        for batch in batches:
            for block_start, doc_ids, lengths, frame in zip(
                *batch.columns, strict=True
            ):
                offsets = arrays.lengths_to_offsets(lengths.values.to_numpy())
                doc_starts = block_start.as_py() + offsets[:-1]
                low, high = np.searchsorted(doc_starts, [start, max(start, stop)])
                ids = rans.Frame(frame.as_py(), freq_table).decode(
                    offsets[low], offsets[high]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[low:high],
                        "start": doc_starts[low:high],
                        "n_tokens": lengths.values[low:high],
                        "ids": arrays.to_binary_array(
                            ids, offsets[low : high + 1] - offsets[low]
                        ),
                    }
                )

    return blocks.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_documents(
    documents: DataFrame, tokenizer: SharedTokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenize_batches(batches):
        encoder = tokenizer.encoder()
        for batch in batches:
            text_sizes = arrays.byte_lengths(batch["text"])
            for chunk in arrays.bounded_slices(text_sizes, _TEXT_BYTES_AT_ONCE):
                ids, offsets = encoder.encode_texts(batch["text"][chunk])
                terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
                packed_ids = arrays.to_binary_array(
                    terminated_ids, offsets + np.arange(len(offsets))
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": packed_ids}
                )
        arrays.release_memory()

    texts = documents.select(col("doc_id").cast("long"), clean_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, "doc_id long, ids binary")


def _count_token_ids(
    tokens_df: DataFrame, vocabulary_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return the corpus-wide count of each token id as an array of length `vocabulary_size`."""

    def count_partition(batches):
        counts = np.zeros(vocabulary_size, dtype=np.int64)
        for batch in batches:
            ids, _ = arrays.from_binary_array(batch["ids"], id_dtype)
            for chunk in np.array_split(ids, len(ids) // BLOCK_TOKENS + 1):
                counts += np.bincount(chunk, minlength=vocabulary_size)
        (seen_ids,) = counts.nonzero()
        yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})

    partial_counts = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocabulary_size, dtype=np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _make_block_encoder(
    freq_table: rans.FrequencyTable, id_dtype: np.dtype, block_tokens: int
):
    def count_tokens_per_row(batch: pa.RecordBatch) -> np.ndarray:
        return arrays.byte_lengths(batch["ids"]) // id_dtype.itemsize

    def encode_blocks(batches):
        offset = 0
        for block in arrays.rebatch(batches, count_tokens_per_row, block_tokens):
            ids, offsets = arrays.from_binary_array(block["ids"], id_dtype)
            list_offsets = np.array([0, len(block)])
            yield pa.record_batch(
                {
                    "shard": block["shard"][:1].combine_chunks(),
                    "offset": [offset],
                    "size": [len(ids)],
                    "doc_ids": arrays.to_list_array(
                        block["doc_id"].combine_chunks(), list_offsets
                    ),
                    "lengths": arrays.to_list_array(np.diff(offsets), list_offsets),
                    "frame": [rans.encode(ids, freq_table)],
                }
            )
            offset += len(ids)

    return encode_blocks


def _write_single_parquet(spark: SparkSession, columns: dict, path: str) -> None:
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)
