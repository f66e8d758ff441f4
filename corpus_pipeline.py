"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and tokenise.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables.
Every stage except the last preserves its input columns, regardless of their names, and recomputes
`n_chars` for any text it modifies. All columns, including ids, are nullable, text length is
unbounded, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from emberline.llm import bpe
from emberline.llm.decontamination import decontaminate
from emberline.llm.frames import struct_except, read_table, materialize
from emberline.llm.jaccard_join import drop_near_duplicates
from emberline.llm.quality import drop_low_quality
from emberline.llm.sanitiser import sanitise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`.

    Texts with no words are dropped. Duplicate rows get the same prediction, and a document that
    scores exactly 0.5 is kept.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, Jaccard >= 0.8), keeping the smallest id.

    Duplicate rows collapse to one. Texts with no words never match, so each of their ids is kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in `benchmark` and drop fully contaminated documents.

    All other rows are kept, including duplicates and rows with null or empty text.
    """
    decontaminated = decontaminate(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_with_text(
        docs, decontaminated.where("n_hit = 0 OR n_hit < n_words"), col("cleaned")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and null text stays null."""
    return _unpack_with_text(docs, sanitise(_pack_metadata(docs)), col("sanitised"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, token `ids` and `decoded` text per row; null text has no ids."""
    # Encoding and decoding in one task needs two Python workers, and executors keep the idle ones
    # alive for all later jobs. Materializing the ids in between needs only one worker per core.
    encoded = materialize(bpe.encode(docs).select("doc_id", "ids"), "token-ids")
    return bpe.decode(
        encoded.select("doc_id", size("ids").cast("long").alias("n_tokens"), "ids")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, writing each result as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct to avoid name collisions with operator output."""
    return docs.select("text", struct_except(docs, "text").alias("rest"))


def _unpack_with_text(
    docs: DataFrame, packed_df: DataFrame, new_text: Column
) -> DataFrame:
    """Restore the columns of `docs` from `_pack_metadata` output, replacing the text."""
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": new_text}
    if "n_chars" in columns:
        is_unchanged = new_text.eqNullSafe(col("text"))
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length(new_text)
        )
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))
