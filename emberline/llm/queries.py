"""Queries that run each corpus operator on a data directory, summarised for audits and diffs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    sha2,
    size,
    sort_array,
)

from emberline.llm import bpe
from emberline.llm.decontamination import decontaminate
from emberline.llm.frames import read_table
from emberline.llm.jaccard_join import jaccard_groups
from emberline.llm.licenses import scan_licenses
from emberline.llm.quality import score_quality
from emberline.llm.sanitiser import sanitise
from emberline.llm.secret_scan import scan_secrets
from emberline.llm.spans import format_spans
from emberline.llm.token_store import read_token_store, write_token_store
from emberline.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from emberline.llm.vector_search import quantize, top_k
from emberline.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
END_OF_DOCUMENT_ID = 1
COUNTED_IDENTIFIERS = ("email", "ip", "card", "phone")
COUNTED_SECRETS = ("assign", "access", "hex")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and its explicit MIT, Apache or GPL mentions.

    `labels` includes those mentions; `licenses` lists the licences left after resolving overlaps.
    """
    mention_labels = col("mentions.label")
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").cast("long").alias("first_word"),
        array_max("mentions.start").cast("long").alias("last_word"),
        _join_sorted_distinct(mention_labels).alias("base_labels"),
        _join_sorted_distinct(concat(mention_labels, "labels")).alias("labels"),
        "score",
        array_join("labels", ",").alias("licenses"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page, directly or through an alias."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "reason", "component"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new scratch token store, then read it back and summarise it."""
    path = new_scratch_path(spark, "token-store")
    write_token_store(_read_texts(spark, data_dir), path, END_OF_DOCUMENT_ID)
    stored = read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `COUNTED_IDENTIFIERS` counts and digest, and all redaction spans."""
    identifier_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*COUNTED_IDENTIFIERS)
    )
    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *_summarize_spans(identifier_spans, COUNTED_IDENTIFIERS),
        format_spans(col("spans")).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext `COUNTED_SECRETS` counts and digest, and all secret spans."""
    plaintext = F.filter(
        "secrets", lambda s: s["kind"].isin(*COUNTED_SECRETS) & (s["layers"] == "")
    )
    encoded = F.filter("secrets", lambda secret: secret["layers"] != "")
    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *_summarize_spans(plaintext, COUNTED_SECRETS),
        format_spans(col("secrets")).alias("spans"),
        size(encoded).cast("long").alias("n_encoded"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using `source` as the host and `lang` as its section."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, read_table(spark, data_dir, "labels")).drop(
        "row_key"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    groups = jaccard_groups(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 10-gram overlap with the benchmark: words and items matched."""
    overlaps = decontaminate(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded text."""
    encoded = bpe.encode(_read_texts(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        "ids",
    )
    return bpe.decode(encoded, keep_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by integer inner product for each embedding whose id ends in 00."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _join_sorted_distinct(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _summarize_spans(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Return one span count column per kind, followed by a digest of all spans."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    digest = sha2(format_spans(spans), 256).alias("base_sha256")
    return [*(count_spans(kind).alias(f"n_{kind}") for kind in kinds), digest]
