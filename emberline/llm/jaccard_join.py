"""An exact Jaccard similarity self-join over word n-grams, using prefix trees.

1. `shingles.build_ordered_shingle_sets` sorts each set by a global token order. Identical sets are
   then deduplicated.
2. Similar sets share a prefix token. Each shared token is assigned to a bucket (`home`), and a set
   is replicated once to each bucket of its prefix tokens. Near-duplicates share a bucket, so most
   sets are sent to only one.
3. Oversized buckets are split into tiles of bounded size. Each tile joins its sets with a
   `PrefixTree` and emits link counts and a spanning forest instead of all matching pairs.
4. The connected components of those forests are the groups.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from emberline.llm.arrays import from_binary_array
from emberline.llm.frames import (
    row_key,
    pack_input_columns,
    repartition_by_keys,
    materialize,
    clean_text,
)
from emberline.llm.prefix_tree import PrefixTree
from emberline.llm.shingles import BLOCK_BYTES, build_ordered_shingle_sets
from emberline.operators.components import connected_components
from emberline.operators.skew import join_summary
from emberline.sources.scratch import checkpoint_rows

SLICE_TOKENS = 300_000
_SLICE_SETS = 2_000
_MAX_BROADCAST_BYTES = 8 * 1024**2


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """Group `(doc_id, text)` documents by the Jaccard similarity of their shingle sets.

    Documents are linked if their similarity is at least `threshold`, inclusive. Text is split on
    ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms one
    shingle. `block_bytes` and `slice_tokens` affect only task sizing.

    For each input row, returns `doc_id`, `row_key`, `n_shingles`, `n_links` (the number of other
    rows linked to it), `component_id` (the smallest id in its connected component) and
    `is_representative` (true for the document with that id).

    Null, empty and blank texts have no shingles or links. Long texts are not truncated. Duplicate
    rows link to each other and get the same result. A null id represents a group only if the group
    has no non-null id. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    shingled_docs = materialize(
        build_ordered_shingle_sets(
            documents, shingle_words, exact_threshold, block_bytes
        ),
        "shingle-sets",
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    distinct_sets = materialize(
        shingled_docs.where(isnotnull("fingerprint"))
        .groupBy("fingerprint", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("senior"),
            first("tokens").alias("tokens"),
            first("prefix").alias("prefix"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "distinct-sets",
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _spanning_forest(tile, exact_threshold)

    forests = materialize(
        repartition_by_keys(
            _build_tiles(distinct_sets, slice_tokens), "home", "low", "high"
        )
        .groupBy("home", "low", "high")
        .applyInArrow(join_tile, "scope long, a long, b long, links long"),
        "similar-sets",
    )
    representative = coalesce("senior", sort_key)
    shingled_docs = shingled_docs.drop("tokens", "prefix")
    grouped_docs = join_summary(
        shingled_docs.where(isnotnull("fingerprint")),
        _assign_groups(distinct_sets, forests),
        ["fingerprint"],
    )
    singleton_docs = shingled_docs.where(isnull("fingerprint"))
    return grouped_docs.unionByName(singleton_docs, allowMissingColumns=True).select(
        "doc_id",
        "row_key",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        representative["doc_id"].alias("component_id"),
        (representative["row_key"] == col("row_key")).alias("is_representative"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one representative row per group from `jaccard_groups`, preserving all input columns."""
    representatives = jaccard_groups(documents, **options).where("is_representative")
    return (
        pack_input_columns(documents, row_key=row_key(clean_text()))
        .dropDuplicates(["row_key"])
        .join(representatives.select("row_key").distinct(), "row_key", "semi")
        .select("row.*")
    )


def _build_tiles(distinct_sets: DataFrame, slice_tokens: int) -> DataFrame:
    """Assign sets to `(home, low, high)` tiles, which pair slices `low` and `high` of a bucket."""
    postings = distinct_sets.select(
        "node",
        "n_shingles",
        size("prefix").alias("reach"),
        explode("prefix").alias("token"),
    )
    # Bucket each token by the set with the longest prefix, which has most of its neighbours' tokens.
    token_buckets = (
        postings.groupBy("token")
        .agg(
            F.max(struct("reach", "node"))["node"].alias("home"),
            count("*").alias("sets"),
        )
        .where("sets > 1")
        .drop("sets")
    )
    bucket_assignments = materialize(
        join_summary(
            postings, token_buckets, ["token"], max_broadcast_bytes=_MAX_BROADCAST_BYTES
        )
        .groupBy("home", "node", "n_shingles")
        .agg(collect_list("token").alias("own_tokens")),
        "homes",
    )
    weight = greatest("n_shingles", lit(slice_tokens // _SLICE_SETS))
    oversized_buckets = (
        bucket_assignments.groupBy("home")
        .agg(least(ceil(F.sum(weight) / slice_tokens), count("*")).alias("slices"))
        .where("slices > 1")
    )
    n_slices = coalesce("slices", lit(1))
    return (
        join_summary(bucket_assignments, oversized_buckets, ["home"], "left")
        .join(distinct_sets.select("node", "copies", "tokens"), "node")
        .withColumn("slice", pmod(xxhash64("node"), n_slices))
        .withColumn("other", explode(sequence(lit(0), n_slices - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("slices", "other")
    )


def _spanning_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set `a` in a tile with its component root `b` and link count `links`."""
    tokens, offsets = from_binary_array(tile["tokens"], np.int64)
    vocabulary, token_ids = np.unique(tokens, return_inverse=True)
    token_sets = np.split(token_ids, offsets[1:-1])
    is_bucket_token = np.zeros(len(vocabulary), dtype=bool)
    is_bucket_token[
        vocabulary.searchsorted(pc.list_flatten(tile["own_tokens"]).to_numpy())
    ] = True
    nodes, sizes, doc_counts, slice_ids, low, high = (
        tile[name].to_numpy()
        for name in ("node", "n_shingles", "copies", "slice", "low", "high")
    )
    build_rows = np.flatnonzero(slice_ids == low)
    probe_rows = np.flatnonzero(slice_ids == high)

    link_counts = np.zeros(len(tile), dtype=np.int64)
    roots = np.arange(len(tile))
    tree = PrefixTree([token_sets[row] for row in build_rows], sizes[build_rows])
    probe_sets = [token_sets[row] for row in probe_rows]
    for row, matches in tree.similar(
        probe_sets, sizes[probe_rows], threshold, is_bucket_token
    ):
        row, matched_rows = build_rows[row], probe_rows[matches]
        if low[0] == high[0]:
            matched_rows = matched_rows[matched_rows < row]
        link_counts[row] += doc_counts[matched_rows].sum()
        link_counts[matched_rows] += doc_counts[row]
        if (roots[matched_rows] != roots[row]).any():
            roots[np.isin(roots, roots[matched_rows])] = roots[row]
    forest = {
        "scope": tile["home"],
        "a": nodes,
        "b": nodes[roots],
        "links": link_counts,
    }
    return pa.table(forest).filter(link_counts > 0)


def _assign_groups(distinct_sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Map each `fingerprint` to its per-document `n_links` and group representative (`senior`)."""
    link_counts = forests.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked_nodes = connected_components(forests).join(link_counts, "node")
    members = checkpoint_rows(
        distinct_sets.join(linked_nodes, "node", "left").select(
            "fingerprint",
            "senior",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    representatives = members.groupBy("component").agg(F.min("senior").alias("senior"))
    return join_summary(members.drop("senior"), representatives, ["component"]).drop(
        "component"
    )
