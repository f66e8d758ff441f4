"""Score document quality from text and source site using hierarchical empirical Bayes.

A classifier predicts the probability that each text is high quality. These probabilities are
aggregated into a quality rate per host and per path. Path estimates are shrunk toward their host,
and host estimates toward the corpus mean, according to the between-group variance. The expected
rate for a document's path then replaces the classifier's base rate as the prior.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from emberline.llm.arrays import map_slices, releasing
from emberline.llm.frames import (
    limit_arrow_batches,
    row_key,
    pack_input_columns,
    materialize,
    clean_text,
)
from emberline.llm.quality_features import FEATURES, text_features
from emberline.operators.skew import join_summary
from emberline.sources.scratch import checkpoint_rows

MAX_TRAINING_ROWS = 50_000
_TEXT_BYTES_AT_ONCE = 2 * 1024**2
_FULL_SHRINKAGE = 1e15
_MIN_SHARE = 1e-6


class Classifier(NamedTuple):
    """A logistic regression model over `FEATURES`, with the log odds of its training labels."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(
        cls, features: np.ndarray, is_good: np.ndarray, penalty: float = 1.0
    ) -> "Classifier":
        """Fit by Newton's method with a ridge penalty. Return a zero model if a class is absent."""
        if is_good.all() or not is_good.any():
            return cls(np.zeros(features.shape[1]), 0.0, 0.0)
        # Floor the scale so features with low training variance cannot dominate at inference time.
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        ridge = np.diag([*[penalty] * features.shape[1], 1e-6])
        coefs = np.zeros(design.shape[1])
        for _ in range(100):
            probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
            hessian = (design.T * (probs * (1 - probs))) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (is_good - probs) - ridge @ coefs
            )
            coefs += step
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[:-1] / scale
        base_log_odds = np.log(is_good.sum() / (~is_good).sum())
        return cls(weights, float(coefs[-1] - weights @ mean), float(base_log_odds))

    def log_odds(self, features: Column) -> Column:
        terms = (features[i] * float(weight) for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str = "source",
    path: str = "lang",
    min_score: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score every document, training on at most `max_training_rows` `(doc_id, quality)` labels.

    `host` and `path` name the columns that hold a document's site and the section within it.
    Returns `doc_id`, `row_key`, `host`, `path`, the classifier's `text_score`, the leave-one-out
    estimates `host_quality` and `path_quality`, the combined `score`, and `keep`, which is true
    when `score >= min_score`.

    Each input row produces one output row, even with a null or duplicate id. Texts that are null or
    have no words score 0 and are excluded from site estimates. Long texts are not truncated. A null
    host or path is treated as an empty string. Null labels are ignored, and multiple labels for one
    id are resolved by majority vote, with ties treated as positive. If either class is missing from
    the labels, the classifier predicts 0.5 for every text. Other columns are ignored, and empty
    input returns an empty result.
    """

    @arrow_udf("array<float>")
    @releasing
    def extract_features(texts: pa.Array) -> pa.Array:
        return map_slices(text_features, texts, _TEXT_BYTES_AT_ONCE)

    limit_arrow_batches(documents.sparkSession)
    features_df = documents.select(
        col("doc_id").cast("long"),
        _row_key(host, path).alias("row_key"),
        clean_text(host).alias("host"),
        clean_text(path).alias("path"),
        extract_features(clean_text()).alias("features"),
    )
    features_df = materialize(features_df, "text-features")
    classifier = _train_classifier(features_df, labels, max_training_rows)
    log_odds = when(
        element_at("features", -1) > 0, classifier.log_odds(col("features"))
    )
    scored_df = with_site_quality(
        features_df.select(
            "doc_id", "row_key", "host", "path", log_odds.alias("log_odds")
        ).withColumn("text_score", _sigmoid(col("log_odds")))
    )
    prior = least(greatest("path_quality", lit(_MIN_SHARE)), lit(1 - _MIN_SHARE))
    log_likelihood_ratio = col("log_odds") - classifier.base_log_odds
    score = coalesce(
        _sigmoid(log_likelihood_ratio + log(prior / (1 - prior))), lit(0.0)
    )
    result_columns = {"score": score, "keep": score >= min_score}
    return (
        scored_df.withColumns(result_columns).fillna(0.0, "text_score").drop("log_odds")
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str = "source",
    path: str = "lang",
    **options,
) -> DataFrame:
    """Filter out documents rejected by `score_quality`, preserving all input columns."""
    scored_df = score_quality(documents, labels, host, path, **options)
    rejected_df = scored_df.where("NOT keep").select("row_key", "keep").distinct()
    df = pack_input_columns(documents, row_key=_row_key(host, path))
    return (
        join_summary(df, rejected_df, ["row_key"], "left")
        .where("keep IS NULL")
        .select("row.*")
    )


def with_site_quality(scored_df: DataFrame) -> DataFrame:
    """Add the posterior means `host_quality` and `path_quality` to `(host, path, text_score)`.

    Both are leave-one-out estimates, to avoid double-counting a document's own score.
    """
    path_stats = checkpoint_rows(
        scored_df.groupBy("host", "path").agg(
            count("text_score").alias("path_size"),
            coalesce(F.sum("text_score"), lit(0.0)).alias("path_sum"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
    )
    path_size = col("path_size")
    path_sum = col("path_sum")
    host_stats = checkpoint_rows(
        path_stats.groupBy("host").agg(
            F.sum(path_size).alias("host_size"),
            F.sum(path_sum).alias("host_sum"),
            F.sum("squares").alias("squares"),
            count_if(path_size > 0).alias("paths"),
            F.sum(try_divide(path_sum**2, path_size)).alias("path_squares"),
            F.sum(path_size**2).alias("path_size_squares"),
        )
    )
    global_mean, host_strength, path_strength = _estimate_priors(host_stats)
    own_score = coalesce("text_score", lit(0.0))
    own_count = isnotnull("text_score").cast("int")

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        other_count = col(f"{level}_size") - own_count
        return (col(f"{level}_sum") - own_score + strength * prior) / (
            other_count + strength
        )

    host_quality = posterior_mean("host", lit(global_mean), host_strength)
    site_stats = join_summary(
        path_stats.drop("squares"),
        host_stats.select("host", "host_size", "host_sum"),
        ["host"],
    )
    return join_summary(scored_df, site_stats, ["host", "path"]).select(
        *scored_df.columns,
        host_quality.alias("host_quality"),
        posterior_mean("path", host_quality, path_strength).alias("path_quality"),
    )


def _estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus mean score and the host and path prior strengths, as pseudo-counts.

    Prior strength is the ratio of within-group to between-group variance, both estimated by the
    method of moments. Full shrinkage applies when groups differ by no more than sampling noise.
    """
    host_size = col("host_size")
    sums = host_stats.where(host_size > 0).agg(
        F.sum(host_size).alias("documents"),
        count("*").alias("hosts"),
        F.sum("host_sum").alias("total"),
        F.sum(col("host_sum") ** 2 / host_size).alias("host_squares"),
        F.sum(host_size**2).alias("host_size_squares"),
        F.sum(col("path_size_squares") / host_size).alias("path_weight"),
        *(F.sum(name).alias(name) for name in ("paths", "squares", "path_squares")),
    )
    sums = sums.first()
    if not sums.documents:
        return 0.5, _FULL_SHRINKAGE, _FULL_SHRINKAGE

    def estimate_strength(
        n_groups: int, group_ss: float, n_parents: int, parent_ss: float, weight: float
    ) -> float:
        if n_groups in (n_parents, sums.documents):
            return _FULL_SHRINKAGE
        within_var = (sums.squares - group_ss) / (sums.documents - n_groups)
        between_var = (group_ss - parent_ss - (n_groups - n_parents) * within_var) / (
            sums.documents - weight
        )
        return (
            min(max(within_var / between_var, 1.0), _FULL_SHRINKAGE)
            if between_var > 0
            else _FULL_SHRINKAGE
        )

    mean = sums.total / sums.documents
    host_weight = sums.host_size_squares / sums.documents
    return (
        mean,
        estimate_strength(
            sums.hosts, sums.host_squares, 1, sums.total * mean, host_weight
        ),
        estimate_strength(
            sums.paths,
            sums.path_squares,
            sums.hosts,
            sums.host_squares,
            sums.path_weight,
        ),
    )


def _train_classifier(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> Classifier:
    labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    ).dropna()
    # Downsample by hash before the limit so each task does not send its own `max_rows` candidates.
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(labels.count(), 1)))
    sampled_labels = (
        labels.where(hash_bucket < max_rows)
        .groupBy("doc_id")
        .agg((avg("quality") >= 0.5).alias("is_good"))
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )
    examples = (
        features_df.where(element_at("features", -1) > 0)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return Classifier.fit(features.astype(float), examples["is_good"].to_numpy())


def _row_key(host: str, path: str) -> Column:
    return row_key(clean_text(), clean_text(host), clean_text(path))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
