import numpy as np
import pyarrow as pa
import pytest

from emberline.llm.frames import read_table
from emberline.llm.quality import Classifier, score_quality, with_site_quality
from emberline.llm.quality_features import FEATURES, PRIOR_WORDS, text_features
from emberline.llm.queries import quality_scores
from tests.builders import values
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_df,
    junk,
    prose,
    with_clashing_columns,
)


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = score_quality(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_training_rows=150
    )
    held_out = values(
        scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), "quality", "keep"
    )
    assert np.mean([keep for quality, keep in held_out if quality]) > 0.98
    assert np.mean([keep for quality, keep in held_out if not quality]) < 0.1


def test_extracts_text_features():
    features = text_features(
        pa.array(["Aa aa aa aa BB!! | end.", " ", "end."])
    ).to_pylist()
    counts = np.array(features[0]) * (7 + PRIOR_WORDS)
    assert dict(zip(FEATURES[:-2], counts, strict=False)) == pytest.approx(
        {
            "odd": 2,
            "shouted": 1,
            "with_symbols": 2,
            "without_letters": 1,
            "ends_sentence": 1,
            "stuttered": 2,
            "repeated": 2,
            "repeated_pairs": 1,
        }
    )
    assert features[1] == [0] * len(FEATURES)
    assert features[2][FEATURES.index("stuttered")] == 0


def test_classifier_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(2, 1, (20_000, 2))
    is_good = rng.logistic(size=len(features)) < features @ [2, -1] - 1
    model = Classifier.fit(features, is_good)
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, -1], abs=0.15)


def site_quality(spark, scores_by_site: dict) -> dict:
    rows = [
        (*site, float(score))
        for site, scores in scores_by_site.items()
        for score in scores
    ]
    df = spark.createDataFrame(
        rows, "host string, path string, text_score double"
    ).coalesce(2)
    return {row[:3]: row[3:] for row in with_site_quality(df).collect()}


def test_shrinkage_is_stronger_for_sparse_sites(spark):
    estimates = site_quality(
        spark,
        {
            ("good", "news"): [1] * 190 + [0] * 10,
            ("good", "forum"): [1] * 25 + [0] * 25,
            ("good", "new"): [0],
            ("bad", "all"): [1] * 10 + [0] * 190,
            ("sparse", "all"): [0, 0],
            ("single", "all"): [1],
        },
    )
    global_mean = 226 / 454
    assert estimates["single", "all", 1] == pytest.approx((global_mean, global_mean))
    assert (
        estimates["bad", "all", 0][0]
        < 0.07
        < estimates["sparse", "all", 0][0]
        < global_mean
    )
    assert estimates["good", "new", 0][1] == pytest.approx(
        estimates["good", "new", 0][0]
    )
    assert (
        0.5 < estimates["good", "forum", 0][1] < 0.6 < estimates["good", "forum", 0][0]
    )


def test_sites_with_identical_scores_get_global_mean(spark):
    estimates = site_quality(
        spark, {(host, path): [1, 1, 1, 0] for host in "abc" for path in "xy"}
    )
    assert np.allclose(list(estimates.values()), 0.75)


def test_site_quality_determines_whether_borderline_text_is_kept(spark):
    borderline_text = prose(7, 40) + " " + " ".join(junk(8).split()[:40])
    rows = [(n, prose(n), "en", "good") for n in range(40)]
    rows += [(n, junk(n), "en", "bad") for n in range(40, 80)]
    rows += [(n, borderline_text, None, None) for n in range(80, 100)]
    labels = [(n, int(n < 40 or n >= 90)) for n in range(100)]
    rows += [(100, borderline_text, "en", "good"), (101, borderline_text, "en", "bad")]
    rows += [(102, junk(1), "en", "good")]
    docs_df = with_clashing_columns(make_df(spark, "documents", rows))
    *_, good_site_row, bad_site_row, junk_row = collect_sorted_by_id(
        score_quality(docs_df, make_df(spark, "labels", labels))
    )
    assert good_site_row.text_score == bad_site_row.text_score
    assert (good_site_row.keep, bad_site_row.keep) == (True, False)
    assert junk_row.score < good_site_row.score


def test_drops_only_blank_texts_with_single_class_labels(spark):
    docs_df = documents(spark, [prose(1), junk(1), " ", None])
    scores = collect_sorted_by_id(
        score_quality(docs_df, make_df(spark, "labels", [(0, 0), (1, None)]))
    )
    assert [(row.score, row.keep) for row in scores] == [(0.5, True)] * 2 + [
        (0, False)
    ] * 2


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_every_row_gets_one_score(spark, folders, kind):
    scores = values(quality_scores(spark, folders[kind]), "score")
    assert len(scores) == read_table(spark, folders[kind], "documents").count()
    assert all(0 <= score <= 1 for score in scores)
