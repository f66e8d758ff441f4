"""Corpus pipeline tests. The email address in the test data is fictitious."""

from collections import Counter

import pytest

import corpus_pipeline
from emberline.llm.frames import read_table
from tests.llm import plain
from tests.llm.corpus import (
    collect_sorted_by_id,
    apply_random_edits,
    junk,
    prose,
    with_clashing_columns,
    write_tables,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = prose(100, 30)
    clean = [prose(seed, 150) for seed in range(12)]
    changed = {
        f"{prose(20)} {benchmark_text} {prose(21)}": f"{prose(20)} […] {prose(21)}",
        f"{prose(22)} someone@mail.example": f"{prose(22)} [EMAIL]",
    }
    dropped = [
        *map(junk, range(8)),
        clean[0],
        apply_random_edits(clean[1], 1, 2),
        benchmark_text,
        "",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        documents=enumerate([*clean, *changed, *dropped]),
        labels=[(n, int(n < 14)) for n in range(22)],
        benchmark=[(1, benchmark_text)],
    )
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    assert [(row.doc_id, row.ids) for row in rows] == [
        (n, plain.token_ids(text)) for n, text in enumerate([*clean, *changed.values()])
    ]
    assert rows[0].decoded == plain.tokenizer().decode(rows[0].ids)


def test_encoding_and_decoding_run_in_separate_tasks(spark, capsys):
    texts = [prose(1), "", None]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens_df = corpus_pipeline.tokenise(spark, docs_df, "")
    tokens_df.explain()
    assert capsys.readouterr().out.count("InArrow") == 1
    assert [
        (row.n_tokens, row.ids, row.decoded) for row in collect_sorted_by_id(tokens_df)
    ] == [
        (len(ids), ids, plain.tokenizer().decode(ids))
        for ids in map(plain.token_ids, texts)
    ]


def test_empty_corpus_returns_no_rows(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, folders, name, stage
):
    docs_df = with_clashing_columns(read_table(spark, folders["awkward"], "documents"))
    result_df = stage(spark, docs_df, folders["awkward"])
    assert result_df.dtypes == docs_df.dtypes

    before = Counter(docs_df.collect())
    after = Counter(result_df.collect())
    assert all(row[5:] == ("mine",) * len(row[5:]) for row in after)
    assert all(row.n_chars == len(row.text) for row in after - before)
    assert before - after
    assert bool(after - before) == (name in ("decontamination", "personal_data"))
    assert any(row.text is None for row in after) == (name != "quality")
    assert max(after.values()) == (1 if name == "near_duplicates" else 2)
