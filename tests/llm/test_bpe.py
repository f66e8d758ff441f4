from pyspark.sql.functions import lit

from emberline.llm import bpe
from tests.builders import configured, values
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS[:-2],
    *map(prose, range(30)),
    *[prose(1)] * 30,
    prose(40, 2_000),
]


def test_encode_matches_tokenizer_with_small_blocks_and_batches(spark):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = collect_sorted_by_id(
            bpe.encode(with_clashing_columns(documents(spark, TEXTS)), block_words=300)
        )
    assert [row.ids for row in rows] == [*map(plain.token_ids, TEXTS)]
    assert all(row.packed_ids == plain.pack_token_ids(row.ids) for row in rows)


def test_encode_shuffles_corpus_and_words_once_each(spark, capsys):
    encoded_df = bpe.encode(documents(spark, TEXTS))
    encoded_df.collect()
    encoded_df.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("ReusedExchange")
        == 2
    )


def test_decode_skips_unknown_ids_and_preserves_rows(spark):
    id_lists = [
        None,
        [],
        [320, None, 10**6, -1, 49407],
        [10**6],
        [*range(49_408)] * 5,
        [5],
        [5],
    ]
    df = spark.createDataFrame([[ids] for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    df = df.withColumns(dict.fromkeys(["row", "piece", "id", "decoded"], lit("mine")))
    valid_id_lists = (
        [token for token in ids or [] if token in range(49_408)] for ids in id_lists
    )
    assert values(bpe.decode(df), "piece", "decoded") == [
        ("mine", plain.tokenizer().decode(ids, skip_special_tokens=False))
        for ids in valid_id_lists
    ]


def test_decode_preserves_input_ids(spark):
    id_lists = [
        None,
        [],
        [320, None, 10**6, -1],
        [*range(100)],
        None,
        [5] * 8,
        [5] * 9,
        [],
    ]
    df = spark.createDataFrame(
        [[ids, "mine"] for ids in id_lists], "ids array<int>, run string"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        decoded_df = bpe.decode(df.coalesce(1))
        assert values(decoded_df, "ids", "run") == [(ids, "mine") for ids in id_lists]
    assert decoded_df.dtypes == [*df.dtypes, ("decoded", "string")]
