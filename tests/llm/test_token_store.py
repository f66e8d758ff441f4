import os
import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberline.llm import rans
from emberline.llm.token_store import read_token_store, write_token_store
from emberline.llm.tokenizer import SharedTokenizer, WordEncoder
from tests.builders import values
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    prose,
    with_clashing_columns,
)

ROWS = [(None, "no id"), (-5, None), *((n, prose(n, n * 7)) for n in [*range(60), 59])]


def make_skewed_ids(size: int) -> tuple[np.ndarray, rans.FrequencyTable]:
    ids = np.random.default_rng(size).zipf(1.3, size) % 70_000
    return ids, rans.FrequencyTable.from_counts(np.bincount(ids, minlength=70_000))


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5_000, 1_200_001])
def test_rans_round_trip(size):
    ids, table = make_skewed_ids(size)
    assert np.array_equal(rans.Frame(rans.encode(ids, table), table).decode(), ids)


def test_encoded_size_is_close_to_entropy():
    ids, table = make_skewed_ids(2_000_000)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(rans.encode(ids, table)) < 1.06 * entropy_bytes


def test_single_symbol_encodes_to_empty_stream():
    table = rans.FrequencyTable.from_counts(np.array([0, 9]))
    frame = rans.Frame(rans.encode(np.ones(1000, dtype=int), table), table)
    assert (len(frame.stream), frame.decode().tolist()) == (0, [1] * 1000)
    with pytest.raises(ValueError, match="lacks an id"):
        rans.encode(np.array([0]), table)


def test_segments_decode_in_any_order_from_checkpoints():
    ids, table = make_skewed_ids(50_000)
    frame = rans.Frame(rans.encode(ids, table, segment_steps=4), table)
    segments = [
        frame.decode_segment(n) for n in reversed(range(len(frame.checkpoints)))
    ]
    assert len(segments) == 7
    assert np.array_equal(np.concatenate(segments[::-1]), ids)
    assert np.array_equal(frame.decode(8_191, 16_385), ids[8_191:16_385])


def test_detects_corruption_and_mismatched_frequency_table():
    ids, table = make_skewed_ids(600)
    data = rans.encode(ids, table)
    bit_flipped = (
        data[:n] + bytes([data[n] ^ 1]) + data[n + 1 :] for n in range(len(data))
    )
    for corrupted in (b"", data[:-1], *bit_flipped):
        with pytest.raises(rans.CorruptBlockError):
            rans.Frame(corrupted, table)
    with pytest.raises(rans.CorruptBlockError, match="frequency table"):
        rans.Frame(data, make_skewed_ids(601)[1])


@pytest.mark.parametrize("max_cache_bytes", [0, 2_000, 10**9])
def test_word_cache_does_not_affect_token_ids(max_cache_bytes):
    encoder = WordEncoder(plain.tokenizer(), max_cache_bytes)
    for texts in (
        [prose(1)],
        [prose(2), "", prose(1)],
        EDGE_CASE_TEXTS[1:-2],
        [prose(3)],
    ):
        ids, offsets = encoder.encode_texts(pa.array(texts))
        assert [*map(list, np.split(ids, offsets[1:-1]))] == [
            *map(plain.token_ids, texts)
        ]


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        SharedTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    unsorted_df = with_clashing_columns(
        make_df(spark, "documents", ROWS[1::2] + ROWS[::2])
    )
    write_token_store(unsorted_df, path, end_id=49407, block_tokens=700)
    return path


def expected_rows() -> list[tuple]:
    id_lists = [[*plain.token_ids(text), 49407] for _, text in ROWS]
    starts = accumulate(map(len, id_lists), initial=0)
    return [
        (row[0], start, len(ids), plain.pack_token_ids(ids))
        for row, start, ids in zip(ROWS, starts, id_lists, strict=False)
    ]


def test_multi_block_store_round_trips_in_doc_id_order(spark, store):
    assert len(set(values(spark.read.parquet(f"{store}/blocks.parquet"), "shard"))) == 3
    assert read_token_store(spark, store).orderBy("start").collect() == expected_rows()


def test_reads_documents_starting_in_offset_range(spark, store):
    rows = read_token_store(spark, store, 1_000, 9_000).orderBy("start").collect()
    assert rows == [row for row in expected_rows() if 1_000 <= row[1] < 9_000]


def test_write_fails_if_store_exists(spark, store):
    with pytest.raises(Exception, match="already exists"):
        write_token_store(documents(spark, ["other"]), store, end_id=1)


def test_read_fails_if_store_is_corrupt(spark, store, tmp_path):
    shutil.copytree(
        store, tmp_path / "copy", ignore=shutil.ignore_patterns("blocks.parquet")
    )
    blocks = pq.read_table(f"{store}/blocks.parquet")
    truncated = pa.array([data[:-5] for data in blocks["frame"].to_pylist()])
    pq.write_table(
        blocks.set_column(5, "frame", truncated), tmp_path / "copy" / "blocks.parquet"
    )
    with pytest.raises(Exception, match="does not match its checksum"):
        read_token_store(spark, str(tmp_path / "copy")).collect()
