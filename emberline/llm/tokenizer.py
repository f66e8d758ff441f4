"""A word-level BPE tokenizer from the `tokenizers` library, broadcast to the executors."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from emberline.llm.arrays import (
    to_list_array,
    bounded_slices,
    byte_lengths,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_CACHE_BYTES = 48 * 1024**2
_BYTES_PER_CALL = 128 * 1024
_WORDS_PER_LINE = 100
_PUNCTUATION_MARKS = ".,;:!?#$%&*"
_PROBE_TEXT = "Words, once\tsplit\n  apart, don't interact."


class SharedTokenizer:
    """A tokenizer loaded once on the driver and broadcast; its size is independent of the data.

    `path` defaults to `$TOKENIZER_DIR/word_bpe_49k.json`. The tokenizer must discard whitespace, so
    that encoding a text equals concatenating the ids of its words; otherwise `ValueError` is raised.
    `ignores_case` and `separate_marks` (punctuation that never merges with preceding letters)
    describe which text variants encode identically.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE)
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def has_same_encoding(text: str, parts: list[str]) -> bool:
            text_encoding, *part_encodings = (
                tokenizer.encode(t, add_special_tokens=False) for t in [text, *parts]
            )
            return text_encoding.ids == [
                token_id for part in part_encodings for token_id in part.ids
            ]

        if not has_same_encoding(_PROBE_TEXT, _PROBE_TEXT.split()):
            raise ValueError(f"{path} does not encode a text word by word")
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.ignores_case = has_same_encoding(
            _PROBE_TEXT, [_PROBE_TEXT.upper()]
        ) and not any(map(str.isalpha, added_tokens))
        # With an end-of-word suffix, matching ids prove that the tokenizer splits before the mark.
        self.separate_marks = "".join(
            mark
            for mark in _PUNCTUATION_MARKS
            if getattr(tokenizer.model, "end_of_word_suffix", None)
            and mark not in "".join(added_tokens)
            and has_same_encoding(f"word{mark}s", ["word", f"{mark}s"])
        )
        self.size = max(tokenizer.get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encoder(self) -> "WordEncoder":
        """Return the per-process encoder, stored on the broadcast value so tasks share its cache."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(Tokenizer.from_str(state["definition"]))
        return state["encoder"]


class WordEncoder:
    """Batch-encodes Arrow arrays without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer, max_cache_bytes: int = MAX_CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer
        self._max_cache_bytes = max_cache_bytes
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._divider_id = min(added_tokens, default=-1)
        self._divider = added_tokens[self._divider_id].content if added_tokens else " "

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        chunks = bounded_slices(byte_lengths(words) + 1, _BYTES_PER_CALL)
        word_batches = (
            words[chunk].to_numpy(zero_copy_only=False).tolist() for chunk in chunks
        )
        return pa.concat_arrays(
            [self._known_ids[:0], *map(self._encode_together, word_batches)]
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets where each text starts."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall_or_encode(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        # Encoding many words per line is much cheaper than one per line. A special token delimits
        # the words; fall back to per-word encoding if any word contains that token.
        lines = (
            words[i : i + _WORDS_PER_LINE]
            for i in range(0, len(words), _WORDS_PER_LINE)
        )
        ids = np.concatenate(
            self._encode([self._divider.join([*line, ""]) for line in lines])
        )
        word_ends = np.flatnonzero(ids == self._divider_id)
        if len(word_ends) == len(words):
            return to_list_array(
                np.delete(ids, word_ends),
                np.append(0, word_ends - np.arange(len(word_ends))),
            )
        ids_per_word = self._encode(words)
        return to_list_array(
            np.concatenate(ids_per_word),
            lengths_to_offsets([len(ids) for ids in ids_per_word]),
        )

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, dtype=np.int32) for encoding in encodings]

    def _recall_or_encode(self, unique_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._known_words, value_set=unique_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        lookup_indices = np.full(len(unique_words), -1)
        lookup_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(lookup_indices < 0)
        lookup_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = unique_words.take(cache_misses)
        ids = pa.concat_arrays([self._known_ids, self.encode_words(new_words)])
        # No eviction: frequent words appear early, so a full cache just stops growing.
        if (
            ids.nbytes + self._known_words.nbytes + new_words.nbytes
            <= self._max_cache_bytes
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(lookup_indices)
