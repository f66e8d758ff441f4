"""Language-agnostic text quality features, computed over the full text of each document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm import arrays

# Smooth ratios by adding this pseudo-count of plain words to the denominator, so that a phone
# number in a five-word text is only weak evidence.
PRIOR_WORDS = 20
PLAIN_WORD_PATTERN = r"""^["'(¿¡«“]?\pL[\pL\pM'’-]*["')»”]?[.,;:!?]?$"""
# Each pattern yields one feature: the fraction of a text's words that match it.
WORD_SHAPES = {
    "shouted": r"^\P{L}*\p{Lu}{2}\P{Ll}*$",
    "with_symbols": r"[\pS#%&*@\\_/]|[!?]{2}",
    "without_letters": r"^\P{L}+$",
    "ends_sentence": r"\pL[.!?。]$",
}
FEATURES = (
    "odd",
    *WORD_SHAPES,
    "stuttered",
    "repeated",
    "repeated_pairs",
    "word_length",
    "words",
)


def text_features(texts: pa.Array) -> pa.ListArray:
    """Compute `FEATURES` per text. The last is log1p(word count), so 0 if there are no words."""
    tokens = pc.utf8_split_whitespace(texts)
    is_word = arrays.byte_lengths(tokens.flatten()) > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab = encoded.dictionary
    text_ids = pc.list_parent_indices(tokens).to_numpy()[is_word]
    word_counts = np.bincount(text_ids, minlength=len(texts))

    def smoothed_mean(text_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)) / (word_counts + PRIOR_WORDS)

    def mean_by_text(vocab_values: pa.Array) -> np.ndarray:
        return smoothed_mean(
            text_ids, vocab_values.to_numpy(zero_copy_only=False)[word_ids]
        )

    def repeat_ratio(keys: np.ndarray) -> np.ndarray:
        return smoothed_mean(text_ids, ~arrays.run_start_mask(keys))

    text_word_keys = text_ids * len(vocab) + word_ids
    next_word_ids = np.where(
        np.roll(arrays.run_start_mask(text_ids), -1), len(vocab), np.roll(word_ids, -1)
    )
    columns = [
        mean_by_text(pc.invert(pc.match_substring_regex(vocab, PLAIN_WORD_PATTERN))),
        *(
            mean_by_text(pc.match_substring_regex(vocab, shape))
            for shape in WORD_SHAPES.values()
        ),
        repeat_ratio(text_word_keys),
        repeat_ratio(np.sort(text_word_keys)),
        repeat_ratio(np.sort(text_word_keys * (len(vocab) + 1) + next_word_ids)),
        np.log1p(mean_by_text(pc.utf8_length(vocab))),
        np.log1p(word_counts),
    ]
    values = np.column_stack(columns).astype(np.float32).ravel()
    return arrays.to_list_array(values, np.arange(len(texts) + 1) * len(FEATURES))
