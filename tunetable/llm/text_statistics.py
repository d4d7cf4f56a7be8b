"""Document-level text quality features for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunetable.llm.words import (
    PADDING_BYTES,
    Ragged,
    find_word_spans,
    hash_spans,
    shingles,
    concat_ranges,
    to_padded_bytes,
)

_PUNCTUATION = ".,;:?'\"()-"

# Each character class is measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _PUNCTUATION,
    "symbols": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
    "line_breaks": "\n",
}

FEATURE_NAMES = [
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "commonest_word",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text, in `FEATURE_NAMES` order. `log_words` is 0 if and only if a text has no words."""
    padded_bytes = to_padded_bytes(texts)
    histograms = np.array(
        [
            np.bincount(values[:-PADDING_BYTES], minlength=256)
            for values in padded_bytes.lists()
        ]
    )
    byte_freqs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)

    starts, lengths = find_word_spans(padded_bytes)
    words = Ragged(
        hash_spans(
            to_padded_bytes(pc.ascii_lower(texts)).values, starts.values, lengths
        ),
        starts.sizes,
    )
    distinct_words, counts = words.counted()
    n_words = np.maximum(words.sizes, 1)
    is_consecutive_repeat = (words.values == np.roll(words.values, 1)) & (
        concat_ranges(0, words.sizes) > 0
    )

    def duplicate_ngram_ratio(width: int) -> np.ndarray:
        ngrams = shingles(words, width)
        return (ngrams.sizes - ngrams.counted()[0].sizes) / n_words

    return np.column_stack(
        [
            *(
                byte_freqs[:, list(characters.encode())].sum(axis=1)
                for characters in _CHARACTER_CLASSES.values()
            ),
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(axis=1)
            / 8,
            np.log1p(words.sizes) / 10,
            np.log1p(words.reduce(np.add, lengths) / n_words) / 2,
            words.reduce(np.add, lengths <= 3) / n_words,
            distinct_words.reduce(np.maximum, counts - 1) / n_words,
            words.reduce(np.add, is_consecutive_repeat) / n_words,
            (words.sizes - distinct_words.sizes) / n_words,
            duplicate_ngram_ratio(2),
            duplicate_ngram_ratio(5),
        ]
    )
