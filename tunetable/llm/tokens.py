"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tunetable.llm.tasks import prepare_session, release_memory, chunk_texts
from tunetable.llm.words import Ragged

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Size limit of the word-to-token-ids cache in each Python worker.
CACHE_BYTES = 64 << 20

_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 256

# The cache grows in segments of at least this size, so that adding words never copies the whole cache.
_SEGMENT_BYTES = 1 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})

# Words separated by assorted whitespace, used to check that per-word and full-text encoding produce the same ids.
_PROBE_TEXT = " New York's  a\tb\nc\x0bd\x0ce\r\n(1 2), é of the ́ 中 文 . "


class TokenEncoder:
    """Encodes texts without special tokens and appends `end_id` to each.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct word is then
    tokenized once and cached, which is many times faster. Other tokenizers fall back to full-text encoding.
    """

    def __init__(
        self, definition: str, end_id: int = END_ID, cache_bytes: int = CACHE_BYTES
    ):
        self.definition = definition
        self.end_id = end_id
        self.cache_bytes = cache_bytes
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def splits_at_white_space(self) -> bool:
        """Whether whitespace-delimited words can be encoded independently."""
        return self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode non-null texts as unsigned 32-bit token ids. An empty text encodes to `end_id` only."""
        parts = []
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            parts.append(self._with_ends(chunk))
            release_memory()
        return Ragged(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )

    def _with_ends(self, texts: pa.Array) -> Ragged:
        ids = (
            self._by_words(texts) if self.splits_at_white_space else self._whole(texts)
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.sizes + 1
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _whole(self, texts: pa.Array) -> Ragged:
        encoded = [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
        return Ragged(np.concatenate(encoded), np.array([len(ids) for ids in encoded]))

    def _by_words(self, texts: pa.Array) -> Ragged:
        words, text_offsets = _dictionary_encode_words(texts)
        ids = self._look_up(words.dictionary).take(words.indices)
        return Ragged(
            ids.values.to_numpy(),
            np.diff(ids.offsets.take(text_offsets).to_numpy().astype(np.int64)),
        )

    def _forget(self) -> None:
        self._segments: list[pa.RecordBatch] = []

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word, encoding and caching any cache misses."""
        if sum(segment.nbytes for segment in self._segments) > self.cache_bytes:
            self._forget()
        hit_indices, ids = self._recall(words)
        miss_indices = np.delete(np.arange(len(words), dtype=np.int32), hit_indices)
        ids.append(self._learn(words.take(miss_indices)))
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, list[pa.ListArray]]:
        """Return the indices of the cache hits in `words`, and their token ids in the same order."""
        cache = pa.Table.from_batches(self._segments, _CACHE_SCHEMA)
        indices = pc.index_in(cache["word"], value_set=words)
        return (
            indices.drop_null().to_numpy(),
            cache["ids"].filter(indices.is_valid()).chunks,
        )

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode words, add them to the cache and return their token ids."""
        ids = [np.zeros(0, "<u4")]
        offsets = [np.zeros(1, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
            offsets.append(offsets[-1][-1] + np.cumsum(token_counts, dtype=np.int32))
        encoded = pa.ListArray.from_arrays(np.concatenate(offsets), np.concatenate(ids))
        partial_segment = (
            [self._segments.pop()]
            if self._segments and self._segments[-1].nbytes < _SEGMENT_BYTES
            else []
        )
        self._segments.append(
            pa.concat_batches(
                [
                    *partial_segment,
                    pa.record_batch([words, encoded], schema=_CACHE_SCHEMA),
                ]
            )
        )
        return encoded


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, pa.Array]:
    """Return all words as a flat dictionary-encoded array, and the offsets that delimit each text's words."""
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.flatten().dictionary_encode(), word_lists.offsets


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Broadcast:
    """Broadcast a `TokenEncoder` for a vocabulary file, which defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return prepare_session(spark).sparkContext.broadcast(
        TokenEncoder(path.read_text(encoding="utf-8"), end_id)
    )
