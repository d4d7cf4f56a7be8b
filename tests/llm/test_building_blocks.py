"""Tests for word hashing, chunking, packed blocks, token encoding and row keys."""

import random
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    shingle_counts,
    token_ids,
    vocabulary_path,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted
from tunetable.llm import blocks
from tunetable.llm.documents import add_row_key
from tunetable.llm.tasks import chunks
from tunetable.llm.tokens import TokenEncoder
from tunetable.llm.words import hash_words, shingles

TEXTS = st.lists(
    st.none() | st.text("aAbé \t\n\x0b\x0c\r\x00\x1f ", max_size=60),
    min_size=1,
    max_size=6,
)
ENCODER = TokenEncoder(
    Path(vocabulary_path()).read_text(encoding="utf-8"), cache_bytes=2000
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_match(texts):
    hashed = hash_words(pa.array(texts, pa.string()))
    assert hashed.sizes.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(
        zip(
            (word for text in texts for word in split_words(text)),
            hashed.values.tolist(),
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_shingles_are_counted_per_document(texts):
    distinct, counts = shingles(hash_words(pa.array(texts, pa.string())), 5).counted()
    actual = [sorted(counts[distinct.owners == i].tolist()) for i in range(len(texts))]
    assert actual == [sorted(shingle_counts(text).values()) for text in texts]


@given(st.lists(st.text() | st.text("Σσİ́'s1<|> \n\x1c "), min_size=1, max_size=4))
@settings(deadline=None, database=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.splits_at_white_space
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts)).lists()] == [
        token_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    name = "byte_bpe_50k.json"
    texts = ["", "Two  spaces\n\nand lines", random_text(random.Random(1), 50)]
    encoder = TokenEncoder(Path(vocabulary_path(name)).read_text(encoding="utf-8"))
    assert not encoder.splits_at_white_space
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)).lists()] == [
        token_ids(t, name) for t in texts
    ]


@pytest.mark.parametrize("batch_rows", [1, 7, 100])
def test_chunking_is_independent_of_batch_size(batch_rows):
    table = pa.table({"group": [1] * 25 + [2] * 3, "text": ["x" * 744] * 27 + [None]})
    assert [
        len(chunk)
        for chunk in chunks(table.to_batches(batch_rows), "text", 10_000, ["group"])
    ] == [10, 10, 5, 3]


@given(
    st.lists(
        st.tuples(
            *[st.integers(0, 2**64 - 1) | st.integers(2**24 - 2, 2**24) | st.just(0)]
            * 3
        ),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_partition_by_cell_preserves_all_rows(rows):
    columns = np.array(rows, np.uint64).T
    partitioned = blocks.partition_by_cell(columns, (columns[2] % 3).astype(np.int64))
    for cell, block in zip(
        partitioned["cell"].to_pylist(), partitioned["block"].to_pylist()
    ):
        assert Counter(map(tuple, blocks.unpack([block]).T.tolist())) == Counter(
            r for r in rows if r[2] % 3 == cell
        )


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_row_keys_identify_distinct_rows_and_replication_matches_copy_counts(
    spark, broadcast_rows
):
    docs = documents(spark, edge_case_rows())
    keyed = add_row_key(docs)
    copy_counts_df = keyed.rows.groupBy(F.col(keyed.key).alias("key")).agg(
        (F.count("*") * 2).alias("copies")
    )
    assert copy_counts_df.count() == len(set(edge_case_rows()))
    with patch("tunetable.llm.documents.BROADCAST_ROWS", broadcast_rows):
        replicated_df = keyed.repeated(copy_counts_df)
    assert replicated_df.columns == docs.columns
    assert_same_rows(
        collect_sorted(replicated_df, "doc_id", "text", "source"), edge_case_rows() * 2
    )
