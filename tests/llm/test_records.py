"""Tests for token record round trips and corruption detection."""

import random
import struct
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import documents, edge_case_rows, random_text, token_ids
from tests.support import assert_same_rows, records, collect_sorted
from tunetable.llm.records import (
    CorruptRecordError,
    encode_record,
    read_records,
    read_shuffled,
    decode_record,
    write_records,
)


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    return [
        (doc_id, random_text(rng, rng.randrange(80)))
        for doc_id in rng.sample(range(-500, 500), 300)
    ] + edge_case_rows()


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("token records") / "out")
    write_records(documents(spark, make_corpus()), location, file_bytes=10_000)
    # Simulate a partial file left by a task attempt whose executor was lost.
    Path(location, "data", "part-000000-0000-lost.records").write_bytes(
        b"half a record"
    )
    return location


def test_round_trip_returns_all_documents_in_order(spark, written):
    actual = collect_sorted(
        read_records(spark, written), "start", "doc_id", "n_tokens", "ids"
    )
    assert [row[0] for row in actual] == [
        0,
        *np.cumsum([row[2] for row in actual[:-1]]),
    ]
    assert [row[1] for row in actual] == sorted(
        (row[0] for row in make_corpus()), key=lambda key: (key is not None, key)
    )
    expected = [
        (row[0], np.array(token_ids(row[1]), "<u4").tobytes()) for row in make_corpus()
    ]
    assert_same_rows([(doc_id, ids) for _, doc_id, _, ids in actual], expected)


def test_index_matches_sequential_scan_of_length_prefixed_records(spark, written):
    names = collect_sorted(spark.read.parquet(f"{written}/manifest"), "name")
    assert len(names) > 5
    for (name,) in names:
        content = Path(written, "data", f"{name}.records").read_bytes()
        offset = 0
        for entry in struct.iter_unpack(
            "<3q", Path(written, "data", f"{name}.index").read_bytes()
        ):
            size = 8 + 4 + struct.unpack_from("<Q", content, offset)[0] + 4
            assert entry == (
                offset,
                size,
                len(decode_record(content[offset : offset + size])[1]),
            )
            offset += size
        assert offset == len(content)


def test_shuffled_read_preserves_rows_and_is_deterministic_per_seed(spark, written):
    orders = [
        [row["start"] for row in records(read_shuffled(spark, written, seed))]
        for seed in (1, 1, 2)
    ]
    assert orders[0] == orders[1] != orders[2] != sorted(orders[2])
    assert collect_sorted(read_shuffled(spark, written, 3)) == collect_sorted(
        read_records(spark, written)
    )


@pytest.mark.parametrize("ids", [[1], [65_535, 0], [65_536, 2**32 - 1]])
def test_detects_truncation_or_bit_flip_at_any_offset(ids):
    record = encode_record(-3, np.array(ids, "<u4"))
    doc_id, decoded_ids = decode_record(record)
    assert (doc_id, decoded_ids.tolist()) == (-3, ids)
    for offset in range(len(record)):
        # Simulate corruption by truncating the record or flipping a bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


@pytest.mark.parametrize("suffix", ["records", "index"])
def test_read_fails_on_truncated_file(spark, location, suffix):
    write_records(documents(spark, [(1, "some words")]), location)
    (path,) = Path(location, "data").glob(f"*.{suffix}")
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, location).collect()


def test_empty_input_produces_no_records(spark, location):
    write_records(documents(spark, []), location)
    assert (
        read_records(spark, location).isEmpty()
        and read_shuffled(spark, location, 0).isEmpty()
    )
