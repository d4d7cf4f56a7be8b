"""Store token ids in length-delimited binary record files, each with an offset index for shuffled reads.

A location contains `data/<name>.records`, `data/<name>.index` and the Parquet table `manifest`, which defines the
file order. All numbers are little-endian. The record layout is

    uint64 payload length | uint32 length checksum | payload | uint32 payload checksum

and the payload is `int64 doc_id | bool doc_id is not null | uint8 bytes per id (2 or 4) | ids`. Checksums are CRC-32,
masked so that they remain reliable for data that itself contains checksums. The index has an `INDEX_ENTRY` per record.

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt. Orphaned
files from a lost executor are therefore never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.llm.documents import select_texts
from tunetable.llm.tasks import (
    Batches,
    to_binary_column,
    chunks,
    resolve_file_system,
    map_batches,
)
from tunetable.llm.tokens import END_ID, broadcast_encoder
from tunetable.operators.ordering import prepare_sliced_groups
from tunetable.session import get_shuffle_partitions
from tunetable.sources.files import HadoopFileSystem

FILE_BYTES = 256 << 20

# A record's byte offset, size in bytes including framing, and token count.
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("n_tokens", "<i8")])

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_DOCUMENT_HEADER_STRUCT = struct.Struct("<q?B")

# Standard masking constant, added to the rotated CRC.
_MASK_DELTA = 0xA282EAD8

_CHUNK_BYTES = 4 << 20

_MANIFEST_SCHEMA = "task int, number int, name string, n_records long, n_tokens long"
_ENTRIES_SCHEMA = "name string, offset long, size long, start long"
_RECORDS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

IndexEntry = tuple[str, int, int, int]


class CorruptRecordError(ValueError):
    """Raised when stored data fails length or checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of `data` as four little-endian bytes."""
    crc = zlib.crc32(data)
    return _CHECKSUM_STRUCT.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a binary record."""
    bytes_per_id = 2 if token_ids.max() < 1 << 16 else 4
    payload = (
        _DOCUMENT_HEADER_STRUCT.pack(doc_id or 0, doc_id is not None, bytes_per_id)
        + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = _LENGTH_STRUCT.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Deserialize a record into its document id and token ids.

    Raises:
        CorruptRecordError: The record is truncated or corrupted.
    """
    header_size = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
    length = record[: _LENGTH_STRUCT.size]
    payload = record[header_size : -_CHECKSUM_STRUCT.size]
    if masked_checksum(length) != record[
        _LENGTH_STRUCT.size : header_size
    ] or _LENGTH_STRUCT.unpack(length)[0] != len(payload):
        raise CorruptRecordError("a record does not have its stated length")
    if masked_checksum(payload) != record[-_CHECKSUM_STRUCT.size :]:
        raise CorruptRecordError("a record does not match its checksum")
    doc_id, has_doc_id, bytes_per_id = _DOCUMENT_HEADER_STRUCT.unpack_from(payload)
    return doc_id if has_doc_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=_DOCUMENT_HEADER_STRUCT.size
    )


def _encode_records(
    encoder: Broadcast, batches: Batches
) -> Iterator[tuple[bytes, int]]:
    for chunk in chunks(batches, "text", _CHUNK_BYTES):
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(), encoder.value.encode(chunk["text"]).lists()
        ):
            yield encode_record(doc_id, token_ids), len(token_ids)


def _write_files(
    encoder: Broadcast, folder: str, file_bytes: int, batches: Batches
) -> Batches:
    file_system, path = resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    records = _encode_records(encoder, batches)
    for file_number, first_record in enumerate(records):
        name = f"part-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex[:12]}"
        index, offset, total_tokens = bytearray(), 0, 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}.records", buffer_size=_CHUNK_BYTES
        ) as stream:
            for record, n_tokens in chain([first_record], records):
                stream.write(record)
                index += np.array(
                    (offset, len(record), n_tokens), INDEX_ENTRY
                ).tobytes()
                offset, total_tokens = offset + len(record), total_tokens + n_tokens
                if offset + len(index) >= file_bytes:
                    break
        with file_system.open_output_stream(f"{path}/{name}.index") as stream:
            stream.write(index)
        yield pa.record_batch(
            {
                "task": np.int32([partition_id]),
                "number": np.int32([file_number]),
                "name": [name],
                "n_records": [len(index) // INDEX_ENTRY.itemsize],
                "n_tokens": [total_tokens],
            }
        )


def _data_folder(spark: SparkSession, location: str) -> str:
    return HadoopFileSystem(spark, location).qualified(f"{location}/data")


def write_records(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize documents and write one record per row, in ascending `doc_id` order, to a new location.

    A null or empty text encodes to `end_id` only. Null ids sort first, and ties on id are broken by the text hash.
    Other columns are ignored, and empty input produces an empty manifest. Files roll over after the record that
    reaches `file_bytes`. The location must be on a file system accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    write_partition = partial(
        _write_files, encoder, _data_folder(spark, location), file_bytes
    )
    map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{location}/manifest"
    )


def _files(spark: SparkSession, location: str) -> DataFrame:
    """Return the manifest's files with their global token offsets, repartitioned for parallel reads."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    with_offsets = (
        prepare_sliced_groups(manifest, [], ["task", "number"])
        .running_sum("end", F.col("n_tokens"))
        .rows
    )
    return with_offsets.selectExpr(
        "name", "n_records", "end - n_tokens AS start"
    ).repartition(get_shuffle_partitions(spark))


def _read_indexes(folder: str, files: Batches) -> Batches:
    file_system, path = resolve_file_system(folder)
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        with file_system.open_input_stream(f"{path}/{file['name']}.index") as stream:
            content = stream.read()
        if len(content) != file["n_records"] * INDEX_ENTRY.itemsize:
            raise CorruptRecordError(
                f"the index of {file['name']} does not have its stated length"
            )
        index = np.frombuffer(content, INDEX_ENTRY)
        yield pa.record_batch(
            {
                "name": pa.repeat(file["name"], len(index)),
                "offset": index["offset"],
                "size": index["size"],
                "start": file["start"]
                + np.cumsum(index["n_tokens"])
                - index["n_tokens"],
            }
        )


def _chunk_entries(entries: Iterable[IndexEntry]) -> Iterator[list[IndexEntry]]:
    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += entry[2]
        if buffer_bytes >= _CHUNK_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def _fetch_records(folder: str, entries: Batches) -> Batches:
    """Read the records referenced by index entries, preserving entry order. Each file is opened once per chunk."""
    file_system, path = resolve_file_system(folder)
    for chunk in _chunk_entries(
        chain.from_iterable(zip(*batch.to_pydict().values()) for batch in entries)
    ):
        positions_by_file: dict[str, list[int]] = {}
        for position, entry in enumerate(chunk):
            positions_by_file.setdefault(entry[0], []).append(position)
        doc_ids, token_ids = [None] * len(chunk), [None] * len(chunk)
        for name, positions in positions_by_file.items():
            with file_system.open_input_file(f"{path}/{name}.records") as file:
                for position in positions:
                    _, offset, size, _ = chunk[position]
                    doc_ids[position], token_ids[position] = decode_record(
                        file.read_at(size, offset)
                    )
        token_counts = np.array([len(tokens) for tokens in token_ids])
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": [start for *_, start in chunk],
                "n_tokens": token_counts,
                "ids": to_binary_column(
                    np.concatenate(token_ids, dtype="<u4"), token_counts
                ),
            }
        )


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read each record file sequentially. A corrupt record fails the job.

    Returns:
        One row per record: `doc_id`, `start` (the token count of all preceding records), `n_tokens`, and `ids` as
        little-endian unsigned 32-bit integers.
    """
    folder = _data_folder(spark, location)
    return map_batches(
        _files(spark, location),
        lambda files: _fetch_records(folder, _read_indexes(folder, files)),
        _RECORDS_SCHEMA,
    )


def read_shuffled(spark: SparkSession, location: str, seed: int) -> DataFrame:
    """Return the rows of `read_records` in a seeded random order. Only the index entries are sorted."""
    folder = _data_folder(spark, location)
    entries = map_batches(
        _files(spark, location), partial(_read_indexes, folder), _ENTRIES_SCHEMA
    )
    sort_keys = [F.xxhash64("start", F.lit(seed)), F.col("start")]
    shuffled = entries.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(shuffled, partial(_fetch_records, folder), _RECORDS_SCHEMA)
