"""Tests that encoding and packing use little memory beyond the word cache. All texts are synthetic."""

import random
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa

from tests.llm.corpus import random_text, token_ids, vocabulary_path
from tunetable.llm import packing
from tunetable.llm.tokens import TokenEncoder


def new_encoder() -> TokenEncoder:
    return TokenEncoder(Path(vocabulary_path()).read_text(encoding="utf-8"))


def test_cache_miss_does_not_copy_cache():
    encoder = new_encoder()
    for start in range(0, 120_000, 20_000):
        encoder.encode(
            pa.array([" ".join(f"w{i}" for i in range(start, start + 20_000))])
        )
    text = "w119999 unseen w0 w60000 unseen"
    tracemalloc.start()
    try:
        ids = encoder.encode(pa.array([text]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.values.tolist() == token_ids(text)
    assert peak_bytes < 200_000


def test_packed_pool_is_emitted_in_small_batches():
    text = random_text(random.Random(1), 2000)
    num_rows = 300
    pool = pa.record_batch(
        {
            "pool": [0] * num_rows,
            "doc_id": range(num_rows),
            "text": [text] * num_rows,
            "copy": [0] * num_rows,
        }
    )
    broadcast_encoder = SimpleNamespace(value=new_encoder())
    batches = list(
        packing._pack_pools(
            broadcast_encoder, packing.TIERS, 8, 2 * packing.POOL_BYTES, [pool]
        )
    )
    assert sum(
        len(ids) for batch in batches for ids in batch["ids"].to_pylist()
    ) == 4 * num_rows * len(token_ids(text))
    assert max(batch.nbytes for batch in batches) < 2_200_000
