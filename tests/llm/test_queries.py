"""Tests for the predefined jobs and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    brute_force_clusters,
    documents,
    edge_case_rows,
    shingle_counts,
    token_ids,
    split_words,
)
from tests.support import assert_matches_sql, make_df, records, collect_sorted
from tunetable.llm import queries, sql
from tunetable.llm.tasks import checkpoint


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        collect_sorted(
            queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_dir, texts
):
    scores = records(queries.language_model_scores(spark, small_dir))
    assert {row["doc_id"]: row["held_out"] for row in scores} == {
        doc_id: get_fold(doc_id, 7) == 2 for doc_id in texts
    }
    num_train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in texts.items()
        if get_fold(doc_id, 7) != 2
    )
    assert {row["train_tokens"] for row in scores} == {num_train_tokens}
    assert (
        sum(row["score"] - row["base_score"] for row in scores if row["held_out"]) > 0
    )


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores_df = queries.quality_scores(spark, sample_dir)
    confusion = Counter(
        collect_sorted(
            scores_df.join(labels_df, "doc_id").filter("held_out"),
            "quality",
            "predicted",
        )
    )
    assert (
        confusion[1, 1] >= 30 * confusion[1, 0]
        and confusion[0, 0] >= 9 * confusion[0, 1]
        and confusion[0, 0]
    )
    train_labels_df = labels_df.join(
        scores_df.filter("NOT held_out"), "doc_id", "left_semi"
    ).filter("quality = 1")
    expected_df = queries.quality_model(docs_df, train_labels_df).classify(docs_df)
    assert collect_sorted(expected_df, "doc_id", "score") == collect_sorted(
        scores_df, "doc_id", "score"
    )


def test_packed_pieces_have_valid_checksums_and_minimal_padding(
    spark, small_dir, texts
):
    sequence_lengths = Counter()
    for piece in records(queries.packed_pieces(spark, small_dir)):
        assert piece["ids_crc32"] == checksum(
            token_ids(texts[piece["doc_id"]])[piece["start"] :][: piece["length"]]
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sequence_lengths.total() == sum(
        len(token_ids(text)) for text in texts.values()
    )
    assert (
        sum(length not in (512, 1024, 2048) for length in sequence_lengths.values())
        <= 1
    )


def test_record_digests(spark, small_dir, texts):
    ids = [token_ids(text) for text in texts.values()]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = list(zip(texts, starts, map(len, ids), map(checksum, ids)))
    assert collect_sorted(queries.token_record_digests(spark, small_dir)) == expected


def test_adding_shard_moves_rows_only_to_new_shard(spark, small_dir, texts):
    placements = records(queries.shard_placements(spark, small_dir))
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    digests = {
        doc_id: (len(content) + 8, zlib.crc32(content))
        for doc_id, content in contents.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in placements
    } == digests
    assert {
        row["grown_shard"] for row in placements if row["grown_shard"] != row["shard"]
    } == {24}


def test_mixture_targets_match_reference_sql(spark, sample_dir):
    plan_df = queries.mixture_plan(spark, sample_dir)
    assert_matches_sql(
        plan_df.select("doc_id", "size", "source_size", "target"),
        sample_dir,
        sql.MIXTURE_TARGETS,
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, small_dir):
    outputs = [queries.read_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint(stage(spark, outputs[-1], small_dir)))
    raw_df, filtered_df, deduplicated_df, mixed_df, pieces_df = outputs
    assert (
        raw_df.schema == filtered_df.schema == deduplicated_df.schema == mixed_df.schema
    )

    labels_df = queries.read_table(spark, small_dir, "labels")
    assert collect_sorted(
        labels_df.join(filtered_df, "doc_id", "left_semi")
    ) == collect_sorted(labels_df.filter("quality = 1"))
    rows = collect_sorted(filtered_df, "doc_id", "text")
    canonical_ids = {
        (canonical_id,)
        for _, canonical_id, _ in brute_force_clusters(
            rows, [shingle_counts(text) for _, text in rows]
        )
    }
    assert collect_sorted(deduplicated_df, "doc_id") == sorted(canonical_ids) and len(
        canonical_ids
    ) < len(rows)
    copy_counts = Counter(collect_sorted(mixed_df, "doc_id"))
    assert copy_counts.keys() <= canonical_ids and set(copy_counts.values()) == {1, 2}
    token_counts = dict(
        collect_sorted(pieces_df.groupBy("doc_id").agg(F.sum("length")))
    )
    assert token_counts == {
        doc_id: copy_counts[doc_id,] * len(token_ids(text))
        for doc_id, text in rows
        if copy_counts[doc_id,]
    }


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    docs_df = documents(spark, rows) if rows else make_df(spark, DOCUMENTS_SCHEMA, [])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", [(None, 1), (9001, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_doc_ids = {
        doc_id
        for (doc_id,) in collect_sorted(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    }
    assert packed_doc_ids == {row[0] for row in rows if split_words(row[1])}
