"""Predefined jobs over a data directory containing the tables `documents`, `labels` and `embeddings`.

Intermediate models and files are written to the shared scratch directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.llm import bag_minhash, minhash, mixing, packing, records, sharding
from tunetable.llm.documents import join_lookup, select_texts
from tunetable.llm.embedding_duplicates import find_embedding_duplicates
from tunetable.llm.katz import train_katz
from tunetable.llm.quality import QualityModel, fit_quality_model
from tunetable.llm.tasks import checkpoint
from tunetable.session import configure
from tunetable.sources.scratch import new_scratch_path

MIXTURE = mixing.MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using BagMinHash over its multiset of five-word shingles."""
    return bag_minhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).classes()


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using MinHash over its set of five-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents")).classes()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz trigram model, holding out one seventh of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 7)
    scores = train_katz(
        docs.filter(~is_held_out), new_scratch_path(spark, "katz")
    ).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality classifier using only positive labels, holding out one fifth of them from the trusted set."""
    texts = select_texts(docs)
    trusted_ids = (
        labels.filter((F.col("quality") == 1) & ~_is_in_fold(0, 5))
        .select(F.col("doc_id").cast("long"))
        .distinct()
    )
    return fit_quality_model(
        join_lookup(texts, checkpoint(trusted_ids), "doc_id", "left_semi"), texts
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_model(docs, read_table(spark, data_dir, "labels")).classify(
        select_texts(docs)
    )
    return scored.select(
        "doc_id", _is_in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512, 1,024 and 2,048 tokens and return each piece's placement."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"))
    placement_cols = ["doc_tokens", "sequence_id", "offset", "tier", "step", "rank"]
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *placement_cols
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards in three regions, and report their shards after adding a 25th in a fourth region."""
    text_bytes = F.col("text").cast("binary")
    digests = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(
        F.col("doc_id"), sharding.build_uniform_tree(SHARDS + 1)
    )
    return sharding.assign_shards(
        digests, sharding.build_uniform_tree(SHARDS)
    ).withColumn("grown_shard", shard_after_resize)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links with cosine similarity of at least 0.9, and its connected component."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words `MIXTURE` samples from each document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids as binary records, then read them back and return offsets, lengths and checksums."""
    output_path = new_scratch_path(spark, "records")
    records.write_records(read_table(spark, data_dir, "documents"), output_path)
    stored_records = records.read_records(spark, output_path)
    return stored_records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
