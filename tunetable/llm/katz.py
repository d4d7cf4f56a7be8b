"""Distributed training and scoring for a Katz backoff language model (Katz, 1987).

    P(w | h) = d(c) * c / count(h)           if h w was seen c > 0 times
             = alpha(h) * P(w | shorter h)   otherwise

Here d is the Good-Turing discount, and the backoff weight alpha(h) makes the probabilities given h sum to exactly 1.
The mass discounted from unigrams is the probability of an out-of-vocabulary word. No n-grams are pruned.

A model is stored as three Parquet tables and a small settings file. `vocabulary` has one row per word. `counts` and
`backoffs` are partitioned by cell (see `ngrams`), with one block per cell holding its distinct n-grams or its backoff
weights. For scoring, tokens are shuffled to their cells, and a task loads one cell at a time with its backoff cells.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.llm import blocks, ngrams
from tunetable.llm.documents import add_row_key, select_texts
from tunetable.llm.ngrams import END, START, Cell, Layout, cell_order
from tunetable.llm.tasks import (
    SHUFFLE_CLEANUP_SETTINGS,
    Batches,
    checkpoint,
    chunks,
    resolve_file_system,
    map_batches,
    prepare_session,
)
from tunetable.llm.words import mix64
from tunetable.operators.joins import lookup, union_all
from tunetable.session import (
    session_settings,
    get_shuffle_partitions,
    ensure_parallelism,
)
from tunetable.sources.files import HadoopFileSystem

MAX_CODED_WORDS = 1_000_000
CELL_TOKENS = 500_000
FAN_OUT = 512

_TEXT_BYTES = 4 << 20
_BLOCK_BYTES = 4 << 20

# Costs (negative log10 probabilities) are summed in fixed point, so a score does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-28


@dataclass(frozen=True)
class KatzSettings:
    """Model metadata stored with the tables. `discounts[n - 1]` holds the factors for order n, indexed by count."""

    order: int
    train_tokens: int
    distinct_words: int
    unigram_total: int
    unknown_count: float
    discounts: list[list[float]]
    least_coded_count: int
    cell_tokens: int

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of words with the given counts."""
        adjusted_counts = counts - ngrams.discounted_mass(
            counts, np.array(self.discounts[0])
        )
        return (
            np.where(counts > 0, adjusted_counts, self.unknown_count)
            / self.unigram_total
        )

    def unigram_probability(self, count: Column) -> Column:
        """Return `unigram_probabilities` as a Spark column expression."""
        low_count_probs = self.unigram_probabilities(
            np.arange(len(self.discounts[0]))
        ).tolist()
        discounted_prob = F.when(
            count < len(low_count_probs), F.lit(low_count_probs)[count.cast("int")]
        )
        return discounted_prob.otherwise(count / self.unigram_total)


@dataclass(frozen=True)
class _ModelTables:
    """Executor-side reader for the model tables."""

    location: str
    settings: KatzSettings
    layout: Broadcast

    def _block(self, table: str, cell_id: int) -> bytes:
        fs, path = resolve_file_system(f"{self.location}/{table}/cell={cell_id}")
        rows = pq.read_table(
            path, columns=["block"], filesystem=fs, partitioning=None, use_threads=False
        )
        return rows["block"][0].as_py()

    def has(self, cell_id: int) -> bool:
        fs, path = resolve_file_system(f"{self.location}/counts")
        table_info, partition_info = fs.get_file_info([path, f"{path}/cell={cell_id}"])
        if table_info.type == pa.fs.FileType.NotFound:
            raise FileNotFoundError(
                f"this executor does not see the model at {self.location}"
            )
        return partition_info.type != pa.fs.FileType.NotFound

    def cell(self, cell_id: int) -> Cell:
        return Cell(
            blocks.unpack([self._block("counts", cell_id)]),
            np.array(self.settings.discounts[cell_order(cell_id) - 1]),
        )

    def log_backoffs(self, cell_id: int) -> np.ndarray:
        return np.frombuffer(
            zstandard.decompress(self._block("backoffs", cell_id)), "<f8"
        )

    def common_word_probabilities(
        self, codes: np.ndarray, if_rare: float
    ) -> np.ndarray:
        is_rare = self.layout.value.is_rare(codes)
        counts = self.layout.value.counts[np.where(is_rare, END, codes)]
        return np.where(is_rare, if_rare, self.settings.unigram_probabilities(counts))


def _group_by_cell(batches: Batches) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each cell id with its rows in chunks of bounded size. The blocks must be sorted by cell."""
    block_chunks = chunks(batches, "block", _BLOCK_BYTES, ["cell"])
    for cell_id, cell_chunks in groupby(
        block_chunks, lambda chunk: chunk["cell"][0].as_py()
    ):
        yield cell_id, (
            blocks.unpack(chunk["block"].to_pylist()) for chunk in cell_chunks
        )


def _rebalance_blocks(blocks_df: DataFrame) -> DataFrame:
    """Partition and sort blocks by `cell`. Rebalancing splits a skewed partition across several tasks."""
    return blocks_df.hint("rebalance", "cell").sortWithinPartitions("cell")


def _forward_blocks(layout: Broadcast, relays_passed: int, batches: Batches) -> Batches:
    for address, row_chunks in _group_by_cell(batches):
        for rows in row_chunks:
            yield blocks.partition_by_cell(
                rows,
                layout.value.addresses(rows[: cell_order(address) - 1], relays_passed),
            )


def _shuffle_to_cells(
    texts: DataFrame, emit_blocks: Callable[[Batches], Batches], layout: Broadcast
) -> DataFrame:
    blocks_df = map_batches(texts, emit_blocks, blocks.BLOCKS_SCHEMA)
    for stage in range(layout.value.relays):
        blocks_df = map_batches(
            _rebalance_blocks(blocks_df),
            partial(_forward_blocks, layout, stage + 1),
            blocks.BLOCKS_SCHEMA,
        )
    return blocks_df


def _count_words(batches: Batches) -> Batches:
    for chunk in chunks(batches, "text", _TEXT_BYTES):
        words, counts = np.unique(
            ngrams.tokenize_texts(chunk["text"]).values, return_counts=True
        )
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _count_ngrams(layout: Broadcast, order: int, batches: Batches) -> Batches:
    for chunk in chunks(batches, "text", _TEXT_BYTES):
        counts = ngrams.build_ngrams(
            layout.value.encode(ngrams.tokenize_texts(chunk["text"])),
            order,
            extra_columns=1,
        )
        for history_length in range(order - 1, 0, -1):
            counts = blocks.sum_by_key(counts[[*range(history_length), -2, -1]])
            yield blocks.partition_by_cell(
                counts, layout.value.addresses(counts[:history_length])
            )


def _merge_counts(max_discounted: int, batches: Batches) -> Batches:
    for cell_id, row_chunks in _group_by_cell(batches):
        counts = blocks.sum_by_key(next(row_chunks))
        for chunk in row_chunks:
            counts = blocks.sum_by_key(np.hstack([counts, chunk]))
        counts_of_counts = np.bincount(
            counts[-1][counts[-1] <= max_discounted + 1].view(np.int64)
        )
        row = blocks.partition_by_cell(counts, np.full(counts.shape[1], cell_id))
        yield row.append_column(
            "frequencies", pa.array([counts_of_counts], pa.list_(pa.int64()))
        )


def _extract_rare_continuations(tables: _ModelTables, batches: Batches) -> Batches:
    for cell_id in (
        cell_id for batch in batches for cell_id in batch["cell"].to_pylist()
    ):
        cell = tables.cell(cell_id)
        rare = np.flatnonzero(tables.layout.value.is_rare(cell.word))
        yield pa.record_batch(
            {
                "cell": np.full(len(rare), cell_id),
                "context": cell.context[rare],
                "word": cell.word[rare].view(np.int64),
            }
        )


def _normalise(tables: _ModelTables, batches: Batches) -> Batches:
    """Compute each history's backoff weight: the mass reserved for unseen words, divided by their lower-order mass."""
    for batch in batches:
        for cell_id, rare_masses in zip(batch["cell"].to_pylist(), batch["rare"]):
            cell = tables.cell(cell_id)
            backoff_id = ngrams.backoff_cell(cell_id)
            if backoff_id is None:
                backoff_probs = tables.common_word_probabilities(cell.word, if_rare=0.0)
            else:
                backoff_cell = tables.cell(backoff_id)
                backoff_probs = backoff_cell.probability[
                    backoff_cell.find(cell.history[:-1], cell.word)
                ]
            seen_mass = np.bincount(cell.context, backoff_probs)
            if rare_masses.is_valid:
                seen_mass[
                    rare_masses.values.field("context").to_numpy()
                ] += rare_masses.values.field("mass").to_numpy()
            weights = np.log10(cell.unseen_mass / (1 - seen_mass))
            yield pa.record_batch(
                {
                    "cell": [cell_id],
                    "block": [zstandard.compress(weights.astype("<f8").tobytes(), 1)],
                }
            )


def _log_probabilities(
    tables: _ModelTables, cell_id: int | None, history: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute log probabilities for one cell's tokens by recursive Katz backoff.

    Also return a mask of the tokens that back off to a rare unigram, whose log probability the caller must still
    add.
    """
    if cell_id is None or not len(word):
        return np.log10(
            tables.common_word_probabilities(word, if_rare=1.0)
        ), tables.layout.value.is_rare(word)
    if not tables.has(cell_id):
        return _log_probabilities(
            tables, ngrams.backoff_cell(cell_id), history[:-1], word
        )
    log_probs, unseen = _lookup_ngram_terms(tables, cell_id, history, word)
    pending = np.zeros(len(word), bool)
    lower_order, pending[unseen] = _log_probabilities(
        tables, ngrams.backoff_cell(cell_id), history[:-1, unseen], word[unseen]
    )
    log_probs[unseen] += lower_order
    return log_probs, pending


def _lookup_ngram_terms(
    tables: _ModelTables, cell_id: int, history: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's log probability (its history's log backoff weight if unseen) and the unseen indices."""
    cell = tables.cell(cell_id)
    indices = cell.find(history, word)
    log_terms = np.log10(cell.probability[indices])
    unseen = np.flatnonzero(indices < 0)
    context = cell.find_context(history[:, unseen])
    log_terms[unseen] = np.where(
        context < 0, 0.0, tables.log_backoffs(cell_id)[context]
    )
    return log_terms, unseen


def _emit_token_lookups(tables: _ModelTables, batches: Batches) -> Batches:
    layout = tables.layout.value
    order = tables.settings.order
    for chunk in chunks(batches, "text", _TEXT_BYTES):
        codes = layout.encode(ngrams.tokenize_texts(chunk["text"]))
        lookups = ngrams.build_ngrams(codes, order, extra_columns=1)
        lookups[-1] = np.repeat(chunk["key"].to_numpy(), codes.sizes).view(np.uint64)
        yield blocks.partition_by_cell(lookups, layout.addresses(lookups[: order - 1]))


def _score_tokens(tables: _ModelTables, buckets: int, batches: Batches) -> Batches:
    """Emit partial scores as (document key, `END`, summed cost) and (document key, rare word, pending count) rows."""
    for cell_id, row_chunks in _group_by_cell(batches):
        for lookups in row_chunks:
            word, key = lookups[-2:]
            log_probs, pending = _log_probabilities(tables, cell_id, lookups[:-2], word)
            costs = [
                key,
                np.full_like(key, END),
                np.rint(-log_probs / _FIXED_POINT_UNIT)
                .astype(np.int64)
                .view(np.uint64),
            ]
            pending_counts = [key[pending], word[pending], np.ones_like(key[pending])]
            scores = blocks.sum_by_key(np.hstack([costs, pending_counts]))
            # Hash ranges of consecutive ids to the same bucket so that its sorted ids compress well.
            yield blocks.partition_by_cell(
                scores,
                (mix64(scores[0] >> 8) % np.uint64(buckets)).view(np.int64),
                width=5,
            )


def _sum_partial_scores(batches: Batches) -> Batches:
    for _, row_chunks in _group_by_cell(batches):
        for scores in row_chunks:
            yield pa.record_batch(
                list(blocks.sum_by_key(scores).view(np.int64)),
                ["key", "word", "amount"],
            )


def _count_document_words(layout: Broadcast, batches: Batches) -> Batches:
    """Emit one row per document with its token count, common-word statistics and a list of its rare words."""
    for chunk in chunks(batches):
        codes = layout.value.encode(ngrams.tokenize_texts(chunk["text"]))
        is_rare = layout.value.is_rare(codes.values)
        counts = np.where(
            is_rare, 0, layout.value.counts[np.where(is_rare, END, codes.values)]
        )
        rare_offsets = np.concatenate(
            [[0], np.cumsum(codes.reduce(np.add, is_rare))]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_tokens": codes.sizes,
                "n_known": codes.reduce(np.add, counts > 0),
                "log_counts": codes.reduce(np.add, np.log10(counts + 1), np.float64),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, codes.values[is_rare].view(np.int64)
                ),
            }
        )


def _vocabulary(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("word long, count long").parquet(f"{location}/vocabulary")


def _broadcast_layout(vocabulary: DataFrame, settings: KatzSettings) -> Broadcast:
    is_common = (F.col("count") >= settings.least_coded_count) | (F.col("word") == END)
    common_words = (
        vocabulary.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words = common_words["word"].to_numpy().view(np.uint64)
    counts = common_words["count"].to_numpy()
    num_docs = counts[words == END].sum()
    layout = Layout(
        np.concatenate([np.uint64([START, END]), words[words != END]]),
        np.concatenate([[num_docs, num_docs], counts[words != END]]),
        max(1, math.ceil(settings.train_tokens / settings.cell_tokens)),
        settings.cell_tokens,
        FAN_OUT,
    )
    return prepare_session(vocabulary.sparkSession).sparkContext.broadcast(layout)


class KatzModel:
    """A Katz backoff model loaded from a location written by `train_katz`."""

    def __init__(self, spark: SparkSession, location: str):
        fs = HadoopFileSystem(spark, location)
        self.settings = KatzSettings(**json.loads(fs.read(f"{location}/settings.json")))
        self._vocabulary = _vocabulary(spark, location)
        self._tables = _ModelTables(
            fs.qualified(location),
            self.settings,
            _broadcast_layout(self._vocabulary, self.settings),
        )

    def _with_counts(self, df: DataFrame) -> DataFrame:
        return df.join(self._vocabulary, "word", "left").fillna({"count": 0})

    def _costs(self, texts: DataFrame) -> DataFrame:
        lookups = _shuffle_to_cells(
            texts, partial(_emit_token_lookups, self._tables), self._tables.layout
        )
        score_batches = partial(
            _score_tokens,
            self._tables,
            min(get_shuffle_partitions(texts.sparkSession), FAN_OUT),
        )
        score_blocks = _rebalance_blocks(
            map_batches(_rebalance_blocks(lookups), score_batches, blocks.BLOCKS_SCHEMA)
        )
        scores = checkpoint(
            map_batches(
                score_blocks, _sum_partial_scores, "key long, word long, amount long"
            )
        )
        word_cost = F.round(
            -F.log10(self.settings.unigram_probability(F.col("count")))
            / _FIXED_POINT_UNIT
        ).cast("long")
        rare_costs = self._with_counts(scores.filter(F.col("word") != END)).withColumn(
            "amount", F.col("amount") * word_cost
        )
        return union_all([scores.filter(F.col("word") == END), rare_costs]).selectExpr(
            "key", "amount AS cost"
        )

    def _word_figures(self, texts: DataFrame) -> DataFrame:
        schema = (
            "key long, n_tokens long, n_known long, log_counts double, rare array<long>"
        )
        doc_stats = checkpoint(
            map_batches(
                texts, partial(_count_document_words, self._tables.layout), schema
            )
        )
        rare_words = self._with_counts(
            doc_stats.select("key", F.explode("rare").alias("word"))
        )
        rare_stats = rare_words.selectExpr(
            "key", "least(count, 1) AS n_known", "log10(count + 1) AS log_counts"
        )
        return union_all([doc_stats.drop("rare"), rare_stats])

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document's full text, tokenized into ASCII-lowercased words followed by an end token.

        A null or empty text consists of only the end token. Every row is returned, including those with null or
        duplicate ids. Other columns are ignored, and empty input returns an empty result.

        Returns:
            One row per document: `doc_id`, `n_tokens`, `n_known` (the number of in-vocabulary tokens), `train_tokens`,
            `base_score` (the log10 probability under an add-one smoothed unigram baseline), `score` (the model's
            log10 probability, with each token's term accurate to at least eight decimals) and `perplexity`.
        """
        keyed_docs = add_row_key(select_texts(docs))
        settings = self.settings
        texts = ensure_parallelism(keyed_docs.distinct.select("key", "text"), "key")
        partials = union_all([self._word_figures(texts), self._costs(texts)])
        partials = partials.withColumn(
            "log_counts", F.col("log_counts").cast("decimal(28, 14)")
        )
        totals = partials.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in partials.drop("key").columns)
        )
        log_total = math.log10(settings.train_tokens + settings.distinct_words + 1)
        return lookup(keyed_docs.rows.select("key", "doc_id"), totals, "key").select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(settings.train_tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts").cast("double") - F.col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (-F.col("cost") * _FIXED_POINT_UNIT).alias("score"),
            F.pow(10.0, F.col("cost") * _FIXED_POINT_UNIT / F.col("n_tokens")).alias(
                "perplexity"
            ),
        )


def _fit_unigram_settings(
    vocabulary: DataFrame,
    order: int,
    max_discounted: int,
    coded_words: int,
    cell_tokens: int,
) -> KatzSettings:
    """Build settings with unigram discounts. The collect is small: N tokens have under sqrt(2 N) distinct counts."""
    counts_of_counts = dict(vocabulary.groupBy("count").agg(F.count("*")).collect())
    counts, num_words = (
        np.array(sorted(counts_of_counts.items(), reverse=True), np.int64)
        .reshape(-1, 2)
        .T
    )
    discounts = ngrams.good_turing_discounts(counts_of_counts, max_discounted)
    num_tokens = int(counts @ num_words)
    reserved_mass = float(ngrams.discounted_mass(counts, discounts) @ num_words)
    return KatzSettings(
        order=order,
        train_tokens=num_tokens,
        distinct_words=int(num_words.sum()),
        unigram_total=num_tokens + (reserved_mass == 0),
        unknown_count=reserved_mass or 1.0,
        discounts=[discounts.tolist()],
        least_coded_count=int(counts[np.cumsum(num_words) > coded_words].max(initial=0))
        + 1,
        cell_tokens=cell_tokens,
    )


def _write_cells(df: DataFrame, path: str) -> None:
    # Blocks are already compressed and all distinct, so Parquet compression and dictionary encoding would not help.
    options = {
        "compression": "none",
        "parquet.enable.dictionary": False,
        "parquet.column.statistics.enabled": False,
    }
    df.write.options(**options).partitionBy("cell").parquet(path)


def _compute_backoff_weights(
    cells: DataFrame, vocabulary: DataFrame, tables: _ModelTables
) -> DataFrame:
    num_partitions = get_shuffle_partitions(cells.sparkSession)
    bigram_cells = cells.filter(cell_order(F.col("cell")) == 2).repartition(
        num_partitions
    )
    continuations = map_batches(
        bigram_cells,
        partial(_extract_rare_continuations, tables),
        "cell long, context long, word long",
    )
    mass = F.sum(tables.settings.unigram_probability(F.col("count"))).alias("mass")
    # Force a sort-merge join: Spark estimates the continuations' size from the few input cells and would broadcast them.
    masses = (
        continuations.hint("merge")
        .join(vocabulary, "word")
        .groupBy("cell", "context")
        .agg(mass)
    )
    rare = (
        masses.groupBy("cell")
        .agg(F.collect_list(F.struct("context", "mass")).alias("rare"))
        .hint("merge")
    )
    return map_batches(
        cells.join(rare, "cell", "left").repartition(num_partitions),
        partial(_normalise, tables),
        blocks.BLOCKS_SCHEMA,
    )


def train_katz(
    docs: DataFrame,
    location: str,
    order: int = 3,
    max_discounted: int = 5,
    coded_words: int = MAX_CODED_WORDS,
    cell_tokens: int = CELL_TOKENS,
) -> KatzModel:
    """Train a model on all n-grams in `docs` and write it to a new location accessible to both Spark and PyArrow.

    A null or empty text consists of only the end token, and rows are not deduplicated. A model trained on empty input
    has an empty vocabulary and assigns every text probability 1. Task memory scales with distinct n-grams, not
    occurrences; the largest cell holds the continuations of the most frequent word.

    Args:
        order: Maximum n-gram length, at least 2.
        max_discounted: Highest count to discount. Higher counts are used unchanged.
        coded_words: Maximum number of common words to broadcast with their counts; the rest are looked up by join.
        cell_tokens: Target number of tokens per cell. Like `coded_words`, it affects performance but not scores.
    """
    if not 2 <= order <= ngrams.MAX_ORDER or max_discounted < 1:
        raise ValueError(
            f"the order must be from 2 to {ngrams.MAX_ORDER}, and max_discounted positive"
        )
    spark = docs.sparkSession
    fs = HadoopFileSystem(docs.sparkSession, location)
    texts = ensure_parallelism(select_texts(docs).select("text"))
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        word_counts = map_batches(texts, _count_words, "word long, count long")
        word_counts.groupBy("word").agg(F.sum("count").alias("count")).write.parquet(
            f"{location}/vocabulary"
        )
        vocabulary = _vocabulary(spark, location)
        settings = _fit_unigram_settings(
            vocabulary, order, max_discounted, coded_words, cell_tokens
        )
        layout = _broadcast_layout(vocabulary, settings)

        ngram_counts = _shuffle_to_cells(
            texts, partial(_count_ngrams, layout, order), layout
        )
        counts_by_cell = ngram_counts.repartition(
            get_shuffle_partitions(spark), "cell"
        ).sortWithinPartitions("cell")
        schema = f"{blocks.BLOCKS_SCHEMA}, frequencies array<long>"
        _write_cells(
            map_batches(counts_by_cell, partial(_merge_counts, max_discounted), schema),
            f"{location}/counts",
        )

        cells = checkpoint(
            spark.read.schema(schema).parquet(f"{location}/counts").drop("block")
        )
        exploded = cells.select(
            cell_order(F.col("cell")).alias("order"),
            F.posexplode("frequencies").alias("count", "ngrams"),
        )
        frequencies = exploded.groupBy("order", "count").sum("ngrams").collect()
        for n in range(2, order + 1):
            counts_of_counts = {
                count: num_ngrams
                for ngram_order, count, num_ngrams in frequencies
                if ngram_order == n
            }
            settings.discounts.append(
                ngrams.good_turing_discounts(counts_of_counts, max_discounted).tolist()
            )

        tables = _ModelTables(fs.qualified(location), settings, layout)
        _write_cells(
            _compute_backoff_weights(cells.select("cell"), vocabulary, tables),
            f"{location}/backoffs",
        )
    layout.destroy()
    fs.create(f"{location}/settings.json", json.dumps(asdict(settings)))
    return KatzModel(spark, location)
