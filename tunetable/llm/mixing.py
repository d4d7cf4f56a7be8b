"""Mixing sources to target weights by systematic sampling, with built-in functions only.

A source's documents lie end to end on a line, each as long as its expected number of copies. The line is shifted by
one random offset, and a document is emitted once for every integer that it covers. Each document so gets its
expectation rounded down or up, and exactly that expectation on average. As the documents lie in order of size, the
words taken from a source miss its target by less than its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.llm.documents import add_row_key
from tunetable.llm.tasks import checkpoint
from tunetable.llm.words import WORD_PATTERN
from tunetable.operators.joins import lookup
from tunetable.operators.ordering import prepare_sliced_groups

# Expected copies are summed as decimals, so that the line does not depend on how it is split over tasks.
_DECIMALS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix should hold.

    Attributes:
        weights: The weight of each source by name, 0 for the others. Or weights that are dealt to the sources in
            turn, in code point order with the null source last.
        budget: The words of the mix as a multiple of all words.
        max_epochs: The most that a source gives, as a multiple of its words. The others share the excess by weight.
        seed: Decides the offsets, and the order of documents of equal size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            value >= 0 for value in (*weights, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def _stratum_key(source: Column) -> Column:
    """A source as a value that is never null and sorts the null source last."""
    return F.struct(
        source.isNull().alias("is_null"), F.coalesce(source, F.lit("")).alias("name")
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = F.array(*(_stratum_key(F.lit(name).cast("string")) for name in weights))
        by_name = F.map_from_arrays(
            names, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(by_name, "stratum"), F.lit(0.0))
        )
    numbered = prepare_sliced_groups(sources, [], ["stratum"]).row_number("place").rows
    turn = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[turn]
    ).drop("place")


def _compute_targets(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Each stratum's `source_size` and `target`: its weight times one common level, but at most its cap.

    Sources reach their caps in the order of cap over weight. Capping those before any one source and sharing the rest
    of the budget gives a level that is never too high, and right for one of them, so the level is the highest.
    """
    sources = checkpoint(
        sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    )
    sources = _assign_weights(sources, mixture.weights).withColumn(
        "cap", F.col("source_size") * float(mixture.max_epochs)
    )
    positive = F.col("weight") > 0
    words, caps = sources.agg(
        F.sum("source_size"), F.sum(F.when(positive, F.col("cap")))
    ).first()
    last_capped_first = prepare_sliced_groups(
        sources.filter(positive), [], [-F.col("cap") / F.col("weight"), "stratum"]
    )
    uncapped = (
        last_capped_first.running_sum("weights", F.col("weight"))
        .running_sum("caps", F.col("cap"))
        .rows
    )
    shared = mixture.budget * (words or 0) - (caps or 0.0) + F.col("caps")
    level = uncapped.agg(F.max(shared / F.col("weights"))).first()[0] or 0.0
    return sources.select(
        "stratum",
        "source_size",
        F.least("cap", F.col("weight") * level).alias("target"),
    )


def _sample_documents(
    docs: DataFrame, key: Column, mixture: MixtureConfig
) -> DataFrame:
    source = F.col("source").cast("string")
    words = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    sizes = checkpoint(
        docs.select(
            key.alias("key"),
            source,
            _stratum_key(source).alias("stratum"),
            words.alias("size"),
        )
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast(
        f"decimal(20, {_DECIMALS})"
    )
    targets = checkpoint(_compute_targets(sizes, mixture).withColumn("expected", rate))
    order = ["size", F.xxhash64("key", F.lit(mixture.seed)), "key"]
    line = prepare_sliced_groups(
        lookup(sizes, targets, "stratum"), ["stratum"], order
    ).running_sum("end", F.col("expected"))
    draw = F.pmod(F.xxhash64("stratum", F.lit(mixture.seed)), F.lit(10**_DECIMALS))
    end = F.col("end") + draw * F.lit(Decimal(1).scaleb(-_DECIMALS))
    return line.rows.withColumn(
        "copies", (F.floor(end) - F.floor(end - F.col("expected"))).cast("long")
    )


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Decide how often a mix takes each row of `doc_id`, `text` and `source`.

    A null text has no words, the null source is a source, and a source without words gives nothing. Repeated rows
    and rows with null ids are sampled like all others. If the caps do not allow the budget, every weighted source gives
    its cap. Other columns are ignored, and no rows give no rows.

    Returns:
        A row per document: `doc_id`, `size` in words, its source's `source_size` and `target`, the words `taken`,
        `copies` and `source`.
    """
    return _sample_documents(docs, F.col("doc_id").cast("long"), mixture).selectExpr(
        "key AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def build_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """The mix itself: every row, with all its columns, as often as it is taken. See `plan_mix` for odd rows."""
    rows = add_row_key(docs)
    copies = (
        _sample_documents(rows.rows, F.col(rows.key), mixture)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    return rows.repeated(checkpoint(copies))
