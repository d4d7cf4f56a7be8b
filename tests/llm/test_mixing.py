"""Test that source targets match iterative budget redistribution and that systematic sampling meets them."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from tests.llm.corpus import documents, edge_case_rows, split_words
from tests.support import records, collect_sorted
from tunetable.llm.mixing import MixtureConfig, build_mix, plan_mix

MIXTURE = MixtureConfig((5, 2, 1), budget=1.5, max_epochs=2)


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(MIXTURE.weights),
        )
    )
    targets = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "😀", "￿", "", None], [12, 1, 4, 2, 6, 3, 1, 5], k=3000
    )
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "rows",
    [skewed_rows(), edge_case_rows() + [(1, "", "wordless")]],
    ids=["skewed", "odd"],
)
def test_sources_meet_targets_within_one_document(spark, rows):
    rows_by_source = defaultdict(list)
    targets = reference_targets(rows)
    for row in records(plan_mix(documents(spark, rows), MIXTURE)):
        rows_by_source[row["source"]].append(row)
    assert {
        source: len(source_rows) for source, source_rows in rows_by_source.items()
    } == Counter(row[2] for row in rows)
    for source, source_rows in rows_by_source.items():
        sizes = [row["size"] for row in source_rows]
        rate = targets[source] / max(sum(sizes), 1)
        assert abs(sum(row["taken"] for row in source_rows) - targets[source]) <= max(
            sizes
        )
        for row in source_rows:
            assert (row["source_size"], row["target"]) == pytest.approx(
                (sum(sizes), targets[source])
            )
            assert (
                row["copies"] in (math.floor(rate), math.ceil(rate))
                and row["taken"] == row["copies"] * row["size"]
            )


def test_systematic_sampling_uses_one_seeded_offset_across_slices(
    spark, every_group_is_large
):
    docs = documents(spark, [(size, "w " * size, "only") for size in range(1, 401)])
    plans = [
        collect_sorted(
            plan_mix(docs, MixtureConfig({"only": 1}, budget=0.37, seed=seed)),
            "size",
            "copies",
        )
        for seed in (0, 1)
    ]
    for plan in plans:
        deviations = [
            total - 0.37 * rank
            for rank, total in enumerate(accumulate(copies for _, copies in plan), 1)
        ]
        assert max(deviations) - min(deviations) < 1
    assert plans[0] != plans[1]
    assert (
        collect_sorted(
            plan_mix(docs.repartition(5), MixtureConfig({"only": 1}, budget=0.37)),
            "size",
            "copies",
        )
        == plans[0]
    )


def test_mix_upsamples_full_rows_up_to_max_epochs(spark):
    docs = documents(spark, edge_case_rows())
    mixed_df = build_mix(
        docs, MixtureConfig({"a": 1, None: 0.1, "absent": 5}, budget=10, max_epochs=3)
    )
    assert mixed_df.columns == docs.columns
    weighted_rows = [row for row in edge_case_rows() if row[2] in ("a", None)]
    assert Counter(collect_sorted(mixed_df, "doc_id", "text", "source")) == Counter(
        weighted_rows * 3
    )


def test_empty_input_returns_empty_mix(spark):
    assert build_mix(documents(spark, []), MIXTURE).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"a": -1})
