"""Empty-input tests. Iterative, machine learning and streaming jobs must handle this case explicitly."""

import pytest

from tunetable.cli import QUERIES

PACKAGES = ("discovery", "learning", "streaming")
ITERATIVE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2] in PACKAGES
]


@pytest.mark.parametrize("name", ITERATIVE_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name, rows",
    [
        ("ingest_catalog", 7),
        ("audit_catalog_constraints", 21),
        ("catalog_average_features", 1),
    ],
)
def test_reports_return_zero_counts_for_empty_input(spark, empty_dir, name, rows):
    assert [row[-1] for row in QUERIES[name](spark, empty_dir).collect()] == [0] * rows
