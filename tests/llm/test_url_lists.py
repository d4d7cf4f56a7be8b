"""Tests for the temporal URL filter. All hosts and list entries are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, make_df, collect_sorted, utc
from tunetable.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    get_validity_intervals,
)

ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp, expires_at timestamp"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(offset: float | None):
    return None if offset is None else utc("2024-01-01T00:00") + timedelta(offset)


def make_entries_df(spark, rows):
    return make_df(
        spark,
        ENTRIES_SCHEMA,
        [(*entry, day(start), day(expiry)) for *entry, start, expiry in rows],
    )


def test_validity_interval_ends_at_expiry_or_next_entry(spark):
    rows = [
        ("a.test", "block", 1, None),
        ("a.test", "block", 1, None),
        ("HTTP://A.test./", "remove", 3, None),
        ("a.test", "block", 5, 20),
        ("a.test", "allow", 7, 9),
        ("b.test", "allow", None, None),
        ("b.test", "block", None, 2),
        ("c.test", "block", 4, 4),
        *[
            (None, "block", 1, None),
            ("", "block", 1, None),
            ("a.test", "ban", 2, None),
            ("a.test", None, 2, None),
        ],
    ]
    assert collect_sorted(get_validity_intervals(make_entries_df(spark, rows))) == [
        ("a.test", "allow", day(7), day(9)),
        ("a.test", "block", day(1), day(3)),
        ("a.test", "block", day(5), day(7)),
        ("b.test", "block", None, day(2)),
    ]


def test_rules_match_subdomains_and_whole_path_segments(spark):
    rules = [
        ("bad.test", "block"),
        ("ok.bad.test", "allow"),
        ("good.test/ads", "block"),
        ("[::1]", "block"),
    ]
    expected = {
        "https://user:pw@WWW.Bad.Test.:8080/x?y#z": "bad.test",
        "bad.test": "bad.test",
        "https://notbad.test/": None,
        "https://bad.test.example/?u=http://me@bad.test/": None,
        "https://a.ok.bad.test/": "ok.bad.test",
        "https://good.test//%61ds/1": "good.test/ads",
        "https://good.test/adsl": None,
        "https://good.test/ads/%zz" + "/deep" * 20_000: "good.test/ads",
        "http://[::1]:80/": "[::1]",
        "": None,
        None: None,
    }
    entries_df = make_entries_df(spark, [(*rule, None, None) for rule in rules])
    classified_df = classify_captures(
        make_df(spark, CAPTURES_SCHEMA, [(url, day(0)) for url in expected]), entries_df
    )
    assert dict(collect_sorted(classified_df, "url", "rule")) == expected


@pytest.mark.parametrize("split", [False, True], ids=["usual", "split"])
def test_classification_matches_changelog_replay(spark, request, split):
    if split:
        request.getfixturevalue("every_group_is_large")
    rng = random.Random(1)
    most_specific_first = [
        "x.a.test/p",
        "x.a.test",
        "a.test/p/q",
        "a.test/p",
        "a.test",
        "b.test",
    ]
    changelog = [
        (
            rng.choice(most_specific_first),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + rng.randrange(6)]),
        )
        for start in rng.choices(range(40), k=90)
    ]
    urls = [
        f"{host}{path}"
        for host in ("a.test", "x.a.test", "b.test", "c.test")
        for path in ("", "/p", "/p/q")
    ]
    captures = [(url, time) for url in urls for time in range(-1, 45)]

    def classify_by_replay(url: str, time: int) -> tuple:
        for rule in (rule for rule in most_specific_first if f".{rule}/" in f".{url}/"):
            history = [
                (s, ACTIONS.index(a), 99 if e is None else e, a)
                for p, a, s, e in changelog
                if p == rule and s <= time
            ]
            *_, expiry, action = max(history, default=(0, "remove"))
            if action != "remove" and time < expiry:
                return rule, action == "block"
        return None, False

    captures_df = make_df(
        spark, CAPTURES_SCHEMA, [(url, day(time)) for url, time in captures]
    )
    classified_df = classify_captures(captures_df, make_entries_df(spark, changelog))
    expected = [
        (url, day(time), *classify_by_replay(url, time)) for url, time in captures
    ]
    assert_same_rows(
        collect_sorted(classified_df, "url", "fetched_at", "rule", "blocked"), expected
    )


def test_hot_rule_with_long_history_avoids_cartesian_product(spark):
    """A naive range join of this rule's captures and intervals would take 60 billion comparisons."""
    entries_df = spark.range(150_000).selectExpr(
        "'hot.test' AS pattern",
        "if(id % 2 = 0, 'block', 'allow') AS action",
        "timestamp_seconds(3 * id) AS listed_at",
        "timestamp_seconds(3 * id + 2) AS expires_at",
    )
    captures_df = spark.range(400_000).selectExpr(
        "id", "'hot.test/' || id AS url", "timestamp_seconds(id) AS fetched_at"
    )
    actions_df = (
        classify_captures(captures_df, entries_df)
        .selectExpr("id % 6", "action")
        .distinct()
    )
    assert dict(collect_sorted(actions_df)) == dict(
        enumerate(["block", "block", None, "allow", "allow", None])
    )


def test_preserves_duplicates_nulls_and_conflicting_columns(spark):
    rows = [
        ("a.test", day(1)),
        ("a.test", day(1)),
        ("a.test", None),
        (None, day(1)),
        ("b.test", day(1)),
    ] * 2
    captures_df = make_df(spark, CAPTURES_SCHEMA, rows).withColumns(
        {name: F.lit(7) for name in [*CONFLICTING_COLUMNS, "rule", "blocked"]}
    )
    entries_df = make_entries_df(spark, [("a.test", "block", 1, None)])
    assert (
        collect_sorted(classify_captures(captures_df, entries_df), "blocked")
        == [(False,)] * 6 + [(True,)] * 4
    )
    filtered_df = drop_blocked(captures_df, entries_df)
    assert (
        filtered_df.columns == captures_df.columns
        and collect_sorted(filtered_df, "rule", "blocked") == [(7, 7)] * 6
    )


def test_empty_tables(spark):
    assert classify_captures(
        make_df(spark, CAPTURES_SCHEMA, []),
        make_entries_df(spark, [("a.test", "block", 1, None)]),
    ).isEmpty()
    unmatched_df = classify_captures(
        make_df(spark, CAPTURES_SCHEMA, [("a.test", day(1))]),
        make_entries_df(spark, []),
    )
    assert collect_sorted(unmatched_df, "blocked") == [(False,)]
