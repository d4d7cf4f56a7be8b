"""Judging crawled URLs by block and allow lists as they stood at fetch time, with built-in functions only.

A list is a log of dated entries with the columns

- `pattern`: a domain, which covers its subdomains, and optionally a path, which covers everything below it;
- `action`: `block`, `allow`, or `remove`, which takes the pattern off the list;
- `listed_at`: when the entry takes effect, or null for "always";
- `expires_at`: when it lapses by itself, or null for "never".

Patterns and URLs are compared without scheme, user, port, query, fragment, empty path segments, percent-encoding and
the case of the host.

Entries become validity intervals. The as-of join puts the intervals and the captures of a rule on one timeline and
carries the latest interval forward, so a rule costs the sum of its intervals and captures and not their product. The
timelines are cut into slices of equal size, which spreads a much-fetched host over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.llm.documents import unique_column_name
from tunetable.llm.tasks import checkpoint
from tunetable.operators.joins import lookup, union_all
from tunetable.operators.ordering import prepare_ordered_groups, prepare_sliced_groups

# Of entries for one pattern at one instant, the action that comes last here counts.
ACTIONS = ["remove", "allow", "block"]

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    path = F.replace(F.regexp_extract(url, _URL_PATTERN, 2), F.lit("+"), F.lit("%2B"))
    return F.array_remove(F.split(F.coalesce(F.try_url_decode(path), path), "/"), "")


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _to_epoch_micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def _build_intervals(entries: DataFrame) -> DataFrame:
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    changes = entries.select(
        _build_rule_key(labels, segments).alias("rule"),
        F.size(labels).alias("host_depth"),
        F.size(segments).alias("path_depth"),
        F.coalesce(_to_epoch_micros("listed_at"), F.lit(_EARLIEST)).alias("since"),
        F.struct(
            F.array_position(F.lit(ACTIONS), F.col("action")).alias("precedence"),
            F.coalesce(_to_epoch_micros("expires_at"), F.lit(_LATEST)).alias("expiry"),
            "action",
        ).alias("entry"),
    ).filter("host_depth > 0 AND entry.precedence > 0")
    simultaneous = changes.groupBy("rule", "host_depth", "path_depth", "since")
    settled = checkpoint(simultaneous.agg(F.max("entry").alias("entry")))
    followed = (
        prepare_ordered_groups(settled, ["rule"], [F.desc("since")])
        .previous("superseded", "since")
        .rows
    )
    intervals = followed.selectExpr(
        "rule",
        "host_depth",
        "path_depth",
        "entry.action",
        "since",
        "least(superseded, entry.expiry) AS until",
    )
    return intervals.filter("action != 'remove' AND since < until")


def _validity_columns() -> list[Column]:
    return [
        F.timestamp_micros(F.nullif("since", F.lit(_EARLIEST))).alias("valid_from"),
        F.timestamp_micros(F.nullif("until", F.lit(_LATEST))).alias("valid_to"),
    ]


def get_validity_intervals(entries: DataFrame) -> DataFrame:
    """The `rule`, `action`, `valid_from` (inclusive) and `valid_to` (exclusive) of each entry that was ever in force.

    An entry ends when it expires or when the next entry for its pattern begins; an open end is null. Of simultaneous
    entries, `block` beats `allow`, that beats `remove`, and then the later expiry wins. Entries without a host or
    with an unknown action are ignored.
    """
    return _build_intervals(entries).select("rule", "action", *_validity_columns())


def _explode_candidate_rules(
    fetches: DataFrame, host_depth: int, path_depth: int
) -> DataFrame:
    """A row for each rule that would cover a URL, of those no deeper than the deepest on the list."""
    parts = fetches.withColumns(
        {"labels": _host_labels(F.col("url")), "segments": _path_segments(F.col("url"))}
    )
    suffixes = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(host_depth)))
    prefixes = F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(path_depth)))
    cut = parts.filter("size(labels) > 0").withColumns(
        {"suffix": F.explode(suffixes), "prefix": F.explode(prefixes)}
    )
    rule = _build_rule_key(
        F.slice("labels", -F.col("suffix"), "suffix"), F.slice("segments", 1, "prefix")
    )
    return cut.select(*fetches.columns, rule.alias("rule"))


def _join_intervals_as_of(asked: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join: each `url` and `fetched` with the interval of its `rule` that holds at that instant, if any."""
    lifetimes = intervals.groupBy("rule").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    listed = lookup(asked, lifetimes, "rule").filter(
        "since <= fetched AND fetched < until"
    )
    interval = F.struct("since", "until", "action", "host_depth", "path_depth")
    starts = intervals.select(
        "rule", F.col("since").alias("time"), interval.alias("begun")
    )
    timeline = union_all(
        [starts, listed.selectExpr("rule", "fetched AS time", "url").distinct()]
    )
    # An interval has no URL, and so comes before the captures of its first instant.
    ordered = prepare_sliced_groups(
        timeline, ["rule"], ["time", F.asc_nulls_first("url")]
    )
    carried = ordered.running_max("latest", F.col("begun")).rows.filter(
        "url IS NOT NULL AND time < latest.until"
    )
    return carried.selectExpr("url", "time AS fetched", "rule", "latest.*")


def _find_most_specific_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """The most specific interval in force for each distinct `url` and `fetched` that has one."""
    fetches = captures.select(
        "url", _to_epoch_micros("fetched_at").alias("fetched")
    ).dropna()
    host_depth, path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    in_force = _join_intervals_as_of(
        _explode_candidate_rules(fetches, host_depth or 1, path_depth or 0), intervals
    )
    most_specific = F.max(
        F.struct("host_depth", "path_depth", "rule", "action", *_validity_columns())
    )
    return in_force.groupBy("url", "fetched").agg(most_specific.alias("interval"))


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge each row of `url` and `fetched_at` by the entries that were in force at that instant.

    Of the rules that cover a URL, the one with the longest host decides, and then the one with the longest path. A
    row with a null time, or with a null or hostless URL, meets no rule. Every row is returned, repeats included.

    Returns:
        The captures with the deciding `rule`, its `action`, `valid_from` and `valid_to` (all null if there is none)
        and `blocked`. Columns that already have these names are replaced.
    """
    added = ["rule", "action", "valid_from", "valid_to"]
    name = unique_column_name(captures, "verdict")
    verdict = F.col(name)
    verdicts = _find_most_specific_rules(
        captures, checkpoint(_build_intervals(entries))
    ).select(F.struct("*").alias(name))
    is_same_fetch = (F.col("url") == verdict["url"]) & (
        _to_epoch_micros("fetched_at") == verdict["fetched"]
    )
    judged = captures.join(checkpoint(verdicts), is_same_fetch, "left")
    judged = judged.withColumns(
        {column: verdict["interval"][column] for column in added}
    ).drop(name)
    return judged.withColumn("blocked", F.col("action").eqNullSafe("block"))


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures that `judge_captures` does not find blocked, with their columns unchanged."""
    wrapped = captures.select("url", "fetched_at", F.struct("*").alias("row"))
    return classify_captures(wrapped, entries).filter("NOT blocked").select("row.*")
