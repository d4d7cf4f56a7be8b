"""Readers for playlist and audio-feature exports.

Each export is a JSON file, loaded as a row of `run_id`, `file_name` and `body`. Bodies are parsed as variants and cast
to declared schemas with string leaf fields, so a type mismatch affects only that value: a number in place of an
object is read as null, and a non-numeric string in place of a number is left for validation to report.
In string fields, numbers keep their original formatting, and objects and arrays are read as JSON text.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.operators.ordering import OrderedGroups, prepare_sliced_groups
from tunetable.session import configure, ensure_parallelism
from tunetable.sources.scratch import materialize

ARTIST_SCHEMA = "struct<id: string, name: string, popularity: string, followers: struct<total: string>>"
ALBUM_SCHEMA = f"struct<id: string, name: string, release_date: string, album_type: string, artists: array<{ARTIST_SCHEMA}>>"
TRACK_SCHEMA = (
    "struct<id: string, name: string, duration_ms: string, explicit: string, popularity: string, "
    f"artists: array<{ARTIST_SCHEMA}>, album: {ALBUM_SCHEMA}>"
)
ITEM_SCHEMA = (
    f"struct<added_at: variant, added_by: struct<id: string>, track: {TRACK_SCHEMA}>"
)
PLAYLIST_SCHEMA = (
    "struct<id: string, name: string, owner: struct<id: string>, snapshot_id: string, "
    f"tracks: struct<items: array<{ITEM_SCHEMA}>>>"
)
FEATURES_SCHEMA = (
    "struct<id: string, danceability: string, energy: string, valence: string, tempo: string, key: string, "
    "mode: string>"
)

MALFORMED = "malformed"

# Group 2 captures the next unquoted number that a JSON parser would reformat; group 1 captures the text before it.
_REFORMATTED_NUMBER_PATTERN = (
    r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,18}+(?![\d.eE]))*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)


def extract_run_id(file_name: Column) -> Column:
    """Extract the last number in a file name, or null. A date or time such as 2024-2-01 is one number, 20240201."""
    raw_run_id = F.regexp_extract(file_name, r"(\d+(?:[-_.:T]\d+)*)\D*\z", 1)
    return F.regexp_replace(
        F.regexp_replace(raw_run_id, r"\D(?=\d(?!\d))", "0"), r"\D", ""
    ).try_cast("bigint")


def as_export_rows(files: DataFrame) -> DataFrame:
    """Add `run_id`, `file_name` and `body` to a batch or streaming scan of the `binaryFile` source."""
    file_name = F.substring_index("path", "/", -1)
    return files.withColumns(
        {
            "run_id": extract_run_id(file_name),
            "file_name": file_name,
            "body": F.col("content").cast("string"),
        }
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("path", "content")
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `path` and `content` for zero-byte files, which Spark lists but produces no rows for."""
    files = _scan(spark, path)
    input_uris = files.inputFiles()
    if files.count() == len(input_uris):
        return files.filter("false")
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in input_uris]
    empty_files = spark.createDataFrame(pa.table({"path": paths})).exceptAll(
        files.select("path")
    )
    return empty_files.withColumn("content", F.lit(b""))


def sort_naturally(df: DataFrame, sort_col: str, *tiebreakers: str) -> OrderedGroups:
    """Order rows by `sort_col` with digit sequences compared numerically, then by its raw value and `tiebreakers`."""
    digit_counts = F.transform(
        F.regexp_extract_all(sort_col, F.lit(r"(\d+)")), lambda digits: F.length(digits)
    )
    width = df.agg(F.max(F.array_max(digit_counts))).first()[0] or 1
    padded = F.regexp_replace(
        F.regexp_replace(sort_col, r"\d+", "0" * width + "$0"),
        rf"0*(\d{{{width}}})",
        "$1",
    )
    return prepare_sliced_groups(df, [], [padded, sort_col, *tiebreakers])


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file, directory or glob as export rows, one per file.

    Runs follow the natural sort order of the paths (9 before 10). The numbers in the file names are used as run IDs if
    they strictly increase in that order; otherwise the files are numbered from 1.
    """
    files = as_export_rows(
        _scan(spark, path).unionByName(list_empty_files(spark, path))
    )
    file_numbers = files.select("path", F.coalesce("run_id", F.lit(-1)).alias("number"))
    ranked_paths = materialize(
        sort_naturally(file_numbers, "path")
        .previous("before", "number")
        .row_number("run_id")
        .rows
    )
    if not ranked_paths.filter("number <= coalesce(before, -1)").isEmpty():
        files = files.drop("run_id").join(ranked_paths, "path")
    return files.select("run_id", "file_name", "body")


def _parse(files: DataFrame, **fields: tuple[str, str]) -> DataFrame:
    """Parse each body once and extract the given (path, type) fields. All are null unless the body is strict JSON.

    Spark stops reading after the first JSON value. To reject trailing text, the body is parsed as the first
    element of an array whose second element must match a sentinel, the hash of the body.
    """
    configure(files.sparkSession)
    with_sentinel = ensure_parallelism(
        files.select("run_id", "body"), "run_id"
    ).withColumn("seal", F.xxhash64("body").cast("string"))
    body = F.regexp_replace("body", _REFORMATTED_NUMBER_PATTERN, '$1"$2"')
    parsed = with_sentinel.withColumn(
        "box",
        F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), "seal", F.lit("]"))),
    )
    is_strict_json = F.try_variant_get("box", "$[1]", "string") == F.col("seal")
    return parsed.select(
        "run_id",
        *[
            F.when(
                is_strict_json, F.try_variant_get("box", f"$[0]{path}", sql_type)
            ).alias(name)
            for name, (path, sql_type) in fields.items()
        ],
    )


def _detect_shape(*roots: str) -> Column:
    """Return a `shape` column with the name of the first non-null root column, or `MALFORMED` if all are null."""
    return F.coalesce(
        *[F.when(F.col(root).isNotNull(), root) for root in roots], F.lit(MALFORMED)
    ).alias("shape")


def explode_playlist_entries(files: DataFrame) -> DataFrame:
    """Explode playlist files into one row per item, keeping raw values.

    `shape` is single, wrapper or malformed. `playlist_index` and `position` are zero-based and count null elements.
    A file with no playlists or a playlist with no items still produces one row, with nulls for the missing indexes.
    `item_count` is null if the playlist has no items array.
    """
    roots = _parse(
        files,
        wrapper=(".playlists", f"array<{PLAYLIST_SCHEMA}>"),
        single=("", PLAYLIST_SCHEMA),
    )
    playlists = roots.select(
        "run_id",
        _detect_shape("wrapper", "single"),
        F.coalesce(
            "wrapper", F.when(F.col("single").isNotNull(), F.array("single"))
        ).alias("playlists"),
    ).select(
        "run_id",
        "shape",
        F.posexplode_outer("playlists").alias("playlist_index", "playlist"),
    )
    headers = playlists.selectExpr(
        "run_id",
        "shape",
        "playlist_index",
        "playlist.id AS playlist_id",
        "playlist.name AS playlist_name",
        "playlist.owner.id AS owner",
        "playlist.snapshot_id AS snapshot",
        "array_size(playlist.tracks.items) AS item_count",
        "playlist.tracks.items",
    )
    items = headers.select("*", F.posexplode_outer("items").alias("position", "item"))
    # Append a decimal point to integer epoch milliseconds, so that an eight-digit value is not parsed as a date.
    added_at = "string(item.added_at) || if(schema_of_variant(item.added_at) = 'BIGINT', '.', '') AS added_at"
    return items.selectExpr(
        "*", added_at, "item.added_by.id AS added_by", "item.track"
    ).drop("items", "item")


def explode_feature_entries(files: DataFrame) -> DataFrame:
    """Explode audio-feature files into one row per entry, keeping raw values.

    `shape` is array, wrapper or malformed. A file with no entries still produces one row, with a null `entry_index`.
    """
    roots = _parse(
        files,
        array=("", f"array<{FEATURES_SCHEMA}>"),
        wrapper=(".audio_features", f"array<{FEATURES_SCHEMA}>"),
    )
    return (
        roots.select(
            "run_id",
            _detect_shape("array", "wrapper"),
            F.coalesce("array", "wrapper").alias("entries"),
        )
        .select(
            "run_id",
            "shape",
            F.posexplode_outer("entries").alias("entry_index", "entry"),
        )
        .select("run_id", "shape", "entry_index", "entry.*")
    )
