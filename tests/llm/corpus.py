"""Small synthetic corpora and pure Python reference implementations of the operators."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "KEY_",
    "node",
    "size",
    "count",
    "copies",
    "content",
    "row",
    "pool",
    "score",
    "verdict",
    "a.b",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ön".split()
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words, with short words occurring most often."""
    words, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        ends_sentence = rng.random() < 0.1
        words.append(
            (word.capitalize() if starts_sentence else word) + "." * ends_sentence
        )
        starts_sentence = ends_sentence
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicate rows and ids, and extreme ids."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "b"),
        (9004, random_text(rng, 250_000), "a"),
        (9005, "z" * 20_000, "b"),
        (9006, duplicate_text, "a"),
        (9006, duplicate_text, "a"),
        (9006, random_text(rng, 12), "b"),
        (None, random_text(rng, 20), None),
        (None, duplicate_text, "c"),
        (None, None, None),
        (-(2**63), "ÉTÉ été İ Σ 中文 😀 é ́ \x00 <|endoftext|> It's 2024!", "c"),
        (2**63 - 1, "One", ""),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with three partitions and extra columns to expose name collisions."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS} | {
        "tags": F.create_map(F.lit("a"), F.lit(1))
    }
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(3, "text")
        .withColumns(extra_columns)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingle_counts(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (
        sum(min(count, right[key]) for key, count in left.items())
        if len(left) <= len(right)
        else None
    )
    if intersection_size is None:
        return jaccard(right, left)
    union_size = left.total() + right.total() - intersection_size
    return intersection_size / union_size if union_size else 1.0


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[list[int]]:
    """Return each node's connected component, including the node itself."""
    components = [[node] for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] + components[b]
            for node in merged:
                components[node] = merged
    return components


def min_doc_id(rows: list[tuple], indices: list[int]) -> int | None:
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)


def brute_force_clusters(
    rows: list[tuple], bags: list[Counter], threshold: float = 0.8
) -> list[tuple]:
    """Compare all pairs and return each row's id, the smallest id in its cluster and the cluster size."""
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if jaccard(bags[a], bags[b]) >= threshold
    ]
    return [
        (row[0], min_doc_id(rows, cluster), len(cluster))
        for row, cluster in zip(rows, reference_components(len(rows), edges))
    ]


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Tokenize the full text and append the EOS token id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
