"""Test the distributed Katz backoff model against a recursive, dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpus import documents, edge_case_rows, random_text, split_words
from tests.support import records, collect_sorted
from tunetable.llm.katz import KatzModel, train_katz
from tunetable.llm.ngrams import good_turing_discounts

# Both boundary tokens contain a space, so they cannot collide with real words.
START, END = "< start", "end >"


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def train_reference_model(texts: list[str | None], order: int, limit: int = 5):
    ngram_counts = defaultdict(Counter)
    for text in texts:
        for *history, word in extract_ngrams(text, order):
            for start in range(order):
                ngram_counts[tuple(history[start:])][word] += 1
    count_of_counts = Counter(
        (len(history), count)
        for history, counts in ngram_counts.items()
        for count in counts.values()
    )

    @cache
    def get_discount(history_len: int, count: int) -> float:
        if count > limit or not count_of_counts[history_len, 1]:
            return 1.0
        cutoff_ratio = (
            (limit + 1)
            * count_of_counts[history_len, limit + 1]
            / count_of_counts[history_len, 1]
        )
        good_turing_count = (
            (count + 1)
            * count_of_counts[history_len, count + 1]
            / count_of_counts[history_len, count]
        )
        factor = (
            (good_turing_count / count - cutoff_ratio) / (1 - cutoff_ratio)
            if cutoff_ratio != 1
            else 1.0
        )
        return factor if 0 < factor < 1 else 1.0

    @cache
    def get_observed_probs(history: tuple) -> dict[str, float]:
        discounted = {
            word: count * get_discount(len(history), count)
            for word, count in ngram_counts[history].items()
        }
        total = ngram_counts[history].total() + (discounted == ngram_counts[history])
        return {word: count / total for word, count in discounted.items()}

    @cache
    def get_backoff_weight(history: tuple) -> float:
        lower_order_mass = (
            math.fsum(
                get_probability(history[1:], word)
                for word in get_observed_probs(history)
            )
            if history
            else 0
        )
        return (1 - math.fsum(get_observed_probs(history).values())) / (
            1 - lower_order_mass
        )

    def get_probability(history: tuple, word: str) -> float:
        if word in get_observed_probs(history):
            return get_observed_probs(history)[word]
        return get_backoff_weight(history) * (
            get_probability(history[1:], word) if history else 1
        )

    return get_probability, ngram_counts[()]


def make_corpus(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = (
        f"{random_text(rng, rng.randrange(60))} {'ba de ' * (n % 4)}fixed phrase"
        for n in range(num_docs)
    )
    return list(enumerate(texts, seed * 1000))


def assert_scores_match_reference(
    model: KatzModel, spark, train_rows: list[tuple], eval_rows: list[tuple]
) -> None:
    order = model.settings.order
    get_probability, unigram_counts = train_reference_model(
        [row[1] for row in train_rows], order
    )
    expected, total = [], unigram_counts.total()
    for doc_id, text, *_ in eval_rows:
        ngrams = extract_ngrams(text, order)
        num_in_vocab = sum(unigram_counts[ngram[-1]] > 0 for ngram in ngrams)
        unigram_score = sum(
            math.log10(
                (unigram_counts[ngram[-1]] + 1) / (total + len(unigram_counts) + 1)
            )
            for ngram in ngrams
        )
        score = sum(
            math.log10(get_probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        expected.append(
            (str(doc_id), len(ngrams), num_in_vocab, total, unigram_score, score)
        )
    actual = sorted(
        (str(doc_id), *metrics)
        for doc_id, *metrics, _ in collect_sorted(
            model.score(documents(spark, eval_rows))
        )
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected)):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-8, abs=1e-7
        )


@pytest.mark.parametrize(
    "options",
    [
        {"order": 2, "coded_words": 0},
        {"order": 3},
        {"order": 4, "coded_words": 30, "cell_tokens": 400},
    ],
    ids=["bigrams without a codebook", "trigrams", "split cells and relays"],
)
def test_scores_match_reference_model(spark, location, options, monkeypatch):
    monkeypatch.setattr("tunetable.llm.katz.FAN_OUT", 4)
    train_rows = make_corpus(1, 250)
    train_katz(documents(spark, train_rows), location, **options)
    assert_scores_match_reference(
        KatzModel(spark, location),
        spark,
        train_rows,
        train_rows[:30] + make_corpus(2, 60),
    )


def test_training_and_scoring_handle_edge_case_rows(spark, location):
    model = train_katz(
        documents(spark, edge_case_rows()),
        location,
        coded_words=1000,
        cell_tokens=100_000,
    )
    assert_scores_match_reference(
        model, spark, edge_case_rows(), edge_case_rows() + make_corpus(3, 5)
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_conditional_probabilities_sum_to_one(spark, location):
    """Recover P(word | history) from each document score by dividing out the other n-grams' reference probabilities."""
    rng = random.Random(4)
    train_rows = [
        (n, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(30)))
        for n in range(60)
    ]
    get_probability, unigram_counts = train_reference_model(
        [text for _, text in train_rows], 3
    )
    histories = [("w1", "w1"), ("w1", "w7"), ("new", "w2"), ("new", "new")]
    words = [*unigram_counts.keys() - {END}, "new"]
    texts = [
        " ".join([*history, word]) for history in histories for word in ["", *words]
    ]
    model = train_katz(
        documents(spark, train_rows), location, coded_words=20, cell_tokens=300
    )
    scores = dict(
        collect_sorted(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    mass_by_history = Counter()
    for doc_id, text in enumerate(texts):
        ngrams = extract_ngrams(text, 3)
        other_ngrams_prob = math.prod(
            get_probability(ngram[:-1], ngram[-1]) for ngram in ngrams[:2] + ngrams[3:]
        )
        mass_by_history[ngrams[2][:2]] += 10 ** scores[doc_id] / other_ngrams_prob
    assert list(mass_by_history.values()) == pytest.approx(
        [1.0] * len(histories), abs=1e-7
    )


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark, location):
    (row,) = records(
        train_katz(documents(spark, []), location).score(
            documents(spark, [(1, "two words")])
        )
    )
    assert list(row.values()) == [1, 3, 0, 0, 0.0, 0.0, 1.0]


def test_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 43}
    discounts = good_turing_discounts(count_of_counts, 5)
    assert sum(
        (1 - discounts[count]) * count * num_ngrams
        for count, num_ngrams in count_of_counts.items()
    ) == pytest.approx(1000)
