"""Tests for the Pitman-Yor model against exact table count distributions and a sequential Gibbs sampler."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from fairdays.llm.language_model import PitmanYorConfig, score_documents
from fairdays.llm.seating import sample_table_counts
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    tokenize_on_whitespace,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

END = "\n"
FAST_MODEL = PitmanYorConfig(
    burn_in=1, samples=1, discounts=(0.6, 0.4), block_bytes=30_000
)


class ReferenceSampler:
    """Standard Chinese restaurant process Gibbs sampler.

    Tracks every table explicitly and reseats one customer (token occurrence) at a time.
    """

    def __init__(self, discount, parent, rng, dishes=None):
        self.discount = discount
        self.parent = parent
        self.chance = rng
        self.dishes = dishes
        self.tables = defaultdict(list)
        self.customers = 0
        self.open = 0

    def fresh(self, token):
        base_prob = self.parent.probability(token) if self.parent else 1 / self.dishes
        return (1 + self.discount * self.open) * base_prob

    def probability(self, token):
        discounted_count = sum(self.tables[token]) - self.discount * len(
            self.tables[token]
        )
        return (discounted_count + self.fresh(token)) / (1 + self.customers)

    def seat(self, token):
        sizes = self.tables[token]
        weights = [size - self.discount for size in sizes] + [self.fresh(token)]
        [table] = self.chance.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            self.open += 1
            if self.parent:
                self.parent.seat(token)
        sizes[table] += 1
        self.customers += 1

    def unseat(self, token):
        sizes = self.tables[token]
        [table] = self.chance.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.open -= 1
            if self.parent:
                self.parent.unseat(token)


def get_bigrams(text):
    return list(pairwise([END, *tokenize_on_whitespace(text), END]))


def compute_reference_scores(train_texts, eval_texts, sweeps):
    rng = random.Random(0)
    bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    parent = ReferenceSampler(
        0.4, None, rng, dishes=len({token for _, token in bigrams}) + 1
    )
    samplers = defaultdict(lambda: ReferenceSampler(0.6, parent, rng))
    mean_probs = Counter()
    for context, token in bigrams:
        samplers[context].seat(token)
    for sweep in range(-20, sweeps):
        for context, token in bigrams:
            samplers[context].unseat(token)
            samplers[context].seat(token)
        if sweep < 0:
            continue
        for context, token in {
            bigram for text in eval_texts for bigram in get_bigrams(text)
        }:
            mean_probs[context, token] += samplers[context].probability(token) / sweeps
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        for text in eval_texts
    ]


def make_markov_texts(count):
    """Yield texts from a Markov chain in which word n is often followed by word n + 1."""
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, 301)]
    for _ in range(count):
        words = rng.choices(range(300), weights)
        while len(words) < 40:
            use_successor = rng.random() < 0.4
            words += (
                [words[-1] + 1] if use_successor else rng.choices(range(300), weights)
            )
        yield " ".join(f"w{word}" for word in words)


@pytest.mark.parametrize("customers", [2, 9, 128, 129, 900])
@pytest.mark.parametrize(
    ("discount", "weight"), [(0.3, 0.05), (0.5, 4), (0.85, 30), (0.85, 5000)]
)
def test_sampled_table_counts_match_exact_distribution(customers, discount, weight):
    probs = np.ones(1)
    for num_seated in range(1, customers):
        existing_table_weights = probs * (
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        probs = np.append(existing_table_weights, 0) + np.append(0, probs * weight)
        probs /= probs.sum()
    num_samples = 20_000
    rng = np.random.default_rng(0)
    log_weights = np.full(num_samples, np.log(weight))
    samples = sample_table_counts(
        np.full(num_samples, customers), log_weights, discount, rng
    )
    observed = np.bincount(samples - 1, minlength=customers) / num_samples
    assert np.abs(np.cumsum(observed - probs)).max() < (
        0.015 if customers <= 128 else 0.04
    )


def test_scores_are_exact_when_seating_is_deterministic(spark):
    texts = ["a b c", "A b", "c unseen", ""]
    scores_df = score_documents(
        documents(spark, enumerate(texts)), expr("doc_id = 0"), FAST_MODEL
    )
    actual = [row.score for row in scores_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        compute_reference_scores(texts[:1], texts, sweeps=1), abs=1e-6
    )


def test_held_out_scores_match_reference_sampler_and_beat_unigram_baseline(spark):
    texts = list(make_markov_texts(150))
    config = PitmanYorConfig(discounts=FAST_MODEL.discounts, block_bytes=4000)
    scores_df = score_documents(
        documents(spark, enumerate(texts)), expr("doc_id < 120"), config
    )
    held_out = scores_df.where("held_out").orderBy("doc_id").toPandas()
    expected = compute_reference_scores(texts[:120], texts[120:], sweeps=20)
    assert list(held_out.score) == pytest.approx(expected, rel=0.015)
    assert held_out.score.sum() == pytest.approx(sum(expected), rel=0.003)
    assert held_out.score.sum() > 0.92 * held_out.base_score.sum()
    assert list(held_out.perplexity) == pytest.approx(
        list(10 ** (-held_out.score / 41))
    )


def test_counts_are_exact_and_results_are_independent_of_partitioning(
    spark, spread_spark
):
    rows = [*enumerate(make_markov_texts(30), -10), *make_edge_case_rows()]
    tokenized_docs = [[*tokenize_on_whitespace(text), END] for _, text in rows]
    train_mask = [doc_id is not None and doc_id % 2 == 1 for doc_id, _ in rows]
    counts = Counter(
        t
        for tokens, is_train in zip(tokenized_docs, train_mask, strict=True)
        if is_train
        for t in tokens
    )
    total = counts.total()

    def compute_base_score(tokens):
        return math.fsum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )

    expected = [
        (
            doc_id,
            not is_train,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            compute_base_score(tokens),
        )
        for (doc_id, _), tokens, is_train in zip(
            rows, tokenized_docs, train_mask, strict=True
        )
    ]
    input_dfs = with_conflicting_columns(documents(spark, rows)), documents(
        spread_spark, rows[::-1]
    ).coalesce(1)
    actual, actual_coalesced = (
        collect_rows(score_documents(df, expr("doc_id % 2 != 0"), FAST_MODEL))
        for df in input_dfs
    )
    assert_same_rows((row[:6] for row in actual), expected)
    assert_same_rows(actual, actual_coalesced)


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        documents(spark, [(1, "a b")]), lit(False), FAST_MODEL
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
    assert score_documents(documents(spark, []), lit(True), FAST_MODEL).isEmpty()
