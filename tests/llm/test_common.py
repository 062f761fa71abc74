"""Tests for shared operator utilities, and for chain and tree CRFs against brute-force enumeration."""

from __future__ import annotations

from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairdays.llm.common.arrays import stable_argsort
from fairdays.llm.common.chain_crf import ChainCrf, PackedSequences, SparseFeatures
from fairdays.llm.common.columns import blocks
from fairdays.llm.common.fitting import NUM_FEATURE_SLOTS, minimise_lbfgs, sample_rows
from fairdays.llm.common.parcels import Topic
from fairdays.llm.common.shelf import open_shelf
from fairdays.llm.common.words import NON_WHITESPACE_BYTES, TokenizedBlock
from fairdays.llm.tree_crf import TreeBatch
from tests.llm.corpora import tokenize_on_whitespace

INTEGERS = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.text("aB é日\n\t\x1c😀"), max_size=6))
@settings(deadline=None, database=None)
def test_tokens_and_offsets_match_regex_tokenizer(texts):
    tokenized = TokenizedBlock.split_lowered(
        pa.array(["cut off", *texts]).slice(1), NON_WHITESPACE_BYTES
    )
    expected = [word for text in texts for word in tokenize_on_whitespace(text)]
    assert (
        tokenized.vocabulary.take(tokenized.codes).cast(pa.string()).to_pylist()
        == expected
    )
    spans = zip(*tokenized.locate(*[np.arange(len(expected))] * 2), strict=True)
    assert [texts[n][start:end].lower() for n, start, end in spans] == expected


@given(st.lists(st.tuples(st.integers(0, 3), INTEGERS, INTEGERS)), st.booleans())
@settings(deadline=None, database=None)
def test_topic_messages_round_trip_int64_values(records, ascending):
    receivers, *columns = np.array(sorted(records), np.int64).reshape(-1, 3).T
    topic = Topic("any", 2, ascending)
    messages = topic.send(7, receivers, *columns)
    assert len(messages) == len(set(receivers))
    assert np.array_equal(topic.read(messages), columns)
    assert list(topic.senders(messages)) == [7] * len(records)


@pytest.mark.parametrize("largest", [5, 2**62])
def test_argsort_is_stable_for_small_and_large_keys(largest):
    keys = np.random.default_rng(0).choice([0, 3, largest], 100)
    assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


def test_blocks_are_bounded_and_do_not_split_texts():
    texts = ["x" * 84] * 50 + ["y" * 5000] + [""] * 200
    text_blocks = [
        block["text"].to_pylist()
        for block in blocks(pa.record_batch({"text": texts}), 1000)
    ]
    assert (
        sum(text_blocks, []) == texts and max(map(len, text_blocks)) <= 1000 // 16 + 1
    )


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 3, 'rare', 'common') AS kind")
    sample = sample_rows(df, 20, "kind", max_strata=2)
    assert sorted(row.kind for row in sample) == ["common"] * 20 + ["rare"] * 3
    assert sample == sample_rows(df.union(df).repartition(5), 20, "kind", max_strata=2)
    with pytest.raises(ValueError, match="more than 1"):
        sample_rows(df, 20, "kind")


def test_open_shelf_deletes_staged_tables_and_restores_config_on_error(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_conf = spark.conf.getAll
    existing_paths = set(checkpoint_dir.glob("stage-*"))
    with pytest.raises(KeyError), open_shelf(spark) as staging:
        assert staging.store(spark.range(3)).count() == 3
        raise KeyError
    assert (
        set(checkpoint_dir.glob("stage-*")) == existing_paths
        and spark.conf.getAll == original_conf
    )


def test_lbfgs_solves_ridge_regression():
    rng = np.random.default_rng(1)
    design = rng.normal(size=(30, 5))
    target = rng.normal(size=30)

    def compute_loss_and_gradient(weights):
        residual = design @ weights - target
        return residual @ residual / 2, design.T @ residual

    expected = np.linalg.solve(design.T @ design + 2 * np.eye(5), design.T @ target)
    assert minimise_lbfgs(
        compute_loss_and_gradient, 5, ridge=2, iterations=50
    ) == pytest.approx(expected, abs=1e-5)


def test_forward_backward_and_viterbi_match_brute_force():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 5, 1, 5])
    tokens = np.arange(lengths.sum())
    crf = ChainCrf(rng.normal(size=(3, NUM_FEATURE_SLOTS)), 2 * rng.normal(size=(3, 3)))
    features = [SparseFeatures(tokens, len(tokens), [(tokens, tokens)])]
    sequences = PackedSequences(lengths)

    marginals = np.zeros((3, len(tokens)))
    best_labels = []
    for sequence in np.split(tokens, np.cumsum(lengths)[:-1]):
        path_weights = {
            path: np.exp(
                crf.weights[list(path), sequence].sum()
                + sum(crf.transitions[transition] for transition in pairwise(path))
            )
            for path in product(range(3), repeat=len(sequence))
        }
        best_labels += max(path_weights, key=path_weights.get)
        for path, weight in path_weights.items():
            marginals[list(path), sequence] += weight / sum(path_weights.values())
    assert crf.marginals(features, sequences) == pytest.approx(marginals)
    assert list(crf.viterbi(features, sequences)) == best_labels


def test_chain_crf_learns_transitions_when_features_are_ambiguous():
    labels = np.tile([0, 1, 2, 0, 1, 2], 20)
    token_types = np.tile([0, 1, 1, 1, 1, 1], 20)
    features = [SparseFeatures(token_types, 2, [(np.arange(2), np.arange(2))])]
    sequences = PackedSequences(np.full(20, 6))
    crf = ChainCrf.fit(features, sequences, labels, 3, ridge=0.1, iterations=50)
    assert np.array_equal(crf.viterbi(features, sequences), labels)


def test_sum_product_matches_brute_force():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(3).normal(size=(7, 3, 3))
    nodes = np.arange(7)
    expected = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=7)):
        indices = nodes, np.where(parents < 0, 0, states[parents]), states
        expected[indices] += np.exp(potentials[indices].sum())
    joint, log_partition = TreeBatch(parents, depths).sum_product(potentials)
    assert joint == pytest.approx(expected / expected[0].sum())
    assert log_partition == pytest.approx(np.log(expected[0].sum()))
