"""Document scoring with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

Each context (previous word) has a Chinese restaurant whose dishes are the words that follow it.
Every table in a context restaurant adds a customer to a shared parent restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word.

Seating arrangements are sampled with blocked Gibbs sweeps. Given the parent's word weights and one
auxiliary gamma variable per restaurant (its rate of opening tables), all dishes in all restaurants
are independent. A sweep therefore takes two shuffles on ``bigram_grid``: cells resample the table
counts of their bigrams, then shards resample the parent and the auxiliary variables. A bigram seen
once always has one table, so only repeated bigrams are resampled. The parent's residual weight (not
assigned to any table) is spread uniformly instead of being sampled. Only a few aggregates per sweep
are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, zeroifnull

from fairdays.llm.bigram_grid import PAIRS_TOPIC, BigramGrid
from fairdays.llm.common.arrays import sum_by_group
from fairdays.llm.common.columns import (
    require_integer_column,
    total_text_bytes,
    sanitize_text,
)
from fairdays.llm.common.parcels import (
    Topic,
    filter_by_topic,
    shuffle_and_apply,
    emit_metrics,
    collect_metrics,
)
from fairdays.llm.common.shelf import CheckpointStore, open_shelf
from fairdays.llm.seating import sample_table_counts
from fairdays.runtime import stage

_REPEATS_TOPIC = Topic("repeats", 3, ascending=True)
_CONTEXTS_TOPIC = Topic("contexts", 3, ascending=True)
_DISHES_TOPIC = Topic("dishes", 3, ascending=True)
_WORDS_TOPIC = Topic("words", 3)
_CONTEXT_TABLES_TOPIC = Topic("context_tables", 2, ascending=True)
_DISH_TABLES_TOPIC = Topic("dish_tables", 2, ascending=True)
_CONTEXT_RATES_TOPIC = Topic("appetites")
_WEIGHTS_TOPIC = Topic("weights")


@dataclass(frozen=True)
class PitmanYorConfig:
    """Gibbs sampler settings: ``samples`` samples are retained after ``burn_in`` sweeps.

    ``strength`` applies to all restaurants. ``discounts`` holds the context and parent discounts,
    which by default are estimated from the number of dishes with one and with two customers.
    ``block_bytes`` is the amount of text per unit of work. The same corpus and settings give the
    same scores on any cluster.
    """

    burn_in: int = 4
    samples: int = 4
    strength: float = 1.0
    discounts: tuple[float, float] | None = None
    seed: int = 0
    block_bytes: int = 5 << 20

    def __post_init__(self) -> None:
        if self.burn_in < 1 or self.samples < 1 or self.strength <= 0:
            raise ValueError("Sweeps, samples and strength must be positive")
        if not all(0 < discount < 1 for discount in self.discounts or ()):
            raise ValueError("A discount lies between 0 and 1")


def score_documents(
    documents: DataFrame,
    trains: Column,
    config: PitmanYorConfig = PitmanYorConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score every row.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model), ``score``
    (the same under this model, each prediction averaged over the samples) and ``perplexity``.

    Null or empty text consists of only the end token. Duplicate rows are each counted and scored.
    Ids must be integers or null, and other columns are ignored. With no training text, every token
    is the unknown word and both scores are 0.
    """
    require_integer_column(documents, id_column)
    input_df = documents.select(
        sanitize_text(text).alias("text"),
        zeroifnull(id_column).cast("long").alias("id"),
        isnull(id_column).cast("int").alias("unnamed"),
        zeroifnull(trains.cast("int")).alias("trains"),
    )
    grid = BigramGrid.for_corpus(total_text_bytes(documents, text), config.block_bytes)
    with open_shelf(documents.sparkSession) as checkpoints:
        pairs = grid.spread(input_df, config.block_bytes, checkpoints)
        sampler, parents, seatings = _run_gibbs_sampler(
            grid, pairs, config, checkpoints
        )
        predict = partial(sampler.predict, parents)
        predictions = checkpoints.store(
            shuffle_and_apply(predict, filter_by_topic(pairs, PAIRS_TOPIC), seatings)
        )
        checkpoints.drop(seatings)

        unigram_total = sampler.tokens + sampler.vocabulary + 1
        scores = grid.gather(pairs, predictions).select(
            col("id").alias(id_column),
            (~col("trains")).alias("held_out"),
            "n_tokens",
            "n_known",
            lit(sampler.tokens).cast("long").alias("train_tokens"),
            expr(f"log_counts - n_tokens * log10({unigram_total})").alias("base_score"),
            "score",
            expr("pow(10, -score / n_tokens)").alias("perplexity"),
        )
        return stage(scores)


@dataclass(frozen=True)
class _ParentRestaurant:
    """Parent restaurant totals after a sweep, including the sum of its sampled dish weights."""

    sweep: int
    customers: float = 0
    tables: float = 0
    weight: float = 0


def _run_gibbs_sampler(
    grid: BigramGrid,
    pairs: DataFrame,
    config: PitmanYorConfig,
    checkpoints: CheckpointStore,
) -> tuple[_FranchiseSampler, list[_ParentRestaurant], DataFrame]:
    """Run the Gibbs sweeps and checkpoint the counts each cell needs from the retained samples."""
    cells = checkpoints.store(
        shuffle_and_apply(
            partial(_init_cell, grid), filter_by_topic(pairs, PAIRS_TOPIC)
        )
    )
    shards = checkpoints.store(
        shuffle_and_apply(
            _init_shard, filter_by_topic(cells, _CONTEXTS_TOPIC, _DISHES_TOPIC)
        )
    )
    sampler = _FranchiseSampler(grid, config, collect_metrics(cells.union(shards)))

    parent, state = _ParentRestaurant(sweep=0, tables=sampler.vocabulary), None
    parents, retained_states = [], []
    while len(retained_states) < config.samples:
        auxiliary_draws = (
            [filter_by_topic(state, _CONTEXT_RATES_TOPIC, _WEIGHTS_TOPIC)]
            if state
            else []
        )
        cell_updates = shuffle_and_apply(
            partial(sampler.reseat_cell, parent),
            filter_by_topic(cells, _REPEATS_TOPIC),
            *auxiliary_draws,
        )
        shard_updates = shuffle_and_apply(
            partial(sampler.reseat_shard, parent),
            cell_updates,
            filter_by_topic(shards, _WORDS_TOPIC),
        )
        previous_state, state = state, checkpoints.store(shard_updates)
        if previous_state and not retained_states:
            checkpoints.drop(previous_state)
        parent = _ParentRestaurant(parent.sweep + 1, **collect_metrics(state))
        if parent.sweep > config.burn_in:
            parents.append(parent)
            retained_states.append(state)

    topics = [
        make_topic(parent.sweep)
        for parent in parents
        for make_topic in (_pair_tables_topic, _word_seating_topic)
    ]
    lookup_inputs = filter_by_topic(
        cells, _CONTEXTS_TOPIC, _DISHES_TOPIC
    ), filter_by_topic(shards, _WORDS_TOPIC)
    samples = (filter_by_topic(state, *topics) for state in retained_states)
    seatings = checkpoints.store(
        shuffle_and_apply(partial(sampler.report, parents), *lookup_inputs, *samples)
    )
    checkpoints.drop(cells, shards, *retained_states)
    return sampler, parents, seatings


def _init_cell(
    grid: BigramGrid, cell: int, inbox: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    contexts, dishes, counts, _ = grid.merged_pairs(inbox)
    is_singleton = counts == 1
    is_repeated = counts > 1
    yield _REPEATS_TOPIC.send(
        cell, cell, contexts[is_repeated], dishes[is_repeated], counts[is_repeated]
    )
    contexts, dishes = grid.words_of(cell, contexts, dishes)
    yield contexts.send_sums(_CONTEXTS_TOPIC, cell, counts, is_singleton)
    yield dishes.send_sums(_DISHES_TOPIC, cell, is_singleton, is_repeated)
    yield emit_metrics(
        cell, pairs_once=is_singleton.sum(), pairs_twice=(counts == 2).sum()
    )


def _init_shard(shard: int, inbox: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Aggregate the counts that are fixed across sweeps. Every word is both a context and a dish."""
    ranks, *partial_sums = _CONTEXTS_TOPIC.read(inbox)
    customers, fixed_tables = (sum_by_group(ranks, values) for values in partial_sums)
    ranks, *partial_sums = _DISHES_TOPIC.read(inbox)
    fixed_parent_customers, repeated_pairs = (
        sum_by_group(ranks, values) for values in partial_sums
    )
    yield _WORDS_TOPIC.send(
        shard, shard, customers, fixed_tables, fixed_parent_customers
    )
    _, once, twice, _ = np.bincount(
        (fixed_parent_customers + repeated_pairs).clip(max=3), minlength=4
    )
    yield emit_metrics(shard, words_once=once, words_twice=twice)
    yield emit_metrics(
        shard, tokens=customers.sum(), vocabulary=np.count_nonzero(customers)
    )


class _FranchiseSampler:
    """Per-cell and per-shard sampling and prediction steps for the Chinese restaurant franchise."""

    def __init__(
        self, grid: BigramGrid, config: PitmanYorConfig, metrics: dict[str, float]
    ) -> None:
        def estimate_discount(level: str) -> float:
            once, twice = (
                metrics.get(f"{level}_{suffix}", 0) for suffix in ("once", "twice")
            )
            return (once + 1) / (once + 2 * twice + 2)

        self.tokens, self.vocabulary = (
            int(metrics.get(key, 0)) for key in ("tokens", "vocabulary")
        )
        self._grid = grid
        self._strength = config.strength
        self._seed = config.seed
        discounts = config.discounts or (
            estimate_discount("pairs"),
            estimate_discount("words"),
        )
        self._discount, self._parent_discount = discounts
        self._of_contexts = Topic("of_contexts", 1 + config.samples)
        self._of_dishes = Topic("of_dishes", 2 * config.samples)

    def reseat_cell(
        self, parent: _ParentRestaurant, cell: int, inbox: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Sample table counts for a cell's repeated bigrams. Sweep 0 initialises by power law."""
        *words, counts = _REPEATS_TOPIC.read(inbox)
        contexts, dishes = self._grid.words_of(cell, *words)
        if parent.sweep == 0:
            tables = np.rint(counts**self._discount)
        else:
            _, residual_weight = self._parent_draws(parent)
            dish_weights = _bits_to_floats(
                _WEIGHTS_TOPIC.read(inbox)[0]
            ) + residual_weight / (self.vocabulary + 1)
            dish_weights = np.log(dish_weights / (parent.weight + residual_weight))
            log_rates = np.log(
                self._discount * _bits_to_floats(_CONTEXT_RATES_TOPIC.read(inbox)[0])
            )
            log_weights = log_rates[contexts.of_pairs] + dish_weights[dishes.of_pairs]
            tables = sample_table_counts(
                counts, log_weights, self._discount, self._random(parent, 1, cell)
            )
        yield _pair_tables_topic(parent.sweep + 1).send(cell, cell, tables)
        yield contexts.send_sums(_CONTEXT_TABLES_TOPIC, cell, tables)
        yield dishes.send_sums(_DISH_TABLES_TOPIC, cell, tables)

    def reseat_shard(
        self, parent: _ParentRestaurant, shard: int, inbox: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Sample parent table counts for a shard's words, plus the rates and weights cells need."""
        _, tables, parent_customers = _WORDS_TOPIC.read(inbox)
        contexts, sampled_context_tables = _CONTEXT_TABLES_TOPIC.read(inbox)
        dishes, sampled_dish_tables = _DISH_TABLES_TOPIC.read(inbox)
        tables += sum_by_group(contexts, sampled_context_tables, len(tables))
        parent_customers += sum_by_group(
            dishes, sampled_dish_tables, len(parent_customers)
        )

        rng = self._random(parent, 2, shard)
        discount = self._parent_discount
        parent_rate, _ = self._parent_draws(parent)
        log_weights = np.full(
            len(parent_customers),
            np.log(discount * parent_rate / (self.vocabulary + 1)),
        )
        parent_tables = sample_table_counts(
            parent_customers, log_weights, discount, rng
        )
        weights = rng.standard_gamma(parent_customers - discount * parent_tables)
        context_rates = rng.standard_gamma(self._strength / self._discount + tables)

        yield _CONTEXT_RATES_TOPIC.send(
            shard,
            _CONTEXT_TABLES_TOPIC.senders(inbox),
            _floats_to_bits(context_rates[contexts]),
        )
        yield _WEIGHTS_TOPIC.send(
            shard, _DISH_TABLES_TOPIC.senders(inbox), _floats_to_bits(weights[dishes])
        )
        yield _word_seating_topic(parent.sweep + 1).send(
            shard, shard, tables, parent_customers, parent_tables
        )
        yield _pair_tables_topic(parent.sweep + 1).among(inbox)
        yield emit_metrics(
            shard,
            customers=parent_customers.sum(),
            tables=parent_tables.sum(),
            weight=weights.sum(),
        )

    def report(
        self, parents: Sequence[_ParentRestaurant], shard: int, inbox: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Send each cell the customer and table counts of its words in the retained samples."""
        seatings = [_word_seating_topic(parent.sweep).read(inbox) for parent in parents]
        context_columns = [
            _WORDS_TOPIC.read(inbox)[0],
            *(seating[0] for seating in seatings),
        ]
        dish_columns = [column for seating in seatings for column in seating[1:]]
        for request_topic, response_topic, columns in (
            (_CONTEXTS_TOPIC, self._of_contexts, context_columns),
            (_DISHES_TOPIC, self._of_dishes, dish_columns),
        ):
            ranks = request_topic.read(inbox)[0]
            yield response_topic.send(
                shard, request_topic.senders(inbox), *(c[ranks] for c in columns)
            )
        yield from (_pair_tables_topic(parent.sweep).among(inbox) for parent in parents)

    def predict(
        self, parents: Sequence[_ParentRestaurant], cell: int, inbox: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Emit each requested bigram's predictive probability, averaged over the samples."""
        *words, counts, request_indices = self._grid.merged_pairs(inbox)
        contexts, dishes = (
            word_index.of_pairs for word_index in self._grid.words_of(cell, *words)
        )
        customers, *context_table_samples = self._of_contexts.read(inbox)
        dish_samples = self._of_dishes.read(inbox).reshape(len(parents), 2, -1)

        mass = np.zeros(len(counts))
        tables = np.minimum(counts, 1)
        samples = zip(parents, context_table_samples, dish_samples, strict=True)
        for parent, context_tables, (parent_customers, parent_tables) in samples:
            base_mass = (self._strength + self._parent_discount * parent.tables) / (
                self.vocabulary + 1
            )
            parent_probs = (
                parent_customers - self._parent_discount * parent_tables + base_mass
            )
            parent_probs /= self._strength + parent.customers
            tables[counts > 1] = _pair_tables_topic(parent.sweep).read(inbox)[0]
            mass += counts - self._discount * tables
            mass += (self._strength + self._discount * context_tables)[
                contexts
            ] * parent_probs[dishes]
        probabilities = mass / (len(parents) * (self._strength + customers))[contexts]
        yield self._grid.answer(cell, inbox, probabilities[request_indices])

    def _parent_draws(self, parent: _ParentRestaurant) -> np.ndarray:
        """Sample the parent's rate and residual weight, seeded identically in every task."""
        new_table_mass = self._strength + self._parent_discount * parent.tables
        return self._random(parent, 0, 0).standard_gamma(
            [new_table_mass / self._parent_discount, new_table_mass]
        )

    def _random(
        self, parent: _ParentRestaurant, step: int, partition_key: int
    ) -> np.random.Generator:
        return np.random.default_rng([self._seed, parent.sweep, step, partition_key])


def _pair_tables_topic(sweep: int) -> Topic:
    return Topic(f"pair_tables_{sweep}")


def _word_seating_topic(sweep: int) -> Topic:
    return Topic(f"word_seating_{sweep}", 3)


def _floats_to_bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).view(np.uint32)


def _bits_to_floats(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.uint32).view(np.float32).astype(np.float64)
