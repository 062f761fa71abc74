"""Candidate generation for the size-aware set similarity join.

Each posting list is represented by its *leader*, the member with the smallest vertex id. The
members of all lists with the same leader form a neighbourhood. Near-duplicates share most of their
posting lists, so a set belongs to only a few neighbourhoods regardless of its prefix length.

Posting lists are never materialised. Each block of sets sends one partial aggregate per key to the
partition that owns the key, so even a hot key present in every set costs one record per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairdays.llm.common.arrays import invert_permutation, run_start_mask
from fairdays.llm.common.columns import BLOCK_BYTES
from fairdays.llm.common.parcels import Topic, shuffle_and_apply, map_blocks
from fairdays.llm.size_aware import SEEKS, SHORT, SetCollection, SizeAwareJoin

_SETS_TOPIC = Topic("sets", 2)
_POSTINGS_TOPIC = Topic("postings", 2)
_POSTING_LISTS_TOPIC = Topic("lists", 3, ascending=True)
_LEADERS_TOPIC = Topic("leaders")

_MULTIPLE_MEMBERS_FLAG = 4
_KEY_BITS = 62
_SETS_PER_PARTITION = 5000


def build_neighbourhoods(
    sets: DataFrame, join: SizeAwareJoin, num_sets: int
) -> DataFrame:
    """Return one row per ``leader`` and member ``vertex``, with the member's ``size``.

    ``sets`` must already be materialised. Posting lists that cannot produce a matching pair, such
    as those with a single member, are skipped.
    """
    emit_postings = partial(_emit_postings, join, 1 + num_sets // _SETS_PER_PARTITION)
    postings = map_blocks(
        sets.select("shared", "size", "vertex"), emit_postings, BLOCK_BYTES
    )
    return shuffle_and_apply(
        _collect_members,
        shuffle_and_apply(_elect_leaders, postings),
        schema="leader long, vertex long, size long",
    )


def _emit_postings(
    join: SizeAwareJoin, owners: int, block: int, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sets = SetCollection.of(rows)
    vertices = rows["vertex"].to_numpy()
    keys, members, roles, _ = join.postings(sets)
    # Prefixes are biased towards low hashes, so byte-swap the keys to avoid partition skew.
    keys = keys.byteswap() & (1 << _KEY_BITS) - 1
    keys, leaders, roles, list_indices = _aggregate_postings(
        keys, vertices[members], roles
    )
    yield _SETS_TOPIC.send(block, block, vertices, sets.sizes)
    yield _POSTINGS_TOPIC.send(block, block, members, list_indices)
    yield _POSTING_LISTS_TOPIC.send(
        block, keys // -(-(1 << _KEY_BITS) // owners), keys, leaders, roles
    )


def _elect_leaders(owner: int, inbox: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Reply with each list's leader + 1 (0 if skipped) and forward the blocks' own messages."""
    _, leaders, roles, list_indices = _aggregate_postings(
        *_POSTING_LISTS_TOPIC.read(inbox)
    )
    encoded_leaders = (leaders + 1) * (roles == SEEKS | SHORT | _MULTIPLE_MEMBERS_FLAG)
    yield _LEADERS_TOPIC.send(
        owner, _POSTING_LISTS_TOPIC.senders(inbox), encoded_leaders[list_indices]
    )
    yield from (topic.among(inbox) for topic in (_SETS_TOPIC, _POSTINGS_TOPIC))


def _collect_members(_: int, inbox: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    (vertices, sizes), (members, list_indices) = _SETS_TOPIC.read(
        inbox
    ), _POSTINGS_TOPIC.read(inbox)
    leaders = _LEADERS_TOPIC.read(inbox)[0][list_indices] - 1
    memberships = pa.table(
        {"leader": leaders, "vertex": vertices[members], "size": sizes[members]}
    )
    distinct = memberships.filter(leaders >= 0).group_by(
        memberships.column_names, use_threads=False
    )
    yield from distinct.aggregate([]).to_batches()


def _aggregate_postings(
    keys: np.ndarray, members: np.ndarray, roles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, each key's minimum member and ORed roles, and the inverse index."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    starts = np.flatnonzero(is_run_start)
    return (
        keys[order[starts]],
        np.minimum.reduceat(members[order], starts),
        np.bitwise_or.reduceat(
            roles[order] | _MULTIPLE_MEMBERS_FLAG * ~is_run_start, starts
        ),
        (np.cumsum(is_run_start) - 1)[invert_permutation(order)],
    )
