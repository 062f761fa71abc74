"""Format conversations for training with a chat template that is also a finite-state machine.

The state is the role of the previous turn. Each turn is a transition, which the template may or
may not allow, and emits text segments flagged with whether they count towards the loss. After an
invalid transition the machine continues from that turn's role, so an invalid conversation is
flagged but still formatted in full.

Input rows have ``conv_id``, ``turn`` (an integer), ``role`` and ``text``; other columns are
ignored. A null text or role is treated as empty. Rows are ordered by turn, nulls first, then by
role and text, and are not deduplicated. Rows with a null ``conv_id`` form one conversation.

A conversation does not have to fit in a single task. It is split into parts of ``part_turns`` turn
numbers, and each part starts from the final state of the previous part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, islice, product
from operator import itemgetter, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    count,
    desc,
    every,
    expr,
    first,
    lag,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairdays.llm.common.columns import sanitize_text

START = None
MAX_TURNS_PER_PART = 256

_DIGESTS_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, valid boolean"
)


@dataclass(frozen=True)
class Role:
    """A role's turn markers and the roles (or ``START``) that it is allowed to follow."""

    opening: str
    closing: str
    follows: tuple[str | None, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A set of roles, a start-of-conversation marker and three markers for unknown roles.

    A turn with an unknown role is always invalid. It is rendered as ``other_marks[0]``, the role
    name, ``other_marks[1]``, the text and ``other_marks[2]``.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of
    each marker. This prevents text from injecting a turn and lets ``parse`` recover it exactly.
    """

    roles: Mapping[str, Role]
    beginning: str
    other_marks: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        openings = [
            self.beginning,
            self.other_marks[0],
            *(r.opening for r in self.roles.values()),
        ]
        if not self.roles or len(set(openings)) < len(openings):
            raise ValueError(
                "There must be roles, each with an opening mark of its own"
            )
        if any(len(marker) < 2 or "\\" in marker for marker in self.marks):
            raise ValueError("A mark has two or more characters and no backslash")
        for marker, other in product(self.marks, repeat=2):
            suffixes = (marker[start:] for start in range(1, len(marker)))
            if (marker != other and other in marker) or any(
                map(other.startswith, suffixes)
            ):
                raise ValueError(f"The marks {marker!r} and {other!r} can overlap")

    @cached_property
    def marks(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.beginning, *self.other_marks, *role_markers})

    def escape(self, text: Column) -> Column:
        """Escape all markers and backslashes in the text."""
        marker_pattern = "|".join(rf"\Q{marker}\E" for marker in self.marks)
        escaped = regexp_replace(text, rf"(?s)(?=\\|{marker_pattern}).", r"$0\\")
        first_chars = sorted({"\\", *(marker[0] for marker in self.marks)})
        return when(reduce(or_, map(text.contains, first_chars)), escaped).otherwise(
            text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn in a formatted conversation or a piece of one."""
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        parts = self._mark_pattern.split(formatted)
        for before, marker, after in zip(
            parts[:-1:2], parts[1::2], parts[2::2], strict=True
        ):
            if marker in role_by_opening:
                yield role_by_opening[marker], self.unescape(after)
            elif marker == self.other_marks[1]:
                yield self.unescape(before), self.unescape(after)

    @cached_property
    def _mark_pattern(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.marks))})")


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", follows=(START,)),
        "user": Role("[INST]", "[/INST]", follows=(START, "system", "assistant")),
        "assistant": Role(
            "[ANSWER]", "</s>", follows=("user",), may_end=True, loss_on_text=True
        ),
    },
    beginning="<s>",
)


def segment_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Run the state machine and return one row per turn with its ``segments`` (``text``, ``loss``).

    ``part`` and ``position`` order the turns within a ``conv_id``. ``allowed`` indicates whether
    the transition is valid, ``ends_well`` whether the conversation ends in an accepting state, and
    ``whole`` whether the conversation is a single part of at most ``part_turns`` turns.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    role_names = list(template.roles)
    start_state = len(role_names) + 1
    states_df = turns.select(
        "conv_id",
        expr(f"turn div {int(part_turns)}").alias("part"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        array_position(lit(role_names), role).cast("int").alias("state"),
    )

    # Prepend a seed row with a null role to each part, carrying the previous part's final state.
    part_window = Window.partitionBy("conv_id").orderBy("part")
    part_end_state = F.max(struct("turn", "role", "state"))["state"]
    final_state = first("state").over(
        Window.partitionBy("conv_id").orderBy(desc("part"))
    )
    accepting_states = [
        n for n, spec in enumerate(template.roles.values(), 1) if spec.may_end
    ]
    is_only_part = (
        lag("state").over(part_window).isNull()
        & lead("state").over(part_window).isNull()
    )
    seed_df = (
        states_df.groupBy("conv_id", "part")
        .agg(part_end_state.alias("state"), (count("*") <= part_turns).alias("whole"))
        .withColumn("ends_well", final_state.isin(accepting_states))
        .withColumn("whole", col("whole") & is_only_part)
        .withColumn("state", lag("state", 1, start_state).over(part_window))
    )

    state_ids = {name: n for n, name in enumerate(role_names, 1)} | {START: start_state}
    allowed_transitions = [
        state_ids[prev_role] * (start_state + 1) + state_ids[name]
        for name, spec in template.roles.items()
        for prev_role in spec.follows
    ]
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    transitions_df = states_df.unionByName(
        seed_df, allowMissingColumns=True
    ).withColumns(
        {
            "position": row_number().over(turn_window) - 2,
            "before": lag("state").over(turn_window),
            "ends_well": first("ends_well").over(turn_window),
            "whole": first("whole").over(turn_window),
        }
    )
    return transitions_df.where("position >= 0").select(
        "conv_id",
        "part",
        "position",
        "turn",
        "role",
        (col("before") * (start_state + 1) + col("state"))
        .isin(allowed_transitions)
        .alias("allowed"),
        "ends_well",
        "whole",
        _build_turn_segments(template, col("before") == start_state).alias("segments"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Concatenate segments into pieces of at most ``part_turns`` turns, usually one per conversation.

    Each row has ``conv_id``, ``piece`` (the sort key within a conversation), ``whole`` (true if it
    is the only piece), ``text``, ``loss_spans`` (code point ranges ``[start, end)`` in ``text``)
    and ``valid``. A conversation is valid if all of its pieces are valid.
    """
    segments_df = segment_turns(turns, template, part_turns).select(
        "conv_id",
        "part",
        expr(f"position div {int(part_turns)}").alias("overflow"),
        "whole",
        "position",
        (col("allowed") & col("ends_well")).alias("valid"),
        posexplode("segments").alias("index", "segment"),
    )
    piece_keys = ["conv_id", "part", "overflow", "whole"]
    segment_length = length("segment.text")
    end_offset = F.sum(segment_length).over(
        Window.partitionBy(*piece_keys).orderBy("position", "index")
    )
    segment_span = struct(
        (col("end") - segment_length).alias("start"),
        "end",
        "segment.text",
        "segment.loss",
    )
    pieces_df = (
        segments_df.withColumn("end", end_offset)
        .groupBy(*piece_keys)
        .agg(
            sort_array(collect_list(segment_span)).alias("run"),
            every("valid").alias("valid"),
        )
    )
    return pieces_df.selectExpr(
        "conv_id",
        "struct(part, overflow) AS piece",
        "whole",
        "array_join(run.text, '') AS text",
        "transform(filter(run, s -> s.loss), s -> struct(s.start, s.end)) AS loss_spans",
        "valid",
    )


def audit_conversations(
    pieces: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one audit row per conversation, with digests of its formatted text and loss spans.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text within the loss spans.

    Single-piece conversations need no shuffle. The others are repartitioned by ``conv_id``: a
    digest cannot be computed in parallel, so their pieces are streamed through one task without
    all being held in memory.
    """
    schema = StructType(
        [pieces.schema["conv_id"], *StructType.fromDDL(_DIGESTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, itemgetter("conv_id"))
        digests = (
            {"conv_id": key, **_compute_digests(group, template)}
            for key, group in conversations
        )
        while output_rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    single_piece_df = pieces.where("whole")
    multi_piece_df = pieces.where("NOT whole")
    sorted_df = multi_piece_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    return single_piece_df.mapInArrow(audit_partition, schema).union(
        sorted_df.mapInArrow(audit_partition, schema)
    )


def _compute_digests(pieces: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
    for piece in pieces:
        for role, text in template.parse(piece["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            stats["n_turns"] += 1
        for span in piece["loss_spans"]:
            text = template.unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            stats["loss_chars"] += len(text)
        stats["formatted_chars"] += len(piece["text"])
        stats["valid"] &= piece["valid"]
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _build_turn_segments(template: ChatTemplate, is_first: Column) -> Column:
    def build_segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    text = template.escape(col("text"))
    role_name = template.escape(col("role"))
    opening, separator, closing = template.other_marks
    segments = array(
        *map(build_segment, (opening, role_name, separator, text, closing))
    )
    for state, role in enumerate(template.roles.values(), 1):
        role_segments = array(
            build_segment(role.opening),
            build_segment(text, role.loss_on_text),
            build_segment(role.closing, role.loss_on_closing),
        )
        segments = when(col("state") == state, role_segments).otherwise(segments)
    prefix = F.slice(array(build_segment(template.beginning)), 1, is_first.cast("int"))
    return concat(prefix, segments)
