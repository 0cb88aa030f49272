"""Minimum-cost repair of conversation role sequences, and chat rendering for training.

A state machine, whose state is the previous role, defines the valid turns. An invalid turn can be
merged into the previous turn, relabeled, or preceded by inserted empty turns. Dynamic programming
over the states finds the minimum-cost repair.

Each turn or sequence of turns has a state-to-state cost matrix, and matrices compose by the
min-plus product. Long conversations are therefore split into parts, the boundary states are
computed from the parts' matrices, and each part is repaired independently. No task holds more than
one part.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.corpus import save
from lapledger.llm.expressions import null_to_empty
from lapledger.llm.tasks import map_rows
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import sum_preceding, with_running_aggregates

ROLE_TRANSITIONS = {
    "start": ("system", "user"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
"""Valid state transitions. A conversation must end with an assistant turn."""

# Alternative role names found in chat logs.
_ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}

_STATES = tuple(ROLE_TRANSITIONS)
_START = _STATES.index("start")
_LAST_ROLE = "assistant"
_END_OF_CONVERSATION = -1

_OPEN = "<|im_start|>"
_CLOSE = "<|im_end|>"
_BETWEEN_MERGED = "\n\n"
_INJECTED_MARKER_PATTERN = re.compile(r"<(?=\|im_(?:start|end)\|>)")

# Per-turn overhead used when sizing parts, and the number of cost matrices a task combines.
_TURN_BYTES = 256
_FAN_IN = 256

_BOUNDARY_STATES_SCHEMA = "conv_id bigint, part bigint, entry int, exit int"
_COST_MATRIX_SCHEMA = "conv_id bigint, part bigint, costs array<double>"
_RESULT_SCHEMA = (
    "conv_id bigint, part bigint, text string, roles array<string>, "
    "answers array<struct<start: bigint, end: bigint>>, n_turns bigint, n_merged bigint, "
    "n_relabeled bigint, n_inserted bigint, cost bigint"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. ``assign`` applies to relabeling a null or unknown role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 6
    assign: int = 1


def format_chats(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = 1 << 20
) -> DataFrame:
    """Repair turns (``conv_id``, ``turn``, ``role``, ``text``) and render them as ChatML.

    Returns one row per conversation and ``part``. Only conversations larger than ``part_bytes``
    have multiple parts, whose ``text`` should be concatenated in order. ``roles`` lists the role of
    each message that starts in the part, and ``answers`` holds the character spans of assistant
    content for loss masking. The edit counts and their total ``cost`` are also returned.

    Exact duplicate rows count once. Turns are ordered by ``turn``, nulls last, then by role and
    text hash. Null text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    ChatML markers in the text are escaped with a space after the "<" to prevent turn injection.
    """
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.lower(F.trim("role")).alias("role"),
        F.xxhash64(null_to_empty("text")).alias("digest"),
        null_to_empty("text").alias("text"),
    )
    normalized = turns.select(
        F.col("conv_id").cast("bigint"), turn_struct.alias("turn")
    )
    turn_size = F.octet_length("turn.text") + _TURN_BYTES
    sorted_turns = F.sort_array(F.collect_set("turn")).alias("turns")
    sizes = normalized.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized = save(
        sizes.filter(F.col("size") > part_bytes).select("conv_id"), n=F.count("*")
    )

    parts = (
        join_lookup(normalized, oversized.rows, ["conv_id"], "anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    single_part_cols = {
        "part": F.lit(0),
        "entry": F.lit(_START),
        "exit": F.lit(_END_OF_CONVERSATION),
    }
    parts = parts.withColumns(single_part_cols)
    if oversized.figures["n"]:
        distinct_turns = join_lookup(
            normalized, oversized.rows, ["conv_id"], "semi"
        ).distinct()
        distinct_turns = distinct_turns.withColumn(
            "place", F.col("turn").dropFields("text")
        )
        with_offsets = with_running_aggregates(
            distinct_turns, ["conv_id"], ["place"], before=sum_preceding(turn_size)
        )
        part = F.expr(f"before DIV {part_bytes}").alias("part")
        split_parts = save(with_offsets.groupBy("conv_id", part).agg(sorted_turns))
        roles = split_parts.rows.select(
            "conv_id", "part", F.col("turns.role").alias("roles")
        )
        boundaries = _compute_boundary_states(
            map_rows(roles, partial(_compute_part_matrix, costs), _COST_MATRIX_SCHEMA),
            costs,
        )
        parts = parts.unionByName(
            join_lookup(split_parts.rows, boundaries, ["conv_id", "part"])
        )
    return map_rows(parts, partial(_render_part, costs), _RESULT_SCHEMA)


def _compute_boundary_states(matrices: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's optimal entry and exit states by a min-plus tree reduction."""
    members = F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("members")
    grouped = matrices.groupBy(
        "conv_id", F.expr(f"part DIV {_FAN_IN}").alias("group")
    ).agg(members)
    groups = save(grouped.withColumnRenamed("group", "part"), last=F.max("part"))
    if groups.figures["last"]:
        group_boundaries = _compute_boundary_states(
            map_rows(groups.rows, _compute_group_matrix, _COST_MATRIX_SCHEMA), costs
        )
        with_boundaries = join_lookup(
            groups.rows, group_boundaries, ["conv_id", "part"]
        )
    else:
        with_boundaries = groups.rows.withColumns(
            {"entry": F.lit(_START), "exit": F.lit(_END_OF_CONVERSATION)}
        )
    return map_rows(
        with_boundaries,
        partial(_compute_member_boundaries, costs),
        _BOUNDARY_STATES_SCHEMA,
    )


def _compute_part_matrix(costs: EditCosts, part: dict) -> Iterator[tuple]:
    matrices = [
        _compute_turn_matrix(_normalize_role(role), costs) for role in part["roles"]
    ]
    yield part["conv_id"], part["part"], _min_plus_product(matrices)


def _compute_group_matrix(group: dict) -> Iterator[tuple]:
    yield group["conv_id"], group["part"], _min_plus_product(
        _get_member_matrices(group)
    )


def _compute_member_boundaries(costs: EditCosts, group: dict) -> Iterator[tuple]:
    states = _find_min_cost_path(
        _get_member_matrices(group), group["entry"], group["exit"], costs
    )
    for member, entry_state, exit_state in zip(
        group["members"], states, [*states[1:-1], group["exit"]]
    ):
        yield group["conv_id"], member["part"], entry_state, exit_state


def _get_member_matrices(group: dict) -> list[np.ndarray]:
    return [
        np.reshape(member["costs"], (len(_STATES), -1)) for member in group["members"]
    ]


def _min_plus_product(matrices: Sequence[np.ndarray]) -> list[float]:
    return (
        reduce(lambda a, b: (a[:, :, None] + b).min(axis=1), matrices).ravel().tolist()
    )


def _find_min_cost_path(
    matrices: Sequence[np.ndarray], entry_state: int, exit_state: int, costs: EditCosts
) -> list[int]:
    """Return the Viterbi path: the entry state followed by the state after each matrix."""
    min_costs = np.full(len(_STATES), np.inf)
    min_costs[entry_state] = 0
    backpointers = []
    for matrix in matrices:
        path_costs = min_costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        min_costs = path_costs.min(axis=0)
    if exit_state == _END_OF_CONVERSATION:
        exit_state = np.argmin(
            min_costs
            + [costs.insert * len(_get_closing_turns(state)) for state in _STATES]
        )
    states = [int(exit_state)]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def _normalize_role(role: str | None) -> str | None:
    role = _ROLE_ALIASES.get(role, role)
    return role if role in ROLE_TRANSITIONS and role != _STATES[_START] else None


@cache
def _find_bridging_turns(last: str, role: str) -> tuple[str, ...] | None:
    """Return the fewest turns to insert between ``last`` and ``role``, or None if unreachable."""
    paths = [(last,)]
    for _ in _STATES:
        for path in paths:
            if role in ROLE_TRANSITIONS[path[-1]]:
                return path[1:]
        paths = [
            (*path, next_role)
            for path in paths
            for next_role in ROLE_TRANSITIONS[path[-1]]
        ]
    return None


def _insertion_cost(last: str, role: str, costs: EditCosts) -> float:
    bridging_turns = _find_bridging_turns(last, role)
    return np.inf if bridging_turns is None else costs.insert * len(bridging_turns)


def _get_closing_turns(last: str) -> tuple[str, ...]:
    return (
        ()
        if last == _LAST_ROLE
        else (*_find_bridging_turns(last, _LAST_ROLE), _LAST_ROLE)
    )


def _should_merge(last: str, role: str, costs: EditCosts) -> bool:
    return last == role != _STATES[_START] and costs.merge <= _insertion_cost(
        last, role, costs
    )


@cache
def _compute_turn_matrix(given: str | None, costs: EditCosts) -> np.ndarray:
    """Return the cost matrix (previous state by assigned role) for a turn with role ``given``."""

    def transition_cost(last: str, role: str) -> float:
        relabel_cost = 0 if role == given else costs.relabel if given else costs.assign
        if _should_merge(last, role, costs):
            return relabel_cost + costs.merge
        return relabel_cost + _insertion_cost(last, role, costs)

    return np.array(
        [[transition_cost(last, role) for role in _STATES] for last in _STATES]
    )


def _render_part(costs: EditCosts, part: dict) -> Iterator[tuple]:
    input_roles = [_normalize_role(turn["role"]) for turn in part["turns"]]
    matrices = [_compute_turn_matrix(role, costs) for role in input_roles]
    states = _find_min_cost_path(matrices, part["entry"], part["exit"], costs)
    assigned_roles = [_STATES[state] for state in states[1:]]
    cost = sum(
        matrix[transition]
        for matrix, transition in zip(matrices, zip(states, states[1:]))
    )

    builder = _ChatBuilder(_STATES[part["entry"]])
    for turn, role in zip(part["turns"], assigned_roles):
        if _should_merge(builder.speaker, role, costs):
            builder.merge()
        else:
            builder.insert(_find_bridging_turns(builder.speaker, role))
            builder.begin(role)
        builder.say(_INJECTED_MARKER_PATTERN.sub("< ", turn["text"]))
    if part["exit"] == _END_OF_CONVERSATION:
        cost += costs.insert * len(_get_closing_turns(builder.speaker))
        builder.insert(_get_closing_turns(builder.speaker))
        builder.close()
    n_relabeled = sum(
        role != input_role for role, input_role in zip(assigned_roles, input_roles)
    )
    edit_stats = (builder.n_merged, n_relabeled, builder.n_inserted, int(cost))
    text = "".join(builder.pieces)
    yield part["conv_id"], part["part"], text, builder.roles, builder.answers, len(
        assigned_roles
    ), *edit_stats


class _ChatBuilder:
    """Incrementally builds the ChatML text for one conversation part."""

    def __init__(self, speaker: str):
        self.speaker = speaker
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.answers: list[tuple[int, int]] = []
        self.n_chars = self.n_merged = self.n_inserted = 0

    def begin(self, role: str) -> None:
        self.close()
        self._write(f"{_OPEN}{role}\n")
        self.speaker = role
        self.roles.append(role)

    def insert(self, roles: Sequence[str]) -> None:
        for role in roles:
            self.begin(role)
        self.n_inserted += len(roles)

    def merge(self) -> None:
        self._write(_BETWEEN_MERGED)
        self.n_merged += 1

    def say(self, text: str) -> None:
        if self.speaker == "assistant" and text:
            self.answers.append((self.n_chars, self.n_chars + len(text)))
        self._write(text)

    def close(self) -> None:
        if self.speaker != _STATES[_START]:
            self._write(f"{_CLOSE}\n")

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.n_chars += len(text)
