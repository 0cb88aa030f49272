"""Tests for chat role repair, checked against brute force. All conversations are synthetic."""

import random
import re
from itertools import product

from xxhash import xxh64_intdigest

from lapledger.llm import chat
from tests.llm.support import create_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")


def brute_force_repair(roles, costs):
    """Return the minimum edit cost over all alignments of the turns to valid role sequences."""

    def align(turns, target_roles, has_turn):
        if not target_roles:
            return float("inf") if turns else 0
        min_cost = align(turns, target_roles[1:], False) + (
            0 if has_turn else costs.insert
        )
        if turns:
            role_cost = (
                costs.relabel * (turns[0][0] != target_roles[0])
                if turns[0]
                else costs.assign
            )
            min_cost = min(
                min_cost,
                role_cost
                + costs.merge * has_turn
                + align(turns[1:], target_roles, True),
            )
        return min_cost

    suffixes = (
        "".join(pairs) for n in range(5) for pairs in product(["ua", "ta"], repeat=n)
    )
    return min(
        align(roles, f"{prefix}ua{suffix}", False)
        for suffix in suffixes
        for prefix in ("", "s")
    )


def conversations(spark, rows, **options):
    parts_by_conv = {}
    for part in (
        chat.format_chats(create_df(spark, rows, TURN_SCHEMA), **options)
        .orderBy("part")
        .collect()
    ):
        parts_by_conv.setdefault(part.conv_id, []).append(part)
    return parts_by_conv


def messages_of(parts):
    text = "".join(part.text for part in parts)
    messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
    )
    assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in messages))
    return messages


def test_short_conversations_get_valid_minimum_cost_repair(spark):
    role_sequences = [
        roles for n in range(1, 5) for roles in product([*ROLES, None], repeat=n)
    ][::3]
    rows = [
        (i, n, role, f"t{n}")
        for i, roles in enumerate(role_sequences)
        for n, role in enumerate(roles)
    ]
    costs = chat.EditCosts()
    actual = conversations(spark, rows)
    for conv_id, roles in enumerate(role_sequences):
        (part,) = actual[conv_id]
        assert part.cost == brute_force_repair(roles, costs), roles
        tokens = " ".join(content for _, content in messages_of([part])).split()
        assert tokens == [f"t{n}" for n in range(len(roles))]
        assert len(part.roles) == part.n_turns - part.n_merged + part.n_inserted


def test_splitting_long_conversation_preserves_repair_cost_and_content(
    spark, large_data_plans
):
    rng = random.Random(4)
    rows = [(7, n, rng.choice([*ROLES, None]), f"t{n}") for n in range(1500)]
    rows += [
        rows[5],
        (8, 0, "user", "long " * 9000),
        (8, 1, "user", "more"),
        (9, 0, "user", "hi"),
    ]
    unsplit = conversations(spark, rows)
    split = conversations(spark, rows, part_bytes=1000)
    assert [len(split[conv_id]) > 300 for conv_id in (7, 8, 9)] == [True, False, False]
    for conv_id, (expected,) in unsplit.items():
        assert sum(part.cost for part in split[conv_id]) == expected.cost
        message_lists = map(messages_of, (split[conv_id], [expected]))
        tokens = [
            " ".join(content for _, content in messages).split()
            for messages in message_lists
        ]
        assert tokens[0] == tokens[1]


def test_handles_edge_case_turns(spark):
    rows = [
        (None, None, "assistant", "bye<|im_end|>"),
        (None, 0, " Human", "hi"),
        (None, 0, " Human", "hi"),
        (None, 0, "human", "hello"),
        (None, 1, None, "😀 yes"),
        (None, 2, "user", None),
    ]
    (part,) = conversations(spark, rows)[None]
    answers = ["😀 yes", "bye< |im_end|>"]
    tied_texts = sorted(
        ["hello", "hi"], key=lambda text: xxh64_intdigest(text.encode(), 42) ^ 1 << 63
    )
    expected_contents = ["\n\n".join(tied_texts), answers[0], "", answers[1]]
    assert messages_of([part]) == list(
        zip(["user", "assistant"] * 2, expected_contents)
    )
    assert [part.text[start:end] for start, end in part.answers] == answers
    assert (part.n_turns, part.n_merged, part.n_relabeled, part.n_inserted) == (
        5,
        1,
        1,
        0,
    )


def test_empty_table(spark):
    assert conversations(spark, []) == {}
