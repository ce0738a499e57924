"""Tests for message reconstruction and chat formatting. All conversations are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.llm.chat import (
    ChatTemplate,
    reconstruct_messages,
    format_conversations,
    format_in_parts,
)
from tests.llm.support import create_test_df
from tests.support.compare import assert_rows

COLUMNS = "conv_id BIGINT, seq BIGINT, message_id BIGINT, kind STRING, role STRING, text STRING"
KINDS = ["message", "edit", "regenerate", "delete", "delta"]


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 1, 20, "message", "user", "Helo"),
        (1, 2, 10, "message", "assistant", None),
        (1, 3, 10, "delta", None, "Wrong"),
        (1, 4, 20, "edit", None, "Hello"),
        (1, 5, 10, "regenerate", None, "Good "),
        (1, 6, 10, "delta", None, "da"),
        (1, 6, 10, "delta", None, "da"),
        (1, 7, 10, "delta", None, "y"),
        (1, 8, 30, "message", "user", "Oops"),
        (1, 9, 30, "delete", None, None),
        (1, 10, 10, "rating", None, "5"),
    ]
    formatted = "<|user|>\nHello</s>\n<|assistant|>\nGood day</s>\n"
    result_df = format_conversations(create_test_df(spark, events[::-1], COLUMNS))
    assert_rows(result_df, [(1, formatted, [(formatted.index("Good"), 8)])])


def test_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, None, "delta", None, "c"),
        (None, 1, None, "delta", None, "b"),
        (None, 1, None, "message", None, "a"),
        (2, 1, 1, "delta", "tool", "never opened"),
        (3, 1, 1, "edit", "user", "x"),
        (3, 1, 1, "edit", "user", "y"),
        (3, 1, 1, "message", "user", "z"),
        (4, 1, 1, None, "user", "no kind"),
    ]
    expected = [
        (None, None, 1, "", "abc"),
        (2, 1, 1, "tool", "never opened"),
        (3, 1, 1, "user", "y"),
    ]
    assert_rows(reconstruct_messages(create_test_df(spark, events, COLUMNS)), expected)


def generate_event_log(seed):
    """Generate random events, including duplicates and tied, negative and null sequence numbers."""
    rng = random.Random(seed)
    events = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(-10, 60)]),
            rng.choice([None, *range(5)]),
            rng.choice([*KINDS, *["delta"] * 8]),
            rng.choice([None, "user", "assistant"]),
            rng.choice([None, "", "a", "b", "</s>"]),
        )
        for _ in range(1500)
    ]
    return events + events[::7]


def replay_events(events):
    """Compute the expected final messages by applying the events sequentially."""
    unique_events, role_candidates = set(), {}
    for conv_id, seq, message_id, kind, role, text in events:
        sort_seq, key = math.inf if seq is None else seq, (conv_id, message_id)
        unique_events.add((sort_seq, KINDS.index(kind), text or "", seq, key))
        if role:
            role_candidates.setdefault(key, []).append((sort_seq, role))
    roles = {key: min(candidates)[1] for key, candidates in role_candidates.items()}
    first_seqs, texts, is_deleted = {}, {}, {}
    for _, kind, text, seq, key in sorted(unique_events, key=lambda event: event[:3]):
        first_seqs.setdefault(key, seq)
        if KINDS[kind] == "delta":
            texts[key] = texts.get(key, "") + text
        else:
            texts[key], is_deleted[key] = text, KINDS[kind] == "delete"
    return [
        (*key, first_seqs[key], roles.get(key, ""), text)
        for key, text in texts.items()
        if not is_deleted.get(key)
    ]


@pytest.mark.parametrize("stretch", [1, 7, 4096])
def test_reconstruction_matches_sequential_replay(spark, stretch):
    events = generate_event_log(seed=4)
    assert_rows(
        reconstruct_messages(create_test_df(spark, events, COLUMNS), stretch),
        replay_events(events),
    )


def test_concatenated_parts_match_full_conversation_despite_column_collisions(spark):
    events_df = create_test_df(spark, generate_event_log(seed=5), COLUMNS)
    template = ChatTemplate()
    colliding_df = events_df.withColumns(
        dict.fromkeys(["stretch", "part", "place", "start", "last", "order"], lit("x"))
    )
    parts = (
        template.read_masked(format_in_parts(colliding_df, stretch=3))
        .orderBy("part")
        .collect()
    )
    concatenated = {}
    for part in parts:
        formatted, masked_texts = concatenated.get(part.conv_id, ("", []))
        concatenated[part.conv_id] = (
            formatted + part.formatted,
            masked_texts + part.masked_texts,
        )
    conversations = template.read_masked(format_conversations(events_df)).collect()
    assert concatenated == {
        row.conv_id: (row.formatted, row.masked_texts) for row in conversations
    }
    assert len(parts) > 2 * len(conversations)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "<eot>", ("</s>",))]
)
def test_arbitrary_text_round_trips_without_marker_injection(spark, template):
    rng = random.Random(9)
    fragments = [
        "</s>",
        "<|",
        "|>",
        "<",
        "|",
        ">",
        "&",
        "#",
        "60;",
        "&#38;",
        "\n",
        "\U0001f600",
    ]
    fragments += ["[INST]", "[/INST]", "<eot>"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = {
        n: [
            (rng.choice(["assistant", fuzz_text()]), fuzz_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    }
    chats[-1] = [("assistant", fuzz_text() * 90) for _ in range(1500)] + [
        ("assistant", "é" * 300_000)
    ]
    events = [
        (n, seq, seq, "message", *turn)
        for n, turns in chats.items()
        for seq, turn in enumerate(turns)
    ]
    rendered_df = template.read_masked(
        format_conversations(create_test_df(spark, events, COLUMNS), template)
    )
    rows = rendered_df.withColumn(
        "turns", template.read_turns(col("formatted"))
    ).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in rows} == chats
    for row in rows:
        assert row.masked_texts == [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]
        markers = template.role_open, template.role_close, template.turn_end
        assert {row.formatted.count(marker) for marker in markers} == {len(row.turns)}
        assert not any(marker in row.formatted for marker in template.reserved)


def test_rejects_markers_that_escaping_could_produce():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="###")


def test_empty_log(spark):
    assert format_conversations(create_test_df(spark, [], COLUMNS)).isEmpty()
