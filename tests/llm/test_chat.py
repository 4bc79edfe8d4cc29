"""Tests for chat window token budgets, loss masks and lossless round trips, on synthetic turns."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import rows_of
from tillwise.llm.chat import WindowSettings, format_conversations, parse_windows
from tillwise.llm.queries import compute_conversation_digests

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = "<s> </s> [INST] [/INST] [SYS] [/SYS] [REPLY] [ROLE] [/ROLE] & &lt; &amp; &#91; [ < s> 😀 é"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_window_repeats_system_turn_and_masks_history(frame):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns = frame(
        TURN_SCHEMA, *((1, i, role, f"{role[0]}{i}") for i, role in enumerate(roles))
    )
    windows = format_conversations(turns, WindowSettings(max_tokens=50), tokens=lit(7))
    assert rows_of(windows, "part", "text") == [
        (0, "<s>[SYS]s0[/SYS][INST]u1[/INST][REPLY]a2</s>[INST]u3[/INST][REPLY]a4</s>"),
        (1, "<s>[SYS]s0[/SYS][INST]u3[/INST][REPLY]a4</s>[INST]u5[/INST][REPLY]a6</s>"),
    ]
    masks = rows_of(parse_windows(windows), "part", "n_tokens", "n_repeated", "targets")
    assert masks == [(0, 50, 0, ["a2", "a4"]), (1, 50, 3, ["a6"])]


def test_adversarial_conversations_round_trip_within_token_budget(
    frame, with_clashing_columns
):
    rng = random.Random(7)

    def make_text():
        return "".join(
            rng.choices([*FRAGMENTS.split(), "\n"], k=rng.choice([0, 3, 9, 20, 200]))
        )

    roles = ["user", "assistant", "user", "assistant", "tool[/ROLE]", ""]
    chats = {
        conv_id: [("system", "rules")] * (conv_id % 2)
        + [(rng.choice(roles), make_text()) for _ in range(rng.choice([1, 4, 70]))]
        for conv_id in range(20)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in chats
        for i, turn in enumerate(chats[conv_id])
    ]
    settings = WindowSettings(max_tokens=80, history_tokens=30, section_turns=16)
    windows = format_conversations(
        with_clashing_columns(frame(TURN_SCHEMA, *rows[::-1])), settings
    )
    parsed = parse_windows(windows).orderBy("conv_id", "section", "part").collect()

    assert {window.conv_id for window in parsed} == set(chats)
    for conv_id, group in groupby(parsed, lambda window: window.conv_id):
        parts = list(group)
        assert [tuple(turn) for window in parts for turn in window.turns] == chats[
            conv_id
        ]
        replies = [text for role, text in chats[conv_id] if role == "assistant"]
        assert [target for window in parts for target in window.targets] == replies
        assert all(window.n_tokens <= 80 or len(window.turns) == 1 for window in parts)
        assert all(
            window.text.startswith("<s>[SYS]rules") == conv_id % 2 for window in parts
        )
    assert any(
        window.section and not window.part and window.n_repeated > 1
        for window in parsed
    )


def reference_windows(turns, settings):
    """Return each window's repeated and new turn indices, given ``(role, tokens)`` pairs."""

    def count_tokens(indices):
        return sum(turns[index][1] + 3 for index in indices)

    prefix = [0] * (turns[0][0] == "system")
    windows = []
    for index in range(len(turns)):
        if (
            windows
            and count_tokens([*sum(windows[-1], []), index]) <= settings.max_tokens
        ):
            windows[-1][1].append(index)
            continue
        history = [*range(max(index - settings.history_turns, len(prefix)), index)]
        budget = min(
            settings.history_tokens,
            settings.max_tokens - count_tokens([*prefix, index]),
        )
        while history and count_tokens(history) > budget:
            history.pop(0)
        windows.append((prefix + history if index else [], [index]))
    return windows


def test_section_size_does_not_affect_window_boundaries(frame):
    rng = random.Random(9)
    roles = ["user", "assistant", "assistant", "system"]
    counts = [0, 0, 0, 1, 2, 9, 30, 70]
    chats = {
        conv_id: [
            (first_role, tokens),
            *zip(rng.choices(roles, k=size), rng.choices(counts, k=size)),
        ]
        for conv_id, (first_role, tokens, size) in enumerate(
            [
                ("system", 5, 1500),
                ("user", 0, 700),
                ("system", 99, 300),
                ("system", 0, 0),
            ]
        )
    } | {4: [("assistant", 0)] * 257}
    rows = [
        (c, n, role, f"{n}", size)
        for c in chats
        for n, (role, size) in enumerate(chats[c])
    ]
    turns = frame(f"{TURN_SCHEMA}, size int", *rows)

    def collect_windows(section_turns):
        settings = WindowSettings(60, history_tokens=20, section_turns=section_turns)
        windows = format_conversations(turns, settings, col("size"))
        columns = "conv_id", "text", "n_tokens", "n_repeated", "loss_spans"
        return windows.orderBy("conv_id", "section", "part").select(*columns).collect()

    baseline = collect_windows(10_000)
    assert [
        (w.n_repeated, [*map(int, re.findall(r"\d+", w.text))]) for w in baseline
    ] == [
        (len(repeated), repeated + new)
        for turns in chats.values()
        for repeated, new in reference_windows(
            turns, WindowSettings(60, history_tokens=20)
        )
    ]
    for section_turns in (1, 16, 256):
        assert collect_windows(section_turns) == baseline


def test_turn_number_gaps_do_not_affect_windows(frame):
    def collect_windows(to_turn_number):
        roles = ["system", *["user", "assistant"] * 20]
        rows = [
            (n, to_turn_number(i), roles[i], f"turn {i}")
            for n in (5, 41)
            for i in range(n)
        ]
        settings = WindowSettings(max_tokens=40, section_turns=16)
        return rows_of(format_conversations(frame(TURN_SCHEMA, *rows), settings))

    assert collect_windows(lambda i: 1000 * i - 7000) == collect_windows(lambda i: i)


@pytest.mark.parametrize("conv_id, turn", [(1, 3), (None, None)])
def test_tied_turns_are_split_into_bounded_sections(
    frame, session_settings, conv_id, turn
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = sorted(["again"] * 300 + [f"reply {i}" for i in range(200)])
    turns = frame(
        TURN_SCHEMA, *((conv_id, turn, "assistant", text) for text in texts)
    ).repartition(6)
    settings = WindowSettings(max_tokens=128, history_turns=0, section_turns=32)
    windows = parse_windows(format_conversations(turns, settings, tokens=lit(1)))
    actual = windows.orderBy("section", "part").collect()
    assert [len(window.turns) for window in actual] == [32] * 15 + [20]
    assert [window.section for window in actual] == list(range(16))
    assert [target for window in actual for target in window.targets] == texts


def test_digests_handle_nulls_ties_duplicates_and_long_turns(frame):
    long_text = "word " * 200_000
    rows = [(1, None, "user", "z"), (1, 1, "user", None), (1, 1, None, "b")]
    rows += [
        (1, 0, "assistant", "é"),
        (1, 0, "assistant", "é"),
        (None, 0, "user", long_text),
    ]

    digests = compute_conversation_digests(frame(TURN_SCHEMA, *rows)).drop(
        "formatted_chars", "n_windows"
    )
    assert rows_of(digests) == [
        (None, 1, digest(f"user\n{long_text}\n"), 0, digest("")),
        (
            1,
            5,
            digest("assistant\né\nassistant\né\n\nb\nuser\n\nuser\nz\n"),
            2,
            digest("éé"),
        ),
    ]


def test_digests_cover_single_and_multi_section_conversations(frame):
    sizes = (256, 257, 600)
    rows = [(size, i, "assistant", f"{i},") for size in sizes for i in range(size)]
    actual = rows_of(
        compute_conversation_digests(frame(TURN_SCHEMA, *rows)),
        "conv_id",
        "n_turns",
        "loss_sha256",
    )
    assert actual == [
        (size, size, digest("".join(f"{i}," for i in range(size)))) for size in sizes
    ]


def test_empty_input_produces_no_digests(frame):
    assert rows_of(compute_conversation_digests(frame(TURN_SCHEMA))) == []
