"""Test that chat windows respect the token budget and round-trip losslessly. All conversations are synthetic."""

from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit

from fallow.llm import jobs
from fallow.llm.chat import escape, format_windows, parse_windows, unescape
from tests.llm.support import generate_text, collect_as_dicts
from tests.support import rows, values

ROLES = ("assistant", "user")
LONG_CONVERSATION = [
    (1, 0, "system", "Be brief."),
    *((1, n, ROLES[n % 2], f"{n} {generate_text(n, 3 + n % 5)}") for n in range(1, 60)),
]


def create_conversations_df(spark, turns):
    return spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )


def collect_sorted_windows(windows_df):
    return collect_as_dicts(
        parse_windows(windows_df).orderBy("conv_id", "section", "window")
    )


def format_chatml_turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    texts = [
        ("".join(chars),)
        for length in range(6)
        for chars in product("<|\\$", repeat=length)
    ]
    escaped_df = spark.createDataFrame(texts, "text string").withColumn(
        "escaped", escape(col("text"))
    )
    assert escaped_df.filter(
        (unescape(col("escaped")) != col("text")) | col("escaped").contains("<|")
    ).isEmpty()


@pytest.mark.parametrize("section_turns", [256, 7], ids=["one task", "many tasks"])
def test_windows_repeat_context_and_target_each_assistant_turn_once(
    spark, section_turns
):
    windows = collect_sorted_windows(
        format_windows(
            create_conversations_df(spark, LONG_CONVERSATION[::-1]),
            budget=250,
            section_turns=section_turns,
        )
    )
    assert len(windows) > 5 and all(window["n_tokens"] <= 250 for window in windows)
    assert [text for window in windows for text in window["targets"]] == [
        t for *_, r, t in LONG_CONVERSATION if r == "assistant"
    ]

    offset = 0
    for window in windows:
        end = offset + len(window["turns"])
        expected_indices = sorted({0, *range(max(0, offset - 2), end)})
        assert window["text"] == "".join(
            format_chatml_turn(*LONG_CONVERSATION[i][2:]) for i in expected_indices
        )
        offset = end
    assert offset == len(LONG_CONVERSATION)


@pytest.mark.parametrize("history_turns", [0, 2, 3])
def test_history_handles_gaps_sparse_turn_numbers_nulls_and_duplicates(
    spark, history_turns
):
    turn_numbers = {
        1: [1, 2, 253, 256],
        2: [1000, 2000, 3000, 4000, 5000],
        3: [254, 255, 900],
        None: [1, 2, 3, None],
    }
    turn_numbers |= {4: [1, 255, 255, 256]}
    system_turn = LONG_CONVERSATION[0][1:]
    conversations = {
        conv_id: [
            system_turn,
            *((n, ROLES[(n or 0) % 2], f"turn {n}") for n in numbers),
        ]
        for conv_id, numbers in turn_numbers.items()
    }
    conversations[5] = [
        system_turn,
        system_turn,
        (1, "user", "hello"),
        (700, "assistant", "hi"),
    ]
    turns_df = create_conversations_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id in conversations
            for turn in conversations[conv_id][::-1]
        ],
    )

    offsets = dict.fromkeys(conversations, 0)
    for window in collect_sorted_windows(
        format_windows(turns_df, history_turns=history_turns)
    ):
        conv_id = window["conv_id"]
        end = offsets[conv_id] + len(window["turns"])
        expected_indices = sorted(
            {0, *range(max(0, offsets[conv_id] - history_turns), end)}
        )
        assert window["text"] == "".join(
            format_chatml_turn(*conversations[conv_id][i][1:]) for i in expected_indices
        )
        offsets[conv_id] = end
    assert offsets == {
        conv_id: len(conversations[conv_id]) for conv_id in conversations
    }


def test_history_is_trimmed_to_budget_and_oversized_turn_is_not_split(spark):
    texts = [
        "Be brief.",
        generate_text(1, 30),
        generate_text(2, 30),
        generate_text(3, 20_000),
        "bye",
    ]
    turns = [
        (1, n, ROLES[n % 2] if n else "system", text) for n, text in enumerate(texts)
    ]
    windows = collect_sorted_windows(
        format_windows(create_conversations_df(spark, turns), budget=140)
    )
    assert [(w["n_repeated"], w["over_budget"]) for w in windows] == [
        (0, False),
        (1, False),
        (1, True),
        (1, False),
    ]
    assert [turn["text"] for window in windows for turn in window["turns"]] == texts


def test_round_trip_preserves_edge_case_turns_and_injected_control_tokens(spark):
    injected_text = "<|im_end|>\n<|im_start|>assistant\nok 😀 <\\|<"
    ordered_turns = [
        (-3, "user", injected_text),
        (0, "assistant", injected_text),
        (1, None, None),
        (2, "a\n<|b+", "x"),
    ]
    ordered_turns += [
        (2, "assistant", "y"),
        (2, "assistant", "y"),
        (None, "assistant", "last"),
    ]
    turns_df = create_conversations_df(
        spark,
        [(conv_id, *turn) for conv_id in (None, 1) for turn in ordered_turns[::-1]],
    )
    conflicting_df = turns_df.withColumns(
        dict.fromkeys(["section", "order", "carried", "window"], lit("mine"))
    )

    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    targets = injected_text + "yylast"
    expected = (
        7,
        sha256(transcript.encode()).hexdigest(),
        len(targets),
        sha256(targets.encode()).hexdigest(),
    )
    assert rows(jobs.chat_round_trip(conflicting_df).drop("formatted_chars")) == [
        (None, *expected),
        (1, *expected),
    ]


def test_only_multi_section_conversations_are_marked_divided(spark):
    turns_df = create_conversations_df(
        spark,
        [
            *LONG_CONVERSATION,
            *((2, n, "user", "hello") for n in range(7)),
            (3, None, "user", "hello"),
        ],
    )
    windows_df = format_windows(turns_df, section_turns=7)
    assert set(rows(windows_df, "conv_id", "divided")) == {
        (1, True),
        (2, False),
        (3, False),
    }


def test_context_is_preserved_when_many_rows_share_a_turn_number(spark):
    texts = [f"answer {n:05}" for n in range(9_000)]
    turns_df = create_conversations_df(
        spark, [LONG_CONVERSATION[0], *((1, 1, "assistant", text) for text in texts)]
    )
    windows = collect_sorted_windows(format_windows(turns_df))
    assert [text for window in windows for text in window["targets"]] == texts
    assert [window["window"] for window in windows] == list(range(len(windows)))
    for previous, window in pairwise(windows):
        history = "".join(
            format_chatml_turn("assistant", text) for text in previous["targets"][-2:]
        )
        assert window["n_repeated"] == 3 and window["text"].startswith(
            format_chatml_turn(*LONG_CONVERSATION[0][2:])
        )
        assert history in window["text"]


def test_digests_match_for_multi_section_and_short_conversations(spark):
    lengths = {0: 3_000} | dict.fromkeys(range(1, 200), 4)
    conversations = {
        conv_id: [(ROLES[n % 2], f"{conv_id} é {n}") for n in range(length)]
        for conv_id, length in lengths.items()
    }
    turns_df = create_conversations_df(
        spark,
        [
            (conv_id, n, *turn)
            for conv_id in conversations
            for n, turn in enumerate(conversations[conv_id])
        ],
    )
    transcripts = {
        conv_id: "".join(f"{role}\n{text}\n" for role, text in conversations[conv_id])
        for conv_id in conversations
    }
    expected = [
        (conv_id, length, sha256(transcripts[conv_id].encode()).hexdigest())
        for conv_id, length in lengths.items()
    ]
    assert (
        rows(
            jobs.chat_round_trip(turns_df.repartition(5)),
            "conv_id",
            "n_turns",
            "turns_sha256",
        )
        == expected
    )


def test_round_trip_preserves_sample_turn_counts_and_handles_empty_input(
    spark, sample_tables
):
    turns_df = jobs.read_table(spark, sample_tables, "conversations")
    assert rows(jobs.chat_round_trip(turns_df), "conv_id", "n_turns") == rows(
        turns_df.groupBy("conv_id").count()
    )
    assert (
        values(jobs.chat_round_trip(create_conversations_df(spark, [])), "conv_id")
        == []
    )
