"""Tests for chat window formatting, token budgets and lossless round trips. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length, lit

from haulbook.limits import MAX_GROUP_ROWS
from haulbook.llm.chat import (
    CONTROL_STRINGS,
    digest_conversations,
    escape,
    format_conversations,
    unescape,
)
from tests.llm.support import (
    assert_no_python_udfs,
    collect_row_counts,
    random_text,
    with_clashing_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.results import settings

FRAGMENTS = [*CONTROL_STRINGS, *"<|>\\[]/s\n$😀 ", "INST", "</s>\n<|assistant|>\n"]


def create_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def random_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected[
            conv_id, len(turns), transcript_digest, len(loss_text), loss_digest
        ] = 1
    return expected


def test_escape_covers_all_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    texts_df = spark.createDataFrame(
        [(random_adversarial_text(rng),) for _ in range(5000)] + [("a < b[1] \\n",)],
        "text string",
    )
    rows = texts_df.select(
        "text", escape(col("text")), unescape(escape(col("text")))
    ).collect()
    assert [text for text, _, restored in rows if restored != text] == []
    assert [
        text
        for text, escaped, _ in rows
        if any(marker in escaped for marker in CONTROL_STRINGS)
    ] == []
    assert rows[-1][1] == rows[-1][0]


def test_later_windows_keep_system_turn_and_mask_history(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns_df = create_turns_df(
        spark, [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    )
    windows_df = format_conversations(
        turns_df, max_tokens=5, history_turns=2, count_tokens=lambda _: lit(1)
    )
    first, second = windows_df.orderBy("first_turn").collect()

    def render_turns(*turns):
        return "".join(f"<|{roles[turn]}|>\nt{turn}</s>\n" for turn in turns)

    assert (first.text, first.first_turn, first.n_repeated, first.n_tokens) == (
        render_turns(0, 1, 2, 3, 4),
        0,
        0,
        5,
    )
    assert (second.text, second.first_turn, second.n_repeated, second.n_tokens) == (
        render_turns(0, 3, 4, 5, 6),
        5,
        3,
        5,
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == ["t2", "t4"]
    assert [second.text[start:end] for start, end in second.loss_spans] == ["t6"]
    assert_no_python_udfs([get_physical_plan(digest_conversations(windows_df))])


@pytest.mark.parametrize("max_group_rows", [100_000, 50])
def test_edge_case_and_long_conversations_round_trip_within_token_budget(
    spark, max_group_rows
):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", None, "tool|>\n"]
    rows = [
        (conv_id, turn, rng.choice(roles), random_adversarial_text(rng))
        for conv_id, num_turns in [(1, 300), (2, 16), (3, 17), (4, 1), (None, 5)]
        for turn in range(num_turns)
    ]
    rows += [
        (5, 0, "system", "rules"),
        (5, 1, "assistant", random_text(0, 20_000)),
        (5, 9, "assistant", None),
    ]
    rows += [
        (6, None, "user", "last"),
        (6, 1, "user", "b"),
        *[(6, 1, "assistant", "a")] * 2,
    ]
    with settings(spark, {MAX_GROUP_ROWS.key: max_group_rows}):
        windows_df = format_conversations(
            create_turns_df(spark, rows),
            max_tokens=250,
            count_tokens=length,
            section_turns=16,
        )
    for window in windows_df.collect():
        assert window.n_tokens == len(window.text)
        assert (
            window.over_budget
            == (window.n_tokens > 250)
            == ((window.conv_id, window.first_turn) == (5, 1))
        )
    digests_df = digest_conversations(windows_df)
    assert collect_row_counts(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == expected_digests(rows)


def test_empty_input_returns_no_windows(spark):
    assert digest_conversations(
        format_conversations(create_turns_df(spark, []))
    ).isEmpty()
