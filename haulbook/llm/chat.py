"""Format conversations as training windows within a token budget, using only Spark SQL functions.

A turn is rendered as `<|role|>`, a newline, its text, `</s>` and a newline. Control strings in roles and
texts are escaped with a backslash after their first character to prevent turn injection.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from haulbook.functions.columns import integer_divide
from haulbook.operators.ordered import (
    OrderedGroups,
    previous_non_null,
    running_row_number,
    total,
)

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# This template's delimiters, plus special tokens used by common tokenizers and chat templates.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    """Insert a backslash into each control string, including already escaped ones. Other text is unchanged."""
    return regexp_replace(text, _control_prefix_pattern(followed_by=""), r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(
        text, "(" + _control_prefix_pattern(followed_by=r"\\") + r")\\", "$1"
    )


def rough_token_count(text: Column) -> Column:
    """Estimate the subword token count. A token is 1-4 ASCII letters, 1-3 digits or one other non-space character."""
    return regexp_count(text, lit(r"[A-Za-z]{1,4}|[0-9]{1,3}|[^\x20]"))


def format_conversations(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_turns: int = 2,
    count_tokens: Callable[[Column], Column] = rough_token_count,
    section_turns: int = 512,
) -> DataFrame:
    """Format each conversation's rows (`conv_id`, `turn`, `role`, `text`) as windows of complete turns.

    Turns are added to a window while it fits in `max_tokens`, as measured by `count_tokens` on the rendered turns.
    Each window starts with the active system turn and repeats up to `history_turns` previous turns, as long as its
    first new turn still fits. Windows also end every `section_turns` turns, so no task holds a whole conversation.

    Returns one row per window: `conv_id`, `first_turn` (zero-based position of the first new turn), `text`,
    `n_tokens`, `n_repeated` (number of turns before the first new one), `over_budget` and `loss_spans`. Loss spans
    are the code point ranges of the new assistant texts, so each text is a training target exactly once.

    Turns are never truncated: one that does not fit alongside the system turn gets an `over_budget` window. Null
    roles and texts are treated as empty, null turn numbers sort last, and ties are broken by role and text. Duplicate
    rows are separate turns, rows with a null `conv_id` form one conversation, and other columns are ignored.
    """
    if max_tokens < 1 or not 0 <= history_turns < section_turns:
        raise ValueError(
            "max_tokens must be at least 1, and history_turns from 0 to below section_turns"
        )
    # Copy the last turns of each section into the next section as history.
    first_section = integer_divide("turn.place", section_turns)
    last_section = integer_divide(col("turn.place") + history_turns, section_turns)
    sections = (
        _compute_turn_prefix_sums(turns, count_tokens)
        .withColumn("section", explode(sequence(first_section, last_section)))
        .groupBy("conv_id", "section")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("carried", when(col("section") > 0, history_turns).otherwise(0))
        .where(size("turns") > col("carried"))
        .withColumn("openings", _openings(max_tokens, history_turns))
    )

    def to_window(window_start: Column, index: Column) -> Column:
        end = coalesce(get("openings", index + 1)["new"], size("turns"))
        return _build_window(
            window_start["first"], window_start["new"], end, max_tokens
        )

    return sections.select("conv_id", inline(transform("openings", to_window)))


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's `text`, adding its new `turns` and the `targets` in its loss spans, both unescaped."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = split(
            substr(rendered_turn, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def extract_target(span: Column) -> Column:
        return unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    rendered_turns = split("text", re.escape(TURN_END))
    new_turns = F.filter(
        rendered_turns, lambda text, index: (index >= col("n_repeated")) & (text != "")
    )
    return windows.withColumns(
        {
            "turns": transform(new_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Parse the windows and compute per-conversation counts and checksums for validation against the source.

    `turns_sha256` covers each turn's role, newline, text and newline; `loss_chars` and `loss_sha256` cover the
    targets. SHA-256 has no partial aggregation, so unlike in formatting, each conversation must fit in one row.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    window_content = struct(
        "first_turn",
        array_join(lines, "").alias("lines"),
        array_join("targets", "").alias("loss"),
    )
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(window_content)).alias("parts"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.lines", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _control_prefix_pattern(followed_by: str) -> str:
    """Build a regex matching the first character of a control string, allowing backslashes before the remainder."""
    return "|".join(
        rf"{re.escape(token[0])}(?={followed_by}\\*+{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )


def _render_turn(role: Column, text: Column) -> Column:
    return concat(
        lit(ROLE_START), escape(role), lit(ROLE_END), escape(text), lit(TURN_END)
    )


def _compute_turn_prefix_sums(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each `turn` with inclusive prefix sums of token and character counts.

    A window starting at a turn is prefixed with that turn's `system` prompt. The `*_origin` fields hold the
    prefix-sum offset at which that window starts, so any window's size takes a single subtraction.
    """
    role, text = col("role"), col("text")
    df = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    df = df.withColumn("written", _render_turn(role, text)).withColumns(
        {
            "unnumbered": col("turn").isNull(),
            "tokens": count_tokens(col("written")),
            "chars": length("written"),
        }
    )
    scanned = OrderedGroups.of(
        df.drop("written"), ["conv_id"], ["unnumbered", "turn", "role", "text"]
    ).scan(
        number=running_row_number(),
        tokens_through=total("tokens"),
        chars_through=total("chars"),
        last_system=previous_non_null(
            when(role == SYSTEM, struct("text", "tokens", "chars"))
        ),
    )
    system_prompt = when(role != SYSTEM, col("last_system"))
    start_offsets = (
        (
            col(f"{unit}_through") - col(unit) - coalesce(system_prompt[unit], lit(0))
        ).alias(f"{unit}_origin")
        for unit in ("tokens", "chars")
    )
    turn = struct(
        (col("number") - 1).alias("place"),
        _render_turn(role, text).alias("written"),
        _render_turn(lit(SYSTEM), system_prompt["text"]).alias("system"),
        when(role == ASSISTANT, length(escape(text)))
        .otherwise(0)
        .alias("target_chars"),
        "tokens_through",
        "chars_through",
        *start_offsets,
    )
    return scanned.rows.select("conv_id", turn.alias("turn"))


def _count_window_tokens(first_idx: Column, last_idx: Column) -> Column:
    """Count the tokens in a window spanning `turns` from `first_idx` to `last_idx`, inclusive."""
    return (
        col("turns")[last_idx]["tokens_through"]
        - col("turns")[first_idx]["tokens_origin"]
    )


def _openings(max_tokens: int, history_turns: int) -> Column:
    """Return the indexes in `turns` of the `first` turn and first `new` turn of each window in a section."""

    def assign_turn(window_starts: Column, index: Column) -> Column:
        candidate_starts = sequence(greatest(index - history_turns, lit(0)), index)
        first_idx = coalesce(
            array_min(
                F.filter(
                    candidate_starts,
                    lambda start: _count_window_tokens(start, index) <= max_tokens,
                )
            ),
            index,
        )
        fits_current_window = (
            _count_window_tokens(try_element_at(window_starts, lit(-1))["first"], index)
            <= max_tokens
        )
        window_start = struct(first_idx.alias("first"), index.alias("new"))
        return when(fits_current_window, window_starts).otherwise(
            concat(window_starts, array(window_start))
        )

    initial_starts = array().cast("array<struct<first: int, new: int>>")
    return aggregate(
        sequence(col("carried"), size("turns") - 1), initial_starts, assign_turn
    )


def _build_window(
    first_idx: Column, first_new_idx: Column, end_idx: Column, max_tokens: int
) -> Column:
    start_turn = col("turns")[first_idx]

    def to_loss_span(turn: Column) -> Column:
        span_end = (
            turn["chars_through"] - start_turn["chars_origin"] - len(TURN_END)
        ).cast("int")
        return struct(
            (span_end - turn["target_chars"]).alias("start"), span_end.alias("end")
        )

    target_turns = F.filter(
        F.slice("turns", first_new_idx + 1, end_idx - first_new_idx),
        lambda turn: turn["target_chars"] > 0,
    )
    return struct(
        col("turns")[first_new_idx]["place"].alias("first_turn"),
        concat_ws(
            "",
            start_turn["system"],
            F.slice("turns", first_idx + 1, end_idx - first_idx)["written"],
        ).alias("text"),
        _count_window_tokens(first_idx, end_idx - 1).alias("n_tokens"),
        (
            first_new_idx - first_idx + start_turn["system"].isNotNull().cast("int")
        ).alias("n_repeated"),
        (_count_window_tokens(first_idx, end_idx - 1) > max_tokens).alias(
            "over_budget"
        ),
        transform(target_turns, to_loss_span).alias("loss_spans"),
    )
