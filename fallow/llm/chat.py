"""Format conversations as training windows with a token budget and a loss mask.

Each turn is serialized as `<|im_start|>role\\ntext<|im_end|>\\n`. Text is escaped by inserting a backslash
between `<` and `|`, in addition to any already there, so it can never contain a special token and the
escaping is always reversible. Roles are URL-encoded, which leaves ordinary names unchanged.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    pmod,
    rank,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from fallow.llm.batches import map_partitions
from fallow.llm.tokenizer import Encoder, broadcast_encoder
from fallow.operators.skew import skew_safe_join, apply_bloom_filter
from fallow.storage.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_COLUMNS = """
    section long, window int, divided boolean, text string, n_tokens long, over_budget boolean, n_repeated int,
    loss_spans array<struct<start: int, end: int>>"""

_NULL_SECTION_ID = 2**63 - 1

# At the default section size, only duplicate or null turn numbers can make a section reach this limit.
_MAX_TURNS_IN_MEMORY = 4096


def escape(text: Column) -> Column:
    """Escape special-token delimiters so the text can be safely embedded in a turn."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_windows(
    turns_df: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    section_turns: int = 256,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split conversations into windows of whole turns, with each assistant message a training target exactly once.

    Subsequent windows start with the conversation's first system turn and as many recent turns as the
    budget allows. This repeated context is never a target. Turns are never truncated: one that does not fit
    alongside the system turn gets its own window, flagged `over_budget`.

    Null texts and roles are treated as empty strings. Rows are sorted by turn (nulls last), role and text,
    and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. A task
    buffers only a few thousand rows at a time, regardless of how many share a turn number.

    Args:
        turns_df: DataFrame with columns `conv_id`, `turn` (an integer), `role` and `text`.
        budget: Maximum tokens per window, counted turn by turn and including turn markers.
        history_turns: Maximum number of preceding turns to repeat as context.
        section_turns: A new window starts at every multiple of this turn number, so a very long conversation
            can be split across tasks. History and the system turn carry over, even across gaps in turn numbers.
        tokenizer_path: Path to the tokenizer used to count tokens.

    Returns:
        A DataFrame with `conv_id`, `section` and `window` (together the sort key), `text`, `n_tokens`, `over_budget`,
        `n_repeated` (number of leading context turns) and `loss_spans` (targets, as code point offsets into `text`).
        A section's windows are contiguous and in order. `divided` is true if the conversation has multiple sections.
    """
    if not 0 <= history_turns <= section_turns:
        raise ValueError("history_turns must lie between 0 and section_turns")
    get_encoder = broadcast_encoder(turns_df.sparkSession, tokenizer_path)
    schema = StructType(
        [turns_df.schema["conv_id"], *StructType.fromDDL(_WINDOW_COLUMNS)]
    )

    def build_partition_windows(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            first_row = next(section_rows)
            is_split = first_row["role"] is None
            chunks = _chunk_turns(
                [] if is_split else [first_row], section_rows, history_turns
            )
            windows = (
                window
                for chunk in chunks
                for window in _build_windows(
                    chunk, get_encoder(), budget, history_turns
                )
            )
            for window_idx, window in enumerate(windows):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "window": window_idx,
                    "divided": is_split,
                    **window,
                }

    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    sorted_df = (
        _assign_sections(turns_df, history_turns, section_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "order")
        .select("conv_id", "section", "carried", "order.role", "order.text")
        .withColumns({"header": header, "text": escape(col("text"))})
    )
    return map_partitions(sorted_df, build_partition_windows, schema)


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse each window, adding its non-repeated `turns` (`role`, `text`) and loss-mask `targets`, both unescaped."""
    serialized_turns = regexp_extract_all(
        "text", lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
    )
    new_turns = F.filter(serialized_turns, lambda _, idx: idx >= col("n_repeated"))
    targets = transform(
        "loss_spans",
        lambda span: unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return windows_df.withColumns(
        {"turns": transform(new_turns, _parse_turn), "targets": targets}
    )


def _parse_turn(written: Column) -> Column:
    parts = split(written, "\n", 2)
    return struct(url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text"))


def _assign_sections(
    turns_df: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    """Assign each turn to a section and copy context turns into later sections, flagged as `carried`.

    In multi-section conversations, each section also gets a marker row with a null `order`, which sorts first.
    """
    turn_number = col("turn").cast("long")
    role, text = (
        coalesce(column, lit("")).alias(column) for column in ("role", "text")
    )
    offset = pmod(turn_number, lit(section_turns))
    section = coalesce(
        call_function("div", turn_number - offset, lit(section_turns)),
        lit(_NULL_SECTION_ID),
    )
    sectioned_turns_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        section.alias("section"),
        struct(
            turn_number.isNull().alias("unnumbered"),
            turn_number.alias("turn"),
            role,
            text,
        ).alias("order"),
    )
    sections_df = _summarize_split_sections(sectioned_turns_df)
    # Fetch one extra turn to distinguish the first system turn from a duplicate of it in the history.
    history_df = _get_preceding_turns(
        sectioned_turns_df, sections_df, history_turns + 1
    )
    first_system_df = (
        sections_df.filter(col("system").isNotNull())
        .groupBy("conversation")
        .agg(F.min("system").alias("order"), F.min("section").alias("home"))
    )
    markers_df = sections_df.select("conversation", "section")
    system_df = skew_safe_join(
        markers_df, first_system_df, "conversation", "inner"
    ).filter(col("section") > col("home"))
    context_df = (
        history_df.unionByName(system_df.drop("home").withColumn("copy", lit(0)))
        .distinct()
        .drop("copy")
    )
    carried_df = context_df.unionByName(
        markers_df, allowMissingColumns=True
    ).withColumn("carried", lit(True))
    combined_df = sectioned_turns_df.withColumn("carried", lit(False)).unionByName(
        carried_df
    )
    return combined_df.select("conversation.conv_id", "section", "order", "carried")


def _summarize_split_sections(sectioned_turns_df: DataFrame) -> DataFrame:
    """Return the `size` and first `system` turn, if any, of each section in multi-section conversations."""
    conversations_df = sectioned_turns_df.groupBy("conversation").agg(
        (F.min("section") < F.max("section")).alias("divided")
    )
    split_keys_df = materialize(
        conversations_df.filter("divided").select("conversation")
    )
    first_system_turn = F.min(when(col("order.role") == SYSTEM, col("order"))).alias(
        "system"
    )
    turn_count = count("*").alias("size")
    sections_df = (
        apply_bloom_filter(sectioned_turns_df, split_keys_df, "conversation")
        .groupBy("conversation", "section")
        .agg(first_system_turn, turn_count)
    )
    return materialize(
        skew_safe_join(sections_df, split_keys_df, "conversation", "left_semi")
    )


def _get_preceding_turns(
    sectioned_turns_df: DataFrame, sections_df: DataFrame, n_turns: int
) -> DataFrame:
    """Return the last `n_turns` turns before each section, looking back across as many sections as needed.

    `copy` numbers duplicate rows from 0. Only section IDs and sizes are partitioned by conversation alone.
    """
    section_keys = ["conversation", "section"]
    conversation_window = Window.partitionBy("conversation").orderBy("section")
    start = (col("end") - col("size")).alias("start")
    section_pairs_df = (
        sections_df.select(
            *section_keys, "size", F.sum("size").over(conversation_window).alias("end")
        )
        .withColumn(
            "following",
            collect_list(struct("section", start)).over(
                conversation_window.rowsBetween(1, n_turns)
            ),
        )
        .select(*section_keys, "end", explode("following").alias("later"))
    )
    latest_first_window = Window.partitionBy(*section_keys).orderBy(desc("order"))
    last_turns_df = (
        apply_bloom_filter(sectioned_turns_df, sections_df, "conversation")
        .withColumn("from_end", row_number().over(latest_first_window))
        .filter(col("from_end") <= n_turns)
        .withColumn("copy", col("from_end") - rank().over(latest_first_window))
    )
    preceding_df = skew_safe_join(
        last_turns_df, section_pairs_df, section_keys, "inner"
    ).filter(col("later.start") - col("end") + col("from_end") <= n_turns)
    return preceding_df.select("conversation", "later.section", "order", "copy")


def _chunk_turns(
    buffer: list[dict], turns: Iterator[dict], history_turns: int
) -> Iterator[list[dict]]:
    """Yield a section's turns in bounded chunks, each prefixed with context from the preceding chunks."""
    buffer = [*buffer, *islice(turns, _MAX_TURNS_IN_MEMORY)]
    yield buffer
    while next_turns := list(islice(turns, _MAX_TURNS_IN_MEMORY)):
        system_idx, history_start = (
            _find_first_system_turn(buffer),
            len(buffer) - history_turns,
        )
        buffer = [
            turn | {"carried": True}
            for idx, turn in enumerate(buffer)
            if idx == system_idx or idx >= history_start
        ]
        buffer += next_turns
        yield buffer


def _find_first_system_turn(turns: Sequence[dict]) -> int:
    return next(
        (idx for idx, turn in enumerate(turns) if turn["role"] == SYSTEM), len(turns)
    )


def _build_windows(
    turns: Sequence[dict], encode: Encoder, budget: int, history_turns: int
) -> Iterator[dict]:
    serialized_turns = [turn["header"] + turn["text"] + TURN_END for turn in turns]
    token_counts = [len(encode(text)) for text in serialized_turns]
    first_new_idx = sum(turn["carried"] for turn in turns)
    for context_indices, new_indices in _plan_window_spans(
        token_counts,
        _find_first_system_turn(turns),
        first_new_idx,
        budget,
        history_turns,
    ):
        turn_indices = [*context_indices, *new_indices]
        turn_ends = dict(
            zip(
                turn_indices,
                accumulate(len(serialized_turns[idx]) for idx in turn_indices),
                strict=True,
            )
        )
        target_ends = {
            idx: turn_ends[idx] - len(TURN_END)
            for idx in new_indices
            if turns[idx]["role"] == ASSISTANT
        }
        n_tokens = sum(token_counts[idx] for idx in turn_indices)
        yield {
            "text": "".join(serialized_turns[idx] for idx in turn_indices),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget,
            "n_repeated": len(context_indices),
            "loss_spans": [
                (end - len(turns[idx]["text"]), end) for idx, end in target_ends.items()
            ],
        }


def _plan_window_spans(
    token_counts: Sequence[int],
    system_idx: int,
    start: int,
    budget: int,
    history_turns: int,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, using prefix sums of the token counts."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        for history_start in range(max(0, start - history_turns), start + 1):
            system_indices = [system_idx] if system_idx < history_start else []
            remaining_budget = budget - sum(token_counts[idx] for idx in system_indices)
            end = (
                bisect_right(prefix_sums, prefix_sums[history_start] + remaining_budget)
                - 1
            )
            if end > start:
                break
        end = max(end, start + 1)
        yield [*system_indices, *range(history_start, start)], range(start, end)
        start = end
