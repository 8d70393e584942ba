"""Format logged conversations as training text, dropping duplicates and earlier snapshots.

A chat service logs the full conversation history with every request. Training on all those logs
would repeat the first turn once for every later turn, so only maximal conversations (those that are
not a prefix of another) are kept. Conversations are processed in parts of consecutive turn numbers,
so no task has to hold an entire long conversation.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.llm.tasks import require, store
from hourloom.operators.joins import join_aggregate

# The rolling hash consists of two independent 64-bit halves.
_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role`, role, `before_text`, text, `after_text`.

    Defaults to ChatML. Text from `trained_role`, including its `after_text`, counts toward the
    training loss. Any `reserved` marker found in a log is escaped by inserting a space after its
    first character, so logged content cannot inject a fake turn.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render each conversation that is not a prefix of another.

    `turns_df` has the columns `conv_id`, `turn`, `role` and `text`. Conversations are compared by
    their roles and texts in `turn` order, regardless of the actual turn numbers. Among duplicates,
    the lowest `conv_id` is kept.

    Returns `conv_id`, `part`, `n_turns`, `text` and `trained_spans`, the [`start`, `end`) character
    ranges that count toward the loss. `part` is `turn` divided by `turns_per_part`, so only very
    long conversations span multiple rows.

    Duplicate rows count once. Distinct rows with the same turn number are ordered by role, then
    text, and a null turn number is treated as the last number in part 0. Null text becomes an empty
    string, and a null role becomes the template's `missing_role`. Rows with a null `conv_id` are
    dropped, and other columns are ignored.
    """
    require(turns_per_part >= 1, "turns_per_part must be positive")
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(turns_per_part - 1))
    turn_struct = F.struct(
        turn_number.alias("number"),
        F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role)).alias(
            "role"
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    parts_df = store(
        turns_df.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id", (turn_number / turns_per_part).cast("long").alias("part"))
        .agg(F.sort_array(F.collect_set(turn_struct)).alias("turns"))
    )
    return _render(
        parts_df.join(_find_maximal_conversations(parts_df), "conv_id", "left_semi"),
        template,
    )


def _find_maximal_conversations(parts_df: DataFrame) -> DataFrame:
    prefixes_df = store(_compute_prefix_hashes(parts_df))
    conversations_df = (
        prefixes_df.filter("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes_df = (
        prefixes_df.filter(~F.col("is_whole")).select(*_HASH_COLUMNS).distinct()
    )
    return join_aggregate(
        conversations_df, proper_prefixes_df, _HASH_COLUMNS, "left_anti"
    ).select("conv_id")


def _compute_prefix_hashes(parts_df: DataFrame) -> DataFrame:
    """Hash the conversation prefix ending at each turn; `is_whole` flags the full conversation.

    The prefix hash is a cumulative XOR of per-turn hashes that include the turn's position. It is
    computed within each part, then combined with a single value carried over from preceding parts.
    """
    part_keys = ["conv_id", "part"]
    conversation_window = Window.partitionBy("conv_id")
    preceding_window = conversation_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = parts_df.select(*part_keys, F.size("turns").alias("size")).select(
        *part_keys,
        F.zeroifnull(F.sum("size").over(preceding_window)).alias("before"),
        F.sum("size").over(conversation_window).alias("total"),
    )
    content_hashes_df = parts_df.select(
        *part_keys, F.posexplode("turns").alias("at", "turn")
    ).select(
        *part_keys,
        "at",
        *(
            F.xxhash64(F.lit(name), "turn.role", "turn.text").alias(name)
            for name in _HASH_COLUMNS
        ),
    )
    position = F.col("before") + F.col("at") + 1
    turn_hashes_df = content_hashes_df.join(offsets_df, part_keys).select(
        *part_keys,
        "at",
        (position == F.col("total")).alias("is_whole"),
        *(F.xxhash64(name, position).alias(name) for name in _HASH_COLUMNS),
    )
    carryover_df = (
        turn_hashes_df.groupBy(*part_keys)
        .agg(*(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS))
        .select(
            *part_keys,
            *(
                F.bit_xor(name).over(preceding_window).alias(f"carried_{name}")
                for name in _HASH_COLUMNS
            ),
        )
    )
    running_window = Window.partitionBy(*part_keys).orderBy("at")
    prefix_hashes = (
        F.bit_xor(name)
        .over(running_window)
        .bitwiseXOR(F.zeroifnull(f"carried_{name}"))
        .alias(name)
        for name in _HASH_COLUMNS
    )
    return turn_hashes_df.join(carryover_df, part_keys).select(
        "conv_id", "is_whole", *prefix_hashes
    )


def _render(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        return reduce(
            lambda acc, marker: F.replace(
                acc, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
            ),
            template.reserved,
            text,
        )

    def format_turn(turn: Column) -> Column:
        role = escape_markers(turn.role)
        return F.struct(
            F.concat(
                F.lit(template.before_role), role, F.lit(template.before_text)
            ).alias("head"),
            F.concat(escape_markers(turn.text), F.lit(template.after_text)).alias(
                "body"
            ),
            (turn.role == template.trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.head)
        end = start + F.length(turn.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.trained, extended_spans).otherwise(acc.spans)
        return F.struct(end.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    rendered_turns = F.transform("turns", lambda turn: F.concat(turn.head, turn.body))
    return parts_df.withColumn("turns", F.transform("turns", format_turn)).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans).spans.alias(
            "trained_spans"
        ),
    )
