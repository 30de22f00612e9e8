"""Chat formatting with perspective rotation, using only Spark SQL functions.

A conversation with ``n`` participants yields ``n`` training examples. In each, one participant is
the assistant, the others are named users, and the loss covers only the assistant's turns.

Every example contains the whole conversation. To bound row size, it is stored as a sequence of
segments, almost always just one. Segment boundaries and offsets are computed from lengths alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    left,
    length,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
)

from areacast.llm.tables import disable_broadcast, stored

# ChatML markers that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"
FIXED_ROLES = ("system", "tool")

# Added to each turn's text length when sizing segments, which also caps the turns per segment.
TURN_OVERHEAD = 256

_MESSAGE_KEY = ["conversation", "order"]
_SEGMENT_KEY = ["conversation", "part"]


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    fixed_roles: Sequence[str] = FIXED_ROLES,
    segment_size: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``text`` and a speaker column once per participant.

    Output rows have ``conv_id``, ``assistant`` (the participant's name), a zero-based ``segment``,
    ``start``, ``n_turns``, ``text``, ``turn_mask`` (which turns are the assistant's) and
    ``loss_spans`` (their content and end markers). Offsets are character positions in the full
    example, which is its segments' texts concatenated in order and does not depend on
    ``segment_size``. Turns are never split, regardless of length.

    Speakers in ``fixed_roles`` keep their role and never become the assistant. A null speaker
    becomes ``unknown``, null text becomes empty, and null ids form one conversation. Duplicate rows
    are dropped. Turns are ordered by number, nulls first, with ties broken by speaker, text prefix
    and text hash. ChatML markers inside a text are escaped. Special characters in header names are
    percent-encoded, so names stay distinct. Other columns are ignored. The result is empty if there
    are no rows or no participants.
    """
    if segment_size < 1:
        raise ValueError("segment_size must be at least 1.")
    text = coalesce("text", lit(""))
    speaker = coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
        "speaker"
    )
    order = struct("turn", speaker, left(text, lit(16)), unhex(md5(text))).alias(
        "order"
    )
    # Struct keys make the joins null-safe: structs match even when their fields are null.
    messages = turns.select(
        struct("conv_id").alias("conversation"), order, text.alias("text")
    )

    assignments = _assign_segments(messages, segment_size)
    overflow = stored(assignments.where("part > 0").select(*_MESSAGE_KEY, "part"))
    message_struct = struct("order", "order.speaker", "text")
    segments = (
        messages.join(overflow, _MESSAGE_KEY, "left")
        .groupBy("conversation", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(message_struct)).alias("messages"))
    )
    views = disable_broadcast(_build_participant_views(assignments, fixed_roles))
    return _render_views(segments.join(views, _SEGMENT_KEY), fixed_roles)


def _assign_segments(messages: DataFrame, segment_size: int) -> DataFrame:
    """Compute each distinct message's ``length`` and ``part`` by range-partitioned running sums."""
    lengths = messages.select(
        *_MESSAGE_KEY, length("text").cast("bigint").alias("length")
    )
    sorted_lengths = lengths.distinct().orderBy(_MESSAGE_KEY)
    partitioned = stored(sorted_lengths.withColumn("range", spark_partition_id()))
    size = col("length") + TURN_OVERHEAD
    key = ["conversation", "range"]
    base_offset = _exclusive_running_sum(F.sum(size), ["conversation"], "range").alias(
        "earlier"
    )
    offset = col("earlier") + _exclusive_running_sum(size, key, "order")
    joined = partitioned.join(
        disable_broadcast(partitioned.groupBy(key).agg(base_offset)), key
    )
    offsets = joined.withColumn("before", offset)
    return stored(
        offsets.selectExpr(
            *_MESSAGE_KEY, "length", f"before DIV {segment_size} AS part"
        )
    )


def _build_participant_views(
    assignments: DataFrame, fixed_roles: Sequence[str]
) -> DataFrame:
    """Compute the ``segment`` index and ``start`` offset per participant and conversation part."""
    speaker = col("order.speaker")
    role_length = length(_non_assistant_role(speaker, fixed_roles))
    markup_length = len(f"{TURN_START}\n{TURN_END}\n") + role_length
    base_lengths = assignments.groupBy(_SEGMENT_KEY).agg(
        F.sum(col("length") + markup_length).alias("as_others")
    )
    by_speaker = assignments.where(~speaker.isin(*fixed_roles)).groupBy(
        *_SEGMENT_KEY, speaker.alias(ASSISTANT)
    )
    by_speaker = by_speaker.agg(F.sum(role_length - len(ASSISTANT)).alias("shorter"))

    example_key = ["conversation", ASSISTANT]
    segment_length = col("as_others") - coalesce("shorter", lit(0))
    return (
        base_lengths.join(
            disable_broadcast(by_speaker.select(example_key).distinct()), "conversation"
        )
        .join(disable_broadcast(by_speaker), [*_SEGMENT_KEY, ASSISTANT], "left")
        .withColumn("segment", _exclusive_running_sum(lit(1), example_key, "part"))
        .withColumn(
            "start", _exclusive_running_sum(segment_length, example_key, "part")
        )
    )


def _exclusive_running_sum(
    value: Column, partition_cols: Sequence[str], order: str
) -> Column:
    return F.sum(value).over(Window.partitionBy(*partition_cols).orderBy(order)) - value


def _non_assistant_role(speaker: Column, fixed_roles: Sequence[str]) -> Column:
    def percent_encode(char: Column) -> Column:
        encoded = regexp_replace(F.hex(char), "..", "%$0")
        return when(char.rlike(unsafe_pattern), encoded).otherwise(char)

    unsafe_pattern = r"[^\p{L}\p{N}._-]"
    chars = regexp_extract_all(speaker, lit("(?s)."), 0)
    name = when(
        speaker.rlike(unsafe_pattern), array_join(transform(chars, percent_encode), "")
    )
    user_role = concat(lit("user name="), coalesce(name, speaker))
    return when(speaker.isin(*fixed_roles), speaker).otherwise(user_role)


def _render_views(views: DataFrame, fixed_roles: Sequence[str]) -> DataFrame:
    def format_turn(message: Column) -> Column:
        is_assistant = message.speaker == col(ASSISTANT)
        role = when(is_assistant, ASSISTANT).otherwise(
            _non_assistant_role(message.speaker, fixed_roles)
        )
        content = message.text
        for marker in (TURN_START, TURN_END):
            content = replace(content, lit(marker), lit(marker.replace("|", "¦")))
        return struct(
            is_assistant.alias("is_own"),
            concat(lit(TURN_START), role, lit("\n")).alias("header"),
            concat(content, lit(TURN_END)).alias("body"),
        )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc.length + length(turn.header)
        end = start + length(turn.body)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.is_own, appended).otherwise(acc.spans)
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start bigint, end bigint>>")
    initial_acc = struct(col("start").alias("length"), empty_spans.alias("spans"))
    lines = transform("turns", lambda turn: concat(turn.header, turn.body, lit("\n")))
    return views.withColumn("turns", transform("messages", format_turn)).select(
        "conversation.conv_id",
        ASSISTANT,
        "segment",
        "start",
        F.size("turns").alias("n_turns"),
        array_join(lines, "").alias("text"),
        col("turns.is_own").alias("turn_mask"),
        aggregate("turns", initial_acc, add_span).spans.alias("loss_spans"),
    )
