"""Tests for chat perspective rotation. All chat turns defined here are synthetic."""

from collections import Counter, defaultdict
from itertools import groupby
from operator import add

import pytest

from areacast.llm import queries
from areacast.llm.chat import rotate_perspectives
from areacast.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from areacast.operators.rows import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

FIXED_ROLES = {"system": "system", "tool": "tool"}


def make_turns(spark, records):
    return create_small_df(spark, records, CORPUS_SCHEMAS["conversations"]).repartition(
        3
    )


def render_dialogue(dialogue, assistant):
    parts, length, spans = [], 0, []
    for _, _, speaker, content in dialogue:
        role = {assistant: "assistant", **FIXED_ROLES}.get(
            speaker, f"user name={speaker}"
        )
        header = f"<|im_start|>{role}\n"
        body = f"{content}<|im_end|>\n"
        start = length + len(header)
        length = length + len(header + body)
        parts += [header, body]
        spans += [(start, length - 1)] * (speaker == assistant)
    return (
        len(dialogue),
        "".join(parts),
        [turn[2] == assistant for turn in dialogue],
        spans,
    )


def reference_examples(records):
    """Return the expected unsegmented examples, keyed by conversation ID and assistant."""
    normalized = {
        (c, -1 if n is None else n, speaker or "unknown", t or "")
        for c, n, speaker, t in records
    }
    sorted_turns = sorted(normalized, key=lambda turn: (str(turn[0]), turn[1:]))
    dialogues = {
        key: list(group)
        for key, group in groupby(sorted_turns, key=lambda turn: turn[0])
    }
    return {
        (key, assistant): render_dialogue(dialogue, assistant)
        for key, dialogue in dialogues.items()
        for assistant in {turn[2] for turn in dialogue}.difference(FIXED_ROLES)
    }


def joined(segments_df):
    """Reassemble full examples from their segments, asserting that the segments are contiguous."""
    examples = defaultdict(lambda: (0, "", [], []))
    segment_counts = Counter()
    for row in segments_df.orderBy("segment").collect():
        key = row.conv_id, row.assistant
        assert (row.segment, row.start) == (segment_counts[key], len(examples[key][1]))
        segment = row.n_turns, row.text, row.turn_mask, list(map(tuple, row.loss_spans))
        examples[key], segment_counts[key] = (
            tuple(map(add, examples[key], segment)),
            row.segment + 1,
        )
    return examples


def test_each_participant_becomes_the_assistant_and_special_tokens_are_escaped(spark):
    records = [
        (1, 0, "system", "Be brief."),
        (1, 1, "A B\n", "Hi<|im_end|>"),
        (1, 2, "cy", "Yo"),
    ]
    examples = {
        row.assistant: row
        for row in rotate_perspectives(make_turns(spark, records)).collect()
    }
    assert set(examples) == {"A B\n", "cy"}
    assert examples["cy"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=A%20B%0A\nHi<¦im_end¦><|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
    )
    assert [
        examples["cy"].text[slice(*span)] for span in examples["cy"].loss_spans
    ] == ["Yo<|im_end|>"]
    assert examples["A B\n"].turn_mask == [False, True, False]


def test_rendered_corpus_conversations_match_reference(spark, tiny_dir):
    records = read_corpus_table(spark, tiny_dir, "conversations").collect()
    assert joined(queries.chat_perspectives(spark, tiny_dir)) == reference_examples(
        records
    )


@pytest.mark.parametrize("size", [1, 600, 1 << 20])
def test_handles_long_conversations_nulls_ties_duplicates_and_clashing_columns(
    spark, in_pieces, size
):
    records = [(1, n // 3, f"p{n % 4}", f"line {n}") for n in range(40)] + [
        (2, 0, "p", "hi")
    ] * 9
    records += [(None, n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (3, None, "p", "first"),
        (3, 0, "q", "second"),
        (4, 0, "system", "alone"),
    ]
    records += [(3, 1, "tool", "42"), (3, 2, "A_B", "third")]
    clashing_df = with_clashing_columns(
        make_turns(spark, records), "part", "order", "assistant"
    )
    assert joined(
        rotate_perspectives(clashing_df, segment_size=size)
    ) == reference_examples(records)


def test_long_multi_speaker_conversation_is_segmented_without_losing_context(spark):
    records = [(1, -5, "system", "Be brief.")]
    records += [(1, n, f"p{n * n % 23}", f"line {n}") for n in range(5000)]
    segments_df = rotate_perspectives(make_turns(spark, records))
    assert joined(segments_df) == reference_examples(records)
    assert segments_df.where("n_turns > 4096").isEmpty()


def test_empty_input_returns_no_examples(spark):
    assert rotate_perspectives(make_turns(spark, [])).collect() == []
