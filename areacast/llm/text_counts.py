"""Character, word, line and repetition counts used by both quality filters."""

from itertools import pairwise

import numpy as np

from areacast.llm.blocks import WHITESPACE, hash_words, window_hashes

REPEAT_WINDOW = 8

# Byte values included in each count. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES = {
    "n_bytes": bytes(range(256)),
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]).translate(
        None, WHITESPACE
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".!?",
}


def compute_text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute the ``_BYTE_CLASSES`` counts for each text, plus the following.

    - ``n_words`` and ``n_distinct_words``: total and distinct words, case-sensitive.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    """
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    counts = {
        name: histograms[:, list(codes)].sum(axis=1)
        for name, codes in _BYTE_CLASSES.items()
    }

    words = hash_words(texts)
    ngram_hashes = window_hashes(words.hashes, REPEAT_WINDOW)
    rows = []
    for text, (start, end) in zip(texts, pairwise(words.bounds.tolist()), strict=True):
        lines = [line for line in text.split(b"\n") if line.strip()]
        num_distinct = (
            end - start - len(_find_duplicate_hashes(words.hashes[start:end]))
        )
        num_repeated = _count_repeat_coverage(
            ngram_hashes[start : max(start, end - REPEAT_WINDOW + 1)]
        )
        rows.append(
            (
                end - start,
                num_distinct,
                len(lines),
                len(lines) - len({*lines}),
                num_repeated,
            )
        )
    names = ("n_words", "n_distinct_words", "n_lines", "n_dup_lines", "n_repeat_words")
    return counts | dict(zip(names, np.array(rows).T, strict=True))


def _find_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]


def _count_repeat_coverage(ngram_hashes: np.ndarray) -> int:
    duplicates = _find_duplicate_hashes(ngram_hashes)
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicates))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
