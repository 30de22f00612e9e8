"""Linear-time token counting by greedy longest match.

The vocabulary is a trie with failure links, as in Song et al., "Fast WordPiece Tokenization"
(2021). When a byte has no matching edge, the failure link points to the node for the suffix that
remains after popping the longest matching pieces. Only the number of popped pieces is stored, so
pieces are never materialized and each byte is read once.
"""

import json
from collections import deque
from collections.abc import Iterable
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from areacast.llm.blocks import map_text_blocks

# Prefix byte that marks a word-initial piece. All other pieces are continuation pieces.
WORD_START = b" "

_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64
_ROOT, _NO_LINK = 0, -1

# Byte-level vocabularies map these bytes to themselves, and the rest in order starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class PieceAutomaton:
    """Counts subword pieces. A word that cannot be segmented counts as one unknown token."""

    def __init__(self, pieces: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self.links = [_NO_LINK] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.edges[parent].items():
                failure = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._failure(parent, byte)
                )
                self.links[node], self.pops[node] = failure
                queue.append(node)

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self.edges[node].setdefault(byte, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _failure(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches, and return the target node and pop count."""
        pop_count = 0
        while True:
            node, pop_count = self.links[node], pop_count + self.pops[node]
            if node == _NO_LINK:
                return _NO_LINK, 0
            if byte in self.edges[node]:
                return self.edges[node][byte], pop_count

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in ``word``, or 0 if it is unknown."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, count = _ROOT, 0
        for byte in WORD_START + word:
            while byte not in edges[node]:
                node, count = links[node], count + pops[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][byte]
        while node > _ROOT:
            node, count = links[node], count + pops[node]
        return count if node == _ROOT else 0

    @cached_property
    def _pieces_in_short(self):
        return lru_cache(_MAX_CACHED_WORDS)(self.pieces_in)

    def count(self, text: bytes) -> dict[str, int]:
        """Count the words, tokens and unknown words in ``text``."""
        cached = self._pieces_in_short
        uncached = self.pieces_in
        counts = [
            cached(w) if len(w) <= _MAX_CACHED_WORD_LENGTH else uncached(w)
            for w in text.split()
        ]
        unknown = counts.count(0)
        return {
            "n_words": len(counts),
            "n_tokens": sum(counts) + unknown,
            "n_unknown": unknown,
        }


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces of a WordPiece or byte-level vocabulary from a ``tokenizers`` JSON file."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    special_tokens = {token["content"] for token in tokenizer.get("added_tokens", ())}
    pieces = [piece for piece in model["vocab"] if piece not in special_tokens]
    if prefix := model.get("continuing_subword_prefix"):
        return [
            (b"" if piece.startswith(prefix) else WORD_START)
            + piece.removeprefix(prefix).encode()
            for piece in pieces
        ]
    if model.get("end_of_word_suffix") or "ByteLevel" not in json.dumps(
        tokenizer["pre_tokenizer"]
    ):
        raise ValueError(f"The pieces of {path} don't mark where words begin.")
    escaped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    unescape_table = dict(enumerate(escaped_bytes, start=0x100))
    return [piece.translate(unescape_table).encode("latin-1") for piece in pieces]


def with_token_counts(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    Words are split on ASCII whitespace and can be any length. Rows are counted independently, so
    duplicate rows get equal counts and other columns have no effect. All counts are 0 for null or
    empty text. Empty input returns an empty DataFrame. The broadcast trie has at most one node per
    vocabulary byte.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(pieces))
    counts = map_text_blocks(
        docs.sparkSession,
        lambda texts: pa.array(map(automaton.value.count, texts)),
        "struct<n_words bigint, n_tokens bigint, n_unknown bigint>",
    )
    return docs.withColumns(
        {name: counts[name] for name in ("n_words", "n_tokens", "n_unknown")}
    )
