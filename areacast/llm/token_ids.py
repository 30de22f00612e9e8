"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from areacast.llm.blocks import (
    expand_ranges,
    row_blocks,
    iter_text_slices,
    append_columns,
)
from areacast.llm.tables import text_bytes
from areacast.llm.word_cache import WordCache
from areacast.operators.summaries import Batches, ship_package

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WORDS_PER_CALL = 256


class _Encoder:
    """Encodes texts as token ids. In ``by_word`` mode, the tokenizer runs only on cache misses."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self.cache = WordCache(
            self._encode_words, np.min_scalar_type(len(self.ends_word))
        )

    def whole(self, texts: list[bytes]) -> list[np.ndarray]:
        return list(map(self._ids, texts))

    def by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode via the word cache. Only the last text can exceed a block, so it is sliced."""
        slices = iter_text_slices(texts[-1])
        *encoded, first_ids = self.cache.ids_of([*texts[:-1], next(slices)])
        return [
            *encoded,
            np.concatenate([first_ids, *(self.cache.ids_of([s])[0] for s in slices)]),
        ]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        is_alpha = np.array(
            [word.decode(errors="replace").isalpha() for word in words], bool
        )
        id_arrays, (offsets, counts) = [np.zeros(0, ID_TYPE)], np.zeros(
            (2, len(words)), np.int64
        )
        for alpha_only in (True, False):
            word_indices = np.flatnonzero(is_alpha == alpha_only).tolist()
            for indices in map(list, batched(word_indices, _WORDS_PER_CALL)):
                batch = [words[i] for i in indices]
                ids, ends = (
                    alpha_only and self._by_word_ends(batch)
                ) or self._by_alignment(batch)
                counts[indices] = np.diff(ends, prepend=0)
                offsets[indices] = sum(map(len, id_arrays)) + ends - counts[indices]
                id_arrays.append(ids)
        return np.concatenate(id_arrays)[expand_ranges(offsets, counts)[1]], counts

    def _by_word_ends(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words, finding their boundaries from end-of-word tokens.

        Twice as fast as alignment, but requires exactly one end-of-word token per word.
        """
        ids = self._ids(b" ".join(words))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else None

    def _by_alignment(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self.tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), "right")
        return np.array(encoding.ids, ID_TYPE), ends

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        (encoding,) = self.tokenizer.encode_batch_fast(
            decoded, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


@dataclass
class _BroadcastTokenizer:
    """Serialized tokenizer for broadcast. Each worker caches the encoder while its tasks use it."""

    content: str

    @cached_property
    def encoder(self) -> _Encoder:
        # Spark allocates only one core to each worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _Encoder(self.content)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each text, append ``eos_id``, and split only sequences longer than ``capacity``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` token offset in the document,
    ``length``, and ``ids`` as little-endian uint32 values. Other columns are dropped. Null or empty
    text encodes to just ``eos_id``. Rows are tokenized independently, even if ``doc_id`` is null or
    duplicated. Empty input returns an empty DataFrame.

    ``by_word`` is several times faster and needs little memory beyond the ids of a very long text.
    It produces the same ids if the tokenizer drops whitespace and splits both on whitespace and
    between letters and punctuation. The tokenizer file is read on the driver and broadcast.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    ship_package(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        _BroadcastTokenizer(tokenizer_json)
    )
    eos = np.array(eos_id, ID_TYPE).tobytes()
    itemsize = ID_TYPE.itemsize

    def tokenize(batches: Batches) -> Batches:
        encoder = tokenizer_bc.value.encoder
        encode = encoder.by_word if by_word else encoder.whole
        for batch, texts in row_blocks(batches):
            encoded = encode(texts)
            pieces = [
                (row, piece_index, ids[start : start + capacity * itemsize])
                for row, ids in enumerate(
                    seq.astype(ID_TYPE).tobytes() + eos for seq in encoded
                )
                for piece_index, start in enumerate(
                    range(0, len(ids), capacity * itemsize)
                )
            ]
            row_indices, piece_indices, piece_bytes = zip(*pieces, strict=True)
            yield append_columns(
                batch.take(list(row_indices)),
                piece=np.array(piece_indices, np.int32),
                start=np.array(piece_indices) * capacity,
                length=[len(ids) // itemsize for ids in piece_bytes],
                ids=pa.array(piece_bytes, pa.binary()),
            )

    return docs.select(col("doc_id").cast("bigint"), text_bytes()).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )
