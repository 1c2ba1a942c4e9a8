"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from partflow.llm.corpus import use_small_batches, text_or_empty
from partflow.llm.words import (
    NOT_SPACE,
    counts_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

# Latin letters, which normalisation never combines with adjacent characters.
_LETTERS = "".join(
    filter(str.isalpha, string.ascii_letters + bytes(range(192, 256)).decode("l1"))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,!?;:]*)")
_PROBE_TEXT = f" {_LETTERS} it's Word, word.\n\n(x) 12\t«y»!? \r\n end "
_WORD_CACHE_SIZE = 500_000

_Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenize_in_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    piece_tokens: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of ``piece_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` and ``length`` within the document, and
    ``ids`` as little-endian unsigned 32-bit integers. Only the last piece can be shorter. Null or
    empty text yields just ``end_id``. Duplicate rows and rows with a null id are processed as usual.

    ``tokenizer_file`` is a ``tokenizers`` library file, by default ``DEFAULT_VOCABULARY`` in
    ``$TOKENIZER_DIR``. Its contents are shipped with the job, so executors need no local copy.
    """
    use_small_batches(docs.sparkSession)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    tokenize = partial(
        _tokenize_batches,
        definition=path.read_text("utf-8"),
        size=piece_tokens,
        end_id=end_id,
    )
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty())
    return texts.mapInArrow(
        tokenize, "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, size: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = _make_encoder(Tokenizer.from_str(definition))
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            ids, text_offsets = encode(texts)
            ids = np.insert(ids, text_offsets[1:], end_id)
            token_counts = np.diff(text_offsets) + 1
            piece_counts = -(-token_counts // size)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(token_counts[doc_indices] - piece_indices * size, size)
            byte_offsets = pa.py_buffer(
                (counts_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
            )
            buffers = [None, byte_offsets, pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * size,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )


def _make_encoder(tokenizer: Tokenizer) -> _Encoder:
    """Return a function that encodes texts as a flat array of token ids and per-text offsets.

    A tokenizer that discards whitespace encodes a word the same way in any context, so its ids can
    be cached. Other tokenizers, detected with a probe text, fall back to encoding full texts.
    """
    encode_by_word = _WordIdCache(tokenizer).encode
    encode_by_text = partial(_encode_full_texts, tokenizer)
    probe = pa.array([_PROBE_TEXT], pa.large_string())
    expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    return (
        encode_by_word
        if encode_by_word(probe)[0].tolist() == expected
        else encode_by_text
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )
    return ids, counts_to_offsets(np.array([len(encoding) for encoding in encodings]))


class _WordIdCache(dict):
    """Cache of packed token ids per word, computed on first access."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        words = split_words(texts, NOT_SPACE, lower=False)
        vocabulary, word_indices = words.distinct()
        packed = list(map(self.__getitem__, vocabulary.to_numpy(zero_copy_only=False)))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
        ids = np.frombuffer(b"".join(packed), ID_TYPE)
        counts = sizes[word_indices]
        return (
            ids[concat_ranges(counts_to_offsets(sizes)[word_indices], counts)],
            counts_to_offsets(counts)[words.bounds],
        )

    def __missing__(self, word: str) -> bytes:
        """Encode a word. Plain words go straight to the model, as normalising would dominate runtime."""
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        elif plain_match[2]:
            return self[plain_match[1]] + self[plain_match[2]]
        else:
            ids = [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def _spelled(self, letter: str) -> str:
        """Return a letter after normalisation and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        if pre_tokenizer is None:
            return letter
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
