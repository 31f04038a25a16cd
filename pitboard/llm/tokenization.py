"""Tokenization from a ``tokenizers`` library file, with a per-word cache.

Most tokenizers never merge across word boundaries, so a text's token ids are the concatenated ids
of its words. Words repeat, so encoding only cache misses is many times faster than encoding every
text. If per-word encoding changes the ids of a probe text, whole texts are encoded instead.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Encoding, Tokenizer

from pitboard.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    to_ragged_bytes,
    chunk_by_size,
)
from pitboard.llm.characters import NON_ASCII_WHITESPACE
from pitboard.llm.piece_cache import TOKEN_DTYPE, PieceCache
from pitboard.llm.workers import kept_while_used, map_texts
from pitboard.sources import files

# Larger chunks have a higher proportion of repeated words.
CHUNK_BYTES = 1 << 21

# The tokenizers library holds a few hundred bytes of memory per token in a call.
BYTES_PER_CALL = 1 << 11

PROBE_TEXT = "It's a test,  isn't it?\nYes.\n\n  New York: 12 345; x.y é \xa0 z\t(end)!\r\n of the "

# UTF-8 lead bytes of non-ASCII whitespace characters.
NON_ASCII_WHITESPACE_LEAD_BYTES = {
    chr(code_point).encode()[0] for code_point in NON_ASCII_WHITESPACE
}


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return files.join_path(directory or os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file from a local path or a URI that Spark can read."""
    location = f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
    if not files.exists(spark, location):
        raise FileNotFoundError(path)
    return files.read_text(spark, location)


class DocumentTokenizer:
    """Encodes full texts and appends ``end_id`` to each.

    The tokenizer definition is broadcast, so executors do not need a copy of the file.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        tokenizer_json = read_vocabulary(spark, path)
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encode(self, text: Column | str) -> Column:
        """Return the packed token ids of each text. Null or empty text yields only ``end_id``.

        No other special tokens are added, and any in the input are encoded as ordinary text.
        """
        return map_texts(
            lambda texts: to_binary_column(*self.encode_portion(texts)),
            text,
            "binary",
            CHUNK_BYTES,
        )

    def encode_portion(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same token ids as ``encode`` as a ragged array, for use inside a task."""
        ids, bounds = _get_word_encoder(self._definition.value).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class WordEncoder:
    """A per-worker tokenizer with a cache of encoded words."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(self._encode_pieces)
        self.by_word = True
        expected_ids = self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        self.by_word = self.encode(pa.array([PROBE_TEXT]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array."""
        data, bounds = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[1:-2] = _starts_piece(data[:-2], data[1:-1], data[2:])
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        ids, piece_bounds = self._cache.encode(to_binary_column(data, split_offsets))
        return ids, piece_bounds[np.searchsorted(split_offsets, bounds)]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, sorting plain words (a space, then letters) first to batch them together."""
        texts = pieces.cast(pa.string())
        is_alpha = pc.utf8_is_alpha(pc.utf8_slice_codeunits(texts, 1))
        is_plain = pc.and_(pc.starts_with(texts, " "), is_alpha).to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_plain, kind="stable")
        words = texts.to_numpy(zero_copy_only=False)
        ids, token_counts = [], []
        for chunk in chunk_by_size(
            np.diff(to_ragged_bytes(pieces)[1])[order], BYTES_PER_CALL
        ):
            indices = order[chunk]
            encoding = self._encode_words(
                words[indices].tolist(), is_plain[indices].all()
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            token_counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.intp), minlength=len(indices)
                )
            )
        packed = to_binary_column(
            np.concatenate(ids), lengths_to_bounds(np.concatenate(token_counts))
        )
        return packed.take(np.argsort(order))

    def _encode_words(self, words: list[str], all_plain: bool) -> Encoding:
        """Encode words, joined into one string for speed if it splits back into the same words."""
        if all_plain and self.by_word:
            encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
            if (
                len(encoding)
                and encoding.token_to_word(len(encoding) - 1) == len(words) - 1
            ):
                return encoding
        return self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )


@kept_while_used
def _get_word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _starts_piece(
    prev_byte: np.ndarray, byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Mark each space before a visible character and each period or comma after an ASCII letter."""
    is_word_start = (byte == ord(" ")) & (next_byte > ord(" "))
    for lead_byte in NON_ASCII_WHITESPACE_LEAD_BYTES:
        is_word_start &= next_byte != lead_byte
    prev_lower = prev_byte | 0x20
    follows_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return is_word_start | (follows_letter & ((byte == ord(".")) | (byte == ord(","))))
