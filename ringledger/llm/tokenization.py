"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ringledger.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    lengths_to_offsets,
    rebatch_by_text_size,
)

_SLICE_BYTES = 2**20
_ENCODE_CALL_SIZE = 500

# An optional space plus Latin, Greek or Cyrillic letters, which byte-level pre-tokenization never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρά-ώА-я]+")

# Per-worker cache limits: approximate word count and bytes per word. Common words are seen early.
_REMEMBERED_WORDS = 250_000
_MAX_CACHED_WORD_LENGTH = 40

Encoded = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, shipped to executors with the job, and the end-of-document token id.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int
    special_as_text: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, folder: str | None = None, **options
    ) -> Vocabulary:
        """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"]) / name
        return cls(path.read_text(encoding="utf-8"), end_id, **options)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_as_text
        return tokenizer

    def greatest_id(self) -> int:
        """Return the maximum token id that an encoded document can contain."""
        return max(self.end_id, *self.tokenizer().get_vocab().values())

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[Iterable[pa.RecordBatch]], Encoded]:
        """Wrap ``Encoder.encode`` so that a job's tasks share one encoder per Python worker.

        Workers reuse broadcast values across tasks, so each keeps its word cache and loads the
        tokenizer only once. This matters because every load leaks a cache.
        """
        encoder_cache = spark.sparkContext.broadcast([])

        def encode(batches: Iterable[pa.RecordBatch]) -> Encoded:
            if not encoder_cache.value:
                encoder_cache.value.append(Encoder(self))
            return encoder_cache.value[0].encode(batches)

        return encode


class Encoder:
    """Encodes each distinct word once, when that is guaranteed to match whole-text encoding.

    A byte-level tokenizer never merges or looks back across a boundary from ``_word_bounds``.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = vocabulary.tokenizer()
        self.end_id = vocabulary.end_id
        self.by_word = _splits_at_word_bounds(self.tokenizer)
        added_token_chars = "".join(
            x.content for x in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.is_mark = np.isin(
            range(256),
            [ord(x) for x in string.punctuation if x not in added_token_chars],
        )
        self.memory: dict[bytes, bytes] = {}

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Encoded:
        """Yield each row's ``doc_id`` and the token ids of its ``text``, with ``end_id`` appended."""
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            ids, offsets = self._of_slice(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), bounds):
                yield doc_id, terminated_ids[start:end].copy()

    def _of_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self.by_word:
            return _flatten_ids(
                pa.array(self._of_texts(texts.to_pylist()), pa.binary())
            )
        data, offsets = strings_to_buffers(texts)
        boundaries = _word_bounds(data, offsets, self.is_mark)
        dict_encoded = buffers_to_strings(data, boundaries).dictionary_encode()
        ids_per_word = self._of_words(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = _flatten_ids(
            pa.array(ids_per_word, pa.binary()).take(dict_encoded.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _of_words(self, words: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self.memory.get, words))
        plain_words, other_words = [], []
        for word in (
            word.decode() for word, ids in zip(words, cached_ids) if ids is None
        ):
            (plain_words if _PLAIN_WORD.fullmatch(word) else other_words).append(word)
        encoded = self._of_plain_words(plain_words) + self._of_texts(other_words)
        new_entries = dict(zip(map(str.encode, plain_words + other_words), encoded))
        if len(self.memory) < _REMEMBERED_WORDS:
            self.memory.update(
                item
                for item in new_entries.items()
                if len(item[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return [
            new_entries[word] if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]

    def _of_plain_words(self, words: list[str]) -> list[bytes]:
        """Encode words directly with the model, since pre-tokenization costs more than merging."""
        normalize = normalizers.ByteLevel().normalize_str
        tokenize = self.tokenizer.model.tokenize
        normalized = normalize("\n".join(words)).split(normalize("\n")) if words else []
        return [
            array("I", [token.id for token in tokenize(word)]).tobytes()
            for word in normalized
        ]

    def _of_texts(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[i : i + _ENCODE_CALL_SIZE]
            for i in range(0, len(texts), _ENCODE_CALL_SIZE)
        )
        encoded = (
            self.tokenizer.encode_batch_fast(x, add_special_tokens=False)
            for x in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for batch in encoded
            for encoding in batch
        ]


def _flatten_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = strings_to_buffers(encoded)
    return data.view(np.uint32), offsets // 4


def _splits_at_word_bounds(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and all(
            x.content.split() == [x.content] and not (x.rstrip or x.single_word)
            for x in added_tokens
        )
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Find text boundaries, whitespace after a visible character and punctuation after an ASCII letter.

    Visible means printable ASCII or a two-byte character from U+00C0 up, none of which is whitespace.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space[1:] | is_letter[
        :-1
    ] & is_punctuation.take(data[1:])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
