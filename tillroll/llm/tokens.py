"""Tokenize text into token ids with a pretrained tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.ragged import RaggedArray, lengths_to_bounds
from tillroll.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    split_by_cost,
    get_worker_cache,
    map_batches,
    release_memory,
    slice_text_batches,
)

# Batches are large because each one scans the entire word cache. A cached word takes about 40 bytes.
_BATCH_BYTES = 12 << 20
WORD_CACHE_SIZE = 1_200_000
_WORDS_PER_CALL = 1024
_PLAIN_WORD = r"^ \pL+$"
# Vocabulary markers for the first and last token of a word.
_BYTE_LEVEL_SPACE, _END_OF_WORD = "Ġ", "</w>"
# The penultimate UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Synthetic text used to detect tokenizers whose output depends on context across word boundaries.
_PROBE = "It's 3.14, isn't it? No,  e.g.\n\nU.S. rates... of the  \n  café  in\tthe A,B.c, 12,000 end. "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class DocumentTokenizer:
    """Encodes whole documents using a `tokenizers` definition file and appends `end_id` to each.

    The file is read on the driver and broadcast to the executors. Each worker caches the token ids of up to
    `remembered_words` words, which trades memory for speed without affecting results.

    Attributes:
        id_type: The narrowest little-endian unsigned dtype that fits every token id.
    """

    def __init__(
        self, path: str, end_id: int, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self._remembered_words = remembered_words
        self.n_ids = (
            max(end_id, *_load_tokenizer(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

    def tokenize(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and its token `ids` as binary. Null or empty text yields only the end id."""
        broadcast_definition = documents.sparkSession.sparkContext.broadcast(
            self._definition
        )
        end_id = self.end_id
        id_type = self.id_type
        cache_size = self._remembered_words

        def encode_batches(batches: Batches) -> Iterator[Columns]:
            worker_cache = get_worker_cache()
            encoder = worker_cache.get("encoder") or CachingEncoder(
                _load_tokenizer(broadcast_definition.value), id_type, cache_size
            )
            worker_cache["encoder"] = encoder
            for batch in slice_text_batches(batches, slice_bytes=_BATCH_BYTES):
                ids = encoder.encode(batch["text"].fill_null(""))
                terminated_ids = RaggedArray(
                    np.insert(ids.values, ids.bounds[1:], end_id),
                    lengths_to_bounds(ids.lengths + 1),
                )
                yield batch["doc_id"], terminated_ids.to_binary()

        return map_batches(
            documents.select(F.col("doc_id").cast("long"), "text"),
            encode_batches,
            "doc_id bigint, ids binary",
        )


class CachingEncoder:
    """Encodes texts with a word-level cache, so each distinct word is tokenized only once.

    This matches whole-text encoding for tokenizers that split on word boundaries before merging. Tokenizers
    that fail a probe for this property fall back to encoding whole texts.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        id_type: np.dtype,
        remembered_words: int = WORD_CACHE_SIZE,
    ) -> None:
        self._most_words = remembered_words
        self._tokenizer = tokenizer
        self._id_type = id_type
        self.by_words = True
        self._forget()
        expected_ids = tokenizer.encode(_PROBE, add_special_tokens=False).ids
        has_boundary_sensitive_tokens = any(
            token.rstrip or token.single_word or set(token.content) & set(" \n.,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.by_words = (
            not has_boundary_sensitive_tokens
            and self.encode(pa.array([_PROBE])).values.tolist() == expected_ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if (
            len(self._words) > self._most_words
            or self._words.nbytes > 32 * self._most_words
        ):
            self._forget()
        byte_lengths = pc.binary_length(texts).to_numpy()
        slices = [
            self._split(texts[start:end])
            for start, end in split_by_cost(byte_lengths, 2 * SLICE_BYTES)
        ]
        vocabularies = [vocabulary for _, vocabulary in slices]
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        cache_indices = self._numbers_of(merged.dictionary)[merged.indices.to_numpy()]
        cache_indices = RaggedArray(
            cache_indices, lengths_to_bounds(list(map(len, vocabularies)))
        )
        ids, lengths = [], []
        for slice_index, (words, _) in enumerate(slices):
            ids_by_word = self._ids.take(cache_indices[slice_index]).take(words.values)
            ids.append(ids_by_word.values)
            lengths.append(np.diff(ids_by_word.bounds[words.bounds]))
        return RaggedArray(
            np.concatenate(ids), lengths_to_bounds(np.concatenate(lengths))
        )

    def _split(self, texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
        """Split texts into dictionary-encoded words, returning each text's word indices and the vocabulary."""
        text_bytes = RaggedArray.from_binary(texts)
        word_bounds = (
            _word_ends(text_bytes) if self.by_words else np.unique(text_bytes.bounds)
        )
        encoded = (
            RaggedArray(text_bytes.values, word_bounds).to_binary().dictionary_encode()
        )
        return (
            RaggedArray(
                encoded.indices.to_numpy(),
                np.searchsorted(word_bounds, text_bytes.bounds),
            ),
            encoded.dictionary,
        )

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses.

        The hash table is built on `words` because it is the smaller side of the lookup.
        """
        match_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.large_string()), _PLAIN_WORD
        ).to_numpy(False)
        for word_indices, encode in (
            (misses[is_plain], self._encode_together),
            (misses[~is_plain], self._encode_apart),
        ):
            cache_indices[word_indices] = len(self._words) + np.arange(
                len(word_indices)
            )
            self._learn(words.take(word_indices), encode)
        release_memory()
        return cache_indices

    def _learn(
        self, words: pa.Array, encode: Callable[[list[str]], RaggedArray]
    ) -> None:
        texts = words.cast(pa.large_string())
        starts = range(0, len(words), _WORDS_PER_CALL)
        chunks = [
            self._ids,
            *(
                encode(texts[i : i + _WORDS_PER_CALL].to_numpy(False).tolist())
                for i in starts
            ),
        ]
        lengths = np.concatenate([chunk.lengths for chunk in chunks])
        self._ids = RaggedArray(
            np.concatenate([chunk.values for chunk in chunks]),
            lengths_to_bounds(lengths),
        )
        self._words = pa.concat_arrays([self._words, words])

    def _encode_together(self, words: list[str]) -> RaggedArray:
        """Encode plain words as one string for speed, then recover word boundaries from the token markers."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._id_type)
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        tokens = pa.array(
            map(self._tokenizer.id_to_token, unique_ids.tolist()), pa.string()
        ).take(inverse)
        suffix_bounds = np.append(
            0, np.flatnonzero(pc.ends_with(tokens, _END_OF_WORD)) + 1
        )
        prefix_bounds = np.append(
            np.flatnonzero(pc.starts_with(tokens, _BYTE_LEVEL_SPACE)), len(ids)
        )
        for bounds in (suffix_bounds, prefix_bounds):
            if self.by_words and (len(bounds), bounds[0], bounds[-1]) == (
                len(words) + 1,
                0,
                len(ids),
            ):
                return RaggedArray(ids, bounds)
        return self._encode_apart(words)

    def _encode_apart(self, words: list[str]) -> RaggedArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return RaggedArray(
            np.array(encoding.ids, self._id_type), lengths_to_bounds(lengths)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = RaggedArray(np.zeros(0, self._id_type), np.zeros(1, np.int64))


def _word_ends(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    These are text boundaries, spaces or newlines after a visible character, and `.` or `,` after a letter.
    """
    data = texts.values
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = prev_bytes > 0x20
    is_visible[1:] &= (prev_bytes[1:] < 0x80) | ~np.isin(
        data[:-2], _UNICODE_SPACE_PENULTIMATE_BYTES, kind="sort"
    )
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
