"""Encode texts with a `tokenizers` vocabulary, caching results so that each distinct word is tokenized only once.

Throughout this package a sequence of token ids is a binary value of little-endian unsigned 32-bit integers. Spark can
slice and checksum that natively, and `numpy.frombuffer(ids, "<u4")` reads it without a copy.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.tasks import map_batches
from tripmart.llm.words import Words, from_utf8_buffer, to_utf8_buffer

ID_TYPE = np.dtype("<u4")

_CACHE_MAX_BYTES = 48 << 20
_WORDS_PER_CALL = 20_000
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = (
    "It's  a Déjà vu probe,\n\nwith 12 345 camelCase words \t and\u00a0 gaps. \n"
)

_LETTER, _MARK, _GAP = 1, 2, 3
_CHAR_CLASSES = (
    dict.fromkeys(ascii_letters, _LETTER)
    | dict.fromkeys('!"#$%&()*,.:;?', _MARK)
    | dict.fromkeys(" \n", _GAP)
)
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), 0) for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition. It is serialized with each task, so executors do not need the tokenizer file."""

    definition: str = field(repr=False)

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, spark: SparkSession | None = None
    ) -> "Vocabulary":
        """Load a tokenizer .json file from `folder`, which defaults to `$TOKENIZER_DIR`.

        Raises `ValueError` if encoding a text word by word gives a different result from encoding it whole.
        If `spark` is given, this check runs on an executor to save driver memory: a process never reclaims the roughly
        40 MB that a tokenizer allocates.
        """
        vocabulary = cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        if not (
            _evaluate_on_executor(spark, vocabulary._keeps_to_words)
            if spark
            else vocabulary._keeps_to_words()
        ):
            raise ValueError(
                f"{name} is not a byte-level tokenizer whose tokens stay within words"
            )
        return vocabulary

    def _keeps_to_words(self) -> bool:
        tokenizer = self.tokenizer()
        probe = _PROBE_TEXT + "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        words = pre_tokenize(pa.array([probe]))
        return bool(tokenizer.pre_tokenizer) and self.encode(words, 0)[0].tolist() == [
            *expected_ids,
            0,
        ]

    @lru_cache(maxsize=2)
    def tokenizer(self) -> Tokenizer:
        """Return the `Tokenizer` with truncation and padding disabled. Cached per process."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, words: Words, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode the output of `pre_tokenize`, appending `eos_id` to each text.

        Returns the concatenated token ids and each text's offsets into them.
        """
        token_ids, offsets = _build_token_id_cache(self).expand(words)
        return np.insert(token_ids, offsets[1:], eos_id).astype(
            ID_TYPE
        ), offsets + np.arange(len(offsets))


def _evaluate_on_executor(spark: SparkSession, predicate: Callable[[], bool]) -> bool:
    single_row_df = spark.range(1, numPartitions=1)
    return (
        map_batches(
            single_row_df,
            lambda batches: ([[predicate()]] for _ in batches),
            "answer boolean",
        )
        .collect()[0]
        .answer
    )


class WordCache:
    """Caches a list of integers per word, evicting the least frequently used half when it exceeds `limit_bytes`."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.ListArray],
        limit_bytes: int = _CACHE_MAX_BYTES,
    ) -> None:
        self._compute = compute
        self._limit_bytes = limit_bytes
        self._words = pa.array([], pa.string())
        self._uses = np.zeros(0, np.int32)
        self._lists = compute(self._words)

    def expand(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Look up every word of every text, returning the concatenated lists and each text's offsets into them."""
        cache_indices = self._places_of(words.vocabulary)
        lists = self._lists.take(cache_indices).take(words.ids)
        while (
            len(self._words)
            and self._words.nbytes + self._lists.nbytes > self._limit_bytes
        ):
            retained = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._words, self._lists, self._uses = (
                self._words.take(retained),
                self._lists.take(retained),
                self._uses[retained] // 2,
            )
        return lists.values.to_numpy(), lists.offsets.to_numpy()[words.bounds]

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, computing and inserting any cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._lists = pa.concat_arrays([self._lists, *map(self._compute, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return cache_indices


def pre_tokenize(texts: pa.Array) -> Words:
    """Split texts before whitespace that follows a visible character, and before punctuation that follows a letter.

    The split is lossless, no token spans a split point, and text after a split point cannot affect earlier tokens.
    """
    data, offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (byte_classes[1:] == _MARK) & (byte_classes[:-1] == _LETTER)
    space_starts = np.flatnonzero((byte_classes[1:] == _GAP) & (data[:-1] > 0x20)) + 1
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    two_back = data.take(space_starts - 2, mode="clip")
    three_back = data.take(space_starts - 3, mode="clip")
    is_start[
        space_starts[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]
    ] = True
    is_start[offsets] = True
    word_starts = np.flatnonzero(is_start)
    return Words.of(
        from_utf8_buffer(data, word_starts), np.searchsorted(word_starts, offsets)
    )


class _WordEncoder:
    """Encodes individual words as token ids.

    Pre-tokenization takes two thirds of the tokenizer's time. A space followed by Latin letters is always a single
    piece, so such words take a fast path: they are normalized in bulk and passed directly to the BPE model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._to_alphabet = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._space = self._to_alphabet(" ")[0][0]
        self._lead = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix(
            "a"
        )

    def __call__(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = [
            *self._plain(words.filter(is_plain).to_pylist()),
            *self._any(words.filter(~is_plain).to_pylist()),
        ]
        return pa.array(encoded, pa.list_(pa.int32())).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _plain(self, words: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for joined, _ in self._to_alphabet(self._normalize("".join(words))):
            yield from (
                [token.id for token in tokenize(self._lead + piece)]
                for piece in joined.split(self._space)[1:]
            )

    def _any(self, words: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        )


@lru_cache(maxsize=1)
def _build_token_id_cache(vocabulary: Vocabulary) -> WordCache:
    return WordCache(_WordEncoder(vocabulary.tokenizer()))


def clear_tokenizer_caches() -> None:
    """Clear this process's tokenizer and token id caches to free memory for work that does not tokenize."""
    _build_token_id_cache.cache_clear()
    Vocabulary.tokenizer.cache_clear()
