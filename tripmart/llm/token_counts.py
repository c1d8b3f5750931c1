"""Exact token counts for every prefix of a text, and token budget queries based on them.

Truncating an encoding does not give the encoding of the truncated text, because the last word merges differently.
However, a token sequence is a valid BPE encoding if and only if every adjacent pair is one. So exactly one token ending
at a given position is compatible with the last token of the preceding prefix, which gives the recurrence
`count[end] = count[end - len(token)] + 1`.
"""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    lit,
    pmod,
    reverse,
    size,
    transform,
)
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.tasks import Columns, map_texts
from tripmart.llm.tokenizing import Vocabulary, WordCache, pre_tokenize
from tripmart.llm.words import lengths_to_offsets, to_list_array

_PAIR_CACHE_SIZE = 1 << 18

# Contractions that the byte-level regex keeps whole, but splits in two when their last letter is missing.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def count_prefix_tokens(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and `prefix_tokens`, whose n-th element is the token count of the first n characters.

    Each prefix is counted as if encoded on its own. Rows are processed independently, regardless of id, and null or
    empty text yields an empty array. No shuffle is needed, and time and memory are linear in the text length. A special
    token counts as one token once its string is complete. Raises `ValueError` unless the vocabulary is a plain
    byte-level BPE.
    """
    _require_byte_level_bpe(json.loads(vocabulary.definition))

    def compute_counts(texts: pa.Array) -> Columns:
        deltas, offsets = _build_step_cache(vocabulary).expand(pre_tokenize(texts))
        cumulative = lengths_to_offsets(deltas)
        counts = cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets))
        return [to_list_array(counts.astype(np.int32), offsets)]

    return map_texts(documents, compute_counts, "prefix_tokens array<int>", keep)


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(prefix_tokens, size(prefix_tokens))


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to `num_chars` characters."""
    last_index = least(lit(num_chars), size(prefix_tokens)) - 1
    return coalesce(get(prefix_tokens, last_index), lit(0)).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix that fits in `budget` tokens.

    Searches from the end, because counts are not monotonic: they can decrease as a word grows.
    """
    position_from_end = array_position(
        transform(reverse(prefix_tokens), lambda count: count <= budget), True
    )
    return pmod(-position_from_end, size(prefix_tokens) + 1)


class _PrefixTokenCounter:
    """Computes prefix token counts by dynamic programming, one word at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = vocabulary.tokenizer()
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        self._pieces_of = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._tokens = {token: token for token in tokenizer.get_vocab()}
        self._follows = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._piece = ""
        self._last_tokens = [""]
        self._counts = [0]

    def steps(self, words: pa.Array) -> pa.ListArray:
        """Return the token count delta for each character of each word. Words are sorted to reuse common prefixes."""
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        offsets = lengths_to_offsets(pc.utf8_length(sorted_words).to_numpy())
        counts = np.fromiter(
            chain.from_iterable(map(self._word_counts, sorted_words.to_pylist())),
            np.int64,
        )
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(pa.array(deltas, pa.int16()), offsets).take(
            np.argsort(order)
        )

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count of each prefix of `word`, treating incomplete special tokens as ordinary text."""
        counts, consumed = [0], 0
        for match in self._special.finditer(word):
            consumed = match.end()
            counts += self._text_counts(
                word[len(counts) - 1 : consumed - 1], counts[-1]
            )
            counts.append(counts[match.start()] + 1)
        return counts[1:] + self._text_counts(word[consumed:], counts[-1])

    def _text_counts(self, text: str, base_count: int) -> list[int]:
        """Concatenate the counts of each piece, correcting the two cases where a prefix pre-tokenizes differently."""
        counts = []
        prev_whitespace = ""
        prev_base_count = 0
        for piece, (start, end) in self._pieces_of(text):
            byte_counts = self._byte_counts(piece)
            if len(piece) == end - start:
                piece_counts = [base_count + count for count in byte_counts[1:]]
            else:
                piece_counts = [
                    base_count + byte_counts[i]
                    for i in accumulate(map(len, map(str.encode, text[start:end])))
                ]
            end_count = piece_counts[-1]
            if piece in _LONG_CONTRACTIONS:
                piece_counts[1] = base_count + 2
            elif prev_whitespace and _WHITE_SPACE.match(text, start):
                # The last character of a whitespace run is only split off once non-whitespace follows it.
                piece_counts[0] = (
                    prev_base_count
                    + self._byte_counts(
                        prev_whitespace + piece[: len(text[start].encode())]
                    )[-1]
                )
            counts += piece_counts
            prev_whitespace = piece if _WHITE_SPACE.fullmatch(text, start, end) else ""
            prev_base_count, base_count = base_count, end_count
        return counts

    def _byte_counts(self, piece: str) -> list[int]:
        """Return the token count after 0, 1, 2... bytes, reusing the prefix shared with the previous piece.

        The returned list is only valid until the next call, which mutates it.
        """
        vocab = self._tokens
        can_follow = self._follows
        last_tokens = self._last_tokens
        counts = self._counts
        common_prefix_len = 0
        for byte, cached_byte in zip(piece, self._piece):
            if byte != cached_byte:
                break
            common_prefix_len += 1
        self._piece = piece
        del last_tokens[common_prefix_len + 1 :], counts[common_prefix_len + 1 :]
        for end in range(common_prefix_len + 1, len(piece) + 1):
            start = end - 1
            while (token := vocab.get(piece[start:end])) is None or not can_follow(
                last_tokens[start], token
            ):
                start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes `left + right` as these same tokens. `left` is empty at the start of a piece."""
        return [token.value for token in self._merge(left + right)] == (
            [left, right] if left else [right]
        )


@lru_cache(maxsize=1)
def _build_step_cache(vocabulary: Vocabulary) -> WordCache:
    return WordCache(_PrefixTokenCounter(vocabulary).steps)


def _require_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option)
        for option in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    )
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    has_all_bytes = is_plain_bpe and all(
        byte in model["vocab"] for byte in ByteLevel.alphabet()
    )
    if definition["normalizer"] or not (
        is_plain_bpe and is_plain_byte_level and has_all_bytes
    ):
        raise ValueError(
            "Prefix counts need a byte-level BPE vocabulary without normalization or word markers"
        )
