"""Vectorized tokenization of Arrow string arrays, without creating a Python object per token."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.tasks import run_bounds

# Table for `bytes.translate` that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens for a batch of texts. Text `i` has tokens `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of tokens, given the offsets of each text."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def recut(self, tokenizer: Callable[[pa.Array], "Words"]) -> "Words":
        """Split the tokens into subtokens, tokenizing each vocabulary entry only once."""
        subtokens = tokenizer(self.vocabulary)
        id_lists = to_list_array(subtokens.ids, subtokens.bounds).take(self.ids)
        return Words(
            subtokens.vocabulary,
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[self.bounds],
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as arrays of text index, token id and count, sorted by text index and token id."""
        packed_keys = np.sort(offsets_to_segment_ids(self.bounds) << 32 | self.ids)
        run_offsets = run_bounds(packed_keys)
        return (
            packed_keys[run_offsets[:-1]] >> 32,
            packed_keys[run_offsets[:-1]] & 0xFFFFFFFF,
            np.diff(run_offsets),
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return Words.of(
        tokens.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def search_terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase search terms, splitting on ASCII whitespace and punctuation."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    return split_on_whitespace(
        from_utf8_buffer(data.tobytes().translate(ASCII_NORMALIZATION_TABLE), offsets)
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    _, offsets_buffer, data = (binary := texts.cast(pa.binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary) + 1, 4 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying the bytes. Inverse of `to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
