"""Word shingle sets as 64-bit hashes, MinHash signatures, and exact pairwise Jaccard comparison within a block."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from tripmart.llm.words import split_on_whitespace

SKETCH_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MINHASH_PERMUTATIONS = np.array(
    [xxhash.xxh32_intdigest(b"ordering", seed) | 1 for seed in range(SKETCH_TOKENS)],
    np.uint32,
)
_CHUNK_SIZE = 2048


def shingle_hash_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    A text with fewer words forms a single shingle, and a text with no words has none.
    """
    words = split_on_whitespace(texts)
    vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    for word_hashes in np.split(vocab_hashes[words.ids], words.bounds[1:-1]):
        shingles = word_hashes[: max(len(word_hashes) - shingle_size + 1, 1)]
        for offset in range(1, min(shingle_size, len(word_hashes))):
            shingles = (
                shingles * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(shingles)]
            )
        sorted_hashes = np.sort(shingles)
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def compute_minhashes(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation, where a permutation is given as an odd multiplier.

    The probability that two sets share a given MinHash value equals their Jaccard similarity.
    """
    minhashes = np.full(
        len(permutations), np.iinfo(permutations.dtype).max, permutations.dtype
    )
    for start in range(0, len(shingles), _CHUNK_SIZE):
        chunk = shingles[start : start + _CHUNK_SIZE].astype(permutations.dtype)
        minhashes = np.minimum(
            minhashes, np.multiply.outer(permutations, chunk).min(axis=1)
        )
    return minhashes


def minhash_signature(shingles: np.ndarray) -> bytes:
    """Return a signature of `SKETCH_TOKENS` MinHash values, each truncated to `TOKEN_DTYPE`."""
    return (
        compute_minhashes(shingles, _MINHASH_PERMUTATIONS).astype(TOKEN_DTYPE).tobytes()
    )


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of sets whose Jaccard similarity is at least `threshold_pct` percent."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order][is_shared]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    for first_column in range(0, columns.max(initial=-1) + 1, _CHUNK_SIZE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _CHUNK_SIZE]
        )
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - first_column] = 1
        intersections += incidence @ incidence.T
    return np.nonzero(
        np.triu(
            (100 + threshold_pct) * intersections
            >= threshold_pct * np.add.outer(sizes, sizes),
            1,
        )
    )
