"""Exact nearest-neighbour search on sparse, non-negative vectors with a block-max inverted index (Ding and Suel, 2011).

Examples are split into blocks, and the index stores each term's maximum weight per block. This gives an upper bound on
a query's score in each block. Blocks are scored in descending order of bound until none can improve the current top k.
"""

from dataclasses import dataclass

import numpy as np

from tripmart.llm.tasks import run_bounds
from tripmart.llm.words import lengths_to_offsets, offsets_to_segment_ids, expand_ranges

# A rank key packs the similarity (quantized to _STEPS) into the high bits and the inverted position into the low bits.
_STEPS, _PLACES = 1 << 36, 1 << 24
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Vectors:
    """Non-empty sparse rows in CSR format: row `i` spans `bounds[i]` to `bounds[i + 1]` of `terms` and `weights`."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> "Vectors":
        """Select rows by index, in the given order."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        entries = expand_ranges(self.bounds[rows], lengths)
        return Vectors(
            self.terms[entries], self.weights[entries], lengths_to_offsets(lengths)
        )


class BlockMaxIndex:
    """Inverted index over unit vectors. Pruning is most effective when similar examples are adjacent in the input.

    A cell is a (term, block) pair. Only cells with postings are stored, so the size is linear in the posting count.
    """

    def __init__(self, examples: Vectors, n_terms: int, block_size: int = 64) -> None:
        self._size = len(examples)
        self._block_size = block_size
        self._n_blocks = -(-len(examples) // block_size)
        blocks, local_positions = np.divmod(
            offsets_to_segment_ids(examples.bounds), block_size
        )
        cells = examples.terms.astype(np.int64) * self._n_blocks + blocks
        order = np.argsort(cells, kind="stable")
        self._places = local_positions[order].astype(np.int32)
        self._weights = examples.weights[order]
        self._cell_bounds = run_bounds(cells[order])
        first_postings = order[self._cell_bounds[:-1]]
        self._cells = cells[first_postings]
        self._cell_blocks = blocks[first_postings]
        self._maxima = np.maximum.reduceat(self._weights, self._cell_bounds[:-1])
        self._term_bounds = lengths_to_offsets(
            np.bincount(examples.terms[first_postings], minlength=n_terms)
        )

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and cosines of each query's `k` nearest examples, sorted by cosine desc, then position."""
        n_chunks = min(
            len(queries),
            len(queries.terms) * self._n_blocks // _MAX_CELLS_PER_BATCH + 1,
        )
        chunks = np.array_split(np.arange(len(queries)), n_chunks)
        rank_keys = np.concatenate(
            [self._search(queries.take(rows), min(k, self._size)) for rows in chunks]
        )
        return _PLACES - 1 - rank_keys % _PLACES, rank_keys // _PLACES / _STEPS

    def _search(self, queries: Vectors, k: int) -> np.ndarray:
        """Return each query's top `k` rank keys. Each round scores the next-best block of every active query."""
        upper_bounds = _encode_rank_keys(
            self._limits(queries), np.arange(self._n_blocks) * self._block_size
        )
        top_k = np.full((len(queries), k), -1)
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            active = active[upper_bounds[active, blocks[active]] > top_k[active, -1]]
            if not active.size:
                break
            candidates = self._open(queries.take(active), blocks[active])
            top_k[active] = -np.sort(-np.hstack([top_k[active], candidates]))[:, :k]
        return top_k

    def _limits(self, queries: Vectors) -> np.ndarray:
        """Compute the upper bound on each query's score in each block."""
        starts = self._term_bounds[queries.terms]
        lengths = self._term_bounds[queries.terms + 1] - starts
        cells = expand_ranges(starts, lengths)
        bins = (
            np.repeat(offsets_to_segment_ids(queries.bounds), lengths) * self._n_blocks
            + self._cell_blocks[cells]
        )
        products = self._maxima[cells] * np.repeat(queries.weights, lengths)
        return np.bincount(bins, products, len(queries) * self._n_blocks).reshape(
            len(queries), self._n_blocks
        )

    def _open(self, queries: Vectors, blocks: np.ndarray) -> np.ndarray:
        """Compute rank keys for each query's block. Sums use the same order as `_limits`, so never exceed the bound."""
        query_ids = offsets_to_segment_ids(queries.bounds)
        cells = queries.terms.astype(np.int64) * self._n_blocks + blocks[query_ids]
        starts = self._cell_bounds[np.searchsorted(self._cells, cells)]
        lengths = (
            self._cell_bounds[np.searchsorted(self._cells, cells, "right")] - starts
        )
        postings = expand_ranges(starts, lengths)
        bins = np.repeat(query_ids, lengths) * self._block_size + self._places[postings]
        products = self._weights[postings] * np.repeat(queries.weights, lengths)
        cosines = np.bincount(bins, products, len(queries) * self._block_size).reshape(
            len(queries), -1
        )
        positions = blocks[:, None] * self._block_size + np.arange(self._block_size)
        return np.where(
            positions < self._size, _encode_rank_keys(cosines, positions), -1
        )


def _encode_rank_keys(cosines: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.rint(cosines * _STEPS).astype(np.int64) * _PLACES + (
        _PLACES - 1 - positions
    )
