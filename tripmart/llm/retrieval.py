"""Exact batch BM25 search over a whole corpus, using all terms of each seed document as a query.

A single task indexes the seeds. The index is broadcast to every task, which scores its partition against all seeds and
keeps the top k matches per seed. The cost is proportional to the number of seeds times the number of documents.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import Columns, map_batches, release_memory, run_bounds
from tripmart.llm.tokenizing import clear_tokenizer_caches
from tripmart.llm.words import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    from_utf8_buffer,
    to_utf8_buffer,
)
from tripmart.workspace import Result, materialize, session_settings

TERMS_SCHEMA = "n_words long, terms binary, counts binary"

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
_SATURATION, _LENGTH_EFFECT = 1.2, 0.75

# Weights are rounded to fixed point at this scale so that their sum does not depend on summation order.
_SCORE_SCALE = 1 << 28
# Matches are ranked by a single integer key: score bits in the high half, this value minus the row id in the low half.
_MAX_UINT32 = 0xFFFFFFFF
# A matrix product processes this many cells in the time of one posting, so it is faster for terms that occur in more
# than this fraction of a block's seeds.
_CELLS_PER_POSTING, _DENSE_SHARE = 64, 1 / 6
# Maximum number of seed blocks, and how many of the most frequent seed terms are used to form them. All other terms are
# scored through their posting lists.
_BLOCKS, _COMMON_TERMS = 8, 4096
_DOCUMENTS_AT_ONCE = 256
_ROWS_AT_ONCE = 1 << 14
_ROW_POSTINGS = 8
_SEEDS_RANKED = 400
# Rank keys are shuffled in chunks of a few seeds, because every intermediate buffer grows to fit the largest row.
_RANKS = "part int, n_seeds int, ranks binary"
_RANKS_AT_ONCE = 1 << 15
_TASKS_COLLECTED, _BYTES_AT_ONCE = 16, 1 << 18
# Maximum number of row ids to look up with a SQL IN filter, which avoids using a Python worker.
_NUMBERS_LISTED = 4096
# Without this setting, shuffle files from successive searches accumulate until garbage collection removes them.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def compute_idf(doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
    """Compute the inverse document frequency of terms from their document frequencies."""
    return np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


def compute_saturated_tf(
    counts: np.ndarray, relative_lengths: np.ndarray
) -> np.ndarray:
    """Compute the BM25 term frequency component from term counts and document lengths relative to the mean."""
    length_norm = _SATURATION * (1 - _LENGTH_EFFECT + _LENGTH_EFFECT * relative_lengths)
    return counts * (_SATURATION + 1) / (counts + length_norm)


def sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    """Return the distinct values of several arrays in ascending order. Sorting is faster than `np.unique`."""
    values = np.concatenate(arrays, axis=None)
    values.sort()
    return values[run_bounds(values)[:-1]]


def build_term_columns(words: Words) -> Columns:
    """Build the `TERMS_SCHEMA` columns: each text's length, its distinct terms as 64-bit hashes, and their counts."""
    vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    doc_indices, terms, counts = words.frequencies()
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(words.lengths)))
    packed = (
        from_utf8_buffer(arr, offsets * arr.itemsize, pa.binary())
        for arr in (hashes[terms], counts.astype(np.int32))
    )
    return [words.lengths, *packed]


@dataclass(frozen=True)
class TermCounts:
    """Per-document term counts in CSR layout.

    Document `i` spans `bounds[i]:bounds[i + 1]` of `terms` and `counts`. Terms are indices into `hashes`, and `rarity`
    holds their IDF.
    """

    hashes: np.ndarray
    rarity: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def words(self) -> Words:
        """Return the documents as `Words`, with each term repeated by its count."""
        return Words(
            pa.array(self.hashes),
            np.repeat(self.terms, self.counts),
            lengths_to_offsets(self.counts)[self.bounds],
        )


class Corpus:
    """Materialized documents with `TERMS_SCHEMA` columns and a `row` id. The ids, `row_ids`, are consecutive from 0."""

    def __init__(
        self, stored: DataFrame, row_ids: Sequence[int], mean_length: float
    ) -> None:
        def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            clear_tokenizer_caches()
            return (
                np.unique(_unpack(batch["terms"], np.int64)[0], return_counts=True)
                for batch in batches
            )

        self._stored = stored
        self._rows = row_ids
        self.mean_length = mean_length or 1
        batch_counts = map_batches(
            stored.select("terms"), count_doc_freqs, "term long, holders long"
        )
        self._holders = materialize(
            batch_counts.groupBy("term")
            .agg(F.sum("holders").alias("holders"))
            .where("holders > 1")
        )

    def keep_only(self, keep_mask: np.ndarray) -> None:
        """Rematerialize only the documents in `keep_mask`. The rest are no longer scanned but still count in BM25 statistics."""
        broadcast_mask = self._stored.sparkSession.sparkContext.broadcast(
            np.packbits(keep_mask)
        )

        def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                batch.take(_find_flagged_indices(batch, broadcast_mask.value)).columns
                for batch in batches
            )

        filtered = map_batches(
            self._scan(*self._stored.columns), filter_batches, self._stored.schema
        )
        self._stored = materialize(filtered, "zstd")
        broadcast_mask.destroy()

    def terms_of(self, row_ids: np.ndarray) -> TermCounts:
        """Collect the term counts of the given documents, in `row_ids` order, with corpus-wide IDF."""
        (hashes, doc_terms), idf = self._from_terms(row_ids, lambda *args: args)
        counts = _gather_packed_values(
            self._picked(row_ids, "counts").toArrow(), "counts", np.int32, row_ids
        )
        offsets = lengths_to_offsets([len(terms) for terms in doc_terms])
        return TermCounts(
            hashes, idf, np.concatenate(doc_terms), np.concatenate(counts), offsets
        )

    def look_up(self, row_ids: np.ndarray, *columns: str) -> list[np.ndarray]:
        """Collect numeric columns of the given documents, in `row_ids` order."""
        if len(row_ids) <= _NUMBERS_LISTED:
            table = self._picked(row_ids, *columns).toArrow()
        else:
            table = _collect_by_keys(self._scan("row", *columns), "row", row_ids)
        indices = _places_of(row_ids, table)
        return [table[column].to_numpy()[indices] for column in columns]

    def best_matches(
        self, seeds: np.ndarray, candidates: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the row ids of each seed's top `depth` matches, best first. Ties go to the lower row id.

        `candidates` selects the documents to search, either as row ids or as a boolean mask over the corpus.
        """
        spark = self._stored.sparkSession
        mean_length = self.mean_length
        n_chunks = min(len(seeds) * depth // _RANKS_AT_ONCE + 1, len(seeds))
        is_candidate = np.zeros(len(self._rows), bool)
        is_candidate[candidates] = True
        broadcast_state = spark.sparkContext.broadcast(
            (*self._from_terms(seeds, _SeedIndex), np.packbits(is_candidate))
        )
        release_memory()

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            index, idf, bitmask = broadcast_state.value
            dense_matrices = index.dense_rows()
            top_k = _TopKMatches(len(index.order), depth)
            for batch in batches:
                candidate_indices = _find_flagged_indices(batch, bitmask)
                for start in range(0, len(candidate_indices), _DOCUMENTS_AT_ONCE):
                    sub_batch = batch.take(
                        candidate_indices[start : start + _DOCUMENTS_AT_ONCE]
                    )
                    top_k.offer(
                        sub_batch["row"].to_numpy(),
                        index.scores(sub_batch, idf, mean_length, dense_matrices),
                    )
            for chunk_id, chunk_seeds in enumerate(
                np.array_split(np.argsort(index.order), n_chunks)
            ):
                yield [
                    [chunk_id],
                    [len(chunk_seeds)],
                    [top_k.ranks(chunk_seeds).tobytes()],
                ]

        def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            top_by_chunk = {}
            for chunk_id, n_seeds, ranks in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                rank_keys = np.frombuffer(ranks, np.int64).reshape(n_seeds, -1)
                top_by_chunk[chunk_id] = _top_k_per_row(
                    [top_by_chunk.get(chunk_id, rank_keys[:, :0]), rank_keys], depth
                )
            for chunk_id, ranks in top_by_chunk.items():
                row_ids = _MAX_UINT32 - (np.sort(ranks)[:, ::-1] & _MAX_UINT32)
                yield [[chunk_id], [row_ids.astype(np.uint32).tobytes()]]

        parallelism = spark.sparkContext.defaultParallelism
        documents = self._scan("row", "n_words", "terms", "counts")
        partial_top_k = map_batches(documents, search_partition, _RANKS).repartition(
            min(parallelism, _TASKS_COLLECTED), "part"
        )
        with session_settings(spark, SHUFFLE_CLEANUP_CONF):
            merged = (
                map_batches(partial_top_k, merge_top_k, "part int, numbers binary")
                .toArrow()
                .sort_by("part")
            )
        broadcast_state.destroy()
        return _unpack(merged["numbers"].combine_chunks(), np.uint32)[0].reshape(
            len(seeds), -1
        )

    def _from_terms(
        self, row_ids: np.ndarray, build: Callable[..., Result]
    ) -> tuple[Result, np.ndarray]:
        """Run `build` on an executor to avoid collecting the given documents' terms to the driver.

        `build` receives the sorted distinct term hashes and each document's indices into them. Returns its result and
        the IDF of those terms.
        """

        def build_from_table(table: pa.Table) -> tuple[Result, np.ndarray]:
            doc_hashes = _gather_packed_values(table, "terms", np.int64, row_ids)
            hashes = sorted_unique(*doc_hashes)
            doc_terms = [
                indices.astype(np.int32)
                for indices in map(pd.Index(hashes).get_indexer, doc_hashes)
            ]
            return build(hashes, doc_terms), hashes

        with session_settings(self._stored.sparkSession, SHUFFLE_CLEANUP_CONF):
            result, hashes = _compute_in_single_task(
                self._picked(row_ids, "terms"), build_from_table
            )
        shared_terms = _collect_by_keys(self._holders, "term", hashes)
        doc_freqs = np.ones(len(hashes))
        doc_freqs[
            pc.index_in(shared_terms["term"], value_set=pa.array(hashes)).to_numpy()
        ] = shared_terms["holders"].to_numpy()
        return result, compute_idf(doc_freqs, len(self._rows))

    def _picked(self, row_ids: np.ndarray, *columns: str) -> DataFrame:
        in_list = ", ".join(f"{row_id}L" for row_id in row_ids) or "NULL"
        return self._scan("row", *columns).where(f"`row` IN ({in_list})")

    def _scan(self, *columns: str) -> DataFrame:
        return self._stored.select(*columns).coalesce(
            self._stored.sparkSession.sparkContext.defaultParallelism
        )


class _CompressedValue:
    """A value that is pickled and compressed for transfer between tasks, and decompressed on first access."""

    def __init__(self, value: object) -> None:
        pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
        self._size = len(pickled)
        self._bytes = pa.compress(pickled, "zstd", asbytes=True)

    @cached_property
    def value(self) -> object:
        """The decompressed value."""
        return pickle.loads(
            pa.decompress(self._bytes, self._size, "zstd", asbytes=True)
        )


class _SeedIndex:
    """An inverted index from each term to the seeds that contain it.

    Seeds that share many terms, such as those in the same language, form a block. A document with enough of a block's
    terms is scored on them with a dense matrix product, and traverses their postings only for seeds outside the block.
    Both paths give identical scores. Seeds are renumbered block by block, and `order` holds their original indices.
    """

    def __init__(self, hashes: np.ndarray, seed_terms: list[np.ndarray]) -> None:
        n_terms = len(hashes)
        common_terms = np.argsort(-_count_occurrences(seed_terms, n_terms))[
            :_COMMON_TERMS
        ].copy()
        term_to_common = np.full(n_terms, -1, np.int32)
        term_to_common[common_terms] = np.arange(len(common_terms))
        common_by_seed = [ids[ids >= 0] for ids in map(term_to_common.take, seed_terms)]

        groups = _group_seeds_by_terms(common_by_seed, len(common_terms))
        self.order = np.concatenate(groups)
        offsets = lengths_to_offsets([len(group) for group in groups])
        self._blocks = [
            _SeedBlock(
                start, [common_by_seed[seed] for seed in group], len(common_terms)
            )
            for start, group in zip(offsets, groups)
        ]
        is_dense = np.array([block.holders > 0 for block in self._blocks])

        def iter_list_ids() -> Iterator[np.ndarray]:
            for seed, seed_block in zip(self.order, offsets_to_segment_ids(offsets)):
                block_ids, positions = is_dense.take(
                    common_by_seed[seed], axis=1
                ).nonzero()
                yield np.append(
                    seed_terms[seed],
                    (
                        n_terms
                        + block_ids * len(common_terms)
                        + common_by_seed[seed][positions]
                    )[block_ids != seed_block],
                )

        # One posting list per term, followed by one per (block, common term) with only the seeds outside that block.
        postings = _Postings(iter_list_ids, len(seed_terms), n_terms + is_dense.size)
        self._hashes = hashes
        self._by_term = _CompressedValue((term_to_common, postings))

    @cached_property
    def _known(self) -> pd.Index:
        return pd.Index(self._hashes)

    def dense_rows(self) -> list[np.ndarray]:
        """Return each block's term-by-seed incidence matrix as floats."""
        return [block.holds.astype(float) for block in self._blocks]

    def scores(
        self,
        documents: pa.RecordBatch,
        idf: np.ndarray,
        mean_length: float,
        dense_matrices: list[np.ndarray],
    ) -> np.ndarray:
        """Return each document's BM25 score for each seed in `order`, scaled by `_SCORE_SCALE`."""
        term_to_common, postings = self._by_term.value
        hashes, offsets = _unpack(documents["terms"], np.int64)
        terms = self._known.get_indexer(hashes)
        matched = np.flatnonzero(terms >= 0)
        terms = terms.take(matched)
        offsets = matched.searchsorted(offsets)
        counts = _unpack(documents["counts"], np.int32)[0].take(matched).astype(float)
        relative_lengths = (documents["n_words"].to_numpy() / mean_length).repeat(
            np.diff(offsets)
        )
        weights = np.rint(
            idf.take(terms)
            * compute_saturated_tf(counts, relative_lengths)
            * _SCORE_SCALE
        )

        common_ids = term_to_common.take(terms)
        common_positions = np.flatnonzero(common_ids >= 0)
        common_ids, common_offsets = common_ids.take(common_positions).astype(
            np.intp
        ), common_positions.searchsorted(offsets)
        gains = np.array(
            [block.gains(common_ids, common_offsets) for block in self._blocks]
        )
        best_blocks = np.where(gains.max(axis=0) > 0, gains.argmax(axis=0), -1)
        scores = np.zeros((len(documents), len(self.order)))
        for block_id in np.unique(best_blocks[best_blocks >= 0]):
            block, block_docs = self._blocks[block_id], np.flatnonzero(
                best_blocks == block_id
            )
            lengths = np.diff(common_offsets)[block_docs]
            entries = expand_ranges(common_offsets[block_docs], lengths)
            rows = block.row_of.take(common_ids.take(entries))
            in_block = np.flatnonzero(rows >= 0)
            entries = entries.take(in_block)
            weight_matrix = np.zeros((len(block_docs), len(block.holds)))
            weight_matrix[
                offsets_to_segment_ids(
                    in_block.searchsorted(lengths_to_offsets(lengths))
                ),
                rows.take(in_block),
            ] = weights[common_positions[entries]]
            scores[block_docs, block.seeds] = weight_matrix @ dense_matrices[block_id]
            terms[common_positions[entries]] = (
                len(self._known) + block_id * len(block.holders) + common_ids[entries]
            )
        postings.add(scores, terms, weights, offsets)
        return scores


class _SeedBlock:
    """A contiguous range of seeds starting at `first`, with an incidence matrix of the terms frequent among them."""

    def __init__(
        self, first: int, common_by_seed: list[np.ndarray], n_common: int
    ) -> None:
        self.seeds = slice(first, first + len(common_by_seed))
        self.holders = _count_occurrences(common_by_seed, n_common)
        is_dense = self.holders > max(
            _DENSE_SHARE * len(common_by_seed), 1 / _DENSE_SHARE
        )
        self.holders[~is_dense] = 0
        self.row_of = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self.holds = np.zeros((is_dense.sum(), len(common_by_seed)), bool)
        for seed, common_ids in enumerate(common_by_seed):
            self.holds[self.row_of[common_ids[is_dense[common_ids]]], seed] = True

    def gains(self, common_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Estimate the work saved per document by a matrix product with this block, given common term ids and offsets."""
        postings_saved = np.zeros(len(offsets) - 1, np.int64)
        has_terms = np.diff(offsets) > 0
        if self.holds.size:
            postings_saved[has_terms] = np.add.reduceat(
                self.holders.take(common_ids), offsets[:-1][has_terms]
            )
        return postings_saved * _CELLS_PER_POSTING - self.holds.size


def _group_seeds_by_terms(
    common_by_seed: list[np.ndarray], n_common: int
) -> list[np.ndarray]:
    """Greedily cluster seeds by their common terms.

    Each round takes the remaining seed with the most terms as the leader, and groups it with every remaining seed that
    has at least half of its own terms in the leader. Any leftover seeds form the last group.
    """
    groups, remaining = [], np.argsort([-len(ids) for ids in common_by_seed])
    while len(remaining) and len(groups) < _BLOCKS - 1:
        leader_terms = _count_occurrences([common_by_seed[remaining[0]]], n_common)
        in_group = np.array(
            [
                2 * leader_terms[common_by_seed[seed]].sum()
                >= len(common_by_seed[seed])
                for seed in remaining
            ]
        )
        groups, remaining = [*groups, remaining[in_group]], remaining[~in_group]
    return [*groups, remaining] if len(remaining) else groups


class _Postings:
    """Posting lists of seeds, stored as short rows padded with out-of-range seed ids because whole rows copy faster."""

    def __init__(
        self,
        iter_list_ids: Callable[[], Iterable[np.ndarray]],
        n_seeds: int,
        n_lists: int,
    ) -> None:
        lengths = -(-_count_occurrences(iter_list_ids(), n_lists) // _ROW_POSTINGS)
        starts = lengths_to_offsets(lengths)
        padding = np.arange(
            n_seeds,
            n_seeds + _ROW_POSTINGS,
            dtype=np.min_scalar_type(n_seeds + _ROW_POSTINGS),
        )
        postings = np.tile(padding, starts[-1])
        cursors = starts * _ROW_POSTINGS
        for seed, list_ids in enumerate(iter_list_ids()):
            slots = cursors.take(list_ids)
            postings[slots], cursors[list_ids] = seed, slots + 1
        self._rows = postings.reshape(-1, _ROW_POSTINGS)
        self._spans = np.stack([starts[:-1], lengths], 1, dtype=np.int32)

    def add(
        self,
        scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """For each posting list in `list_ids[offsets[i]:offsets[i + 1]]`, add its weight to its seeds in `scores[i]`."""
        starts, lengths = self._spans.take(list_ids, axis=0).T.astype(
            np.intp, order="C"
        )
        row_offsets = lengths_to_offsets(lengths)[offsets]
        n_seeds = scores.shape[1]
        for start, end in pairwise(run_bounds(row_offsets[:-1] // _ROWS_AT_ONCE)):
            chunk = slice(offsets[start], offsets[end])
            chunk_offsets = row_offsets[start : end + 1] - row_offsets[start]
            seeds = self._rows.take(
                expand_ranges(starts[chunk], lengths[chunk]), axis=0
            ).T
            posting_weights = np.broadcast_to(
                weights[chunk].repeat(lengths[chunk]), seeds.shape
            )
            for doc_scores, (low, high) in zip(
                scores[start:end], pairwise(chunk_offsets.tolist())
            ):
                doc_postings = seeds[:, low:high].astype(np.intp, order="C")
                doc_scores += np.bincount(
                    doc_postings.ravel(), posting_weights[:, low:high].ravel(), n_seeds
                )[:n_seeds]


def _count_occurrences(sets: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Count how many of the sets contain each integer in `range(size)`."""
    counts = np.zeros(size, np.int32)
    for members in sets:
        counts[members] += 1
    return counts


class _TopKMatches:
    """The running top `depth` matches per seed. A score below the seed's threshold is rejected with one comparison."""

    def __init__(self, n_seeds: int, depth: int) -> None:
        self._depth, self._offered = depth, 0
        self._ranks = np.full((n_seeds, 2 * depth + _DOCUMENTS_AT_ONCE), -1)
        self._counts = np.zeros(n_seeds, np.int64)
        self._floors = np.zeros(n_seeds, np.int32)

    def offer(self, row_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top matches with a batch of documents, each with a row id and a row of scores."""
        for start in range(0, len(self._counts), _SEEDS_RANKED):
            seed_slice = slice(start, start + _SEEDS_RANKED)
            self._add(seed_slice, row_ids, scores)
            self._prune(seed_slice)
        self._offered += len(row_ids)

    def ranks(self, seeds: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the unsorted rank keys of each selected seed's top matches."""
        return _top_k_per_row([self._ranks[seeds, : self._offered]], self._depth)

    def _add(self, seed_slice: slice, row_ids: np.ndarray, scores: np.ndarray) -> None:
        buffer = self._ranks[seed_slice]
        counts = self._counts[seed_slice]
        thresholds = self._floors[seed_slice]
        score_bits = scores[:, seed_slice].astype(np.float32).view(np.int32)
        seeds, doc_indices = np.divmod(
            np.flatnonzero((score_bits >= thresholds).T), len(row_ids)
        )
        n_added = np.bincount(seeds, minlength=len(counts))
        rank_keys = (
            score_bits[doc_indices, seeds].astype(np.int64) << 32
            | _MAX_UINT32 - row_ids[doc_indices]
        )
        buffer[seeds, expand_ranges(counts, n_added)] = rank_keys
        counts += n_added

    def _prune(self, seed_slice: slice) -> None:
        full_seeds = seed_slice.start + np.flatnonzero(
            self._counts[seed_slice] >= 2 * self._depth
        )
        top_k = _top_k_per_row([self._ranks[full_seeds]], self._depth)
        (
            self._ranks[full_seeds, : self._depth],
            self._ranks[full_seeds, self._depth :],
        ) = (top_k, -1)
        self._counts[full_seeds], self._floors[full_seeds] = (
            self._depth,
            top_k.min(axis=1) >> 32,
        )


def _top_k_per_row(matrices: list[np.ndarray], depth: int) -> np.ndarray:
    """Stack the matrices horizontally and return the `depth` largest values of each row, unsorted."""
    stacked = np.hstack(matrices)
    if stacked.shape[1] > depth:
        stacked.partition(-depth)
    return stacked[:, -depth:].copy()


def _find_flagged_indices(documents: pa.RecordBatch, bitmask: np.ndarray) -> np.ndarray:
    """Return the indices of the documents whose `row` bit is set in the packed bitmask."""
    row_ids = documents["row"].to_numpy()
    return np.flatnonzero(bitmask[row_ids >> 3] & (0x80 >> (row_ids & 7)))


def _collect_by_keys(df: DataFrame, key: str, values: np.ndarray) -> pa.Table:
    """Collect the rows whose `key` is in `values`, which must be distinct."""
    broadcast_keys = df.sparkSession.sparkContext.broadcast(pd.Index(values))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            batch.filter(
                broadcast_keys.value.get_indexer(batch[key].to_numpy()) >= 0
            ).columns
            for batch in batches
        )

    try:
        return map_batches(df, filter_batches, df.schema).toArrow()
    finally:
        broadcast_keys.destroy()


def _compute_in_single_task(
    df: DataFrame, compute: Callable[[pa.Table], Result]
) -> Result:
    """Run `compute` on all rows in a single task and collect only its result. The caller must bound the input size."""

    def compute_and_serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pickled = pickle.dumps(
            compute(pa.Table.from_batches(batches)), pickle.HIGHEST_PROTOCOL
        )
        return (
            [[pickled[start : start + _BYTES_AT_ONCE]]]
            for start in range(0, len(pickled), _BYTES_AT_ONCE)
        )

    return pickle.loads(
        b"".join(
            row.part
            for row in map_batches(
                df.repartition(1), compute_and_serialize, "part binary"
            ).collect()
        )
    )


def _places_of(row_ids: np.ndarray, table: pa.Table) -> np.ndarray:
    return pc.index_in(row_ids, value_set=table["row"]).to_numpy()


def _gather_packed_values(
    table: pa.Table, column: str, kind: type, row_ids: np.ndarray
) -> list[np.ndarray]:
    """Return zero-copy views of a packed binary column for the given documents, in `row_ids` order."""
    packed = table[column]
    return [
        np.frombuffer(packed[index].as_buffer(), kind)
        for index in _places_of(row_ids, table)
    ]


def _unpack(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(column)
    return data.view(kind), offsets // np.dtype(kind).itemsize
