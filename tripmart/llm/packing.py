"""Retrieval-based sequence packing: place topically related documents in the same training sequence.

Each window starts with a seed document and is filled with the seed's top BM25 matches among all unused documents in the
corpus. The document that overflows a window becomes the seed of the next one, forming a chain. Many chains grow in
parallel, one window per search round, and claim their matches in order. As the corpus is used up, chains end and the
remainders of their last documents count as unused again. The last few documents are packed from a single index, so
only one window needs padding.
"""

from collections.abc import Iterator
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, octet_length, xxhash64

from tripmart import files
from tripmart.llm.retrieval import (
    SHUFFLE_CLEANUP_CONF,
    TERMS_SCHEMA,
    Corpus,
    sorted_unique,
    compute_idf,
    compute_saturated_tf,
    build_term_columns,
)
from tripmart.llm.tasks import Columns, select_id_and_text, map_texts, release_memory
from tripmart.llm.tokenizing import ID_TYPE, Vocabulary, pre_tokenize
from tripmart.llm.words import (
    Words,
    lengths_to_offsets,
    expand_ranges,
    search_terms,
    from_utf8_buffer,
)
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ordering import number_sorted_rows, sort_rows
from tripmart.workspace import (
    trigger_garbage_collection,
    session_settings,
    get_shared_folder,
    temporary_scratch,
)

# Terms that occur in more than this fraction of documents store their postings as a dense row, which is faster to sum.
_DENSE_TERM_FRACTION = 1 / 24

# Limits for one search round. A seed whose matches do not fill its window is retried in the next round.
_SEEDS_AT_ONCE = 4096
_SEED_BYTES_AT_ONCE = 32 << 20
_MATCHES_AT_ONCE = 1 << 20

# Each document is several kilobytes, so Spark's default buffer sizes would use hundreds of megabytes per task.
_SMALL_BUFFER_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20),
    "spark.sql.execution.arrow.localRelationThreshold": "0",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "parquet.block.size": str(4 << 20),
    "parquet.hadoop.vectored.io.enabled": "false",
}

_ROW_BYTES = 256
_PIECE_COLUMNS = ("row", "start", "length", "sequence_id", "offset")
_EMPTY_PIECES = np.zeros((0, len(_PIECE_COLUMNS)), np.int64)


def pack_by_retrieval(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Pack documents into sequences of `window` tokens and return one row per document piece.

    A piece is `length` of a document's `doc_tokens` tokens, read from `start` and placed at `offset` in `sequence_id`.
    `ids` holds its token ids. Each document is encoded as its text followed by `end_id`, so a null or empty text is
    just `end_id`, and a long one spans several sequences. Every row is packed, including duplicates and null ids. Score
    ties go to the lower document id, and the result does not depend on input partitioning. A sequence id is the chain
    number times 2^32 plus the sequence's index in the chain. Once at most `shard_bytes` of text remain, the rest is
    packed from a single local index.

    Every seed is scored against every unused document, so the cost is quadratic in corpus size. The driver holds one
    flag per document and the matches of one search round; texts, token ids and pieces stay on the cluster.
    """

    def encode(texts: pa.Array) -> Columns:
        words = pre_tokenize(texts)
        ids, offsets = vocabulary.encode(words, end_id)
        serialized_ids = from_utf8_buffer(ids, offsets * ID_TYPE.itemsize, pa.binary())
        return [
            serialized_ids,
            np.diff(offsets),
            *build_term_columns(words.recut(search_terms)),
        ]

    spark = documents.sparkSession
    size = octet_length("text").cast("long") + _ROW_BYTES
    rows = select_id_and_text(documents).withColumns(
        {"digest": xxhash64("text"), "size": size}
    )
    sorted_rows = sort_rows(rows, [asc_nulls_last("doc_id"), "digest"])
    encoded = map_texts(
        sorted_rows,
        encode,
        f"ids binary, doc_tokens long, {TERMS_SCHEMA}",
        ["doc_id", "size"],
    )
    with files.staging_folder(spark, get_shared_folder(spark)) as folder:
        with session_settings(spark, _SMALL_BUFFER_CONF | SHUFFLE_CLEANUP_CONF):
            stored = number_sorted_rows(encoded, "row", first=0, codec="zstd")
            with temporary_scratch(spark):
                for piece_batch in _plan_pieces(stored, window, shard_bytes):
                    batch_df = spark.createDataFrame(
                        pa.table(list(piece_batch.T), list(_PIECE_COLUMNS))
                    )
                    batch_df.coalesce(1).write.parquet(
                        f"{folder}/pieces", mode="append"
                    )
                    trigger_garbage_collection(spark)
                    release_memory()
        pieces = stored.join(
            broadcast_if_small(spark.read.parquet(f"{folder}/pieces")), "row"
        )
    ids = expr(
        f"substring(ids, int(start * {ID_TYPE.itemsize} + 1), int(length * {ID_TYPE.itemsize})) AS ids"
    )
    return pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids
    )


def _plan_pieces(
    stored: DataFrame, window: int, shard_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the pieces placed in each search round, as arrays with the columns in `_PIECE_COLUMNS`."""
    totals = stored.agg(
        F.count("*"), F.sum("size"), F.sum("doc_tokens"), F.sum("n_words")
    ).first()
    n_documents, n_bytes, n_tokens, n_words = (total or 0 for total in totals)
    corpus = Corpus(
        stored.drop("ids"), range(n_documents), n_words / max(n_documents, 1)
    )
    state = _PackingState(n_documents, n_bytes, n_tokens, window)
    n_seeds = _SEEDS_AT_ONCE
    # Each seed holds less than one window, so two windows' worth of tokens per seed leaves enough matches for all.
    while state.bytes_left > shard_bytes and (
        max_seeds := state.ids_left // (2 * window)
    ):
        # Every search scans all stored documents, so prune the packed ones whenever they make up half of the bytes.
        if 2 * state.bytes_left <= n_bytes:
            corpus.keep_only(state.has_ids)
            n_bytes = state.bytes_left
        seeds = state.next_seeds(min(n_seeds, max_seeds))
        seeds = seeds[
            lengths_to_offsets(*corpus.look_up(seeds, "size"))[:-1]
            < _SEED_BYTES_AT_ONCE
        ]
        matches = corpus.best_matches(
            seeds, state.unused(seeds), max(_MATCHES_AT_ONCE, window) // len(seeds)
        )
        candidate_rows = sorted_unique(seeds, matches)
        pieces, n_filled = state.extend(
            seeds,
            matches,
            candidate_rows,
            *corpus.look_up(candidate_rows, "size", "doc_tokens"),
        )
        yield pieces
        # If seeds compete for the same matches, use fewer seeds with more matches each. A single seed always succeeds.
        n_seeds = min(max(2 * n_filled, 1), _SEEDS_AT_ONCE)
    yield state.finish(corpus)


class _PackingState:
    """Tracks documents with unpacked tokens, the number of those tokens (`ids_left`) and their full text size (`bytes_left`)."""

    def __init__(
        self, n_documents: int, n_bytes: int, n_tokens: int, window: int
    ) -> None:
        self.bytes_left = n_bytes
        self.ids_left = n_tokens
        self._window = window
        self._count = 0
        self.has_ids = np.ones(n_documents, bool)
        # Tokens placed and next sequence id for each document that overflowed a window. The number of entries never
        # exceeds the number of seeds in the largest search round.
        self._placed: dict[int, int] = {}
        self._continues_in: dict[int, int] = {}

    def next_seeds(self, count: int) -> np.ndarray:
        """Return up to `count` seeds: documents that overflowed a window first, then unstarted ones in row order."""
        unstarted = (
            row
            for row in compress(range(len(self.has_ids)), self.has_ids.data)
            if row not in self._placed
        )
        return np.fromiter(
            islice(chain(sorted(self._placed), unstarted), count), np.int64
        )

    def unused(self, seeds: np.ndarray) -> np.ndarray:
        """Return a mask of the documents that have unpacked tokens, excluding seeds that continue a chain."""
        is_unused = self.has_ids.copy()
        is_unused[seeds[self._starts(seeds) > 0]] = False
        return is_unused

    def extend(
        self,
        seeds: np.ndarray,
        matches: np.ndarray,
        rows: np.ndarray,
        sizes: np.ndarray,
        token_counts: np.ndarray,
    ) -> tuple[np.ndarray, int]:
        """Fill the window of each seed that has enough matches not already taken by earlier seeds.

        `rows` lists all seeds and matches in ascending order, aligned with `sizes` and `token_counts`. Returns the new
        pieces and the number of seeds whose windows were filled.
        """
        documents = np.column_stack([rows, sizes, token_counts])
        remaining = token_counts - self._starts(rows)
        is_taken, windows = np.zeros(len(rows), bool), []
        for seed, ranked in zip(
            rows.searchsorted(seeds), map(rows.searchsorted, matches)
        ):
            available = np.append(seed, ranked[~is_taken[ranked] & (ranked != seed)])
            capacity = -(-remaining[seed] // self._window) * self._window
            n_needed = np.searchsorted(np.cumsum(remaining[available]), capacity) + 1
            if n_needed <= len(available) and not is_taken[seed]:
                is_taken[available[:n_needed]] = True
                windows.append(
                    self._place(documents[available[:n_needed]].tolist(), capacity)
                )
        return np.concatenate([_EMPTY_PIECES, *windows]), len(windows)

    def finish(self, corpus: Corpus) -> np.ndarray:
        """Pack all remaining tokens from a single index as chain 0 and return the pieces."""
        rows = np.flatnonzero(self.has_ids)
        if not rows.size:
            return _EMPTY_PIECES
        terms, (token_counts,), starts = (
            corpus.terms_of(rows),
            corpus.look_up(rows, "doc_tokens"),
            self._starts(rows),
        )
        index = Bm25Index(terms.words(), terms.rarity, corpus.mean_length)
        doc_index, start, *other_columns = np.array(
            list(fill_windows(index, (token_counts - starts).tolist(), self._window))
        ).T
        return np.column_stack(
            [rows[doc_index], starts[doc_index] + start, *other_columns]
        )

    def _starts(self, rows: np.ndarray) -> np.ndarray:
        return np.fromiter(
            (self._placed.get(row, 0) for row in rows), np.int64, len(rows)
        )

    def _place(self, documents: list[list[int]], capacity: int) -> np.ndarray:
        """Place `capacity` tokens from the documents, plus any further windows that the last document fills alone."""
        sequence_id = self._continues_in.get(documents[0][0])
        offset = 0
        pieces = []
        if not sequence_id:
            self._count += 1
            sequence_id = self._count << 32
        for row, size, n_tokens in documents:
            start = self._placed.pop(row, 0)
            self._continues_in.pop(row, None)
            while (remaining := n_tokens - start) and (
                capacity > 0 or remaining >= self._window
            ):
                length = min(remaining, self._window - offset)
                pieces.append((row, start, length, sequence_id, offset))
                start, capacity, self.ids_left = (
                    start + length,
                    capacity - length,
                    self.ids_left - length,
                )
                sequence_id, offset = (
                    (sequence_id + 1, 0)
                    if offset + length == self._window
                    else (sequence_id, offset + length)
                )
            if remaining:
                self._placed[row], self._continues_in[row] = start, sequence_id
            else:
                self.has_ids[row], self.bytes_left = False, self.bytes_left - size
        return np.array(pieces, np.int64)


class Bm25Index:
    """In-memory BM25 inverted index in which any indexed document can be used as a query.

    When indexing a subset of a larger corpus, pass the corpus-wide `idf` and `mean_length`.
    """

    def __init__(
        self,
        words: Words,
        idf: np.ndarray | None = None,
        mean_length: float | None = None,
    ) -> None:
        documents, self._terms, term_freqs = words.frequencies()
        self._size = len(words.lengths)
        self._term_bounds = lengths_to_offsets(
            np.bincount(documents, minlength=self._size)
        )
        doc_freqs = np.bincount(self._terms, minlength=len(words.vocabulary))
        idf = compute_idf(doc_freqs, self._size) if idf is None else idf
        relative_lengths = words.lengths / (mean_length or words.lengths.mean() or 1)
        weights = (
            idf[self._terms]
            * compute_saturated_tf(term_freqs, relative_lengths[documents])
        ).astype(np.float32)

        is_dense_term = doc_freqs > _DENSE_TERM_FRACTION * self._size
        self._dense_row = np.where(is_dense_term, np.cumsum(is_dense_term) - 1, -1)
        self._dense = np.zeros((is_dense_term.sum(), self._size), np.float32)
        dense_mask = is_dense_term[self._terms]
        self._dense[self._dense_row[self._terms[dense_mask]], documents[dense_mask]] = (
            weights[dense_mask]
        )

        sparse_indices = np.flatnonzero(~dense_mask)
        term_order = (
            np.sort(self._terms[sparse_indices] << 32 | sparse_indices) & 0xFFFFFFFF
        )
        self._posted = documents[term_order].astype(np.int32)
        self._posted_weights = weights[term_order]
        self._posting_lengths = np.where(is_dense_term, 0, doc_freqs)
        self._posting_starts = lengths_to_offsets(self._posting_lengths)

    def scores(self, seed: int) -> np.ndarray:
        """Return the BM25 score of every document, using the distinct terms of document `seed` as the query."""
        terms = self._terms[self._term_bounds[seed] : self._term_bounds[seed + 1]]
        postings = expand_ranges(
            self._posting_starts[terms], self._posting_lengths[terms]
        )
        dense_rows = self._dense_row[terms]
        sparse_scores = np.bincount(
            self._posted.take(postings), self._posted_weights.take(postings), self._size
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)


def fill_windows(
    index: Bm25Index, token_counts: list[int], window: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack the indexed documents, yielding `(document, start, length, sequence_id, offset)` for each piece."""
    is_unused = np.ones(len(token_counts), bool)
    sequence_id = offset = seed = 0
    scores = None
    for _ in token_counts:
        if offset and scores is None:
            scores = index.scores(seed)
        document = int(
            np.argmax(np.where(is_unused, scores, -1) if offset else is_unused)
        )
        is_unused[document] = False
        start = 0
        while start < token_counts[document]:
            if not offset:
                seed, scores = document, None
            length = min(token_counts[document] - start, window - offset)
            yield document, start, length, sequence_id, offset
            start += length
            sequence_id, offset = (
                (sequence_id + 1, 0)
                if offset + length == window
                else (sequence_id, offset + length)
            )
