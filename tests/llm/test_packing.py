"""Tests for retrieval-based packing: each token is packed once, windows are full and related documents are adjacent."""

import math
import pickle
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.texts import encode_text, make_edge_case_rows, make_random_text, table
from tripmart.llm import packing, queries, retrieval
from tripmart.llm.packing import Bm25Index, fill_windows, pack_by_retrieval
from tripmart.llm.tokenizing import Vocabulary, clear_tokenizer_caches
from tripmart.llm.words import search_terms


def _sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_index_scores_match_bm25_formula():
    documents = [
        make_random_text(seed, 5 + seed, vocabulary=300).split() + ["the"] * (seed % 3)
        for seed in range(60)
    ]
    index = Bm25Index(search_terms(pa.array(map(" ".join, documents))))
    doc_freqs = Counter(term for words in documents for term in set(words))
    mean_length = np.mean([len(words) for words in documents])

    def bm25_weight(term, words):
        tf = words.count(term)
        idf = math.log(1 + (60 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean_length))

    for seed in (0, 31, 59):
        expected = [
            sum(bm25_weight(term, words) for term in set(documents[seed]))
            for words in documents
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


def test_best_unused_match_fills_window_and_overflow_seeds_next_window():
    index = Bm25Index(
        search_terms(pa.array(["cat dog", "sun moon", "Cat, dog, bird", "bird", "dog"]))
    )
    assert list(fill_windows(index, [4, 2, 9, 3, 3], 10)) == [
        (0, 0, 4, 0, 0),
        (2, 0, 6, 0, 4),
        (2, 6, 3, 1, 0),
        (3, 0, 3, 1, 3),
        (4, 0, 3, 1, 6),
        (1, 0, 1, 1, 9),
        (1, 1, 1, 2, 0),
    ]


def test_most_sequences_contain_a_single_topic(spark, word_vocabulary):
    rows = [
        (doc_id, make_random_text(doc_id, 30, vocabulary=50, stem="pqrs"[doc_id % 4]))
        for doc_id in range(200)
    ]
    topics_by_sequence = defaultdict(set)
    for piece in pack_by_retrieval(
        table(spark, rows), word_vocabulary, 2, window=256
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 4)
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) >= 0.9 * len(
        topics_by_sequence
    )


def test_seed_is_packed_with_top_matches_from_entire_corpus(
    spark, word_vocabulary, monkeypatch
):
    monkeypatch.setattr(retrieval, "_TASKS_COLLECTED", 2)
    texts = [
        make_random_text(seed, 10 + seed % 20, vocabulary=400) for seed in range(300)
    ]
    pieces = pack_by_retrieval(
        table(spark, enumerate(texts)), word_vocabulary, 2, 256, shard_bytes=40_000
    ).collect()
    (seed_sequence_id,) = {piece.sequence_id for piece in pieces if piece.doc_id == 0}
    packed_ids = [
        piece.doc_id
        for piece in sorted(pieces, key=lambda piece: piece.offset)
        if piece.sequence_id == seed_sequence_id
    ]
    ranked_ids = np.argsort(
        -Bm25Index(search_terms(pa.array(texts))).scores(0), kind="stable"
    )
    assert len(packed_ids) > 2 and packed_ids == ranked_ids[: len(packed_ids)].tolist()
    assert sum(length != 256 for length in _sequence_lengths(pieces).values()) <= 1


def test_seeds_with_identical_matches_all_get_full_windows(
    spark, word_vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "_MATCHES_AT_ONCE", 1)
    documents_df = table(spark, enumerate(["same"] * 32))
    pieces = pack_by_retrieval(
        documents_df, word_vocabulary, 2, window=16, shard_bytes=7000
    ).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(32))
    assert list(_sequence_lengths(pieces).values()) == [16] * 4


def test_edge_cases_are_fully_packed_regardless_of_partitioning(
    spark, word_vocabulary, word_tokenizer
):
    documents_df = table(spark, make_edge_case_rows(), ["shard", "ids", "offset"])
    pieces = pack_by_retrieval(
        documents_df, word_vocabulary, 2, window=512, shard_bytes=100_000
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    assert packed_tokens == Counter(
        (doc_id, position, token)
        for doc_id, text in make_edge_case_rows()
        for position, token in enumerate([*encode_text(word_tokenizer, text), 2])
    )
    lengths = _sequence_lengths(pieces)
    assert max(lengths.values()) == 512
    assert sum(length < 512 for length in lengths.values()) <= len(
        {sequence_id >> 32 for sequence_id in lengths}
    )
    repartitioned_pieces = pack_by_retrieval(
        documents_df.repartition(5), word_vocabulary, 2, window=512, shard_bytes=100_000
    ).collect()
    assert Counter(repartitioned_pieces) == Counter(pieces)
    assert pack_by_retrieval(table(spark, []), word_vocabulary, 2).collect() == []


def test_corpus_pieces_cover_each_document_once(
    spark, corpus_dir, corpus_texts, word_tokenizer
):
    pieces = queries.pack_related_documents(spark, corpus_dir).collect()
    token_ids = {
        doc_id: np.array([*encode_text(word_tokenizer, text), 2], "<u4")
        for doc_id, text in corpus_texts.items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert len(_sequence_lengths(pieces)) == math.ceil(packed_counts.total() / 4096)


def test_search_reads_long_documents_in_small_batches(
    spark, word_vocabulary, monkeypatch, set_conf
):
    def plan_pieces_spy(stored_df, *sizes):
        batch_sizes_df = retrieval.map_batches(
            stored_df,
            lambda batches: ([[batch.nbytes]] for batch in batches),
            "size long",
        )
        batch_sizes.extend(row.size for row in batch_sizes_df.collect())
        return original_plan_pieces(stored_df, *sizes)

    batch_sizes = []
    original_plan_pieces = packing._plan_pieces
    monkeypatch.setattr(packing, "_plan_pieces", plan_pieces_spy)
    set_conf("spark.sql.execution.arrow.maxBytesPerBatch", "67108864")
    documents_df = (
        spark.range(500, numPartitions=1)
        .toDF("doc_id")
        .withColumn("text", lit(make_random_text(0, 3000)))
    )
    assert (
        pack_by_retrieval(documents_df, word_vocabulary, 2, shard_bytes=1 << 30)
        .filter("start = 0")
        .count()
        == 500
    )
    assert max(batch_sizes) < 4 << 20 < sum(batch_sizes)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "67108864"


@pytest.mark.parametrize("n_documents", [0, 3, 10, 3000])
def test_pruning_low_scores_preserves_top_k_and_tie_order(n_documents):
    rng = np.random.default_rng(0)
    top_k = retrieval._TopKMatches(4, depth=5)
    row_ids = rng.permutation(n_documents)
    scores = rng.integers(0, [1, 3, 50, 10**6], (n_documents, 4))
    for start in range(0, n_documents, 200):
        top_k.offer(row_ids[start : start + 200], scores[start : start + 200])
    actual = retrieval._MAX_UINT32 - (
        np.sort(top_k.ranks())[:, ::-1] & retrieval._MAX_UINT32
    )
    assert actual.tolist() == [
        row_ids[np.lexsort([row_ids, -seed_scores])][:5].tolist()
        for seed_scores in scores.T
    ]


def _make_corpus(spark, texts):
    columns = [
        np.arange(len(texts)),
        *retrieval.build_term_columns(search_terms(pa.array(texts))),
    ]
    terms_df = spark.createDataFrame(
        pa.table(columns, ["row", "n_words", "terms", "counts"])
    )
    return retrieval.Corpus(terms_df.repartition(3), columns[0], columns[1].mean())


def test_dense_scoring_is_per_language_but_ranking_covers_all_documents(
    spark, monkeypatch
):
    texts = [
        f"{make_random_text(i, i % 90, vocabulary=60, stem='pqr'[i % 3])} {make_random_text(i, i % 7, 9)}"
        for i in range(300)
    ]
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    matches = _make_corpus(spark, texts).best_matches(
        np.arange(300), np.arange(300), 300
    )
    index = Bm25Index(search_terms(pa.array(texts)))
    for seed, ranked_ids in enumerate(matches):
        assert sorted(ranked_ids) == list(range(300))
        assert index.scores(seed)[ranked_ids] == pytest.approx(
            np.sort(index.scores(seed))[::-1], rel=1e-5
        )
    n_dense_cells = sum(block.size for block in broadcast_values[-1][0].dense_rows())
    assert 0 < n_dense_cells <= 300 * (60 + 9)


def test_top_k_peak_memory_is_below_score_block_size():
    scores = np.random.default_rng(0).random((256, 4096))
    top_k = retrieval._TopKMatches(4096, depth=256)
    tracemalloc.start()
    try:
        for start in (0, 256, 512):
            top_k.offer(start + np.arange(256), scores)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < scores.nbytes


def test_only_top_k_matches_are_collected(spark, monkeypatch):
    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    collected_tables = []
    df_class = type(spark.range(0))
    row_ids = np.arange(900)
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    matches = _make_corpus(spark, [f"word{i // 2}" for i in row_ids]).best_matches(
        row_ids, row_ids, 256
    )
    assert matches.tolist() == [
        np.argsort(row_ids // 2 != seed // 2, kind="stable")[:256].tolist()
        for seed in row_ids
    ]
    assert (
        max(arrow_table.nbytes for arrow_table in collected_tables) < 5 * matches.size
    )


def _spy_on_results(monkeypatch, target, method_name):
    def spy(*args):
        results.append(original(*args))
        return results[-1]

    results = []
    original = getattr(target, method_name)
    monkeypatch.setattr(target, method_name, spy)
    return results


def test_driver_processes_rows_of_one_search_at_a_time(
    spark, word_vocabulary, monkeypatch
):
    documents_df = table(spark, enumerate(["same words"] * 600))
    monkeypatch.setattr(packing, "_MATCHES_AT_ONCE", 1)
    monkeypatch.setattr(packing, "_SEEDS_AT_ONCE", 1)
    collected_tables = _spy_on_results(monkeypatch, type(documents_df), "toArrow")
    created_dfs = _spy_on_results(monkeypatch, spark, "createDataFrame")
    pieces = pack_by_retrieval(
        documents_df, word_vocabulary, 2, window=400, shard_bytes=100_000
    ).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == list(
        range(600)
    )
    assert sum(length != 400 for length in _sequence_lengths(pieces).values()) <= 1
    assert (
        max(len(arrow_table) for arrow_table in collected_tables) <= 401
        and max(df.count() for df in created_dfs) <= 401
    )


def test_seed_terms_are_not_collected_to_driver(spark, monkeypatch):
    texts = [" ".join(f"w{term}" for term in range(i, i + 2000)) for i in range(200)]
    corpus = _make_corpus(spark, texts)
    row_ids = np.arange(200)
    df_class = type(spark.range(0))
    collected_tables = _spy_on_results(monkeypatch, df_class, "toArrow")
    collected_rows = _spy_on_results(monkeypatch, df_class, "collect")
    assert corpus.best_matches(row_ids, row_ids, 1).tolist() == [[i] for i in row_ids]
    assert len(pickle.dumps([collected_tables, collected_rows])) < 200 * 2000 * 8 / 4


def test_driver_does_not_build_tokenizer(spark, tokenizer_dir):
    clear_tokenizer_caches()
    assert (
        queries.build_packed_pieces(
            table(spark, [(1, "some words")]), tokenizer_dir
        ).count()
        == 1
    )
    assert Vocabulary.tokenizer.cache_info().currsize == 0


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer(BPE({"a": 0, "Ġ": 1, "aĠ": 2}, [("a", "Ġ")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.save(str(tmp_path / queries.WORD_VOCABULARY))
    with pytest.raises(ValueError, match="stay within words"):
        queries.build_packed_pieces(table(spark, [(1, "a a")]), str(tmp_path))


def test_later_searches_skip_most_packed_documents(spark, word_vocabulary, monkeypatch):
    def best_matches_spy(corpus, seeds, among, depth):
        search_sizes.append(
            (corpus._stored.count(), len(np.union1d(seeds, np.flatnonzero(among))))
        )
        return original_best_matches(corpus, seeds, among, depth)

    search_sizes = []
    original_best_matches = retrieval.Corpus.best_matches
    monkeypatch.setattr(retrieval.Corpus, "best_matches", best_matches_spy)
    documents_df = table(
        spark, ((i, make_random_text(i, 20, vocabulary=400)[:60]) for i in range(300))
    )
    pieces = pack_by_retrieval(
        documents_df, word_vocabulary, 2, window=128, shard_bytes=15_000
    ).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == list(
        range(300)
    )
    assert search_sizes[-1][1] < 100 and all(
        n_scanned < 2 * n_remaining for n_scanned, n_remaining in search_sizes
    )


def test_pruned_documents_still_count_toward_idf(spark):
    texts = ["common rare", "common one", "rare two", "common three", *["rare"] * 20]
    corpus = _make_corpus(spark, texts)
    seed = np.array([0])
    candidates = np.array([1, 2, 3])
    corpus.keep_only(np.arange(len(texts)) < 4)
    assert corpus.best_matches(seed, candidates, 3).tolist() == [[1, 3, 2]]


@pytest.mark.parametrize("listed", [0, 3])
def test_small_and_large_lookups_preserve_requested_order(spark, monkeypatch, listed):
    monkeypatch.setattr(retrieval, "_NUMBERS_LISTED", listed)
    (lengths,) = _make_corpus(spark, ["word " * i for i in range(9)]).look_up(
        np.array([7, 0, 4]), "n_words"
    )
    assert lengths.tolist() == [7, 0, 4]
