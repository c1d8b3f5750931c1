"""Benchmark decontamination: find benchmark questions and answers in documents with an Aho-Corasick automaton.

Documents and benchmark items get the same normalisation: A-Z is lowercased, and each run of non-alphanumeric ASCII
characters becomes one space. Each automaton scans a text once, regardless of how many items it holds, and matches are
mapped back to character offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from tripmart.llm.tasks import Columns, map_texts
from tripmart.llm.words import ASCII_NORMALIZATION_TABLE, lengths_to_offsets
from tripmart.operators.merging import union_all
from tripmart.workspace import materialize

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_PASSAGES_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "passages")


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: Sequence[str] = ("doc_id",),
    automaton_bytes: int = 512 << 10,
) -> DataFrame:
    """Find where each document shares `window` consecutive words with a benchmark item (`item_id`, `text`).

    Returns the `keep` columns and the match results. `passages` lists the spans covered by matching n-grams, as word
    indices and as code point offsets in the original text, both zero-based and end-exclusive. `n_hit` is how many of
    the text's `n_words` words fall in those spans. `item_ids` lists the matched items as sorted strings. An item
    shorter than `window` is matched as a whole. Pass a question and its answer as two rows with the same id.

    Every input row produces one output row, regardless of its id. Texts and items that are null or have no words match
    nothing. Duplicate items count once, and an item with a null id is matched but omitted from `item_ids`. An automaton
    needs about 400 times the memory of its items, so a benchmark larger than `automaton_bytes` is sharded across
    several automata, with one scan per shard.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(isnotnull("text"))
        .distinct()
    )
    n_shards = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // automaton_bytes + 1
    keep_columns = [name for name in keep if name.lower() not in _RESULT_COLUMNS]

    def scan_shard(
        df: DataFrame, shard: int, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        matcher = WindowMatcher(
            items.filter(pmod(xxhash64(*items.columns), n_shards) == shard).collect(),
            window,
        )
        broadcast_matcher = df.sparkSession.sparkContext.broadcast(matcher)
        schema = f"n_words long, item_ids array<string>, passages {_PASSAGES_TYPE}"
        return map_texts(
            df,
            lambda texts: broadcast_matcher.value.match_all(texts),
            schema,
            passthrough_columns,
        )

    if n_shards == 1:
        results = scan_shard(documents, 0, keep_columns)
    else:
        hashed = documents.withColumn("_digest", sha2("text", 256))
        hits = (
            materialize(
                scan_shard(hashed, shard, ["_digest"]).filter("size(passages) > 0")
            )
            for shard in range(1, n_shards)
        )
        results = _merge_additional_hits(
            scan_shard(hashed, 0, [*keep_columns, "_digest"]), union_all(hits)
        )
    n_hit = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, passage: acc + passage.end_word - passage.first_word,
    )
    return results.withColumn("n_hit", n_hit).select(*keep_columns, *_RESULT_COLUMNS)


class WindowMatcher:
    """Aho-Corasick automaton over the items' word n-grams. Patterns are space-padded so that only whole words match."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int) -> None:
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            words = _split_normalized_words(text.encode())
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                item_ids_by_ngram[
                    _join_with_spaces(words[start : start + length]), length
                ].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for (pattern, length), item_ids in item_ids_by_ngram.items():
            self._automaton.add_word(pattern, (length, tuple(item_ids - {None})))
        self._automaton.make_automaton()

    def match_all(self, texts: pa.Array) -> Columns:
        """Return the word count, matched item ids and matched passages of each text."""
        return list(zip(*map(self._match, texts.cast(pa.binary()).to_pylist())))

    def _match(
        self, text: bytes
    ) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        words = _split_normalized_words(text)
        matches = (
            list(self._automaton.iter(_join_with_spaces(words)))
            if len(self._automaton)
            else []
        )
        if not matches:
            return len(words), [], []
        end_offsets, payloads = zip(*matches)
        end_words = np.searchsorted(
            lengths_to_offsets([len(word) + 1 for word in words]), end_offsets
        )
        is_hit = np.zeros(len(words) + 1, bool)
        for end, (length, _) in zip(end_words, payloads):
            is_hit[end - length : end] = True
        hit_ranges = (
            np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).tolist()
        )
        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
        passages = [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in hit_ranges
        ]
        return (
            len(words),
            sorted({item_id for _, item_ids in set(payloads) for item_id in item_ids}),
            passages,
        )


def _merge_additional_hits(results: DataFrame, hits: DataFrame) -> DataFrame:
    """Add the other shards' hits to `results` by text digest, merging overlapping or adjacent passages."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, passage.end_word))
        extended = extended.withField("end", greatest(last.end, passage.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(passage.first_word <= last.end_word, merged).otherwise(
            array_append(acc, passage)
        )

    def sorted_union(name: str) -> Column:
        return sort_array(array_union(name, coalesce(f"_further_{name}", name)))

    aggregations = (
        flatten(collect_set(name)).alias(f"_further_{name}")
        for name in ("item_ids", "passages")
    )
    passages = aggregate(
        sorted_union("passages"), array().cast(_PASSAGES_TYPE), merge_passage
    )
    joined = results.join(
        materialize(hits.groupBy("_digest").agg(*aggregations)), "_digest", "left"
    )
    return joined.withColumns(
        {"item_ids": sorted_union("item_ids"), "passages": passages}
    )


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(ASCII_NORMALIZATION_TABLE).split()


def _join_with_spaces(words: list[bytes]) -> str:
    """Join and pad the words with spaces. Latin-1 uses one character per byte, so it is cheapest to build and scan."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
