"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Both factors use add-one smoothing. Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.
Frequent words are clustered individually. Rare words have too little context for that, so they are hashed by suffix
into buckets that are clustered instead, which also gives unseen words a class. Word counts remain exact.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    right,
    struct,
)

from tripmart.llm.tasks import Columns, map_slices, map_texts, text_or_empty
from tripmart.llm.word_classes import Clustering, exchange_clustering
from tripmart.llm.words import (
    Words,
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    split_on_whitespace,
)
from tripmart.workspace import materialize_and_clean_up, materialize

_NUM_RARE_WORD_BUCKETS = 512
_SUFFIX_CHARS = 3
_MAX_LEXICON_WORD_BYTES = 48


@dataclass(frozen=True)
class Lexicon:
    """Frequent words and their counts in descending order of count, broadcast to every task.

    Clustering operates on units: 0 is the end token, then the first `n_clustered` words, then the rare-word buckets.
    """

    words: pa.Array
    counts: np.ndarray
    n_clustered: int

    @property
    def n_units(self) -> int:
        """Total number of units: the end token, the clustered words and the rare-word buckets."""
        return 1 + self.n_clustered + _NUM_RARE_WORD_BUCKETS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count. The count is 0 for words not in the lexicon."""
        indices = (
            pc.index_in(words, value_set=self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
        buckets = np.array(
            [
                zlib.crc32(suffix.encode()) % _NUM_RARE_WORD_BUCKETS
                for suffix in suffixes.dictionary.to_pylist()
            ],
            int,
        )
        units = np.where(
            indices < self.n_clustered,
            indices,
            self.n_clustered + buckets[suffixes.indices.to_numpy()],
        )
        return 1 + units, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` (each `word` and its count `n`) grows with the corpus, so it stays a DataFrame."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    n_texts: int
    lexicon: Lexicon
    clustering: Clustering
    class_types: np.ndarray

    def class_log_probabilities(self) -> np.ndarray:
        """Return a token's log10 probability per (previous class, class), excluding its `log10(count + 1)` term."""
        transitions = self.clustering.transitions
        is_used = self.class_types > 0
        transition_probs = (transitions + 1) / (
            transitions.sum(axis=1, keepdims=True) + is_used.sum()
        )
        return np.log10(
            transition_probs / np.maximum(transitions.sum(axis=0) + self.class_types, 1)
        )


def train_class_model(
    documents: DataFrame,
    n_classes: int = 64,
    clustered_words: int = 50_000,
    listed_words: int = 1_000_000,
) -> ClassModel:
    """Count words and bigrams over all rows and cluster the words. Empty input yields an empty vocabulary.

    A word enters the broadcast lexicon at a relative frequency of 1 / `listed_words` and is clustered individually at
    1 / `clustered_words`, so each parameter also caps the size of its list. Lexicon membership does not affect scores.
    """
    texts = documents.select(text_or_empty())

    def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = split_on_whitespace(batch["text"])
        yield [
            words.vocabulary,
            np.bincount(words.ids, minlength=len(words.vocabulary)),
        ]

    partial_counts = map_slices(texts, count_words, "word string, n long")
    vocabulary = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_texts = texts.count()
    n_tokens = (vocabulary.agg(F.sum("n")).first()[0] or 0) + n_texts

    is_short = octet_length("word") <= _MAX_LEXICON_WORD_BYTES
    is_clustered = is_short & (col("n") >= n_tokens / clustered_words)
    in_lexicon = is_clustered | is_short & (col("n") >= n_tokens / listed_words)
    lexicon_table = (
        vocabulary.filter(in_lexicon)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    counts = lexicon_table["n"].to_numpy()
    lexicon = Lexicon(
        lexicon_table["word"].combine_chunks(),
        counts,
        int((counts >= n_tokens / clustered_words).sum()),
    )

    # Reserve one extra word type per bucket for out-of-vocabulary words.
    unit_types = np.ones(lexicon.n_units)
    bucket = (
        crc32(right("word", lit(_SUFFIX_CHARS)).cast("binary")) % _NUM_RARE_WORD_BUCKETS
    )
    for bucket_id, type_count in (
        vocabulary.filter(~is_clustered).groupBy(bucket).count().collect()
    ):
        unit_types[1 + lexicon.n_clustered + bucket_id] += type_count
    n_types = int(unit_types[1:].sum()) - _NUM_RARE_WORD_BUCKETS + (n_texts > 0)

    clustering = exchange_clustering(
        _count_bigrams(texts, lexicon), lexicon.n_units, n_classes
    )
    class_types = np.bincount(clustering.class_of, unit_types, n_classes)
    return ClassModel(
        vocabulary, n_tokens, n_types, n_texts, lexicon, clustering, class_types
    )


def score_texts(
    documents: DataFrame, model: ClassModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each text, returning the `keep` columns plus `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the text's log10 probability under the model, and `base_score` under an add-one unigram model. Each row
    is scored separately, even if ids repeat. A null or empty text consists of just the end token. Lexicon words are
    scored map-side and only the rest are joined with the vocabulary, which keeps frequent words out of that shuffle.
    """
    return materialize_and_clean_up(
        documents.sparkSession, lambda: _score(documents, model, keep)
    )


def _score(documents: DataFrame, model: ClassModel, keep: Sequence[str]) -> DataFrame:
    lexicon_bc = documents.sparkSession.sparkContext.broadcast(model.lexicon)
    class_of = model.clustering.class_of
    class_log_probs = model.class_log_probabilities()
    n_texts = model.n_texts

    def score_with_lexicon(texts: pa.Array) -> Columns:
        words = split_on_whitespace(texts)
        units, counts = lexicon_bc.value.look_up(words.vocabulary)
        classes = class_of[_expand_with_end_tokens(words, units, 0)]
        token_counts = _expand_with_end_tokens(words, counts, n_texts)
        text_ids = offsets_to_segment_ids(lengths_to_offsets(words.lengths + 1))
        is_rare = (counts == 0)[words.ids]
        return [
            words.lengths + 1,
            np.bincount(text_ids[token_counts > 0], minlength=len(texts)),
            np.bincount(text_ids, np.log10(token_counts + 1)),
            np.bincount(text_ids, class_log_probs[np.roll(classes, 1), classes]),
            to_list_array(
                words.vocabulary.take(words.ids[is_rare]),
                lengths_to_offsets(is_rare)[words.bounds],
            ),
        ]

    schema = "n_tokens long, n_listed long, listed_logs double, class_logs double, unlisted array<string>"
    scored = map_texts(
        documents.select(struct(*keep).alias("kept"), "text"),
        score_with_lexicon,
        schema,
        ["kept"],
    )
    partial_scores = materialize(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", explode("unlisted").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_logs"))
    )
    log_count_sum = col("listed_logs") + coalesce("rare_logs", lit(0))
    metrics = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_listed") + coalesce("n_rare", lit(0)),
        "base_score": log_count_sum
        - col("n_tokens") * float(np.log10(model.n_tokens + model.n_types + 1)),
        "score": log_count_sum + col("class_logs"),
        "perplexity": F.pow(10, -(log_count_sum + col("class_logs")) / col("n_tokens")),
    }
    passthrough_cols = [
        col("kept")[name].alias(name) for name in keep if name.lower() not in metrics
    ]
    return partial_scores.join(rare_scores, "row", "left").select(
        *passthrough_cols, *(value.alias(name) for name, value in metrics.items())
    )


def _count_bigrams(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count unit bigrams. The end token of one text doubles as the start token of the next."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)
    n_units = lexicon.n_units

    def count_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = split_on_whitespace(batch["text"])
        units = _expand_with_end_tokens(
            words, lexicon_bc.value.look_up(words.vocabulary)[0], 0
        )
        yield np.unique(np.roll(units, 1) * n_units + units, return_counts=True)

    pair_counts = (
        map_slices(texts, count_pairs, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
    )
    return pair_counts.selectExpr(
        f"int(pair DIV {n_units}) AS left", f"int(pair % {n_units}) AS right", "n"
    )


def _expand_with_end_tokens(
    words: Words, values: np.ndarray, end_value: int
) -> np.ndarray:
    """Expand one value per distinct word to one per token, appending `end_value` after each text."""
    return np.insert(values[words.ids], words.bounds[1:], end_value)
