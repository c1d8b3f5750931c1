"""Exchange clustering: word classes that maximise the likelihood of a class bigram model (Kneser and Ney, 1993).

With N(c, d) the count of class c followed by class d, that likelihood is, up to a constant,

    sum of N(c, d) log N(c, d)  -  2 * sum of N(c) log N(c).

A sweep takes each word out of its class in turn and puts it into the one that raises the likelihood most. Its
neighbours count under the classes that they had when the sweep began. That lets the bigram counts stay on the cluster,
where one job per sweep sums them by word and neighbouring class. Word 0 is the boundary, alone in class 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tripmart.llm.tasks import Columns, map_batches
from tripmart.llm.words import lengths_to_offsets, to_list_array, offsets_to_segment_ids
from tripmart.workspace import materialize, repartition_for_fanout, temporary_scratch


@dataclass(frozen=True)
class Clustering:
    """The class of each word, and its profile: how often each class comes after it, then how often before it."""

    class_of: np.ndarray
    profiles: np.ndarray

    @property
    def class_profiles(self) -> np.ndarray:
        """The sum of the profiles in each class."""
        totals = np.zeros((self.profiles.shape[1] // 2, self.profiles.shape[1]))
        np.add.at(totals, self.class_of, self.profiles)
        return totals

    @property
    def transitions(self) -> np.ndarray:
        """The table N."""
        return np.hsplit(self.class_profiles, 2)[0]

    @property
    def likelihood(self) -> float:
        """Per token, in nats, and up to a constant."""
        table = self.transitions
        return (_n_log_n(table).sum() - 2 * _n_log_n(table.sum(axis=1)).sum()) / max(
            table.sum(), 1
        )

    def sweep(self) -> np.ndarray:
        """The classes after each word has had its turn. Ties go to the lower class."""
        class_of = self.class_of.copy()
        totals = self.class_profiles
        for word in 1 + np.flatnonzero(self.profiles[1:].any(axis=1)):
            profile = self.profiles[word]
            totals[class_of[word]] -= profile
            fit = _n_log_n_delta(totals[1:, profile > 0], profile[profile > 0]).sum(
                axis=1
            )
            class_of[word] = 1 + np.argmax(
                fit - 2 * _n_log_n_delta(totals[1:].sum(axis=1) / 2, profile.sum() / 2)
            )
            totals[class_of[word]] += profile
        return class_of


def exchange_clustering(
    bigrams: DataFrame, n_words: int, n_classes: int, tolerance: float = 1e-3
) -> Clustering:
    """Cluster words 1 to `n_words` - 1, the most frequent first, from the counts `n` of each `left` and `right` word.

    Sweeps go on until one gains less than `tolerance` nats per token. Each collects `2 * n_words * n_classes` numbers.
    """
    # A word's neighbours on the left are told from those on its right by adding `n_words`.
    sides = bigrams.selectExpr(
        f"stack(2, left, right, right, left + {n_words}) AS (word, other)", "n"
    )
    contexts = (
        repartition_for_fanout(sides, "word")
        .groupBy("word")
        .agg(collect_list(struct("other", "n")).alias("neighbours"))
    )
    start = np.append(0, np.arange(n_words - 1) % (n_classes - 1) + 1)
    with temporary_scratch(bigrams.sparkSession):
        contexts = materialize(
            contexts.select("word", "neighbours.other", "neighbours.n")
        )
        best = _build_clustering(contexts, start, n_classes)
        while (
            tried := _build_clustering(contexts, best.sweep(), n_classes)
        ).likelihood >= best.likelihood + tolerance:
            best = tried
    return max(best, tried, key=lambda clustering: clustering.likelihood)


def _build_clustering(
    contexts: DataFrame, class_of: np.ndarray, n_classes: int
) -> Clustering:
    column_of = np.append(class_of, class_of + n_classes)
    width = 2 * n_classes

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = offsets_to_segment_ids(
                lengths_to_offsets(batch["n"].value_lengths().to_numpy())
            )
            cells = rows * width + column_of[batch["other"].flatten().to_numpy()]
            sums = np.bincount(
                cells, batch["n"].flatten().to_numpy(), len(batch) * width
            )
            yield [
                batch["word"],
                to_list_array(sums, np.arange(len(batch) + 1) * width),
            ]

    found = map_batches(contexts, add_up, "word int, profile array<double>").toArrow()
    profiles = np.zeros((len(class_of), width))
    profiles[found["word"].to_numpy()] = (
        found["profile"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return Clustering(class_of, profiles)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
    return _n_log_n(counts + added) - _n_log_n(counts)
