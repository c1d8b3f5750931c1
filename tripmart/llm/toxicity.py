"""Toxicity scoring with k-nearest neighbours over TF-IDF vectors, returning the neighbours as evidence.

Toxicity depends on a few terms, so neighbours over the full vocabulary would only match on language and topic. Instead,
each marker (a term strongly associated with the toxic label) gets its own dimension, and all other terms share one.
Cosine similarity in that space is exact. Votes are distance-weighted and calibrated on leave-one-out predictions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    lit,
    log,
    when,
    xxhash64,
)

from tripmart.llm.block_max import BlockMaxIndex, Vectors
from tripmart.llm.calibration import Calibration
from tripmart.llm.near_duplicates import group_near_duplicates
from tripmart.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    map_slices,
    map_texts,
)
from tripmart.llm.words import Words, lengths_to_offsets, to_list_array, search_terms
from tripmart.workspace import materialize, temporary_scratch

# Critical value of the G statistic at p = 0.001.
_MIN_G_STATISTIC = 10.83
# Minimum ratio of a marker's rate in toxic examples to its rate in clean examples.
_MIN_LIFT = 20
# Used in place of the IDF for the dimension shared by all non-marker terms.
_NON_MARKER_WEIGHT = 0.5
# Added to each neighbour's cosine distance so that an exact match does not dominate the vote.
_MIN_DISTANCE = 0.05


@dataclass(frozen=True)
class MarkerSpace:
    """TF-IDF feature space where non-marker terms map to dimension 0 and `markers[i]` maps to dimension `i + 1`."""

    markers: pa.Array
    rarity: np.ndarray

    def vectors(self, texts: pa.Array) -> Vectors:
        """Return L2-normalized (1 + log TF) * IDF vectors. Each text is padded with one non-marker, so none is empty."""
        words = search_terms(texts)
        dimensions = (
            pc.index_in(words.vocabulary, value_set=self.markers)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        padded = Words(
            self.markers,
            np.insert(dimensions[words.ids], words.bounds[1:], 0),
            lengths_to_offsets(words.lengths + 1),
        )
        row_ids, terms, counts = padded.frequencies()
        weights = (1 + np.log(counts)) * self.rarity[terms]
        norms = np.sqrt(np.bincount(row_ids, weights**2))
        return Vectors(
            terms, weights / norms[row_ids], lengths_to_offsets(np.bincount(row_ids))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted k-NN model, broadcast to the executors for scoring."""

    space: MarkerSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    calibration: Calibration = Calibration()

    def margins(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the distance-weighted vote for each row of neighbours, from -1 (all clean) to 1 (all toxic)."""
        weights = 1 / (1 - cosines + _MIN_DISTANCE)
        return (
            2
            * (weights * self.is_toxic[neighbour_indices]).sum(axis=1)
            / np.maximum(weights.sum(axis=1), 1e-9)
            - 1
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 9,
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Fit a model on the documents in `labels` (`doc_id`, `toxic` as 0 or 1), hash-sampled down to `max_examples`.

    The number of markers is not capped. Vectors are sparse, so the sample size bounds what is collected and broadcast.
    Null ids and labels are ignored. Exact duplicates are merged into one example, which is toxic if any of them is.
    Near-duplicates are all indexed, but those with the same label count once in marker selection. A model with no
    examples classifies nothing as toxic.
    """
    with temporary_scratch(documents.sparkSession):
        examples = _sample_examples(documents, labels, max_examples)
        return _build_knn_model(
            examples, _select_markers(_with_sample_weights(examples)), n_neighbours
        )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_columns`, the probability `score`, and the text's `markers` and `nearest` examples as evidence.

    Each row is scored independently from its text, without a shuffle. A null or empty text scores the same as a text
    with no markers. Ties between neighbours are broken deterministically based on their ids.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        local_model = broadcast_model.value
        vectors = local_model.space.vectors(texts)
        indices, cosines = local_model.index.nearest(vectors, local_model.neighbours)
        log_odds = local_model.calibration.log_odds(
            local_model.margins(indices, cosines)
        )
        is_marker = vectors.terms > 0
        evidence = [
            local_model.example_ids[indices].ravel(),
            cosines.ravel(),
            local_model.is_toxic[indices].ravel(),
        ]
        nearest = pa.StructArray.from_arrays(evidence, ["doc_id", "cosine", "toxic"])
        return [
            (1 + np.tanh(log_odds / 2)) / 2,
            to_list_array(
                local_model.space.markers.take(vectors.terms[is_marker] - 1),
                lengths_to_offsets(is_marker)[vectors.bounds],
            ),
            to_list_array(nearest, np.arange(len(texts) + 1) * indices.shape[1]),
        ]

    schema = "score double, markers array<string>, nearest array<struct<doc_id: long, cosine: double, toxic: boolean>>"
    return map_texts(documents, score_batch, schema, keep_columns)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.select("doc_id", "toxic")
        .na.drop()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = materialize(doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    labelled = select_id_and_text(documents).join(broadcast(sample), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return materialize(
        deduplicated.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add the sample weight `share`, which sums to 1 within each group of near-duplicates with the same label."""
    groups = group_near_duplicates(examples).join(
        broadcast(examples.select("doc_id", "toxic")), "doc_id"
    )
    group_weights = groups.groupBy("component_id", "toxic").agg(
        (1 / F.count("*")).alias("share")
    )
    sample_weights = groups.join(
        broadcast(group_weights), ["component_id", "toxic"]
    ).select("doc_id", "share")
    return examples.join(broadcast(materialize(sample_weights)), "doc_id")


def _build_knn_model(
    examples: DataFrame, space: MarkerSpace, n_neighbours: int
) -> ToxicityModel:
    def vectorize(texts: pa.Array) -> Columns:
        vectors = space.vectors(texts)
        return [
            to_list_array(vectors.terms, vectors.bounds),
            to_list_array(vectors.weights, vectors.bounds),
        ]

    vectorized = materialize(
        map_texts(
            examples,
            vectorize,
            "terms array<int>, weights array<double>",
            ["doc_id", "toxic"],
        )
    )
    # Sort examples with the same top-weighted term into the same blocks to tighten the block-max upper bounds.
    top_term = element_at(
        "terms", array_position("weights", array_max("weights")).cast("int")
    )
    sort_keys = {
        "strongest": top_term,
        "ordinary": col("weights")[0],
        "shuffled": xxhash64("doc_id"),
    }
    table = (
        vectorized.withColumns(sort_keys)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_keys])
    )
    vectors = _to_sparse_vectors(
        table["terms"].combine_chunks(), table["weights"].combine_chunks()
    )
    index = BlockMaxIndex(vectors, len(space.rarity))
    model = ToxicityModel(
        space,
        index,
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        n_neighbours,
    )
    return replace(model, calibration=_calibrate(model, vectorized))


def _select_markers(examples: DataFrame) -> MarkerSpace:
    """Select all terms significantly associated with the toxic label, using Dunning's G-test and a minimum lift."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = search_terms(batch["text"])
        row_ids, terms, _ = words.frequencies()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]
        weights = batch["share"].to_numpy()[row_ids]
        doc_freqs = (
            np.bincount(terms[mask], weights[mask], len(words.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield [words.vocabulary, *doc_freqs]

    toxic = col("toxic")
    clean = col("clean")
    weight = col("share")
    n_toxic, n_clean = examples.agg(
        _sum_weights(when(toxic, weight)), _sum_weights(when(~toxic, weight))
    ).first()
    schema = "term string, toxic double, clean double"
    partial_counts = map_slices(
        examples.select("text", "toxic", "share"), count_doc_frequencies, schema
    )
    split_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    markers = (
        partial_counts.groupBy("term")
        .agg(_sum_weights(toxic).alias("toxic"), _sum_weights(clean).alias("clean"))
        .withColumn(
            "significance",
            2 * (split_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_clean))),
        )
        .filter(
            (col("significance") >= _MIN_G_STATISTIC)
            & (toxic * n_clean >= _MIN_LIFT * clean * n_toxic)
        )
        .orderBy(desc("significance"), "term")
        .toArrow()
    )
    idf = 1 + np.log(
        (1 + n_toxic + n_clean)
        / (1 + markers["toxic"].to_numpy() + markers["clean"].to_numpy())
    )
    return MarkerSpace(
        markers["term"].combine_chunks(), np.append(_NON_MARKER_WEIGHT, idf)
    )


def _sum_weights(weights: Column) -> Column:
    """Sum the weights, rounding so that a full group totals exactly 1 regardless of summation order."""
    return F.round(coalesce(F.sum(weights), lit(0.0)), 6)


def _log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts at their observed rate."""
    return sum(
        when(count > 0, count * log(count / (n_toxic + n_clean))).otherwise(0)
        for count in (n_toxic, n_clean)
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> Calibration:
    """Fit the calibration on leave-one-out margins. Only their histogram is collected to the driver."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_leave_one_out_margins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        local_model = broadcast_model.value
        for batch in batches:
            indices, cosines = local_model.index.nearest(
                _to_sparse_vectors(batch["terms"], batch["weights"]),
                local_model.neighbours + 1,
            )
            is_self = (
                local_model.example_ids[indices] == batch["doc_id"].to_numpy()[:, None]
            )
            without_self = (
                np.arange(len(indices))[:, None],
                np.argsort(is_self, axis=1, kind="stable")[:, :-1],
            )
            yield [
                local_model.margins(indices[without_self], cosines[without_self]).round(
                    2
                ),
                batch["toxic"],
            ]

    margins = map_batches(
        examples, compute_leave_one_out_margins, "margin double, toxic boolean"
    )
    histogram = margins.groupBy("margin").agg(
        count_if("toxic"), count_if(~col("toxic"))
    )
    return Calibration.fit(sorted(histogram.collect()))


def _to_sparse_vectors(terms: pa.ListArray, weights: pa.ListArray) -> Vectors:
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    return Vectors(terms.flatten().to_numpy(), weights.flatten().to_numpy(), offsets)
