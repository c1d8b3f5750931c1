"""Split a large cluster of candidate sets into small, overlapping groups without separating any similar pair.

Templated pages and long revision chains have similar sketches even though few of their pairs meet the threshold. Rare
shingles distinguish them (prefix filtering, Xiao et al., 2008). With each set's shingles ranked by descending document
frequency, the rarest shingle shared by a pair has a rank of at least the overlap size in both sets. Only high-rank
shingles are therefore needed as blocking keys, which excludes template boilerplate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, row_number

from tripmart.llm.tasks import Columns, map_batches
from tripmart.llm.words import to_list_array, to_utf8_buffer
from tripmart.operators.joins import broadcast_if_small
from tripmart.workspace import materialize


def find_candidate_groups(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each `row` to candidate groups (`circle`). Sets at least `threshold_pct` percent similar share a group.

    `sets` has a unique `row`, `shingles` and their count `size`. The smaller set of a pair needs a larger fraction of
    its shingles to overlap, so it is the indexed side. Shingles with the same minimum indexed `row` form one group.
    """
    probe_prefix = materialize(
        _rank_shared_shingles(sets).filter(f"100 * rank >= {threshold_pct} * size")
    )
    index_prefix = probe_prefix.filter(
        f"{100 + threshold_pct} * rank >= {2 * threshold_pct} * size"
    )
    index = index_prefix.groupBy("shingle").agg(
        F.min("row").alias("circle"), F.min("size").alias("least_size")
    )
    can_match = expr(
        f"{100 + threshold_pct} * rank >= {threshold_pct} * (size + least_size)"
    )
    return (
        probe_prefix.join(broadcast_if_small(index), "shingle")
        .filter(can_match)
        .select("row", "circle")
        .distinct()
    )


def _rank_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return each set's shingles that also occur in another set, with a 1-based `rank` by descending frequency."""

    def decode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = to_utf8_buffer(batch["shingles"])
            shingles = data.view(np.int64)
            yield [
                batch["row"],
                batch["size"],
                to_list_array(shingles, offsets // shingles.itemsize),
            ]

    decoded = map_batches(
        sets.select("row", "size", "shingles"),
        decode_shingles,
        "row long, size long, shingles array<long>",
    )
    exploded = decoded.select("row", "size", explode("shingles").alias("shingle"))
    shared_shingles = broadcast_if_small(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    rank = row_number().over(
        Window.partitionBy("row").orderBy(desc("count"), "shingle")
    )
    return exploded.join(shared_shingles, "shingle").select(
        "row", "size", "shingle", rank.cast("long").alias("rank")
    )
