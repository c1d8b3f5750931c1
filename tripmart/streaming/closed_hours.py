"""Hourly pickup counts that are emitted once, when their window closes, and never updated.

Spark's built-in watermark drops late trips silently and advances only between micro-batches. This stream checks each
trip's own arrival time and routes late trips to a side table. Each batch reads only the previous batch's state and
overwrites only its own partitions, so replaying a batch is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_hour,
    hour_start,
)
from tripmart.operators.trips import to_facts
from tripmart.plans.lakehouse import Lakehouse
from tripmart.schemas import FACT_SCHEMA, INT, LONG, STRING, TIMESTAMP, make_schema
from tripmart.sinks.tables import BatchTable
from tripmart.streaming.ingest import deduplicate_valid_trips
from tripmart.streaming.runner import for_each_batch, start_stream
from tripmart.workspace import (
    create_small_dataframe,
    materialize,
    materialize_with_metric,
    run_concurrently,
)

ZONE_HOUR_KEYS = ("pickup_location_id", "hour_start")

_COUNTS_SCHEMA = make_schema(pickup_location_id=INT, hour_start=TIMESTAMP, trips=LONG)
_WATERMARK_SCHEMA = make_schema(step=LONG, batch_id=STRING, second=LONG)
_TABLE_SCHEMAS = {
    "closed_hours": _COUNTS_SCHEMA,
    "open_hours": _COUNTS_SCHEMA,
    "late_trips": FACT_SCHEMA,
    "hour_clock": _WATERMARK_SCHEMA,
}
_INITIAL_WATERMARK = Row(step=0, batch_id="none", second=-(2**62))


def sent_second() -> Column:
    """Return a raw trip's send time in epoch seconds: the dropoff time, plus one day for store-and-forward trips."""
    return expr(
        f"unix_seconds(tpep_dropoff_datetime) + if(store_and_fwd_flag = 'Y', {SECONDS_PER_DAY}, 0)"
    )


@dataclass(frozen=True)
class HourlyCounts:
    """Maintains `stream/closed_hours`, `stream/open_hours` and `stream/late_trips`. Null zones form their own group.

    An hourly window's deadline is `grace_seconds` after its end. A trip sent at or after the deadline is late, and the
    window closes once the watermark (the latest dropoff time seen) reaches the deadline. Results therefore do not
    depend on batch boundaries as long as trips arrive in send order. A trip that arrives after its window has closed is
    late regardless of its send time. Only valid facts advance the watermark, so a meter clock that is years ahead
    cannot close any window.
    """

    lake: Lakehouse
    grace_seconds: int = 1800

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the tables from raw trips."""
        facts_df = to_facts(
            deduplicate_valid_trips(stream_df).withColumn("sent_second", sent_second()),
            ["sent_second"],
        )
        return start_stream(
            self.lake,
            "hourly_counts",
            for_each_batch(facts_df, self.add),
            trigger_interval,
        )

    def add(self, facts_df: DataFrame, batch_id: str) -> None:
        """Process facts with a `sent_second` column: store late trips, count the rest, and emit closed windows."""
        last_state = self._last_step()
        if last_state.batch_id == batch_id:
            return
        latest_dropoff = greatest(
            F.max(unix_seconds("dropoff_datetime")), lit(last_state.second)
        )
        batch_df, watermark = materialize_with_metric(
            facts_df.withColumn("hour_start", _pickup_hour()), latest_dropoff
        )
        is_late = self._deadline() <= greatest("sent_second", lit(last_state.second))
        on_time_df = batch_df.filter(~is_late).select(*ZONE_HOUR_KEYS, lit(1))
        combined_df = (
            self._table("open_hours").read(last_state.batch_id).union(on_time_df)
        )
        counts_df = materialize(
            combined_df.groupBy(*ZONE_HOUR_KEYS).agg(F.sum("trips").alias("trips"))
        )
        run_concurrently(
            self.lake.spark,
            lambda: self._table("late_trips").put(batch_id, batch_df.filter(is_late)),
            lambda: self._table("closed_hours").put(
                batch_id, counts_df.filter(self._deadline() <= watermark)
            ),
            lambda: self._table("open_hours").put(
                batch_id, counts_df.filter(self._deadline() > watermark)
            ),
        )
        state_df = create_small_dataframe(
            self.lake.spark,
            [(last_state.step + 1, batch_id, watermark)],
            _WATERMARK_SCHEMA,
        )
        self._table("hour_clock").put(batch_id, state_df)

    def closed_hours(self) -> DataFrame:
        """Return the final counts for closed windows."""
        return self._table("closed_hours").read()

    def open_hours(self) -> DataFrame:
        """Return the running counts for windows that are still open."""
        return self._table("open_hours").read(self._last_step().batch_id)

    def late_trips(self) -> DataFrame:
        """Return the late-arriving facts that missed their window's deadline."""
        return self._table("late_trips").read()

    def account(self) -> DataFrame:
        """Summarize all processed facts by zone and hour: on-time `trips`, `late_trips` and `is_closed`."""
        on_time_df = (
            self.closed_hours()
            .union(self.open_hours())
            .withColumn("late_trips", lit(0))
        )
        late_df = self.late_trips().select(
            "pickup_location_id", _pickup_hour(), lit(0), lit(1)
        )
        totals = (F.sum(name).alias(name) for name in ("trips", "late_trips"))
        is_closed = self._deadline() <= self._last_step().second
        return (
            on_time_df.union(late_df)
            .groupBy(*ZONE_HOUR_KEYS)
            .agg(*totals)
            .withColumn("is_closed", is_closed)
        )

    def _deadline(self) -> Column:
        return unix_seconds("hour_start") + SECONDS_PER_HOUR + self.grace_seconds

    def _last_step(self) -> Row:
        return (
            self._table("hour_clock").read().orderBy(desc("step")).first()
            or _INITIAL_WATERMARK
        )

    def _table(self, name: str) -> BatchTable:
        return self.lake.batch_table(f"stream/{name}", _TABLE_SCHEMAS[name])


def _pickup_hour() -> Column:
    return hour_start(epoch_hour("pickup_datetime"))
