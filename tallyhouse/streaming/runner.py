"""Helpers for starting and awaiting streaming queries with exactly-once semantics."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.pace import TriggerConfig
from tallyhouse.session import overridden, shuffle_partitions
from tallyhouse.sources import StoredTable

# Takes a micro-batch and its idempotency token. A batch retried after a failure has the same token.
BatchHandler = Callable[[DataFrame, str], None]

# Per-voter state does not fit on the heap. Changelog checkpointing saves only each batch's changes.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Every batch writes one file per state partition, so small state uses only a fraction of the shuffle partitions.
_SMALL_STATE_PARTITION_DIVISOR = 32
_MIN_STATE_PARTITIONS = 8

# No job expires state, so no-data micro-batches are unnecessary.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Spark disables adaptive query execution for stateful streams, but handlers run batch plans that need it.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

_POLL_SECONDS = 1

_log = logging.getLogger(__name__)


def start_stateful(
    rows: DataFrame,
    output_mode: str,
    handler: BatchHandler,
    checkpoint_dir: str,
    pace: TriggerConfig,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming aggregation in ``output_mode``, checkpointing to ``checkpoint_dir``.

    Each batch is fully materialized before ``handler`` is called, so state is committed even if the handler skips a
    retried batch, and the handler can read it multiple times. Empty batches are skipped. Set ``large_state`` when
    state grows with the number of ballots rather than just candidates and constituencies.
    """

    def materialize_and_handle(batch: DataFrame, token: str) -> None:
        with cached(batch), overridden(batch.sparkSession, _AQE_SETTINGS):
            if batch.count() > 0:
                handler(batch, token)

    with overridden(
        rows.sparkSession,
        _DISABLE_NO_DATA_BATCHES | _state_settings(rows.sparkSession, large_state),
    ):
        return _start(rows, output_mode, materialize_and_handle, checkpoint_dir, pace)


def start_stateless(
    rows: DataFrame, handler: BatchHandler, checkpoint_dir: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start a stateless query that passes each non-empty batch to ``handler`` without materializing it first."""

    def handle_unless_empty(batch: DataFrame, token: str) -> None:
        if not batch.isEmpty():
            handler(batch, token)

    return _start(rows, "append", handle_unless_empty, checkpoint_dir, pace)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails or the wait is interrupted, stop the remaining queries."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_unless_empty(write: BatchHandler, rows: DataFrame, token: str) -> None:
    """Call ``write`` only if ``rows`` is non-empty, to avoid empty commits."""
    with cached(rows):
        if rows.count() > 0:
            write(rows, token)


def add_to_totals(
    totals: StoredTable, deltas: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Return the stored totals plus ``deltas`` for ``sum_columns``, limited to the keys present in ``deltas``."""
    combined = deltas.withColumn("_touched", lit(True)).unionByName(
        totals.read(), allowMissingColumns=True
    )
    sums = combined.groupBy(*totals.key).agg(
        F.max("_touched").alias("_touched"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return sums.filter("_touched").drop("_touched")


def _start(
    rows: DataFrame,
    output_mode: str,
    handler: BatchHandler,
    checkpoint_dir: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id}")
        _log.info("finished batch %d of the stream at %s", batch_id, checkpoint_dir)

    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .trigger(**pace.trigger)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def _state_settings(spark: SparkSession, large_state: bool) -> dict[str, str]:
    """Return RocksDB settings for large state (session values take precedence), or fewer partitions for small state."""
    if large_state:
        return {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_SETTINGS.items()
        }
    num_partitions = shuffle_partitions(spark)
    state_partitions = max(
        num_partitions // _SMALL_STATE_PARTITION_DIVISOR, _MIN_STATE_PARTITIONS
    )
    return {"spark.sql.shuffle.partitions": str(min(num_partitions, state_partitions))}
