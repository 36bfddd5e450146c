"""Write streams to stored tables with exactly-once semantics.

Each run processes the files that arrived since the previous run and then stops. Commits are tagged
with the micro-batch ID, so replaying a batch after a restart is idempotent.

No job sets a watermark: a license update may arrive days late and must still be processed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.operators.groups import aggregate
from license_atlas.session import apply_defaults
from license_atlas.sources.scratch import scratch_scope, stage
from license_atlas.sources.tables import KeyedTable

# State has a row for every key ever seen, so it is kept on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_micro_batches(
    stream: DataFrame,
    path: str,
    write_fn: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Pass each new micro-batch and its tag to `write_fn`, checkpointing under `path`."""
    apply_defaults(stream.sparkSession, _STATE_DEFAULTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # An aggregation must be evaluated once to commit its state, whatever `write_fn` does.
            write_fn(
                stage(batch_df) if mode == "update" else batch_df, f"batch{batch_id}"
            )

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_aggregate(
    aggregated_df: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into a table, and return the table."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{path}/table", aggregated_df.schema, keys
    )
    run_micro_batches(aggregated_df, path, table.merge, mode="update")
    return table.read()


def run_deduplicated_micro_batches(
    stream: DataFrame, path: str, write_fn: Callable[[DataFrame, str], None]
) -> None:
    """Like `run_micro_batches`, but drop duplicate rows, however late they arrive.

    Seen rows are tracked in Spark's state store. Deduplication uses an aggregation rather than
    `dropDuplicates`, which would shuffle every copy of a row to the same task. `current_timestamp`
    returns the micro-batch timestamp, which stays the same if the batch is replayed.
    """
    timestamped_df = stream.withColumn("_seen_at", F.current_timestamp())
    flagged_df = aggregate(
        timestamped_df, stream.columns, "min(_seen_at) = max(_seen_at) AS _is_new"
    )
    run_micro_batches(
        flagged_df,
        path,
        lambda df, tag: write_fn(df.filter("_is_new").drop("_is_new"), tag),
        "update",
    )
