"""Read the feed as a stream of Parquet files and process each micro-batch exactly once."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lpad, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from forecourt.plans.housekeeping import compact
from forecourt.schema import SALE_FEED, Table
from forecourt.sources.warehouse import Warehouse, read_table

# Arguments of `DataStreamWriter.trigger`, such as `{"processingTime": "1 minute"}`.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Starts a streaming query that ingests feed lines into a warehouse.
StreamStarter = Callable[[Warehouse, DataFrame], StreamingQuery]

BATCHES_PER_COMPACTION = 50


def read_feed(
    spark: SparkSession, inbox: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream feed lines from the Parquet files that arrive anywhere under `inbox`.

    By default, a micro-batch reads all new files. If each delivery is moved in as one folder,
    in line order, that order is preserved across batches.
    With `max_batch_bytes`, a backlog is processed in batches of that size, oldest file first. This is
    always safe for reports, but loads require the files to have been written in line order.
    """
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.schema(SALE_FEED.ddl).parquet(inbox)


def stream_id(warehouse: Warehouse, name: str) -> str:
    """Return the stream's checkpoint location, which uniquely identifies it across warehouses."""
    return f"{warehouse.root}/_checkpoints/{name}"


def get_last_batch_id(warehouse: Warehouse, name: str) -> int:
    """Return the id of the stream's last committed batch, or -1 if there is none."""
    return warehouse.progress.get(f"stream/{name}", -1)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger = AVAILABLE_NOW,
    appends_to: Sequence[Table] = (),
) -> StreamingQuery:
    """Start or resume the stream `name`, which writes to `warehouse` through `process_batch`.

    Spark may replay a batch after a crash. The batch id is committed atomically with the batch's
    changes, so an already committed batch is detected and skipped.
    Because it is the root's only writer, the stream also compacts the tables in `appends_to`.
    """
    checkpoint = stream_id(warehouse, name)
    if get_last_batch_id(warehouse, name) >= 0 and not warehouse.files.exists(
        checkpoint
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches would be taken for old ones"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= get_last_batch_id(warehouse, name):
            # Stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.transaction():
            process_batch(batch_df, batch_id)
            warehouse.progress[f"stream/{name}"] = batch_id
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in filter(warehouse.has, appends_to):
                compact(warehouse, table)

    return (
        stream_df.writeStream.outputMode("update")
        # Spark rejects a second active query with the same name, which prevents a second writer.
        .queryName(f"forecourt {warehouse.root}")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch_once)
        .start()
    )


def process_available_feed(
    warehouse: Warehouse,
    start_query: StreamStarter,
    data_dir: str,
    inbox: str | None,
    num_partitions: int,
) -> None:
    """Run a stream over the new files in `inbox` if given; otherwise replay the feed in `data_dir`."""
    if inbox:
        start_query(warehouse, read_feed(warehouse.spark, inbox)).awaitTermination()
    else:
        replay_feed(
            warehouse,
            start_query,
            read_table(warehouse.spark, data_dir, SALE_FEED),
            num_partitions,
        )


def replay_feed(
    warehouse: Warehouse,
    start_query: StreamStarter,
    feed: DataFrame,
    num_partitions: int,
) -> None:
    """Replay an archived `feed` through the stream created by `start_query`, simulating live arrival.

    An archive is unordered, so it is first split into `num_partitions` ranges of `line_id`.
    Each partition is moved into the inbox and processed by a separate run, which resumes from the
    previous run's checkpoint. Replaying the same archive again resumes where it stopped;
    a different archive is treated as additional input.
    """
    upper_bounds, row_count, checksum = feed.agg(
        percentile_approx(
            "line_id",
            [(n + 1) / num_partitions for n in range(num_partitions)],
            100 * num_partitions,
        ),
        count("*"),
        F.sum(F.hash("line_id")),
    ).first()
    partition_id = sum(
        ((col("line_id") > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )

    fs = warehouse.files
    replay_dir = f"{warehouse.root}/_replay"
    archive_name = f"lines_{row_count}_{checksum}"
    if not fs.exists(f"{replay_dir}/{archive_name}"):
        staging_dir = f"{replay_dir}/draft_{uuid.uuid4().hex}"
        partitioned_feed = feed.withColumn(
            "portion", lpad(partition_id.cast("string"), 6, "0")
        )
        partitioned_feed.write.parquet(staging_dir, partitionBy="portion")
        fs.make_folder(f"{replay_dir}/inbox/{archive_name}")
        fs.rename(staging_dir, f"{replay_dir}/{archive_name}")

    lines = read_feed(warehouse.spark, f"{replay_dir}/inbox")
    pending_dirs = fs.matches(f"{replay_dir}/{archive_name}/portion=*")
    for partition_dir in pending_dirs:
        fs.rename(
            partition_dir,
            f"{replay_dir}/inbox/{archive_name}/{posixpath.basename(partition_dir)}",
        )
        start_query(warehouse, lines).awaitTermination()
    if not pending_dirs:
        start_query(warehouse, lines).awaitTermination()
