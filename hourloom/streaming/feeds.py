"""Helpers for reading feeds as streams and running streaming jobs over them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hourloom.session import STATE_SETTINGS, WRITE_SETTINGS, set_defaults
from hourloom.sources.files import Location
from hourloom.sources.scratch import create_scratch_folder


def read_feed(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir` or any of its subfolders."""
    set_defaults(spark, STATE_SETTINGS)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()


def replay(
    job: Callable[..., DataStreamWriter],
    *feeds: tuple[DataFrame, StructType],
    num_batches: int = 3,
) -> None:
    """Replay stored tables through a streaming job, for example to backfill its target tables.

    Each feed is a (DataFrame, schema) pair, and `job` receives one stream per feed. Rows are split
    round-robin into `num_batches` batches, regardless of event time. The job stops after each
    batch and resumes from its checkpoint for the next.
    """
    spark = feeds[0][0].sparkSession
    set_defaults(spark, WRITE_SETTINGS)
    folder = create_scratch_folder(spark, "replay")
    feed_dirs = [f"{folder}/feed-{index}" for index in range(len(feeds))]
    streams = []
    for feed_dir, (df, schema) in zip(feed_dirs, feeds):
        batch_col = (F.monotonically_increasing_id() % num_batches).alias("delivery")
        df.select(*schema.names, batch_col).write.parquet(
            f"{feed_dir}/due", partitionBy="delivery"
        )
        Location(spark, f"{feed_dir}/inbox").make_folder()
        streams.append(read_feed(spark, f"{feed_dir}/inbox", schema))

    writer = job(*streams)
    for batch_index in range(num_batches):
        for feed_dir in feed_dirs:
            staged_batch = Location(spark, f"{feed_dir}/due/delivery={batch_index}")
            if staged_batch.exists():
                staged_batch.move_to(
                    Location(spark, f"{feed_dir}/inbox/delivery-{batch_index}")
                )
        run_available_now(writer, f"{folder}/checkpoint")
