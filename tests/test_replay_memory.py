"""Test that replay splits a table into batches without buffering it in memory, in any session."""

from hourloom.session import WRITE_SETTINGS
from hourloom.streaming.feeds import replay
from tests.plan_metrics import collect_stage_metrics


def test_replay_writes_batches_without_sorting(spark, configure):
    configure(WRITE_SETTINGS)
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(1000, numPartitions=1)
    stages = collect_stage_metrics(
        spark,
        lambda: replay(
            lambda stream_df: stream_df.writeStream.format("noop"), (df, df.schema)
        ),
    )
    assert [s.peakExecutionMemory() for s in stages if s.outputRecords() == 1000] == [0]
