"""Tests that partitioned table writes keep per-task memory bounded under any session config."""

from pyspark.sql import functions as F

from hourloom.operators import joins
from hourloom.session import WRITE_SETTINGS
from hourloom.sources import partitioned
from tests.builders import collect_sorted_rows
from tests.plan_metrics import collect_stage_metrics


def test_overwrite_avoids_sort_and_upsert_distributes_sort_across_tasks(
    spark, tmp_path, configure, monkeypatch
):
    configure(WRITE_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "0L AS version", "id % 2 AS part"
    )
    table = partitioned.PartitionedTable(spark, str(tmp_path), df.schema, "part")
    stages = collect_stage_metrics(spark, lambda: table.replace_all(df))
    assert {stage.peakExecutionMemory() for stage in stages} == {0}

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(partitioned, "_ROWS_PER_REDUCER", 100)
    updates_df = df.filter("id < 10").withColumn("version", F.lit(1).cast("long"))
    stages = collect_stage_metrics(
        spark, lambda: table.upsert_newest(updates_df, ["id"], ["version"])
    )
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [10]
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (0, 990),
        (1, 10),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
