"""Test that sheet header detection does not buffer data rows in memory."""

from pyspark.sql import functions as F

from hourloom.sources.exports import sheet_headers
from tests.builders import collect_sorted_rows
from tests.plan_metrics import collect_stage_metrics


def test_header_detection_does_not_buffer_data_rows(spark):
    export_df = spark.range(60_000, numPartitions=1).select(
        F.nullif(F.col("id") % 2, F.lit(0)).alias("export_id"),
        F.col("id").alias("row_no"),
        F.array_repeat(F.col("id").cast("string"), 400).alias("cells"),
    )
    headers = []
    stages = collect_stage_metrics(
        spark, lambda: headers.extend(collect_sorted_rows(sheet_headers(export_df)))
    )
    assert headers == [(None, ["0"] * 400, 0, 29_999), (1, ["1"] * 400, 1, 29_999)]
    assert max(stage.peakExecutionMemory() for stage in stages) < 200e6
