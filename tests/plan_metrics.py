"""Test helper for reading stage metrics from Spark's status store."""

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run `job` and return the metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    previous_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    job()
    return list(
        takewhile(
            lambda stage: stage.stageId() > previous_stage_id,
            iter_stages_newest_first(),
        )
    )
