"""Test helpers for collecting Spark stage metrics."""

from __future__ import annotations

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[JavaObject]:
    """Run ``action`` and return Spark's metrics for each stage it starts."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages_newest_first() -> JavaObject:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        any_status = gateway.jvm.java.util.ArrayList()
        return (
            context.statusStore()
            .stageList(any_status, False, False, no_quantiles, any_status)
            .iterator()
        )

    previous_stages = iter_stages_newest_first()
    last_stage_id = (
        previous_stages.next().stageId() if previous_stages.hasNext() else -1
    )
    action()
    stages = []
    stage_iter = iter_stages_newest_first()
    while (
        stage_iter.hasNext() and (stage := stage_iter.next()).stageId() > last_stage_id
    ):
        stages.append(stage)
    return stages


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files while ``action`` runs."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))
