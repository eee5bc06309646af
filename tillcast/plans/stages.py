"""Run long jobs in resumable stages, skipping completed stages on restart."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tillcast.runtime import log
from tillcast.sources import files
from tillcast.sources.layout import Layout


def once(
    spark: SparkSession, layout: Layout, stage: str, work: Callable[[], object]
) -> None:
    """Run `work` and write the stage's completion marker, unless the marker already exists."""
    if files.exists(spark, layout.stage_marker(stage)):
        log.info("Stage %s is already finished", stage)
    else:
        work()
        files.write_text(spark, layout.stage_marker(stage))
