"""SparkSession creation and default configuration for this package's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this package's jobs. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("formhouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site for every expression triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return apply_default_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply defaults for runtime settings that are unset. None of them affects query results."""
    defaults = {
        # A single event can hold a third of all rows. Force skew join handling in every plan,
        # even when the join feeds a cache or an aggregation on the same key.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # The JVM does not JIT-compile larger methods, which codegen can produce for wide rows.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Partition discovery would otherwise launch one task per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            16, 2 * spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
