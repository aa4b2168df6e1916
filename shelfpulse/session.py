"""SparkSession builders with the configuration that the library is tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reports share most of their transformations, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every expression makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast based on runtime statistics only. Estimates from compressed files are far too low.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4m",
    # Use a shuffled hash join to avoid sorting sales when the build side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfpulse")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session tuned for inputs from megabytes to a few gigabytes."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # The defaults would leave most cores idle on a table of a few megabytes.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Every sort and aggregation zero-fills a memory page of this size before processing rows.
        "spark.buffer.pageSize": "2m",
        # Per-session class loaders slow down every compilation and are unnecessary in a single JVM.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})
