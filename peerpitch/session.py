"""SparkSession builder with the recommended configuration for the jobs. The library itself works in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Use the JVM's case mappings, because ICU's take seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A larger codegen cache lets jobs with the same initial stages reuse generated code instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "peerpitch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(name).config(
        map={**RECOMMENDED_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
