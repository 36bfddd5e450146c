"""Spark session settings."""

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # The JVM also implements full Unicode case mapping. Loading the ICU tables instead stalls the
    # first upper() on every executor for many seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # JSON allows duplicate keys, so geocoder responses that contain them are still valid.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression more than doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no session-scoped JARs, and per-session class loaders slow plan compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A daily run generates several hundred classes, many of them shared by both states.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply `defaults` for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session for the jobs. Master, memory and parallelism are left to spark-submit."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("license-atlas").config(map=options).getOrCreate()
    )
    apply_defaults(spark, RUNTIME_DEFAULTS)
    return spark
