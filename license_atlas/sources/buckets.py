"""Hash bucket partitioning, so operations on a subset of keys touch only their partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from license_atlas.sources.files import read_file_metadata, get_input_files

BUCKETS_SETTING = "spark.license_atlas.buckets"

_BUCKET_BYTES = 2**28
_MAX_BUCKETS = 2**16


def choose_bucket_count(source_df: DataFrame) -> int:
    """Return the number of buckets for a full table write from `source_df`.

    Unless set in the session config, use one bucket per core or one per 256 MB of input files,
    whichever gives more.
    """
    spark = source_df.sparkSession
    if configured_count := spark.conf.get(BUCKETS_SETTING, None):
        return int(configured_count)
    files = get_input_files(source_df)
    total_bytes = (
        sum(file.length for file in read_file_metadata(spark, files).collect())
        if files
        else 0
    )
    return min(
        max(spark.sparkContext.defaultParallelism, total_bytes // _BUCKET_BYTES),
        _MAX_BUCKETS,
    )


def bucket_column(key_cols: Sequence[str], num_buckets: int) -> Column:
    """Return the `bucket` column, matching Spark's native bucketing on the same columns."""
    return F.pmod(F.hash(*key_cols), F.lit(num_buckets)).alias("bucket")
