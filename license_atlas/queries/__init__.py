"""Entry points for all jobs and reports, each taking a SparkSession and an input directory.

Queries that write output also take `out_dir`. Reusing a directory resumes or reruns the job there.
If it is omitted, they use a new scratch directory that lasts for the lifetime of the application.

Each module has a companion `_sql` module with DuckDB reference queries for the tests.
"""

from pyspark.sql import SparkSession

from license_atlas.sources.scratch import create_scratch_folder


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or create_scratch_folder(spark, "output")
