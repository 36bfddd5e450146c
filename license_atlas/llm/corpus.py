"""Corpus table loading and column expressions shared by all operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from license_atlas.session import RUNTIME_DEFAULTS, apply_defaults

WORD = r"[^\x20\x09-\x0D]+"

# By default Spark sends Arrow batches of up to 64 MB, and both the JVM and the Python worker keep
# several off-heap copies. The operators only need one slice at a time.
_DEFAULTS = {**RUNTIME_DEFAULTS, "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, applying corpus job defaults to any unset session configs."""
    apply_defaults(spark, _DEFAULTS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, sanitized `text` and `extra_columns`, dropping rows with a null id."""
    valid_docs = docs.filter("doc_id IS NOT NULL")
    return valid_docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_columns
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result does not depend on Unicode tables."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether a document is in `fold`, assigned deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
