"""Filter documents using deduplication results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.corpus import unique_column_name
from license_atlas.llm.id_filter import build_id_filter
from license_atlas.sources.scratch import stage


def keep_group_representatives(
    docs: DataFrame, groups: DataFrame, keep_id_col: str
) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose id matches their group's `keep_id_col`.

    `groups` has a `doc_id` and a `group_size` for each row. Rows with the same id and text are
    deduplicated. Most documents in singleton groups bypass the shuffle.
    """
    ids = stage(
        groups.selectExpr("doc_id", "group_size", f"doc_id = {keep_id_col} AS kept")
    )
    maybe_duplicate = build_id_filter(ids.filter("group_size > 1"))
    join_key = unique_column_name(docs, "kept_id")
    representative_ids = ids.filter("kept").select(F.col("doc_id").alias(join_key))

    valid_docs = docs.filter("doc_id IS NOT NULL")
    representatives = valid_docs.filter(maybe_duplicate).join(
        representative_ids, F.col("doc_id") == F.col(join_key), "left_semi"
    )
    return valid_docs.filter(~maybe_duplicate).union(
        representatives.dropDuplicates(["doc_id", "text"])
    )
