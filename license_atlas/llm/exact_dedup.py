"""Exact deduplication by content hash, with a full text comparison to resolve hash collisions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.corpus import select_texts
from license_atlas.llm.id_filter import build_id_filter
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join
from license_atlas.sources.scratch import release, stage

_KEEP_ID_EXPRS = {
    "smallest": "min(doc_id) AS keep_id",
    "largest": "max(doc_id) AS keep_id",
}


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalize: Callable[[Column], Column] = lambda text: text,
    hash_bytes: int = 16,
) -> DataFrame:
    """Group documents with identical normalized text and choose one id to keep per group.

    For each row, returns `doc_id`, the group's `keep_id` and `group_size`, a `kept` flag, and the
    SHA-256 `checksum` of its normalized text. Null and empty texts form one group. Repeated rows
    each count toward the group size, and are all marked as kept if their id is the `keep_id`.

    Documents are first grouped by a checksum prefix of `hash_bytes` bytes, which shuffles no text.
    Only groups with multiple rows are then verified byte for byte by aggregating on the text, so
    each task shuffles a text once regardless of how many copies it has. Groups with hash
    collisions are split by text.
    """
    agg_exprs = [_KEEP_ID_EXPRS[keep], "count(*) AS group_size"]
    hashed_docs = (
        select_texts(docs)
        .withColumn("text", normalize(F.col("text")))
        .withColumn("checksum", F.unhex(F.sha2("text", 256)))
        .withColumn("content_hash", F.substring("checksum", 1, hash_bytes))
    )
    hash_keys = ["content_hash"]
    text_keys = ["content_hash", "text"]

    hashes = stage(hashed_docs.drop("text"))
    duplicate_groups = stage(
        aggregate(hashes, hash_keys, *agg_exprs).filter("group_size > 1")
    )
    members = stage(
        lookup_join(hashes, duplicate_groups, hash_keys, spread_by="doc_id")
    )
    release(hashes, duplicate_groups)

    candidates = hashed_docs.filter(build_id_filter(members.filter("group_size > 1")))
    text_groups = aggregate(candidates, text_keys, *agg_exprs)
    collisions = stage(
        text_groups.groupBy(hash_keys).count().filter("count > 1").drop("count")
    )
    if not collisions.isEmpty():
        colliding_docs = stage(
            lookup_join(candidates, collisions, hash_keys, "doc_id", how="left_semi")
        )
        resolved = lookup_join(
            colliding_docs,
            aggregate(colliding_docs, text_keys, *agg_exprs),
            text_keys,
            "doc_id",
        )
        collision_free = lookup_join(
            members, collisions, hash_keys, "doc_id", how="left_anti"
        )
        members = collision_free.unionByName(resolved.drop("text"))

    return members.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
        "checksum",
    )
