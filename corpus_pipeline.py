"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input schema. Null text is treated as empty, rows with a
null id are dropped, and every stage accepts empty input. Text is never truncated, and is only split
into chunks in the last stage. Extra columns pass through unchanged, even if their names collide
with a stage's internal columns, until the last stage drops them.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from license_atlas.llm import queries
from license_atlas.llm.corpus import read_table
from license_atlas.llm.mixing import repeat_documents
from license_atlas.llm.packing import assemble_sequences
from license_atlas.llm.selection import keep_group_representatives
from license_atlas.llm.toxicity import remove_toxic_documents
from license_atlas.sources.scratch import release, stage_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the documents and drop those classified as toxic."""
    return remove_toxic_documents(docs, queries.fit_toxicity_model(docs, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return keep_group_representatives(
        docs, queries.group_exact_duplicates(docs), "keep_id"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return keep_group_representatives(
        docs, queries.group_near_duplicates(docs), "component_id"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or duplicate each row to match the source weights. Copies share an id."""
    return repeat_documents(docs, queries.build_mixing_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence position. Every copy of a document is packed."""
    return queries.build_packing_plan(docs)


def build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like `pack_sequences`, but return one row per sequence, with token `ids`, not checksums."""
    return assemble_sequences(queries.build_packing_plan(docs, with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Apply the stages to `documents`, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in stages:
        previous_docs = docs
        docs = stage_result(partial(apply_stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return assembled training sequences instead of the packing plan."""
    return run(spark, sf_dir, [*STAGES[:-1], ("sequences", build_sequences)])
