"""Corpus queries: each runs an operator with its production parameters on a directory of tables.

Each query returns one compact row per document or piece. Texts and token ids are reported as
digests; the underlying operators return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from license_atlas.llm import (
    embedding_dedup,
    exact_dedup,
    language_model,
    license_scan,
    mixing,
    packing,
    quality,
    simhash,
    spelling_variants,
    substring_dedup,
    token_alignment,
    token_counts,
    toxicity,
)
from license_atlas.llm.corpus import ascii_lower, in_fold, read_table
from license_atlas.llm.encoding import resolve_tokenizer_path
from license_atlas.llm.text_statistics import document_statistics
from license_atlas.sources.scratch import stage

LANGUAGE_MODEL_TEST_FOLD = 1
TOXICITY_TEST_FOLD = 0
QUALITY_TEST_FOLD = 0
MIN_QUALITY = 0.3
END_ID = 2
SEQUENCE_CAPACITY = packing.Capacity(
    tokens=1024, documents=1024, attention=1024**2, weights=(1, 1, 1)
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a maximum-entropy language model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and truncated totals."""
    return token_counts.length_histogram(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a fifth of the manual labels for testing."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir)).select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5)").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within Hamming distance 4."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once in the corpus."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mix 1.5 times the size of the corpus, using each document at most twice."""
    mix = build_mixing_plan(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def file_licenses(
    spark: SparkSession, data_dir: str, path: Column | None = None
) -> DataFrame:
    """Detect each document's license from its own text or from the nearest license file.

    `path` gives each document's file path. It defaults to the `path` column or, if the table has
    none, to `<source>/<doc_id>`.
    """
    docs = read_table(spark, data_dir, "documents")
    if path is None:
        path = (
            F.col("path")
            if "path" in docs.columns
            else F.concat_ws("/", "source", "doc_id")
        )
    return license_scan.scan_licenses(docs.select("doc_id", path.alias("path"), "text"))


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    groups = group_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("checksum"))).drop("checksum")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, holding out a fifth of the manual labels for testing."""
    doc_stats = stage(document_statistics(read_table(spark, data_dir, "documents")))
    labels = read_table(spark, data_dir, "labels")
    held_out = in_fold(QUALITY_TEST_FOLD)
    model = quality.train_quality_model(doc_stats, labels.filter(~held_out))
    return quality.predict_quality(doc_stats, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        "ridge_score",
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rare spelling variants across all documents under their canonical forms."""
    return find_spelling_variants(
        spelling_variants.extract_words(read_table(spark, data_dir, "documents"))
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align byte-level BPE and SentencePiece tokens in all documents, and score the links."""
    docs = read_table(spark, data_dir, "documents")
    sentencepiece_path = resolve_tokenizer_path("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(
        docs, resolve_tokenizer_path(), sentencepiece_path, ["links", "notation"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("notation", 256)).otherwise("")
    with_digest = aligned.withColumn("groups_sha256", digest).drop("notation")
    scored = token_alignment.score_links(with_digest)
    return scored.select(*scored.drop("groups_sha256").columns, "groups_sha256")


def find_spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Group spelling variants among words with at least six letters and five occurrences."""
    word_counts = spelling_variants.count_words(occurrences, min_length=6, min_count=5)
    return spelling_variants.group_variants(word_counts, dominance=5)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~in_fold(TOXICITY_TEST_FOLD)))


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    return exact_dedup.find_exact_duplicates(
        docs, keep="largest", normalize=ascii_lower
    )


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    return simhash.find_near_duplicates(docs, shingle_words=4, max_distance=4)


def build_mixing_plan(docs: DataFrame) -> DataFrame:
    weights = mixing.assign_cyclic_weights(docs, cycle=(3, 1, 2))
    return mixing.mix_sources(docs, weights, budget=1.5, max_repeats=2)


def build_packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each piece's placement and the CRC-32 of its token ids, plus `ids` if `with_ids`."""
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(), END_ID, SEQUENCE_CAPACITY.longest_piece
    )
    with_checksum = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(
        with_checksum if with_ids else with_checksum.drop("ids"), SEQUENCE_CAPACITY
    )
