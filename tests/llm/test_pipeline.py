"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from license_atlas.llm.encoding import resolve_tokenizer_path
from license_atlas.sources.scratch import stage
from tests.llm.corpora import documents, edge_case_rows, random_text, sample_rows
from tests.support import data_dir


@pytest.fixture
def unlabeled_dir(tmp_path):
    empty_column = pa.array([], pa.int64())
    pq.write_table(
        pa.table({"doc_id": empty_column, "toxic": empty_column}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in df.select("doc_id").collect())


def test_stage_outputs_for_edge_case_rows(spark, unlabeled_dir):
    long_text = random_text("essay", 5000)
    # The toxic text is synthetic test data.
    rows = edge_case_rows() + [
        (20, "you stupid idiot"),
        (21, long_text),
        (22, f"{long_text} postscript"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "map(1, 2) AS `odd.name`")
    id_counts = [count_doc_ids(docs_df)]
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stage(apply_stage(spark, docs_df, unlabeled_dir))
        assert docs_df.dtypes == input_df.dtypes
        id_counts.append(count_doc_ids(docs_df))

    assert id_counts[0] - id_counts[1] == {20: 1, None: 1}
    assert id_counts[1] - id_counts[2] == {1: 1, 4: 1, 7: 1}
    assert id_counts[2] - id_counts[3] == {3: 1, 22: 1}
    assert id_counts[4] != id_counts[3] and id_counts[4] <= id_counts[3] + id_counts[3]
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, unlabeled_dir)
    assert count_doc_ids(pieces_df.filter("piece = 0")) == id_counts[4]


def test_sample_corpus_is_deduplicated_and_filtered_for_toxicity(spark):
    packed_counts = count_doc_ids(
        corpus_pipeline.run(spark, data_dir("sf0.1")).filter("piece = 0")
    )
    text_by_id = dict(sample_rows("documents", "doc_id", "text", scale="sf0.1"))
    assert (
        len({text_by_id[doc_id] for doc_id in packed_counts})
        == len(packed_counts)
        > 0.7 * len(text_by_id)
    )
    assert set(packed_counts.values()) == {1, 2}

    retained_texts = {text_by_id[doc_id] for doc_id in packed_counts}
    labels = sample_rows("labels", "doc_id", "toxic", scale="sf0.1")
    assert (
        mean(text_by_id[doc_id] in retained_texts for doc_id, toxic in labels if toxic)
        < 0.1
    )
    assert (
        mean(
            text_by_id[doc_id] in retained_texts
            for doc_id, toxic in labels
            if not toxic
        )
        > 0.85
    )


def test_training_sequences_contain_token_ids(spark, unlabeled_dir):
    rows = [(1, " the cat"), (2, " THE cat"), (3, " a dog")]
    documents(spark, rows).write.parquet(f"{unlabeled_dir}/documents.parquet")
    (sequence,) = corpus_pipeline.build_training_sequences(
        spark, unlabeled_dir
    ).collect()
    encode = Tokenizer.from_file(resolve_tokenizer_path()).encode
    expected = [
        n for doc_id in sequence.doc_ids for n in [*encode(dict(rows)[doc_id]).ids, 2]
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert len(sequence.doc_ids) == 3 and set(sequence.doc_ids) == {2, 3}


def test_empty_input(spark, unlabeled_dir):
    documents(spark, []).write.parquet(f"{unlabeled_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabeled_dir).isEmpty()
