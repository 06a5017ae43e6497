"""Every stage's decisions take effect. The documents and the address in one are made up for the test."""

import os

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeline.llm.corpus import stage_table
from gaugeline.llm.packing import DEFAULT_TOKENIZER
from tests.llm.corpora import generate_text, make_dirty_documents, write_table


def test_packs_only_clean_deduplicated_documents_with_pii_redacted(spark, tmp_path):
    texts = {
        1: "spam and " * 100,
        2: generate_text("original", 400),
        3: generate_text("original", 390) + " with another end",
        4: f"{generate_text('cheat')} {generate_text('exam', 10)}",
        5: f"{generate_text('letter')} ann@example.org",
        6: None,
        # The first of these near-duplicates fails the quality rules, so the second is retained.
        7: generate_text("short", 49),
        8: generate_text("short", 52),
    }
    write_table(tmp_path, "documents", texts.items())
    write_table(tmp_path, "benchmark", [(1, generate_text("exam", 30))])
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").toPandas()
    packed = {
        doc_id: tokenizer.decode(np.frombuffer(b"".join(ids), "<u4")[:-1].tolist())
        for doc_id, ids in chunks.groupby("doc_id").ids
    }
    assert packed == {2: texts[2], 5: f"{generate_text('letter')} [EMAIL]", 8: texts[8]}


def test_stages_handle_dirty_rows_and_preserve_columns(spark, empty_dir):
    docs = make_dirty_documents(spark)
    *filtered_dfs, packed_df = (
        stage_table(stage(spark, docs, empty_dir), name)
        for name, stage in corpus_pipeline.STAGES
    )
    assert [df.count() for df in filtered_dfs] == [5, 3, 7, 7]
    assert all(
        df.dtypes == docs.dtypes and df.first().kept == "mine" for df in filtered_dfs
    )
    assert {chunk.doc_id for chunk in packed_df.collect()} == {1, 2, 3, 4}


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    output = tmp_path / "prepared"
    write_table(
        tmp_path,
        "documents",
        [(1, generate_text(1)), (2, generate_text(1)), (3, generate_text(3))],
    )
    with pytest.raises(AnalysisException, match="benchmark"):
        corpus_pipeline.run(spark, str(tmp_path), str(output))
    assert sorted(path.name for path in output.iterdir()) == [
        "near_duplicates",
        "quality_rules",
    ]

    write_table(tmp_path, "documents", [])
    write_table(tmp_path, "benchmark", [(1, generate_text(3, 12))])
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.run(spark, str(tmp_path), str(output)).collect()
    } == {1}


def test_empty_corpus_produces_no_sequences(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
