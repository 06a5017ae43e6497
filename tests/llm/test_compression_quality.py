"""Quality measures against a plain loop, and verdicts on junk that is made up for the test."""

import base64
import inspect
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from gaugeline.llm.compression_quality import QualityRules, fit_bands, judge_quality
from gaugeline.llm.corpus import load_trusted_ids, read
from gaugeline.llm.queries import quality_verdicts
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_text,
    split_words,
    make_dirty_documents,
    write_table,
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_and_bands_keep_good_documents(
    spark, corpus_dir, sample_dir, texts
):
    rows = {row.doc_id: row for row in quality_verdicts(spark, corpus_dir).collect()}
    assert {key: row[1:7] for key, row in rows.items()} == {
        key: reference_metrics(texts[key] or "") for key in texts
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    high_quality_rows = [rows[label["doc_id"]] for label in labels if label["quality"]]
    assert all(row.kept or row.base_failed for row in high_quality_rows)


def test_compression_bands_reject_text_that_passes_word_count_rules(spark):
    rng = random.Random(0)
    noise = " ".join(base64.b64encode(rng.randbytes(45)).decode() for _ in range(100))
    url_listing = " ".join(
        f"https://shop.example.org/catalogue/garden/item?number={n}" for n in range(100)
    )
    expected_reasons = {
        generate_text(0, 50): None,
        generate_text(0, 30_000): None,
        inspect.getdoc(judge_quality): None,
        generate_text(0, 49): "too_short",
        "buy it now " * 20: "repeated_words",
        url_listing: "repetitive",
        noise: "incompressible",
        f"{url_listing} {generate_text(0, 1000)} {noise}": "odd_chunks",
    }
    actual = collect_by_id(
        judge_quality(make_documents(spark, expected_reasons)), "reason", "kept"
    )
    assert actual == {
        doc_id: (reason, reason is None)
        for doc_id, reason in enumerate(expected_reasons.values())
    }


def test_fitted_bands_generalize_to_held_out_documents(spark, large_sample_dir):
    docs, labels = (
        read(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    rules = fit_bands(
        docs, load_trusted_ids(spark, large_sample_dir).filter("doc_id % 3 > 0")
    )
    held_out_df = judge_quality(
        docs.join(labels, "doc_id").filter("doc_id % 3 = 0"), rules
    ).filter("NOT base_failed")
    rejection_rates = dict(
        held_out_df.selectExpr("quality", "int(NOT kept) AS goes")
        .groupBy("quality")
        .avg("goes")
        .collect()
    )
    assert rejection_rates[0] > 0.25 and rejection_rates[1] < 0.002


def test_duplicate_training_examples_do_not_cause_false_rejections(spark):
    outlier = " ".join(
        base64.b64encode(random.Random(n).randbytes(3)).decode() for n in range(560)
    )
    texts = [
        *(generate_text(n, 460) for n in range(400)),
        *[outlier] * 800,
        generate_text("new", 460),
        generate_text("short", 60),
    ]
    docs = make_documents(
        spark, [*texts, generate_text("padded", 350).replace(" ", " | ")]
    )
    assert judge_quality(docs).filter("doc_id >= 1200 AND kept").count() == 3
    result_df = judge_quality(
        docs.filter("doc_id >= 1200"), fit_bands(docs, docs.filter("doc_id < 1200"))
    )
    assert collect_by_id(result_df, "reason") == {
        1200: None,
        1201: None,
        1202: "repetitive",
    }


def test_missing_or_conflicting_labels_fall_back_to_default_bands(spark, tmp_path):
    docs = make_dirty_documents(spark)
    assert fit_bands(docs, load_trusted_ids(spark, str(tmp_path))) == QualityRules()
    write_table(tmp_path, "labels", [(1, 1), (1, 0), (2, None), (4, 1), (None, 1)])
    assert fit_bands(docs, load_trusted_ids(spark, str(tmp_path))) == QualityRules()


def test_quality_filter_evaluates_udf_once_without_shuffle(spark, corpus_dir, capsys):
    quality_verdicts(spark, corpus_dir).filter("kept").explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "struct<doc_id:bigint,text:string>" in plan
    )


def test_handles_dirty_rows_invalid_utf8_and_empty_input(spark, empty_dir):
    rows = judge_quality(make_dirty_documents(spark)).collect()
    assert [row.kept for row in rows] == [True, True, False, True, True, False, True]
    assert {row.salt for row in rows} == {"mine"}
    assert (
        judge_quality(spark.sql("SELECT string(X'61FF2062') AS text"))
        .first()
        .word_chars
        == 3
    )
    assert quality_verdicts(spark, empty_dir).count() == 0
