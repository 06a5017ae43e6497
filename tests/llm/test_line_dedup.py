"""Test line and paragraph deduplication against a reference implementation."""

import re
import unicodedata
from itertools import groupby

from pyspark.sql.functions import col, when

from gaugeline.llm.corpus import read
from gaugeline.llm.line_dedup import PARAGRAPH_END, remove_repeated_units
from gaugeline.llm.queries import repeated_lines
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_text,
    make_dirty_documents,
    write_table,
)


def test_line_deduplication_matches_reference(spark, corpus_dir, texts):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, dedup_keys = [], []
        for line in re.finditer(r"[^\n]*\n?", text or ""):
            if key := " ".join(
                unicodedata.normalize("NFKC", line[0]).casefold().split()
            ):
                lines.append((key in seen, key, line.span()))
                dedup_keys.append(key)
                seen.add(key)
        removed_spans = []
        for run in (
            list(run)
            for is_duplicate, run in groupby(lines, lambda line: line[0])
            if is_duplicate
        ):
            should_remove_run = (
                len(run) == len(lines) or len(" ".join(key for _, key, _ in run)) >= 20
            )
            removed_spans += [
                span
                for _, key, span in run
                if should_remove_run or dedup_keys.count(key) > 1
            ]
        retained_lines = [
            line[0]
            for line in re.finditer(r"[^\n]*\n?", text or "")
            if line.span() not in removed_spans
        ]
        expected[doc_id] = ("".join(retained_lines), removed_spans)
    assert (
        collect_by_id(
            remove_repeated_units(read(spark, corpus_dir, "documents")),
            "text",
            "removed",
        )
        == expected
    )
    assert sum(bool(removed_spans) for _, removed_spans in expected.values()) > 100


def test_removes_duplicate_sentences_within_line_and_keeps_remaining_text(
    spark, tmp_path
):
    first, second = (f"{generate_text(seed, 12)}." for seed in ("first", "second"))
    texts = [
        f"{first} Short. {second} \nend",
        f"Own words! {first} Short. {second}\nend",
        f"{first} Short. {second}",
    ]
    write_table(tmp_path, "documents", enumerate(texts))
    result = collect_by_id(
        repeated_lines(spark, str(tmp_path)),
        "text",
        "n_removed_units",
        "n_removed_chars",
    )
    assert result[0] == (texts[0], 0, 0)
    assert result[1] == ("Own words! \n", 4, len(f"{first} Short. {second}end"))
    assert result[2] == ("", 1, len(texts[2]))


def test_removes_short_duplicates_unless_isolated(spark, tmp_path):
    passage = "We came. We saw. It rained. We left. The end."
    cases = [
        (f"Yes.\nred fox\nblue jay\ngrey owl\n{passage}", None),
        ("buy now\n" * 181, "buy now\n"),
        ("Mine\nred fox\nblue jay\ngrey owl\nMine too", "Mine\nMine too"),
        (f"Before. {passage} After.", "Before. After."),
        ("Is it so?\nYes.\nQuite so. It rained. Then it snowed.", None),
        ("Go! Go! Go! Stop.", "Go! Stop."),
        ("tiny", None),
        ("tiny", ""),
    ]
    write_table(tmp_path, "documents", enumerate(text for text, _ in cases))
    expected = [
        text if deduplicated is None else deduplicated for text, deduplicated in cases
    ]
    assert collect_by_id(repeated_lines(spark, str(tmp_path)), "text") == dict(
        enumerate(expected)
    )


def test_paragraph_deduplication_prefers_best_rank_then_lowest_id(spark):
    paragraph = "A paragraph that\nspans two lines."
    docs = make_documents(
        spark,
        [
            paragraph,
            f"Intro\n \n{paragraph}\n\n\nEnd",
            paragraph.replace("\n", " ").upper(),
            paragraph,
        ],
    )
    rank = when(col("doc_id") > 0, col("doc_id") < 2)
    result = collect_by_id(
        remove_repeated_units(docs, PARAGRAPH_END, rank=rank), "text"
    )
    assert result == {
        0: "",
        1: "Intro\n \nEnd",
        2: "A PARAGRAPH THAT SPANS TWO LINES.",
        3: "",
    }


def test_handles_dirty_rows_and_empty_input(spark, empty_dir):
    assert collect_by_id(
        remove_repeated_units(make_dirty_documents(spark)), "text"
    ) == {1: generate_text(1), 2: generate_text(2), 3: "", 4: ""}
    assert repeated_lines(spark, empty_dir).count() == 0
