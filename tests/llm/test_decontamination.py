"""Test benchmark contamination detection against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest

from gaugeline.llm.decontamination import find_benchmark_passages
from gaugeline.llm.queries import benchmark_overlap
from gaugeline.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    ascii_lower,
    generate_text,
    make_dirty_documents,
)


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def test_benchmark_overlap_matches_brute_force(
    spark, corpus_dir, texts, benchmark_items
):
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[words[start : start + 10]].update(
                [] if item_id is None else [str(item_id)]
            )
    expected = {}
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in items_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= items_by_ngram[words[start : start + size]]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected[doc_id] = (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    result_df = benchmark_overlap(spark, corpus_dir)
    assert (
        collect_by_id(
            result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )


@pytest.mark.parametrize("automaton_bytes", [40, 1000])
def test_hit_offsets_index_original_text_with_one_or_multiple_automata(
    spark, automaton_bytes
):
    items = [
        ("q1", "Who built the old stone bridge?", "Mäster Olof"),
        ("q2", None, "the old stone"),
    ]
    benchmark = create_local_dataframe(
        spark, items, "item_id string, question string, answer string"
    )
    texts = [
        "«Ω» WHO built... the\nold stone bridge? Perhaps mäster  olof!",
        "the old",
        "stone bridges",
    ]
    matches_df = find_benchmark_passages(
        make_documents(spark, texts),
        benchmark,
        ["question", "answer"],
        3,
        automaton_bytes,
    )
    result = collect_by_id(matches_df, "n_hit", "item_ids", "hits")
    assert result[1] == result[2] == (0, [], [])
    n_hit, item_ids, hits = result[0]
    assert (n_hit, item_ids) == (8, ["q1", "q2"])
    assert [texts[0][hit.start : hit.end] for hit in hits] == [
        "WHO built... the\nold stone bridge",
        "mäster  olof",
    ]


def test_handles_dirty_rows_and_empty_input(spark, empty_dir):
    docs = make_dirty_documents(spark)
    benchmark = create_local_dataframe(
        spark, [(1, generate_text(1, 12))], "item_id bigint, text string"
    )
    rows = find_benchmark_passages(docs, benchmark).collect()
    assert [(row.doc_id, row.n_hit) for row in rows] == [
        (1, 12),
        (1, 12),
        (2, 0),
        (2, 0),
        (3, 12),
        (4, 0),
        (None, 0),
    ]
    assert {
        row.n_hit for row in find_benchmark_passages(docs, benchmark.limit(0)).collect()
    } == {0}
    assert benchmark_overlap(spark, empty_dir).count() == 0
