"""Test the Jaccard similarity join and its helpers against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import jaccard_join
from gaugeline.llm.divide_skip import merge_skip
from gaugeline.llm.grouping import connected_components
from gaugeline.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from gaugeline.llm.queries import near_duplicate_classes
from gaugeline.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    ascii_lower,
    generate_text,
    split_words,
    make_dirty_documents,
)

COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force_components(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        return (100 + threshold_pct) * len(left & right) >= threshold_pct * (
            len(left) + len(right)
        )

    adjacency = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    roots = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = root
                stack += adjacency[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], len(adjacency[doc_id]))
        for doc_id in shingles
    }


def generate_near_duplicates(seed):
    """Generate chained edits of a few base texts, many near the similarity threshold, plus many exact duplicates."""
    rng = random.Random(seed)
    texts = [
        generate_text(base_id, n_words).split()
        for base_id, n_words in enumerate([6, 20, 40, 90, 90])
    ]
    for i in range(260):
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [f"new{i % 40}"]
        texts.append(words)
    texts += texts[7:8] * 130
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.integers(0, 40).map(lambda n: 150 * n), min_size=1), max_size=8
    ),
    st.integers(1, 5),
)
def test_merge_skip_finds_all_ids_meeting_min_count(posting_lists, min_count):
    batches = merge_skip(
        [np.array(sorted(doc_ids)) for doc_ids in posting_lists], min_count
    )
    counts = Counter(doc_id for doc_ids in posting_lists for doc_id in doc_ids)
    assert [pair for batch in batches for pair in zip(*batch)] == sorted(
        p for p in counts.items() if p[1] >= min_count
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    roots = collect_by_id(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ),
        "root",
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


def test_clusters_match_brute_force(spark, corpus_dir, texts):
    assert collect_by_id(
        near_duplicate_classes(spark, corpus_dir), *COLUMNS
    ) == brute_force_components(texts, 4, 85)


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (1, 50)])
def test_multi_block_shards_count_each_link_once(spark, size, percent):
    texts = generate_near_duplicates(size)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), size, percent / 100, block_shingles=1500
    )
    assert collect_by_id(clusters_df, *COLUMNS) == brute_force_components(
        dict(enumerate(texts)), size, percent
    )


def test_skipping_already_connected_documents_preserves_clusters(spark):
    texts = generate_near_duplicates("uncounted")
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), count_links=False, block_shingles=700
    )
    expected = brute_force_components(dict(enumerate(texts)), 5, 80)
    assert collect_by_id(clusters_df, *COLUMNS[:2]) == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


@pytest.mark.parametrize("count_links", [True, False])
def test_templated_documents_are_compared_once_per_template(
    spark, monkeypatch, count_links
):
    def make_variants(template, n_words, n_unique):
        suffixes = (
            " ".join(f"{template}-{n_unique}-{variant}-{n}" for n in range(n_unique))
            for variant in range(60)
        )
        return [f"{generate_text(template, n_words)} {suffix}" for suffix in suffixes]

    # "close" variants match each other, "star" variants match only their base template, and "apart" ones match nothing.
    texts = [
        *make_variants("close", 100, 2),
        *make_variants("close", 100, 3),
        *make_variants("star", 44, 8),
        generate_text("star", 44),
    ]
    texts += make_variants("apart", 44, 8)
    compared_dfs = []
    original_members = jaccard_join._members
    monkeypatch.setattr(
        jaccard_join,
        "_members",
        lambda sets, size: compared_dfs.append(sets) or original_members(sets, size),
    )
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), count_links=count_links
    )
    expected = brute_force_components(dict(enumerate(texts)), 5, 80)
    n_columns = 2 + count_links
    assert collect_by_id(clusters_df, *COLUMNS[:n_columns]) == {
        doc_id: row[:n_columns] for doc_id, row in expected.items()
    }
    assert compared_dfs[0].count() == 5


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(map(str, numbers))
        for numbers in (range(20), range(17), range(100, 120), range(100, 116))
    ]
    assert collect_by_id(
        cluster_near_duplicates(make_documents(spark, texts), 1, 0.85), "component_id"
    ) == {0: 0, 1: 0, 2: 2, 3: 3}


def test_handles_dirty_rows_and_empty_input(spark, empty_dir):
    docs = make_dirty_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df, "text") == {
        1: generate_text(1),
        2: generate_text(2),
        4: None,
    }
    assert near_duplicate_classes(spark, empty_dir).count() == 0
