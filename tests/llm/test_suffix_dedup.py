"""Tests for suffix sorting and substring deduplication against brute-force reference implementations."""

import hashlib
import random
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import suffix_dedup
from gaugeline.llm.census import HASH_COUNT_DTYPE, count_shared_hashes
from gaugeline.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    DocumentPartitions,
    unpack_records,
)
from gaugeline.llm.queries import repeated_substrings
from gaugeline.llm.suffix_dedup import remove_repeated_substrings
from gaugeline.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_text,
    make_dirty_documents,
)


def brute_force_deduplicate(texts, min_bytes):
    """Return the remaining bytes and removed spans, keyed by document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        removed = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + min_bytes] = True
        seen.update(windows)
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        result[doc_id] = np.frombuffer(data, np.uint8)[~removed].tobytes(), list(
            map(tuple, spans.tolist())
        )
    return result


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abaab"]), st.integers(1, 90)
        ),
        max_size=6,
    ),
    st.sampled_from([1, 7, 1000]),
)
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(runs, bucket_size):
    text = b"".join(pattern * repeats for pattern, repeats in runs)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_corpus_deduplication_matches_brute_force(spark, corpus_dir, texts):
    expected = {}
    for doc_id, (remaining, spans) in brute_force_deduplicate(texts, 50).items():
        size = len((texts[doc_id] or "").encode())
        expected[doc_id] = (
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
    assert (
        collect_by_id(
            repeated_substrings(spark, corpus_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


@pytest.mark.parametrize("min_bytes", [8, 21, 50])
def test_matches_brute_force_with_hot_anchors_and_many_blocks(spark, min_bytes):
    rng = random.Random(min_bytes)
    passages = [
        generate_text(seed, 30)[: rng.randint(min_bytes - 3, 3 * min_bytes)]
        for seed in range(12)
    ] + ["é" * 60]
    texts = [
        "".join(
            rng.choice([*passages, generate_text(rng.random(), 3)]) for _ in range(4)
        )
        for _ in range(150)
    ]
    texts += texts[:1] * 70
    result = remove_repeated_substrings(
        make_documents(spark, texts), min_bytes, home_bytes=8192
    )
    assert collect_by_id(result, "kept", "removed") == brute_force_deduplicate(
        dict(enumerate(texts)), min_bytes
    )


def test_passage_shared_by_all_documents_does_not_skew_blocks(spark):
    docs = make_documents(
        spark,
        [
            f"{generate_text(seed, 6)} {generate_text('hot', 10)} {generate_text(-seed, 6)}"
            for seed in range(3000)
        ],
    )
    partitions = DocumentPartitions(docs, 1 << 16)
    layout = suffix_dedup._DedupLayout(50, partitions.count, crowd=32)
    hash_counts = count_shared_hashes(
        partitions, partial(suffix_dedup._extract_anchors, layout)
    )
    packed_records = partitions.receive(
        hash_counts,
        HASH_COUNT_DTYPE,
        partial(suffix_dedup._route_segments, layout),
        PACKED_RECORDS_SCHEMA,
    ).toArrow()
    suffix_counts = [
        unpack_records(packed_records[i : i + 1], layout.segment)["n_windows"].sum()
        for i in range(len(packed_records))
    ]
    block_sizes = np.bincount(packed_records["bucket"], suffix_counts)
    assert block_sizes.max() < 3 * block_sizes.mean()


def test_handles_dirty_and_empty_input(spark, empty_dir):
    remaining = collect_by_id(
        remove_repeated_substrings(make_dirty_documents(spark)), "kept"
    )
    assert remaining == {
        1: generate_text(1).encode(),
        2: generate_text(2).encode(),
        3: b"",
        4: b"",
    }
    assert repeated_substrings(spark, empty_dir).count() == 0


def test_partition_count_scales_with_corpus_and_text_shuffle_is_reused(spark, capsys):
    result = remove_repeated_substrings(
        make_documents(spark, [generate_text(n % 150, 30) for n in range(300)]),
        home_bytes=300,
    )
    assert {row.doc_id for row in result.collect() if row.kept} == set(range(150))
    result.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert result.rdd.getNumPartitions() > 8 and final_plan.count("ReusedExchange") == 2
