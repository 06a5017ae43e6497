"""Test that the language model is normalized, learns from context and matches reference token counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from gaugeline.llm import lm_scoring, maxent
from gaugeline.llm.queries import language_model_scores
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    ascii_lower,
    split_words,
    make_dirty_documents,
)


def sentences(seed, fitting=True):
    """Generate synthetic sentences in which the noun determines the verb and, if ``fitting``, the object."""
    rng = random.Random(seed)
    nouns = [rng.randrange(20) for _ in range(40)]
    objects = nouns if fitting else [2 * rng.randrange(10) + noun % 2 for noun in nouns]
    return " ".join(f"n{noun} v{noun % 2} o{obj}" for noun, obj in zip(nouns, objects))


def test_probabilities_sum_to_one_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(64, maxent.FANOUT)).astype(np.float32)
    priors = maxent.prior_logits(rng.integers(0, 9, maxent.N_OUTPUTS))
    outputs = np.arange(maxent.N_OUTPUTS)
    features = np.repeat(
        rng.integers(0, 2**32, (len(maxent.FEATURES), 1)), len(outputs), axis=1
    )
    assert (
        10 ** maxent.log10_probabilities(weights, priors, features, outputs)
    ).sum() == pytest.approx(1, rel=1e-4)

    features, outputs = rng.integers(
        0, 2**32, (len(maxent.FEATURES), 50)
    ), rng.choice(outputs, 50)
    counts = np.zeros((2, *weights.shape), np.float32)
    delta = 0.01 * rng.normal(size=weights.shape)
    maxent.accumulate_gradient_counts(weights, priors, features, outputs, counts)
    logp_plus, logp_minus = (
        maxent.log10_probabilities(weights + step, priors, features, outputs).sum()
        for step in (delta, -delta)
    )
    assert (logp_plus - logp_minus) / 2 * math.log(10) == pytest.approx(
        ((counts[0] - counts[1]) * delta).sum(), rel=0.02
    )


def test_counts_match_reference_and_held_out_scores_beat_unigram_baseline(
    spark, corpus_dir, texts
):
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    n_tokens = counts.total()
    rows = language_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        doc_tokens = tokens[row.doc_id]
        base_score = sum(
            math.log10((counts[token] + 0.5) / (n_tokens + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            len(doc_tokens),
            n_known,
            n_tokens,
            pytest.approx(base_score, rel=1e-9),
        )
        assert -math.inf < row.score < 0
    assert (
        sum(
            row.score - row.base_score
            for row in rows
            if row.held_out and 0 <= row.doc_id < 2**55
        )
        > 0
    )


def test_learns_adjacent_and_skip_gram_context_and_joined_counts_match_in_memory(spark):
    model = lm_scoring.train(make_documents(spark, map(sentences, range(400))))
    held_out_df = make_documents(
        spark, [sentences("new"), sentences("new", fitting=False), "n1 never-seen"]
    )
    scores = collect_by_id(
        lm_scoring.score(held_out_df, model), "score", "unigram_score", "n_known"
    )
    assert scores[0][0] > 0.6 * scores[0][1] and scores[0][0] > scores[1][0] + 10
    joined_df = lm_scoring.score(
        held_out_df, replace(model, frequent=model.frequent.iloc[:0])
    )
    assert collect_by_id(joined_df, "unigram_score", "n_known") == {
        key: pytest.approx(row[1:]) for key, row in scores.items()
    }


def test_weight_table_and_update_count_scale_with_corpus_within_memory_budget(spark):
    model = lm_scoring.train(make_documents(spark, ["a b " * 3000] * 100), updates=0)
    assert len(model.weights) == 1 << 18
    assert lm_scoring.plan_training(10**8, table_bytes=32 << 20) == (7, 20)
    assert lm_scoring.plan_training(10**8, table_bytes=4 << 30) == (7, 25)


def test_rare_token_lookup_in_saved_model_preserves_scores(spark, tmp_path):
    docs = make_documents(
        spark,
        [" ".join(f"w{n * step % 5000}" for n in range(900)) for step in range(1, 20)],
    )
    model = lm_scoring.train(docs, updates=1)
    replace(model, frequent=model.frequent.iloc[: maxent.N_OUTPUTS // 2]).save(
        str(tmp_path)
    )
    truncated_model = lm_scoring.LanguageModel.load(spark, str(tmp_path))
    assert len(truncated_model.frequent) < model.n_distinct
    expected, actual = (
        collect_by_id(lm_scoring.score(docs, lm), "score")
        for lm in (model, truncated_model)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_handles_dirty_rows_and_empty_input(spark, empty_dir):
    docs = make_dirty_documents(spark)
    scored_df = lm_scoring.score(docs, lm_scoring.train(docs, updates=2))
    assert collect_by_id(scored_df, "n_tokens", "n_known") == {
        1: (121, 121),
        2: (121, 121),
        3: (121, 121),
        4: (1, 1),
    }
    assert set(
        collect_by_id(
            lm_scoring.score(docs, lm_scoring.train(docs.limit(0))), "n_known"
        ).values()
    ) == {0}
    assert language_model_scores(spark, empty_dir).count() == 0
