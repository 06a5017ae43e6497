"""Mined rules against counting by brute force, on URLs made up for the test."""

import itertools
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gaugeline.llm.queries import SITE_RULES, url_verdicts
from gaugeline.llm.url_rules import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    filter_urls,
    mine_rules,
    url_tokens,
)
from gaugeline.sources.tables import create_local_dataframe
from tests.llm.corpora import collect_by_id, with_conflicting_columns


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. "casino" is always blocked; "free" and "games" only in combination."""
    rng = random.Random(seed)
    for i in range(count):
        name = rng.choice(["free", "daily", "casino", "city"])
        section = rng.choice(["games", "news", "maps"])
        yield f"http://{name}.test/{section}/{i}", name == "casino" or (
            name,
            section,
        ) == ("free", "games")


def make_pages(spark, urls):
    return create_local_dataframe(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )


@pytest.fixture(scope="module")
def examples(spark):
    return create_local_dataframe(
        spark, list(generate_labelled_urls("known", 600)), "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def rules(spark, examples):
    invalid_df = create_local_dataframe(
        spark,
        [(None, True), ("http://free.test/", None)],
        "url string, blocked boolean",
    )
    return mine_rules(
        examples.union(invalid_df).union(examples), min_support=0.05, min_confidence=0.8
    )


def brute_force_rules(examples):
    counts = Counter()
    rows = examples.select(url_tokens("url"), "blocked").collect()
    for tokens, blocked in rows:
        for size in range(1, len(tokens) + 1):
            counts.update(
                (frozenset(itemset), blocked)
                for itemset in itertools.combinations(tokens, size)
            )
    confidences = {
        (itemset, label): n / (n + counts[itemset, not label])
        for (itemset, label), n in counts.items()
        if n >= 30
    }
    return {
        (itemset, label): (confidence, counts[itemset, label] / len(rows))
        for (itemset, label), confidence in confidences.items()
        if confidence >= 0.8
        and all(
            confidences.get((itemset - {token}, label), 0) < confidence
            for token in itemset
        )
    }


def collect_rule_metrics(rules):
    return {
        (frozenset(row.tokens), row.verdict == BLOCK): (row.confidence, row.support)
        for row in rules.collect()
    }


def test_mined_rules_match_brute_force(examples, rules):
    assert collect_rule_metrics(rules) == brute_force_rules(examples)


def test_counts_all_tokens_of_long_urls(spark):
    template = "aa/bb/cc/dd/ee/ff/gg/hh/ii/jj"
    rows = [(f"http://shop.test/{template}/promo/{n}", False) for n in range(40)]
    rows += [(f"http://spam.test/promo/{n}", True) for n in range(40)]
    examples = create_local_dataframe(
        spark,
        [*rows, *generate_labelled_urls("known", 520)],
        "url string, blocked boolean",
    )
    mined = collect_rule_metrics(mine_rules(examples, min_count=30))
    assert (frozenset(["path:promo"]), True) not in mined
    assert mined == brute_force_rules(examples)


def test_finds_itemset_after_long_prefix_whose_tokens_also_occur_alone(spark):
    words = [a + b for a in "vwxyz" for b in "abcdefgh"]
    cases = {"red/cat": True, "red/dog": False, "blue/cat": False, "blue/dog": True}
    urls = {
        f"http://hot.test/{'/'.join(words)}/{suffix}": is_blocked
        for suffix, is_blocked in cases.items()
    }
    rows = [
        (f"{url}/{n}", is_blocked)
        for url, is_blocked in urls.items()
        for n in range(15)
    ]
    rows += [(f"http://other.test/{word}", False) for word in words]
    rules = mine_rules(
        create_local_dataframe(spark, rows, "url string, blocked boolean")
    )
    block_rules = {
        " ".join(rule.tokens) for rule in rules.collect() if rule.verdict == BLOCK
    }
    assert block_rules == {"path:cat path:red", "path:blue path:dog"}
    assert collect_by_id(filter_urls(make_pages(spark, urls), rules), "verdict") == {
        0: BLOCK,
        1: ALLOW,
        2: ALLOW,
        3: BLOCK,
    }


def test_classifies_unseen_urls_without_python_udfs(spark, rules, capsys):
    urls, labels = zip(
        *generate_labelled_urls("unseen", 200),
        ("https://FREE-stuff.example/x/games", True),
        ("nothing", False),
    )
    verdicts = filter_urls(make_pages(spark, urls), rules)
    assert collect_by_id(verdicts, "verdict") == {
        page_id: BLOCK if is_blocked else ALLOW
        for page_id, is_blocked in enumerate(labels)
    }
    verdicts.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"http://spam.test/{path}/{n}", True) for n in range(50)]
    rows += [(f"http://ok.test/{n}", False) for n in range(50)]
    rules = mine_rules(
        create_local_dataframe(spark, rows, "url string, blocked boolean")
    )
    assert collect_by_id(
        filter_urls(make_pages(spark, [rows[0][0], rows[-1][0]]), rules), "verdict"
    ) == {0: BLOCK, 1: ALLOW}


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.org/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "://É.com/de/x://y\n": ("É.com", "/de/x://y\n", "com/de/", BLOCK),
        "ftp://a.com:21/de/": ("a.com:21", "/de/", None, ALLOW),
        "a.com/de/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts = filter_urls(
        make_pages(spark, cases),
        create_local_dataframe(spark, [], RULES_SCHEMA),
        SITE_RULES,
    )
    assert collect_by_id(verdicts, "host", "path", "rule", "verdict") == dict(
        enumerate(cases.values())
    )


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    verdicts = collect_by_id(url_verdicts(spark, sample_dir), "verdict")
    sample = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert len(verdicts) == len(sample) and set(verdicts.values()) == {ALLOW, BLOCK}
    assert all(
        verdicts[page["page_id"]] == BLOCK
        for page in sample
        if ".com/de/" in page["url"]
    )


def test_handles_dirty_and_empty_input(spark, rules, empty_dir):
    rows = [(1, "http://casino.test/")] * 2 + [
        (1, None),
        (2, "http://" + "a." * 50_000),
        (None, "http://a.test/"),
    ]
    dirty_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string")
    )
    assert collect_by_id(filter_urls(dirty_df, rules), "verdict") == {
        1: BLOCK,
        2: ALLOW,
    }
    assert url_verdicts(spark, empty_dir).count() == 0
