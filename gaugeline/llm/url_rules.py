"""Filter URLs with association rules mined from labelled URLs by FP-growth. Everything runs in the JVM."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    forall,
    get,
    greatest,
    inline,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
)

from gaugeline.functions.lookup import nested_literal
from gaugeline.llm.corpus import ascii_lower, deduplicate_by_id, stage_table
from gaugeline.llm.urls import url_host, url_path, url_query
from gaugeline.operators.skew import join_many_to_one

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, rarest string"

# Spark's FP-growth enumerates every subset of a frequent itemset, so longer baskets use a pruned
# level-wise search instead. Both produce the same rules.
_SHORT_BASKET_SIZE = 12


class SiteRule(NamedTuple):
    """A manual rule that matches a host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_tokens(url: Column | str) -> Column:
    """Tokenize a URL into its full host and the distinct words of its host, path and query.

    Each token is prefixed with the part it came from, e.g. ``path:news``.
    """

    def tokenize(part: str, text: Column) -> Column:
        words = regexp_extract_all(ascii_lower(text), lit(r"\p{L}{2,}"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    site_token = array_compact(
        array(concat(lit("site:"), nullif(url_host(url), lit(""))))
    )
    part_tokens = (
        tokenize("host", url_host(url)),
        tokenize("path", url_path(url)),
        tokenize("query", url_query(url)),
    )
    return array_distinct(concat(site_token, *part_tokens))


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.8,
    min_count: int = 10,
) -> DataFrame:
    """Mine rules that map sets of :func:`url_tokens` to a verdict, from ``url`` and the boolean label ``blocked``.

    A rule must hold for at least a ``min_support`` fraction and ``min_count`` of the examples, reach
    ``min_confidence``, and have higher confidence than every rule obtained by removing one token. Examples are
    the distinct non-null (URL, label) pairs; without any, the result is empty. Support and confidence are
    computed over all tokens of every example, regardless of URL length.

    Returns the columns of ``RULES_SCHEMA``; ``rarest`` is the token under which the rule is indexed.
    """
    empty_rules = labelled_urls.limit(0).select(
        inline(lit(None).cast(f"array<struct<{RULES_SCHEMA}>>"))
    )
    examples = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = stage_table(
        examples.withColumn("tokens", url_tokens("url")), "url-examples"
    )
    n_examples, n_blocked = examples.agg(count("*"), count_if("blocked")).first()
    min_freq = max(min_count, min_support * n_examples, 1)
    if n_examples < min_freq:
        return empty_rules

    postings = examples.select("url", "blocked", explode("tokens").alias("token"))
    token_counts = postings.groupBy("token").agg(count("*").alias("n"))
    token_counts = stage_table(token_counts.filter(col("n") >= min_freq), "url-tokens")
    baskets = join_many_to_one(postings, token_counts, ["token"]).groupBy(
        "url", "blocked"
    )
    baskets = stage_table(
        baskets.agg(sort_array(collect_list("token")).alias("tokens")).drop("url"),
        "url-baskets",
    )
    n_baskets, max_size = baskets.agg(count("*"), F.max(size("tokens"))).first()
    if not n_baskets:
        return empty_rules

    rules = (
        _mine_rules_exhaustive(baskets, n_baskets, min_freq)
        if max_size <= _SHORT_BASKET_SIZE
        else _mine_rules_levelwise(baskets, min_freq)
    )
    rules = rules.filter(
        (col("n_right") >= min_freq) & (col("confidence") >= min_confidence)
    )
    rules = stage_table(
        rules.withColumn("support", col("n_right") / n_examples).drop("n_right"),
        "url-rules",
    )
    return stage_table(
        _add_rarest_token(_drop_redundant_rules(rules), token_counts), "url-rules"
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Assign a verdict to the ``url`` of every ``page_id``.

    The longest match in ``site_rules`` takes precedence. Otherwise, of the mined ``rules`` whose tokens all occur
    in the URL, the one with the highest confidence applies, with ties broken by higher support and then in favour
    of blocking. A URL that matches no rule is allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the site rule as host and path), ``verdict``, and the
    ``mined_rule`` with its ``confidence``. A null URL has an empty host and path, rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored.
    """
    urls = deduplicate_by_id(pages.select("page_id", "url"), "page_id", "url")
    # Index each rule by its rarest token only, so it is evaluated against few non-matching URLs.
    index = rules.groupBy(col("rarest").alias("token"))
    index = index.agg(
        collect_list(struct("confidence", "support", "verdict", "tokens")).alias(
            "rules"
        )
    )
    postings = urls.select("page_id", url_tokens("url").alias("own")).withColumn(
        "token", explode_outer("own")
    )
    matching_rules = F.filter(
        "rules",
        lambda rule: forall(rule.tokens, lambda token: array_contains("own", token)),
    )
    candidates = join_many_to_one(postings, stage_table(index, "url-index"), ["token"])
    best_matches = candidates.groupBy("page_id").agg(
        F.max(array_max(matching_rules)).alias("mined")
    )

    parsed_urls = urls.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    return (
        parsed_urls.withColumn("site", _match_site_rule(site_rules))
        .join(best_matches, "page_id", "left")
        .select(
            *parsed_urls.columns,
            concat("site.host", "site.path").alias("rule"),
            coalesce("site.verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
            array_join("mined.tokens", " ").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _match_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    longest_first = [
        rule._asdict()
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rules_array = nested_literal(
        longest_first, "array<struct<verdict string, host string, path string>>"
    )
    dotted_host = concat(lit("."), "host")

    def matches(rule: Column) -> Column:
        return dotted_host.endswith(concat(lit("."), rule.host)) & col(
            "path"
        ).startswith(rule.path)

    return get(F.filter(rules_array, matches), 0)


def _mine_rules_exhaustive(
    baskets: DataFrame, n_baskets: int, min_freq: float
) -> DataFrame:
    """Return every frequent ``tokens`` -> ``verdict`` rule with its ``confidence`` and support count ``n_right``."""
    items = baskets.select(
        array_append("tokens", when(col("blocked"), BLOCK).otherwise(ALLOW)).alias(
            "items"
        )
    )
    n_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    fp_growth = FPGrowth(
        minSupport=(min_freq - 0.5) / n_baskets,
        minConfidence=0.0,
        numPartitions=n_partitions,
    )
    rules = fp_growth.fit(items).associationRules.select(
        sort_array("antecedent").alias("tokens"),
        col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(col("support") * n_baskets).alias("n_right"),
    )
    return rules.filter(col("verdict").isin(ALLOW, BLOCK))


def _mine_rules_levelwise(baskets: DataFrame, min_freq: float) -> DataFrame:
    """Like :func:`_mine_rules_exhaustive`, but extend itemsets one token at a time and prune redundant branches.

    An itemset that matches the same examples as an immediate subset cannot improve on its confidence, and the same
    holds for all its supersets. Nor can extending an itemset whose examples all share a label improve confidence.
    Pruning both cases avoids a combinatorial explosion on the words of templated URLs.
    """
    n, n_blocked = col("n"), col("n_blocked")
    count_aggs = F.sum(n).alias("n"), F.sum(n_blocked).alias("n_blocked")
    # Conditional pattern bases: for each itemset, the subsequent tokens of the baskets that contain it.
    bases = baskets.groupBy(col("tokens").alias("later"))
    bases = bases.agg(count("*").alias("n"), count_if("blocked").alias("n_blocked"))
    bases = bases.withColumn("tokens", array().cast("array<string>"))
    levels, frontier = [], None
    while True:
        candidates = bases.select(
            "*", posexplode("later").alias("place", "token")
        ).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("later", col("place") + 2, size("later")).alias("later"),
            n,
            n_blocked,
        )
        itemsets = (
            candidates.groupBy("tokens")
            .agg(*count_aggs)
            .filter(greatest(n_blocked, n - n_blocked) >= min_freq)
        )
        levels.append(
            stage_table(
                (
                    itemsets
                    if frontier is None
                    else _filter_generator_itemsets(itemsets, frontier)
                ),
                "url-sets",
            )
        )
        frontier = levels[-1].filter(n_blocked.between(1, n - 1))
        if frontier.isEmpty():
            break
        bases = join_many_to_one(
            candidates.filter(size("later") > 0), frontier.select("tokens"), ["tokens"]
        )
        bases = stage_table(
            bases.groupBy("tokens", "later").agg(*count_aggs), "url-bases"
        )

    verdict_counts = stack(
        lit(2), lit(BLOCK), n_blocked, lit(ALLOW), n - n_blocked
    ).alias("verdict", "n_right")
    rules = reduce(DataFrame.unionByName, levels).select("tokens", n, verdict_counts)
    return rules.select(
        "tokens", "verdict", (col("n_right") / n).alias("confidence"), "n_right"
    )


def _filter_generator_itemsets(
    itemsets: DataFrame, previous_level: DataFrame
) -> DataFrame:
    """Keep the itemsets whose immediate subsets are all in ``previous_level`` with strictly higher support."""
    subsets = previous_level.select(
        col("tokens").alias("fewer"), col("n").alias("n_wider")
    )
    joined = (
        itemsets.withColumn("fewer", _explode_immediate_subsets())
        .join(subsets, "fewer")
        .filter(col("n") < col("n_wider"))
    )
    return (
        joined.groupBy(*itemsets.columns)
        .count()
        .filter(col("count") == size("tokens"))
        .drop("count")
    )


def _explode_immediate_subsets() -> Column:
    return explode(transform("tokens", lambda token: array_remove("tokens", token)))


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that do not improve on the confidence of a more general rule with one token removed."""
    general_rules = rules.select(
        col("tokens").alias("fewer"), "verdict", col("confidence").alias("surest")
    )
    return (
        rules.withColumn("fewer", _explode_immediate_subsets())
        .join(general_rules, ["fewer", "verdict"], "left")
        .groupBy(*rules.columns)
        .agg(F.max("surest").alias("surest"))
        .filter(col("confidence") > zeroifnull("surest"))
        .drop("surest")
    )


def _add_rarest_token(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    rule_tokens = join_many_to_one(
        rules.withColumn("token", explode("tokens")), token_counts, ["token"]
    )
    return rule_tokens.groupBy(*rules.columns).agg(
        F.min(struct("n", "token"))["token"].alias("rarest")
    )
