"""Report queries that each run an operator over a full table in a data directory and select the report columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from gaugeline.llm import lm_scoring
from gaugeline.llm.compression_quality import fit_bands, judge_quality
from gaugeline.llm.corpus import load_trusted_ids, read
from gaugeline.llm.decontamination import find_benchmark_passages
from gaugeline.llm.identifiers import IDENTIFIER_KINDS
from gaugeline.llm.jaccard_join import cluster_near_duplicates
from gaugeline.llm.line_dedup import remove_repeated_units
from gaugeline.llm.packing import pack_by_retrieval
from gaugeline.llm.page_diff import extract_main_text
from gaugeline.llm.sanitisation import sanitise
from gaugeline.llm.suffix_dedup import remove_repeated_substrings
from gaugeline.llm.url_rules import ALLOW, BLOCK, SiteRule, filter_urls, mine_rules
from gaugeline.llm.urls import url_path
from gaugeline.operators.skew import join_many_to_one

SITE_RULES = (
    SiteRule(ALLOW, "org"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and sentences seen earlier in the corpus, returning each document's text and removed spans."""
    return remove_repeated_units(
        read(spark, data_dir, "documents"), min_sentence_chars=40
    ).select(
        "doc_id",
        "n_units",
        size("removed").cast("long").alias("n_removed_units"),
        _total_length("removed").alias("n_removed_chars"),
        _format_structs(col("removed"), "start", "end").alias("removed_spans"),
        "text",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50-byte substrings of earlier ones, with a hash of the remaining text."""
    return remove_repeated_substrings(
        read(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "paired_with", "n_shared_lines"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each segment's position and a checksum of its token ids."""
    segments = pack_by_retrieval(read(spark, data_dir, "documents"), window=1024)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    model = lm_scoring.train(docs.filter(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal identifiers in each document, and the terms that could reveal one."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(
            _format_structs(filter_spans(*IDENTIFIER_KINDS), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using the site rules, falling back to rules mined from labelled documents' URLs.

    The last number in a page's path is its document id. Low-quality or toxic documents are labelled as blocked.
    """
    pages = read(spark, data_dir, "pages")
    doc_id = (
        regexp_extract(url_path("url"), r"/(\d+)\D*$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    is_blocked = (col("quality") == 0) | (col("toxic") == 1)
    labels = (
        read(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_blocked).alias("blocked"))
    )
    labelled = join_many_to_one(pages.select("url", doc_id), labels, ["doc_id"])
    return filter_urls(pages, mine_rules(labelled), SITE_RULES)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and which items it matches."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_passages(
        docs, read(spark, data_dir, "benchmark"), window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_structs(col("hits"), "start", "end").alias("hit_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition and compression metrics and check them against bands fitted to trusted ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, fit_bands(docs, load_trusted_ids(spark, data_dir))).drop(
        "text"
    )


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return array_join(
        transform(
            structs, lambda struct: concat_ws(":", *(struct[name] for name in fields))
        ),
        ",",
    )
