"""Exact Jaccard similarity self-join on word shingles. A *link* is a document pair that meets the threshold.

1. Compute each shingle's document frequency and its *leader*, the first document in its posting list.
2. Apply the prefix filter: linked documents must share one of their rarest shingles, so each document is assigned
   to one *shard* per leader in that prefix. Most prefixes contain only unique shingles and need no shard.
3. Collapse *twins*: documents whose sets have equal size and differ only in shingles unique to each, such as exact
   duplicates and filled-in templates. Twins are equally similar to any other document, so one representative is
   enough. Split large shards into blocks.
4. Index and search each block with DivideSkip (:mod:`gaugeline.llm.divide_skip`). A search returns link
   counts and a spanning forest instead of materializing the pairs.
5. Merge the forests into connected components.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeline.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from gaugeline.llm.census import (
    HASH_COUNT_DTYPE,
    lookup_hash_counts,
    count_shared_hashes,
)
from gaugeline.llm.corpus import (
    arrow_schema,
    as_bytes,
    iter_chunks,
    prepare_documents,
    deduplicate_by_id,
    stage_table,
)
from gaugeline.llm.divide_skip import InvertedIndex
from gaugeline.llm.grouping import connected_components, with_group_totals
from gaugeline.llm.parcels import DocumentPartitions, repartition_and_group
from gaugeline.llm.words import Words, distinct_per_text
from gaugeline.operators.skew import join_many_to_one

# Twins share a digest. The last four columns are null for documents that cannot have any links.
_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, twins_link boolean, leaders array<bigint>, text string"
_FOREST_SCHEMA = "doc_id bigint, root bigint, n_links bigint"

# Per-document overhead, in shingles, used when sizing blocks. It caps the number of short documents per block.
_DOCUMENT_WEIGHT = 64


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    home_bytes: int = 6 << 20,
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle; a null or blank text has no shingles and no links. Rows with a null id are dropped, rows
    with the same id are treated as one document, and other columns are ignored.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other documents it links to, including exact duplicates). Each task
    holds about ``home_bytes`` of text or two blocks of ``block_shingles`` shingles.

    Near duplicates that differ only by unique words at the same positions are compared through one representative.
    Counting links among other near duplicates takes quadratic time, distributed across block pairs. Disabling
    ``count_links`` omits ``n_links`` and gives the same clusters, but skips comparisons between documents already
    known to be connected, so a very large cluster takes linear time.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle have a word")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    partitions = DocumentPartitions(prepare_documents(docs), home_bytes)
    hash_counts = count_shared_hashes(partitions, partial(_postings, shingle_words))
    assign_shards = partial(
        _assign_shards,
        shingle_words,
        min_jaccard,
        partitions.count,
        arrow_schema(_SETS_SCHEMA),
    )
    sets = stage_table(
        partitions.receive(hash_counts, HASH_COUNT_DTYPE, assign_shards, _SETS_SCHEMA),
        "shingle-sets",
    )

    candidates = sets.filter(col("digest").isNotNull())
    twins = with_group_totals(
        candidates, "digest", "doc_id", node=(F.min, "doc_id"), n_copies=(F.sum, lit(1))
    )
    twins = stage_table(twins.drop("digest", "text"), "twins")
    members = _members(twins.filter(col("doc_id") == col("node")), block_shingles)
    search = partial(
        _build_shard_forests,
        candidates.select("doc_id", "text"),
        lambda block_pair: _search_block_pair(shingle_words, min_jaccard, block_pair),
    )
    nodes = (
        _find_components_with_link_counts(members, search)
        if count_links
        else _find_components(members, search)
    )

    linked = join_many_to_one(
        twins.select("doc_id", "node", "n_copies", "twins_link"),
        nodes,
        ["node"],
        "left",
    )
    first_twin, n_twins = (
        when(col("twins_link"), value) for value in (col("node"), col("n_copies") - 1)
    )
    columns = [
        "doc_id",
        "n_shingles",
        coalesce("root", first_twin, "doc_id").alias("component_id"),
    ]
    if count_links:
        columns.append((zeroifnull("n_links") + zeroifnull(n_twins)).alias("n_links"))
    return (
        sets.select("doc_id", "n_shingles")
        .join(linked, "doc_id", "left")
        .select(columns)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each cluster from :func:`cluster_near_duplicates`, with all its columns."""
    clusters = cluster_near_duplicates(
        docs, shingle_words, threshold, count_links=False
    )
    duplicates = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id", "component_id"
    )
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    flagged = join_many_to_one(
        rows, stage_table(duplicates, "near-duplicates"), ["doc_id"], "left"
    )
    return flagged.filter(col("component_id").isNull()).select("row.*")


def _shingle_sets(shingle_words: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = [
        distinct_per_text(*Words(as_bytes(chunk["text"])).shingles(shingle_words))
        for chunk in iter_chunks([docs])
    ]
    shingles, sizes = map(np.concatenate, zip(*parts))
    return shingles, sizes


def _postings(shingle_words: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = _shingle_sets(shingle_words, docs)
    return shingles, lengths_to_parent_indices(sizes)


def _assign_shards(
    shingle_words: int,
    threshold: Fraction,
    n_homes: int,
    schema: pa.Schema,
    docs: pa.Table,
    tallies: np.ndarray,
) -> pa.Table:
    shingles, sizes = _shingle_sets(shingle_words, docs)
    counts, leaders = lookup_hash_counts(shingles, tallies, n_homes)
    offsets = lengths_to_offsets(sizes)
    min_overlap = -(-threshold.numerator * sizes // threshold.denominator)
    n_shared = np.diff(np.flatnonzero(counts > 1).searchsorted(offsets))
    twins_link = threshold.denominator * n_shared >= threshold.numerator * (
        2 * sizes - n_shared
    )

    rows = [
        {"doc_id": doc_id, "n_shingles": size}
        for doc_id, size in zip(docs["doc_id"].to_numpy(), sizes)
    ]
    for doc in np.flatnonzero((sizes > 0) & (n_shared >= min_overlap)):
        span = slice(offsets[doc], offsets[doc + 1])
        prefix = (
            span.start
            + np.lexsort((leaders[span], counts[span]))[
                : sizes[doc] - min_overlap[doc] + 1
            ]
        )
        shards = np.unique(leaders[prefix[counts[prefix] > 1]])
        digest = xxhash.xxh3_128_digest(
            shingles[span][counts[span] > 1], seed=int(sizes[doc])
        )
        rows[doc].update(
            digest=digest,
            twins_link=twins_link[doc],
            leaders=shards,
            text=docs["text"][doc].as_py(),
        )
    return pa.Table.from_pylist(rows, schema)


def _members(distinct: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per set and shard, dropping single-member shards.

    ``share`` is the fraction of a block that the set occupies.
    """
    share = least((col("n_shingles") + _DOCUMENT_WEIGHT) / block_shingles, lit(1)).cast(
        "decimal(9, 8)"
    )
    members = distinct.select(
        "doc_id", "n_shingles", "n_copies", "leaders", share.alias("share")
    )
    members = members.withColumn("leader", explode("leaders"))
    with_totals = with_group_totals(
        members,
        "leader",
        "doc_id",
        n_members=(F.sum, lit(1)),
        n_blocks=(F.sum, "share"),
    )
    return with_totals.filter(col("n_members") > 1).withColumn(
        "n_blocks", _ceil_to_long("n_blocks")
    )


def _find_components_with_link_counts(
    members: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Search all block pairs in each shard and return each linked ``node`` with its ``root`` and ``n_links``."""
    forests = search(
        members.withColumns(
            {"block": _assign_block("n_blocks"), "n_asking": col("n_blocks")}
        )
    )
    degrees = forests.groupBy(col("doc_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    nodes = degrees.join(
        connected_components(forests.select("doc_id", "root")), "node", "left"
    )
    return stage_table(
        nodes.withColumn("root", coalesce("root", "node")), "linked-sets"
    )


def _find_components(
    members: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each linked ``node`` with the ``root`` of its connected component.

    The first pass probes all of a shard's blocks with a single block, which connects most of a near-duplicate
    cluster. The second pass only needs to probe with the sets outside the shard's largest component.
    """
    members = stage_table(members, "shard-members")
    forests = search(
        members.withColumns({"block": _assign_block("n_blocks"), "n_asking": lit(1)})
    )
    roots = connected_components(forests.select("doc_id", "root"))

    multi_block = members.filter(col("n_blocks") > 1).join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    multi_block = multi_block.withColumn("root", coalesce("root", "doc_id"))
    component_sizes = multi_block.groupBy("leader", "root").agg(
        F.sum("share").alias("size")
    )
    shards = component_sizes.groupBy("leader").agg(
        F.max(struct("size", "root"))["root"].alias("largest"),
        _ceil_to_long(F.sum("size") - F.max("size")).alias("n_asking"),
        _ceil_to_long(F.max("size")).alias("n_connected"),
    )
    shards = stage_table(shards.filter(col("n_asking") > 0), "open-shards")
    if shards.isEmpty():
        return _add_root_nodes(roots)
    is_probe = col("root") != col("largest")
    n_probe_blocks = col("n_asking")
    block = when(is_probe, _assign_block("n_asking")).otherwise(
        n_probe_blocks + _assign_block("n_connected")
    )
    block_columns = {"block": block, "n_blocks": n_probe_blocks + col("n_connected")}
    forests = search(
        join_many_to_one(multi_block, shards, ["leader"]).withColumns(block_columns)
    )
    return _add_root_nodes(
        connected_components(roots.union(forests.select("doc_id", "root")))
    )


def _add_root_nodes(nodes: DataFrame) -> DataFrame:
    """Add a row mapping each root to itself.

    Twins that do not link to each other are still connected through any link of their representative node,
    even when that node is a root.
    """
    return nodes.union(
        nodes.select("root").distinct().select(col("root").alias("node"), "root")
    )


def _ceil_to_long(column: Column | str) -> Column:
    return ceil(column).cast("long")


def _assign_block(n_blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _build_shard_forests(
    texts: DataFrame, search: Callable[[pa.Table], pa.Table], members: DataFrame
) -> DataFrame:
    """Build spanning forests by joining each of a shard's first ``n_asking`` blocks to itself and all later blocks."""
    n_pairs = when(col("block") < col("n_asking"), col("n_blocks")).otherwise(
        col("n_asking")
    )
    block_pairs = (
        members.join(texts, "doc_id")
        .withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
        .withColumns(
            {"asking": least("block", "other"), "indexed": greatest("block", "other")}
        )
        .select(
            "leader",
            "asking",
            "indexed",
            "block",
            "doc_id",
            "n_copies",
            "leaders",
            "n_shingles",
            "text",
        )
    )
    return stage_table(
        repartition_and_group(block_pairs, "leader", "asking", "indexed").applyInArrow(
            search, _FOREST_SCHEMA
        ),
        "forests",
    )


def _search_block_pair(
    shingle_words: int, threshold: Fraction, block_pair: pa.Table
) -> pa.Table:
    """Probe the indexed block with every set in the probe (``asking``) block.

    To avoid double counting, a document pair is only counted in its first common shard.
    """
    block_pair = block_pair.sort_by("n_shingles")
    doc_ids, n_copies, block = (
        block_pair[name].to_numpy() for name in ("doc_id", "n_copies", "block")
    )
    leader, probe_block, indexed_block = (
        block_pair[name][0].as_py() for name in ("leader", "asking", "indexed")
    )
    shingles, sizes = _shingle_sets(shingle_words, block_pair)
    sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    earlier_shards = [
        leaders[leaders < leader] for leaders in block_pair["leaders"].to_numpy()
    ]
    probes = np.flatnonzero(block == probe_block)
    indexed = np.flatnonzero(block == indexed_block)
    roots = doc_ids.copy()
    n_links = np.zeros(len(block_pair), np.int64)

    if len(indexed):
        shingle_index = InvertedIndex([sets[doc] for doc in indexed])
        shard_index = InvertedIndex([earlier_shards[doc] for doc in indexed])
        for doc in probes:
            eligible = ~shard_index.holders(earlier_shards[doc]) & (
                (indexed > doc) | (probe_block != indexed_block)
            )
            matches = indexed[shingle_index.similar(sets[doc], threshold, eligible)]
            n_links[matches] += n_copies[doc]
            n_links[doc] += n_copies[matches].sum()
            if (roots[matches] != roots[doc]).any():
                roots_to_merge = np.append(roots[matches], roots[doc])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    linked = n_links > 0
    return pa.table(
        {"doc_id": doc_ids[linked], "root": roots[linked], "n_links": n_links[linked]}
    )
