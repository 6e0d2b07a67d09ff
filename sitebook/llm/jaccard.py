"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune sets that have too many shingles found in no other set.
3. Sort the remaining shingles globally, rarest first. Shingles that occur in exactly the same
   sets are merged into one weighted item, so a shared passage is one step in a prefix tree path.
4. Apply prefix filtering: two similar sets must share an item in their prefixes. Each item
   belongs to a group, and each set is assigned to the groups of its prefix items. Large groups
   are split into tiles of bounded size.
5. Join each tile using a prefix tree (see ``prefix_tree``). The output is a link count and one
   spanning forest edge per set, never the matching pairs.
6. If only clusters are needed, join a few tiles per group first, then skip pairs within the
   largest component found, so a cluster of near-duplicates takes linear work.

No candidates are dropped by caps or sampling. Shingles are identified by 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sitebook.llm.expressions import pack_row, unpack_row
from sitebook.llm.prefix_tree import OrderedSets, find_similar_sets
from sitebook.llm.shingles import shingle_set, shingle_summary
from sitebook.operators.graphs import connected_components
from sitebook.operators.joins import (
    skew_aware_join,
    prefilter_by_keys,
    estimate_salt_buckets,
    exclude_keys,
)
from sitebook.operators.rows import first_per_group
from sitebook.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Approximate maximum number of sets on each side of a tile; fewer if the sets have many items.
SETS_PER_BLOCK = 256
_ITEMS_PER_BLOCK = 100_000

# The prefilter searches margin * (1 - threshold) of the hash space for unshared shingles.
_PREFILTER_MARGIN = 1.7

# The prefilter can use truncated hashes: a collision can only cause it to keep an extra set.
_PREFILTER_MASK = 2**48 - 1

_TILE_KEYS = ("group", "stored_block", "probing_block")


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_sets: int = SETS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents, returning ``n_shingles``, ``component_id`` and ``n_links`` per ``doc_id``.

    Two documents are linked if their Jaccard similarity is at least ``similarity``.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` counts direct
    matches, including exact duplicates. A ``text`` that is null or has no words matches nothing.
    Rows are deduplicated by id, keeping the first text in code point order. Rows with a null id
    match nothing and have no component. Other columns are ignored.

    Counting links is quadratic in the number of distinct near-duplicates in a cluster. Disabling
    ``count_links`` yields the same clusters but omits ``n_links``.
    """
    texts = _deduplicate_by_id(documents.select("doc_id", "text"))
    return _cluster_texts(texts, shingle_words, similarity, block_sets, count_links)


def deduplicate_by_similarity(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep one row for each component's minimum id, plus rows with a null id, all unchanged."""
    documents = _deduplicate_by_id(documents)
    texts = documents.select("doc_id", "text")
    clusters = _cluster_texts(
        texts, shingle_words, similarity, SETS_PER_BLOCK, count_links=False
    )
    duplicate_ids = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return exclude_keys(documents, materialize(duplicate_ids), "doc_id")


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    duplicate_ids = (
        documents.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return documents
    packed = pack_row(documents, doc_id=col("doc_id"), text=col("text")).dropna(
        subset="doc_id"
    )
    order_by = [asc_nulls_last("text"), col("row").cast("string")]
    deduplicated = unpack_row(first_per_group(packed, ["doc_id"], order_by, 1, "place"))
    return materialize(deduplicated.union(documents.filter(isnull("doc_id"))))


def _cluster_texts(
    texts: DataFrame,
    shingle_words: int,
    similarity: float,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word at least, and the similarity must be in (0, 1]"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    members = _group_identical_sets(texts, shingle_words)
    is_representative = col("doc_id") == col("set_id")
    sets = members.filter(is_representative).select("set_id", "size", "copies")
    # Materialize the duplicate ids so the broadcast check sees their actual size.
    duplicate_ids = materialize(
        members.filter(~is_representative).select(col("doc_id").alias("set_id"))
    )
    texts = texts.dropna(subset="doc_id").withColumnRenamed("doc_id", "set_id")

    candidates = materialize(
        _prefilter_sets(
            sets, exclude_keys(texts, duplicate_ids, "set_id"), shingle_words, threshold
        )
    )
    candidate_texts = prefilter_by_keys(texts, candidates, "set_id").join(
        candidates, "set_id", "left_semi"
    )
    shingled = materialize(
        candidate_texts.select(
            "set_id", shingle_set("text", shingle_words).alias("shingles")
        )
    )
    paths = materialize(_build_ordered_paths(shingled, candidates, threshold))
    grouped = _assign_blocks(paths, block_sets)
    if count_links:
        components = _components_with_link_counts(grouped, threshold)
    else:
        components = _components_with_pruning(grouped, threshold, block_sets)

    n_links = zeroifnull(col("copies") - 1) + zeroifnull("links")
    return skew_aware_join(members, components, "set_id", spread_by=["doc_id"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "set_id", "doc_id").alias("component_id"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def _group_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``size`` per ``doc_id``, plus ``set_id`` and ``copies`` for matchable documents."""
    summaries = texts.select(
        "doc_id", shingle_summary("text", shingle_words).alias("set")
    )
    is_matchable = col("doc_id").isNotNull() & (col("set.size") > 0)
    digest = when(is_matchable, col("set.digest")).alias("digest")
    summaries = materialize(summaries.select("doc_id", "set.size", digest))
    sets = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    members = skew_aware_join(summaries, sets, "digest", spread_by=["doc_id"])
    return materialize(members.drop("digest"))


def _can_reach_threshold(num_missing: Column, threshold: Fraction) -> Column:
    """Check whether a set can still match another that lacks ``num_missing`` of its shingles."""
    return threshold.denominator * (
        col("size") - num_missing
    ) >= threshold.numerator * col("size")


def _prefilter_sets(
    sets: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Drop sets that provably have too many unshared shingles to reach the threshold.

    All sets are sampled from the same hash range, so a shingle that occurs once in the sample is
    globally unique. The sample is enough to rule out most sets in a corpus.
    """
    sampled_shingles = shingle_set(
        "text", shingle_words, _PREFILTER_MARGIN * float(1 - threshold)
    )
    postings = texts.select("set_id", explode(sampled_shingles).alias("shingle"))
    frequencies = postings.groupBy(col("shingle").bitwiseAND(_PREFILTER_MASK)).agg(
        F.min("set_id").alias("set_id"), count("*").alias("holders")
    )
    unshared_counts = (
        frequencies.filter("holders = 1").groupBy("set_id").agg(count("*").alias("own"))
    )
    sets_with_counts = sets.join(unshared_counts, "set_id", "left")
    return sets_with_counts.filter(
        _can_reach_threshold(zeroifnull("own"), threshold)
    ).drop("own")


def _build_ordered_paths(
    shingled: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Collect each set's shared ``items`` in global order, and the ``groups`` of its prefix items.

    An item's ``name`` is a hash of the ids of the sets containing it, and its ``group`` is their
    minimum. Near-duplicates therefore fall into a few groups, however many items they share.
    """
    items = _build_weighted_items(shingled)
    suffix_window = Window.partitionBy("set_id").orderBy(desc("holders"), desc("name"))
    num_preceding = col("size") - F.sum("weight").over(suffix_window)
    items = items.join(sets, "set_id").withColumn(
        "may_lead", _can_reach_threshold(num_preceding, threshold)
    )
    paths = items.groupBy("set_id", "size", "copies").agg(
        sort_array(collect_list(struct("holders", "name", "group", "weight"))).alias(
            "items"
        ),
        collect_set(when(col("may_lead"), col("group"))).alias("groups"),
    )
    return paths.filter(size("groups") > 0)


def _build_weighted_items(shingled: DataFrame) -> DataFrame:
    """Return ``holders``, ``name``, ``group`` and ``weight`` for each item of each ``set_id``.

    A set contains either all of an item's shingles or none, so the weight is computed once per
    item and any one of its shingles can serve as the join key back to the sets.
    """
    # The aggregation and join reuse one shuffle only if Spark adds no null filter to either side.
    postings = shingled.select("set_id", explode("shingles").alias("shingle"))
    postings = postings.filter(isnotnull("set_id") & isnotnull("shingle"))
    salt_buckets = estimate_salt_buckets(postings, ["shingle"])
    is_hot_key = lit(False) if salt_buckets is None else salt_buckets > 1
    skewed = postings.filter(is_hot_key)
    non_skewed = postings.filter(~is_hot_key).repartition("shingle")

    shared = _shared_shingles(non_skewed).union(_shared_shingles(skewed))
    items = shared.groupBy("holders", "name", "group").agg(
        count("*").alias("weight"), F.min("shingle").alias("shingle")
    )
    skewed_items = skew_aware_join(
        skewed, items, "shingle", "inner", spread_by=["set_id"]
    )
    # Force a sort-merge join: Spark estimates the postings' size from their compressed files and
    # might otherwise broadcast them.
    non_skewed_items = non_skewed.join(items.hint("shuffle_merge"), "shingle")
    return non_skewed_items.unionByName(skewed_items).drop("shingle")


def _shared_shingles(postings: DataFrame) -> DataFrame:
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("set_id")).alias("name"),
        F.min("set_id").alias("group"),
    )
    return frequencies.filter("holders > 1")


def _assign_blocks(paths: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition each multi-set ``group``, adding a ``block`` index and a ``blocks`` count."""
    members = paths.withColumn("group", explode("groups")).drop("groups")
    groups = _count_sets_and_entries(members, "group").filter("sets > 1")
    num_blocks = _required_blocks(col("sets"), col("entries"), block_sets).alias(
        "blocks"
    )
    members = skew_aware_join(
        members,
        groups.select("group", num_blocks),
        "group",
        "inner",
        spread_by=["set_id"],
    )
    return members.withColumn("block", pmod(F.hash("set_id"), col("blocks")))


def _count_sets_and_entries(members: DataFrame, *keys: str) -> DataFrame:
    num_entries = F.sum(size("items")).alias("entries")
    return members.groupBy(*keys).agg(count("*").alias("sets"), num_entries)


def _required_blocks(num_sets: Column, num_entries: Column, block_sets: int) -> Column:
    return ceil(greatest(num_sets / block_sets, num_entries / _ITEMS_PER_BLOCK)).cast(
        "int"
    )


def _components_with_link_counts(grouped: DataFrame, threshold: Fraction) -> DataFrame:
    """Join every tile and return ``component`` and ``links`` for each linked ``set_id``."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    matches = materialize(_join_tiles(_build_tiles(grouped, all_blocks), threshold))
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    return _resolve_components(matches).join(link_counts, "set_id")


def _components_with_pruning(
    grouped: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return the ``component`` of each linked ``set_id``, skipping tiles that cannot change it.

    The first pass joins each block with itself and its two neighbours in a ring, which fully
    resolves groups of up to three blocks.
    """
    ring = [pmod(col("block") + offset, col("blocks")) for offset in (-1, 0, 1)]
    matches = materialize(
        _join_tiles(_build_tiles(grouped, array_distinct(array(*ring))), threshold)
    )
    components = materialize(_resolve_components(matches))
    unresolved = grouped.filter(col("blocks") > len(ring)).join(
        components, "set_id", "left"
    )
    unresolved = materialize(
        unresolved.withColumn("component", coalesce("component", "set_id"))
    )
    if unresolved.isEmpty():
        return components
    extra_matches = materialize(
        _join_tiles(_build_non_core_tiles(unresolved, block_sets), threshold)
    )
    return (
        components
        if extra_matches.isEmpty()
        else _resolve_components(matches.union(extra_matches))
    )


def _build_non_core_tiles(members: DataFrame, block_sets: int) -> DataFrame:
    """Build each group's tiles, skipping pairs within its core (largest ``component`` so far)."""
    groups = (
        _count_sets_and_entries(members, "group", "component")
        .groupBy("group")
        .agg(
            F.max(struct("sets", "entries", "component")).alias("core"),
            *(F.sum(metric).alias(metric) for metric in ("sets", "entries")),
        )
    )
    core = col("core")
    non_core_counts = (col(metric) - core[metric] for metric in ("sets", "entries"))
    groups = groups.select(
        "group",
        core["component"].alias("core"),
        _required_blocks(core["sets"], core["entries"], block_sets).alias(
            "core_blocks"
        ),
        _required_blocks(*non_core_counts, block_sets).alias("loose_blocks"),
    )
    members = skew_aware_join(
        members,
        groups.filter("loose_blocks > 0"),
        "group",
        "inner",
        spread_by=["set_id"],
    )

    # Non-core blocks are numbered first. Core blocks are paired only with non-core blocks.
    in_core = col("component") == core
    set_hash = F.hash("set_id")
    non_core_blocks = col("loose_blocks")
    core_blocks = col("core_blocks")
    block = when(in_core, non_core_blocks + pmod(set_hash, core_blocks))
    members = members.withColumn(
        "block", block.otherwise(pmod(set_hash, non_core_blocks))
    )
    num_paired_blocks = non_core_blocks + when(in_core, 0).otherwise(core_blocks)
    return _build_tiles(members, sequence(lit(0), num_paired_blocks - 1))


def _build_tiles(members: DataFrame, other_blocks: Column) -> DataFrame:
    """Replicate each set to every tile that pairs its block with one of ``other_blocks``."""
    return members.withColumn("other", explode(other_blocks)).select(
        "group",
        least("block", "other").alias("stored_block"),
        greatest("block", "other").alias("probing_block"),
        *("block", "set_id", "size", "copies", "items"),
    )


def _resolve_components(matches: DataFrame) -> DataFrame:
    edges = matches.select(col("set_id").alias("a"), col("root").alias("b"))
    return connected_components(edges).select(col("node").alias("set_id"), "component")


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Run the similarity join, returning one row per tile and linked ``set_id``.

    ``links`` counts matching documents, and ``root`` is the set's root in the spanning forest.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        group, stored_block, probing_block = (
            tile[name][0].as_py() for name in _TILE_KEYS
        )
        sets, groups = _shared_items(tile)
        blocks = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        build_side, probe_side = (
            np.flatnonzero(blocks == block) for block in (stored_block, probing_block)
        )
        links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for probe, matches in find_similar_sets(
            sets, build_side, probe_side, groups == group, threshold
        ):
            if stored_block == probing_block:
                matches = matches[matches < probe]
            links[probe] += copies[matches].sum()
            links[matches] += copies[probe]
            is_matched_root = np.zeros(len(tile), bool)
            is_matched_root[roots[matches]] = True
            roots[is_matched_root[roots]] = roots[probe]
        ids = tile["set_id"]
        return pa.table(
            {"set_id": ids, "root": ids.take(roots), "links": links}
        ).filter(links > 0)

    id_type = tiles.schema["set_id"].dataType.simpleString()
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        join_tile, f"set_id {id_type}, root {id_type}, links long"
    )


def _shared_items(tile: pa.Table) -> tuple[OrderedSets, np.ndarray]:
    """Return a tile's sets, restricted to items shared within the tile, and each item's group."""
    item_lists = tile["items"].combine_chunks()
    frequencies, hashes, groups, weights = (
        np.asarray(field) for field in item_lists.flatten().flatten()
    )
    _, first_index, inverse, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(counts > 1)
    shared = shared[np.argsort(frequencies[first_index[shared]], kind="stable")]
    item_ids = np.full(len(first_index), -1)
    item_ids[shared] = np.arange(len(shared))
    is_shared = item_ids[inverse] >= 0
    set_indices = item_lists.value_parent_indices().to_numpy()[is_shared]
    sizes = tile["size"].to_numpy()
    sets = OrderedSets(
        set_indices, item_ids[inverse][is_shared], weights[first_index[shared]], sizes
    )
    return sets, groups[first_index[shared]]
