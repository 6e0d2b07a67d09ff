"""Learns a tree of path templates per host and scores their purity (smoothed bad-page rate).

Numbers and ids are replaced with placeholders by regex. Any other segment becomes a wildcard if
fewer than five pages of its host have it at that depth. Every node with at least five pages is
kept, regardless of host size; pages of pruned nodes are counted in, and scored by, their nearest
kept ancestor. From the root down, sibling branches whose labels do not differ significantly are
merged along with their subtrees, and each purity is smoothed towards that of its parent. Spark
does this level by level, until a subtree is small enough to finish in a single task.
"""

import heapq
import math
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sitebook.operators.joins import skew_aware_join
from sitebook.storage import materialize

WILDCARD = "*"

# Minimum page count for a segment to stay literal and for a node to survive pruning.
_MIN_PAGES = 5

# The parent's purity is weighted as this many labels. A host's root is smoothed towards the prior.
_SMOOTHING = 4
_PRIOR = 0.1

# Branches merge if their bad-page rates are within this many standard errors.
_SIMILARITY_Z_THRESHOLD = 2.0

# A subtree within both limits is scored in one task. They affect work distribution, not results.
_TASK_PATHS = 20_000
_SEGMENTS_PER_TASK = 2_000_000

# Templates are stored on every page, so wider branches are abbreviated to first segment and count.
_MAX_ALTERNATION_WIDTH = 1000

_ID_PATTERN = r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)(?![a-z])"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_BRANCH_KEYS = ["host", "branch"]
_SCORE_COLUMNS = ["host", "path", "template", "purity"]

# Sentinel child key shared by all leaf siblings.
_DEAD_END = 0


def path_shape(path: Column) -> Column:
    """Split a path into segments, normalizing ids and numbers and prepending an empty root."""
    normalized = regexp_replace(
        regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_prepend(regexp_extract_all(normalized, lit("[^/]+"), 0), "")


def score_shapes(shapes: DataFrame) -> DataFrame:
    """Return the ``template`` and ``purity`` of each ``host`` and ``shape``.

    ``shapes`` has one row per host and shape, with its ``segments`` and its ``pages``,
    ``labelled`` and ``bad`` counts.
    """
    pruned = materialize(_prune_paths(shapes))
    paths = pruned.groupBy("host", "path", "segments").agg(*_label_sums())
    scores = materialize(reduce(DataFrame.unionByName, _score_levels(paths)))
    scored = skew_aware_join(
        pruned, scores, ["host", "path"], "inner", spread_by=["shape"]
    )
    template = when(col("template") == "", "/").otherwise(col("template"))
    return scored.select("host", "shape", template.alias("template"), "purity")


def _label_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("labelled", "bad")]


def _smoothed_purity(bad, labelled, prior):
    """Smooth a branch's bad-page rate towards ``prior``. Accepts numbers or columns."""
    return (bad + _SMOOTHING * prior) / (labelled + _SMOOTHING)


def _prune_paths(shapes: DataFrame) -> DataFrame:
    """Truncate each shape's ``segments`` at its deepest kept node and hash them into ``path``."""
    exploded = materialize(_explode_segments(shapes))
    is_kept = (F.sum("pages") >= _MIN_PAGES) | (F.min("depth") == 0)
    kept_nodes = (
        exploded.groupBy("host", "node").agg(is_kept.alias("is_kept")).filter("is_kept")
    )
    exploded = skew_aware_join(
        exploded, kept_nodes, ["host", "node"], "left_semi", spread_by=["shape"]
    )
    segments = sort_array(collect_list(struct("depth", "segment")))["segment"]
    pruned = exploded.groupBy("host", "shape", "labelled", "bad").agg(
        segments.alias("segments")
    )
    return pruned.withColumn("path", xxhash64("segments"))


def _explode_segments(shapes: DataFrame) -> DataFrame:
    """Return one row per segment of each shape, with the hash of its path prefix as ``node``."""
    exploded = shapes.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        posexplode("segments").alias("depth", "segment"),
    )
    keys = ["host", "depth", "segment"]
    literals = exploded.groupBy(*keys).agg(
        (F.sum("pages") >= _MIN_PAGES).alias("is_literal")
    )
    exploded = skew_aware_join(
        exploded, literals.filter("is_literal"), keys, spread_by=["shape"]
    )
    is_literal = col("is_literal") | (col("depth") == 0)
    exploded = exploded.withColumn(
        "segment", when(is_literal, col("segment")).otherwise(WILDCARD)
    )

    depth_window = Window.partitionBy("host", "shape").orderBy("depth")
    prefix_hash = bit_xor(xxhash64("depth", "segment"))
    return exploded.withColumn("node", prefix_hash.over(depth_window)).drop(
        "is_literal"
    )


def _score_levels(paths: DataFrame) -> Iterator[DataFrame]:
    """Score the tree level by level, yielding DataFrames that together cover all paths.

    Each pending path holds its current ``branch``, that branch's ``template`` and ``purity``,
    and its remaining ``segments``.
    """
    initial = {
        "branch": lit(0),
        "template": lit(None).cast("string"),
        "purity": lit(_PRIOR),
    }
    pending = materialize(paths.withColumns(initial))
    n_remaining = size("segments")
    # Exclude the longest path, since descending further would never split it.
    is_large = (count("*") > _TASK_PATHS) | (
        F.sum(n_remaining) - F.max(n_remaining) > _SEGMENTS_PER_TASK
    )
    while True:
        sizes = pending.groupBy(*_BRANCH_KEYS).agg(is_large.alias("is_large"))
        large_branches = materialize(sizes.filter("is_large"))
        if large_branches.isEmpty():
            yield _score_subtrees(pending)
            return
        flagged = skew_aware_join(
            pending, large_branches, _BRANCH_KEYS, spread_by=["path"]
        )
        yield _score_subtrees(flagged.filter(isnull("is_large")))
        next_level = materialize(_descend(flagged.filter("is_large").drop("is_large")))
        yield next_level.filter(n_remaining == 0).select(*_SCORE_COLUMNS)
        pending = next_level.filter(n_remaining > 0)


def _descend(paths: DataFrame) -> DataFrame:
    """Advance every path by one segment, into the merged branch that contains that segment."""
    with_segment = paths.withColumn("segment", col("segments")[0])
    siblings = materialize(
        _with_merge_groups(materialize(_aggregate_siblings(with_segment)))
    )
    group_keys = [*_BRANCH_KEYS, "group"]
    alternatives = collect_list(
        when(col("width") <= _MAX_ALTERNATION_WIDTH, col("segment"))
    )
    first, width = F.min("segment"), count("*")
    name = (
        when(width == 1, first)
        .when(
            width > _MAX_ALTERNATION_WIDTH,
            format_string("(%s|{%s more})", first, width - 1),
        )
        .otherwise(format_string("(%s)", array_join(sort_array(alternatives), "|")))
    )
    groups = materialize(
        siblings.groupBy(*group_keys).agg(name.alias("name"), *_label_sums())
    )
    groups = groups.select(
        *group_keys, struct("name", "labelled", "bad").alias("merged")
    )

    members = siblings.select(*group_keys, "segment")
    assignments = skew_aware_join(
        members, groups, group_keys, "inner", spread_by=["segment"]
    )
    joined = skew_aware_join(
        with_segment,
        materialize(assignments),
        [*_BRANCH_KEYS, "segment"],
        "inner",
        spread_by=["path"],
    )
    updates = {
        "branch": xxhash64("branch", "group"),
        "segments": F.slice("segments", 2, size("segments")),
        "template": concat_ws("/", "template", "merged.name"),
        "purity": _smoothed_purity(
            col("merged.bad"), col("merged.labelled"), col("purity")
        ),
    }
    return joined.withColumns(updates).select(*paths.columns)


def _aggregate_siblings(paths: DataFrame) -> DataFrame:
    """Aggregate label counts and shared child keys (``onward``) per branch and ``segment``.

    Child segments under exactly the same siblings collapse into one key, a hash of those siblings.
    """
    edges = paths.groupBy(*_BRANCH_KEYS, "segment", get("segments", 1).alias("next"))
    edges = materialize(edges.agg(*_label_sums()))
    join_keys = [*_BRANCH_KEYS, "next"]
    child_key = when(count("next") > 1, bit_xor(xxhash64("segment")))
    shared_children = (
        edges.groupBy(*join_keys).agg(child_key.alias("way")).filter(isnotnull("way"))
    )
    edges = skew_aware_join(edges, shared_children, join_keys, spread_by=["segment"])
    leaf_case = when(count("next") == 0, array(lit(_DEAD_END).cast("long")))
    child_keys = leaf_case.otherwise(sort_array(collect_set("way")))
    return edges.groupBy(*_BRANCH_KEYS, "segment").agg(
        *_label_sums(), child_keys.alias("onward")
    )


def _with_merge_groups(siblings: DataFrame) -> DataFrame:
    """Add each sibling's merge ``group`` and, for mergeable siblings, the group's ``width``.

    The children of a hot parent stay distributed across tasks. Only their equivalence classes
    (``kind``) are shuffled to a single task.
    """
    siblings = siblings.withColumn("kind", xxhash64("labelled", "bad", "onward"))
    mergeable = siblings.filter((col("labelled") > 0) & (size("onward") > 0))
    classes = mergeable.groupBy(*_BRANCH_KEYS, "kind", "labelled", "bad", "onward").agg(
        F.min("segment").alias("first"), count("*").alias("width")
    )
    class_keys = [*_BRANCH_KEYS, "kind"]

    def merge_classes(table: pa.Table) -> pa.Table:
        records = list(
            map(
                _SiblingClass,
                *(table[field].to_pylist() for field in _SiblingClass._fields),
            )
        )
        group_ids = [None] * len(records)
        widths = [None] * len(records)
        for group in _merge_similar(records):
            width = sum(records[i].width for i in group)
            for i in group:
                group_ids[i], widths[i] = records[group[0]].first, width
        return (
            table.select(class_keys)
            .append_column("group", [group_ids])
            .append_column("width", [widths])
        )

    schema = classes.select(
        *class_keys, col("first").alias("group"), "width"
    ).schema.toNullable()
    merged = materialize(
        classes.groupBy(*_BRANCH_KEYS).applyInArrow(merge_classes, schema)
    )
    grouped = skew_aware_join(
        siblings.drop("onward"), merged, class_keys, spread_by=["segment"]
    )
    return grouped.withColumn("group", coalesce("group", "segment"))


def _score_subtrees(paths: DataFrame) -> DataFrame:
    """Score each branch's entire subtree within a single task."""
    subtree = collect_list(struct("path", "segments", "labelled", "bad")).alias("below")
    trees = paths.groupBy(*_BRANCH_KEYS, col("template").alias("above"), "purity").agg(
        subtree
    )
    score_type = pa.struct(
        {"ends": pa.list_(pa.int64()), "rest": pa.string(), "purity": pa.float64()}
    )

    @arrow_udf("array<struct<ends array<long>, rest string, purity double>>")
    def merge_branches(subtrees: pa.Array, priors: pa.Array) -> pa.Array:
        scores = (
            _score_tree(tree.as_py(), prior.as_py())
            for tree, prior in zip(subtrees, priors)
        )
        return pa.array(list(map(list, scores)), pa.list_(score_type))

    scored = trees.withColumn("below", merge_branches("below", "purity"))
    scored = scored.select("host", "above", inline("below"))
    scored = scored.withColumn("template", concat_ws("/", "above", "rest"))
    return scored.withColumn("path", explode("ends")).select(*_SCORE_COLUMNS)


def _score_tree(
    paths: list[dict], prior: float
) -> Iterator[tuple[list[int], str, float]]:
    """Yield the ids of the paths that end at each branch, with its template and purity."""
    names = []
    stack = [(*branch, 0, prior) for branch in _split_branches(paths, 0)]
    while stack:
        name, branch_paths, depth, prior = stack.pop()
        names[depth:] = [name]
        labelled, bad = _labels(branch_paths)
        purity = _smoothed_purity(bad, labelled, prior)
        if terminal_ids := [
            path["path"] for path in branch_paths if len(path["segments"]) == depth + 1
        ]:
            yield terminal_ids, "/".join(names), purity
        deeper_paths = [
            path for path in branch_paths if len(path["segments"]) > depth + 1
        ]
        stack += [
            (*branch, depth + 1, purity)
            for branch in _split_branches(deeper_paths, depth + 1)
        ]


def _labels(paths: list[dict]) -> tuple[int, int]:
    return sum(path["labelled"] for path in paths), sum(path["bad"] for path in paths)


def _split_branches(paths: list[dict], depth: int) -> Iterator[tuple[str, list[dict]]]:
    """Merge similar segments at ``depth`` into branches and yield each branch's name and paths."""
    paths_by_segment = defaultdict(list)
    children_by_segment = defaultdict(set)
    for path in paths:
        segment, *next_segments = path["segments"][depth : depth + 2]
        paths_by_segment[segment].append(path)
        children_by_segment[segment].update(next_segments)

    parent_counts = Counter(
        child for children in children_by_segment.values() for child in children
    )
    classes = defaultdict(list)
    for segment, children in children_by_segment.items():
        shared = (
            [child for child in children if parent_counts[child] > 1]
            if children
            else [_DEAD_END]
        )
        labelled, bad = _labels(paths_by_segment[segment])
        if labelled and shared:
            classes[labelled, bad, frozenset(shared)].append(segment)
        else:
            yield segment, paths_by_segment[segment]

    members = list(classes.values())
    for group in _merge_similar(
        [
            _SiblingClass(*key, min(siblings), len(siblings))
            for key, siblings in classes.items()
        ]
    ):
        segments = sorted(segment for i in group for segment in members[i])
        yield _branch_name(segments), [
            path for segment in segments for path in paths_by_segment[segment]
        ]


def _branch_name(segments: list[str]) -> str:
    if len(segments) > _MAX_ALTERNATION_WIDTH:
        return f"({segments[0]}|{{{len(segments) - 1} more}})"
    return segments[0] if len(segments) == 1 else f"({'|'.join(segments)})"


class _SiblingClass(NamedTuple):
    """An equivalence class of siblings with the same label counts and child keys (``onward``).

    ``first`` is the smallest segment in the class and ``width`` is the number of siblings.
    """

    labelled: int
    bad: int
    onward: frozenset | list
    first: str
    width: int

    def resembles(self, labelled: int, bad: int) -> bool:
        """Return whether one sibling is similar to the given counts, by a two-proportion z-test."""
        pooled_rate = (self.bad + bad) / (self.labelled + labelled)
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / self.labelled + 1 / labelled)
        )
        return (
            abs(self.bad / self.labelled - bad / labelled)
            <= _SIMILARITY_Z_THRESHOLD * std_error
        )


def _merge_similar(classes: list[_SiblingClass]) -> list[list[int]]:
    """Greedily cluster labelled siblings and return the groups as indices into ``classes``.

    In ascending order of bad-page rate, a sibling joins the most recent similar group with which
    it shares a child key, or starts a new one. Joining moves the group's rate towards its own, so
    the rest of its class can be added at the same time.
    """
    groups = []
    label_counts = []
    groups_by_child = defaultdict(list)
    seen = set()
    sort_keys = [(sibling.bad / sibling.labelled, sibling.first) for sibling in classes]
    for i in sorted(range(len(classes)), key=sort_keys.__getitem__):
        sibling = classes[i]
        candidates = heapq.merge(
            *(reversed(groups_by_child[child]) for child in sibling.onward),
            reverse=True,
        )
        target = next(
            (group for group in candidates if sibling.resembles(*label_counts[group])),
            len(groups),
        )
        if target == len(groups):
            groups.append([])
            label_counts.append((0, 0))
        groups[target].append(i)
        labelled, bad = label_counts[target]
        label_counts[target] = (
            labelled + sibling.width * sibling.labelled,
            bad + sibling.width * sibling.bad,
        )
        for child in sibling.onward:
            if (child, target) not in seen:
                seen.add((child, target))
                insort(groups_by_child[child], target)
    return groups
