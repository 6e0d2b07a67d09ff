"""Mix sources to target weights using Pareto order sampling.

Each document first gets one copy for every time its whole source fits into the source's target.
The remainder is a fixed-size sample: documents are ranked by the odds of a random number divided
by the odds of their inclusion probability, and selected in that order until the target is reached
(Rosén, "On sampling with probability proportional to size", 1997).

This yields a rank cutoff per source that is applied row by row. The cutoff is computed from
histograms of the ranks, so documents are never sorted, regardless of source size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sitebook.llm.expressions import pack_row, unpack_row, word_count
from sitebook.operators.joins import LOOKUP_BROADCAST_LIMIT, skew_aware_join
from sitebook.operators.sequences import count_before, with_running_aggregates
from sitebook.storage import materialize

MAX_COPIES = 3

# Ranks are integers of _RANK_BITS bits; each histogram pass resolves _HISTOGRAM_BITS of them.
_RANK_BITS = 50
_HISTOGRAM_BITS = 10


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    sources = materialize(
        sources.withColumns({"all": lit(0), "last": isnull("source")})
    )
    numbered = with_running_aggregates(
        sources, "all", ["last", "source"], place=count_before()
    )
    weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
    return numbered.select("source", weight.alias("weight"))


def allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    preference: Column | None = None,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` columns to each document.

    Source targets are proportional to weight and capped at ``max_copies`` times the source size,
    with any excess redistributed to the other sources by weight. Each source ends up within half
    a document of its target.

    The random draw depends only on ``doc_id``, size and seed, so it is deterministic and duplicate
    rows are sampled together. A null ``source`` is treated as its own source. Sources without a
    weight and documents of size 0 (such as null text) get no copies. The added columns overwrite
    existing columns of the same name.

    Args:
        weights: ``source`` and ``weight`` columns; weights of duplicate sources are summed.
        size: the document size used for targets. Defaults to the word count of ``text``.
        preference: a positive sampling weight, proportional within a source to the probability of
            an extra copy. Defaults to the log of the size, so short fragments are dropped first.
        share: the size of the mix as a fraction of the total input size.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    packed = pack_row(
        documents,
        # Wrap the join key in a struct, which is never null, so that null sources still match.
        source=struct("source"),
        doc_id=col("doc_id"),
        size=size,
        preference=lit(None) if preference is None else preference,
    )
    sampling_weight = when(col("preference") > 0, col("preference")).otherwise(
        log1p("size")
    )
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "size", lit(seed)), 12) + 0.5
    ) / 2**52
    packed = packed.withColumns(
        {"preference": sampling_weight.cast("double"), "chance": uniform}
    )

    sizes = materialize(packed.select("source", "size", "preference", "chance"))
    sources = _with_cutoffs(sizes, _compute_targets(sizes, weights, share, max_copies))
    ranked = _with_sampling_rank(packed, _with_final_pick_ranks(sizes, sources))
    is_sampled = (col("rank") < col("cutoff")) | (col("rank") == col("closer"))
    copies = col("whole_copies") + when(is_sampled, 1).otherwise(0)
    allocated = ranked.withColumn("copies", when(col("size") > 0, copies).otherwise(0))
    return unpack_row(allocated, "size", "source_size", "target", "copies")


def resample_documents(
    documents: DataFrame, weights: DataFrame, **options
) -> DataFrame:
    """Return one row per copy assigned by ``allocate_copies``, with only the input columns."""
    allocated = allocate_copies(
        documents.withColumn("row", struct("*")), weights, **options
    )
    return unpack_row(allocated.select("row", explode(array_repeat(lit(0), "copies"))))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole_copies`` and a ``sample_size``."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Decimal sums are order-independent, which keeps reruns bit-for-bit identical.
        F.sum((col("size") * col("preference")).cast("decimal(38, 12)"))
        .cast("double")
        .alias("preferred_size"),
    )
    source_weights = weights.groupBy(struct("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize(
        totals.join(source_weights, "source", "left").withColumn("weight", weight)
    )

    max_size = max_copies * col("source_size")
    target = least(max_size, _size_per_weight(sources, share, max_size) * col("weight"))
    whole_copies = zeroifnull(floor(try_divide(target, "source_size"))).cast("int")
    sample_size = target - whole_copies * col("source_size")
    return sources.withColumns(
        {"target": target, "whole_copies": whole_copies, "sample_size": sample_size}
    )


def _size_per_weight(sources: DataFrame, share: float, max_size: Column) -> float:
    """Return the size per unit of weight after redistributing the excess from capped sources."""
    scale = 0.0
    while True:
        is_capped = max_size <= scale * col("weight")
        remaining_size = share * F.sum("source_size") - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)")))
        next_scale = sources.select(
            try_divide(remaining_size, uncapped_weight)
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return scale
        scale = next_scale


def _with_sampling_rank(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the source columns and add a ``rank`` that increases with random odds / inclusion odds.

    The rank is 0 for documents that are certain to be included, and null if nothing is sampled.
    """
    inclusion_prob = try_divide(
        col("sample_size") * col("preference"), "preferred_size"
    )
    odds_against = when(
        inclusion_prob > 0, greatest(1 - inclusion_prob, lit(0.0)) / inclusion_prob
    )
    odds_ratio = col("chance") / (1 - col("chance")) * odds_against
    joined = skew_aware_join(
        df,
        sources,
        "source",
        spread_by=["chance"],
        broadcast_limit=LOOKUP_BROADCAST_LIMIT,
    )
    return joined.withColumn(
        "rank", floor((1 - 1 / (1 + odds_ratio)) * (2**_RANK_BITS - 1))
    )


def _with_cutoffs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``cutoff``, the first rank that overflows each sample, and ``gap``, the unfilled size.

    Each pass moves the cutoff to the histogram bin where the cumulative size exceeds the sample
    size. The next pass subdivides that bin, until it contains a single rank.
    """
    gap = col("sample_size")
    sources = materialize(
        sources.withColumns({"cutoff": lit(0), "gap": gap, "is_open": gap > 0})
    )
    for shift in reversed(range(0, _RANK_BITS, _HISTOGRAM_BITS)):
        bin_index = shiftright(col("rank") - col("cutoff"), shift)
        bins = (
            _with_sampling_rank(sizes, sources)
            .filter(col("is_open") & bin_index.between(0, 2**_HISTOGRAM_BITS - 1))
            .groupBy("source", "gap", bin_index)
            .agg(F.sum("size"), F.min("rank"), F.max("rank"))
            .toDF("source", "gap", "number", "size", "low", "high")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("low")
        ) - col("size")
        bins = bins.select(
            "source", "size", "low", "high", (col("gap") - preceding_size).alias("room")
        )
        joined = sources.join(
            bins.filter("room >= 0 AND room < size"), "source", "left"
        )
        updates = {
            "cutoff": coalesce("low", "cutoff"),
            "gap": coalesce("room", "gap"),
            "is_open": col("low") < col("high"),
        }
        sources = materialize(joined.withColumns(updates).select(sources.columns))
        if sources.filter("is_open").isEmpty():
            break
    return sources


def _with_final_pick_ranks(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``closer``, the rank of the final document picked for each sample.

    The document at the cutoff may be far too long, so pick the unsampled document that brings the
    sample closest to its target size. Nothing is picked if no document reduces the error.
    """

    def with_best_fit(candidates: DataFrame) -> DataFrame:
        error = F.abs(col("size") - col("gap"))
        best_rank = F.min(struct(error, "rank"))["rank"].alias("closer")
        final_picks = (
            candidates.filter(error < col("gap")).groupBy("source").agg(best_rank)
        )
        return materialize(sources.join(final_picks, "source", "left"))

    initial_picks = with_best_fit(
        _with_sampling_rank(sizes, sources).filter("rank >= cutoff")
    )
    # Duplicate rows are sampled together, so re-evaluate the pick using their combined size.
    shortlist = _with_sampling_rank(sizes, initial_picks).filter(
        "rank IN (cutoff, closer)"
    )
    return with_best_fit(
        shortlist.groupBy("source", "gap", "rank").agg(F.sum("size").alias("size"))
    )
