"""Mixing sources to target weights, with each source's word budget met by subset-sum fitting.

Each source first contributes as many full passes as its target allows. The remainder depends only on its histogram
of document lengths. Most of it is filled by stratified sampling, which preserves the length distribution, and a
bounded knapsack then fits the rest to the word. Seeded hashes select the documents of each length.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
)

from spendlens.functions.literals import literal, literal_list
from spendlens.llm.core.rows import ROW_KEY_FIELD, build_row_key, replicate_documents
from spendlens.llm.core.staging import StagingArea, keep
from spendlens.llm.core.tasks import Columns, map_groups, map_slices
from spendlens.llm.core.words import split_words
from spendlens.operators.frames import summarise
from spendlens.operators.ranking import with_row_number
from spendlens.operators.sizing import get_shuffle_partitions

# Adds the column ``weight`` to a table with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Stratified sampling reserves this many words for the knapsack, or this many times the longest document if larger.
_KNAPSACK_WORDS = 2**14
_KNAPSACK_DOCUMENTS = 2
_SPARE_LOT_BITS = 3
# Weights are summed as decimals so that the targets do not depend on summation order.
_WEIGHT_TYPE = "decimal(33,15)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The key None matches documents with a null source."""
    weight = lit(float(default))
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, with the null source last."""
    weight = expr(
        f"array({literal_list(map(float, weights))})[(turn - 1) % {len(weights)}]"
    )
    return lambda sources: with_row_number(
        sources, [], [asc_nulls_last("source")], "turn"
    ).withColumn("weight", weight)


def closest_subset(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` items of each positive length to select for the total closest to ``budget``.

    Ties go to the lower total. This is a bounded knapsack with binary splitting: each count is split into bundles of
    1, 2, 4 and so on, and each total stores a backpointer to the bundle that first reached it. Totals above twice the
    budget are ignored, as they are worse than selecting nothing.
    """
    limit, bundles = 2 * budget, []
    for length_index, remaining in enumerate(
        np.minimum(counts, limit // lengths).tolist()
    ):
        size = 1
        while remaining:
            bundles.append((length_index, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = 2 * size
    rng.shuffle(bundles)

    reachable = np.arange(limit + 1) == 0
    backpointers = np.zeros(limit + 1, np.int32)
    for bundle_index, (length_index, size) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = lengths[length_index] * size
        new_totals = (
            np.flatnonzero(reachable[: limit + 1 - weight] & ~reachable[weight:])
            + weight
        )
        reachable[new_totals], backpointers[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected_counts = np.zeros(len(counts), np.int64)
    while total:
        length_index, size = bundles[backpointers[total]]
        selected_counts[length_index] += size
        total -= lengths[length_index] * size
    return selected_counts


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to sample for ``budget`` words. Lengths must be positive and ascending."""
    rng = np.random.default_rng(seed)
    reserved_words = max(_KNAPSACK_WORDS, _KNAPSACK_DOCUMENTS * int(lengths[-1]))
    fraction = max(0, budget - reserved_words) / int(lengths @ counts)
    # Rounding the cumulative count keeps the error in sampled words below the length of the longest document.
    stratified_counts = np.diff(
        np.floor(np.cumsum(counts) * fraction + rng.random()).astype(np.int64),
        prepend=0,
    )
    return stratified_counts + closest_subset(
        lengths,
        counts - stratified_counts,
        budget - int(lengths @ stratified_counts),
        rng,
    )


def _compute_quotas(histogram: pa.Table, seed: int) -> Columns:
    """Compute one source's number of full ``passes`` and of ``extra`` documents of each size."""
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    passes, remainder = divmod(
        round(histogram["target"][0].as_py()), int(lengths @ counts)
    )
    return {
        "origin": histogram["origin"],
        "size": lengths,
        "passes": np.full(len(lengths), passes),
        "extra": fit_budget(lengths, counts, remainder, seed),
    }


def _solve_water_level(sources: DataFrame, share: float) -> float:
    """Solve for the water-filling level: the words per unit of weight that each source below its ceiling contributes.

    Each iteration redistributes the budget left by capped sources, which can only raise the level and cap more sources.
    """
    level = 0.0
    while True:
        is_capped_expr = f"ceiling <= weight * {literal(level)}"
        total_words, capped_words, uncapped_weight = summarise(
            sources,
            words="sum(source_size)",
            given=f"sum(if({is_capped_expr}, ceiling, 0))",
            open_weight=f"double(sum(if({is_capped_expr}, 0, weight)))",
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _compute_source_targets(
    staging: StagingArea,
    bucket_counts: DataFrame,
    weights: WeightFunction,
    share: float,
    max_passes: int,
) -> DataFrame:
    """Return one row per source with its size and target. There may be as many sources as documents."""
    source_sizes = summarise(
        bucket_counts, "origin", source_size="sum(size * documents)"
    ).withColumn("source", col("origin.source"))
    weighted = weights(staging.stage(source_sizes)).selectExpr(
        "origin",
        "source_size",
        f"CAST(greatest(weight, 0) AS {_WEIGHT_TYPE}) AS weight",
        f"{max_passes} * source_size AS ceiling",
    )
    sources = staging.stage(weighted)
    target_expr = f"least(double(ceiling), weight * {literal(_solve_water_level(sources, share))}) AS target"
    return sources.selectExpr("origin", "source_size", target_expr)


def _count_words(docs: pa.RecordBatch) -> Columns:
    return {
        "identity": docs["identity"],
        "origin": docs["origin"],
        "size": split_words(docs["text"]).counts,
    }


def _build_sampling_plan(
    docs: DataFrame, weights: WeightFunction, share: float, max_passes: int, seed: int
) -> DataFrame:
    spark = docs.sparkSession
    origin_field = "origin struct<source: string>"
    # Wrap the source in a struct to get a null-safe join key: null fields in structs compare equal.
    texts = docs.select(
        build_row_key("text", "source"),
        expr("struct(string(source) AS source) AS origin"),
        "text",
    )
    # Bucket the documents of each source and size by the high bits of their seeded hash, to avoid skew on a hot size.
    bucket_bits = get_shuffle_partitions(spark).bit_length() + _SPARE_LOT_BITS
    doc_sizes = (
        keep(
            map_slices(
                texts, _count_words, f"{ROW_KEY_FIELD}, {origin_field}, size bigint"
            )
        )
        .withColumn("ticket", xxhash64(lit(seed), "identity"))
        .withColumn("lot", shiftright("ticket", 64 - bucket_bits))
    )
    with StagingArea(spark) as staging:
        bucket_counts = staging.stage(
            summarise(doc_sizes, "origin", "size", "lot", documents="count(*)")
        )
        targets = _compute_source_targets(
            staging, bucket_counts, weights, share, max_passes
        ).hint("merge")
        histogram = staging.stage(
            summarise(bucket_counts, "origin", "size", documents="sum(documents)").join(
                targets, "origin"
            )
        )
        schema = f"{origin_field}, size bigint, passes bigint, extra bigint"
        quotas = map_groups(
            histogram.filter("size > 0"),
            ["origin"],
            partial(_compute_quotas, seed=seed),
            schema,
        )
        size_quotas = histogram.drop("documents").join(
            quotas.hint("merge"), ["origin", "size"], "left"
        )
        preceding_docs_expr = (
            "sum(documents) OVER (PARTITION BY origin, size ORDER BY lot) - documents"
        )
        joined = bucket_counts.join(size_quotas.hint("merge"), ["origin", "size"])
        bucket_quotas = keep(
            joined.withColumn("extra", expr(f"extra - ({preceding_docs_expr})"))
        )
    rank_expr = (
        "row_number() OVER (PARTITION BY origin, size, lot ORDER BY ticket, identity)"
    )
    docs_with_quotas = doc_sizes.join(
        bucket_quotas.hint("merge"), ["origin", "size", "lot"]
    )
    return docs_with_quotas.withColumn(
        "copies", expr(f"coalesce(passes + int({rank_expr} <= extra), 0)")
    )


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix contains. Sizes are word counts, split on ASCII whitespace.

    Documents with a null ``source`` form their own source. Documents with no words are never sampled, nor are those
    from a source whose weight is null or not positive. Duplicate rows count as separate documents. The sample
    depends only on the rows and the seed, not on row order or partitioning.

    Args:
        docs: Documents with a ``source``.
        weights: Assigns each source its weight, to 15 decimal places; see ``named_weights`` and ``cycling_weights``.
        share: Target word count of the mix, as a multiple of the total input word count.
        max_passes: Maximum copies of a document. A source's shortfall is redistributed to the others by weight.
        seed: Random seed for document selection.

    Returns:
        One row per input row, with ``doc_id``, ``size``, its source's ``source_size`` and ``target``, the number of
        words ``taken``, its ``source`` and its number of ``copies``.
    """
    return _build_sampling_plan(docs, weights, share, max_passes, seed).selectExpr(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "origin.source",
        "copies",
    )


def mix_documents(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix that ``plan_mix`` describes, with one row per copy of each document and all its columns."""
    copy_counts = summarise(
        _build_sampling_plan(docs, weights, share, max_passes, seed),
        "identity",
        copies="sum(copies)",
    )
    return replicate_documents(docs, build_row_key("text", "source"), copy_counts)
