"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Under a global shingle ordering, two similar sets must share some tokens within a short prefix of each. Documents
with the same prefix and set size behave identically in every filter, so they are collapsed into one group. Groups
that share too few prefix tokens with all others are pruned, and the remaining candidate pairs go through size,
positional and bitmap filters. Only then are groups expanded into their members, whose full sets are compared.

Shingles are compared by 64-bit hash and whole sets by 128-bit hash. Text is split on ASCII whitespace, with A-Z
lowercased. A text with fewer words than the shingle width has one shingle; a text with no words matches nothing.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from spendlens.llm.core.arrays import to_list_array
from spendlens.llm.core.components import connected_components
from spendlens.llm.core.rows import ROW_KEY_FIELD, build_row_key, replicate_documents
from spendlens.llm.core.staging import StagingArea, keep
from spendlens.llm.core.tasks import Columns, map_slices
from spendlens.llm.shingles import Shingles, estimate_order
from spendlens.operators.frames import first_per_group, union_by_name, summarise
from spendlens.operators.joins import lookup

_GROUPS_PER_SLICE = 256
_SETS_PER_GROUP = 256
_OVERLAP_PER_PREFIX_MATCH = 32
_BITMAP_WORDS = 8


def _arrays_to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays), np.array([len(array) for array in arrays])
    )


def _min_prefix_overlap(size: int, threshold: Fraction) -> int:
    """Return the number of prefix tokens a set must share with a similar set of equal or greater size.

    One would be correct, but long texts often share one by chance. Each extra match extends the prefix by one token.
    """
    return 1 + math.ceil(threshold * size) // _OVERLAP_PER_PREFIX_MATCH


def _get_prefix(tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
    return tokens[
        : len(tokens)
        - math.ceil(threshold * len(tokens))
        + _min_prefix_overlap(len(tokens), threshold)
    ]


def _compute_signatures(
    docs: pa.RecordBatch, width: int, threshold: Fraction, order: Broadcast
) -> Columns:
    sets = Shingles(docs["text"], width).sets(order.value)
    prefixes = [_get_prefix(tokens, threshold) for tokens in sets]
    hashes = [
        xxhash.xxh3_64_intdigest(prefix, seed=len(tokens))
        for prefix, tokens in zip(prefixes, sets, strict=True)
    ]
    return {
        "identity": docs["identity"],
        "set_id": list(map(xxhash.xxh3_128_digest, sets)),
        "size": list(map(len, sets)),
        "group_id": np.array(hashes, np.uint64).view(np.int64),
        "prefix": _arrays_to_list_array(prefixes),
        "needed": [
            _min_prefix_overlap(math.ceil(threshold * len(tokens)), threshold)
            for tokens in sets
        ],
    }


def _build_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap. Hamming distance between bitmaps is at most the size of the sets' symmetric difference."""
    num_bits = 64 * _BITMAP_WORDS
    return np.packbits(np.bincount(tokens % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )


def _build_shingle_sets(docs: pa.RecordBatch, width: int) -> Columns:
    sets = Shingles(docs["text"], width).sets()
    columns = {
        "tokens": _arrays_to_list_array(sets),
        "bitmap": _arrays_to_list_array(list(map(_build_bitmap, sets))),
    }
    return {"set_id": docs["set_id"], "group_id": docs["group_id"], **columns}


def _add_column_suffix(rows: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in rows.columns if name not in join_keys}
    )


class _PrefixJoin:
    """A prefix-filtered similarity self-join and its intermediate DataFrames.

    Attributes:
        documents: Each row's key (``identity``), with the ``set_id`` and ``size`` of its shingle set.
        sets: Each distinct non-empty set, with its ``group_id``, minimum row key (``first``) and ``documents`` count.
        postings: Inverted index of each group's prefix tokens that can be its first match with another set, with each
            token's pivot groups (``leaders``) and the number of salt buckets (``ways``) used to limit skew.
        members: The ``tokens`` and ``bitmap`` of each set whose group appears in ``postings``.
    """

    def __init__(
        self, staging: StagingArea, docs: DataFrame, width: int, threshold: float
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and not above 1")
        self._staging = staging
        self._threshold = Fraction(str(threshold))
        order = staging.spark.sparkContext.broadcast(estimate_order(docs, width))
        texts = docs.select(build_row_key("text"), "text")
        signature_fn = partial(
            _compute_signatures, width=width, threshold=self._threshold, order=order
        )
        schema = f"{ROW_KEY_FIELD}, set_id binary, size bigint, group_id bigint, prefix array<bigint>, needed int"
        signatures = staging.stage(map_slices(texts, signature_fn, schema))
        nonempty = self._in_bounded_groups(signatures.filter("size > 0"))

        self.documents = keep(signatures.select("identity", "set_id", "size"))
        self.sets = staging.stage(
            summarise(
                nonempty,
                "group_id",
                "set_id",
                first="min(identity)",
                documents="count(*)",
            )
        )
        self.postings = self._decisive(self._shared_postings(nonempty))
        staging.release(signatures)

        candidates = self.sets.join(
            self.postings.select("group_id").distinct().hint("merge"), "group_id"
        )
        joined = texts.join(
            candidates.selectExpr("first AS identity", "set_id", "group_id").hint(
                "merge"
            ),
            "identity",
        )
        schema = (
            "set_id binary, group_id bigint, tokens array<bigint>, bitmap array<bigint>"
        )
        deduplicated = first_per_group(joined, ["identity"], "identity").drop(
            "identity"
        )
        self.members = staging.stage(
            map_slices(deduplicated, partial(_build_shingle_sets, width=width), schema)
        )

    def _in_bounded_groups(self, signatures: DataFrame) -> DataFrame:
        """Split groups with too many distinct sets so that no single task has to expand an oversized group."""
        splits = summarise(
            signatures,
            "group_id",
            parts=f"ceil(count(DISTINCT set_id) / {_SETS_PER_GROUP})",
        )
        joined = lookup(
            signatures,
            self._staging.stage(splits.filter("parts > 1")),
            "group_id",
            spread_by="identity",
        )
        return joined.withColumn(
            "group_id", expr("xxhash64(group_id, pmod(xxhash64(set_id), parts))")
        )

    def _shared_postings(self, signatures: DataFrame) -> DataFrame:
        """Return shared-token postings for groups with enough prefix overlap for their smallest possible match."""
        with StagingArea(self._staging.spark) as scratch:
            groups = summarise(
                signatures,
                "group_id",
                "size",
                "needed",
                "prefix",
                mixed="min(set_id) < max(set_id)",
            )
            postings = scratch.stage(groups).selectExpr(
                "* EXCEPT (prefix)", "posexplode(prefix) AS (position, token)"
            )
            tokens = summarise(postings, "token", sets="sum(1 + int(mixed))").filter(
                "sets > 1"
            )
            shared = lookup(
                postings,
                scratch.stage(tokens.select("token")),
                "token",
                "left_semi",
                spread_by="group_id",
            )
            with_counts = shared.selectExpr(
                "*", "count(*) OVER (PARTITION BY group_id) AS found"
            )
            return self._staging.stage(
                with_counts.filter("found >= needed").drop("found", "needed")
            )

    def _decisive(self, shared_postings: DataFrame) -> DataFrame:
        """Deduplicate tokens shared by exactly the same groups, keeping the first. Near-duplicates share dozens."""
        fingerprint = (
            "struct(min(group_id), max(group_id), bit_xor(xxhash64(group_id)))"
        )
        # The group with the earliest position is the closest pivot. Sample a second by hash in case it is an outlier.
        posting = "struct(position, size, group_id)"
        pivots = f"array(min({posting}), min_by({posting}, xxhash64(token, group_id)))"
        stats = summarise(
            shared_postings,
            "token",
            holders=fingerprint,
            leaders=pivots,
            sets="sum(1 + int(mixed))",
        )
        tokens = first_per_group(stats.filter("sets > 1"), ["holders"], "token")
        splits = self._staging.stage(
            tokens.selectExpr(
                "token", "leaders", f"ceil(sets / {_GROUPS_PER_SLICE}) AS ways"
            )
        )
        postings = self._staging.stage(
            lookup(shared_postings, splits, "token", "inner", spread_by="group_id")
        )
        self._staging.release(shared_postings, splits)
        return postings

    def _suffices(self, overlap_expr: str) -> str:
        """Build a SQL predicate that checks, in integer arithmetic, whether the overlap meets the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"{overlap_expr} * {numerator + denominator}L >= (size_a + size_b) * {numerator}L"

    @property
    def _within_reach(self) -> str:
        """Positional filter: overlap cannot exceed the shorter of the suffixes starting at the first common token."""
        return self._suffices("least(size_a - position_a, size_b - position_b)")

    def _filtered_pairs(
        self, postings: DataFrame, members: DataFrame, probes: str, wanted: str
    ) -> DataFrame:
        """Return cell pairs that share a token and pass ``wanted`` and all filters; ``probes`` selects the left side."""
        bitmaps = summarise(
            members, "cell", bitmap="if(count(*) = 1, first(bitmap), NULL)"
        )
        # If the preceding tokens also match, skip the pair here: it is already found at an earlier common token.
        previous = expr("lag(token) OVER (PARTITION BY cell ORDER BY position)")
        enriched = self._staging.stage(
            postings.join(bitmaps.hint("merge"), "cell").withColumn(
                "previous", previous
            )
        )
        left = enriched.filter(probes).withColumn(
            "slice", expr("explode(sequence(0, ways - 1))")
        )
        right = enriched.withColumn("slice", expr("pmod(xxhash64(token, cell), ways)"))
        keys = ["token", "slice"]
        pairs = _add_column_suffix(left, "a", *keys).join(
            _add_column_suffix(right, "b", *keys).hint("merge"), keys
        )

        hamming_distance = " + ".join(
            f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])" for i in range(_BITMAP_WORDS)
        )
        bitmap_filter = self._suffices(
            f"((size_a + size_b - coalesce({hamming_distance}, 0)) div 2)"
        )
        first_match_filter = "(previous_a IS NULL OR NOT previous_a <=> previous_b)"
        candidates = pairs.filter(
            " AND ".join(
                [self._within_reach, first_match_filter, wanted, bitmap_filter]
            )
        )
        return candidates.select("cell_a", "cell_b").distinct()

    def _verified(
        self, pairs: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Expand candidate cell pairs into set pairs (``a``, ``b``) and keep those that meet the threshold."""
        expanded = pairs = self._staging.stage(pairs)
        for side, members in (("a", left), ("b", right)):
            sets = _add_column_suffix(members.select("cell", "set_id", "tokens"), side)
            expanded = lookup(
                expanded,
                sets,
                f"cell_{side}",
                "inner",
                spread_by="cell_a, cell_b",
                sample_from=pairs,
            )
        overlaps = expanded.filter("set_id_a != set_id_b").selectExpr(
            "set_id_a AS a",
            "set_id_b AS b",
            "size(tokens_a) AS size_a",
            "size(tokens_b) AS size_b",
            "size(array_intersect(tokens_a, tokens_b)) AS overlap",
        )
        return overlaps.filter(self._suffices("overlap"))

    def all_links(self) -> DataFrame:
        """Return every pair of distinct sets that meets the threshold. A pair may appear more than once."""
        postings, members = (
            df.withColumnRenamed("group_id", "cell")
            for df in (self.postings, self.members)
        )
        return self._verified(
            self._filtered_pairs(postings, members, "true", "cell_a <= cell_b"),
            members,
            members,
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of every matched ``set_id``, without enumerating all near-duplicate pairs.

        Each group is first compared with the pivots of each of its tokens, which takes linear work and connects
        nearly all similar sets. The full join then runs only between sets that are still in different components.
        """
        labels = connected_components(
            self._staging, self._staging.stage(self._links_to_leaders())
        )
        cross_edges = self._staging.stage(self._links_across(labels))
        if not cross_edges.isEmpty():
            edges = union_by_name(
                [cross_edges, labels.selectExpr("node AS a", "component AS b")]
            )
            labels = connected_components(self._staging, self._staging.stage(edges))
        return labels.withColumnRenamed("node", "set_id")

    def _links_to_leaders(self) -> DataFrame:
        left_columns = "group_id AS cell_a", "size AS size_a", "position AS position_a"
        pivot_pairs = self.postings.selectExpr(
            *left_columns, "inline(leaders) AS (position_b, size_b, cell_b)"
        )
        candidates = pivot_pairs.filter(f"cell_a != cell_b AND {self._within_reach}")
        self_pairs = self.postings.filter("mixed").selectExpr(
            "group_id AS cell_a", "group_id AS cell_b"
        )
        pairs = self_pairs.union(
            candidates.selectExpr("least(cell_a, cell_b)", "greatest(cell_a, cell_b)")
        )
        members = self.members.withColumnRenamed("group_id", "cell")
        return self._verified(
            pairs.distinct(), members, first_per_group(members, ["cell"], "set_id")
        ).select("a", "b")

    def _links_across(self, labels: DataFrame) -> DataFrame:
        """Return all edges between different components. Here a cell is the subset of a group in one component."""
        stage = self._staging.stage
        members = stage(
            self.members.join(
                labels.withColumnRenamed("node", "set_id").hint("merge"),
                "set_id",
                "left",
            )
            .withColumn("component", coalesce("component", "set_id"))
            .withColumn("cell", xxhash64("group_id", "component"))
        )
        cells = members.select("group_id", "component", "cell").distinct()
        postings = stage(
            self.postings.drop("leaders").join(cells.hint("merge"), "group_id")
        )
        counts = summarise(postings, "token", "component", cells="count(*)")
        tokens = summarise(
            counts,
            "token",
            largest="max(struct(cells, component)).component",
            components="count(*)",
        )
        cross_component_tokens = stage(
            tokens.filter("components > 1").drop("components")
        )
        # Probe only with cells outside a token's largest component, to avoid joining that component with itself.
        pairs = self._filtered_pairs(
            lookup(
                postings, cross_component_tokens, "token", "inner", spread_by="cell"
            ),
            members,
            probes="component != largest",
            wanted="(component_b = largest_b OR component_a < component_b)",
        )
        return self._verified(pairs, members, members).select("a", "b")


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, representing each set by its smallest ``doc_id``.

    Returns:
        The unique pairs (``doc_a``, ``doc_b``) with their ``similarity``, and a mapping from each input row's
        ``doc_id`` to the ``representative`` of its set, which is null if the text has no words.
    """
    with StagingArea(docs.sparkSession) as staging:
        prefix_join = _PrefixJoin(staging, docs, shingle_words, threshold)
        edges = prefix_join.all_links()
        for side, other_side in ("ab", "ba"):
            representatives = prefix_join.sets.selectExpr(
                f"set_id AS {side}", f"first AS first_{side}"
            )
            edges = lookup(
                staging.stage(edges),
                representatives,
                side,
                "inner",
                spread_by=other_side,
            )
        ordered_keys = "least(first_a, first_b) AS a", "greatest(first_a, first_b) AS b"
        pairs = edges.selectExpr(
            *ordered_keys, "overlap / (size_a + size_b - overlap) AS similarity"
        ).distinct()
        representatives = prefix_join.sets.selectExpr(
            "set_id", "first.doc_id AS representative"
        )
        membership = lookup(
            prefix_join.documents, representatives, "set_id", spread_by="identity"
        )
        return (
            keep(
                pairs.selectExpr("a.doc_id AS doc_a", "b.doc_id AS doc_b", "similarity")
            ),
            keep(membership.select("identity.doc_id", "representative")),
        )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's ``identity`` and ``size``, with its component's ``first`` row key and ``documents`` count."""
    with StagingArea(docs.sparkSession) as staging:
        prefix_join = _PrefixJoin(staging, docs, shingle_words, threshold)
        labelled = prefix_join.sets.join(
            prefix_join.components().hint("merge"), "set_id", "left"
        )
        duplicates = labelled.filter("component IS NOT NULL OR documents > 1")
        sets = staging.stage(
            duplicates.withColumn("component", coalesce("component", "set_id"))
        )
        component_stats = staging.stage(
            summarise(sets, "component", first="min(first)", documents="sum(documents)")
        )
        assignments = lookup(
            sets.select("set_id", "component"),
            component_stats,
            "component",
            spread_by="set_id",
        )
        assignments = keep(assignments.drop("component"))
    labelled_docs = lookup(
        prefix_join.documents, assignments, "set_id", spread_by="identity"
    )
    return labelled_docs.selectExpr(
        "identity",
        "size",
        "coalesce(first, identity) AS first",
        "coalesce(documents, 1) AS documents",
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components, with an edge wherever Jaccard similarity meets ``threshold``.

    Rows with a null id are matched like any others. A component containing only such rows has a null id.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
        and ``component_size`` (the number of rows in that component).
    """
    return _assign_components(docs, shingle_words, threshold).selectExpr(
        "identity.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "documents AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unmodified row per component, choosing the smallest id. Texts with no words are kept once per id."""
    row_keys = (
        _assign_components(docs, shingle_words, threshold)
        .filter("identity = first")
        .select("identity")
        .distinct()
    )
    return replicate_documents(
        docs, build_row_key("text"), row_keys.withColumn("copies", lit(1))
    )
