"""Bitmap pre-filters that find candidate duplicates and join matches without shuffling the remaining rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from spendlens.functions.literals import literal_list
from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.sizing import broadcast_capacity, is_large, estimate_task_count
from spendlens.sources.scratch import materialize

_DIGEST_BITS = 40
_SAMPLE_FRACTION = 0.001
_MAX_HOT_KEYS = 256


def _key_digest_sql(key: str) -> str:
    return f"shiftrightunsigned(xxhash64({key}), {64 - _DIGEST_BITS})"


def _bitmap_word_count(df: DataFrame) -> int:
    """Return the bitmap size in 64-bit words, or 0 if ``df`` is too small to justify the extra pass."""
    return broadcast_capacity(df.sparkSession, columns=2) if is_large(df) else 0


def _split_by_bitmap(
    df: DataFrame, key: str, digests: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (misses, hits) by probing a bitmap of ``digests`` with the hash of ``key``."""

    def build_probe_sql(digest: str) -> tuple[str, str]:
        return (
            f"pmod(shiftright({digest}, 6), {num_words})",
            f"shiftleft(1L, int({digest} & 63))",
        )

    word_index, bit_mask = build_probe_sql("digest")
    bitmap = materialize(
        summarise(digests, f"{word_index} AS _word", _bits=f"bit_or({bit_mask})")
    )
    # Spark would infer this filter for only one of the two joins, which would prevent broadcast reuse.
    broadcast_bitmap = broadcast(
        bitmap.filter("_word IS NOT NULL AND _bits IS NOT NULL")
    )
    word_index, bit_mask = build_probe_sql(_key_digest_sql(key))
    is_set = expr(f"_word = {word_index} AND _bits & {bit_mask} != 0")
    return df.join(broadcast_bitmap, is_set, "left_anti"), df.join(
        broadcast_bitmap, is_set, "left_semi"
    )


def _find_duplicate_digests(df: DataFrame, key: str) -> DataFrame:
    """Return each key ``digest`` that occurs more than once.

    The partition count is explicit because Spark sizes tasks by shuffle bytes and would assign each enough digests
    to spill the aggregation. Hot keys would cause skew, so they are detected as duplicates in a sample and excluded
    from the full count.
    """
    digests = df.selectExpr(f"{_key_digest_sql(key)} AS digest")

    def find_duplicates(subset: DataFrame) -> DataFrame:
        return summarise(subset, "digest", records="count(*)").filter("records > 1")

    most_frequent = (
        find_duplicates(digests.sample(_SAMPLE_FRACTION, seed=0))
        .orderBy(desc("records"))
        .take(_MAX_HOT_KEYS)
    )
    if not (hot_digests := literal_list(row.digest for row in most_frequent)):
        return find_duplicates(digests.repartition(estimate_task_count(df), "digest"))
    duplicates = find_duplicates(
        digests.filter(f"digest NOT IN ({hot_digests})").repartition(
            estimate_task_count(df), "digest"
        )
    )
    return union_by_name(
        [
            duplicates,
            df.sparkSession.sql(f"SELECT explode(array({hot_digests})) AS digest"),
        ]
    )


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (rows with a definitely unique ``key``, candidate duplicates).

    Only key hashes are shuffled. Duplicate hashes set bits in a bitmap that is always small enough to broadcast.
    Collisions only add false positives to the candidates, so a saturated bitmap affects performance but not
    correctness. Small tables skip the extra pass and return all rows as candidates.
    """
    if not (num_words := _bitmap_word_count(df)):
        return df.limit(0), df
    return _split_by_bitmap(df, key, _find_duplicate_digests(df, key), num_words)


def split_match_candidates(
    df: DataFrame, key: str, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (definite non-matches, candidate matches) in ``lookup_df``; see ``split_duplicate_candidates``."""
    if not (num_words := _bitmap_word_count(df)):
        return df.limit(0), df
    return _split_by_bitmap(
        df, key, lookup_df.selectExpr(f"{_key_digest_sql(key)} AS digest"), num_words
    )
