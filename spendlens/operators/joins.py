"""Skew-resistant joins between a large DataFrame and a lookup table, using broadcasting or key salting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.repeats import split_match_candidates
from spendlens.operators.sizing import (
    fits_broadcast,
    keys_per_broadcast,
    disable_broadcast,
    get_shuffle_partitions,
)
from spendlens.sources.scratch import checkpoint, materialize

_SAMPLE_FRACTION = 0.01
_MIN_SALT_BUCKETS = 256
_SALT_BUCKETS_PER_PARTITION = 4
# Leave headroom, because rows for the most frequent keys may be larger than average.
_BROADCAST_FILL = 0.9


class SaltedRows:
    """The large side of a join with hot keys salted into even buckets, reusable across joins on the same keys.

    Sampling only determines the bucket count per key; every row is joined. A key is salted when it accounts for
    more than ``1 / num_buckets`` of the sample, so there are always fewer hot keys than buckets.

    Args:
        rows: The large side of the join.
        keys: The join key columns.
        spread_by: Comma-separated SQL expressions that vary within a key. They determine a row's salt,
            which must be deterministic across task retries.
        sample_from: A DataFrame with a similar key distribution that is cheaper to scan than ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        sample_from: DataFrame | None = None,
    ):
        num_buckets = max(
            _MIN_SALT_BUCKETS,
            _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        )
        sample = (
            (rows if sample_from is None else sample_from)
            .select(*keys)
            .sample(_SAMPLE_FRACTION, seed=0)
        )
        # The maximum count is the sample size. It comes from the grand total row, whose null keys never match.
        top_keys = (
            sample.groupingSets([keys, []], *keys)
            .count()
            .orderBy(desc("count"))
            .limit(num_buckets)
        )
        key_buckets = top_keys.selectExpr(
            *keys,
            f"int(least(count, ceil(count * {num_buckets} / max(count) OVER ()))) AS _ways",
        )
        self._hot = broadcast(checkpoint(key_buckets.filter("_ways > 1")))
        self._keys = list(keys)

        # Null keys never match, so those rows can go to any bucket without replicating the lookup side.
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        salt = expr(
            f"int(pmod(xxhash64({spread_by}), if({has_null_key}, {num_buckets}, coalesce(_ways, 1))))"
        )
        self.rows = (
            rows.join(self._hot, self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_ways")
        )

    def join(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Join ``table``, replicating only its hot-key rows, once per salt bucket."""
        return self._join_copies(self._copies(table), how)

    def attach(self, table: DataFrame) -> DataFrame:
        """Left join ``table`` deduplicated by key, so Spark can eliminate the join if its columns are unused."""
        return self._join_copies(
            self._copies(table).dropDuplicates([*self._keys, "_salt"]), "left"
        )

    def _copies(self, table: DataFrame) -> DataFrame:
        salts = expr("explode(sequence(0, coalesce(_ways, 1) - 1))")
        return (
            table.join(self._hot, self._keys, "left")
            .withColumn("_salt", salts)
            .drop("_ways")
        )

    def _join_copies(self, copies: DataFrame, how: str) -> DataFrame:
        return self.rows.join(
            disable_broadcast(copies), [*self._keys, "_salt"], how
        ).drop("_salt")


class BroadcastRows(NamedTuple):
    """The large side of a join that needs no shuffle because its lookup tables are small enough to broadcast."""

    rows: DataFrame
    keys: list[str]

    def join(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Broadcast ``table`` and join it without a shuffle."""
        return self.rows.join(broadcast(table), self.keys, how)


def prepare_lookups(
    rows: DataFrame,
    reference: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> BroadcastRows | SaltedRows:
    """Choose a reusable broadcast or salted strategy for joining ``rows`` to tables the size of ``reference``."""
    keys = [on] if isinstance(on, str) else list(on)
    return (
        BroadcastRows(rows, keys)
        if fits_broadcast(reference)
        else SaltedRows(rows, keys, spread_by, sample_from)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join that tolerates key skew in ``rows``.

    ``table`` is broadcast if its measured size allows. Otherwise both sides are shuffled as in ``SaltedRows``.
    """
    return prepare_lookups(
        rows, table, on, spread_by=spread_by, sample_from=sample_from
    ).join(table, how)


def lookup_where(
    rows: DataFrame,
    condition: str,
    table: DataFrame,
    on: str,
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a left ``lookup`` whose columns are needed only where ``condition`` holds. Other rows are not shuffled."""
    if fits_broadcast(table):
        return BroadcastRows(rows, [on]).join(table)
    sample_source = (rows if sample_from is None else sample_from).filter(condition)
    salted_rows = SaltedRows(rows.filter(condition), [on], spread_by, sample_source)
    return union_by_name(
        [rows.filter(f"({condition}) IS NOT TRUE"), salted_rows.join(table)]
    )


def lookup_with_partial_broadcast(
    rows: DataFrame, table: DataFrame, on: str, *, spread_by: str, keys_from: DataFrame
) -> DataFrame:
    """Perform a left ``lookup``, broadcasting as much of ``table`` as fits and shuffling only rows with rarer keys.

    ``rows`` is scanned twice. Key frequencies come from ``keys_from``, which is cheaper to scan.
    """
    if not fits_broadcast(table) and (
        max_keys := int(_BROADCAST_FILL * keys_per_broadcast(table, on))
    ):
        top_keys = (
            summarise(keys_from, on, uses="count(*)")
            .orderBy(desc("uses"), on)
            .limit(max_keys)
        )
        hot_lookup = materialize(table.join(top_keys, on, "left_semi"))
        if fits_broadcast(hot_lookup):
            all_rows = BroadcastRows(rows, [on])
            hot_rows, cold_rows = (
                all_rows.join(hot_lookup.select(on), how)
                for how in ("left_semi", "left_anti")
            )
            shuffled = SaltedRows(cold_rows, [on], spread_by, keys_from).join(table)
            return union_by_name(
                [BroadcastRows(hot_rows, [on]).join(hot_lookup), shuffled]
            )
    return lookup(rows, table, on, spread_by=spread_by, sample_from=keys_from)


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    on: str,
    how: str = "left_semi",
    *,
    spread_by: str,
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, or with ``left_anti``, rows whose key is not.

    If there are too many keys to broadcast, a bitmap prefilter still avoids shuffling most unmatched rows.
    """
    keys = keys_df.select(on).distinct()
    if fits_broadcast(keys):
        return BroadcastRows(rows, [on]).join(keys, how)
    unmatched, candidates = split_match_candidates(rows, on, keys_df)
    filtered = SaltedRows(candidates, [on], spread_by, rows).join(keys, how)
    return union_by_name([unmatched, filtered]) if how == "left_anti" else filtered


def _find_broadcastable_missing_keys(
    table: DataFrame, on: str, keys_from: DataFrame
) -> DataFrame | None:
    """Return the keys in ``keys_from`` that are missing from ``table``.

    Return ``None`` if ``table`` itself can be broadcast, or if the missing keys cannot.
    """
    if fits_broadcast(table):
        return None
    # Avoid an anti join: Spark pushes it below ``distinct`` and would shuffle every row of a hot key to one task.
    keys = union_by_name(
        [
            keys_from.selectExpr(on, "false AS known").dropna(),
            table.selectExpr(on, "true AS known"),
        ]
    )
    missing_keys = materialize(
        summarise(keys, on, known="any(known)").filter("NOT known").select(on)
    )
    return missing_keys if fits_broadcast(missing_keys) else None


def filter_known_keys(
    rows: DataFrame, table: DataFrame, on: str, *, spread_by: str, keys_from: DataFrame
) -> DataFrame:
    """Keep rows whose key is in ``table``, shuffling them only if neither it nor the missing keys can be broadcast.

    ``keys_from`` is cheaper to scan than ``rows`` and must contain all of its keys, with a similar distribution.
    """
    if (missing_keys := _find_broadcastable_missing_keys(table, on, keys_from)) is None:
        return lookup(
            rows, table, on, "left_semi", spread_by=spread_by, sample_from=keys_from
        )
    return BroadcastRows(rows.filter(f"{on} IS NOT NULL"), [on]).join(
        missing_keys, "left_anti"
    )


def flag_known_keys(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    flag_col: str,
    *,
    spread_by: str,
    keys_from: DataFrame,
    sparse: bool = False,
) -> DataFrame:
    """Perform a left ``lookup`` on a table with unique keys, recording in ``flag_col`` whether each key matched.

    As in ``filter_known_keys``, the flag for a large table is derived from its few missing keys. Rows are then
    shuffled only if a downstream query reads the table's columns. Set ``sparse`` when most join keys are null.
    """
    flagged_table = table.withColumn(flag_col, lit(True))
    if (
        missing_keys := _find_broadcastable_missing_keys(flagged_table, on, keys_from)
    ) is not None:
        with_missing_flag = BroadcastRows(rows, [on]).join(
            missing_keys.withColumn(flag_col, lit(False))
        )
        flagged = with_missing_flag.withColumn(
            flag_col, expr(f"coalesce({flag_col}, {on} IS NOT NULL)")
        )
        return (
            flagged
            if table.columns == [on]
            else SaltedRows(flagged, [on], spread_by, keys_from).attach(table)
        )
    if sparse:
        joined = lookup_where(
            rows,
            f"{on} IS NOT NULL",
            flagged_table,
            on,
            spread_by=spread_by,
            sample_from=keys_from,
        )
    else:
        joined = lookup(
            rows, flagged_table, on, spread_by=spread_by, sample_from=keys_from
        )
    return joined.withColumn(flag_col, expr(f"{flag_col} IS NOT NULL"))
