"""Find the merchants whose buyers overlap most, by exact Jaccard similarity.

Enumerating the merchant pairs in a customer's basket is quadratic in its size, so it is done only for
baskets of bounded size. Customers with larger baskets, such as pooled company cards, are *heavy* buyers.
They are still counted exactly, without enumerating their pairs:

* A pair that shares a regular buyer is already a candidate, and its heavy buyers are added by lookup.
* A pair that shares only heavy buyers is found through one of them. That buyer's merchants are split into tiles
  by buyer count, and each merchant keeps its top matches per tile before anything is shuffled or stored. Most
  tiles are pruned, because their similarity upper bound is below the matches already found.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, desc, monotonically_increasing_id

from spendlens.operators.frames import first_per_group, union_by_name, summarise
from spendlens.operators.joins import lookup
from spendlens.operators.ranking import with_row_number
from spendlens.operators.sizing import estimate_task_count
from spendlens.sources.scratch import materialize

_PAIR_COLUMNS = ("merchant_id", "buyers", "other_merchant_id", "other_buyers")
_SIMILARITY_ORDER = "similarity DESC, other_merchant_id"
_PAIRS_PER_TASK = 500_000
_PARTNERS_PER_TILE = 1024
_PROBES_PER_TILE = 1024
_BITMAP_BUYERS = 64


def find_similar_merchants(
    purchases: DataFrame, count: int = 5, min_shared: int = 3, max_basket: int = 200
) -> DataFrame:
    """Return each merchant's ``count`` most similar merchants among those sharing at least ``min_shared`` buyers.

    Customers with baskets larger than ``max_basket`` are heavy buyers. It affects performance only, not the result.
    """
    customer_merchants = materialize(
        purchases.select("customer_id", "merchant_id").distinct()
    )
    baskets = materialize(
        summarise(customer_merchants, "customer_id", basket="count(*)")
    )
    heavy_count, pair_count = summarise(
        baskets,
        heavy=f"count_if(basket > {max_basket})",
        listed=f"coalesce(sum(if(basket > {max_basket}, 0, basket * (basket - 1) div 2)), 0)",
    ).first()
    heavy_buyers = materialize(
        baskets.filter(f"basket > {max_basket}").selectExpr(
            "customer_id", "true AS is_heavy"
        )
    )
    visits = lookup(
        customer_merchants, heavy_buyers, "customer_id", spread_by="merchant_id"
    )
    totals = summarise(
        visits, "merchant_id", buyers="count(*)", heavy="count(is_heavy)"
    )
    merchant_stats = materialize(
        totals.filter(f"buyers >= {min_shared}").withColumn(
            "code", monotonically_increasing_id()
        )
    )

    def get_visits_with_stats(condition: str) -> DataFrame:
        return lookup(
            visits.filter(condition),
            merchant_stats,
            "merchant_id",
            "inner",
            spread_by="customer_id",
        )

    num_partitions = max(
        estimate_task_count(customer_merchants), pair_count // _PAIRS_PER_TASK
    )
    # Nearly all pairs share only one or two buyers. Drop them early unless heavy buyers could bring them to min_shared.
    cooccurrences = _count_basket_pairs(
        get_visits_with_stats("is_heavy IS NULL"), num_partitions
    )
    pairs = _decode_merchant_pairs(
        materialize(cooccurrences.filter(f"shared_buyers + spare >= {min_shared}")),
        merchant_stats,
    )
    if heavy_count:
        heavy_visits = materialize(
            get_visits_with_stats("is_heavy").select(
                "customer_id", "merchant_id", "buyers"
            )
        )
        signatures = materialize(_hash_heavy_buyer_sets(heavy_visits))
        pairs = _add_heavy_buyer_counts(
            materialize(pairs), heavy_visits, signatures, min_shared
        )
    top_matches = _best(_symmetrise_pairs(pairs), count)
    if heavy_count >= max(1, min_shared):
        top_matches = materialize(top_matches)
        thresholds = top_matches.filter(f"rnk = {count}").selectExpr(
            "merchant_id", "similarity AS floor"
        )
        candidates = union_by_name(
            [
                top_matches,
                _find_heavy_buyer_pairs(
                    heavy_visits, signatures, thresholds, count, min_shared
                ),
            ]
        )
        top_matches = _best(
            summarise(candidates, *_PAIR_COLUMNS, shared_buyers="max(shared_buyers)"),
            count,
        )
    return top_matches.select(
        "merchant_id", "rnk", "other_merchant_id", "shared_buyers", "similarity"
    )


def _best(pairs: DataFrame, count: int) -> DataFrame:
    scored = pairs.selectExpr(
        "*", "shared_buyers / (buyers + other_buyers - shared_buyers) AS similarity"
    )
    return first_per_group(
        scored, ["merchant_id"], _SIMILARITY_ORDER, count, rank="rnk"
    )


def _count_basket_pairs(visits: DataFrame, num_partitions: int) -> DataFrame:
    """Count the baskets containing each unordered pair of merchant codes. Baskets must be bounded in size.

    ``spare`` is an upper bound on what heavy buyers can add to that count.
    """
    # Baskets are cheap to shuffle but costly to explode, so Spark must not coalesce their partitions by size.
    repartitioned = visits.repartition(num_partitions, "customer_id")
    pairs = (
        summarise(
            repartitioned,
            "customer_id",
            basket="sort_array(collect_list(struct(code, heavy)))",
        )
        .selectExpr("basket", "posexplode(basket) AS (place, one)")
        .selectExpr(
            "one.*",
            "inline(slice(basket, place + 2, size(basket))) AS (other_code, other_heavy)",
        )
    )
    return summarise(
        pairs,
        "code",
        "other_code",
        "least(heavy, other_heavy) AS spare",
        shared_buyers="count(*)",
    )


def _decode_merchant_pairs(pairs: DataFrame, merchant_stats: DataFrame) -> DataFrame:
    """Replace each merchant code in ``pairs`` with the merchant's id and buyer count."""
    skew_options = {"spread_by": "code, other_code", "sample_from": pairs}
    merchants = merchant_stats.select("code", "merchant_id", "buyers")
    other_merchants = merchants.toDF(
        *(f"other_{column}" for column in merchants.columns)
    )
    decoded = lookup(
        lookup(pairs, merchants, "code", "inner", **skew_options),
        other_merchants,
        "other_code",
        "inner",
        **skew_options,
    )
    return decoded.select(*_PAIR_COLUMNS, "shared_buyers")


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    stack_args = ", ".join([*_PAIR_COLUMNS, *_PAIR_COLUMNS[2:], *_PAIR_COLUMNS[:2]])
    return pairs.selectExpr(
        f"stack(2, {stack_args}) AS ({', '.join(_PAIR_COLUMNS)})", "shared_buyers"
    )


def _hash_heavy_buyer_sets(heavy_visits: DataFrame) -> DataFrame:
    """Return each merchant's heavy buyer count (``heavy``) and a 128-bit signature of that buyer set (``class``)."""
    digest = "struct(bit_xor(xxhash64(1, customer_id)) AS high, bit_xor(xxhash64(2, customer_id)) AS low)"
    return summarise(
        heavy_visits,
        "merchant_id",
        "buyers",
        heavy="count(*)",
        **{"class": f"to_json({digest})"},
    )


def _add_heavy_buyer_counts(
    pairs: DataFrame, heavy_visits: DataFrame, signatures: DataFrame, min_shared: int
) -> DataFrame:
    """Add shared heavy buyers to the counts in ``pairs`` by probing the larger heavy buyer set with the smaller."""
    skew_options = {"spread_by": "merchant_id, other_merchant_id", "sample_from": pairs}
    with_counts = lookup(
        pairs,
        signatures.select("merchant_id", "heavy"),
        "merchant_id",
        "inner",
        **skew_options,
    )
    other_counts = signatures.selectExpr(
        "merchant_id AS other_merchant_id", "heavy AS other_heavy"
    )
    candidates = (
        lookup(with_counts, other_counts, "other_merchant_id", "inner", **skew_options)
        .filter(f"shared_buyers + least(heavy, other_heavy) >= {min_shared}")
        .selectExpr(
            *_PAIR_COLUMNS,
            "if(heavy <= other_heavy, merchant_id, other_merchant_id) AS fewer",
            "if(heavy <= other_heavy, other_merchant_id, merchant_id) AS more",
        )
    )
    probes = lookup(
        candidates,
        heavy_visits.selectExpr("merchant_id AS fewer", "customer_id"),
        "fewer",
        "inner",
        spread_by="more",
    )
    other_visits = heavy_visits.selectExpr("merchant_id AS more", "customer_id")
    matches = lookup(
        probes, other_visits, ["more", "customer_id"], "left_semi", spread_by="fewer"
    )
    counts = union_by_name(
        [pairs, matches.selectExpr(*_PAIR_COLUMNS, "1L AS shared_buyers")]
    )
    return summarise(counts, *_PAIR_COLUMNS, shared_buyers="sum(shared_buyers)").filter(
        f"shared_buyers >= {min_shared}"
    )


def _find_heavy_buyer_pairs(
    heavy_visits: DataFrame,
    signatures: DataFrame,
    thresholds: DataFrame,
    count: int,
    min_shared: int,
) -> DataFrame:
    """Find each merchant's top ``count`` matches by shared heavy buyers alone, pruning tiles below its ``floor``."""
    eligible = signatures.filter(f"heavy >= {min_shared}")
    buyer_frequencies = materialize(
        summarise(heavy_visits, "customer_id", reach="count(*)")
    )
    top_buyers = buyer_frequencies.orderBy(desc("reach"), "customer_id").limit(
        _BITMAP_BUYERS
    )
    bit_positions = top_buyers.selectExpr(
        "customer_id", "row_number() OVER (ORDER BY reach DESC, customer_id) - 1 AS bit"
    )
    with_frequencies = lookup(
        heavy_visits.drop("buyers"),
        buyer_frequencies,
        "customer_id",
        spread_by="merchant_id",
    )
    visits = materialize(
        with_frequencies.join(broadcast(bit_positions), "customer_id", "left")
    )
    # Store the most frequent heavy buyers (by merchant count) in a bitmap per merchant, and the rest in a list.
    buyer_sets = summarise(
        visits,
        "merchant_id",
        bits="coalesce(bit_or(shiftleft(1L, bit)), 0)",
        rest="collect_list(customer_id) FILTER (WHERE bit IS NULL)",
    )
    profiles = materialize(
        eligible.drop("class")
        .join(buyer_sets, "merchant_id")
        .join(thresholds, "merchant_id", "left")
    )

    # Prefix filtering: a qualifying pair still joins if one side skips its min_shared - 1 most frequent buyers.
    suffix_visits = first_per_group(
        visits, ["merchant_id"], "reach DESC, customer_id", min_shared - 1
    )
    prefix_visits = visits.join(
        suffix_visits, ["merchant_id", "customer_id"], "left_anti"
    )
    probes = materialize(
        lookup(prefix_visits, profiles, "merchant_id", "inner", spread_by="customer_id")
    )

    # For a given heavy buyer set, only the smallest merchants can be top matches. Keep one extra for a self-match.
    smallest = first_per_group(eligible, ["class"], "buyers, merchant_id", count + 1)
    partners = materialize(profiles.join(smallest, "merchant_id", "left_semi"))
    probe_buyers = probes.select("customer_id").distinct()
    candidate_visits = lookup(
        visits, probe_buyers, "customer_id", "left_semi", spread_by="merchant_id"
    )
    tiles = _build_tiles(
        lookup(
            candidate_visits,
            partners,
            "merchant_id",
            "inner",
            spread_by="customer_id",
            sample_from=visits,
        )
    )
    return _find_top_matches_in_tiles(probes, tiles, count, min_shared)


def _build_tiles(partners: DataFrame) -> DataFrame:
    """Group each heavy buyer's merchants into bounded tiles by buyer count, with per-tile bounds for pruning."""
    by_size = with_row_number(
        partners, ["customer_id"], [asc("buyers"), asc("merchant_id")], "place"
    )
    return summarise(
        by_size,
        "customer_id",
        "reach",
        f"place div {_PARTNERS_PER_TILE} AS tile",
        partners="collect_list(struct(merchant_id, buyers, bits, rest))",
        fewest_buyers="min(buyers)",
        most_heavy="max(heavy)",
    )


def _find_top_matches_in_tiles(
    probes: DataFrame, tiles: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Score each probe merchant against its buyer's tiles, without exploding them, and keep its top matches."""
    num_salts = f"ceil(reach / {_PROBES_PER_TILE})"
    join_keys = ["customer_id", "slice"]
    left = probes.selectExpr("*", f"pmod(xxhash64(merchant_id), {num_salts}) AS slice")
    right = tiles.selectExpr(
        "* EXCEPT (reach)", f"explode(sequence(0L, {num_salts} - 1)) AS slice"
    )
    max_shared = "least(heavy, most_heavy)"
    can_reach_threshold = f"{max_shared} / (buyers + greatest(fewest_buyers, {max_shared}) - {max_shared}) >= coalesce(floor, 0)"
    joined = (
        left.repartition(estimate_task_count(probes), *join_keys)
        .join(right.hint("merge"), join_keys)
        .filter(can_reach_threshold)
    )

    # Score a pair under its least frequent shared buyer rather than once per shared buyer.
    is_rarest_buyer = "bit IS NULL OR shiftrightunsigned(bits & other.bits, bit) = 1"
    candidates = f"filter(partners, other -> ({is_rarest_buyer}) AND other.merchant_id != merchant_id)"
    shared_count = (
        "bigint(bit_count(bits & other.bits) + size(array_intersect(rest, other.rest)))"
    )
    overlaps = f"transform({candidates}, other -> struct(other.merchant_id AS id, other.buyers AS size, {shared_count} AS shared))"
    sort_key = "struct(-pair.shared / (buyers + pair.size - pair.shared), pair.id, pair.size, pair.shared)"
    ranked = f"sort_array(transform(filter({overlaps}, pair -> pair.shared >= {min_shared}), pair -> {sort_key}))"
    columns = "lack, other_merchant_id, other_buyers, shared_buyers"
    matches = joined.selectExpr(
        "merchant_id", "buyers", f"inline(slice({ranked}, 1, {count})) AS ({columns})"
    )
    rank = (
        "dense_rank() OVER (PARTITION BY merchant_id ORDER BY lack, other_merchant_id)"
    )
    return (
        matches.selectExpr("*", f"{rank} AS place")
        .filter(f"place <= {count}")
        .select(*_PAIR_COLUMNS, "shared_buyers")
    )
