"""Recommend merchants to each buyer based on their peer group's purchases.

Peer groups are found by label propagation between customers and merchants, which avoids enumerating pairs of
either. A merchant's score is the share of the group that bought there, plus a small global popularity term
that ranks the merchants no peer has visited. The top-N result is exact: a customer who has visited k merchants
only needs the top k + N of their group's ranking. For most customers those fit in a truncated ranking, which is
joined as a single array. The remaining customers are joined to the full rankings, one row per rank.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, desc, expr

from spendlens.operators.frames import first_per_group, union_by_name, summarise
from spendlens.operators.joins import lookup, prepare_lookups
from spendlens.operators.ranking import with_row_number
from spendlens.operators.sizing import disable_broadcast, estimate_task_count
from spendlens.sources.scratch import materialize, materialize_all

# Pseudo-counts that keep a tiny merchant or group from looking distinctive by chance.
_MERCHANT_PRIOR = 50
_GROUP_PRIOR = 10
_VOTE_PRIOR = 3

_GLOBAL_GROUP = "'everybody'"
_HEAD_PLACES = 128
_RANKS_PER_TASK = 10_000


def assign_peer_groups(visits: DataFrame, iterations: int = 2) -> DataFrame:
    """Assign each customer a ``peer_group``, given ``visits`` with ``purchases`` and per-merchant ``buyers`` counts.

    Each customer starts in the group of their most distinctive merchant. Every iteration then assigns each merchant
    to the group with the highest affinity for it, and each customer to a group by weighted vote of their merchants.
    """
    distinctiveness_order = (
        f"purchases / sqrt(buyers + {_MERCHANT_PRIOR}) DESC, merchant_id"
    )
    seed_merchants = first_per_group(visits, ["customer_id"], distinctiveness_order)
    members = materialize(
        seed_merchants.selectExpr(
            "customer_id", "concat('around ', merchant_id) AS peer_group"
        )
    )
    for _ in range(iterations):
        affinity_order = f"peers / sqrt(group_size + {_GROUP_PRIOR}) DESC, peer_group"
        members_with_size = materialize(_with_group_size(members, "count(*)"))
        merchant_groups = first_per_group(
            _count_group_buyers(visits, members_with_size),
            ["merchant_id"],
            affinity_order,
        )
        # Integer sums are order-independent, which keeps tie-breaking deterministic across runs.
        merchant_votes = merchant_groups.selectExpr(
            "merchant_id",
            "peer_group",
            f"1000000 * peers div (buyers + {_VOTE_PRIOR}) AS vote",
        )
        visit_votes = lookup(
            visits, materialize(merchant_votes), "merchant_id", spread_by="customer_id"
        )
        vote_totals = summarise(
            visit_votes, "customer_id", "peer_group", votes="sum(vote)"
        )
        members = materialize(
            first_per_group(
                vote_totals, ["customer_id"], "votes DESC, peer_group"
            ).drop("votes")
        )
    return members


def _with_group_size(members: DataFrame, size: str) -> DataFrame:
    """Add ``group_size`` to ``members``, computed per peer group with the SQL aggregate ``size``."""
    return lookup(
        members,
        summarise(members, "peer_group", group_size=size),
        "peer_group",
        spread_by="customer_id",
    )


def _count_group_buyers(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Count purchasing ``peers`` per group and merchant, keeping ``buyers`` and the group columns of ``members``."""
    member_visits = lookup(visits, members, "customer_id", spread_by="merchant_id")
    return summarise(
        member_visits,
        *members.drop("customer_id").columns,
        "merchant_id",
        "buyers",
        peers="count(*)",
    )


def recommend_merchants(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` merchants in ``purchases`` that each customer has not yet bought from."""
    visited = materialize(
        summarise(purchases, "customer_id", "merchant_id", purchases="count(*)")
    )
    merchants = materialize(summarise(visited, "merchant_id", buyers="count(*)"))
    visits = materialize(
        lookup(visited, merchants, "merchant_id", spread_by="customer_id")
    )
    members = assign_peer_groups(visits)

    # Build one ranking per group plus a global one. Popularity is scaled below 1 so it never outweighs a single peer.
    popularity = f"buyers / {members.count() + 1}"
    merchant_scores = [
        _count_group_buyers(visits, members).selectExpr(
            "peer_group", "merchant_id", f"peers + {popularity} AS merit"
        ),
        merchants.selectExpr(
            f"{_GLOBAL_GROUP} AS peer_group", "merchant_id", f"{popularity} AS merit"
        ),
    ]
    search_depths = summarise(visited, "customer_id", depth=f"count(*) + {count}")
    members_with_size = _with_group_size(members, "count(customer_id)")
    rankings, customers = materialize_all(
        union_by_name(merchant_scores),
        members_with_size.join(disable_broadcast(search_depths), "customer_id"),
    )

    overflow_customers = materialize(customers.filter(f"depth > {_HEAD_PLACES}"))
    customer_lookup = prepare_lookups(
        visited, overflow_customers, "customer_id", spread_by="merchant_id"
    )
    recommendations = _recommend_from_truncated_lists(
        customers,
        customer_lookup.join(overflow_customers, "left_anti"),
        rankings,
        count,
    )
    if overflow_customers.isEmpty():
        return recommendations
    return union_by_name(
        [
            recommendations,
            _recommend_from_full_lists(
                overflow_customers,
                customer_lookup.join(overflow_customers, "left_semi"),
                rankings,
                count,
            ),
        ]
    )


def _recommend_from_truncated_lists(
    customers: DataFrame, visited: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Recommend merchants to the customers in ``visited``, whose search depth must not exceed ``_HEAD_PLACES``."""
    top_merchants = first_per_group(
        rankings, ["peer_group"], "merit DESC, merchant_id", _HEAD_PLACES
    )
    sorted_merchants = "sort_array(collect_list(struct(-merit AS lack, merchant_id)))"
    truncated_rankings = materialize(
        summarise(top_merchants, "peer_group", head=sorted_merchants)
    )
    global_ranking = truncated_rankings.filter(
        f"peer_group = {_GLOBAL_GROUP}"
    ).selectExpr("peer_group AS fallback", "head AS popular")
    known_merchants = summarise(
        visited, "customer_id", known="collect_list(merchant_id)"
    )
    buyers = known_merchants.join(disable_broadcast(customers), "customer_id")

    fallback_candidates = "filter(slice(popular, 1, int(depth)), shop -> NOT array_contains(listed, shop.merchant_id))"
    candidates = (
        f"concat(slice(head, 1, int(depth)), coalesce({fallback_candidates}, array()))"
    )
    unvisited = (
        f"filter({candidates}, shop -> NOT array_contains(known, shop.merchant_id))"
    )
    scored = f"transform({unvisited}, shop -> struct(shop.lack / (group_size + 1) AS lack, shop.merchant_id AS id))"
    return (
        lookup(
            buyers,
            truncated_rankings,
            "peer_group",
            spread_by="customer_id",
            sample_from=customers,
        )
        .selectExpr(
            "*",
            "head.merchant_id AS listed",
            f"if(size(head) < depth, {_GLOBAL_GROUP}, NULL) AS fallback",
        )
        .join(broadcast(global_ranking), "fallback", "left")
        .selectExpr(
            "customer_id",
            f"posexplode(slice(sort_array({scored}), 1, {count})) AS (place, shop)",
        )
        .selectExpr(
            "customer_id",
            "place + 1 AS rnk",
            "shop.id AS merchant_id",
            "-shop.lack AS score",
        )
    )


def _recommend_from_full_lists(
    customers: DataFrame, visited: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Recommend merchants to ``customers`` from the full rankings, however many merchants they have visited."""
    groups = customers.selectExpr(
        f"explode(array(peer_group, {_GLOBAL_GROUP})) AS peer_group"
    ).distinct()
    required_rankings = lookup(
        rankings, groups, "peer_group", "left_semi", spread_by="merchant_id"
    )
    ranked = materialize(
        with_row_number(
            required_rankings,
            ["peer_group"],
            [desc("merit"), asc("merchant_id")],
            "place",
        )
    )
    candidate_ranks = _places_to_read(customers, ranked)
    candidates = lookup(
        candidate_ranks,
        ranked,
        ["peer_group", "place"],
        "inner",
        spread_by="customer_id",
    )
    unvisited = candidates.join(
        disable_broadcast(visited), ["customer_id", "merchant_id"], "left_anti"
    )
    scores = summarise(
        unvisited, "customer_id", "merchant_id", score="max(merit / (group_size + 1))"
    )
    recommendations = first_per_group(
        scores, ["customer_id"], "score DESC, merchant_id", count, rank="rnk"
    )
    return recommendations.select("customer_id", "rnk", "merchant_id", "score")


def _places_to_read(customers: DataFrame, rankings: DataFrame) -> DataFrame:
    """List the ranks each customer needs from their group's ranking and, if that is too short, the global one."""
    ranking_lengths = summarise(rankings, "peer_group", length="max(place)")
    required_groups = f"explode(if(length < depth, array(peer_group, {_GLOBAL_GROUP}), array(peer_group)))"
    ranks = f"explode(sequence(first, least(first + {_RANKS_PER_TASK - 1}, depth))) AS place"
    return (
        lookup(customers, ranking_lengths, "peer_group", spread_by="customer_id")
        .withColumn("peer_group", expr(required_groups))
        .selectExpr("*", f"explode(sequence(1L, depth, {_RANKS_PER_TASK})) AS first")
        .repartition(estimate_task_count(rankings), "customer_id", "first")
        .selectExpr("customer_id", "group_size", "peer_group", ranks)
    )
