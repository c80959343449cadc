"""Path, cycle and community analysis on the transfer graph (``txn_id, src, dst, ts, amount``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    least,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from bankloom.functions.numbers import total
from bankloom.functions.times import HOUR, epoch_seconds, add_seconds
from bankloom.operators import graph
from bankloom.sources.folders import materialize

MAX_CYCLE_LENGTH = 4


def compute_weighted_pagerank(transfers: DataFrame) -> DataFrame:
    """Compute each account's amount-weighted PageRank, i.e. its steady-state share of the money flow."""
    edges = transfers.groupBy("src", "dst").agg(F.sum("amount").alias("weight"))
    return graph.page_rank(edges).withColumnRenamed("node", "account_id")


def compute_exposure_hops(transfers: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum hop count and nearest origin for each account reachable from ``origins``."""

    def make_label(hops: Column, origin: Column) -> Column:
        return struct(hops.alias("hops"), origin.alias("origin_account_id"))

    seeds = origins.select("account_id", make_label(lit(0), col("account_id"))).toDF(
        "node", "label"
    )
    edges = materialize(transfers.select("src", "dst").distinct())
    reachable = graph.propagate_min_labels(
        seeds,
        edges,
        lambda prev: make_label(prev["hops"] + 1, prev["origin_account_id"]),
    )
    return reachable.select(col("node").alias("account_id"), "label.*")


def compute_earliest_arrivals(transfers: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the earliest time funds from ``origins`` could reach each other account, and the final transfer used.

    Timestamps along a path must be strictly increasing.
    """
    # Null timestamps sort first, so an origin is treated as holding its funds before any transfer.
    origin_label = struct(
        lit(None).cast("timestamp_ntz").alias("ts"),
        lit(None).cast("string").alias("txn_id"),
    )

    def next_label(prev: Column) -> Column:
        return when(
            prev["ts"].isNull() | (col("ts") > prev["ts"]), struct("ts", "txn_id")
        )

    seeds = origins.select("account_id", origin_label).toDF("node", "label")
    reachable = graph.propagate_min_labels(
        seeds, materialize(transfers.drop("amount")), next_label
    )
    return (
        reachable.select("node", "label.*")
        .dropna()
        .toDF("account_id", "reached_at", "via_txn_id")
    )


def find_round_trips(transfers: DataFrame, hours: int = 72) -> DataFrame:
    """Find cycles of two to four transfers, in strict time order, that return to the sender within ``hours``.

    Account-level cycles are detected per period first, and only those are joined back to the transfers.
    Periods are ``hours`` long, so a round trip ends in the period it starts in or in the next one.
    """
    transfers = materialize(transfers)

    def to_period(ts_col: str) -> Column:
        return floor(epoch_seconds(ts_col) / (hours * HOUR))

    legs = transfers.withColumn(
        "period", explode(array(to_period("ts"), to_period("ts") - 1))
    )
    cycles = graph.find_short_cycles(
        materialize(legs.select("period", "src", "dst").distinct()), "period"
    )
    cycle_length = size("nodes")
    routes = transform(
        "nodes", lambda _, i: F.slice(concat("nodes", "nodes"), i + 1, cycle_length + 1)
    )
    trips = materialize(
        cycles.select(
            "period", cycle_length.alias("legs"), explode(routes).alias("route")
        )
    )

    def join_leg(trips: DataFrame, leg_index: int) -> DataFrame:
        endpoints = {"src": get("route", leg_index), "dst": get("route", leg_index + 1)}
        return trips.withColumns(endpoints).join(legs, ["period", "src", "dst"], "left")

    trips = (
        join_leg(trips, 0)
        .filter(to_period("ts") == col("period"))
        .withColumn("ended_at", col("ts"))
        .withColumnsRenamed(
            {"txn_id": "txn_path", "ts": "started_at", "amount": "least_amount"}
        )
    )
    is_in_window = (col("ts") > col("ended_at")) & (
        col("ts") <= add_seconds("started_at", hours * HOUR)
    )
    path_updates = {
        "txn_path": concat_ws(">", "txn_path", "txn_id"),
        "ended_at": coalesce("ts", "ended_at"),
        "least_amount": least("amount", "least_amount"),
    }
    for leg_index in range(1, MAX_CYCLE_LENGTH):
        is_complete = col("legs") <= leg_index
        trips = (
            join_leg(trips, leg_index)
            .filter(is_complete | is_in_window)
            .withColumns(path_updates)
            .drop("txn_id", "ts", "amount")
        )
    sender = col("route")[0].alias("account_id")
    return trips.select(
        "txn_path", sender, "legs", "started_at", "ended_at", "least_amount"
    )


def _join_endpoint_attribute(
    edges: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.select("node", column).toDF(endpoint, f"{endpoint}_{column}"),
            endpoint,
        )
    return edges


def detect_account_communities(transfers: DataFrame) -> DataFrame:
    """Assign each account to a community and report the community's internal and external transfer totals.

    Each transfer adds the square root of its amount to the edge weight, so that one large payment does not
    dominate regular small ones. Weights are normalized by the combined degree of both endpoints; otherwise
    all payees of a hub, such as the payroll account, would form one community.
    """
    transfer_weight = sqrt("amount").cast("decimal(12,6)")
    edges = materialize(
        transfers.groupBy("src", "dst").agg(
            F.sum("amount").alias("amount"), F.sum(transfer_weight).alias("tie")
        )
    )
    degrees = materialize(
        edges.select(explode(array("src", "dst")).alias("node")).groupBy("node").count()
    )
    weight = col("tie").cast("double") / (col("src_count") + col("dst_count"))
    # Use integer weights: their sums do not depend on order, which keeps the result deterministic.
    weighted_edges = _join_endpoint_attribute(edges, degrees, "count").withColumn(
        "weight", ceil(10_000 * weight).cast("bigint")
    )
    members = graph.detect_communities(weighted_edges)
    is_internal = col("src_group") == col("dst_group")
    community_totals = (
        _join_endpoint_attribute(edges, members, "group")
        .withColumn("group", explode(array_distinct(array("src_group", "dst_group"))))
        .groupBy("group")
        .agg(
            total(when(is_internal, col("amount"))).alias("internal_amount"),
            total(when(~is_internal, col("amount"))).alias("external_amount"),
        )
    )
    return members.join(materialize(community_totals), "group").selectExpr(
        "node AS account_id",
        "group AS community_id",
        "size AS community_size",
        "internal_amount",
        "external_amount",
    )
