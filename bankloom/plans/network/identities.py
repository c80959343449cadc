"""Identity resolution: group customers linked, directly or transitively, by shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from bankloom.operators.graph import connected_components
from bankloom.plans.bank import is_known_code, filter_successful_logins
from bankloom.sources.folders import materialize


def _group_by_shared_values(customer_values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the connected components of size two or more, and the shared values, from distinct ``customer_id, value`` rows.

    Each customer is linked only to the minimum ``customer_id`` per value, so the edge count is linear in the number of rows.
    """
    value_counts = customer_values.groupBy("value").agg(
        F.min("customer_id").alias("first_holder"), count("*").alias("holders")
    )
    shared_values = materialize(value_counts.filter(col("holders") > 1))
    edges = customer_values.join(shared_values, "value").selectExpr(
        "customer_id AS src", "first_holder AS dst"
    )
    return connected_components(edges), shared_values


def find_identity_groups(customers: DataFrame) -> DataFrame:
    """Group customers by shared phone numbers and emails. Unlinked customers form singleton groups."""
    contacts = array("phone", when(col("email").contains("@"), col("email")))
    groups, _ = _group_by_shared_values(
        customers.select("customer_id", explode(contacts).alias("value")).dropna()
    )
    return customers.join(groups, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("group", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def find_device_rings(logins: DataFrame) -> DataFrame:
    """Find rings of customers linked by successful logins from shared devices, with one row per ring member."""
    device_logins = filter_successful_logins(logins).filter(
        is_known_code("customer_id") & is_known_code("device_id")
    )
    customer_devices = materialize(
        device_logins.selectExpr("customer_id", "device_id AS value").distinct()
    )
    rings, shared_devices = _group_by_shared_values(customer_devices)
    device_counts = materialize(
        shared_devices.join(rings, col("first_holder") == col("node"))
        .groupBy("group")
        .count()
    )
    members = rings.join(device_counts, "group").select(
        "node", "group", "size", "count"
    )
    return members.toDF("customer_id", "ring_id", "ring_size", "shared_devices")
