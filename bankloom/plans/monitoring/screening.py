"""Watchlist screening and near-duplicate detection for customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sort_array,
    split,
)

from bankloom.functions.text import normalize_code
from bankloom.operators.similarity import edit_distance_join, find_similar_texts
from bankloom.sources.folders import materialize


def find_exact_matches(customers: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Find all pairs of a customer and a watchlist entry with the same cleaned name."""
    matches = customers.join(sanctions, col("name") == col("entity_name"))
    risk_level = normalize_code("risk_level").alias("risk_level")
    return matches.select("customer_id", "sanction_id", "name", "list_name", risk_level)


def _name_variants(df: DataFrame, name_col: str, variant_col: str) -> DataFrame:
    """Return two lowercase variants of each distinct name: original word order (form 0) and token-sorted (form 1)."""
    token_sorted = array_join(sort_array(split(lower(name_col), " ")), " ")
    names = df.select(name_col).dropna().distinct()
    return names.select(
        name_col,
        posexplode(array(lower(name_col), token_sorted)).alias("form", variant_col),
    )


def find_fuzzy_matches(
    customers: DataFrame, sanctions: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match customers to watchlist entries whose names are within ``max_distance`` edits, as written or token-sorted."""
    customer_names = customers.selectExpr("customer_id", "name AS customer_name")
    variant_matches = edit_distance_join(
        _name_variants(customer_names, "customer_name", "customer_text"),
        _name_variants(sanctions, "entity_name", "entity_text"),
        "customer_text",
        "entity_text",
        max_distance,
        on=["form"],
    )
    name_pairs = variant_matches.groupBy("customer_name", "entity_name").agg(
        F.min("distance").alias("distance")
    )
    matches = name_pairs.join(sanctions, "entity_name").join(
        customer_names, "customer_name"
    )
    return matches.select(
        "customer_id", "sanction_id", "customer_name", "entity_name", "distance"
    )


def find_sanctioned_accounts(
    accounts: DataFrame, customers: DataFrame, sanctions: DataFrame
) -> DataFrame:
    """Find the accounts of customers with an exact watchlist match, with the sorted matching ``sanction_ids``."""
    sanctions_by_name = sanctions.groupBy(col("entity_name").alias("name")).agg(
        sort_array(collect_list("sanction_id")).alias("sanction_ids")
    )
    sanctioned_customers = customers.join(
        materialize(sanctions_by_name), "name"
    ).select("customer_id", "sanction_ids")
    return accounts.join(sanctioned_customers, "customer_id").select(
        "account_id", "customer_id", "sanction_ids"
    )


def find_near_duplicates(customers: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of customers whose combined name and address have a trigram similarity of at least ``threshold``.

    Texts are deduplicated before the similarity search, so exact duplicates only add cost when expanded into customer pairs.
    """
    customer_texts = customers.select(
        "customer_id", lower(concat("name", lit(" "), "address")).alias("text")
    ).dropna()
    distinct_texts = materialize(
        customer_texts.groupBy("text").agg(
            F.min("customer_id").alias("id"), count("*").alias("holders")
        )
    )
    exact_pairs = distinct_texts.filter(col("holders") > 1).selectExpr(
        "id AS id_a", "id AS id_b", "1D AS similarity"
    )
    text_pairs = materialize(
        find_similar_texts(distinct_texts, threshold).unionByName(exact_pairs)
    )
    id_mapping = customer_texts.join(distinct_texts, "text").select("id", "customer_id")
    customer_pairs = text_pairs.join(id_mapping.toDF("id_a", "a"), "id_a").join(
        id_mapping.toDF("id_b", "b"), "id_b"
    )
    return customer_pairs.filter("id_a <> id_b OR a < b").select(
        least("a", "b").alias("customer_id_a"),
        greatest("a", "b").alias("customer_id_b"),
        "similarity",
    )
