"""The bank's typed tables and the business definitions shared by reports, alerts and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from bankloom.entities import ENTITIES, LOGINS, TRANSACTIONS, Entity
from bankloom.functions.text import NONE, normalize_code
from bankloom.functions.times import epoch
from bankloom.plans.cleaning.jobs import get_raw_history, run_in_dependency_order
from bankloom.plans.cleaning.rows import Cleaning, clean_values
from bankloom.sources.dataset import Dataset
from bankloom.sources.folders import materialize

LARGE_TRANSFER_THRESHOLD = 5_000
FAILED_RESULTS = ("FAILURE", "LOCKED")

_EVENT_ENTITIES = (TRANSACTIONS, LOGINS)


class BankDataset(Dataset):
    """A dataset that also provides typed tables, read from storage if present and otherwise cleaned from raw data."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._stored: dict[str, DataFrame] = {}

    def cleaning(self, entity: Entity, raw_df: DataFrame | None = None) -> Cleaning:
        """Return the cleaning pipeline for an entity's raw table, or for the subset given as ``raw_df``."""
        parent_df = self.stored(ENTITIES[entity.parent]) if entity.parent else None
        return Cleaning(
            self.raw(entity) if raw_df is None else raw_df, entity, parent_df
        )

    def typed(self, entity: Entity) -> DataFrame:
        """Return a typed table without materializing it, for jobs that read it once."""
        table = self.warehouse.typed(entity)
        return table.read() if table.exists() else self.cleaning(entity).typed

    def typed_where(self, entity: Entity, condition: Column) -> DataFrame:
        """Return the typed rows that match a highly selective condition.

        Spark cannot push the filter below deduplication, since a non-matching row may supersede a matching one.
        Keys with no matching rows cannot affect the result, so only keys with at least one match are cleaned.
        """
        if self.warehouse.typed(entity).exists():
            return self.typed(entity).filter(condition)
        raw_df = self.raw(entity)
        candidates_df = clean_values(raw_df, entity).filter(condition)
        return self.cleaning(
            entity, get_raw_history(candidates_df, raw_df, entity)
        ).typed.filter(condition)

    def stored(self, entity: Entity) -> DataFrame:
        """Return a materialized typed table, for jobs that read it more than once or join to it.

        Spark only splits a skewed join if neither side is the direct output of an aggregation.
        """
        if entity.name not in self._stored:
            typed_df = self.typed(entity)
            self._stored[entity.name] = (
                typed_df
                if self.warehouse.typed(entity).exists()
                else materialize(typed_df)
            )
        return self._stored[entity.name]

    def for_joining(self, *entities: Entity) -> list[DataFrame]:
        """Return typed tables for a job that reads transactions and logins once and uses the rest as lookup tables."""
        tables = {}

        def load_table(entity: Entity) -> None:
            tables[entity.name] = (
                self.typed(entity) if entity in _EVENT_ENTITIES else self.stored(entity)
            )

        run_in_dependency_order(self.spark, load_table, entities)
        return [tables[entity.name] for entity in entities]


def is_known_code(code_col: str) -> Column:
    """Return whether a code column holds a value other than the ``NONE`` placeholder."""
    return col(code_col) != NONE


def is_large() -> Column:
    """Return whether a transaction's amount meets the threshold for tracing through the transfer network."""
    return col("amount") >= LARGE_TRANSFER_THRESHOLD


def channel_code() -> Column:
    """Return the channel as a normalized, non-null code. Typed tables store it unnormalized."""
    return coalesce(normalize_code("channel"), lit(NONE))


def filter_known_timestamps(df: DataFrame) -> DataFrame:
    """Return the transactions or logins with a known timestamp."""
    return df.filter(col("ts") != epoch())


def filter_posted(transactions_df: DataFrame) -> DataFrame:
    """Return the posted transactions with a known timestamp."""
    return filter_known_timestamps(transactions_df).filter(col("status") == "POSTED")


def payments(transactions_df: DataFrame) -> DataFrame:
    """Return the posted transactions that debit their source account."""
    return filter_posted(transactions_df).filter(col("amount") > 0)


def extract_transfers(transactions_df: DataFrame) -> DataFrame:
    """Return the payments between two different accounts with no merchant, as ``txn_id, src, dst, ts, amount``."""
    transfers_df = payments(transactions_df).filter(~is_known_code("merchant_id"))
    transfers_df = transfers_df.selectExpr(
        "txn_id", "src_account_id AS src", "dst_account_id AS dst", "ts", "amount"
    )
    return transfers_df.filter(
        is_known_code("src") & is_known_code("dst") & (col("src") != col("dst"))
    )


def filter_successful_logins(logins_df: DataFrame) -> DataFrame:
    """Return the logins whose normalized result is ``SUCCESS``."""
    return logins_df.filter(normalize_code("result") == "SUCCESS")
