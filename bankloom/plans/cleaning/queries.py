"""Queries that run the cleaning jobs on a directory of raw tables, writing to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankloom import entities
from bankloom.entities import ACCOUNTS, CUSTOMERS, MERCHANTS, Entity
from bankloom.functions.times import time_literal
from bankloom.plans.bank import BankDataset
from bankloom.plans.cleaning import jobs
from bankloom.sources.dataset import Dataset
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse

SECOND_QUARTER_START = "2024-04-01"
# Non-default timestamp formats observed in the bank's source data.
EXTRA_TIME_FORMATS = ("yyMMdd", "M/d/yy", "M/d/yy h:mm a", "M/d/yyyy h:mm a")


def split_loads(raw: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those ingested before ``cutoff`` and those ingested at or after it."""
    is_before_cutoff = col("ingest_ts") < time_literal(cutoff)
    return raw.filter(is_before_cutoff), raw.filter(~is_before_cutoff)


def _create_temp_warehouse(bank: BankDataset, entity: Entity) -> Warehouse:
    """Create a temporary warehouse containing only the typed table of the entity's parent, if it has one."""
    warehouse = Warehouse.temporary(bank.spark)
    if entity.parent:
        parent = entities.ENTITIES[entity.parent]
        warehouse.typed(parent).replace(bank.typed(parent))
    return warehouse


def _run_entity_cleaning(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    bank = BankDataset(spark, data_dir)
    return jobs.clean_entity(
        bank.raw(entity), entity, _create_temp_warehouse(bank, entity)
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per customer, using the first non-null value of each column."""
    return _run_entity_cleaning(spark, data_dir, CUSTOMERS)


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each account whose customer exists."""
    return _run_entity_cleaning(spark, data_dir, ACCOUNTS)


def clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each merchant, with its name and category normalized."""
    return _run_entity_cleaning(spark, data_dir, MERCHANTS)


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each branch."""
    return _run_entity_cleaning(spark, data_dir, entities.BRANCHES)


def clean_geos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each network location, if that row is valid."""
    return _run_entity_cleaning(spark, data_dir, entities.GEOS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each transaction, ignoring redelivered duplicates."""
    return _run_entity_cleaning(spark, data_dir, entities.TRANSACTIONS)


def clean_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each login, ignoring redelivered duplicates."""
    return _run_entity_cleaning(spark, data_dir, entities.LOGINS)


def clean_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete version of each device."""
    return _run_entity_cleaning(spark, data_dir, entities.DEVICES)


def clean_sanctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete version of each watchlist entry, with its name normalized."""
    return _run_entity_cleaning(spark, data_dir, entities.SANCTIONS)


def clean_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine typed tables and return the input and output row and key counts for each."""
    return jobs.clean_all(spark, data_dir, Warehouse.temporary(spark).root)


def merge_accounts_increment(
    spark: SparkSession, data_dir: str, cutoff: str = SECOND_QUARTER_START
) -> DataFrame:
    """Merge accounts ingested since ``cutoff`` into the table as of that time, and report each row's ``action``."""
    bank = BankDataset(spark, data_dir)
    warehouse = _create_temp_warehouse(bank, ACCOUNTS)
    initial_load, incremental_load = split_loads(bank.raw(ACCOUNTS), cutoff)
    jobs.clean_entity(initial_load, ACCOUNTS, warehouse)
    return jobs.merge_increment(incremental_load, ACCOUNTS, warehouse)


def backfill_unreadable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill timestamps using extra formats, and return the rows that changed or still have no timestamp."""
    typed_dir = Warehouse.temporary(spark).root
    jobs.clean_all(
        spark,
        data_dir,
        typed_dir,
        names=[name for name, e in entities.ENTITIES.items() if e.time_column],
    )
    return jobs.backfill_timestamps(spark, data_dir, typed_dir, EXTRA_TIME_FORMATS)
