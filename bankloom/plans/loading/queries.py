"""Loading queries that read a data directory's archive of delivered files and write to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, translate

from bankloom.entities import ACCOUNTS, ENTITIES, LINEAGE_COLUMNS, TRANSACTIONS, Entity
from bankloom.operators.columns import union_all
from bankloom.plans.cleaning.jobs import clean_entity
from bankloom.plans.loading import file_checks, staging
from bankloom.sources.dataset import Dataset
from bankloom.sources.delimited import read_manifest
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse


def refresh_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ten staging tables with the latest exports and return their records."""
    warehouse = Warehouse.temporary(spark)
    staging.refresh_all(
        spark,
        staging.EXPORT_STEMS,
        warehouse.root,
        Dataset(spark, data_dir).file_lines(),
    )
    return union_all(
        staging.to_key_value_strings(warehouse.staging(name).read()).select(
            lit(name).alias("entity"), "fields"
        )
        for name in staging.EXPORT_STEMS
    )


def capture_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that were inserted, updated or deleted between the two latest exports."""
    manifest = {ACCOUNTS.name: staging.EXPORT_STEMS[ACCOUNTS.name]}
    return staging.compare_exports(
        read_manifest(spark, manifest, Dataset(spark, data_dir).file_lines()), ACCOUNTS
    )


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift and malformed lines for each delivered file."""
    return file_checks.audit_deliveries(Dataset(spark, data_dir).file_lines())


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from a full scan of its records."""
    return file_checks.infer_column_types(Dataset(spark, data_dir).file_lines())


def _to_string_fields(typed_df: DataFrame, entity: Entity) -> DataFrame:
    string_columns = {name: F.col(name).cast("string") for name in entity.columns[1:]}
    fields = [
        translate(col, " ", "T") if name == entity.time_column else col
        for name, col in string_columns.items()
    ]
    return typed_df.select(lit(entity.name), entity.key, array(*fields)).toDF(
        "entity", "business_key", "fields"
    )
