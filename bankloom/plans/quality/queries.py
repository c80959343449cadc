"""Data quality queries that run against a directory of raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bankloom.entities import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    SANCTIONS,
    TRANSACTIONS,
    Entity,
)
from bankloom.operators.columns import union_all
from bankloom.plans.bank import BankDataset
from bankloom.plans.quality import cleaning_audits, raw_checks
from bankloom.session import run_in_parallel
from bankloom.sources.warehouse import Warehouse

TIME_COLUMNS = {
    "customers": "dob",
    "accounts": "opened_at",
    "transactions": "ts",
    "logins": "ts",
}


def _run_audit_per_entity(
    bank: BankDataset,
    audit: Callable[[DataFrame, Entity], DataFrame],
    entity_names: Iterable[str] = ENTITIES,
) -> DataFrame:
    def audit_entity(name: str) -> DataFrame:
        return audit(bank.raw(ENTITIES[name]), ENTITIES[name]).select(
            lit(name).alias("entity"), "*"
        )

    return union_all(run_in_parallel(bank.spark, audit_entity, entity_names))


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value that violates a not-null, length or numeric constraint of its typed table."""
    return _run_audit_per_entity(
        BankDataset(spark, data_dir), raw_checks.rule_violations
    )


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw account rows that would violate the foreign key to customers, with the reason."""
    bank = BankDataset(spark, data_dir)
    return raw_checks.find_orphan_accounts(
        bank.raw(ACCOUNTS), bank.raw(CUSTOMERS), bank.typed(CUSTOMERS)
    )


def strict_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load would fail in strict mode, and at which row."""
    bank = BankDataset(spark, data_dir)

    def validate_entity_loads(raw: DataFrame, entity: Entity) -> DataFrame:
        return raw_checks.validate_loads(
            raw, entity, bank.stored(ENTITIES[entity.parent]) if entity.parent else None
        )

    return _run_audit_per_entity(bank, validate_entity_loads)


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that appear in more than one raw row, for all nine entities."""
    return _run_audit_per_entity(BankDataset(spark, data_dir), raw_checks.repeated_keys)


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were ingested more than once, regardless of file name."""
    return _run_audit_per_entity(BankDataset(spark, data_dir), raw_checks.copied_loads)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, whitespace padding, distinct values and length."""
    return _run_audit_per_entity(
        BankDataset(spark, data_dir), raw_checks.profile_columns
    )


def time_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates and timestamps that fall back to a default or are ambiguous, per entity and ingest date."""

    def count_fallbacks(raw: DataFrame, entity: Entity) -> DataFrame:
        return raw_checks.time_fallbacks(raw, TIME_COLUMNS[entity.name])

    return _run_audit_per_entity(
        BankDataset(spark, data_dir), count_fallbacks, TIME_COLUMNS
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's ingest dates, flagging late loads and unusually high or low row counts."""
    return _run_audit_per_entity(
        BankDataset(spark, data_dir),
        lambda raw, _: raw_checks.detect_load_anomalies(raw),
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected rows and lost keys by rule, to help prioritize source fixes."""
    bank = BankDataset(spark, data_dir)
    return _run_audit_per_entity(
        bank,
        lambda _, entity: cleaning_audits.summarize_rejections(bank.cleaning(entity)),
    )


def customer_cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit log of every customer value changed by cleaning."""
    audit_log = cleaning_audits.find_changed_customer_values(
        BankDataset(spark, data_dir).raw(CUSTOMERS)
    )
    return Warehouse.temporary(spark).save("customer_cleaning_log", audit_log)


def ignored_customer_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer updates that are ignored because deduplication keeps the first value."""
    bank = BankDataset(spark, data_dir)
    cleaning = bank.cleaning(CUSTOMERS)
    return cleaning_audits.find_ignored_corrections(cleaning.versions, cleaning.typed)


def compare_duplicate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose balance depends on the deduplication policy."""
    return cleaning_audits.compare_balances_by_dedup_policy(
        BankDataset(spark, data_dir).raw(ACCOUNTS)
    )


def reconcile_transaction_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals that account for every ingested transaction row."""
    return cleaning_audits.count_transaction_outcomes(
        BankDataset(spark, data_dir).raw(TRANSACTIONS)
    )


def late_transaction_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction ingestion lag per business date, to show when a date's data is complete."""
    bank = BankDataset(spark, data_dir)
    return cleaning_audits.compute_arrival_delays(
        bank.typed(TRANSACTIONS), bank.raw(TRANSACTIONS)
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the typed tables that have no matching parent row."""
    related_entities = [
        entity for entity in ENTITIES.values() if entity is not SANCTIONS
    ]
    tables = BankDataset(spark, data_dir).for_joining(*related_entities)
    return cleaning_audits.find_dangling_foreign_keys(
        {entity.name: table for entity, table in zip(related_entities, tables)}
    )
