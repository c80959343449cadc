"""End-to-end monitoring pipeline that turns the typed tables into one alert per customer and reason."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from bankloom.entities import ACCOUNTS, CUSTOMERS, LOGINS, SANCTIONS, TRANSACTIONS
from bankloom.operators.columns import union_all
from bankloom.plans.bank import BankDataset
from bankloom.plans.cleaning.jobs import run_in_dependency_order
from bankloom.plans.monitoring import login_rules, payment_rules, screening
from bankloom.session import run_in_parallel
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse

ALERT_KEY = ["entity_id", "reason_code"]


def collect_alert_evidence(bank: BankDataset) -> DataFrame:
    """Run the alerting checks and return distinct ``entity_id, reason_code, evidence_id`` rows for known customers."""
    tables = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOGINS, SANCTIONS)
    run_in_dependency_order(bank.spark, bank.stored, tables)
    customers, accounts, transactions, logins, sanctions = map(bank.stored, tables)

    def to_evidence(
        findings: DataFrame, reason_code: str, evidence_col: str
    ) -> DataFrame:
        return materialize(
            findings.select("customer_id", lit(reason_code), evidence_col).toDF(
                *ALERT_KEY, "evidence_id"
            )
        )

    def to_aml_evidence(findings: DataFrame, account_col: str) -> DataFrame:
        with_customer = findings.select(
            "txn_id", col(account_col).alias("account_id")
        ).join(accounts, "account_id")
        return to_evidence(with_customer, "AML", "txn_id")

    checks = [
        lambda: to_evidence(
            screening.find_fuzzy_matches(customers, sanctions),
            "SANCTION_HIT",
            "sanction_id",
        ),
        lambda: to_aml_evidence(
            payment_rules.find_cash_structuring(transactions), "src_account_id"
        ),
        lambda: to_aml_evidence(
            payment_rules.find_pass_through(transactions), "account_id"
        ),
        lambda: to_evidence(
            login_rules.find_account_takeovers(logins), "FRAUD", "login_id"
        ),
        lambda: to_evidence(
            customers.filter("kyc_status = 'REFUSED'"), "KYC_FAIL", "customer_id"
        ),
    ]
    evidence = union_all(run_in_parallel(bank.spark, call, checks))
    return evidence.join(
        customers, col("entity_id") == col("customer_id"), "left_semi"
    ).distinct()


def raise_alerts(
    bank: BankDataset, existing_alerts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Run the alerting checks, upsert the output tables ``alert_evidence`` and ``alerts``, and return the latter.

    Each alert is assigned the minimum ``case_id`` among its customer's ``existing_alerts``. Alert IDs are derived
    from the customer and reason, so reruns are idempotent, even after an interrupted run.
    """
    alert_id = concat_ws("-", lit("AL"), "reason_code", "entity_id")
    evidence_table = warehouse.keyed_output(
        "alert_evidence", [*ALERT_KEY, "evidence_id"]
    )
    evidence_table.upsert(collect_alert_evidence(bank).withColumn("alert_id", alert_id))
    evidence_aggs = [
        count("*").alias("evidence_count"),
        F.min("evidence_id").alias("first_evidence_id"),
    ]
    cases = existing_alerts.groupBy("entity_id").agg(F.min("case_id").alias("case_id"))
    raised_alerts = (
        evidence_table.read()
        .groupBy("alert_id", *ALERT_KEY)
        .agg(*evidence_aggs)
        .join(cases, "entity_id", "left")
    )
    alerts_table = warehouse.keyed_output("alerts", ALERT_KEY)
    alerts_table.upsert(
        raised_alerts.select(
            "alert_id", "case_id", *ALERT_KEY, "evidence_count", "first_evidence_id"
        )
    )
    return alerts_table.read()
