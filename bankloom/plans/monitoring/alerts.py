"""Source system alerts, which are only available through the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, sort_array

from bankloom.entities import ALERT_SCHEMA
from bankloom.operators.changes import unwrap_changes
from bankloom.operators.ordered import row_number, with_window_columns
from bankloom.plans.changes.change_log import replay_events
from bankloom.sources.folders import materialize


def get_current_alerts(events: DataFrame) -> DataFrame:
    """Return the current state of the alerts after applying all updates and deletes."""
    row_images = replay_events(events, ["ALERTS"]).select(col("row_image").alias("row"))
    return unwrap_changes(row_images, ALERT_SCHEMA)


def get_alerted_customers(events: DataFrame) -> DataFrame:
    """Materialize the distinct ``customer_id`` values referenced by current alerts."""
    return materialize(
        get_current_alerts(events)
        .select(col("entity_id").alias("customer_id"))
        .distinct()
    )


def rank_cases(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts to one row per case, ranked by highest risk score and then oldest first."""
    cases = (
        alerts.dropna(subset="case_id")
        .groupBy("case_id")
        .agg(
            count("*").alias("alert_count"),
            count_distinct("entity_id").alias("entity_count"),
            sort_array(collect_set("reason_code")).alias("reasons"),
            F.max("risk_score").alias("top_score"),
            F.min("created_ts").alias("opened_at"),
        )
    )
    score = col("top_score")
    opened_at = col("opened_at")
    sort_keys = [score.isNull(), -score, opened_at.isNull(), opened_at, "case_id"]
    return with_window_columns(
        materialize(cases), [], sort_keys, queue_position=row_number()
    )
