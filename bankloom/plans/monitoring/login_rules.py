"""Rules that detect unauthorized account access from login activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from bankloom.functions.text import normalize_code
from bankloom.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    add_seconds,
    seconds_between,
)
from bankloom.operators.ordered import lag_value, with_window_columns
from bankloom.operators.temporal import sum_in_range
from bankloom.plans.bank import (
    FAILED_RESULTS,
    is_known_code,
    filter_successful_logins,
    filter_known_timestamps,
)
from bankloom.sources.folders import materialize

EARTH_RADIUS_KM = 6371


def haversine_km(a: Column, b: Column) -> Column:
    """Return the haversine distance in kilometres between two structs of ``lat`` and ``lon`` in degrees."""
    lat_term, lon_term = (
        sin(radians(b[axis] - a[axis]) / 2) ** 2 for axis in ("lat", "lon")
    )
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def find_impossible_travel(
    logins: DataFrame, geos: DataFrame, min_km: int = 500, max_kmh: int = 900
) -> DataFrame:
    """Find successful logins over ``min_km`` from the customer's previous one that imply a speed above ``max_kmh``."""
    valid_geos = geos.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    locations = valid_geos.select("geo_id", struct("lat", "lon").alias("place"))
    geo_logins = (
        filter_successful_logins(filter_known_timestamps(logins))
        .filter(is_known_code("customer_id"))
        .join(locations, "geo_id")
    )
    geo_logins = materialize(
        geo_logins.select("customer_id", "ts", "login_id", "place")
    )
    previous_login = lag_value(struct("ts", "login_id", "place"))
    login_pairs = with_window_columns(
        geo_logins, ["customer_id"], ["ts", "login_id"], before=previous_login
    ).select(
        "login_id",
        col("before.login_id").alias("previous_login_id"),
        "customer_id",
        seconds_between("before.ts", "ts").alias("gap_seconds"),
        haversine_km(col("before.place"), col("place")).alias("distance_km"),
    )
    return login_pairs.filter(
        col("distance_km") > greatest(lit(min_km), col("gap_seconds") * max_kmh / HOUR)
    )


def find_account_takeovers(
    logins: DataFrame, window_minutes: int = 10, min_failures: int = 3
) -> DataFrame:
    """Find successful logins right after a burst of failures, and flag whether the device was new to the customer."""
    attempts = filter_known_timestamps(logins).filter(is_known_code("customer_id"))
    columns = ["login_id", "customer_id", "device_id", "ts"]
    attempts = materialize(
        attempts.select(*columns, normalize_code("result").alias("result"))
    )
    successes = filter_successful_logins(attempts).drop("result")
    failures = attempts.filter(col("result").isin(*FAILED_RESULTS))
    window_seconds = window_minutes * MINUTE
    # Few successes follow failures, so prefilter on failures in the current and previous time bucket before the exact count.
    bucket = floor(epoch_seconds("ts") / window_seconds)
    failure_buckets = failures.select(
        "customer_id", explode(array(bucket, bucket + 1)).alias("slot")
    )
    burst_buckets = materialize(
        failure_buckets.groupBy(failure_buckets.columns)
        .count()
        .filter(col("count") >= min_failures)
    )
    candidates = materialize(
        successes.withColumn("slot", bucket).join(
            burst_buckets, failure_buckets.columns, "left_semi"
        )
    )
    start = add_seconds("ts", -window_seconds)
    end = col("ts")
    failure_counts = sum_in_range(
        candidates, failures, "customer_id", "ts", start, end, failures=lit(1)
    )
    device_key = ["customer_id", "device_id"]
    first_seen = materialize(
        successes.groupBy(device_key).agg(F.min("ts").alias("first_ts"))
    )
    is_new_device = when(is_known_code("device_id"), col("ts") == col("first_ts"))
    flagged = failure_counts.filter(col("failures") >= min_failures).join(
        first_seen, device_key
    )
    return flagged.select(*columns, "failures", is_new_device.alias("new_device"))
