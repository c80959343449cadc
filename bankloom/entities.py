"""Entity definitions: schemas, cleaning functions, validation rules and deduplication policies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bankloom.functions.numbers import (
    DEGREES,
    MONEY,
    coerce_numeric,
    round_money,
    strict_integer,
)
from bankloom.functions.text import (
    as_column,
    code_or_none,
    collapse_whitespace,
    fill_null_token,
    normalize_code,
    normalize_email,
    normalize_phone,
    title_case,
)
from bankloom.functions.times import parse_mixed_date, time_or_epoch
from bankloom.operators.dedupe import DedupePolicy
from bankloom.operators.rules import ColumnRule

# These columns uniquely identify a raw row, and sorting by them gives ingestion order.
LINEAGE_COLUMNS = ("ingest_ts", "source_file", "rownum_in_file")
LOAD_COLUMNS = ("ingest_ts", "source_file")


@dataclass(frozen=True)
class Field(ColumnRule):
    """A typed column with its validation rules and the cleaning function applied to its raw text."""

    clean: Callable[[Column], Column] = as_column


@dataclass(frozen=True)
class Entity:
    """Definition of a record type. The first field is the business key.

    ``file_order`` is the column order of files and raw tables where it differs from the typed table.
    ``parent`` names the entity referenced by a required foreign key. With a keep-first deduplication policy,
    rules are validated on the deduplicated record, except for the columns in ``checked_per_row``.
    """

    name: str
    policy: DedupePolicy
    fields: tuple[Field, ...]
    file_order: tuple[str, ...] = ()
    parent: str | None = None
    checked_per_row: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        return list(self.file_order or self.columns)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    @property
    def raw_schema(self) -> StructType:
        lineage_fields = map(
            StructField, LINEAGE_COLUMNS, (TimestampNTZType(), StringType(), LongType())
        )
        return StructType(
            [
                *lineage_fields,
                *[StructField(name, StringType()) for name in self.raw_columns],
            ]
        )

    @property
    def keeps_first(self) -> bool:
        return self.policy in (DedupePolicy.FIRST_FILLED, DedupePolicy.FIRST_ROW)

    @property
    def time_column(self) -> str | None:
        return next(
            (
                f.name
                for f in self.fields
                if isinstance(f.dtype, (DateType, TimestampNTZType))
            ),
            None,
        )

    def with_time_formats(self, formats: Sequence[str]) -> Entity:
        """Return a copy that falls back to these Spark datetime patterns when no built-in format matches."""

        def add_formats(field: Field) -> Field:
            needs_formats = formats and field.name == self.time_column
            return (
                replace(field, clean=partial(field.clean, formats=tuple(formats)))
                if needs_formats
                else field
            )

        return replace(self, fields=tuple(map(add_formats, self.fields)))


def _key(name: str, width: int) -> Field:
    return Field(name, width=width, required=True, clean=normalize_code)


def _foreign_key_field(name: str, required: bool = True) -> Field:
    return Field(name, width=20, required=required, clean=code_or_none)


def _time(name: str) -> Field:
    return Field(name, TimestampNTZType(), clean=time_or_epoch)


def _coordinate_field(name: str) -> Field:
    return Field(
        name, DEGREES, junk_is_null=True, clean=partial(coerce_numeric, dtype=DEGREES)
    )


CUSTOMERS = Entity(
    "customers",
    DedupePolicy.FIRST_FILLED,
    (
        _key("customer_id", 20),
        Field("name", width=200, clean=title_case),
        Field("dob", DateType(), clean=parse_mixed_date),
        Field("kyc_status", width=20, clean=code_or_none),
        Field(
            "email",
            width=200,
            clean=lambda text: normalize_email(fill_null_token(text)),
        ),
        Field("phone", width=15, clean=normalize_phone),
        Field("address", width=400, clean=collapse_whitespace),
        Field("city", width=60),
        Field("state", width=60),
        Field(
            "zip", IntegerType(), required=True, clean=partial(strict_integer, digits=7)
        ),
        Field("country", width=60),
    ),
    checked_per_row=("zip",),
)

ACCOUNTS = Entity(
    "accounts",
    DedupePolicy.LAST_ROW,
    (
        _key("account_id", 20),
        _foreign_key_field("customer_id"),
        Field(
            "type",
            width=30,
            clean=lambda text: title_case(fill_null_token(text), collapse=False),
        ),
        Field("balance", MONEY, clean=round_money),
        Field("currency", width=4),
        Field("status", width=20),
        _time("opened_at"),
        _foreign_key_field("branch_id", required=False),
    ),
    file_order=(
        "account_id",
        "customer_id",
        "type",
        "currency",
        "balance",
        "status",
        "opened_at",
        "branch_id",
    ),
    parent="customers",
)

MERCHANTS = Entity(
    "merchants",
    DedupePolicy.LAST_ROW,
    (
        _key("merchant_id", 20),
        Field("name", width=50, required=True, clean=title_case),
        Field("mcc", IntegerType(), clean=partial(strict_integer, digits=6)),
        Field("category", width=50, clean=title_case),
        Field("city", width=20),
        Field("state", width=2),
        Field("country_code", width=2),
    ),
)

BRANCHES = Entity(
    "branches",
    DedupePolicy.LAST_ROW,
    (
        _key("branch_id", 20),
        Field("name", width=50, required=True, clean=title_case),
        Field("city", width=20),
        Field("state", width=2),
        Field("country", width=20),
    ),
)

GEOS = Entity(
    "geos",
    DedupePolicy.FIRST_ROW,
    (
        _key("geo_id", 20),
        Field("ip", width=15, required=True),
        Field("city", width=20),
        Field("region", width=2),
        Field("country", width=20),
        _coordinate_field("lat"),
        _coordinate_field("lon"),
    ),
)

TRANSACTIONS = Entity(
    "transactions",
    DedupePolicy.LAST_DISTINCT,
    (
        _key("txn_id", 30),
        _foreign_key_field("src_account_id"),
        _foreign_key_field("dst_account_id"),
        _foreign_key_field("merchant_id"),
        Field("amount", MONEY, junk_is_null=True, clean=coerce_numeric),
        Field("currency", width=10),
        Field("channel", width=10),
        _time("ts"),
        Field("status", width=120, clean=code_or_none),
    ),
)

LOGINS = Entity(
    "logins",
    DedupePolicy.LAST_DISTINCT,
    (
        _key("login_id", 30),
        _foreign_key_field("customer_id"),
        _foreign_key_field("device_id"),
        _foreign_key_field("geo_id"),
        Field("channel", width=10),
        _time("ts"),
        Field("result", width=120),
    ),
    file_order=(
        "login_id",
        "customer_id",
        "device_id",
        "geo_id",
        "ts",
        "channel",
        "result",
    ),
)

DEVICES = Entity(
    "devices",
    DedupePolicy.LAST_DISTINCT,
    (
        _key("device_id", 30),
        Field("fingerprint", width=100, required=True),
        Field("os", width=50, required=True, clean=code_or_none),
        Field("model", width=100, required=True),
    ),
)

SANCTIONS = Entity(
    "sanctions",
    DedupePolicy.LAST_DISTINCT,
    (
        _key("sanction_id", 30),
        Field("list_name", width=100, required=True),
        Field("entity_name", width=100, required=True, clean=title_case),
        Field("risk_level", width=10, required=True),
    ),
)

# Listed in load order: parents come before their children.
ENTITIES = {
    entity.name: entity
    for entity in (
        CUSTOMERS,
        ACCOUNTS,
        MERCHANTS,
        BRANCHES,
        GEOS,
        TRANSACTIONS,
        LOGINS,
        DEVICES,
        SANCTIONS,
    )
}

# Alerts are included in exports and change data capture like the other entities, but are never cleaned.
ALERT_SCHEMA = (
    StructType()
    .add("alert_id", "string")
    .add("case_id", "string")
    .add("entity_type", "string")
    .add("entity_id", "string")
    .add("reason_code", "string")
    .add("risk_score", "double")
    .add("created_ts", "timestamp_ntz")
)

# Source database schemas and expected file columns for all ten entities, including alerts.
SOURCE_SCHEMAS = {name: entity.schema for name, entity in ENTITIES.items()} | {
    "alerts": ALERT_SCHEMA
}
FILE_COLUMNS = {name: entity.raw_columns for name, entity in ENTITIES.items()} | {
    "alerts": ALERT_SCHEMA.names
}
