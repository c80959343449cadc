"""The cleaning pipeline shared by all entities: clean, validate, and deduplicate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    transform,
    when,
)

from bankloom.entities import ENTITIES, LINEAGE_COLUMNS, Entity, Field
from bankloom.functions.text import normalize_code, null_if_empty
from bankloom.operators.columns import (
    compute_once,
    drop_null_keys,
    require_columns,
    union_all,
)
from bankloom.operators.dedupe import DedupePolicy, deduplicate_by_key
from bankloom.operators.key_filter import KeyFilter
from bankloom.operators.ordered import has_skewed_key
from bankloom.operators.rules import check_foreign_key
from bankloom.sources.folders import (
    COMPRESSION_OPTIONS,
    Folder,
    materialize,
    new_scratch_path,
)

UNKNOWN_PARENT = "unknown_parent"
# Below this size on disk, shuffling all cleaned rows is cheaper than finding the duplicate keys first.
MIN_BYTES_TO_SIFT = 4 << 20


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop the lineage columns. Call this last, because deduplication depends on them."""
    return df.drop(*LINEAGE_COLUMNS)


@cache
def _cleaning_expr(field: Field) -> Column:
    """Return a field's cleaning expression, cached because building it takes hundreds of JVM calls."""
    return field.clean(col(field.name))


def _cast_to_strings(raw: DataFrame, entity: Entity) -> DataFrame:
    require_columns(
        raw, [*LINEAGE_COLUMNS, *entity.columns], f"The raw {entity.name} table"
    )
    string_rows = raw.select(
        *LINEAGE_COLUMNS, *[null_if_empty(name).alias(name) for name in entity.columns]
    )
    return string_rows.withColumn("raw", struct(*entity.columns))


def clean_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return every raw row with its lineage, its typed columns, and the original strings in a ``raw`` struct."""
    return _cast_to_strings(raw, entity).withColumns(
        {field.name: _cleaning_expr(field) for field in entity.fields}
    )


def _clean_fields_in_generator(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Clean ``fields`` inside a generator expression that wraps the whole row.

    Downstream filters then reuse the values instead of recomputing them, and codegen emits a separate method for
    this step, small enough for the JVM to optimize. This is a third faster than a single projection.
    """
    cleaned_columns = {
        field.name: _cleaning_expr(field).alias(field.name) for field in fields
    }
    return rows.select(
        inline(
            array(struct(*[cleaned_columns.get(name, name) for name in rows.columns]))
        )
    )


@cache
def _violated_rule(field: Field) -> Column:
    return field.broken_by(col(field.name), col(f"raw.{field.name}"))


def has_violation(fields: Sequence[Field]) -> Column:
    """Return whether a row from ``clean_values`` fails validation on any of ``fields``."""
    return coalesce(
        lit(None), *[_violated_rule(field) for field in fields if field.has_rules]
    ).isNotNull()


def collect_violations(fields: Sequence[Field]) -> Column:
    """Return a row's rule violations as an array of structs with ``column_name``, ``raw_value`` and ``rule``."""
    checks = [
        struct(
            lit(field.name).alias("column_name"),
            col(f"raw.{field.name}").alias("raw_value"),
            _violated_rule(field).alias("rule"),
        )
        for field in fields
        if field.has_rules
    ]
    check_results = array(*checks).cast(
        "array<struct<column_name: string, raw_value: string, rule: string>>"
    )
    return F.filter(check_results, lambda check: check["rule"].isNotNull())


def filter_invalid_rows(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the rows from ``clean_values`` that fail validation on any of ``fields``."""
    return (
        compute_once(rows, is_bad=has_violation(fields)).filter("is_bad").drop("is_bad")
    )


def _with_rejection_reasons(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    reasons = transform(
        collect_violations(fields),
        lambda violation: concat_ws(":", violation["column_name"], violation["rule"]),
    )
    return rows.select(*LINEAGE_COLUMNS, "raw.*", reasons.alias("reasons"))


class Cleaning:
    """The cleaning pipeline for one raw table, with each stage exposed as a DataFrame. Nothing is written.

    ``parents`` is the typed table of the entity's parent, if it has one. Pass a precomputed filter of duplicate
    keys as ``repeats`` to avoid a separate scan for skewed keys.
    """

    def __init__(
        self,
        raw: DataFrame,
        entity: Entity,
        parents: DataFrame | None = None,
        repeats: KeyFilter | None = None,
    ):
        self.entity = entity
        self._raw = raw
        self._parents = parents
        self._repeats = repeats
        self.row_checks = [
            f
            for f in entity.fields
            if not entity.keeps_first or f.name in entity.checked_per_row
        ]
        self.record_checks = [
            field for field in entity.fields if field not in self.row_checks
        ]

    @cached_property
    def rows(self) -> DataFrame:
        """The cleaned rows, including invalid ones."""
        rows = clean_values(self._raw, self.entity)
        return (
            drop_null_keys(rows, self.entity.key) if self.entity.keeps_first else rows
        )

    @cached_property
    def checked_rows(self) -> DataFrame:
        """All rows, cleaned once and flagged with ``is_bad``. Only rows that may still be rejected keep ``raw``."""
        rows = _cast_to_strings(self._raw, self.entity)
        for has_rules in (True, False):
            rows = _clean_fields_in_generator(
                rows,
                [field for field in self.entity.fields if field.has_rules == has_rules],
            )
        rows = rows.withColumn("is_bad", has_violation(self.row_checks))
        if self.entity.parent or self.record_checks:
            return rows
        return rows.withColumn("raw", when(col("is_bad"), col("raw")))

    @cached_property
    def versions(self) -> DataFrame:
        """The input to deduplication: rows that pass the row-level and foreign key checks."""
        if not self.entity.parent:
            return self._valid_rows
        return self._valid_rows.join(
            self._parent_keys, self._parent_keys.columns, "left_semi"
        )

    @cached_property
    def records(self) -> DataFrame:
        """One record per key, with the lineage of the selected row, before ``record_checks`` are applied."""
        return self._resolve(
            self.versions if self.record_checks else self.versions.drop("raw")
        )

    @cached_property
    def typed(self) -> DataFrame:
        """The valid, deduplicated rows for the typed table."""
        return self.records.filter(~has_violation(self.record_checks)).select(
            self.entity.columns
        )

    @cached_property
    def rejected_rows(self) -> DataFrame:
        """The rows rejected before deduplication, with their lineage, raw values and ``reasons``."""
        rejected = _with_rejection_reasons(self._bad_rows, self.row_checks)
        if not self.entity.parent:
            return rejected
        (foreign_key,) = self._parent_keys.columns
        orphans = check_foreign_key(self._valid_rows, self._parent_keys, foreign_key)
        reasons = array(lit(f"{foreign_key}:{UNKNOWN_PARENT}"))
        return rejected.unionByName(
            orphans.select(*LINEAGE_COLUMNS, "raw.*", reasons.alias("reasons"))
        )

    @cached_property
    def rejected(self) -> DataFrame:
        """All rejections: individual rows, plus records that fail validation after deduplication."""
        parts = [self.rejected_rows] if self.row_checks else []
        if self.record_checks:
            parts.append(self.rejected_records(self.records))
        return union_all(parts)

    def rejected_records(self, records: DataFrame) -> DataFrame:
        """Return the ``records`` that fail validation, each represented by its first raw row."""
        return _with_rejection_reasons(
            filter_invalid_rows(records, self.record_checks), self.record_checks
        )

    def _resolve(self, versions: DataFrame) -> DataFrame:
        # This policy aggregates twice, so repartition by key to share one shuffle, unless a skewed key needs
        # map-side aggregation first.
        if (
            self.entity.policy is DedupePolicy.LAST_DISTINCT
            and not self._has_large_key()
        ):
            versions = versions.repartition(self.entity.key)
        return deduplicate_by_key(
            versions, [self.entity.key], LINEAGE_COLUMNS, self.entity.policy
        )

    def _has_large_key(self) -> bool:
        return has_skewed_key(
            self._raw, normalize_code(self.entity.key), self._max_key_rows()
        )

    def _max_key_rows(self) -> int | None:
        return self._repeats.max_key_rows() if self._repeats else None

    @cached_property
    def _bad_rows(self) -> DataFrame:
        return filter_invalid_rows(self.rows, self.row_checks)

    @cached_property
    def _valid_rows(self) -> DataFrame:
        fields = self.entity.fields
        rows = _clean_fields_in_generator(
            _cast_to_strings(self._raw, self.entity),
            [field for field in fields if field.has_rules],
        )
        valid_rows = drop_null_keys(rows, self.entity.key).filter(
            ~has_violation(self.row_checks)
        )
        return _clean_fields_in_generator(
            valid_rows, [field for field in fields if not field.has_rules]
        )

    @cached_property
    def _parent_keys(self) -> DataFrame:
        if self._parents is None:
            raise ValueError(
                f"Cleaning {self.entity.name} needs the typed {self.entity.parent} table"
            )
        return self._parents.select(ENTITIES[self.entity.parent].key)


def typed_rows(
    raw: DataFrame, entity: Entity, parents: DataFrame | None = None
) -> DataFrame:
    """Compute ``Cleaning.typed``, shuffling only duplicate keys at the cost of two extra scans of ``raw``."""
    keyed_rows = raw.withColumn("_key", normalize_code(entity.key))
    repeats = KeyFilter.of_repeats(keyed_rows, ["_key"])
    duplicate_cleaning, unique_cleaning = (
        Cleaning(part, entity, parents, repeats) for part in repeats.split(keyed_rows)
    )
    return duplicate_cleaning.typed.union(
        unique_cleaning.versions.filter(
            ~has_violation(unique_cleaning.record_checks)
        ).select(entity.columns)
    )


class CheckedCleaning(Cleaning):
    """A cleaning pipeline whose stages all read a materialized copy of ``checked_rows``."""

    def __init__(
        self,
        all_rows: DataFrame,
        entity: Entity,
        parents: DataFrame | None = None,
        repeats: KeyFilter | None = None,
    ):
        super().__init__(all_rows, entity, parents, repeats)
        self.all_rows = self.checked_rows = all_rows
        self.rows = (
            drop_null_keys(all_rows, entity.key) if entity.keeps_first else all_rows
        )

    def _has_large_key(self) -> bool:
        return has_skewed_key(self.all_rows, col(self.entity.key), self._max_key_rows())

    @cached_property
    def _bad_rows(self) -> DataFrame:
        return self.rows.filter("is_bad")

    @cached_property
    def _valid_rows(self) -> DataFrame:
        return (
            drop_null_keys(self.all_rows, self.entity.key)
            .filter(~col("is_bad"))
            .drop("is_bad")
        )


class StoredCleaning(CheckedCleaning):
    """A cleaning pipeline for jobs that need both the typed and the rejected rows.

    The raw table is scanned and cleaned once, then materialized to scratch storage for every stage to read.
    """

    def __init__(
        self, raw: DataFrame, entity: Entity, parents: DataFrame | None = None
    ):
        self._path = new_scratch_path(raw.sparkSession, "cleaned")
        super().__init__(
            materialize(
                Cleaning(raw, entity).checked_rows,
                path=self._path,
                **COMPRESSION_OPTIONS,
            ),
            entity,
            parents,
        )

    @cached_property
    def is_large(self) -> bool:
        """Whether the materialized data is large enough to justify an extra Spark job to avoid a scan or shuffle."""
        return (
            Folder(self.all_rows.sparkSession, self._path).size() >= MIN_BYTES_TO_SIFT
        )

    @cached_property
    def records(self) -> DataFrame:
        if self._sifted:
            flagged_cleaning, unique_rows = self._sifted
            return unique_rows.unionByName(flagged_cleaning.records)
        return materialize(super().records) if self.record_checks else super().records

    @cached_property
    def stored_typed(self) -> DataFrame:
        """The ``typed`` rows, materialized as needed so that reading them twice does not repeat a shuffle."""
        if self._sifted:
            flagged_cleaning, unique_rows = self._sifted
            return unique_rows.select(self.entity.columns).union(
                materialize(flagged_cleaning.typed, **COMPRESSION_OPTIONS)
            )
        return (
            self.typed
            if self.record_checks
            else materialize(self.typed, **COMPRESSION_OPTIONS)
        )

    @cached_property
    def _bad_rows(self) -> DataFrame:
        if self._sifted:
            flagged_cleaning, _ = self._sifted
            return flagged_cleaning._bad_rows
        return super()._bad_rows

    @cached_property
    def _sifted(self) -> tuple[CheckedCleaning, DataFrame] | None:
        """For a large table, a cleaning pipeline over the invalid or duplicate-key rows, and the remaining rows.

        A valid row with a unique key is kept under every deduplication policy, so it needs no shuffle. The other
        rows are materialized in one scan and reused by all downstream stages.
        """
        needs_join_or_record_checks = self.entity.parent or self.record_checks
        if needs_join_or_record_checks or not self.is_large:
            return None
        repeats = KeyFilter.of_repeats(self.all_rows, [self.entity.key])
        flagged_rows, unique_rows = repeats.split(self.all_rows, also=col("is_bad"))
        flagged_cleaning = CheckedCleaning(
            materialize(flagged_rows, **COMPRESSION_OPTIONS),
            self.entity,
            repeats=repeats,
        )
        return flagged_cleaning, CheckedCleaning(
            unique_rows, self.entity
        ).versions.drop("raw")
