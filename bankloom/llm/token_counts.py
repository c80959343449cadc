"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from bankloom.llm.corpus import deduplicate_by_id
from bankloom.llm.tokens import Vocabulary
from bankloom.sources.folders import materialize, scratch_scope
from bankloom.sources.tables import Table

GROUP = ["source", "lang", "tokenizer"]
LEDGER_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long"
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one positive ledger entry per document. Null and empty texts count as zero tokens."""
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text", "source", "lang")
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    counts = vocabulary.map_ids(
        texts,
        lambda doc_ids, _, offsets: [doc_ids, np.diff(offsets)],
        "doc_id long, n_tokens long",
    )
    version = lit(vocabulary.version).alias("tokenizer")
    n_docs = lit(1).cast("long").alias("n_docs")
    return (
        docs.drop("text")
        .join(counts, "doc_id")
        .select("doc_id", "source", "lang", version, n_docs, "n_tokens")
    )


def _sum_signed_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Sum signed entries by ``keys``, dropping groups that net to zero."""
    sums = entries.groupBy(keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter("n_docs <> 0 OR n_tokens <> 0")


class TokenRollup:
    """Token totals in a shared ``folder``, aggregated from a ledger of signed per-document entries stored with them.

    Only new and updated texts are tokenized. A document's previous counts are read from the ledger and retracted with
    negative entries, so deletes need only ids and the totals are updated from the batch's net changes alone. A null
    source or language forms its own group. Irregular rows are handled as described in the package documentation.
    Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._ledger = Table(spark, f"{folder}/ledger")
        self._totals = Table(spark, f"{folder}/totals")
        self._ledger.ensure(LEDGER_SCHEMA)
        self._totals.ensure(TOTALS_SCHEMA)

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_tokens`` for each non-empty group."""
        return self._totals.read()

    def commit(
        self,
        batch_id: str,
        vocabulary: Vocabulary,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Apply a batch exactly once. The call is idempotent per ``batch_id`` and safe to retry after any failure.

        ``upserts`` holds new or updated ``doc_id, text, source, lang`` rows, which replace their previous counts for
        this vocabulary. ``deletes`` holds the ``doc_id`` values to remove for all vocabularies; unknown ids are
        ignored. An id in both is deleted and then inserted.
        """
        if not batch_id:
            raise ValueError("A batch needs a name")
        self._catch_up()
        if not self._ledger.has_label(batch_id):
            with scratch_scope(self.spark):
                self._ledger.append(
                    self._entries(vocabulary, upserts, deletes), batch_id
                )
            self._catch_up()

    def _catch_up(self) -> None:
        """Apply the ledger's latest batch to the totals if it is missing. The ledger is the source of truth."""
        for batch_id in self._ledger.labels()[-1:]:
            if not self._totals.has_label(batch_id):
                entries = self._ledger.read_labelled(batch_id).drop("doc_id")
                self._totals.replace(
                    _sum_signed_entries(self.totals().unionByName(entries), GROUP),
                    batch_id,
                )

    def _entries(
        self,
        vocabulary: Vocabulary,
        upserts: DataFrame | None,
        deletes: DataFrame | None,
    ) -> DataFrame:
        ledger = self._ledger.read()
        new_entries = (
            ledger.limit(0)
            if upserts is None
            else materialize(count_tokens(upserts, vocabulary))
        )
        changed_ids = new_entries.select("doc_id", lit(False).alias("deleted"))
        if deletes is not None:
            changed_ids = changed_ids.union(
                deletes.select(col("doc_id").cast("long"), lit(True))
            )
        changed_ids = materialize(
            changed_ids.groupBy("doc_id").agg(F.max("deleted").alias("deleted"))
        )
        # The ledger is written sorted by id, so the range filter skips unrelated files (all files, for new ids).
        previous = ledger.filter(
            col("doc_id").between(
                *changed_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
            )
        )
        previous = previous.join(changed_ids, "doc_id").filter(
            col("deleted") | (col("tokenizer") == vocabulary.version)
        )
        retractions = previous.select(
            "doc_id", *GROUP, -col("n_docs"), -col("n_tokens")
        )
        return _sum_signed_entries(
            new_entries.union(retractions), ["doc_id", *GROUP]
        ).orderBy("doc_id")
