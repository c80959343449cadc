"""Shared helpers for the corpus operators: preparing document rows and passing text batches to Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankloom.llm.arrays import slices_by_size
from bankloom.session import apply_defaults
from bankloom.sources.folders import Folder, materialize, new_scratch_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_applications: set[str] = set()
_cleanup_blocks: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_lock = threading.Lock()


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, with all columns. Texts are shuffled only if there are duplicate ids."""
    apply_defaults(docs.sparkSession)
    docs = docs.where(col("doc_id").isNotNull())
    if docs.select("doc_id").groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    rows = docs.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", col("row").cast("string")))
    return rows.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")


def document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` with one row per document, replacing null texts with empty strings."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``excluded_docs``.

    The excluded ids are materialized so that Spark broadcasts them when they are small enough.
    """
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    docs = deduplicate_by_id(docs)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the document count and the total text size in bytes."""
    num_docs, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    return num_docs, total_bytes or 0


def sample_per_label(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return a materialized sample of up to ``sample_size`` ``doc_id, label`` rows per label, selected by id hash.

    A hash threshold first downsamples each label to about twice that size, so no task ranks a large partition.
    """
    counts = materialize(labels.groupBy("label").count())
    sample_key = pmod(xxhash64("doc_id"), 1 << 53) / (1 << 53)
    candidates = labels.join(counts, "label").where(
        sample_key * col("count") < 2 * sample_size + 100
    )
    ranked = candidates.withColumn(
        "rank",
        row_number().over(Window.partitionBy("label").orderBy(sample_key, "doc_id")),
    )
    return materialize(
        ranked.where(col("rank") <= sample_size).select("doc_id", "label")
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _lock:
        if sc.applicationId in _prepared_applications or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        scratch_path = new_scratch_path(spark, "code", lasting=True)
        Folder(spark, scratch_path).write_bytes(
            "bankloom-workers.zip", zip_buffer.getvalue()
        )
        sc.addPyFile(f"{scratch_path}/bankloom-workers.zip")
        _prepared_applications.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(ids, texts)`` slices of about ``max_bytes``, without splitting any document."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        texts = batch["text"]
        for row_slice in slices_by_size(texts, max_bytes):
            yield ids[row_slice], texts[row_slice]


def map_texts(
    texts: DataFrame,
    function: Callable[[np.ndarray, pa.Array], Sequence],
    schema: str,
    max_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply ``function(ids, texts)``, which returns the columns of ``schema``, to slices of whole documents.

    Spark strings can contain invalid UTF-8, which is converted to the Unicode replacement character first.
    """
    utf8_texts = texts.select("doc_id", make_valid_utf8("text").alias("text"))
    return map_batches(
        utf8_texts,
        lambda batches: (
            function(*chunk) for chunk in iter_text_slices(batches, max_bytes)
        ),
        schema,
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each write finishes, instead of at a later garbage collection."""
    with _lock:
        # Contexts may overlap across threads. Each saves the original setting, and the last to exit restores it.
        saved_settings = _cleanup_blocks.setdefault(spark, [])
        saved_settings.append(
            saved_settings[0]
            if saved_settings
            else spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _lock:
            original_setting = saved_settings.pop()
            if not saved_settings:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)
