"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the full output of the previous stage. All but the
last are filters that preserve the schema and values of ``docs``. Rows with a null ``doc_id`` are dropped, rows are
deduplicated by ``doc_id``, and empty input produces empty output; see ``bankloom.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, least, lit

from bankloom.llm.corpus import deduplicate_by_id, exclude_documents
from bankloom.llm.decontamination import find_benchmark_overlap
from bankloom.llm.exact_dedup import find_exact_duplicates, without_white_space
from bankloom.llm.language_id import predict_with_labels, learn_profiles, median_scores
from bankloom.llm.packing import pack_documents
from bankloom.llm.simhash import find_near_duplicates
from bankloom.llm.tokens import Vocabulary
from bankloom.sources.folders import materialize
from bankloom.sources.tables import Table

# Random Latin letters score up to 0.2 by chance; clean Latin-script text of any length scores about 0.29 or higher.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language better than chance.

    Language profiles are trained on the ``lang`` column of ``docs``. If none can be trained, every document containing
    a letter is kept. Even clean text scores low in scripts with thousands of characters, so the threshold is capped
    at half the language's median score. Profiles and medians both use every document that has a ``lang`` label.
    """
    profiles = learn_profiles(docs, docs_per_language=None)
    if not profiles.grams:
        return deduplicate_by_id(docs).filter(col("text").rlike(r"\p{L}"))
    predictions = predict_with_labels(docs, profiles)
    with_medians = predictions.join(
        broadcast(median_scores(predictions)), "lang_pred", "left"
    )
    threshold = least(col("usual_score") / 2, lit(MIN_LANGUAGE_SCORE))
    return exclude_documents(docs, with_medians.filter(col("score") < threshold))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (smallest id on ties). Null is treated as empty."""
    groups = find_exact_duplicates(docs, without_white_space, prefer_longest=True)
    return exclude_documents(docs, groups.filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash near-duplicates. Texts without words form one cluster."""
    return exclude_documents(
        docs, find_near_duplicates(docs).filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in ``benchmark`` passages. Texts without words are kept."""
    overlap = find_benchmark_overlap(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return exclude_documents(docs, overlap.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its offset in a 2,048-token sequence."""
    return pack_documents(docs, Vocabulary()).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage to the table ``<folder>/<stage>`` and skip completed stages.

    A checkpoint is only used once fully written, so an interrupted run resumes at the unfinished stage. Use a
    different ``folder`` for different input documents.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs
