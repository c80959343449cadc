"""Queries that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from bankloom.llm.decontamination import find_benchmark_overlap
from bankloom.llm.exact_dedup import find_exact_duplicates, without_white_space
from bankloom.llm.language_id import identify_languages, learn_profiles
from bankloom.llm.line_dedup import remove_aligned_blocks
from bankloom.llm.packing import (
    count_packing_groups,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from bankloom.llm.simhash import find_near_duplicates
from bankloom.llm.suffix_dedup import remove_repeated_passages
from bankloom.llm.token_shards import write_training_shards
from bankloom.llm.tokens import Vocabulary
from bankloom.llm.toxicity import learn_toxicity, score_toxicity
from bankloom.sources.folders import new_scratch_path


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and summarize the removed and remaining text."""
    return remove_repeated_passages(_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and flag documents with at least 5% overlap."""
    return find_benchmark_overlap(
        _table(spark, data_dir), _table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose SimHash (4-word shingles) is within Hamming distance 4."""
    components = find_near_duplicates(_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each chunk with a checksum of its token ids."""
    docs = _table(spark, data_dir)
    chunks = (
        chunk_documents(docs, Vocabulary())
        .withColumn("ids", crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )
    return assign_chunks_to_sequences(chunks, count_packing_groups(docs))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = _table(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and keep the longest in each group."""
    return find_exact_duplicates(
        _table(spark, data_dir), without_white_space, prefer_longest=True
    )


def texts_without_copied_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing blocks of lines duplicated from an earlier document."""
    return remove_aligned_blocks(_table(spark, data_dir))


def training_shard_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary shards (to a scratch path by default) and return the sequence index."""
    vocabulary = Vocabulary()
    id_bytes = vocabulary.id_bytes()
    chunks = pack_documents(_table(spark, data_dir), vocabulary, id_bytes=id_bytes)
    return write_training_shards(
        chunks,
        folder or new_scratch_path(spark, "shards"),
        "epoch-0",
        id_bytes=id_bytes,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels from training."""
    docs = _table(spark, data_dir)
    held_out = _assign_fold(5) == 0
    scores = score_toxicity(
        docs, learn_toxicity(docs, _table(spark, data_dir, "labels").filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )
