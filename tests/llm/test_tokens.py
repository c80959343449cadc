"""Tests for token encoding, packing, counting and shard writing, checked against the reference tokenizer."""

from __future__ import annotations

import os
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bankloom.llm.packing import (
    best_fit_decreasing,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from bankloom.llm.token_counts import TokenRollup
from bankloom.llm.token_shards import (
    feistel_slots,
    read_sequences,
    shard_name,
    write_training_shards,
)
from bankloom.llm.tokens import Encoder, Vocabulary
from bankloom.sources.tables import Table
from tests.comparison import assert_same_rows

WORDS, BYTES = (
    Vocabulary(f"{os.environ['TOKENIZER_DIR']}/{name}.json")
    for name in ("word_bpe_49k", "byte_bpe_50k")
)
REFERENCE_TOKENIZERS = {
    vocabulary: Tokenizer.from_str(vocabulary.definition)
    for vocabulary in (WORDS, BYTES)
}


def encode_token_ids(text: str | None, vocabulary: Vocabulary = WORDS) -> list[int]:
    return (
        REFERENCE_TOKENIZERS[vocabulary]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize(
    "vocabulary", [WORDS, BYTES], ids=["word by word", "whole texts"]
)
def test_encoder_matches_reference_tokenizer(vocabulary):
    fragments = [
        *"abST'.,!?;:|<1 \t\n\v\x1c\0éÉßíàÿ×÷İΣ»中\u00a0\u0085\u0301\u0338\u2003😀",
        "'re",
        "  ",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "J\u030c"]
    rng = Random(1)
    encoder = Encoder(vocabulary.definition)
    samples = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)
    ]
    for texts in (
        samples,
        samples[:50],
        [""],
        ["<|endoftext|>"],
        [chr(code) * 2 + "." for code in range(0x250)],
    ):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encode_token_ids(text, vocabulary) for text in texts
        ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 2048])
def test_best_fit_decreasing_matches_brute_force_search(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    bin_sizes = Counter()
    for item in np.argsort(-lengths, kind="stable"):
        best_fit_size = max(
            (size for size in bin_sizes.values() if size + lengths[item] <= capacity),
            default=0,
        )
        assert offsets[item] == bin_sizes[bin_ids[item]] == best_fit_size
        bin_sizes[bin_ids[item]] += lengths[item]


def test_packed_chunks_reconstruct_every_document(odd_corpus):
    rng = Random(2)
    docs_df, texts = odd_corpus(
        ["a " * size for size in [62, 63, 64, 127, *rng.choices(range(90), k=400)]]
    )
    chunks = assign_chunks_to_sequences(
        chunk_documents(docs_df, WORDS, capacity=64), groups=3, capacity=64
    ).collect()
    tokens = {doc_id: [] for doc_id in texts}
    seq_lengths = Counter()
    for chunk in sorted(chunks):
        assert chunk.start == len(tokens[chunk.doc_id]) and chunk.length == min(
            64, chunk.doc_tokens - chunk.start
        )
        tokens[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert tokens == {
        doc_id: [*encode_token_ids(text), 1] for doc_id, text in texts.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id] <= 64 - chunk.length
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and 64 * len(seq_lengths) - seq_lengths.total() < 3 * 2 * 64
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 65_537])
def test_feistel_slots_form_a_keyed_permutation(count):
    slots, other_slots = (
        feistel_slots(np.arange(count), count, key) for key in ("one", "other")
    )
    assert sorted(slots) == sorted(other_slots) == list(range(count))
    assert feistel_slots(np.array([count - 1]), count, "one") == slots[-1]
    if count >= 1000:
        assert (
            np.abs(
                np.corrcoef([np.arange(count), slots, other_slots]) - np.eye(3)
            ).max()
            < 0.1
        )


def test_shards_read_back_in_slot_order_after_interrupted_write(
    monkeypatch, odd_corpus, tmp_path
):
    docs_df, _ = odd_corpus([f"text {n} " * n for n in range(60)])
    chunks_df = pack_documents(docs_df, WORDS, id_bytes=2)
    shard_dir = str(tmp_path / "the shards")
    original_append = Table.append

    def write_shards(key="k"):
        return write_training_shards(
            chunks_df,
            shard_dir,
            key,
            id_bytes=2,
            sequences_per_shard=50,
            pad_id=7,
            waves=2,
        )

    def fail_on_second_append(table, df, label):
        if table.labels():
            raise InterruptedError
        original_append(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_second_append)
        write_shards()
    with pytest.raises(FileNotFoundError):
        next(read_sequences(shard_dir))
    index = sorted(write_shards().collect())
    records = list(read_sequences(shard_dir))
    sequences = {}
    for chunk in chunks_df.orderBy("offset").collect():
        sequences.setdefault(chunk.sequence_id, []).extend(
            np.frombuffer(chunk.ids, "<u2").tolist()
        )
    assert (
        [row.slot for row in index]
        == sorted(row.sequence_id for row in index)
        == sorted(sequences)
    )
    for row, record in zip(index, records, strict=True):
        assert record.tolist() == sequences[row.sequence_id] + [7] * (
            2048 - row.n_tokens
        )
        assert (row.shard, row.byte_offset, row.crc32) == (
            row.slot // 50,
            row.slot % 50 * 4096,
            crc32(record),
        )
    assert np.array_equal(list(read_sequences(shard_dir, start_slot=77)), records[77:])
    with pytest.raises(ValueError, match="other sequences or settings"):
        write_shards("another key")
    for worker in range(3):
        assert np.array_equal(
            list(read_sequences(shard_dir, 40 + worker, step=3)),
            records[40 + worker :: 3],
        )
    os.truncate(f"{shard_dir}/{shard_name(1)}", 10 * 4096)
    with pytest.raises(EOFError, match="sequence 10"):
        list(read_sequences(shard_dir))


def test_rollup_applies_inserts_updates_and_deletes_exactly_once(
    spark, monkeypatch, documents, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    long_text = "a " * 300_000
    first_batch = [
        *[(1, "a b", "en", "web")] * 2,
        (2, long_text, "en", "web"),
        (3, None),
        (4, "a", "de"),
        (None, "a"),
    ]
    rollup.commit("day 1", WORDS, documents(first_batch))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "replace")
        rollup.commit(
            "new tokenizer",
            BYTES,
            documents([(1, "a  b", "en", "web"), (4, "a", "de")]),
        )
    rollup.commit(
        "day 2.1",
        WORDS,
        documents([(1, "a b c", "fr", "web")]),
        documents([(4,), (4,), (99,), (None,)]),
    )
    rollup.commit("day 1", WORDS, documents(first_batch))
    rollup.commit("nothing", WORDS, documents([]))
    expected = [
        ("web", "en", WORDS.version, 1, 300_000),
        ("web", "fr", WORDS.version, 1, 3),
        (None, None, WORDS.version, 1, 0),
        ("web", "en", BYTES.version, 1, len(encode_token_ids("a  b", BYTES))),
    ]
    assert_same_rows(TokenRollup(spark, str(tmp_path)).totals().collect(), expected)
