"""Fixtures that build small corpora with edge-case rows."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "count row label rank score fingerprint component_id keep_id kept hash content start length ids offset "
    "n_tokens tokenizer lines ranges window guess __group a.b"
).split()


@pytest.fixture
def documents(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame from ``doc_id, text[, lang[, source]]`` rows.

    The rows are written to two Parquet files, with extra columns that have conflicting names, and read back.
    """

    def make_documents(rows):
        columns = list(zip(*[(*row, None, None, None)[:4] for row in rows])) or [[]] * 4
        schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                "lang": pa.string(),
                "source": pa.string(),
            }
        )
        table = pa.table([list(column) for column in columns], schema=schema)
        folder = tmp_path_factory.mktemp("docs")
        for name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table[: len(table) // 2], folder / "1.parquet")
        pq.write_table(table[len(table) // 2 :], folder / "2.parquet")
        return spark.read.parquet(str(folder))

    return make_documents


@pytest.fixture
def odd_corpus(documents):
    """Return a factory that assigns sequential ids to texts and adds edge-case rows.

    The factory returns the DataFrame and a mapping from each ``doc_id`` to its expected text.
    """
    rng = Random(0)
    long_text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(80_000))

    def make_corpus(texts):
        expected = dict(enumerate(texts)) | {
            -1: "",
            -2: "",
            -3: " \t\n",
            -4: "twice",
            -5: "wins",
            2**62: long_text,
        }
        edge_cases = [
            (-1, None),
            (-4, "twice"),
            (-5, "loses"),
            (-5, None),
            (None, "no id"),
            (None, None),
        ]
        rows = [*(item for item in expected.items() if item[0] != -1), *edge_cases]
        rng.shuffle(rows)
        return documents(rows), expected

    return make_corpus
