"""Tests for patience diff alignment and the removal of duplicate line blocks."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import pytest

from bankloom.llm.line_dedup import patience_alignment, remove_aligned_blocks
from tests.comparison import assert_same_rows


def longest_common_length(left: list[int], right: list[int]) -> int:
    row = [0] * (len(right) + 1)
    for left_line in left:
        prev_row, row = row, [0]
        for i, right_line in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_line == right_line
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def test_alignment_is_monotonic_and_matches_lcs_length_for_unique_lines():
    rng = Random(1)
    for trial in range(400):
        left, right = (
            rng.sample(range(20), 12) if trial % 2 else rng.choices(range(8), k=12)
            for _ in "lr"
        )
        aligned = patience_alignment(left, right)
        assert all(left[a] == right[b] for a, b in aligned)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(aligned))
        assert trial % 2 == 0 or len(aligned) == longest_common_length(left, right)


def test_aligns_repeated_lines_adjacent_to_unique_line():
    assert patience_alignment([1, 0, 5, 0, 2], [3, 0, 0, 5, 0, 4]) == [
        (1, 2),
        (2, 3),
        (3, 4),
    ]


def test_removes_duplicate_blocks_and_keeps_isolated_short_lines(odd_corpus):
    a, b, c, d, e, footer = (
        f"{name}: " + "a line that is long enough to count " * 2 for name in "abcdef"
    )
    page = [f"{n} {a}" for n in range(3)]
    cases = [
        ([a, "", b, c, "Yes."], None, []),
        (["new", f"  {a}\r", "", b, "newer", c], ["new", "newer"], [0]),
        ([d, footer, e], None, []),
        ([b, "mine", d, footer], ["mine"], [0, 2]),
        (["Yes.", "no"], None, []),
        *[([f"text {n}", footer], [f"text {n}"], [2]) for n in range(8)],
        (page, None, []),
        *[([*page, f"copy {n}"], [f"copy {n}"], [13]) for n in range(30)],
        (page, [], [13]),
    ]
    docs, texts = odd_corpus(["\n".join(lines) for lines, _, _ in cases])
    expected = {
        doc_id: (doc_id, text, text.count("\n") + 1, 0, [])
        for doc_id, text in texts.items()
    }
    for doc_id, (lines, kept_lines, partner_ids) in enumerate(cases):
        if partner_ids:
            expected[doc_id] = (
                doc_id,
                "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
                partner_ids,
            )
    assert_same_rows(
        remove_aligned_blocks(docs, rare_docs=5).collect(), expected.values()
    )


@pytest.mark.parametrize("copies", [50, 5000])
def test_removes_duplicate_blocks_regardless_of_frequency(documents, copies):
    block = "b" * 60
    page = "\n".join(letter * 30 for letter in "vwxyz")
    texts = [
        text for n in range(copies) for text in (f"above {n}\n{block}\nbelow {n}", page)
    ]
    expected = texts[:2] + [
        text for n in range(1, copies) for text in (f"above {n}\nbelow {n}", "")
    ]
    assert [
        row.text
        for row in sorted(remove_aligned_blocks(documents(enumerate(texts))).collect())
    ] == expected


def remove_duplicate_line_runs(corpus: list[list[str]], doc_id: int) -> list[str]:
    """Brute-force reference: drop every run of lines totalling 50 bytes or more that occurs in an earlier document."""
    lines, removed = corpus[doc_id], set()
    earlier_texts = ["\n".join(["", *other, ""]) for other in corpus[:doc_id]]
    for start, stop in combinations(range(len(lines) + 1), 2):
        run = "\n".join(["", *lines[start:stop], ""])
        if len("".join(lines[start:stop])) >= 50 and any(
            run in other for other in earlier_texts
        ):
            removed.update(range(start, stop))
    return [line for i, line in enumerate(lines) if i not in removed]


def test_random_documents_match_brute_force(documents):
    rng = Random(2)
    pool = [f"<{n:03}{'x' * rng.randrange(60)}>" for n in range(150)]
    starts_by_doc = [rng.choices(range(150), k=3) for _ in range(80)]
    corpus = [
        sorted({line for i in starts for line in pool[i : i + rng.randint(1, 8)]})
        for starts in starts_by_doc
    ]
    expected = {n: "\n".join(remove_duplicate_line_runs(corpus, n)) for n in range(80)}
    rows = remove_aligned_blocks(
        documents(enumerate(map("\n".join, corpus))), rare_docs=7
    ).collect()
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(
        row.n_removed_lines
        == len(corpus[row.doc_id]) - len(expected[row.doc_id].split())
        for row in rows
    )
    assert sum(row.n_removed_lines > 0 for row in rows) == 77


def test_removes_blocks_not_aligned_with_first_occurrence_of_their_lines(documents):
    a, b, passage = (letter * 60 for letter in "abp")
    x, y = "x" * 30, "y" * 30
    reordered = [[a, b], [b, a], [b, a]]
    repeated = [
        ["1", passage, "2", passage, "3"],
        ["4", passage, "5"],
        ["6", passage, "7", passage, "8"],
    ]
    scattered = [[x], [y], [x, y], ["9", x, y]]
    result = remove_aligned_blocks(
        documents(enumerate(map("\n".join, reordered + repeated + scattered)))
    )
    changed = {
        row.doc_id: (row.text, row.partner_ids)
        for row in result.collect()
        if row.n_removed_lines
    }
    assert changed == {
        1: ("", [0]),
        2: ("", [0]),
        4: ("4\n5", [3]),
        5: ("6\n7\n8", [3]),
        9: ("9", [8]),
    }


def test_reordered_repeated_and_blank_lines_match_brute_force(documents):
    rng = Random(3)
    pool = [
        "",
        "",
        *(
            letter * size
            for letter, size in zip("abcdefgh", (1, 5, 12, 20, 25, 30, 49, 50))
        ),
    ]
    corpus = [rng.choices(pool, k=rng.randint(1, 20)) for _ in range(200)]
    expected = {n: "\n".join(remove_duplicate_line_runs(corpus, n)) for n in range(200)}
    rows = remove_aligned_blocks(documents(enumerate(map("\n".join, corpus)))).collect()
    assert {row.doc_id: row.text for row in rows} == expected
