"""Repeated-line removal against a plain dictionary of line windows."""

from __future__ import annotations

import random

from shelfscan.llm.lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, kept string"


def by_dictionary(docs, size):
    """Expected (id, lines, removed, text); texts here have no blank lines."""
    seen: dict = {}
    result = []
    for i, text in sorted(docs):
        lines, gone, own = text.split("\n") if text else [], set(), {}
        for a in range(len(lines) - size + 1):
            key = tuple(lines[a : a + size])
            if key in seen:
                gone.update(range(a, a + size))
            elif key in own:
                gone.update(range(max(a, own[key] + size), a + size))
            own.setdefault(key, a)
        seen |= own
        result.append((i, len(lines), len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone)))
    return result


def test_matches_a_dictionary_of_windows(spark):
    rng = random.Random(9)
    docs = [(i, "\n".join(rng.choice(["one", "two é", "three"]) for _ in range(rng.choice([0, 1, 2, 5, 30])))) for i in range(60)]
    docs += [(100 + i, "\n".join(f"{rng.randrange(40)} line" for _ in range(50))) for i in range(60)]
    got = remove_repeated_lines(spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA).repartition(4))
    assert sorted(tuple(r) for r in got.collect()) == by_dictionary(docs, 3)


def test_odd_rows(spark):
    docs = [(1, "a\n\nb\r\nc\n"), (2, "x\na\nb\n\n\nc\ny"), (3, None), (4, ""), (5, "\n\n"), (None, "a\nb\nc"), (6, "a\nb"),
            (7, "q\nq\nq\nq\nq"), (8, "a\nb\nc"), (8, "a\nb\nc")]
    got = {}
    for r in remove_repeated_lines(spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA)).collect():
        got.setdefault(r.doc_id, []).append((r.n_removed, r.kept))
    assert got == {1: [(0, "a\n\nb\r\nc\n")], 2: [(3, "x\ny")], 3: [(0, "")], 4: [(0, "")], 5: [(0, "\n\n")],
                   None: [(0, "a\nb\nc")], 6: [(0, "a\nb")], 7: [(2, "q\nq\nq")], 8: [(3, "")] * 2}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
