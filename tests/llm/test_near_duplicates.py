"""Near duplicates and line removal against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from cohortkit.llm.components import connected_components
from cohortkit.llm.jaccard_join import near_duplicates
from cohortkit.llm.line_dedup import dedup_lines
from corpus_pipeline import new_lines

SCHEMA = "doc_id long, text string, component long"


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows) -> dict:
    sets = {i: _shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyz")
    passage = [word() for _ in range(20)]
    rows = [(1000, None, 1), (1001, "", 1), (1002, " \n\t", 1), (1003, "one", 1), (1004, "ONE", 1), (1005, "one two", 1)]
    for base in range(12):
        words = [word() for _ in range(rng.choice([6, 30, 90, 200]))] + passage * (base % 2)
        for copy in range(rng.choice([1, 2, 30])):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 2, 3])):
                changed[rng.randrange(len(changed))] = word()
            rows.append((len(rows) * 7 % 997, " ".join(changed), copy))
    rows = list({r[0]: r for r in rows}.values())
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows)


def test_empty_table_repeated_rows_and_null_keys(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(4, "a b c d e f", 0), (4, "a b c d e f", 0), (None, "x y", 0), (9, "A b c d e f", 0)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found if r.doc_id) == [(4, 4), (4, 4), (9, 4)]
    assert len(found) == 4


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def _within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_lines_equal_brute_force(spark):
    rng = random.Random(11)
    lines = ["".join(rng.choice("abc é") for _ in range(rng.randint(20, 40))) for _ in range(25)]
    lines += ["A" * 20, "A" * 21, "A" * 22, "B" + "A" * 20]
    docs = []
    for doc in range(60):
        text = []
        for _ in range(rng.randint(0, 5)):
            line = rng.choice(lines)
            place = rng.randrange(len(line))
            text.append(rng.choice([line, line[:place] + line[place + 1:], line[:place] + "z" + line[place:],
                                    line[:place] + "z" + line[place + 1:], "short"]))
        docs.append((doc, "\n".join(text), 0))
    docs.append((60, None, 0))
    seen, want = [], {}
    for doc, text, _ in docs:
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < 20:
                if not line.strip() or line not in seen:
                    kept.append(line)
                seen.append(line)
                continue
            if not any(_within_one_edit(line, other) for other in seen if len(other) >= 20):
                kept.append(line)
            seen.append(line)
        want[doc] = None if text is None else "\n".join(kept)
    found = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string, line long"))
    assert found.columns == ["doc_id", "text", "line", "lines_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == want
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_of_a_document_leave_nothing_behind(spark):
    text = "Menu\n\nAll rights reserved\nA line with more than twenty characters."
    docs = spark.createDataFrame([(1, text), (2, text), (3, "Menus\n\nmenu")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in dedup_lines(docs).collect()}
    assert found == {1: (text, 0), 2: ("", 3), 3: ("Menus\n\nmenu", 0)}
    assert {r.doc_id for r in new_lines(spark, docs, "").collect()} == {1, 3}
