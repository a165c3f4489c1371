"""Contamination, fingerprints, licences, URL lists, archives and mixing. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from datetime import date

import pytest
import zstandard
from pyspark.sql import functions as F

from cohortkit.llm.contamination import phrase_matches
from cohortkit.llm.fingerprints import anchors, fingerprint, likeness
from cohortkit.llm.licenses import license_matches, notices
from cohortkit.llm.mixing import cyclic_weights, plan_mix, repeats
from cohortkit.llm.url_lists import listed_at_fetch
from cohortkit.llm.warc import archive, read_records

DOCS = "doc_id long, text string, terms string"


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["the", "of", "ä1", "x", "Yes", "no", "lamp"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 5, 9]))) for i in range(12)] + [(50, None), (51, "?!"), (None, "the of")]
    docs = [(i, text(rng.choice([0, 1, 30, 200])), "") for i in range(40)] + [(99, None, "")]
    found = phrase_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"),
                           width=5).collect()
    for row, (_, doc, _) in zip(sorted(found), sorted(docs)):
        words, want = _words(doc), set()
        for item, phrase in items:
            terms = _words(phrase)
            size = min(5, len(terms))
            for start in range(len(terms) - size + 1 if terms and item is not None else 0):
                want |= {(item, at + i) for at in range(len(words) - size + 1) for i in range(size)
                         if words[at:at + size] == terms[start:start + size]}
        assert row.n_words == len(words)
        assert {(m.item, i) for m in row.matches for i in range(m.first, m["last"] + 1)} == want


def test_slack_finds_phrases_with_an_extra_word(spark):
    docs = spark.createDataFrame([(1, "here the old red lamp burns", "")], DOCS)
    items = spark.createDataFrame([(1, "the red lamp burns")], "item_id long, text string")
    assert phrase_matches(docs, items).first().matches == []
    assert phrase_matches(docs, items, slack=1).first().matches != []
    assert phrase_matches(docs, items.limit(0)).first().matches == []


def test_fingerprints(spark):
    rng = random.Random(8)
    text = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    rows = [(1, text, text), (2, text, "new start " + text), (3, text, text[::-1]), (4, None, ""), (5, "ab", "ab c")]
    df = spark.createDataFrame(rows, "doc_id long, a string, b string")
    found = df.select("doc_id", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("l"),
                      anchors(F.col("a")).alias("x"), anchors(F.col("b")).alias("y")).orderBy("doc_id").collect()
    assert [r.l for r in found][0] == 1 and found[1].l > 0.9 and found[2].l < 0.1 and found[3].l == 1 and found[4].l == 0
    moved = {c: p for c, p in zip(found[1].y.codes, found[1].y.places)}
    assert all(moved[c] - p == 10 for c, p in zip(found[1].x.codes[5:], found[1].x.places[5:]))


def test_licences(spark):
    docs = [(1, "Some text.\nreleased under the MIT license", ""), (2, "Released", ""), (3, None, ""), (4, "", ""),
            (5, "This work is licensed under the GNU General Public License, version 3.", "")]
    found = license_matches(spark.createDataFrame(docs, DOCS), notices(spark)).collect()
    assert {(r.doc_id, r.license): r.score for r in found} == {(1, "MIT"): 1.0, (5, "GPL-3.0"): 1.0}


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
APACHE_HEADER = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#     http://www.apache.org/licenses/LICENSE-2.0
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""


def test_licence_passages_inside_longer_documents(spark):
    prose = " ".join(f"word{i} of the story" for i in range(400))
    lesser = "This work is licensed under the GNU Lesser General Public License, version 3."
    docs = [(1, f"{prose}\n{MIT_TEXT}\n{prose}", ""), (2, f"{prose} {' '.join(MIT_TEXT.split())} {prose}", ""),
            (3, f"import os\n{APACHE_HEADER}\n{prose}", ""), (4, "This project is released under the MIT License.", ""),
            (5, f"{prose} It is released under the MIT\nLicense. {prose}", ""), (6, prose, ""),
            (7, f"{prose}\n{lesser}\n{lesser.replace('Lesser ', '')}", ""), (8, f"{prose}\n{lesser}", "")]
    found = {}
    for r in license_matches(spark.createDataFrame(docs, DOCS), notices(spark)).collect():
        found.setdefault(r.doc_id, {})[r.license] = r.line_no
    assert found == {1: {"MIT": 1}, 2: {"MIT": 0}, 3: {"Apache-2.0": 1}, 4: {"MIT": 0}, 5: {"MIT": 0},
                     7: {"LGPL-3.0": 1, "GPL-3.0": 2}, 8: {"LGPL-3.0": 1}}


def test_a_licence_text_matches_itself_and_single_words_match_lines(spark):
    texts = notices(spark).where("length(template) > 600")
    docs = texts.select(F.col("license").alias("doc_id"), F.concat(F.lit("Read this\n"), "template").alias("text"))
    found = license_matches(docs, notices(spark)).where("doc_id = license").collect()
    assert {r.doc_id for r in found} == {r.license for r in texts.collect()} and all(r.score > 0.99 for r in found)
    word = spark.createDataFrame([("X", "Unlicense")], "license string, template string")
    docs = spark.createDataFrame([(1, "a b\nunlicense\nc", ""), (2, "the unlicense word", "")], DOCS)
    assert [(r.doc_id, r.line_no, r.score) for r in license_matches(docs, word).collect()] == [(1, 1, 1.0)]


def test_lists_count_as_of_the_fetch(spark):
    entries = [("bad.example", date(2024, 1, 5), True), ("bad.example", date(2024, 2, 1), False),
               ("a.bad.example", date(2024, 1, 7), True), (None, date(2024, 1, 1), True)]
    pages = [(1, "http://a.bad.example/x", date(2024, 1, 4)), (2, "http://a.bad.example/x", date(2024, 1, 5)),
             (3, "http://u@A.bad.example:80/x", date(2024, 1, 7)), (4, "https://bad.example", date(2024, 2, 1)),
             (5, None, date(2024, 1, 9)), (6, "http://notbad.example/", date(2024, 1, 9))]
    found = listed_at_fetch(spark.createDataFrame(pages, "page_id long, url string, fetched_at date"),
                            spark.createDataFrame(entries, "domain string, changed_at date, listed boolean")).collect()
    assert {r.page_id: r.domain for r in found} == {2: "bad.example", 3: "a.bad.example"}


def test_archives_round_trip(spark):
    pages = [(1, "http://x/", "é" * 600), (2, "http://y/\r\n", "é" * 600), (3, None, None), (4, "", "a\r\n\r\nb"),
             (5, "http://z/", "a\r\n\r\nb"), (6, "http://w/", "w" * 3_000_000)]
    index = archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    found = {r.key: r for r in read_records(index).collect()}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert found[key].payload_digest == hashlib.sha1(payload).hexdigest()
        assert found[key].payload_bytes == len(payload)
        assert found[key].payload == (None if key == 1 else payload)
    assert (found[1].record_type, found[1].refers_to) == ("revisit", 2)
    assert archive(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_records_have_the_fields_that_the_format_requires(spark):
    row = archive(spark.createDataFrame([(1, "http://x/", "a")], "page_id long, url string, html string")).first()
    with open(row.bundle.removeprefix("file:"), "rb") as bundle:
        head = zstandard.ZstdDecompressor().decompressobj().decompress(bundle.read()).split(b"\r\n\r\n")[0].decode()
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= fields.keys()
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])


def test_mix_meets_capped_targets(spark):
    rows = [(i, s, 1 + i % 7) for i, s in enumerate(["big"] * 9000 + ["small"] * 300 + [None] * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = plan_mix(docs, cyclic_weights(docs, "source"), "doc_id", "source", "size")
    taken = (repeats(docs, plan, "doc_id", "source", "size").groupBy("source")
             .agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"),
                  F.sum("size").alias("size"), F.max("repeats").alias("most")).collect())
    total, by = sum(r[2] for r in rows), {r.source: r for r in taken}
    assert by["small"].target == 3 * by["small"]["size"] and by["small"].most == 3
    rest = total - by["small"].target
    assert by["big"].target == pytest.approx(rest / 4) and by[None].target == pytest.approx(rest * 3 / 4)
    assert all(abs(r.taken - r.target) <= 7 for r in taken)
    empty = docs.limit(0)
    assert repeats(empty, plan_mix(empty, cyclic_weights(empty, "source"), "doc_id", "source", "size"),
                   "doc_id", "source", "size").count() == 0


def test_small_sources_with_long_documents_come_near_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, f"s{i % 6}", int(rng.lognormvariate(5, 1.2))) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, source string, size long")
    taken = repeats(docs, plan_mix(docs, cyclic_weights(docs, "source"), "doc_id", "source", "size"), "doc_id", "source", "size")
    for r in (taken.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"),
                                          F.first("target").alias("target"), F.max("repeats").alias("most")).collect()):
        assert r.taken == pytest.approx(r.target, rel=0.02) and r.most <= 3
