"""Licences in documents: notices, file headers and full texts, by the Dice coefficient over word bigrams."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import stored

#: Common notices and file headers by SPDX identifier. The full texts are in license_texts.
NOTICES = {
    "MIT": ["Released under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License."""],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                                                     "Attribution-NonCommercial 4.0 International License."],
}
GNU_NOTICE = "This work is licensed under the GNU {name} Public License, version {version}."
GNU_HEADER = """
    This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
    License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License
    for more details. You should have received a copy of the GNU {name} Public License along with this {what}.
    If not, see <https://www.gnu.org/licenses/>."""
GNU = {"GPL-2.0": ("General", "2", "program"), "GPL-3.0": ("General", "3", "program"),
       "LGPL-2.1": ("Lesser General", "2.1", "library"), "LGPL-3.0": ("Lesser General", "3", "library"),
       "AGPL-3.0": ("Affero General", "3", "program")}
LENGTH_STEP = 1.1  # from one length of compared passages to the next


def notices(spark: SparkSession) -> DataFrame:
    """Templates of the common licences: (license, template)."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows += [(license_, form.format(name=name, version=version, what=what))
             for license_, (name, version, what) in GNU.items() for form in (GNU_NOTICE, GNU_HEADER)]
    rows += [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
             for file in sorted(files("cohortkit.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)]
    return spark.createDataFrame(rows, "license string, template string")


def license_matches(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text",
                    least: float = 0.8) -> DataFrame:
    """Licences that a passage of a document matches: (key, license, line_no, score).

    `templates` has the columns license and template. Texts are compared in
    lower case without punctuation, as sets of word pairs; a line or template
    of a single word is compared as itself. A passage is any run of words, over
    line ends too. It can only reach `least` if its size is close to the
    template's, so passages of such lengths are compared, at the places where
    they have most pairs in common with the template. Of passages that share
    half of their words only the one nearest to its template counts. The best
    passage of a licence is returned, the first among equals; line_no is the
    line where it starts, or -1 if it is the whole text. Null and empty texts
    match nothing.
    """
    reach = (2 - least) / least  # how much larger the larger of two matching sets can be
    known = _templates(templates, reach)
    likely = _likely(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), known)
    pairs = known.select("template", "license", "t_size", "lengths", F.explode("t_pairs").alias("pair"))
    by_template = Window.partitionBy("row", "template")
    hits = (likely.select("row", F.explode("places").alias("p")).select("row", "p.*").join(F.broadcast(pairs), "pair")
            .repartition("row", "template")
            .withColumn("before", F.lag("at").over(Window.partitionBy("row", "template", "pair").orderBy("at")))
            .withColumn("found", F.count(F.when(F.col("before").isNull(), 1)).over(by_template))
            .where(F.col("found") >= F.col("t_size") / reach))
    passages = _fullest(hits, reach).join(hits.select("row", "template", "at", "pair"), ["row", "template"]).where(
        F.col("at").between(F.col("start"), F.col("start") + F.col("length") - 1))
    passages = (passages.groupBy("row", "template", "license", "t_size", "start", "length")
                .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count_distinct("pair").alias("common")))
    inside = F.slice("pairs", F.col("first") + 1, F.col("last") - F.col("first") + 1)
    whole = (F.col("first") == 0) & (F.col("last") == F.size("pairs") - 1)
    scored = (passages.join(likely.select("row", "doc", "pairs", "line_of"), "row")
              .withColumn("score", 2 * F.col("common") / (F.size(F.array_distinct(inside)) + F.col("t_size")))
              .where(F.col("score") >= least)
              .select("row", "doc", "license", "first", "last", "score",
                      F.when(whole, -1).otherwise(F.get("line_of", F.col("first"))).alias("line_no")).distinct())
    best = F.max_by(F.struct("line_no", "score"), F.struct("score", -F.col("line_no")))
    return (_nearest(scored).groupBy("doc", "license").agg(best.alias("best"))
            .select(F.col("doc").alias(key), "license", "best.line_no", "best.score"))


def _templates(templates: DataFrame, reach: float) -> DataFrame:
    """Each template's pairs, the passage lengths to compare it with, and pairs of which every match has one."""
    steps, factor = [], 1 / reach
    while factor < reach:
        steps.append(factor)
        factor *= LENGTH_STEP
    lengths = F.array_distinct(F.transform(F.array(*map(F.lit, [*steps, 1.0, reach])),
                                           lambda f: F.greatest(F.lit(1), F.round(f * F.size("all")).cast("int"))))
    longest_first = F.array_sort("t_pairs", lambda a, b: F.length(b) - F.length(a))  # long words are rare
    return (templates.select("license", F.xxhash64("license", "template").alias("template"),
                             _bigrams(_words(F.col("template"))).alias("all"))
            .where(F.size("all") > 0).withColumn("t_pairs", F.array_distinct("all")).withColumn("t_size", F.size("t_pairs"))
            .select("license", "template", "t_pairs", "t_size", lengths.alias("lengths"),
                    F.slice(longest_first, F.lit(1), (F.col("t_size") - F.ceil(F.col("t_size") / reach) + 1).cast("int"))
                    .alias("signs")))


def _likely(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents with a sign of some template: their pairs, the line of each, and the places of all that is compared.

    Split texts are written once, so that no later step splits them again.
    """
    signs = sorted(r.sign for r in known.select(F.explode("signs").alias("sign")).distinct().collect())
    listed = ", ".join(f"'{sign}'" for sign in signs) or "null"  # letters, digits and blanks only
    split = (docs.select(F.monotonically_increasing_id().alias("row"), "doc",  # the filter stays behind a row number
                         F.transform(F.split("text", "\n"), _words).alias("lines"))
             .withColumn("pairs", _bigrams(F.flatten("lines")))
             .where(F.expr(f"exists(pairs, p -> p in ({listed})) or exists(lines, l -> size(l) = 1 and l[0] in ({listed}))"))
             .select("row", "doc", "lines", "pairs"))
    line_of = F.flatten(F.transform("lines", lambda words, i: F.array_repeat(i, F.size(words))))
    found = stored(stored(split, "licence-candidates")
                   .select("row", "doc", "pairs", F.flatten("lines").alias("words"), line_of.alias("line_of")),
                   "licence-words")
    placed = lambda texts: F.transform(texts, lambda x, i: F.struct(i.alias("at"), x.alias("pair")))
    line = lambda at: F.get("line_of", at)
    alone = F.filter(placed("words"), lambda p: (F.size("words") > 1) & ~line(p["at"]).eqNullSafe(line(p["at"] - 1))
                     & ~line(p["at"]).eqNullSafe(line(p["at"] + 1)))
    return found.select("row", "doc", "pairs", "line_of", F.concat(placed("pairs"), alone).alias("places"))


def _fullest(hits: DataFrame, reach: float) -> DataFrame:
    """Where passages of each length have most of a template's pairs, once per half length.

    A pair counts in the passages that start after its place before, and so
    late that they hold it: one more from the first such start on, one less
    after its own place.
    """
    each = hits.withColumn("length", F.explode("lengths"))
    enter = F.greatest(F.coalesce(F.col("before") + 1, F.lit(0)), F.col("at") - F.col("length") + 1)
    changes = F.array(F.struct(enter.alias("start"), F.lit(1).alias("more")),
                      F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("more")))
    passage = ["row", "template", "license", "t_size", "length"]
    along = Window.partitionBy("row", "template", "length").orderBy("start")
    return (each.select(*passage, F.explode(changes).alias("c")).select(*passage, "c.*")
            .withColumn("common", F.sum("more").over(along)).where(F.col("common") >= F.col("t_size") / reach)
            .groupBy(*passage, F.floor(2 * F.col("start") / F.col("length")))
            .agg(F.max_by("start", F.struct("common", -F.col("start"))).alias("start")).select(*passage, "start"))


def _nearest(passages: DataFrame) -> DataFrame:
    """The passages without those that share half of the longer one's words with a better one of another licence.

    Such passages differ in length by a factor of two at most, and their middles
    by less than a length, so they meet in a neighbouring cell of a grid.
    """
    size = F.col("last") - F.col("first") + 1
    grid = passages.withColumn("level", F.floor(F.log2(size)))
    cell = F.floor((F.col("first") + F.col("last")) / 2 / F.pow(F.lit(2.0), F.col("level")))
    near = F.array(*map(F.lit, (-1, 0, 1)))
    better = (grid.withColumn("level", F.explode(F.transform(near, lambda i: F.col("level") + i)))
              .withColumn("cell", F.explode(F.transform(near, lambda i: cell + i)))
              .select("row", "level", "cell", *(F.col(c).alias(f"b_{c}") for c in ("license", "first", "last", "score"))))
    shared = F.least("last", "b_last") - F.greatest("first", "b_first") + 1
    beaten = ((F.col("license") != F.col("b_license"))
              & (F.struct("b_score", "b_license") > F.struct("score", "license"))
              & (2 * shared >= F.greatest(size, F.col("b_last") - F.col("b_first") + 1)))
    a, b = grid.withColumn("cell", cell).alias("a"), better.alias("b")
    same = (F.col("a.row") == F.col("b.row")) & (F.col("a.level") == F.col("b.level")) & (F.col("a.cell") == F.col("b.cell"))
    return a.join(b, same & beaten, "left_anti")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _bigrams(words: Column) -> Column:
    """Neighbouring words in pairs; a single word as itself."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.when(F.size(words) > 1, pairs).otherwise(words)
