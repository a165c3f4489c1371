"""Benchmark decontamination with a positional inverted index of the training documents.

The index holds, document by document, the postings of every term that occurs
in a benchmark: term and word position, ordered by term. It is built in one
pass over the texts and stored, partitioned like the documents. A search walks
each benchmark phrase from its rarest term in the corpus to its most frequent
one, and intersects the postings after taking off each term's offset in the
phrase; what is left are exact occurrences, or near ones with a `slack`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cohortkit.llm.storage import stored
from cohortkit.llm.words import ALPHANUMERIC, byte_rows, word_codes

BLOCK_WORDS = 1_000_000  # benchmark words that one search holds in a task
POSTINGS = "n_words int, terms array<int>, places array<int>"


def phrase_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", width: int = 13, slack: int = 0) -> DataFrame:
    """Where documents quote benchmark items: one row (key, n_words, matches) per document row.

    A phrase is `width` consecutive words of an item, or the whole item if it
    has fewer. `matches` lists (item, first, last): the word positions, from 0,
    of each stretch that phrases of the item cover. With `slack` above 0, a
    term may lie that many words off its place in the phrase (proximity).
    Words are runs of letters, digits and characters beyond ASCII, A-Z lowered.
    Null and empty texts have no words; items without id or words are ignored.
    The benchmark's words are held on the driver at 8 bytes each.
    """
    ids, items = [], []
    for row in benchmark.select(F.col(item).alias("i"), F.col(item_text).alias("t")).toLocalIterator():
        codes = word_codes(np.frombuffer((row.t or "").encode(), np.uint8), ALPHANUMERIC)
        if row.i is not None and len(codes):
            ids.append(row.i)
            items.append(codes)
    vocabulary = np.unique(np.concatenate(items)) if items else np.zeros(0, np.uint64)

    index = stored(docs.select(F.col(key).alias("key"), _postings(F.col(text), vocabulary).alias("p"))
                   .select("key", "p.*"), "phrase-index")
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in (index.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
                        .toLocalIterator()):  # one row per benchmark term
        frequency[term] = count

    kind = benchmark.schema[item].dataType
    found, start = [], 0
    while start < len(items):
        end, words = start, 0
        while end < len(items) and (end == start or words + len(items[end]) <= BLOCK_WORDS):
            words += len(items[end])
            end += 1
        phrases = Phrases([np.searchsorted(vocabulary, x) for x in items[start:end]], frequency, width, slack)
        found.append(_search(phrases, ids[start:end], kind))
        start = end
    empty = F.array().cast(_matches_type(kind))
    return index.select(F.col("key").alias(key), "n_words", (F.concat(*found) if found else empty).alias("matches"))


def _postings(text: Column, vocabulary: np.ndarray) -> Column:
    def postings(texts: pa.Array) -> pa.Array:
        sizes, terms, places = [], [], []
        for row in byte_rows(texts):
            codes = word_codes(row, ALPHANUMERIC)
            term = np.searchsorted(vocabulary, codes)
            known = np.flatnonzero(term < len(vocabulary))
            known = known[vocabulary[term[known]] == codes[known]]
            known = known[np.argsort(term[known], kind="stable")]
            sizes.append(len(codes))
            terms.append(term[known].astype(np.int32))
            places.append(known.astype(np.int32))
        offsets = pa.array(np.cumsum([0, *map(len, terms)], dtype=np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *x])))
                 for x in (terms, places)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), *lists], ["n_words", "terms", "places"])

    postings.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(postings, POSTINGS)(text)


class Phrases:
    """Benchmark phrases, found by their rarest term."""

    def __init__(self, items: list[np.ndarray], frequency: np.ndarray, width: int, slack: int):
        self.slack = slack
        counts = [max(1, len(x) - width + 1) for x in items]
        starts = np.cumsum([0, *map(len, items)])
        first = np.concatenate([s + np.arange(c) for s, c in zip(starts, counts)])
        self.item = np.repeat(np.arange(len(items)), counts)
        self.length = np.repeat([min(len(x), width) for x in items], counts)
        offsets = np.minimum(np.arange(width), self.length[:, None] - 1)  # a short phrase repeats its last term
        terms = np.concatenate(items)[first[:, None] + offsets]
        rarest = np.argsort(frequency[terms], axis=1, kind="stable")
        self.offsets = np.take_along_axis(offsets, rarest, axis=1).astype(np.int16)
        self.terms = np.take_along_axis(terms, rarest, axis=1).astype(np.int32)
        self.by_anchor = np.argsort(self.terms[:, 0], kind="stable")
        self.bounds = np.searchsorted(self.terms[self.by_anchor, 0], np.arange(len(frequency) + 1))

    def find(self, n_words: int, terms: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int]]:
        """The stretches (item, first, last) of a document that phrases cover."""
        counts = self.bounds[terms + 1] - self.bounds[terms]
        anchors = np.flatnonzero(counts)
        if not len(anchors):
            return []
        counts = counts[anchors]
        ahead = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        phrase = self.by_anchor[np.repeat(self.bounds[terms[anchors]], counts) + ahead]
        begin = np.repeat(places[anchors], counts) - self.offsets[phrase, 0]
        fits = (begin >= 0) & (begin + self.length[phrase] <= n_words)
        phrase, begin = phrase[fits], begin[fits]
        at = np.full(n_words + 2 * self.slack, -1, np.int32)
        at[places + self.slack] = terms
        for i in range(1, self.terms.shape[1]):
            if not len(phrase):
                return []
            spot, term = begin + self.offsets[phrase, i], self.terms[phrase, i]
            met = np.any([at[spot + off] == term for off in range(2 * self.slack + 1)], axis=0)
            phrase, begin = phrase[met], begin[met]
        stretches: list[tuple[int, int, int]] = []
        for item, first, last in sorted(zip(self.item[phrase].tolist(), begin.tolist(),
                                            (begin + self.length[phrase] - 1).tolist())):
            if stretches and stretches[-1][0] == item and first <= stretches[-1][2] + 1:
                stretches[-1] = (item, stretches[-1][1], max(last, stretches[-1][2]))
            else:
                stretches.append((item, first, last))
        return stretches


def _matches_type(item_type) -> ArrayType:
    return ArrayType(StructType([StructField("item", item_type), StructField("first", IntegerType()),
                                 StructField("last", IntegerType())]))


def _search(phrases: Phrases, ids: list, item_type) -> Column:
    names = pa.array(ids)

    def search(n_words: pa.Array, terms: pa.Array, places: pa.Array) -> pa.Array:
        offsets = terms.offsets.to_numpy()
        term, place = terms.values.to_numpy(), places.values.to_numpy()
        rows = [phrases.find(n, term[a:b], place[a:b])
                for n, a, b in zip(n_words.to_pylist(), offsets[:-1], offsets[1:])]
        flat = np.array([m for row in rows for m in row], np.int32).reshape(-1, 3)
        matches = pa.StructArray.from_arrays([names.take(pa.array(flat[:, 0])), *map(pa.array, flat.T[1:])],
                                             ["item", "first", "last"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)], dtype=np.int32)), matches)

    search.__annotations__ = {"n_words": pa.Array, "terms": pa.Array, "places": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, _matches_type(item_type))("n_words", "terms", "places")
