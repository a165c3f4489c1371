"""Near-duplicate documents: exact Jaccard join of word shingles by adaptive multi-match prefixes.

Shingles have 64-bit codes, and a document's prefix is its run of smallest
codes. Two documents of n and m shingles that are similar enough share at
least min(need(n), need(m)) tokens of their prefixes when a prefix has
`n - ceil(threshold * n) + need(n)` tokens. Longer prefixes thus ask for more
matches, and a passage that many documents quote no longer makes them
candidates.

1. Screen: every document posts a base prefix, and stays only if enough of
   its tokens occur in other documents' prefixes. Most of a corpus leaves here.
2. Gather: among those left, documents that share their first tokens are
   compared with a few leaders. Large groups of copies fall together, without
   pairs within the group.
3. Join: documents of sizes whose prefix tokens lead to many candidates get
   longer prefixes with a higher need. A higher need lets a document leave out
   more of its frequent tokens. Groups and single documents that still meet
   are compared on their whole sets, block against block.

Equal sets are one class throughout; classes are expanded at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cohortkit.llm.components import connected_components
from cohortkit.llm.key_filter import KeyFilter
from cohortkit.llm.storage import stored
from cohortkit.llm.words import BLANK_SEPARATED, byte_rows, list_column, shingle_set, word_codes

BASE_NEED = 0.1  # matches asked of a base prefix, as a share of the set
LONG_NEED = 0.3  # the same for documents with many expected candidates
COSTLY = 8  # mean number of documents per prefix token from which a document counts as costly
KEYS = 4  # first tokens by which documents are gathered
LEADERS = 64  # documents that newcomers of a gathering are compared with
GATHERING = 2000  # documents per gathering; larger ones are dealt out
BLOCK = 500  # sets per block when groups are compared
SLICE = 4096  # tokens per step of a comparison of blocks
MARKS = 4096  # classes of posted tokens, by which sets without a common token are told apart
PERCENT = 100


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """Per document its number of distinct shingles and its group of near duplicates.

    Returns (key, n_shingles, component_id). Two documents link when their
    shingle sets share at least `percent` of their union; component_id is the
    smallest key that links lead to, the document's own if it has none.
    Texts of fewer than `width` words are one shingle. Empty and null texts
    have none and link with nothing. Rows with equal keys each keep a row; a
    null key stays without component unless a link leads to a document with one.
    """
    members = stored(docs.select(F.col(key).alias("doc"), _signature(F.col(text), width, percent).alias("s"))
                     .select("doc", "s.*"), "shingle-prefixes")
    tokens = members.select("set_id", "n", F.explode("prefix").alias("token"))
    likely = _with_enough_shared(tokens, percent)
    sets = stored(_whole_sets(docs.select(F.col(text).alias("text")), likely, width), "shingle-sets")

    gathered = stored(_gather(sets, percent), "shingle-links")
    groups = connected_components(gathered, "a", "b")
    rest = stored(_links_between(sets, groups, percent), "shingle-links")
    groups = connected_components(gathered.unionByName(rest), "a", "b")

    classes = (members.where("n > 0").groupBy("set_id").agg(F.min("doc").alias("first"))
               .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("group", F.coalesce("component", "set_id")))
    smallest = classes.groupBy("group").agg(F.min("first").alias("smallest"))
    named = classes.join(smallest, "group").select("set_id", "smallest")
    return (members.join(named, "set_id", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc")).alias("component_id")))


def _signature(text: Column, width: int, percent: int) -> Column:
    """Of a text: size and code of its shingle set, and the set's base prefix."""
    kind = StructType([StructField("n", LongType()), StructField("set_id", LongType()),
                       StructField("prefix", ArrayType(LongType()))])

    def signature(texts: pa.Array) -> pa.Array:
        sizes, ids, prefixes = [], [], []
        for row in byte_rows(texts):
            tokens = shingle_set(word_codes(row, BLANK_SEPARATED), width)
            n = len(tokens)
            sizes.append(n)
            ids.append(_set_code(tokens))
            prefix = tokens[:n - -(-percent * n // PERCENT) + 1 + int(BASE_NEED * n)]
            prefixes.append(prefix.copy())  # lets go of the rest of the set
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), list_column(prefixes, pa.int64())],
            ["n", "set_id", "prefix"])

    signature.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(signature, kind)(text)


def _set_code(tokens: np.ndarray) -> int:
    """One code for a set, of its members' codes in order."""
    if not len(tokens):
        return 0
    codes = tokens.view(np.uint64)
    mixed = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return int((mixed.sum(dtype=np.uint64) ^ np.uint64(len(tokens))).view(np.int64))


def _shared(tokens: DataFrame) -> DataFrame:
    """The rows (token, set_id, n) whose token more than one set has, without repeats."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_shared = np.zeros((3, 0), np.int64), False  # the last row waits for its successor
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            rows = rows[:, new]
            if not rows.shape[1]:
                continue
            shared = np.zeros(rows.shape[1], bool)
            same = rows[0, 1:] == rows[0, :-1]
            shared[1:] |= same
            shared[:-1] |= same
            shared[0] |= held_shared
            held, held_shared = rows[:, -1:], bool(shared[-1])
            shared[-1] = False
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, shared]], names=["token", "set_id", "n"])
        if held_shared:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["token", "set_id", "n"])

    return (tokens.select("token", "set_id", "n").repartition("token").sortWithinPartitions("token", "set_id")
            .mapInArrow(keep, "token long, set_id long, n long"))


def _with_enough_shared(tokens: DataFrame, percent: int) -> DataFrame:
    """Ids of the sets with as many shared prefix tokens as any partner would ask for."""
    least_partner = F.ceil(F.col("n") * percent / PERCENT)
    need = 1 + F.floor(least_partner * BASE_NEED)
    return (_shared(tokens).groupBy("set_id", "n").count().where(F.col("count") >= need).select("set_id"))


def _whole_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(set_id, n, tokens) of the wanted sets, made again from the texts rather than stored for all."""
    wanted = stored(wanted, "shingle-candidates")
    likely = KeyFilter.of(wanted, "set_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for row in byte_rows(batch.column(0)):
                tokens = shingle_set(word_codes(row, BLANK_SEPARATED), width)
                code = _set_code(tokens)
                if likely.holds(np.array([code])).any():
                    ids.append(code)
                    rows.append(tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(map(len, rows), pa.int64()), list_column(rows, pa.int64())],
                names=["set_id", "n", "tokens"])

    sets = texts.where("text is not null").mapInArrow(build, "set_id long, n long, tokens array<long>")
    return sets.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def _gather(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents and leaders that share one of their first tokens; one per part they join."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, leaders, parts = None, [], []  # parts: the leaders that links so far hold together
        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(2).to_numpy()
            offsets, values = batch.column(3).offsets.to_numpy(), batch.column(3).values.to_numpy()
            salts = batch.column(1).to_pylist()
            found = []
            for i, group in enumerate(zip(keys, salts)):
                tokens = values[offsets[i]:offsets[i + 1]]
                if group != current:
                    current, leaders, parts = group, [], []
                joined = {parts[k]: k for k, (_, theirs) in enumerate(leaders) if _similar(theirs, tokens, percent)}
                found += [(leaders[k][0], ids[i]) for k in joined.values()]
                part = min(joined, default=len(leaders))
                parts = [part if p in joined else p for p in parts]
                if len(leaders) < LEADERS:
                    parts.append(part)
                    leaders.append((ids[i], tokens.copy()))
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    keyed = sets.select("set_id", F.posexplode(F.slice("tokens", 1, KEYS)).alias("rank", "token"))
    counts = keyed.groupBy("token").count().where("count > 1")
    salt = F.pmod(F.xxhash64("set_id", "rank"), F.ceil(F.col("count") / GATHERING))
    places = keyed.join(counts, "token").select("set_id", "token", salt.alias("salt"))
    return (places.join(sets, "set_id").select("token", "salt", "set_id", "tokens")
            .repartition("token", "salt").sortWithinPartitions("token", "salt", F.xxhash64("set_id", "token"))
            .mapInArrow(link, "a long, b long").distinct())


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if PERCENT * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return PERCENT * common >= percent * (len(both) - common)


def _links_between(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) between sets of different groups.

    Sets are compared block against block: a block is a part of one group, or
    ungrouped sets with the same most frequent posted token, so that sets near
    a large group are few blocks. Two blocks are compared once if any posted
    token occurs in both, however many do. Only those sets are sent to a
    comparison that have such a token themselves, as far as its class tells.
    """
    mark = F.pmod("token", F.lit(MARKS)).cast("int")
    posts = stored(_posted(sets, _needs_by_size(sets, percent), percent), "shingle-posts")
    homes = (posts.groupBy("set_id").agg(F.max(F.struct("count", "token")).alias("top"),
                                         F.collect_set(mark).alias("marks"))
             .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("place", F.coalesce("component", "top.token")))
    crowds = homes.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    blocks = stored(homes.join(crowds, "place").select(
        "set_id", "marks", F.coalesce("component", "set_id").alias("group"), F.col("component").alias("of_group"),
        F.xxhash64("place", F.col("component").isNull(), F.pmod(F.xxhash64("set_id"), "parts")).alias("block")),
        "shingle-blocks")
    spots = posts.join(blocks, "set_id").select("token", "block", "of_group").distinct()
    left, right = (spots.select("token", F.col("block").alias(x), F.col("of_group").alias(f"group_{x}")) for x in "ab")
    meets = (left.join(right, "token")
             .where("a < b and not (group_a <=> group_b and group_a is not null) or a = b and group_a is null")
             .groupBy("a", "b").agg(F.collect_set(mark).alias("shared")))
    filled = blocks.join(sets, "set_id").select("block", "marks", "set_id", "group", "tokens")
    several = blocks.groupBy("block").count().where("count > 1").select("block")
    meets = stored(meets.join(several.withColumnRenamed("block", "a"), "a", "left_semi").where("a = b")
                   .unionByName(meets.where("a < b")), "shingle-meets")
    sides = (meets.select("a", "b", "shared", F.explode(F.array_distinct(F.array("a", "b"))).alias("side"))
             .join(filled, (F.col("side") == F.col("block")) & F.arrays_overlap("shared", "marks"))
             .withColumn("second", F.col("block") != F.col("a")))
    return (sides.select("a", "b", "second", "set_id", "group", "tokens")
            .repartition("a", "b").sortWithinPartitions("a", "b", "second")
            .mapInArrow(_compare_blocks(percent), "a long, b long").distinct())


def _compare_blocks(percent: int):
    def links(rows: list[tuple[bool, int, int, np.ndarray]]) -> np.ndarray:
        """The similar pairs of the first block with the second, or within the only one."""
        first = [r for r in rows if not r[0]]
        second = [r for r in rows if r[0]] or first
        common = np.zeros((len(first), len(second)))
        tokens = [np.concatenate([r[3] for r in side]) for side in (first, second)]
        shared = np.intersect1d(*tokens)
        places = []
        for side, values in zip((first, second), tokens):
            owner = np.repeat(np.arange(len(side)), [len(r[3]) for r in side])
            spot = np.searchsorted(shared, values)
            held = np.flatnonzero(spot < len(shared))
            held = held[shared[spot[held]] == values[held]]
            places.append((owner[held], spot[held]))
        for start in range(0, len(shared), SLICE):
            has = []
            for side, (owner, spot) in zip((first, second), places):
                inside = (spot >= start) & (spot < start + SLICE)
                has.append(np.zeros((len(side), min(SLICE, len(shared) - start)), np.float32))
                has[-1][owner[inside], spot[inside] - start] = 1
            common += has[0] @ has[1].T
        sizes = [np.array([len(r[3]) for r in side]) for side in (first, second)]
        union = sizes[0][:, None] + sizes[1][None, :] - common
        groups = [np.array([r[2] for r in side]) for side in (first, second)]
        i, j = np.nonzero((PERCENT * common >= percent * union) & (groups[0][:, None] != groups[1][None, :]))
        return np.array([[first[x][1], second[y][1]] for x, y in zip(i, j)], np.int64).reshape(-1, 2)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []

        def done() -> pa.RecordBatch:
            a, b = links(rows).T if rows else np.zeros((2, 0), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            a, b, second, ids, groups = (c.to_pylist() for c in batch.columns[:5])
            offsets, values = batch.column(5).offsets.to_numpy(), batch.column(5).values.to_numpy()
            for i, pair in enumerate(zip(a, b)):
                if pair != current:
                    if rows:
                        yield done()
                    current, rows = pair, []
                rows.append((second[i], ids[i], groups[i], values[offsets[i]:offsets[i + 1]].copy()))
        yield done()

    return compare


def _band(n: Column, percent: int) -> Column:
    """Sizes in bands so wide that similar sets lie in the same band or the next."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(PERCENT / percent))).cast("int")


def _needs_by_size(sets: DataFrame, percent: int) -> dict[int, float]:
    """The share of matches to ask for, per band of sizes: more where tokens lead to many candidates."""
    base = _shared(_prefixes(sets, F.lit(BASE_NEED), percent))
    candidates = base.join(base.groupBy("token").count(), "token")
    costs = candidates.groupBy(_band(F.col("n"), percent).alias("band")).agg(F.avg("count").alias("cost")).collect()
    return {r.band: LONG_NEED if r.cost > COSTLY else BASE_NEED for r in costs}


def _prefixes(sets: DataFrame, share: Column, percent: int) -> DataFrame:
    n = F.col("n")
    length = n - F.ceil(n * percent / PERCENT) + 1 + F.floor(n * share)
    return sets.select("set_id", "n", F.explode(F.slice("tokens", 1, length.cast("int"))).alias("token"))


def _posted(sets: DataFrame, needs: dict[int, float], percent: int) -> DataFrame:
    """The tokens (token, count, set_id) under which a set is met by its partners.

    A pair shares `need` prefix tokens at least. Each side may leave out its
    need - 1 most frequent ones: the rarest shared token then still remains
    on both sides.
    """
    def share(rule) -> Column:
        table = F.create_map(*[F.lit(x) for b in needs for x in (b, rule(b))]) if needs else F.create_map()
        return F.coalesce(table[_band(F.col("n"), percent)], F.lit(BASE_NEED)) if needs else F.lit(BASE_NEED)

    own = share(lambda b: needs[b])
    partners = share(lambda b: min(needs.get(x, LONG_NEED) for x in (b - 1, b, b + 1)))
    shared = _shared(_prefixes(sets, own, percent))
    spare = F.floor(F.ceil(F.col("n") * percent / PERCENT) * partners)
    ranked = (shared.join(shared.groupBy("token").count(), "token").groupBy("set_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("tokens")))
    kept = F.greatest(F.size("tokens") - spare, F.lit(0)).cast("int")
    return ranked.select("set_id", F.explode(F.slice("tokens", 1, kept)).alias("t")).select("t.token", "t.count", "set_id")
