"""The prefix tree against a dictionary of all prefixes. All turns are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.conversation_tree import conversation_end, conversation_path, member_digests, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_tree(conversations):
    members, children = {}, {}
    for conv, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        own = children.get(node, [])
        words = len(node[-1][1].split()) if node else 0
        below[node] = (sum(below[c][0] for c in own) or 1,
                       sum(below[c][1] for c in own) + (len(members[node]) - 1) * words)
        rows.append((len(node), min(members[node]), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(own), *below[node]))
    return sorted(rows, key=str)


def tree(spark, conversations):
    frame = spark.createDataFrame([(c, t, "x") for c, t in conversations], SCHEMA)
    paths = frame.select("conv_id", conversation_path(F.col("turns")).alias("path"))
    return sorted(map(tuple, prefix_tree(paths).select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()), key=str)


@pytest.mark.parametrize("batch", [3, 10_000])
def test_tree_equals_all_prefixes_whatever_the_blocks(spark, batch):
    rng = random.Random(batch)
    turns = [("user", "hello there"), ("user", "hello"), (None, "hello there"), ("bot", None), ("bot", "a\tb  c")]
    conversations = [(i, rng.choices(turns, weights=[9, 3, 1, 1, 1], k=rng.randint(0, 6))) for i in range(300)]
    conversations += [(i, [("user", "same"), ("bot", "copy")]) for i in range(300, 500)]
    conversations += [(500, [("user", str(i % 7)) for i in range(400)]), (501, None), (7, [("user", "hello")])]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, str(batch))
    try:
        assert tree(spark, conversations) == plain_tree(conversations)
    finally:
        spark.conf.set(size, before)


def test_no_conversations_and_null_keys_give_no_nodes(spark):
    assert tree(spark, []) == []
    assert tree(spark, [(None, [("user", "lost")])]) == []
    assert tree(spark, [(3, [])]) == [(0, 3, None, 1, 0, 1, 0)]


def test_role_and_text_are_kept_apart(spark):
    assert len(tree(spark, [(1, [("ab", "c")]), (2, [("a", "bc")])])) == 3


def test_member_digests_stream_over_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        rows = [(bytes([i % 3]), i) for i in range(50)] + [(b"z", None), (None, 1)]
        got = dict(member_digests(spark.createDataFrame(rows, "node binary, conv_id long"), "node", "conv_id").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {bytes(k): v for k, v in got.items()} == {
        bytes([g]): hashlib.sha256(",".join(map(str, range(g, 50, 3))).encode()).hexdigest() for g in range(3)}


def test_paths_end_at_their_node(spark):
    rows = spark.createDataFrame([(1, [("u", "a")], ""), (2, [("u", "a"), ("u", "b")], "")], SCHEMA)
    path = conversation_path(F.col("turns"))
    short, long = (bytes(r.path) for r in rows.select("conv_id", path.alias("path")).orderBy("conv_id").collect())
    ends = [bytes(r.end) for r in rows.select("conv_id", conversation_end(path).alias("end")).orderBy("conv_id").collect()]
    assert long.startswith(short) and ends == [short[-24:-8], long[-24:-8]]
