"""k-nearest-neighbour classification without emitting pairs.

Distances are computed inside tasks with numpy and only the k best
candidates per query row leave a task.

Approximate search: k-means centroids (Spark ML) partition the reference
rows into lists; each query row probes its nearest lists. How many it probes
follows from the recall measured on a sample of queries. Lists and the
queries that probe them are cut into blocks of bounded size, so a list
holding a large share of the rows is spread over many tasks, and each pair of
blocks is searched with numpy.

Exact search is the same with a single list that every query probes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE_SCHEMA = "qid long, rid long, dist double, rlabel int"
BLOCK_ROWS = 20_000
TILE_ROWS = 256  # query rows whose distances are held at a time
RECALL = 0.97  # share of true neighbours that the probed lists of sampled queries must hold
RECALL_QUERIES = 200


def _vectors(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return pdf[list(features)].to_numpy(dtype=np.float64, na_value=0.0)


def _top_k(q_ids, q_vecs, r_ids, r_vecs, r_labels, k):
    """Rows (qid, rid, dist, rlabel) of the k nearest references per query,
    ties broken by the smaller reference id."""
    if len(q_ids) == 0 or len(r_ids) == 0:
        return pd.DataFrame({"qid": [], "rid": [], "dist": [], "rlabel": []})
    kk = min(k, len(r_ids))
    out_q, out_r, out_d, out_l = [], [], [], []
    r_ids, r_labels, r_norms = np.asarray(r_ids), np.asarray(r_labels), np.sum(r_vecs ** 2, axis=1)
    for start in range(0, len(q_ids), TILE_ROWS):
        tile = q_vecs[start:start + TILE_ROWS]
        d2 = np.maximum(np.sum(tile ** 2, axis=1)[:, None] + r_norms[None, :] - 2.0 * tile @ r_vecs.T, 0.0)
        for q_id, row in zip(q_ids[start:start + TILE_ROWS], d2):
            near = np.flatnonzero(row <= np.partition(row, kk - 1)[kk - 1])
            idx = near[np.lexsort((r_ids[near], row[near]))[:kk]]
            out_q.append(np.full(kk, q_id))
            out_r.append(r_ids[idx])
            out_d.append(np.sqrt(row[idx]))
            out_l.append(r_labels[idx])
    return pd.DataFrame({"qid": np.concatenate(out_q), "rid": np.concatenate(out_r),
                         "dist": np.concatenate(out_d), "rlabel": np.concatenate(out_l)})


def merge_candidates(cands: DataFrame, k: int) -> DataFrame:
    """Keep the k best (dist, rid) candidates per query row (bounded lists)."""
    best = cands.groupBy("qid").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("dist", "rid", "rlabel"))), 1, k).alias("nn"))
    return best


def vote(best: DataFrame) -> DataFrame:
    """Majority label among the neighbours; ties go to the smallest label."""
    exploded = best.select("qid", F.explode("nn").alias("n")).select("qid", F.col("n.rlabel").alias("lab"))
    counts = exploded.groupBy("qid", "lab").agg(F.count(F.lit(1)).alias("votes"))
    pick = counts.groupBy("qid").agg(F.min(F.struct(-F.col("votes"), F.col("lab"))).alias("w"))
    return pick.select("qid", F.col("w.lab").alias("prediction"))


def exact_neighbours(reference: DataFrame, queries: DataFrame, id_col: str, label_col: str,
                     features: Sequence[str], k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(qid, nn: array of k (dist, rid, rlabel)) by comparing every query with every reference row, in blocks."""
    ref = _reference(reference, id_col, label_col, features).withColumn("_list", F.lit(0))
    q = _queries(queries, id_col, features)
    return _search_lists(ref, q.withColumn("_list", F.lit(0)), features, k, block_rows)


def approximate_neighbours(reference: DataFrame, queries: DataFrame, id_col: str, label_col: str,
                           features: Sequence[str], k: int, lists: int | None = None,
                           probes: int | None = None, block_rows: int = BLOCK_ROWS, seed: int = 42) -> DataFrame:
    """(qid, nn) by inverted-list search over k-means lists.

    Without `probes`, as many lists are probed as sampled queries need to find
    RECALL of their true neighbours.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    lists = lists or max(1, int(math.sqrt(reference.count())))
    asm = VectorAssembler(inputCols=list(features), outputCol="_vec", handleInvalid="keep")
    ref = asm.transform(_reference(reference, id_col, label_col, features))
    model = KMeans(k=lists, seed=seed, featuresCol="_vec", predictionCol="_list").fit(ref)
    centers = np.array(model.clusterCenters())  # lists x features, bounded by the list count
    ref = model.transform(ref).drop("_vec")
    q = _queries(queries, id_col, features)
    probes = min(probes or _probes_needed(ref, q, centers, features, k), len(centers))
    bc = reference.sparkSession.sparkContext.broadcast(centers)

    def nearest_lists(batches):
        for pdf in batches:
            near = _list_order(_vectors(pdf, features), bc.value)[:, :probes]
            yield pd.DataFrame({"_qid": np.repeat(pdf["_qid"].to_numpy(), probes),
                                "_list": near.reshape(-1).astype("int32")})

    probe = q.mapInPandas(nearest_lists, "_qid long, _list int")
    return _search_lists(ref, probe.join(q, "_qid"), features, k, block_rows)


def _reference(df: DataFrame, id_col: str, label_col: str, features: Sequence[str]) -> DataFrame:
    return df.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("_lab"), *features)


def _queries(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Features get new column identities, as queries and reference may come from one table."""
    return df.select(F.col(id_col).cast("long").alias("_qid"), *[F.col(f).alias(f) for f in features])


def _list_order(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Per row the lists from the nearest centre to the farthest."""
    return np.argsort(np.sum(centers ** 2, axis=1) - 2.0 * vectors @ centers.T, axis=1, kind="stable")


def _probes_needed(ref: DataFrame, q: DataFrame, centers: np.ndarray, features: Sequence[str], k: int) -> int:
    """How many of its nearest lists a query must probe, from the true neighbours of RECALL_QUERIES queries."""
    sample = q.orderBy(F.xxhash64("_qid"), "_qid").limit(RECALL_QUERIES).toPandas()
    ids, vectors = sample["_qid"].to_numpy(), _vectors(sample, features)

    def search(batches):
        for pdf in batches:
            yield _top_k(ids, vectors, pdf["_id"].to_numpy(), _vectors(pdf, features), pdf["_list"].to_numpy(), k)

    found = merge_candidates(ref.select("_id", "_list", *features).mapInPandas(search, CANDIDATE_SCHEMA), k)
    rank = dict(zip(ids, np.argsort(_list_order(vectors, centers), axis=1)))
    ranks = sorted(rank[r.qid][n.rlabel] for r in found.collect() for n in r.nn)
    return int(ranks[math.ceil(RECALL * len(ranks)) - 1]) + 1 if ranks else 1


def _search_lists(ref: DataFrame, probing: DataFrame, features: Sequence[str], k: int, block_rows: int) -> DataFrame:
    """The k best reference rows (_id, _lab) per query (_qid) among the lists (_list) that it probes.

    A list's rows are cut into blocks (_sub), as are its queries (_qsub); each
    block of rows goes to each block of queries.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("_list").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    sizes = blocks(ref, "_subs").join(blocks(probing, "_qsubs"), "_list")  # a row per list
    rows = (ref.join(F.broadcast(sizes), "_list")
            .withColumn("_sub", F.pmod(F.xxhash64("_id"), F.col("_subs")).cast("int"))
            .withColumn("_qsub", F.explode(F.sequence(F.lit(0), F.col("_qsubs") - 1))).drop("_subs", "_qsubs"))
    asked = (probing.join(F.broadcast(sizes), "_list")
             .withColumn("_qsub", F.pmod(F.xxhash64("_qid"), F.col("_qsubs")).cast("int"))
             .withColumn("_sub", F.explode(F.sequence(F.lit(0), F.col("_subs") - 1))).drop("_subs", "_qsubs"))

    def search(key, qpdf, rpdf):
        return _top_k(qpdf["_qid"].to_numpy(), _vectors(qpdf, features), rpdf["_id"].to_numpy(),
                      _vectors(rpdf, features), rpdf["_lab"].to_numpy(), k)

    cands = (asked.groupBy("_list", "_sub", "_qsub").cogroup(rows.groupBy("_list", "_sub", "_qsub"))
             .applyInPandas(search, CANDIDATE_SCHEMA))
    return merge_candidates(cands, k)
