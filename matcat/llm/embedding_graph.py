"""Near-duplicate vectors, found by walking a flat neighbour graph.

1. Equal vectors of a label are one node.  Nodes are dealt to clusters, and
   clusters above ``SHARD`` nodes are split again, so that a shard always fits
   a task.  Nodes also join the next nearest clusters, so shards overlap.
2. Every shard becomes a graph: robust pruning keeps an edge to a node unless
   a kept neighbour is nearer to it by the factor ``ALPHA``.  The edges of all
   shards together are the graph; a node in several shards joins them.
3. Every node searches the graph, from itself and from the medoid of its home
   shard: greedily with a beam, and through every node within the wanted
   similarity for as long as there are more of them.  Where such a node lies in
   a further shard, the search goes on there in the next round; a node that is
   found in a shard other than its home searches there too.
4. Similarities are computed in double precision, so no false link is made.
   Found links of a sample of nodes are compared with all true ones; if less
   than ``RECALL`` of them were found, more overlap is used.

Only counts, and links to the smallest node of what a shard connects, leave a
task, never all pairs of a group.

Defined results: rows whose label or vector is null, or whose vector is empty,
zero or holds a null or non-finite component, have no links; vectors of
different lengths are never linked; repeated rows count as different vectors;
rows without an id are linked, but don't name a component unless all of it
lacks ids; an empty table gives an empty result.  Further columns are ignored.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.llm.components import smallest_reachable
from matcat.session import ship_with_tasks, work_path

SIMILARITY = 0.93
SHARD = 1000
#: Nodes a cluster is fitted on, at most, and the most parts it is split into at once.
FIT_ROWS = 4000
PARTS = 32
ALPHA = 1.2
DEGREE = 24
BEAM = 16
RECALL = 0.9
AUDIT_NODES = 500
# Searches of one task in a shard, and those that share one matrix of similarities.
SEARCHES = 8000
AT_ONCE = 256


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length one; scaled first, so that squares stay finite."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def unpack(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def fit_centres(rows: np.ndarray, parts: int) -> np.ndarray:
    """Spherical k-means from evenly drawn rows."""
    centres = rows[np.linspace(0, len(rows) - 1, parts).astype(int)]
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def split_shards(members: DataFrame, folder: str, overlap: int) -> DataFrame:
    """Split shards until none has more than ``SHARD`` nodes; columns node, vector, shard, home.

    ``home`` marks the one shard a node belongs to; each split puts it into
    the ``overlap - 1`` next nearest parts too.  Parts are fitted on a bounded sample of
    the shard.  Where all centres are alike, nodes are dealt out by number.
    """
    spark = members.sparkSession

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("draw")
        parts = int(min(PARTS, max(2, -(-3 * pdf["size"].iloc[0] // SHARD)), len(pdf)))
        return pd.DataFrame({"shard": pdf["shard"].iloc[:1], "centres": [fit_centres(unpack(pdf["vector"]), parts).tobytes()]})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for shard, group in pdf.groupby("shard"):
                rows = unpack(group["vector"])
                centres = np.frombuffer(group["centres"].iloc[0], np.float64).reshape(-1, rows.shape[1])
                near = rows @ centres.T
                if (centres @ centres[0] > 1 - 1e-12).all():
                    near = -((np.arange(len(centres))[None] - group["node"].to_numpy()[:, None]) % len(centres)).astype(float)
                order = np.argsort(-near, axis=1, kind="stable")
                for place in range(min(overlap, len(centres))):
                    part = group[["node", "vector", "home"]].assign(shard=np.array([f"{shard}/{c}" for c in order[:, place]], object))
                    yield part if place == 0 else part[part["home"]].assign(home=False)

    turn = 0
    while True:
        members.write.parquet(f"{folder}/members-{turn}")
        members = spark.read.parquet(f"{folder}/members-{turn}")
        large = members.groupBy("shard").agg(F.count("*").alias("size")).where(F.col("size") > SHARD)
        if large.isEmpty():
            return members
        draw = F.pmod(F.xxhash64("node"), F.lit(1 << 20)).alias("draw")
        sample = members.join(large, "shard").select("shard", "size", "vector", draw).where(F.col("draw") * F.col("size") <= F.lit(FIT_ROWS << 20))
        sample.groupBy("shard").applyInPandas(fit, "shard string, centres binary").write.parquet(f"{folder}/centres-{turn}")
        centres = spark.read.parquet(f"{folder}/centres-{turn}")
        split = members.join(centres, "shard").mapInPandas(assign, "node long, vector binary, home boolean, shard string")
        members = split.distinct().unionByName(members.join(centres, "shard", "left_anti"))
        turn += 1


def pruned_graph(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Robust-pruned edges in both directions as (offsets, neighbours), and the medoid; all nodes can be reached from it."""
    n = len(rows)
    apart = np.maximum(2 - 2 * (rows @ rows.T), 0).astype(np.float32)  # squared distances
    left = apart.copy()
    np.fill_diagonal(left, np.inf)
    edges = []
    for _ in range(min(DEGREE, n - 1)):
        nearest = left.argmin(1)
        open_ = np.flatnonzero(np.isfinite(left[np.arange(n), nearest]))
        if not len(open_):
            break
        edges.append(np.stack([open_, nearest[open_]]))
        left[np.arange(n), nearest] = np.inf
        left[ALPHA**2 * apart[nearest] <= apart] = np.inf
    medoid = int((rows @ rows.sum(0)).argmax())
    linked = np.zeros((n, n), bool)
    for a, b in edges:
        linked[a, b] = linked[b, a] = True
    reached, front = np.zeros(n, bool), np.array([medoid])
    while len(front):
        reached[front] = True
        front = np.flatnonzero(linked[front].any(0) & ~reached)
    far = np.flatnonzero(~reached)
    if len(far):
        near = np.flatnonzero(reached)
        at = near[apart[np.ix_(far, near)].argmin(1)]
        linked[far, at] = linked[at, far] = True
    return np.concatenate([[0], np.cumsum(linked.sum(1))]), np.nonzero(linked)[1], medoid


def range_search(rows: np.ndarray, graph: tuple, asking: np.ndarray, entries: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the rows found within ``similarity``; starts at the medoid and at each query's entry row."""
    offsets, neighbours, medoid = graph
    n, q = len(rows), len(asking)
    seen, done = np.full((q, n), -np.inf), np.zeros((q, n), bool)
    fresh = np.zeros((q, n), bool)
    fresh[:, medoid] = True
    fresh[np.arange(q), entries] = True
    while fresh.any():
        a, b = np.nonzero(fresh)
        seen[a, b] = np.einsum("ij,ij->i", asking[a], rows[b])
        beam = np.partition(seen, n - BEAM, axis=1)[:, n - BEAM] if n > BEAM else np.full(q, -np.inf)
        a, b = np.nonzero(~done & (seen > -np.inf) & (seen >= np.minimum(beam, similarity)[:, None]))
        done[a, b] = True
        sizes = offsets[b + 1] - offsets[b]
        ahead = neighbours[np.arange(sizes.sum()) + np.repeat(offsets[b] - np.cumsum(sizes) + sizes, sizes)]
        fresh[:] = False
        fresh[np.repeat(a, sizes), ahead] = True
        fresh &= seen == -np.inf
    return np.nonzero(seen >= similarity)


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links a-b, and the smallest node that each is connected to by them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, least = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return nodes, nodes[least]


FOUND = "node long, shard string, links long, other long, entry long"


def search_shard(similarity: float):
    """Cogrouped step: a shard's nodes and the searches that come to it.

    Returns per search its count of links to nodes at home here (``links``);
    links to the smallest connected node (``other``); and the searches that follow from
    what was found: in the further shards of found nodes, from these (``entry``), and
    of nodes found here that are at home elsewhere.
    """

    def run(shard_rows: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        out = []
        if not len(shard_rows) or not len(searches):
            return pd.DataFrame(columns=["node", "shard", "links", "other", "entry"])
        shard_rows = shard_rows.sort_values("node").reset_index(drop=True)
        rows, nodes = unpack(shard_rows["vector"]), shard_rows["node"].to_numpy()
        home, copies = shard_rows["home"].to_numpy(), shard_rows["copies"].to_numpy()
        graph = pruned_graph(rows)
        here = shard_rows["shard"].iloc[0]
        elsewhere = [[s for s in shards if s != here] for shards in shard_rows["shards"]]
        split = np.array([len(s) > 0 for s in elsewhere])
        pairs_a, pairs_b = [], []
        for start in range(0, len(searches), AT_ONCE):
            some = searches.iloc[start : start + AT_ONCE]
            who = some["node"].to_numpy()
            q, at = range_search(rows, graph, unpack(some["vector"]), np.searchsorted(nodes, some["entry"].to_numpy()), similarity)
            other = nodes[at] != who[q]
            q, at = q[other], at[other]
            links = np.bincount(q, np.where(home[at], copies[at], 0), minlength=len(who)).astype(np.int64)
            out.append(pd.DataFrame({"node": who[links > 0], "links": links[links > 0]}))
            a, b = smallest_linked(who[q], nodes[at])
            pairs_a.append(a), pairs_b.append(b)
            # One entry for each further shard is enough.
            onward = {(who[i], s): nodes[j] for i, j in zip(q[split[at]], at[split[at]]) for s in elsewhere[j]}
            onward |= {(nodes[j], here): nodes[j] for j in np.unique(at[~home[at]])}
            if onward:
                out.append(pd.DataFrame([(node, s, entry) for (node, s), entry in onward.items()], columns=["node", "shard", "entry"]))
        a, b = smallest_linked(np.concatenate(pairs_a), np.concatenate(pairs_b))
        out.append(pd.DataFrame({"node": a[a != b], "other": b[a != b]}))
        return pd.concat(out, ignore_index=True).reindex(columns=["node", "shard", "links", "other", "entry"]).astype({"shard": object} | {c: "Int64" for c in ("node", "links", "other", "entry")})

    return run


def search_all(members: DataFrame, folder: str, similarity: float) -> DataFrame:
    """Rounds of searches until none is sent to a further shard; rows as of ``search_shard``."""
    spark = members.sparkSession
    vectors = members.where("home").select("node", "vector")
    visits = members.where("home").select("node", "shard", F.col("node").alias("entry"))
    visited, found, turn = visits.select("node", "shard"), [], 0
    while True:
        tasks = visits.groupBy("shard").agg(F.ceil(F.count("*") / SEARCHES).alias("tasks"))
        sent = visits.join(vectors, "node").join(tasks, "shard").withColumn("task", F.pmod(F.xxhash64("node"), "tasks"))
        # Both sides come from the same table; new names' ids keep Spark from mixing their columns up.
        sent = sent.select(*[F.col(c).alias(c) for c in ("shard", "task", "node", "vector", "entry")])
        there = members.join(tasks, "shard").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
        there.groupBy("shard", "task").cogroup(sent.groupBy("shard", "task")).applyInPandas(search_shard(similarity), FOUND).write.parquet(f"{folder}/found-{turn}")
        found.append(spark.read.parquet(f"{folder}/found-{turn}"))
        onward = found[-1].where("entry is not null").groupBy("node", "shard").agg(F.min("entry").alias("entry"))
        onward.join(visited, ["node", "shard"], "left_anti").write.parquet(f"{folder}/visits-{turn}")
        visits = spark.read.parquet(f"{folder}/visits-{turn}")
        if visits.isEmpty():
            return spark.read.parquet(*[f"{folder}/found-{i}" for i in range(turn + 1)])
        visited, turn = visited.union(visits.select("node", "shard")), turn + 1


def recall(nodes: DataFrame, links: DataFrame, similarity: float) -> float:
    """Share of all true links of ``AUDIT_NODES`` nodes, drawn by hash, that ``links`` (node, links) counts."""
    drawn = nodes.orderBy(F.xxhash64("node")).limit(AUDIT_NODES).select("node", "space", "vector")
    sample = {space: (g["node"].to_numpy(), unpack(g["vector"])) for space, g in drawn.toPandas().groupby("space")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for space, group in pdf.groupby("space"):
                if space in sample:
                    who, rows = sample[space]
                    near = (rows @ unpack(group["vector"]).T >= similarity) & (who[:, None] != group["node"].to_numpy())
                    yield pd.DataFrame({"node": who, "n": near @ group["copies"].to_numpy()})

    true = nodes.select("node", "space", "vector", "copies").mapInPandas(run, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    n, got = true.join(links, "node", "left").agg(F.sum("n"), F.sum(F.least("n", F.coalesce("links", F.lit(0))))).first()
    return got / n if n else 1.0


def near_vectors(
    vectors: DataFrame, vector: str = "embedding", label: str = "label", key: str = "vec_id", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per vector: ``key``, n_links, component_id (smallest id reachable by links) and kept (it is its own)."""
    spark: SparkSession = vectors.sparkSession
    folder = work_path(spark, "vectors")
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    grouped = rows.where(usable).groupBy("label", "v").agg(F.count("*").alias("copies"), F.min("id").alias("first"))

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, group in pdf.groupby(pdf["v"].map(len)):
                packed = [row.tobytes() for row in unit_rows(group["v"])]
                yield group.drop(columns="v").assign(vector=packed)

    space = F.concat_ws(":", F.col("label").cast("string"), F.size("v").cast("string"))
    grouped.withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    distinct.select("node", "copies", space.alias("space"), "v").mapInPandas(normalise, "node long, copies long, space string, vector binary").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    for overlap in (2, 4, 8):
        work = f"{folder}/overlap-{overlap}"
        dealt = split_shards(nodes.select("node", "vector", F.lit(True).alias("home"), F.col("space").alias("shard")), work, overlap)
        shards = dealt.groupBy("node").agg(F.collect_set("shard").alias("shards"))
        dealt.join(shards, "node").join(nodes.select("node", "copies"), "node").write.parquet(f"{work}/members")
        found = search_all(spark.read.parquet(f"{work}/members"), work, similarity)
        links = found.where("links is not null").groupBy("node").agg(F.sum("links").alias("links"))
        share = recall(nodes, links, similarity)
        logging.getLogger(__name__).info("found %.4f of the links of sampled vectors, %d shards per split", share, overlap)
        if share >= RECALL:
            break
    else:
        logging.getLogger(__name__).warning("only %.4f of the links of sampled vectors were found", share)

    parts = smallest_reachable(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = distinct.select("node", "label", "v", "copies", "first").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    named = named.join(named.groupBy("part").agg(F.min("first").alias("component_id")), "part").join(links, "node", "left")
    fate = named.select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("linked"))
    linked = rows.where(usable).join(fate, ["label", "v"]).select("id", "n_links", "component_id")
    rest = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(rest).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


ship_with_tasks(__name__)
