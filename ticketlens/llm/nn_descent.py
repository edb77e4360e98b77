"""Nearest neighbours through a graph: NN-descent builds it, greedy search walks it.

The graph links each vector to near ones.  It starts with the neighbours found
in blocks of vectors that fall on the same side of random planes.  Then, in each
turn, the neighbours of every vector are compared with each other, since
neighbours of neighbours tend to be neighbours.  A search starts at the nearest
of a few entry points and goes on to the neighbours of the nearest vectors seen.

Equal vectors are one node, so thousands of copies don't fill each other's lists.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import saved
from ticketlens.session import ship_package

NEIGHBOURS = 16
PLANE_SETS = 6
BLOCK = 400
#: The graph is done when a turn replaces less than this share of all neighbours.
SETTLED = 0.1
#: Vectors sampled to place the planes and as entry points; every vector is indexed.
SAMPLE = 4096
BEAM = 512
#: Nodes of each query whose neighbours are looked up in one hop.
STRIDE = 128


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) where the vector is neither null nor zero and all its components are finite."""
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    return vectors.where(F.coalesce(good, F.lit(False)) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double") + 0.0).alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of packed or listed vectors as rows."""
    if pa.types.is_binary(column.type):
        return np.array([np.frombuffer(x, np.float32) for x in column.to_pylist()])
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def make_nodes(rows: DataFrame, copies: int) -> DataFrame:
    """``node``, packed ``vector`` and the ``copies`` smallest ids of each distinct vector."""
    by_vector = Window.partitionBy("vector").orderBy("id")
    first = rows.select("id", "vector").distinct().withColumn("rank", F.row_number().over(by_vector)).where(F.col("rank") <= copies)
    grouped = first.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))

    def pack(batches):
        for batch in batches:
            packed = [x.tobytes() for x in matrix(batch.column("vector")).astype(np.float32)] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary()), batch.column("ids")], ["node", "vector", "ids"])

    return saved(grouped.mapInArrow(pack, "node long, vector binary, ids array<long>"), "nodes")


def near_in_blocks(nodes: DataFrame, sample: np.ndarray, count: int) -> DataFrame:
    """``node``, ``other``, ``d`` for the nearest in each vector's blocks.

    A set of planes splits the sample into halves again and again, so that its
    parts are even.  What shares a part is compared in blocks of bounded size.
    """
    levels = max(0, min(int(math.log2(SAMPLE / 8)), math.ceil(math.log2(max(count, 1) / BLOCK))))
    random = np.random.default_rng(1)
    planes = random.normal(size=(PLANE_SETS, levels, sample.shape[1]))
    cuts = []
    for own in planes:
        part = np.zeros(len(sample), np.int64)
        cuts.append([])
        for level, plane in enumerate(own):
            side = sample @ plane
            middle = np.array([np.median(side[part == p]) if (part == p).any() else 0.0 for p in range(2**level)])
            cuts[-1].append(middle)
            part = 2 * part + (side > middle[part])
    pieces = max(1, round(count / 2**levels / BLOCK))

    def deal(batches):
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch.column("vector"))
            for k, own in enumerate(planes):
                part = np.zeros(len(vectors), np.int64)
                for plane, middle in zip(own, cuts[k], strict=True):
                    part = 2 * part + (vectors @ plane > middle[part])
                piece = batch.column("node").to_numpy() * 7919 // 64 % pieces
                block = (k * 2**levels + part) * pieces + piece
                yield pa.RecordBatch.from_arrays([pa.array(block), batch.column("node"), batch.column("vector")], ["block", "node", "vector"])

    def compare(table):
        ids, vectors = table.column("node").to_numpy(), matrix(table.column("vector").combine_chunks())
        found = []
        for a in range(0, len(ids), 1024):
            d = distances(vectors[a : a + 1024], vectors)
            d[np.arange(len(d)), np.arange(a, a + len(d))] = np.inf
            keep = min(NEIGHBOURS, len(ids) - 1)
            at = np.argpartition(d, keep - 1, axis=1)[:, :keep] if keep else np.empty((len(d), 0), np.int64)
            found.append((np.repeat(ids[a : a + 1024], keep), ids[at].ravel(), np.take_along_axis(d, at, 1).ravel()))
        node, other, d = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"node": node, "other": other, "d": d.astype(np.float32)})

    return nodes.mapInArrow(deal, "block long, node long, vector binary").groupBy("block").applyInArrow(compare, "node long, other long, d float")


def nearest_lists(edges: DataFrame) -> DataFrame:
    """``node`` with its nearest ``others``, their distances ``ds``, and how many of them are ``new``."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy("d", "other"))
    best = edges.groupBy("node", "other").agg(F.min("d").alias("d"), F.min("new").alias("new")).withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS)
    lists = best.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("d", "other"))).alias("x"), F.sum("new").alias("new"))
    return lists.select("node", F.col("x.other").alias("others"), F.col("x.d").alias("ds"), "new")


def descend(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """One turn: the neighbours of each node, in both directions, are compared with each other."""
    forward = graph.select("node", F.explode(F.arrays_zip("others", "ds")).alias("x")).select("node", F.col("x.others").alias("other"), F.col("x.ds").alias("d"))
    back = Window.partitionBy("other").orderBy("d", "node")
    backward = forward.withColumn("rank", F.row_number().over(back)).where(F.col("rank") <= NEIGHBOURS).select(F.col("other").alias("node"), F.col("node").alias("other"))
    around = forward.select("node", "other").union(backward).distinct()
    known = nodes.select(F.col("node").alias("other"), "vector").join(graph.select(F.col("node").alias("other"), "others", F.array_max("ds").alias("last"), F.size("others").alias("n")), "other")

    def compare(table):
        ids, vectors = table.column("other").to_numpy(), matrix(table.column("vector").combine_chunks())
        last = np.where(table.column("n").to_numpy() < NEIGHBOURS, np.inf, table.column("last").to_numpy())
        d = distances(vectors, vectors)
        new = d < last[:, None]
        np.fill_diagonal(new, False)
        others = table.column("others").combine_chunks()
        row = np.repeat(np.arange(len(ids)), np.diff(others.offsets.to_numpy()))
        order = np.argsort(ids)
        flat = others.flatten().to_numpy()
        at = order[np.minimum(np.searchsorted(ids, flat, sorter=order), len(ids) - 1)]
        new[row[ids[at] == flat], at[ids[at] == flat]] = False
        a, b = np.nonzero(new)
        return pa.table({"node": ids[a], "other": ids[b], "d": d[a, b].astype(np.float32)})

    better = around.join(known, "other").groupBy("node").applyInArrow(compare, "node long, other long, d float")
    return nearest_lists(forward.withColumn("new", F.lit(0)).union(better.withColumn("new", F.lit(1))))


def build_graph(nodes: DataFrame, sample: np.ndarray) -> DataFrame:
    """``node`` with its nearest ``others``."""
    graph = saved(nearest_lists(near_in_blocks(nodes, sample, nodes.count()).withColumn("new", F.lit(1))), "graph")
    new = links = 1
    while new > SETTLED * links:
        graph = saved(descend(nodes, graph), "graph")
        new, links = graph.agg(F.coalesce(F.sum("new"), F.lit(0)), F.coalesce(F.sum(F.size("others")), F.lit(0))).first()
    return graph


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, entries: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``query_id``, ``node`` for the nodes nearest to each query (``query_id``, packed ``vector``) that greedy search finds.

    Each hop looks up the neighbours of the nearest nodes not looked up yet,
    until no query has any left among its ``BEAM`` nearest.  Links are followed
    in both directions.
    """
    ids, vectors = entries
    beam_type = "query_id long, vector binary, beam array<long>, ds array<float>, done array<boolean>, next array<long>"

    def row(query, vector, beam, ds, done):
        order = np.lexsort((beam, ds))[:BEAM]
        beam, ds, done = beam[order], ds[order], done[order].copy()
        ahead = np.flatnonzero(~done)[:STRIDE]
        done[ahead] = True
        return {"query_id": query, "vector": vector, "beam": beam.tolist(), "ds": ds.tolist(), "done": done.tolist(), "next": beam[ahead].tolist()}

    kinds = pa.schema([("query_id", pa.int64()), ("vector", pa.binary()), ("beam", pa.list_(pa.int64())), ("ds", pa.list_(pa.float32())), ("done", pa.list_(pa.bool_())), ("next", pa.list_(pa.int64()))])

    def start(batches):
        for batch in batches:
            if len(batch):
                d = distances(matrix(batch.column("vector")), vectors).astype(np.float32)
                rows = [row(q, v, ids, own, np.zeros(len(ids), bool)) for q, v, own in zip(batch.column("query_id").to_pylist(), batch.column("vector").to_pylist(), d, strict=True)]
                yield pa.RecordBatch.from_pylist(rows, kinds)

    def move(key, table, seen):
        state = table.to_pylist()[0]
        beam, ds, done = np.array(state["beam"]), np.array(state["ds"], np.float32), np.array(state["done"])
        new, at = np.unique(seen.column("node").to_numpy(), return_index=True)
        fresh = ~np.isin(new, beam)
        if fresh.any():
            found = matrix(seen.column("vector").take(pa.array(at[fresh])).combine_chunks())
            d = distances(np.frombuffer(state["vector"], np.float32)[None, :], found)[0].astype(np.float32)
            beam, ds, done = np.append(beam, new[fresh]), np.append(ds, d), np.append(done, np.zeros(fresh.sum(), bool))
        return pa.Table.from_pylist([row(state["query_id"], state["vector"], beam, ds, done)], kinds)

    links = graph.select("node", F.explode("others").alias("other"))
    rank = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64("node")))
    back = links.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select(F.col("other").alias("node"), F.col("node").alias("other"))
    links = saved(links.union(back).distinct().repartition("node").groupBy("node").agg(F.collect_list("other").alias("others")), "links")

    beams = saved(queries.mapInArrow(start, beam_type), "beams")
    while not (open_beams := beams.where("size(next) > 0")).isEmpty():
        ahead = open_beams.select("query_id", F.explode("next").alias("node")).join(links, "node").select("query_id", F.explode("others").alias("node")).distinct()
        seen = ahead.join(nodes.select("node", "vector"), "node").select(F.col("query_id").alias("of"), "node", "vector")
        moved = beams.groupBy("query_id").cogroup(seen.groupBy("of")).applyInArrow(move, beam_type)
        beams = saved(moved, "beams")
    return beams.select("query_id", F.explode("beam").alias("node"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (Euclidean distance) of the ``k`` nearest vectors found for each query.

    ``queries`` has the same columns; a vector with the query's id is left out.
    Ties go to the smaller id, and fewer than ``k`` others are all returned.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do null ids.  All vectors need one length.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors, id_col, vector_col)
    nodes = make_nodes(rows, k + 1)
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("node", "vector").toArrow()
    if not len(sample):
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    entries = sample.column("node").to_numpy(), matrix(sample.column("vector").combine_chunks())
    graph = build_graph(nodes, entries[1])

    asked = usable(queries, id_col, vector_col).select(F.col("id").alias("query_id"), F.col("vector").alias("asked"))

    def pack(batches):
        for batch in batches:
            packed = [x.tobytes() for x in matrix(batch.column("asked")).astype(np.float32)] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), pa.array(packed, pa.binary())], ["query_id", "vector"])

    found = search(nodes, graph, asked.dropDuplicates(["query_id"]).mapInArrow(pack, "query_id long, vector binary"), entries)
    found = found.join(nodes.select("node", "ids"), "node").select("query_id", F.explode("ids").alias("id")).where("id != query_id")
    found = found.join(asked.dropDuplicates(["query_id"]), "query_id").join(rows.dropDuplicates(["id"]), "id")
    score = F.sqrt(F.aggregate(F.zip_with("asked", "vector", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x))
    ranked = found.select("query_id", "id", score.alias("score")).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
