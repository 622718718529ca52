"""Near-duplicate embeddings by neighbour descent.

Vectors with the same label are near duplicates if their cosine is at least a
threshold. Instead of comparing all of them, a graph keeps the nearest known
neighbours of each vector and improves by one observation: a neighbour of a
neighbour is likely a neighbour. In each round, vectors on the same side of fresh
random planes are compared, then the neighbours around every vector, and each
keeps the best that it meets.

Pairs at or above the threshold form components. Near copies may fill a vector's
whole list, so components do not depend on the lists: every comparison hands on
links that connect all that it found close. Links are then counted within
components, block by block.

Each round draws enough sets of planes that any pair at the threshold meets with
probability ``RECALL``, however large the table and however rare near copies are.
The search ends when a round with new planes joins no more components and a
brute-force audit of some vectors against all others finds nothing missing.
"""

from __future__ import annotations

from itertools import count
from math import acos, log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ratepanel.llm.components import connected_components
from ratepanel.operators.order_stats import materialize
from ratepanel.sources.tables import read_table

THRESHOLD = 0.98

# Nearest neighbours that the graph keeps for each vector.
NEIGHBOURS = 8

# Most random planes in a set, and vectors compared with each other at a time.
PLANES = 24
BLOCK_ROWS = 512

# Vectors around one centre that are compared with each other at a time.
AROUND = 32

# Vectors of a component compared with others at a time.
COMPONENT_BLOCK = 512

AUDITED = 400
RECALL = 0.995


def _unit(packed: pd.Series, kind: str) -> np.ndarray:
    """Packed vectors of one length as rows of length 1, in double precision."""
    vectors = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype("f8")
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distinct_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """All rows with packed vectors, the distinct vectors among them, and their number format.

    A vector that is null, zero, or holds a null or non-finite component packs to
    null, and so does one without a label; such rows have no links.
    """
    element = embeddings.schema["embedding"].dataType.elementType
    kind = "<f8" if isinstance(element, DoubleType) else "<f4"

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        arrays = [None if v is None else np.asarray(v, kind) for v in vectors]
        return pd.Series([a.tobytes() if a is not None and np.isfinite(a).all() and a.any() else None for a in arrays],
                         dtype=object)

    whole = F.when(F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull()), F.col("embedding"))
    rows = materialize(embeddings.select("vec_id", "label", whole.alias("embedding"))
                       .select("vec_id", "label", pack("embedding").alias("packed")))
    nodes = materialize(
        rows.where("packed is not null").groupBy("label", "packed")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), F.struct("label", F.octet_length("packed").alias("length"))
                .alias("space"), "label", "packed", "vec_id", "copies"))
    return rows, nodes, kind


def _nearest(found: DataFrame) -> DataFrame:
    """The best neighbours of each node in ``node, other, cosine``."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False), 1, NEIGHBOURS)
    return materialize(found.groupBy("node").agg(best.alias("best")).select("node", F.inline("best"))
                       .select("node", "other", "cosine"))


def _connecting(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among those of the symmetric matrix ``close`` that connect all that it connects, one per vector at most."""
    unseen, nearer = close.any(1), np.full(len(close), -1)
    for root in np.flatnonzero(unseen):
        reached = np.array([root]) if unseen[root] else np.empty(0, int)
        unseen[root] = False
        while len(reached):
            onward = close[reached] & unseen
            following = np.flatnonzero(onward.any(0))
            nearer[following] = reached[onward[:, following].argmax(0)]
            unseen[following] = False
            reached = following
    linked = np.flatnonzero(nearer >= 0)
    return linked, nearer[linked]


def _best_in_block(ids: np.ndarray, units: np.ndarray, threshold: float) -> pd.DataFrame:
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    keep = min(NEIGHBOURS, len(ids) - 1)
    near = np.argpartition(-cosines, keep - 1, axis=1)[:, :keep] if keep else np.empty((len(ids), 0), int)
    linked, to = _connecting(cosines >= threshold)
    own, other = np.concatenate([np.repeat(np.arange(len(ids)), keep), linked]), np.concatenate([near.ravel(), to])
    return pd.DataFrame({"node": ids[own], "other": ids[other], "cosine": cosines[own, other]})


def met_in_cells(nodes: DataFrame, kind: str, threshold: float, seed: int) -> DataFrame:
    """Pairs of vectors that lie on the same side of random planes: the nearest of each, and links that connect all close ones."""
    # As many planes as leave about half a block of vectors in a cell, and as many sets of planes as a pair at the
    # threshold needs to share a cell with probability RECALL.
    shared = F.pow(F.lit(1 - acos(threshold) / pi), "planes")
    sizes = nodes.groupBy("space").agg(F.least(F.greatest(F.ceil(F.log2(F.count(F.lit(1)) * 2 / BLOCK_ROWS)), F.lit(0)),
                                               F.lit(PLANES)).cast("int").alias("planes")).withColumn(
        "forests", F.when(shared < 1, F.ceil(log(1 - RECALL) / F.log(1 - shared))).otherwise(1).cast("int"))
    forests = sizes.agg(F.max("forests")).first()[0] or 1

    @F.pandas_udf("array<long>")
    def sides(packed: pd.Series) -> pd.Series:
        out, planes = [], {}
        for vector in packed:
            unit = np.frombuffer(vector, kind).astype("f8")
            if len(unit) not in planes:
                planes[len(unit)] = np.random.default_rng(seed).normal(size=(forests, PLANES, len(unit)))
            out.append((planes[len(unit)] @ unit > 0) @ (1 << np.arange(PLANES)[::-1]))
        return pd.Series(out)

    where = ["space", "forest", "cell"]
    cells = materialize(nodes.select("node", "space", F.posexplode(sides("packed")).alias("forest", "side"))
                        .join(sizes, "space").where("forest < forests")
                        .select("node", "space", "forest", F.expr(f"shiftright(side, {PLANES} - planes)").alias("cell")))
    # Cells that hold more than a block are compared whole, two parts at a time.
    crowd = cells.groupBy(*where).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts"))
    blocks = (cells.join(crowd, where).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .withColumn("facing", F.explode(F.expr("filter(sequence(0, parts - 1), k -> k != part or parts = 1)")))
              .select(*where, F.least("part", "facing").alias("left"), F.greatest("part", "facing").alias("right"), "node")
              .join(nodes.select("node", "packed"), "node"))
    return materialize(blocks.groupBy(*where, "left", "right").applyInPandas(
        lambda block: _best_in_block(block.node.to_numpy(), _unit(block.packed, kind), threshold),
        "node long, other long, cosine double"))


def met_around(graph: DataFrame, nodes: DataFrame, kind: str, threshold: float) -> DataFrame:
    """One step of descent: pairs among the neighbours around each vector that improve a list or connect close vectors."""
    around = graph.select(F.col("node").alias("centre"), F.col("other").alias("node")).union(
        graph.select(F.col("other").alias("centre"), "node")).distinct()
    degree = around.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / AROUND).alias("parts"))
    worst = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= NEIGHBOURS, F.min("cosine")).alias("worst"))
    members = (around.join(degree, "centre").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
               .join(nodes.select("node", "packed"), "node").join(worst, "node", "left")
               .withColumn("task", F.pmod(F.xxhash64("centre", "part"), F.lit(_tasks(nodes)))))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["centre", "part", "node"])
        ids, worst = group.node.to_numpy(), group.worst.fillna(-2.0).to_numpy()
        edges = np.flatnonzero(np.diff(group.centre) | np.diff(group.part)) + 1
        found = []
        for own in np.split(np.arange(len(ids)), edges):
            units = _unit(group.packed.iloc[own], kind)
            cosines = units @ units.T
            np.fill_diagonal(cosines, -3)
            better, other = map(np.concatenate, zip(np.nonzero(cosines > worst[own][:, None]),
                                                    _connecting(cosines >= threshold)))
            found.append(np.rec.fromarrays([ids[own][better], ids[own][other], cosines[better, other]],
                                           names="node,other,cosine"))
        return pd.DataFrame(np.concatenate(found)).drop_duplicates(["node", "other"])

    met = members.select("task", "centre", "part", "node", "packed", "worst").groupBy("task").applyInPandas(
        meet, "node long, other long, cosine double")
    return materialize(met)


def _tasks(nodes: DataFrame, rows_per_task: int = 1_000) -> int:
    return max(1, -(-nodes.count() // rows_per_task))


def recall(nodes: DataFrame, components: DataFrame, threshold: float, kind: str) -> float:
    """The share of all true links of some audited vectors that stay within a component; 1 if they have none."""
    placed = nodes.join(components, "node", "left").select(
        "node", "label", "packed", F.coalesce("component", "node").alias("component"))
    share = AUDITED / max(nodes.count(), 1)
    audited = placed.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) / 1_000_000 < share).limit(2 * AUDITED).toPandas()

    def compare(batches):
        for batch in batches:
            links = caught = 0
            for (label, length), own in audited.groupby(["label", audited.packed.str.len()]):
                others = batch[(batch.label == label) & (batch.packed.str.len() == length)]
                if len(others):
                    close = _unit(own.packed, kind) @ _unit(others.packed, kind).T >= threshold
                    close &= own.node.to_numpy()[:, None] != others.node.to_numpy()
                    links += int(close.sum())
                    caught += int((close & (own.component.to_numpy()[:, None] == others.component.to_numpy())).sum())
            yield pd.DataFrame({"links": [links], "caught": [caught]})

    links, caught = placed.mapInPandas(compare, "links long, caught long").agg(F.sum("links"), F.sum("caught")).first()
    return caught / links if links else 1.0


def links_in_components(nodes: DataFrame, components: DataFrame, threshold: float, kind: str) -> DataFrame:
    """``node, linked``: the rows that each vector is linked to within its component, copies of itself aside."""
    members = nodes.join(components, "node").select("component", "node", "packed", "copies")
    parts = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / COMPONENT_BLOCK).cast("int").alias("parts"))
    members = materialize(members.join(parts, "component")
                          .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = members.select("component", F.col("part").alias("left"), every.alias("right"), F.lit(True).alias("counted"),
                          "node", "packed", "copies")
    columns = members.select("component", every.alias("left"), F.col("part").alias("right"), F.lit(False).alias("counted"),
                             "node", "packed", "copies")

    def count(block: pd.DataFrame) -> pd.DataFrame:
        own, others = block[block.counted], block[~block.counted]
        if not len(own) or not len(others):
            return pd.DataFrame({"node": [], "linked": []})
        close = _unit(own.packed, kind) @ _unit(others.packed, kind).T >= threshold
        close &= own.node.to_numpy()[:, None] != others.node.to_numpy()
        return pd.DataFrame({"node": own.node, "linked": close @ others.copies.to_numpy()})

    return (rows.union(columns).groupBy("component", "left", "right").applyInPandas(count, "node long, linked long")
            .groupBy("node").agg(F.sum("linked").alias("linked")))


def near_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    ``n_links`` counts the other rows of the same label with a cosine of at least
    ``threshold``; ``component_id`` is the smallest ``vec_id`` reachable over such
    links, and the row with that id is kept. Rows without a usable vector or label
    are linked to nothing and kept. Vectors of different lengths are never linked.
    """
    rows, nodes, kind = distinct_vectors(embeddings)
    graph = components = joined = None
    for seed in count():
        met = met_in_cells(nodes, kind, threshold, seed)
        graph = _nearest(graph.union(met) if graph else met)
        around = met_around(graph, nodes, kind, threshold)
        graph = _nearest(graph.union(around))
        links = met.union(around).where(F.col("cosine") >= threshold).select("node", "other")
        components = materialize(connected_components(links.union(components) if components else links))
        before, joined = joined, components.where("node != component").count()
        if joined == before and recall(nodes, components, threshold, kind) >= RECALL:
            break
    linked = links_in_components(nodes, components, threshold, kind)
    placed = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = materialize(placed.join(lowest, "component").join(linked, "node", "left").select(
        "label", "packed", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return rows.join(result, ["label", "packed"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of a data folder."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
