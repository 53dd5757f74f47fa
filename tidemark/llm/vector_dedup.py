"""Near-duplicate vectors with a forest of random-projection trees.

1. Equal vectors of a label are reduced to one that carries their number.
2. In each tree a node with more than ``leaf_size`` vectors is split at the median of a
   random projection. The vectors between two quantiles around the median go to both
   sides, so close vectors are seldom parted, and never in every tree.
3. Vectors are compared within leaves. A leaf yields only the links that join its groups,
   and the union over all leaves and trees gives the groups.
4. Links are counted exactly within each group, block by block, so their number doesn't
   depend on which tree found them, and nothing grows with the number of pairs but the
   arithmetic.

Vectors are compared by cosine in double precision, only under equal labels. A vector that
is null, zero, or holds a null or non-finite component links with nothing, nor does one
without a label. Rows that repeat an id count as separate vectors under that id. Only the
id, vector and label columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import ensure_checkpoint_dir


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors as the rows of a matrix of doubles."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def leaf_groups(x: np.ndarray, threshold: float) -> np.ndarray:
    """For each row the first row of its group, when cosines of ``threshold`` or more link rows."""
    group, near = np.arange(len(x)), x @ x.T >= threshold
    unseen = np.ones(len(x), bool)
    for first in range(len(x)):
        if not unseen[first]:
            continue
        front = np.zeros(len(x), bool)
        front[first] = True
        while front.any():
            group[front] = first
            unseen &= ~front
            front = near[front].any(axis=0) & unseen
    return group


def _split(nodes: DataFrame, leaf_size: int, overlap: float) -> DataFrame:
    """Deal every vector of a large node to one or both sides of the node's median.

    ``places`` holds a vector's projections for this level of its tree and those below.
    """
    nodes = nodes.withColumns({"place": F.col("places")[0], "places": F.expr("slice(places, 2, size(places))")})
    bounds = nodes.groupBy("label", "tree", "node").agg(
        F.count("*").alias("n"), F.percentile_approx("place", [0.5 - overlap, 0.5 + overlap], 1000).alias("b"))
    bounds = bounds.where((F.col("n") > leaf_size) & (F.col("b")[0] < F.col("b")[1]))
    sides = F.array_compact(F.array(F.when(F.col("place") <= F.col("b")[1], 0), F.when(F.col("place") > F.col("b")[0], 1)))
    split = nodes.join(bounds, ["label", "tree", "node"], "left")
    side = F.explode(F.when(F.col("b").isNull(), F.array(F.lit(0))).otherwise(sides)).alias("side")
    return split.select("label", "tree", "node", "vector_id", "places", F.col("b").isNotNull().alias("parted"), side).select(
        "label", "tree", (F.col("node") * 2 + F.col("side")).alias("node"), "vector_id", "places", "parted")


def find_near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, trees: int = 8, leaf_size: int = 1000,
                                overlap: float = 0.12, id_col: str = "vec_id", vector_col: str = "embedding",
                                label_col: str = "label") -> DataFrame:
    """Per row: how many other vectors it links with, its group's smallest id, and whether it is that one."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    # Two hashes name a vector, so that equal ones are found without comparing arrays.
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumns(
        {"k1": F.when(F.col("usable"), F.xxhash64("label", "vector")), "k2": F.when(F.col("usable"), F.xxhash64("vector", F.lit(7), "label"))})
    distinct = rows.where("usable").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("vector_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).checkpoint()

    largest = distinct.groupBy("label", F.size("vector").alias("d")).count().agg(F.max("count"), F.max("d")).first()
    if not largest[0]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    #: Each level leaves at most (0.5 + overlap) of a node on a side.
    levels = max(0, int(np.ceil(np.log(largest[0] / leaf_size) / -np.log(0.5 + overlap)))) + 2
    planes = np.random.default_rng(3).standard_normal((largest[1], trees * levels))

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                places = np.zeros((batch.num_rows, trees * levels))
                widths = np.array([len(v) for v in batch.column("vector")])
                for width in np.unique(widths):  # vectors of another length are compared among themselves
                    which = np.flatnonzero(widths == width)
                    x = _matrix(pa.chunked_array([batch.column("vector").take(pa.array(which))]))
                    places[which] = x @ planes[:width]
                inner = pa.FixedSizeListArray.from_arrays(pa.array(places.ravel()), levels).cast(pa.list_(pa.float64()))
                outer = pa.ListArray.from_arrays(np.arange(0, batch.num_rows * trees + 1, trees, dtype=np.int32), inner)
                yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("vector_id"), outer], ["label", "vector_id", "places"])

    label_type = dict(rows.dtypes)["label"]
    placed = distinct.select("label", "vector_id", "vector").mapInArrow(project, f"label {label_type}, vector_id long, places array<array<double>>")
    nodes = placed.select("label", "vector_id", F.lit(1).cast("decimal(38,0)").alias("node"),
                          F.posexplode("places").alias("tree", "places"))
    for _ in range(levels):
        nodes = _split(nodes, leaf_size, overlap).checkpoint()
        if not nodes.where("parted").limit(1).count():
            break

    def compare(table: pa.Table) -> pa.Table:
        ids, links = table.column("vector_id").to_numpy(), []
        group = leaf_groups(_matrix(table.column("vector")), threshold)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    points = distinct.select("vector_id", "vector", "copies", F.size("vector").alias("width"))
    leaves = nodes.select("label", "tree", "node", "vector_id").join(points, "vector_id")
    links = leaves.groupBy("label", "tree", "node", "width").applyInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "vector_id")

    grouped = groups.join(points, "vector_id")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / leaf_size).cast("int").alias("blocks"))
    grouped = grouped.join(blocks, "component").withColumn("own", F.pmod(F.hash("vector_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sides = (grouped.select("component", F.col("own").alias("left"), every.alias("right"), F.lit(True).alias("counted"), "vector_id", "vector", "copies")
             .unionByName(grouped.select("component", every.alias("left"), F.col("own").alias("right"), F.lit(False).alias("counted"), "vector_id", "vector", "copies")))

    def count(table: pa.Table) -> pa.Table:
        x, counted = _matrix(table.column("vector")), table.column("counted").to_numpy()
        copies = table.column("copies").to_numpy()
        near = x[counted] @ x[~counted].T >= threshold
        return pa.table({"vector_id": table.column("vector_id").to_numpy()[counted], "n": near @ copies[~counted]})

    counts = sides.groupBy("component", "left", "right").applyInArrow(count, "vector_id long, n long").groupBy("vector_id").agg(F.sum("n").alias("n"))
    named = (distinct.select("k1", "k2", "vector_id", "copies").join(groups, "vector_id", "left").join(counts, "vector_id", "left")
             .select("k1", "k2", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component", "vector_id").alias("component_id")))
    return rows.select("vec_id", "k1", "k2").join(named, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))
