"""Near-duplicate embeddings by hashing to points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.clusters import candidate_clusters, connected_components, deal_blocks
from martflow.llm.shingles import scramble
from martflow.sources import Tables, scratch_dir

TABLES = 16
SCALE = 2.5
TASK_VALUES = 4_000_000
TILE = 2048


def nearest_points(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point of each row of eight numbers, doubled to whole
    numbers, and the nearest one of the other half of the lattice: the neighbouring
    cell that the row is most likely to have slipped out of.

    E8 is the whole-number points with an even sum, and the same moved by a half.
    """

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        worst = np.argmax(np.abs(y - point), axis=1)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        at = worst[odd]
        point[odd, at] += np.where(y[odd, at] >= point[odd, at], 1, -1)
        return point

    whole, half = even(y), even(y - 0.5) + 0.5
    closer = (((y - whole) ** 2).sum(axis=1) <= ((y - half) ** 2).sum(axis=1))[:, None]
    return 2 * np.where(closer, whole, half), 2 * np.where(closer, half, whole)


def lattice_keys(unit: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``4 * TABLES`` keys per unit vector: per table, two random projections to eight
    dimensions, each with its nearest cell and the neighbour that is probed too."""
    rng = np.random.default_rng(11)
    weights = rng.integers(1, 2**63, 8, dtype=np.int64)
    keys = []
    for table in range(TABLES):
        codes = []
        for _ in range(2):
            projection = rng.normal(size=(unit.shape[1], 8)) * (SCALE / np.sqrt(8))
            points = nearest_points(unit @ projection)
            codes.append([scramble((p.astype(np.int64) * weights).sum(axis=1).view(np.uint64)) for p in points])
        start = scramble(labels.astype(np.int64).view(np.uint64) * np.uint64(TABLES) + np.uint64(table))
        keys += [scramble(start + scramble(a) * np.uint64(3) + b) for a in codes[0] for b in codes[1]]
    return np.stack(keys, axis=1)


def unit_rows(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the usable rows, zeros added up to ``length``, and which rows
    those are.  Null and zero vectors and those with null or non-finite parts are not."""
    rows = vectors.to_pylist()
    usable = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    matrix = np.zeros((len(usable), length))
    for to, i in enumerate(usable):
        matrix[to, : len(rows[i])] = rows[i]
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=1e-300)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), np.array(usable, dtype=np.int64)


def sketch_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """The lattice keys of every usable row with a label, and its unit vector as bytes."""
    # Projections depend on the length, so all vectors of the table must have the same.
    length = vectors.agg(F.max(F.size(vector))).first()[0] or 0

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, rows = unit_rows(batch[2], length)
            if not len(rows):
                continue
            node, labels = (batch[i].take(pa.array(rows)) for i in (0, 1))
            keys = lattice_keys(unit, labels.to_numpy(zero_copy_only=False))
            bounds = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    node,
                    labels,
                    pa.array([u.tobytes() for u in unit], pa.binary()),
                    pa.ListArray.from_arrays(bounds, pa.array(keys.reshape(-1).view(np.int64))),
                ],
                ["node", "label", "unit", "keys"],
            )

    usable = vectors.select(F.col(key).cast("long").alias("node"), F.col(label).cast("long").alias("label"), vector)
    return usable.filter("node IS NOT NULL AND label IS NOT NULL").mapInArrow(
        sketch, "node long, label long, unit binary, keys array<long>"
    )


def compare_block(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Count each vector's partners in one task, copies included, and tie each to its first.

    Blocks meet in several tasks; a pair inside one block counts only where that
    block meets itself.
    """
    counted = np.zeros(len(frame), dtype=np.int64)
    tied = frame["node"].to_numpy().copy()
    node, copies = tied.copy(), frame["copies"].to_numpy()
    cluster, block = frame["cluster"].to_numpy(), frame["block"].to_numpy()
    label = frame["label"].to_numpy()
    across = frame["first"].iloc[0] != frame["second"].iloc[0]
    unit = np.stack([np.frombuffer(u) for u in frame["unit"]])
    for a in range(0, len(frame), TILE):
        for b in range(0, len(frame), TILE):
            i, j = slice(a, a + TILE), slice(b, b + TILE)
            link = unit[i] @ unit[j].T >= least
            link &= (cluster[i, None] == cluster[None, j]) & (label[i, None] == label[None, j])
            link &= node[i, None] != node[None, j]
            if across:
                link &= block[i, None] != block[None, j]
            counted[i] += link @ copies[j]
            first = np.where(link, node[None, j], np.iinfo(np.int64).max).min(axis=1)
            tied[i] = np.minimum(tied[i], first)
    return pd.DataFrame({"node": node, "links": counted, "low": tied})[counted > 0]


def vector_classes(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.98,
) -> DataFrame:
    """(``key``, ``n_links``, ``component_id``, ``kept``) for every row.

    Vectors of one label link when their cosine is at least ``least``.  Equal
    vectors are merged first.  The others meet if they fall into the same or a
    neighbouring cell of the E8 lattice in one of ``TABLES`` random projections,
    and every pair of such a group is then decided by its cosine.  Groups beyond a
    task's memory are compared block by block.

    Shorter vectors count as if zeros followed them.  Vectors that are null, zero or
    hold null or non-finite parts, and rows without a label, link with nothing.  Keys must be whole numbers; rows that share a key
    count as one vector, and a null key has no links and a null class.
    """
    spark = vectors.sparkSession
    folder = scratch_dir(spark, "vectors")
    sketch_vectors(vectors, key, vector, label).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    alike = ["label", "unit"]
    classes = sketches.groupBy(*alike).agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("copies"))
    merged = sketches.join(classes, alike).filter("node = first").drop("first")
    clusters = candidate_clusters(merged, f"{folder}/clusters")
    length = merged.select("node", F.length("unit").alias("weight")).withColumn("weight", F.col("weight") / 8)
    dealt = deal_blocks(clusters.join(length, "node"), TASK_VALUES)
    tasks = merged.drop("keys").join(dealt, "node")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return compare_block(frame, least)

    grouped = tasks.groupBy("task", "first", "second")
    grouped.applyInPandas(compare, "node long, links long, low long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    ties = links.select(F.col("node").alias("a"), F.col("low").alias("b"))
    components = connected_components(ties, f"{folder}/components").withColumnRenamed("node", "first")
    partners = links.groupBy(F.col("node").alias("first")).agg(F.sum("links").alias("links"))
    members = (
        sketches.select("node", *alike)
        .join(classes, alike)
        .join(partners, "first", "left")
        .join(components, "first", "left")
        .groupBy("node")
        .agg(
            F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.min(F.coalesce("component", "first")).alias("component_id"),
        )
    )
    rows = vectors.select(F.col(key).cast("long").alias("node")).join(members, "node", "left")
    component = F.coalesce("component_id", "node")
    return rows.select(
        F.col("node").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"),
    )


def embedding_classes(spark: SparkSession, path: str) -> DataFrame:
    """Links and classes of all embeddings, within equal labels."""
    return vector_classes(Tables(spark, path).embeddings)
