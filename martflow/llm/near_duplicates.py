"""Find documents whose word shingles overlap, and one class per group of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.clusters import candidate_clusters, connected_components, deal_blocks
from martflow.llm.shingles import scramble, shingle_sets
from martflow.llm.tokens import release_memory
from martflow.sources import Tables, scratch_dir

BANDS = 48
MISS = 1e-7
TASK_SHINGLES = 1_500_000
BATCH_ROWS = 1000


def band_rows(percent: int) -> int:
    """Minima per band: as many as still miss a pair at the limit in under ``MISS`` of cases."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** BANDS < MISS:
        rows += 1
    return rows


def band_keys(h: np.ndarray, offsets: np.ndarray, rows: int) -> np.ndarray:
    """``BANDS`` keys per text; two texts share one with a chance that rises steeply
    with the overlap of their shingles.  All texts must have shingles."""
    seeds = np.random.default_rng(5).integers(1, 2**63, BANDS * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(offsets) - 1, BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(offsets) - 1, band, dtype=np.uint64)
        for seed in seeds[band * rows : (band + 1) * rows]:
            key = scramble(key * np.uint64(31) + np.minimum.reduceat(h * seed, offsets[:-1]))
        keys[:, band] = key
    return keys


def sketch_documents(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per row: ``n_shingles``, a 128-bit digest of its shingle set (``low``, ``high``) and ``keys``."""
    rows = band_rows(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for at in range(0, big.num_rows, BATCH_ROWS):
                batch = big.slice(at, BATCH_ROWS)
                h, offsets = shingle_sets(batch[1], words)
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                edges = np.append(offsets[full], len(h))
                low, high = (np.zeros(len(size), dtype=np.uint64) for _ in range(2))
                keys = np.empty((0, BANDS), dtype=np.uint64)
                if len(full):
                    low[full] = np.add.reduceat(scramble(h), edges[:-1])
                    high[full] = np.add.reduceat(scramble(h + np.uint64(1)), edges[:-1])
                    keys = band_keys(h, edges, rows)
                bounds = np.concatenate([[0], np.cumsum((size > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[0],
                        pa.array(size),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    ["node", "n_shingles", "low", "high", "keys"],
                )
            release_memory()

    schema = "node long, n_shingles long, low long, high long, keys array<long>"
    return docs.select(F.col(key).cast("long").alias("node"), text).mapInArrow(sketch, schema)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number per set, equal for sets that a chain of links joins.

    T-occurrence search by divide and skip: a set that links with the one at hand
    must stand in at least T of its shingles' inverted lists.  The T - 1 longest
    lists are set aside; whatever stands in T lists stands in one of the others,
    so merging those few short lists finds all candidates, and the long lists are
    then probed for them by binary search.  Candidates that are already in the
    same group need no probing.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    owner = np.repeat(np.arange(len(order), dtype=np.int32), size)
    values = np.concatenate([sets[i] for i in order])
    by_value = np.argsort(values, kind="stable")
    postings, ordered = owner[by_value], values[by_value]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    ends = np.append(begins[1:], len(ordered))
    list_of = np.empty(len(values), dtype=np.int32)
    list_of[by_value] = np.repeat(np.arange(len(begins), dtype=np.int32), ends - begins)
    del owner, values, by_value, ordered
    group = np.arange(len(order))
    members = {i: [i] for i in range(len(order))}
    at = np.cumsum(size) - size
    for x, n in enumerate(size.tolist()):
        lists = list_of[at[x] : at[x] + n]
        length = ends[lists] - begins[lists]
        lists = lists[np.argsort(length, kind="stable")]
        least = -(-percent * n // 100)
        short, long = lists[: n - least + 1], lists[n - least + 1 :]
        short = short[ends[short] - begins[short] > 1]
        if not len(short):
            continue
        smallest = np.searchsorted(size, least)
        merged = np.concatenate([postings[begins[i] : ends[i]] for i in short])
        merged = merged[(merged < x) & (merged >= smallest)]
        merged = merged[group[merged] != group[x]]
        found, overlap = np.unique(merged, return_counts=True)
        need = -(-percent * (n + size[found]) // (100 + percent))
        for left, i in zip(range(len(long), 0, -1), long):
            able = overlap + left >= need
            if not able.all():
                found, overlap, need = found[able], overlap[able], need[able]
            if not len(found):
                break
            inverted = postings[begins[i] : ends[i]]
            place = np.minimum(np.searchsorted(inverted, found), len(inverted) - 1)
            overlap = overlap + (inverted[place] == found)
        for y in found[overlap >= need].tolist():
            a, b = int(group[x]), int(group[y])
            if a != b:
                a, b = (a, b) if len(members[a]) >= len(members[b]) else (b, a)
                group[members[b]] = a
                members[a] += members.pop(b)
    out = np.empty(len(order), dtype=np.int64)
    out[order] = group
    return out


def duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) for every row.

    Two documents link when their sets of ``words``-word shingles overlap in at
    least ``percent`` of their union; ``component_id`` is the smallest key that
    links reach.  Equal sets are merged first, so copies cost one row each.  Band
    keys then group the different sets that may link, missing a link at the very
    limit in under one of ten million cases, and the T-occurrence search decides
    inside each group.  Groups beyond a task's memory are searched block by block.

    Texts without words link with nothing and are their own class.  Keys must be
    whole numbers; rows that share a key count as one document, and rows with a
    null key get the class of their equals, null if those have no key either.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near_duplicates")
    sketch_documents(docs, key, text, words, percent).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    alike = ["low", "high", "n_shingles"]
    classes = sketches.filter("n_shingles > 0").groupBy(*alike).agg(F.min("node").alias("node"))
    first = sketches.filter("n_shingles > 0").join(classes, [*alike, "node"], "left_semi")
    clusters = candidate_clusters(first.select("node", "keys"), f"{folder}/clusters")
    sizes = first.groupBy("node").agg(F.max("n_shingles").alias("weight"))
    dealt = deal_blocks(clusters.join(sizes, "node"), TASK_SHINGLES)

    @F.arrow_udf("binary")
    def shingled(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), BATCH_ROWS):
            h, offsets = shingle_sets(texts.slice(at, BATCH_ROWS), words)
            out += [h[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        release_memory()
        return pa.array(out, pa.binary())

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[frame["shingles"].str.len() > 0].sort_values("node", ignore_index=True)
        if frame.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        group = linked_groups([np.frombuffer(s, dtype=np.uint64) for s in frame["shingles"]], percent)
        release_memory()
        low = frame.groupby(group)["node"].transform("min")
        return pd.DataFrame({"a": frame["node"], "b": low})[frame["node"] != low]

    texts = docs.select(F.col(key).cast("long").alias("node"), text).join(clusters.select("node"), "node", "left_semi")
    sets = texts.select("node", shingled(text).alias("shingles"))
    tasks = sets.join(dealt, "node").select("node", "shingles", "task", "first", "second")
    links = tasks.groupBy("task", "first", "second").applyInPandas(search, "a long, b long")
    components = connected_components(links, f"{folder}/links").withColumnRenamed("node", "first")
    own = F.when(F.col("n_shingles") == 0, F.col("node")).otherwise(F.coalesce("component", "first"))
    members = sketches.join(classes.withColumnRenamed("node", "first"), alike, "left").join(components, "first", "left")
    return members.select(F.col("node").alias(key), "n_shingles", own.alias("component_id"))


def document_classes(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate classes of all documents by four-word shingles, 85 in 100 shared."""
    return duplicate_classes(Tables(spark, path).documents, words=4, percent=85)
