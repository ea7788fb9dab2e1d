"""Pack tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.tokens import encoder, tokenizer_path
from martflow.sources import Tables, scratch_dir

CAPACITY = 1024
END_ID = 2
BIN_ITEMS = 50_000
RUN_ITEMS = 1024

_PIECE = "struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>"


def cut_pieces(text: Column, path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """The pieces of a tokenized text: one if it fits, else full ones after a shorter first."""

    @F.arrow_udf(f"array<{_PIECE}>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets, rows = [0], []
            for ids in encoder(path).encode(batch):
                raw = ids.tobytes() + end_id.to_bytes(4, "little")
                n = len(raw) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((i, a, b - a, zlib.crc32(raw[4 * a : 4 * b])))
                offsets.append(len(rows))
            columns = [pa.array([r[i] for r in rows], pa.int64() if i else pa.int32()) for i in range(4)]
            pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)

    return cut(text)


def least_bins(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound for the number of bins, from dual-feasible functions.

    Such a function never lets the items of a full bin sum to more than one, so
    its sum over all items bounds the bin count.  One family rounds items above
    ``capacity - t`` up to a bin and drops those below ``t``; the other rounds
    sizes down to multiples of ``1/k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = 0
    for t in range(capacity // 2 + 1):
        value = np.where(size > capacity - t, capacity, np.where(size >= t, size, 0))
        best = max(best, -(-int(counts @ value) // capacity))
    for k in range(1, 33):
        exact = (k + 1) * size % capacity == 0
        value = np.where(exact, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item.  The longest go first, each into the fullest bin
    that still has room; bit ``r`` of ``open_at`` tells that a bin has room ``r``."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_at, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = open_at >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                open_at ^= 1 << room
        else:
            room, b, made = capacity, made, made + 1
        bins[i], offsets[i] = b, capacity - room
        if room > n:
            with_room[room - n].append(b)
            open_at |= 1 << (room - n)
    return bins, offsets


def _pack_groups(items: DataFrame, seed: int, capacity: int, in_order: bool) -> DataFrame:
    """Pack the items in groups of about ``BIN_ITEMS``: dealt by hash, or consecutive
    ones in runs of ``RUN_ITEMS``.  ``sequence`` is the longest item of the item's bin
    and ``fill`` how full that is; ``gap`` is the bin count of the group or run less its
    lower bound."""
    groups = max(1, round(items.count() / BIN_ITEMS))
    if in_order:
        dealt = items.repartitionByRange(groups, "item").withColumn("group", F.spark_partition_id())
    else:
        dealt = items.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "item"), F.lit(groups)))

    def pack_run(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        longest = np.empty(len(fill), dtype=np.int64)
        longest[bins[offsets == 0]] = frame["item"].to_numpy()[offsets == 0]
        gap = len(fill) - least_bins(lengths, capacity)
        return frame.assign(sequence=longest[bins], offset=offsets, fill=fill[bins], gap=gap)

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("item", ignore_index=True)[["item", "length"]]
        runs = max(1, round(len(frame) / RUN_ITEMS)) if in_order else 1
        edges = [len(frame) * i // runs for i in range(runs + 1)]
        return pd.concat([pack_run(frame.iloc[a:b]) for a, b in zip(edges, edges[1:])])

    schema = "item long, length long, sequence long, offset long, fill long, gap long"
    return dealt.select("item", "length", "group").groupBy("group").applyInPandas(pack, schema)


def pack_items(items: DataFrame, capacity: int = CAPACITY, in_order: bool = False) -> DataFrame:
    """Place (``item``, ``length``) rows into bins; returns ``item, sequence, offset``,
    where ``sequence`` is the longest item of the bin.

    Groups of items are packed best fit decreasing.  A group whose bin count meets
    its lower bound is certified and final.  The others keep their full bins and
    exchange the items of the rest: these are dealt into new groups and packed
    again, until every group is certified or nothing is gained.
    With ``in_order`` only items that follow each other closely share a bin, so bins
    sorted by ``sequence`` keep the order of the items.
    """
    spark = items.sparkSession
    folder = scratch_dir(spark, "packing")
    final, left, bins_before = [], items, None
    for r in itertools.count():
        _pack_groups(left, r, capacity, in_order).write.parquet(f"{folder}/{r}")
        packed = spark.read.parquet(f"{folder}/{r}")
        again = (F.col("gap") > 0) & (F.col("fill") < capacity)
        made = packed.filter("offset = 0")
        total, loose = made.agg(F.count(F.lit(1)), F.count_if(again)).first()
        if bins_before is not None and total >= bins_before:
            break
        if final:
            final[-1] = final[-1].filter(~again)
        final.append(packed)
        if not loose:
            break
        left, bins_before = packed.filter(again).select("item", "length"), loose
    out = final[0]
    for more in final[1:]:
        out = out.unionByName(more)
    return out.select("item", "sequence", "offset")


def pack_documents(
    docs: DataFrame,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Tokenize whole texts, close each with the end id and pack them into sequences.

    Returns a row per piece: ``key``, ``piece``, ``start`` and ``length`` in its
    document's ids, ``ids_crc32``, ``sequence_id`` and ``offset`` there.  Only
    documents longer than a sequence are cut.  A null text is the end id alone;
    rows with equal or null keys are packed as documents of their own.

    With columns to ``order`` by, ascending ``sequence_id`` follows that order of the
    documents: a mix of sources holds for every prefix of the sequences too.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "pieces")
    places = [F.col(c).alias(f"_at{i}") for i, c in enumerate(order)]
    pieces = docs.select(F.col(key), *places, F.explode(cut_pieces(F.col(text), path, capacity)).alias("_p"))
    if order:
        # Written first: finding the ranges reads the rows once more than sorting them.
        pieces.write.parquet(f"{folder}/cut")
        by = [*(F.col(f"_at{i}").asc_nulls_last() for i in range(len(order))), F.col("_p.piece").asc()]
        pieces = spark.read.parquet(f"{folder}/cut").repartitionByRange(*by).sortWithinPartitions(*by)
    numbered = pieces.select(key, "_p.*", F.monotonically_increasing_id().alias("item"))
    numbered.write.parquet(f"{folder}/numbered")
    pieces = spark.read.parquet(f"{folder}/numbered")
    short = pieces.filter(F.col("length") < capacity)
    placed = pack_items(short.select("item", "length"), capacity, in_order=bool(order))
    # A sequence has the number of its longest piece; full pieces fill one each.
    short = pieces.join(placed.withColumnRenamed("sequence", "sequence_id"), "item")
    full = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")}
    )
    return short.unionByName(full).drop("item")


def packed_documents(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in its training sequence."""
    return pack_documents(Tables(spark, path).documents, tokenizer or tokenizer_path())
