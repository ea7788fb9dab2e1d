"""Cut passages that an earlier document of the corpus holds already, to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.run_index import RunIndex, byte_words
from martflow.llm.shingles import scramble
from martflow.sources import Tables, scratch_dir

WIDTH = 50
GRAM = 16
BLOCK_BYTES = 4 << 20
STEP = 1 << 20
LONGEST_RUN = 128
COMMON = 64
MANY = np.uint64(1 << 63)
NOTE_BYTES = 32 << 20
INDEX_BYTES = 4 << 20
SORT_BYTES = 1 << 18

BLOCK = "block long, keys array<long>, sizes array<long>, text binary, notes array<struct<bucket: int, seen: binary>>"
PIECES = "block long, bucket long, n_pieces long, pieces binary, text binary, marks binary"


def window_keys(data: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A number for each string of ``width`` bytes: the least hash of the ``GRAM`` bytes
    from any place in it.  Equal strings have equal numbers, neighbours mostly too."""
    words = byte_words(data) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    least = scramble(scramble(words[: 8 - GRAM or None]) + words[GRAM - 8 :])[: len(data) - GRAM + 1]
    reach, grams = 1, width - GRAM + 1
    while reach < grams:
        step = min(reach, grams - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return least


def key_runs(data: np.ndarray, ends: np.ndarray, width: int, refine=None) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one key, as (first window, number of windows, key).

    Every window of ``width`` bytes inside one text is in one run; ``ends`` has the ends
    of the texts.  ``refine`` may turn the keys of a slice into finer ones.
    """
    for a in range(0, max(len(data) - width + 1, 0), STEP):
        part = data[a : a + STEP + width - 1]
        keys = window_keys(part, width)
        if refine:
            keys = refine(part, keys)
        inside = np.ones(len(keys), dtype=bool)
        for end in ends[np.searchsorted(ends, a, side="right") : np.searchsorted(ends, a + len(part))]:
            inside[max(0, end - a - width + 1) : end - a] = False
        change = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
        begin = np.flatnonzero(np.append(True, change))
        size = np.diff(np.append(begin, len(keys)))
        begin, size = begin[inside[begin]], size[inside[begin]]
        yield begin + a, size, keys[begin]


def seen_keys(data: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The keys of a block in order, scattered anew; those that two texts or more hold stand there twice."""
    runs = list(key_runs(data, ends, width))
    if not runs:
        return np.empty(0, dtype=np.uint64)
    keys = scramble(np.concatenate([k for _, _, k in runs]))
    text = np.searchsorted(ends, np.concatenate([b for b, _, _ in runs]), side="right")
    order = np.lexsort((text, keys))
    keys, text = keys[order], text[order]
    new = np.append(True, keys[1:] != keys[:-1])
    other = np.append(False, ~new[1:] & (text[1:] != text[:-1]))
    return np.repeat(keys[new], 1 + np.minimum(np.add.reduceat(other, np.flatnonzero(new)), 1))


def noted(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys as they are noted: one of ``buckets`` slices of the range, then the lower half."""
    half = np.uint64(32)
    return ((keys >> half) * np.uint64(buckets) >> half) << half | keys & np.uint64(0xFFFFFFFF)


def write_blocks(docs: DataFrame, folder: str, width: int, buckets: int) -> None:
    """Write documents in compressed blocks, each with notes of its keys for every bucket."""

    def block(at: int, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        text = b"".join(t for _, t in rows)
        sizes = [len(t) for _, t in rows]
        seen = seen_keys(np.frombuffer(text, dtype=np.uint8), np.cumsum(sizes), width)
        codes = noted(seen, buckets)
        edges = np.searchsorted(codes, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        parts = zip(range(buckets), edges, edges[1:])
        notes = [{"bucket": i, "seen": codes[a:b].astype("<u4").tobytes()} for i, a, b in parts if a < b]
        values = at, [k for k, _ in rows], sizes, pa.compress(text, "zstd", asbytes=True), notes
        note = pa.list_(pa.struct([("bucket", pa.int32()), ("seen", pa.binary())]))
        kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), note
        return pa.RecordBatch.from_arrays(
            [pa.array([v], k) for v, k in zip(values, kinds)], ["block", "keys", "sizes", "text", "notes"]
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for key, text in zip(batch[0], batch[1]):
                rows.append((key.as_py(), text.as_py()))
                held += len(rows[-1][1])
                if held >= BLOCK_BYTES:
                    yield block(at, rows)
                    at, rows, held = at + 1, [], 0
        if rows:
            yield block(at, rows)

    docs.mapInArrow(gather, BLOCK).write.parquet(folder)


def compare_notes(frame: pd.DataFrame) -> pd.DataFrame:
    """The noted keys of each block that other texts have too, marked if many have them."""
    seen = [np.frombuffer(s, dtype="<u4") for s in frame["seen"]]
    key, place, count = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
    code = key.astype(np.uint64) | np.uint64(frame["bucket"].iloc[0]) << np.uint64(32)
    code |= (count >= COMMON).astype(np.uint64) * MANY
    parts = np.split(place, np.cumsum([len(s) for s in seen])[:-1])
    return frame[["block"]].assign(shared=[code[x[count[x] > 1]].tobytes() for x in parts])


def unpack(pieces: bytes, count: int) -> np.ndarray:
    """Sizes, owners, and steps from one place to the next."""
    return np.frombuffer(pa.decompress(pieces, 24 * count, "zstd", asbytes=True), dtype="<i8").reshape(3, count)


def opened(text: bytes, sizes: list[int]) -> np.ndarray:
    if not sum(sizes):
        return np.empty(0, dtype=np.uint8)
    return np.frombuffer(pa.decompress(text, sum(sizes), "zstd", asbytes=True), dtype=np.uint8)


def shared_pieces(row: dict, width: int, buckets: int, note_buckets: int) -> Iterator[dict]:
    """The parts of a block that other texts may hold too, dealt by key.

    A piece is a run of windows with one key.  Where an earlier text of the block has the
    very same piece, its windows are repeats; the others go to the bucket of their key.
    Keys that many blocks have are split by a second one, so that no bucket gets them all.
    """
    known = np.frombuffer(b"".join(row["shared"] or []), dtype=np.uint64)
    if not len(known):
        return
    data, ends = opened(row["text"], row["sizes"]), np.cumsum(row["sizes"])
    known = known[np.argsort(known & ~MANY)]
    codes, many = known & ~MANY, known >= MANY

    def refine(part: np.ndarray, keys: np.ndarray) -> np.ndarray:
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        mixed = scramble(keys[begin])
        code = noted(mixed, note_buckets)
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        found = codes[at] == code
        size = np.diff(np.append(begin, len(keys)))
        out = np.repeat(np.where(found, mixed | np.uint64(1), 0), size)
        if (found & many[at]).any():
            widely = np.repeat(found & many[at], size)
            out = np.where(widely, scramble(out + window_keys(part, width, seed=1)) | np.uint64(1), out)
        return out

    first: dict[bytes, int] = {}
    text, marks = data.tobytes(), []
    dealt: dict[int, list[tuple[int, int, int]]] = {}
    for begin, size, keys in key_runs(data, ends, width, refine):
        real = keys > 0
        begin, size, keys = begin[real], size[real], keys[real]
        owner = np.array(row["keys"])[np.searchsorted(ends, begin, side="right")]
        for b, n, k, doc in zip(begin.tolist(), size.tolist(), (scramble(keys) % np.uint64(buckets)).tolist(), owner.tolist()):
            for at in range(b, b + n, LONGEST_RUN):
                end = min(at + LONGEST_RUN, b + n)
                if first.setdefault(text[at : end + width - 1], doc) < doc:
                    marks.append((at, end))
                else:
                    dealt.setdefault(k, []).append((at, end, doc))
    none = dict.fromkeys(("n_pieces", "pieces", "text", "marks"))
    if marks:
        # A bucket of its own hands them on.
        yield none | {"block": row["block"], "bucket": -1 - row["block"], "marks": np.array(marks, dtype="<i8").tobytes()}
    for bucket, pieces in dealt.items():
        at, end, doc = np.array(pieces, dtype="<i8").T
        body = b"".join([text[a : b + width - 1] for a, b, _ in pieces])
        table = np.stack([end - at + width - 1, doc, np.diff(at, prepend=0)])
        yield none | {
            "block": row["block"],
            "bucket": bucket,
            "n_pieces": len(pieces),
            "pieces": pa.compress(table.tobytes(), "zstd", asbytes=True),
            "text": pa.compress(body, "zstd", asbytes=True),
        }


def first_owners(pieces: list[bytes], owner: np.ndarray, width: int) -> list[np.ndarray]:
    """For each window of each piece, the smallest owner of any piece that holds it.

    Pieces can share a window only if they have the same key; one that is alone with its
    key needs no index.
    """
    size = np.array([len(p) for p in pieces])
    keys = window_keys(np.frombuffer(b"".join(pieces), dtype=np.uint8), width)[np.cumsum(size) - size]
    _, key, count = np.unique(keys, return_inverse=True, return_counts=True)
    found = [np.full(n - width + 1, o) for n, o in zip(size.tolist(), owner.tolist())]
    order = np.argsort(key, kind="stable")
    order = order[count[key[order]] > 1]
    # Small indexes sort faster; pieces with one key stay together.
    new = np.flatnonzero(np.append(True, np.diff(key[order]) > 0)[: len(order)])
    filled = (np.cumsum(size[order]) - size[order])[new] // SORT_BYTES
    for several in np.split(order, new[1:][np.diff(filled) > 0]):
        if len(several):
            index = RunIndex([pieces[i] for i in several], owner[several], width)
            for i, owners in zip(several.tolist(), index.first_owners()):
                found[i] = owners
    return found


def repeated_windows(frame: pd.DataFrame, width: int) -> pd.DataFrame:
    """Which windows of a bucket's pieces belong to an earlier document, as marks per block."""
    if frame["marks"].notna().all():
        return frame[["block", "marks"]]
    tables = [unpack(p, int(n)) for p, n in zip(frame["pieces"], frame["n_pieces"])]
    sizes = [t[0] for t in tables]
    keys, places = np.concatenate([t[1] for t in tables]), np.concatenate([np.cumsum(t[2]) for t in tables])
    code: dict[bytes, int] = {}
    which, size = [], np.concatenate(sizes)
    for text, own in zip(frame["text"], sizes):
        body, at = opened(text, own).tobytes(), 0
        for n in own.tolist():
            which.append(code.setdefault(body[at : at + n], len(code)))
            at += n
    owner = np.full(len(code), np.iinfo(np.int64).max)
    np.minimum.at(owner, which, keys)
    found = first_owners(list(code), owner, width)
    windows = size - width + 1
    repeated = np.concatenate([found[i] for i in which]) < np.repeat(keys, windows)
    place = np.repeat(places - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    piece = np.repeat(np.arange(len(windows)), windows)
    begins = repeated & np.append(True, ~repeated[:-1] | (piece[1:] != piece[:-1]))
    ends = repeated & np.append(~repeated[1:] | (piece[1:] != piece[:-1]), True)
    marks = np.stack([place[begins], place[ends] + 1], axis=1)
    block = np.repeat(np.arange(len(frame)), [len(s) for s in sizes])[piece[begins]]
    parts = np.split(marks, np.searchsorted(block, np.arange(1, len(frame))))
    return pd.DataFrame({"block": frame["block"], "marks": [m.astype("<i8").tobytes() for m in parts]})


def cut_block(row: dict, width: int) -> Iterator[dict]:
    """Each document of a block without the bytes under its marks."""
    text, ends = opened(row["text"], row["sizes"]), np.cumsum(row["sizes"])
    marks = np.frombuffer(b"".join(row["marks"] or []), dtype="<i8").reshape(-1, 2)
    marks = marks[np.argsort(marks[:, 0])]
    begin, end = marks[:, 0], np.maximum.accumulate(marks[:, 1] + width - 1) if len(marks) else marks[:, 1]
    # Marks lie inside one document; those that touch inside it are one span.
    doc = np.searchsorted(ends, begin, side="right")
    new = np.append(True, (begin[1:] > end[:-1]) | (doc[1:] != doc[:-1]))[: len(begin)]
    begin, end, doc = begin[new], end[np.append(new[1:], True)[: len(new)]], doc[new]
    edges = np.searchsorted(doc, np.arange(len(ends) + 1))
    for i, (key, size) in enumerate(zip(row["keys"], row["sizes"])):
        start = int(ends[i]) - size
        spans = [(int(a) - start, int(b) - start) for a, b in zip(begin[edges[i] : edges[i + 1]], end[edges[i] : edges[i + 1]])]
        cuts = [0, *(x for s in spans for x in s), size]
        kept = b"".join(text[start + a : start + b].tobytes() for a, b in zip(cuts[::2], cuts[1::2]))
        yield {"key": key, "n_bytes": size, "spans": [{"begin": a, "end": b} for a, b in spans], "kept": kept}


def per_block(work, schema: str, *settings):
    """A function for ``mapInArrow`` that applies ``work`` to one block after the other."""
    import pyspark.sql.pandas.types as arrow
    from pyspark.sql.types import StructType

    kind = arrow.to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, held = [], 0
                for made in work(batch.slice(i, 1).to_pylist()[0], *settings):
                    rows.append(made)
                    held += len(made.get("kept") or b"") + 100
                    if held > BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kind)

    return run


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Remove every byte under a string of ``width`` bytes that an earlier document holds.

    Returns ``key``, ``n_bytes``, ``spans`` (the removed bytes, from 0, ends exclusive) and
    ``kept`` (the rest, as bytes, since a cut may fall inside a character) for every row.
    Earlier means a smaller ``key``, a whole number; strings are compared in the texts as
    they came in, and never reach across documents.

    Each string has a key of its own content.  Blocks of documents first note their keys;
    only pieces whose keys occur in two texts go on, all with one key to the same bucket.
    A run-length index of the bucket's distinct pieces then tells who held each string
    first.  A passage costs each block one piece, however many documents repeat it.

    A null text is empty.  Rows with the same key are one document and take nothing from
    each other; a null key counts as smaller than all others.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "repeats")
    smallest = F.lit(-(2**63)).cast("long")
    rows = docs.select(
        F.coalesce(F.col(key).cast("long"), smallest).alias("key"), F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("text")
    )
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    note_buckets = 1 + size // NOTE_BYTES
    write_blocks(rows, f"{folder}/blocks", width, note_buckets)
    blocks = spark.read.parquet(f"{folder}/blocks")

    notes = blocks.select("block", F.inline("notes"))
    replies = notes.groupBy("bucket").applyInPandas(compare_notes, "block long, shared binary")
    replies = replies.groupBy("block").agg(F.collect_list("shared").alias("shared"))
    told = blocks.drop("notes").join(replies, "block", "left")
    share = per_block(shared_pieces, PIECES, width, 1 + size // INDEX_BYTES, note_buckets)
    pieces = told.mapInArrow(share, PIECES).groupBy("bucket")
    found = pieces.applyInPandas(lambda frame: repeated_windows(frame, width), "block long, marks binary")
    marks = found.groupBy("block").agg(F.collect_list("marks").alias("marks"))
    schema = "key long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary"
    cut = blocks.drop("notes").join(marks, "block", "left").mapInArrow(per_block(cut_block, schema, width), schema)
    return cut.select(F.when(F.col("key") != smallest, F.col("key")).alias(key), "n_bytes", "spans", "kept")


def document_repeats(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    cut = cut_repeats(Tables(spark, path).documents)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
