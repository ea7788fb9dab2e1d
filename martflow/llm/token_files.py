"""Token-id files: frequent tokens take one byte, documents lie in key order."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.tokens import encoder, tokenizer_path
from martflow.llm.vbyte import pack, unpack
from martflow.sources import Tables, scratch_dir

END_ID = 2
BLOCK_TOKENS = 1 << 20


def encode_block(docs: list[np.ndarray]) -> tuple[bytes, bytes, bytes]:
    """The block's ids by falling frequency, and its documents as packed ranks."""
    ids = np.concatenate(docs)
    count = np.bincount(ids)
    ranked = np.argsort(-count, kind="stable")[: np.count_nonzero(count)].astype("<u4")
    place = np.empty(len(count), dtype="<u4")
    place[ranked] = np.arange(len(ranked))
    return ranked.tobytes(), *pack(place[ids])


def decode_block(ranked: bytes, control: bytes, data: bytes, sizes: list[int]) -> list[np.ndarray]:
    ids = np.frombuffer(ranked, dtype="<u4")[unpack(control, data, sum(sizes))]
    return np.split(ids, np.cumsum(sizes)[:-1])


def write_token_files(
    docs: DataFrame,
    folder: str,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
) -> None:
    """Tokenize whole texts and write them to ``folder``, in ascending ``key`` order.

    Each row is a block of documents with about ``BLOCK_TOKENS`` ids: ``part`` and
    ``begin`` (its place in the part), the ``keys`` and ``sizes`` of its documents,
    ``ranked`` (the ids that occur, commonest first) and the control and data bytes
    of the documents, each id stored as its rank.  So the 256 commonest ids of a
    block take one byte, and a block can be read on its own.

    A null text is empty and holds the end id alone; null keys come first; rows with
    equal keys are all kept, side by side.
    """
    fields = ["part", "begin", "keys", "sizes", "ranked", "control", "data"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, begin = TaskContext.get().partitionId(), 0
        keys, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            row = (part, begin, keys, [len(d) for d in held], *encode_block(held))
            kinds = [pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], fields)

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, ids in zip(batch[0].to_pylist(), encoder(path).encode(batch[1])):
                keys.append(doc)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    keys, held, begin, size = [], [], begin + size, 0
        if held:
            yield block()

    kind = docs.schema[key].dataType.simpleString()
    schema = f"part int, begin long, keys array<{kind}>, sizes array<long>, ranked binary, control binary, data binary"
    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(encode, schema).write.parquet(folder)


def read_token_files(
    spark: SparkSession, folder: str, use: Callable[[np.ndarray], object], kind: str, key: str = "doc_id"
) -> DataFrame:
    """Read every document back: ``key``, ``start`` (the tokens of all documents before
    it), ``n_tokens`` and ``value``: what ``use`` makes of its ids, of Spark type ``kind``."""
    blocks = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = blocks.groupBy("part").agg(F.sum(tokens).alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))

    field = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, begin, keys, sizes, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                rows = {
                    "part": pa.array([part] * len(keys), pa.int32()),
                    "begin": begin + np.cumsum(sizes) - sizes,
                    key: pa.array(keys, batch.schema.field("keys").type.value_type),
                    "n_tokens": sizes,
                    "value": [use(ids) for ids in decode_block(*packed, sizes)],
                }
                yield pa.RecordBatch.from_pydict(rows)

    schema = f"part int, begin long, `{key}` {field}, n_tokens long, value {kind}"
    docs = blocks.select("part", "begin", "keys", "sizes", "ranked", "control", "data").mapInArrow(decode, schema)
    start = F.col("_before") + F.col("begin")
    return docs.join(parts, "part").select(key, start.alias("start"), "n_tokens", "value")


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def document_token_files(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, then list what the files hold."""
    folder = scratch_dir(spark, "token_files")
    write_token_files(Tables(spark, path).documents, folder, tokenizer or tokenizer_path())
    back = read_token_files(spark, folder, checksum, "long")
    return back.select("doc_id", "start", "n_tokens", F.col("value").alias("ids_crc32"))
