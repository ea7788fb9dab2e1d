"""Align the tokens that two tokenizers make of the same text, byte by byte."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm.quality import PIECES
from martflow.llm.tokens import ByteLevelEncoder, byte_slices, tokenizer_path
from martflow.sources import Tables, scratch_dir

SLICE_BYTES = 2 << 20
SLICE_TOKENS = 200_000
MEMO_PIECES = 150_000
CHANGED = 2**32 - 1

_LINK = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
_ADDED = [
    T.StructField("n_a", T.LongType()),
    T.StructField("n_b", T.LongType()),
    T.StructField("groups", T.StringType()),
    T.StructField("links", T.ArrayType(_LINK)),
]


def shared_cuts(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The places in ``a`` whose offset is in ``b`` too, rising.

    ``a`` and ``b`` are rising end offsets of tokens, and ``last`` the places in ``a``
    where texts end, which tokens of both sides do.  Divide and conquer, all texts at
    once: a common end near the middle of an interval, located by bisection, cuts it in
    two; an interval without one inside is a leaf, one group of tokens.
    """
    begin, end, leaves = np.append(0, last[:-1] + 1), last, []
    while len(begin):
        middle, cut = (begin + end) // 2, np.full(len(begin), -1)
        unsure, reach = np.flatnonzero(begin < end), 0
        while len(unsure):
            low = np.maximum(begin[unsure], middle[unsure] - reach)
            high = np.minimum(end[unsure], middle[unsure] + reach + 1)
            size = high - low
            tried = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
            common = b[np.searchsorted(b, a[tried])] == a[tried]
            cut[np.repeat(unsure, size)[common]] = tried[common]
            whole = (low == begin[unsure]) & (high == end[unsure])
            unsure, reach = unsure[(cut[unsure] < 0) & ~whole], 4 * reach + 1
        found = cut >= 0
        leaves.append(end[~found])
        begin = np.stack([begin[found], cut[found] + 1], axis=1).ravel()
        end = np.stack([cut[found], end[found]], axis=1).ravel()
    return np.sort(np.concatenate(leaves)) if leaves else last


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is
    visible in Latin-1, else the next one from code point 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceEncoder(ByteLevelEncoder):
    """A sentencepiece model whose pieces never join a word with a space after it.

    Texts are cut before such spaces, and each distinct part is encoded once.  A part
    whose bytes the model does not give back has the one id ``CHANGED``.
    """

    marks = width = None

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.memo = {}
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any("\u2581" in p.lstrip("\u2581") for p in pieces):
            raise ValueError(f"{path} has pieces that join words")
        self.spelled = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode()
            for i, p in enumerate(pieces)
        ]

    def _ids(self, pieces: list[str]) -> Iterator[list[int]]:
        # The model puts a space before each text; most parts have that space already.
        spaced = [p if p.startswith(" ") else f" {p}" for p in pieces]
        for part, ids in zip(spaced, self.model.encode([p[1:] for p in spaced], num_threads=1)):
            yield ids if b"".join([self.spelled[i] for i in ids]) == part.encode() else [CHANGED]


class Aligner:
    """The groups of a byte-level tokenizer file (A) and a sentencepiece model (B).

    Both see a text after one added space.
    """

    def __init__(self, first: str, second: str):
        self.first, self.second = ByteLevelEncoder(first), PieceEncoder(second)
        self.first.tokenizer.encode_special_tokens = True
        self.first.memo_pieces = self.second.memo_pieces = MEMO_PIECES
        alphabet = byte_alphabet()
        # Added tokens may hold other characters; none of them is made from plain text.
        size = {i: sum(c in alphabet for c in t) for t, i in self.first.tokenizer.get_vocab().items()}
        self.length = np.array([size.get(i, 0) for i in range(max(size) + 1)]), np.array([*map(len, self.second.spelled)])
        # An id followed by each of the marks that may come after it.
        sides = zip(self.length, (",|", ",;"))
        self.written = [f"{i}{mark}" for length, marks in sides for i in range(len(length)) for mark in marks]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both sides' ids of each text, none where a tokenizer changes the bytes of the text."""
        # A letter in front, one token of its own, makes the added space one like any other.
        spaced = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise("a", texts, " "))
        for a, b in zip(self.first.encode(spaced), self.second.encode(spaced)):
            yield (a[1:], b[1:]) if len(b) and b.max() != CHANGED else (a[:0], b[:0])

    def align(self, ids: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
        """Token counts of both sides, the written groups and the linked ids of each text."""
        n_a, n_b, groups, pairs, size = self._align(*zip(*ids))
        flat = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), flat)
        return [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), links]

    def _align(self, *ids: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        n_a, n_b = (np.array([len(x) for x in side]) for side in ids)
        if not n_a.any():
            return n_a, n_b, [""] * len(n_a), np.empty((0, 2), dtype=np.int32), n_a
        a, b = (np.concatenate(side).astype(np.int64) for side in ids)
        end_a, end_b = (np.cumsum(length[x]) for length, x in zip(self.length, (a, b)))
        last_a = shared_cuts(end_a, end_b, np.cumsum(n_a[n_a > 0]) - 1)
        last_b = np.searchsorted(end_b, end_a[last_a])
        # Write the tokens group by group, those of A first.
        mark_a, mark_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 1
        group_a, group_b = np.cumsum(mark_a) - mark_a, np.cumsum(mark_b) - mark_b
        code = np.empty(len(a) + len(b), dtype=np.int64)
        code[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 2 * a + mark_a
        code[np.arange(len(b)) + last_a[group_b] + 1] = 2 * (len(self.length[0]) + b) + mark_b
        words = [self.written[c] for c in code.tolist()]
        ends = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(words[x:y])[:-1] for x, y in zip([0, *ends], ends)]
        before = np.append(0, np.cumsum(mark_a))[np.append(0, np.cumsum(n_a))]
        return n_a, n_b, groups, np.stack([a[last_a], b[last_b]], axis=1).astype(np.int32), np.diff(before)


@functools.lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of two vocabulary files, loaded once per Python worker."""
    return Aligner(first, second)


def align_tokens(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by the alignment of its tokens under two tokenizers.

    ``first`` is a byte-level file of the ``tokenizers`` library, ``second`` a
    sentencepiece model.  Adds ``n_a`` and ``n_b`` (token counts), ``groups`` (ids in
    order, ``a1,a2|b1;a3|b2,b3``: a group ends wherever tokens of both end) and
    ``links`` (the two ids that end together, one per group).

    Special tokens inside texts are plain text.  A null or empty text, and one whose
    bytes a tokenizer doesn't give back, has no tokens.  Every other column and row is
    kept as it is; columns named like the added ones are replaced.
    """
    added = [f.name for f in _ADDED]
    own = [c for c in docs.columns if c != text and c not in added]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = aligner(first, second)
        for batch in batches:
            at, held, tokens = 0, [], 0
            for part in byte_slices(batch[batch.num_columns - 1], SLICE_BYTES):
                for ids in made.encode(part):
                    held.append(ids)
                    tokens += len(ids[0])
                    if tokens > SLICE_TOKENS or at + len(held) == batch.num_rows:
                        kept = [c.slice(at, len(held)) for c in batch.columns[:-1]]
                        yield pa.RecordBatch.from_arrays([*kept, *made.align(held)], [*own, *added])
                        at, held, tokens = at + len(held), [], 0

    rows = docs.select(*own, text)
    return rows.mapInArrow(align, T.StructType([*(rows.schema[c] for c in own), *_ADDED]))


def score_links(rows: DataFrame, row: str) -> DataFrame:
    """Per value of ``row``: ``n_best`` and ``count_sum`` of its ``links``.

    A pair's count is the number of links that hold it in all of ``rows``; a link is
    among the best if no other partner of its B id has a higher count.
    """
    links = rows.select(row, F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))
    # Of two tokens that end together, one is a suffix of the other.  So there are at most
    # as many pairs as the vocabularies have characters, however large the corpus is.
    scored = links.join(F.broadcast(counts), ["a", "b"])
    return scored.groupBy(row).agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))


def document_alignment(
    spark: SparkSession, path: str, first: str | None = None, second: str | None = None
) -> DataFrame:
    """How the byte-level and the sentencepiece vocabulary split every document."""
    docs = Tables(spark, path).documents.select("doc_id", "text")
    aligned = align_tokens(docs, first or tokenizer_path(), second or tokenizer_path(PIECES))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups"), 256)).otherwise("")
    store = scratch_dir(spark, "alignment")
    aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")
    ).write.parquet(store)
    rows = spark.read.parquet(store)
    size = F.size("links").cast("long")
    joined = rows.withColumn("n_links", size).drop("links").join(score_links(rows, "row"), "row", "left")
    return joined.select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
