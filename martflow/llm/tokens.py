"""Exact token ids and counts of whole texts with public tokenizers."""

from __future__ import annotations

import contextlib
import ctypes
import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martflow.sources import Tables

BYTE_BPE = "byte_bpe_50k.json"
BATCH_BYTES = 4 << 20
SEGMENT_CHARS = 1 << 20
MEMO_PIECES = 450_000
MEMO_CHARS = 64
JOINED_WORDS = 64

# A byte-level tokenizer never joins what stands before a single space with what
# follows it, if neither neighbour is white space: texts may be cut there.
_PIECE = re.compile(r" ?\S+(?:(?! \S)\s+\S*)*|\s+\S*(?:(?! \S)\s+\S*)*")
_CUT = re.compile(r"(?<=\S)(?= \S)")

# A space beside other white space or at an end of the text, or a zero byte.
_SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_IRREGULAR = rf"(?:^|{_SPACE}) | (?:{_SPACE}|$)|\x00"


def tokenizer_path(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def byte_slices(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """The array in runs of rows that hold about ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        held = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, held + size, side="right")))
        yield texts.slice(at, to - at)
        at = to


def release_memory() -> None:
    """Give unused memory back to the system: idle Python workers keep theirs, and the
    next job's executors have that much less."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


class ByteLevelEncoder:
    """A byte-level BPE file of the ``tokenizers`` library.

    Texts are cut into pieces at safe boundaries.  Most pieces repeat, so each
    distinct one is encoded once per batch and short ones are remembered.  The ids
    equal those of the library for the whole text, without added tokens.
    """

    # Letters also end before these marks, so a word is one piece with and without them.
    marks = r"([A-Za-z])([.,;:!?])"
    memo_pieces = MEMO_PIECES

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.memo: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.width[list(vocabulary.values())] = [*map(len, vocabulary)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null is an empty text."""
        for part in byte_slices(texts):
            part = pc.fill_null(part, "")
            odd = pc.match_substring_regex(part, _IRREGULAR).to_numpy(zero_copy_only=False)
            odd |= pc.binary_length(part).to_numpy(zero_copy_only=False) > BATCH_BYTES
            regular = self._by_words(part.filter(pa.array(~odd)))
            for row in range(len(part)):
                yield self._by_segments(part[row].as_py()) if odd[row] else next(regular)
        release_memory()

    def _by_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Texts in which every space is a safe boundary, cut and counted by Arrow."""
        cut = pc.replace_substring(texts, " ", "\0 ")
        if self.marks:
            cut = pc.replace_substring_regex(cut, self.marks, "\\1\0\\2")
        pieces = pc.split_pattern(cut, "\0")
        coded = pieces.flatten().dictionary_encode()
        known = self._known(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat = np.frombuffer(b"".join(known), dtype="<u4")
        size = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        start = np.cumsum(size) - size
        code = coded.indices.to_numpy()
        last = np.append(0, np.cumsum(size[code]))
        offsets = pieces.offsets.to_numpy()
        for a, b in zip(offsets, offsets[1:]):
            words = code[a:b]
            n = size[words]
            yield flat[np.repeat(start[words] - (last[a:b] - last[a]), n) + np.arange(last[b] - last[a])]

    def _by_segments(self, text: str) -> np.ndarray:
        """A text with other white space, or a very long one, part by part."""
        parts = [b"".join(self._known(_PIECE.findall(part))) for part in segments(text)]
        return np.frombuffer(b"".join(parts), dtype="<u4")

    def _known(self, pieces: list[str]) -> list[bytes]:
        memo = self.memo
        new = [p for p in dict.fromkeys(pieces) if p not in memo]
        self._learn(new)
        known = [memo[p] for p in pieces]
        if len(memo) > self.memo_pieces:
            self.memo = {p: ids for p, ids in zip(pieces, known) if len(p) <= MEMO_CHARS}
        else:
            for p in new:
                if len(p) > MEMO_CHARS:
                    del memo[p]
        return known

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces.

        Words that follow a space are encoded many at a time, which costs less than one
        by one; the byte widths of the tokens tell where each word's ids end.
        """
        if self.width is not None:
            words = [p for p in pieces if p[:1] == " " and p[1:] and not (p[1].isspace() or p[-1].isspace())]
            joined = ["".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
            ids = array("I")
            for coded in self._ids(joined):
                ids.extend(coded)
            ends = np.cumsum(self.width[ids]) if ids else np.zeros(0, dtype=np.int64)
            want = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy(), dtype=np.int64)
            last = np.searchsorted(ends, want)
            # Otherwise the vocabulary changes texts or has tokens across words.
            if len(words) and last[-1] == len(ends) - 1 and (ends[last] == want).all():
                data, cut = ids.tobytes(), ((last + 1) * 4).tolist()
                self.memo.update(zip(words, (data[a:b] for a, b in zip([0, *cut], cut))))
                pieces = [p for p in pieces if p not in self.memo]
        self.memo.update(zip(pieces, (array("I", ids).tobytes() for ids in self._ids(pieces))))

    def _ids(self, pieces: list[str]) -> Iterator[list[int]]:
        return (e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))


class WholeTextEncoder:
    """Any other tokenizer file: every text is encoded in one piece."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self.ids = lambda text: model.encode(text, num_threads=1)
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            self.ids = lambda text: model.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts:
            yield np.array(self.ids(text.as_py() or ""), dtype="<u4")


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> ByteLevelEncoder | WholeTextEncoder:
    """The tokenizer file's encoder, loaded once per Python worker."""
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        split = Tokenizer.from_file(path).pre_tokenizer
        if "ByteLevel(add_prefix_space=False" in repr(split):
            return ByteLevelEncoder(path)
    return WholeTextEncoder(path)


def token_count(text: str | Column, path: str) -> Column:
    """The number of tokens of each whole text; null and empty texts have none.

    Texts go through the tokenizer in batches of about equal length, whatever the
    row count of an Arrow batch, and only the counts leave Python.
    """

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([len(ids) for ids in encoder(path).encode(texts)], pa.int64())

    return count(text)


def token_counts(docs: DataFrame, path: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row.

    A null text counts as empty; all rows are kept as they are.  Columns of those
    names are replaced.
    """
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    length = F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long")
    counted = docs.withColumns({"n_bytes": length, "n_tokens": token_count(F.col(text), path)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents with the byte-level vocabulary."""
    docs = Tables(spark, path).documents.select("doc_id", "text")
    return token_counts(docs, tokenizer or tokenizer_path()).drop("text")
