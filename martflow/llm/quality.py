"""Quality rules from word counts and tokenizer fertility."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.tokens import byte_slices, encoder, release_memory, tokenizer_path
from martflow.sources import Tables, scratch_dir

PIECES = "piece_bpe_32k.model"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_LANGUAGES = 1000
SLICE_BYTES = 4 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACE = " \t\n\x0b\x0c\r"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, fallback_share double, token_entropy double"
)


def repeated_words(words: list[str]) -> int:
    """Words that stand in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    ids: dict[str, int] = {}
    w = np.fromiter((ids.setdefault(x, len(ids)) for x in words), dtype=np.int64, count=len(words))
    pair = np.unique(w[:-1] * len(ids) + w[1:], return_inverse=True)[1]
    window = np.unique(pair[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True)
    twice = window[2][window[1]] > 1
    covered = np.zeros(len(w), dtype=bool)
    for i in range(3):
        covered[i : i + len(twice)] |= twice
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(_SPACE)]
    return len(lines) - len(set(lines))


def fertility(text: str, ids: np.ndarray, byte_ids: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of byte-fallback tokens, and token entropy as
    a share of the most that so many tokens can have; zeros without tokens."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    counts = np.unique(ids, return_counts=True)[1] / len(ids)
    most = np.log(len(ids)) if len(ids) > 1 else 1.0
    return len(text) / len(ids), float(byte_ids[ids].mean()), float(-(counts * np.log(counts)).sum() / most)


def byte_tokens(path: str) -> np.ndarray:
    """Which ids of a sentencepiece model stand for single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return np.array([model.is_byte(i) for i in range(model.vocab_size())])


def measure(text: Column, path: str) -> Column:
    """All measures of a text as one struct, computed in one pass over it."""
    schema = ", ".join(x.replace(" ", ": ", 1) for x in MEASURES.split(", "))

    @F.arrow_udf(f"struct<{schema}>")
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fallback = byte_tokens(path)
        names = [x.split()[0] for x in MEASURES.split(", ")]
        for batch in batches:
            rows = []
            for part in byte_slices(batch, SLICE_BYTES):
                for text, ids in zip(part, encoder(path).encode(part)):
                    text = text.as_py() or ""
                    words = _WORD.findall(text)
                    rows.append(
                        (
                            len(words),
                            sum(map(len, words)),
                            sum(map(text.count, SYMBOLS)),
                            repeated_lines(text),
                            repeated_words(words),
                            *fertility(text, ids, fallback),
                        )
                    )
            kinds = [pa.int64()] * 5 + [pa.float64()] * 3
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.StructArray.from_arrays(columns, names)
            release_memory()

    return measures(text)


def length_class() -> Column:
    """Texts of about equal length: two classes for each doubling of the word count."""
    return F.floor(2 * F.log2(F.col("n_words").cast("double")))


def fertility_bands(measured: DataFrame, lang: str) -> DataFrame:
    """Quartiles of each fertility measure per language and length class, and the
    number of documents (``_docs``) they come from.

    All fertility measures change with the length of a text, entropy most of all.
    They are rounded to thousandths, so each exact percentile keeps a few thousand
    counters however many documents a class has.
    """
    passed = measured.filter(~F.col("base_failed"))
    bands = [F.count(F.lit(1)).alias("_docs")]
    for name in ("chars_per_token", "fallback_share", "token_entropy"):
        q = F.percentile(F.round(name, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        bands.append(q.alias(f"_{name}"))
    return passed.groupBy(F.col(lang).alias("_lang"), length_class().alias("_class")).agg(*bands)


def judge_quality(
    docs: DataFrame,
    path: str,
    text: str = "text",
    lang: str = "lang",
    width: float = 6.0,
    most_fallback: float = 6.0,
    least_entropy: float = 4.0,
    keep_text: bool = True,
) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row.

    Base rules: at least ``MIN_WORDS`` words, at most half of them in repeated
    three-word windows.  Documents that pass must also lie in the fertility bands of
    their language and length, taken from all that pass: characters per token within
    ``width`` spreads of the median, byte fallback at most ``most_fallback``
    spreads above it, token entropy at most ``least_entropy`` spreads below it.
    Bands widen where few documents set them.

    A null text has no words and fails; null is a language of its own; repeated
    rows are judged alike.  Columns named like the added ones are replaced.  The
    measures are written once and read again; without ``keep_text`` the texts are
    neither written nor returned.
    """
    added = [x.split()[0] for x in MEASURES.split(", ")] + ["base_failed", "kept"]
    own = [c for c in docs.columns if c not in added]
    kept = own if keep_text else [c for c in own if c != text]
    measured = docs.select(*kept, measure(F.col(text), path).alias("_measures"))
    store = scratch_dir(docs.sparkSession, "quality")
    measured.write.parquet(store)
    measured = docs.sparkSession.read.parquet(store).select(*kept, "_measures.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    bands = fertility_bands(measured, lang)
    # With a few dozen rows for each of a few languages to broadcast, the texts need no shuffle.
    if measured.select(lang).distinct().limit(MAX_LANGUAGES + 1).count() <= MAX_LANGUAGES:
        bands = F.broadcast(bands)

    def spreads(name: str, least: float) -> Column:
        low, mid, high = (F.col(f"_{name}")[i] for i in range(3))
        return (F.col(name) - mid) / F.greatest((high - low) / 2, F.lit(least))

    few = 1 + 10 / F.col("_docs")
    inside = (
        (F.abs(spreads("chars_per_token", 0.005)) <= width * few)
        & (spreads("fallback_share", 0.001) <= most_fallback * few)
        & (spreads("token_entropy", 0.005) >= -least_entropy * few)
    )
    same = F.col(lang).eqNullSafe(F.col("_lang")) & (length_class() == F.col("_class"))
    joined = measured.join(bands, same, "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).select(
        *kept, *added
    )


def document_quality(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Measures and verdict of every document."""
    docs = Tables(spark, path).documents.select("doc_id", "lang", "text")
    return judge_quality(docs, tokenizer or tokenizer_path(PIECES), keep_text=False)
