"""Compare the vocabulary use of the sources of each language, in exact integers."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.tokens import byte_slices
from martflow.sources import Tables, scratch_dir

# For each byte: small letters for capitals, and a space for ASCII characters that are no letters.
LETTERS = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(256))
UNIT = 1_000_000_000
MIN_DOCS = 10
TOP_TERMS = 10
SLICE_TERMS = 2_000_000
SLICE_SUMS = 500_000
SLICE_BYTES = 4 << 20
HELD_TERMS = 500_000

TERMS = "lang string, source string, terms array<string>"
DOCS = "lang string, term string, docs long"
SUMS = "lang string, source string, term string, n long"
PAIRS = "lang string, source string, item string, value long, n_terms long"


def terms(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of a batch with the terms of each ``text``: its runs of letters, A to Z lower-cased."""
    at = 0
    for texts in byte_slices(batch["text"], SLICE_BYTES):
        yield batch.slice(at, len(texts)), [text.translate(LETTERS).split() for text in texts.to_pylist()]
        at += len(texts)


def strings(found: list[bytes]) -> pa.Array:
    return pa.array(found, pa.binary()).view(pa.string())


def term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each document, in order."""
    for rows, found in chain.from_iterable(map(terms, batches)):
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends, strings(list(chain.from_iterable(found))))
        yield pa.RecordBatch.from_arrays([rows["lang"], rows["source"], lists], ["lang", "source", "terms"])


def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language hold a term; parts of a count may come apart."""
    held: dict[str, Counter] = defaultdict(Counter)

    def release() -> Iterator[pa.RecordBatch]:
        for lang, docs in held.items():
            columns = [pa.array([lang] * len(docs), pa.string()), strings(list(docs)), pa.array(docs.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs"])
        held.clear()

    for rows, found in chain.from_iterable(map(terms, batches)):
        for lang, words in zip(rows["lang"].to_pylist(), found):
            held[lang].update(set(words))
        if sum(map(len, held.values())) > HELD_TERMS:
            yield from release()
    yield from release()


def group_sums(docs: DataFrame, folder: str, min_docs: int) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``n``): how often each kept term occurs in a group.

    ``docs`` has ``lang``, ``source`` and ``text``.  Each document becomes a sparse count
    vector over the terms that some language keeps, the vectors of a group are summed,
    and each language's own terms stay.

    A count vectorizer has its vocabulary on the driver and on every executor, so it
    gets ``SLICE_TERMS`` terms at a time and passes over the documents once for each
    such slice; nothing is left out, however many terms there are.
    """
    spark = docs.sparkSession
    texts = docs.select("lang", "source", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(document_counts, DOCS).groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
    found.filter(F.col("docs") >= min_docs).select("lang", "term").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")
    words = kept.select("term").distinct()
    documents = texts.mapInArrow(term_lists, TERMS)
    spark.createDataFrame([], SUMS).write.parquet(f"{folder}/sums")
    slices = -(-words.count() // SLICE_TERMS)
    every_term = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=2**31 - 1)
    for i in range(slices):
        own = words.filter(F.pmod(F.xxhash64("term"), F.lit(slices)) == i)
        if own.isEmpty():
            continue
        # Fitted on the kept terms alone: each is one row, and none is left out.
        model = every_term.fit(own.select(F.array("term").alias("terms")))
        model.save(f"{folder}/model{i}")
        vector = F.unwrap_udt("vector")
        pairs = F.arrays_zip(vector["indices"].alias("at"), vector["values"].alias("n"))
        counts = model.transform(documents).select("lang", "source", F.inline(pairs).alias("at", "n"))
        sums = counts.groupBy("lang", "source", "at").agg(F.sum("n").cast("long").alias("n"))
        place = spark.read.parquet(f"{folder}/model{i}/data").select(F.posexplode("vocabulary").alias("at", "term"))
        named = sums.join(place, "at").join(kept, ["lang", "term"], "left_semi")
        named.select("lang", "source", "term", "n").write.mode("append").parquet(f"{folder}/sums")
    return spark.read.parquet(f"{folder}/sums")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, plus one, in whole numbers of any size; one without terms."""
    wide = (count.cast("decimal(20,0)") + 2) * F.lit(UNIT).cast("decimal(10,0)")
    whole = F.greatest(total.cast("decimal(20,0)") + 2 * terms, F.lit(1))
    return F.call_function("div", wide, whole) + F.lit(1)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares are apart: the square of their difference by their sum."""
    return (p - q) ** 2 // (p + q)


def pair_sums(frame: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over the terms of a slice.

    A row is a source's share ``p`` of a ``term`` that occurs in it, and one row per source
    without a term has the share ``p`` of all others.  For each pair: ``value``,
    summed over the terms that occur in either, and ``n_terms``, their number.
    """
    plain = frame[frame["term"].isna()].sort_values("source", ignore_index=True)
    rows = frame[frame["term"].notna()]
    base = plain["p"].to_numpy()
    source = np.searchsorted(plain["source"].to_numpy(), rows["source"].to_numpy())
    order = np.argsort(source, kind="stable")
    source, term, p = source[order], pd.factorize(rows["term"])[0][order], rows["p"].to_numpy()[order]
    many = len(plain)
    edges = np.searchsorted(source, np.arange(many + 1))

    def per_source(x: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(x))[edges])

    # One-sided sums: over the terms of each source (columns), against every other (rows).
    ones, both, shared = (np.zeros((many, many), dtype=np.int64) for _ in range(3))
    for i in range(many):
        own = slice(edges[i], edges[i + 1])
        p_i, has = np.full(len(rows), base[i]), np.zeros(len(rows), dtype=bool)
        p_i[term[own]], has[term[own]] = p[own], True
        apart = distance(p_i[term], p)
        ones[i], both[i], shared[i] = per_source(apart), per_source(apart * has[term]), per_source(has[term])
    value = ones + ones.T - both
    n_terms = np.diff(edges)[:, None] + np.diff(edges) - shared
    a, b = np.nonzero(~np.eye(many, dtype=bool))
    names = plain["source"].to_numpy()
    return pd.DataFrame(
        {"lang": frame["lang"].iloc[0], "source": names[a], "item": names[b], "value": value[a, b], "n_terms": n_terms[a, b]}
    )


def audit_sources(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_docs: int = MIN_DOCS,
    top: int = TOP_TERMS,
) -> DataFrame:
    """How far the sources of each language differ in their words, and by which ones.

    A language keeps the terms that at least ``min_docs`` of its documents hold.  A
    source's share of a term is smoothed and written in billionths; two shares differ by
    the square of their difference over their sum, all in whole numbers.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the
    largest value first, then by item).  Part ``pair`` has every other source of the
    language, with the sum over all kept terms.  Part ``term`` has the ``top`` terms
    that the source uses more than its language does.

    Null texts, languages and sources count as empty; repeated rows count each time; a
    source without terms is compared like any other.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "divergence")
    rows = docs.select(
        F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source"), F.col(text).alias("text")
    )
    sums = group_sums(rows, folder, min_docs)
    groups = rows.select("lang", "source").distinct()
    totals = sums.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    words = sums.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"))
    langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    sized = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sized.na.fill(0, ["total", "terms", "total_lang"]).write.parquet(f"{folder}/groups")
    sized = spark.read.parquet(f"{folder}/groups")
    p = share(F.col("n"), F.col("total"), F.col("terms")).alias("p")
    q = share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q")
    shares = sums.join(sized, ["lang", "source"]).join(words, ["lang", "term"])
    shares.select("lang", "source", "term", p, q).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    apart = F.expr("(p - q) * (p - q) div (p + q)")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    told = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), apart.alias("value"))
    told = told.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top)

    # Absent terms have the same share in all of a source, so only terms that occur are compared.
    slices = 1 + shares.count() // SLICE_SUMS
    absent = share(F.lit(0), F.col("total"), F.col("terms")).alias("p")
    plain = sized.select("lang", "source", F.lit(None).cast("string").alias("term"), absent)
    everywhere = plain.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice"))
    parts = dealt.unionByName(everywhere).groupBy("lang", "slice").applyInPandas(pair_sums, PAIRS)
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("n_terms").alias("n_terms"))
    mine = sized.select("lang", "source", "terms", absent.alias("p"))
    other = plain.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    pairs = pairs.join(mine, ["lang", "source"]).join(other, ["lang", "item"])
    value = F.col("value") + (F.col("terms") - F.col("n_terms")) * apart
    pairs = pairs.withColumn("value", value).withColumn("rank", F.row_number().over(by_value))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(told)


def source_audit(spark: SparkSession, path: str) -> DataFrame:
    """Differences between the sources of all documents, by language."""
    return audit_sources(Tables(spark, path).documents)
