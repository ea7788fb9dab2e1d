"""Find credentials in texts by pattern and by statistical randomness.

Only built-in Spark functions are used.  Positions count code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.sources import Tables, scratch_dir

# Each kind's pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "random")

# A run of encoded characters with a digit: what the randomness tests look at.
ENCODED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"

# The characters of each encoding in order of value.
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

# The random digits of a UUID: all but its version and variant.
UUID = "^([0-9a-f]{8})-([0-9a-f]{4})-[0-9a-f]([0-9a-f]{3})-[0-9a-f]([0-9a-f]{3})-([0-9a-f]{12})$"

FALSE_DISCOVERY = 0.05
MAX_P_BIN = 300


def found(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as (``from``, ``to``, ``match``).

    The text between matches comes from a split at the same pattern, so positions
    follow from running lengths.  Texts without a match take one regex search.
    """
    cuts = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int,match:string>>").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        a = acc["at"] + F.length(x["gap"])
        b = a + F.length(x["match"])
        span = F.struct(a.alias("from"), b.alias("to"), x["match"].alias("match"))
        return F.struct(b.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    def spans(c: Column) -> Column:
        gaps = F.slice(c["between"], F.lit(1), F.size(c["m"]))
        pairs = F.zip_with(gaps, c["m"], lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        return F.aggregate(pairs, start, step, lambda acc: acc["out"])

    found_any = F.flatten(F.transform(F.array(cuts), spans))
    return F.when(text.rlike(pattern), found_any).otherwise(start["out"])


def pattern_spans(text: Column, kind: str) -> Column:
    """The spans of one kind as (``from``, ``to``), matches that are too short left out."""
    pattern, group, least = PATTERNS[kind]
    long_enough = F.filter(
        found(text, pattern), lambda s: F.length(F.regexp_extract(s["match"], pattern, group)) >= least
    )
    return F.transform(long_enough, lambda s: F.struct(s["from"].alias("from"), s["to"].alias("to")))


def _two_sided(z: Column) -> Column:
    """About the chance of a normal value at least as far from zero as ``z``."""
    far = F.least(F.abs(z), F.lit(35.0))
    return F.exp(-0.717 * far - 0.416 * far * far)


def randomness(s: Column, alphabet: str) -> Column:
    """Probability that a random string of ``alphabet`` looks at least as ordered.

    Three tests: chi-squared for even use of the alphabet, the number of runs
    above and below its middle, and the correlation of neighbours.  The smallest
    of the three counts, corrected for taking the smallest.
    """
    k = len(alphabet)
    n = F.length(s).cast("double")
    codes = F.transform(F.split(s, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1)
    each = F.transform(F.array_distinct(F.split(s, "")), lambda c: n - F.length(F.replace(s, c, F.lit(""))))
    squares = F.aggregate(each, F.lit(0.0), lambda a, x: a + x * x)
    df = k - 1.0
    uniform = (F.pow((squares * k / n - n) / df, 1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))

    half = F.translate(s, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    ones = F.length(F.replace(half, F.lit("0"), F.lit(""))).cast("double")
    runs = F.length(F.regexp_replace(half, "0+|1+", "x")).cast("double")
    mean = 2 * ones * (n - ones) / n + 1
    spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-4)))

    def serial(c: Column) -> Column:
        mid = (k - 1) / 2
        next_one = F.slice(c, F.lit(2), F.greatest(F.size(c) - 1, F.lit(0)))
        both = F.zip_with(F.slice(c, F.lit(1), F.greatest(F.size(c) - 1, F.lit(0))), next_one, lambda a, b: (a - mid) * (b - mid))
        return F.aggregate(both, F.lit(0.0), lambda a, x: a + x) / (F.sqrt(n) * (k * k - 1) / 12)

    correlated = F.element_at(F.transform(F.array(codes), serial), 1)
    p = F.least(_two_sided(F.greatest(uniform, F.lit(0.0))), _two_sided((runs - mean) / spread), _two_sided(correlated))
    return F.least(3 * p, F.lit(1.0))


def encoded_runs(text: Column) -> Column:
    """Runs that fit an encoding, as (``from``, ``to``, ``size_class``, ``p_bin``).

    Hexadecimal needs a digit and a letter, base 32 capitals and a digit, base 36
    letters of one case and a digit, base 64 both cases and a digit; a UUID is
    hexadecimal between its dashes.  ``p_bin`` is ten times the negative logarithm of the
    probability; ``size_class`` doubles in length from one class to the next.
    """

    def tested(s: Column) -> Column:
        m = s["match"]
        p = (
            F.when(m.rlike("^[0-9a-fA-F]+$") & m.rlike("[a-fA-F]"), randomness(F.lower(m), HEX))
            .when(m.rlike("^[A-Z2-7]+$") & m.rlike("[A-Z]"), randomness(m, BASE32))
            .when(m.rlike("^([a-z0-9]+|[A-Z0-9]+)$") & m.rlike("[a-zA-Z]"), randomness(F.lower(m), BASE36))
            .when(F.lower(m).rlike(UUID), randomness(F.regexp_replace(F.lower(m), UUID, "$1$2$3$4$5"), HEX))
            .when(m.rlike("[a-z]") & m.rlike("[A-Z]"), randomness(F.translate(m, "-_", "+/"), BASE64))
        )
        # least() skips nulls, but a run that fits no encoding must not count as ordered.
        p_bin = F.when(p.isNotNull(), F.least(F.floor(-10 * F.log10(p)), F.lit(MAX_P_BIN))).cast("int")
        return F.struct(
            s["from"].alias("from"),
            s["to"].alias("to"),
            F.floor(F.log2(F.length(m).cast("double"))).cast("int").alias("size_class"),
            p_bin.alias("p_bin"),
        )

    return F.filter(F.transform(found(text, ENCODED), tested), lambda s: s["p_bin"].isNotNull())


def ordered_from(runs: DataFrame, rate: float = FALSE_DISCOVERY) -> dict[int, int]:
    """Per size class, the first ``p_bin`` from which runs count as ordered text.

    The Benjamini-Hochberg rule, applied to each class on its own: short runs say
    little, so they must not lower the bar of long ones or the other way round.
    It bounds the share of random strings among those dismissed as ordered.
    """
    counts = runs.groupBy("size_class", "p_bin").agg(F.count(F.lit(1)).alias("n"))
    more = Window.partitionBy("size_class").orderBy(F.desc("p_bin"))
    dismissed = F.sum("n").over(more)
    total = F.sum("n").over(Window.partitionBy("size_class"))
    passed = counts.withColumn("ok", F.pow(F.lit(10.0), -F.col("p_bin") / 10) <= rate * dismissed / total)
    # At most a row per power of two that a text's length can reach.
    rows = passed.filter("ok").groupBy("size_class").agg(F.min("p_bin").alias("first")).collect()
    return {r.size_class: r.first for r in rows}


def scan_secrets(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``secrets``: every span as (``from``, ``to``, ``kind``), sorted.

    ``kind`` is an index into ``KINDS``.  Pattern matches always stay; a random
    span is added where an encoded run outside them passes for random.  A null
    text is empty and has none.  All rows are kept.  The spans are written once,
    since the bar for random runs depends on all of them; without ``keep_text``
    the texts are neither written nor returned.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c != "secrets" and (keep_text or c != text)]
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = {f"_{k}": pattern_spans(whole, k) for k in PATTERNS}
    folder = scratch_dir(spark, "secrets")
    docs.select(*own, *(c.alias(k) for k, c in spans.items()), encoded_runs(whole).alias("_runs")).write.parquet(folder)
    scanned = spark.read.parquet(folder)
    bar = ordered_from(scanned.select(F.explode("_runs").alias("r")).select("r.*"))

    def labelled(column: str | Column, kind: int) -> Column:
        return F.transform(column, lambda s: F.struct(s["from"], s["to"], F.lit(kind).alias("kind")))

    base = F.concat(*(labelled(f"_{k}", i) for i, k in enumerate(PATTERNS)))

    def passes(r: Column) -> Column:
        first = F.lit(MAX_P_BIN + 1)
        for size_class, p_bin in bar.items():
            first = F.when(r["size_class"] == size_class, p_bin).otherwise(first)
        overlaps = F.exists("_base", lambda s: (s["from"] < r["to"]) & (r["from"] < s["to"]))
        return (r["p_bin"] < first) & ~overlaps

    extra = labelled(F.filter("_runs", passes), len(PATTERNS))
    by_start = F.array_sort(
        F.concat("_base", extra),
        lambda a, b: F.when(a["from"] != b["from"], a["from"] - b["from"]).otherwise(a["kind"] - b["kind"]),
    )
    return scanned.withColumn("_base", base).select(*own, by_start.alias("secrets"))


def mask_secrets(scanned: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in ``text`` by ``mask``; overlapping ones once."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        before = F.substring(F.col(text), acc["at"] + 1, s["from"] - acc["at"])
        new = F.when(s["from"] >= acc["at"], F.concat(acc["out"], before, F.lit(mask))).otherwise(acc["out"])
        return F.struct(F.greatest(s["to"], acc["at"]).alias("at"), new.alias("out"))

    rest = F.aggregate(
        "secrets", start, step, lambda acc: F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, F.length(text)))
    )
    return scanned.withColumn(text, F.when(F.size("secrets") > 0, rest).otherwise(F.col(text)))


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    found_in = scan_secrets(Tables(spark, path).documents.select("doc_id", "text"), keep_text=False)
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["from"].cast("string"), s["to"].cast("string"))
        )
        return F.concat_ws(",", texts)

    def of_kind(i: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == i)).cast("long")

    return found_in.select(
        "doc_id",
        *(of_kind(i).alias(f"n_{k}") for i, k in enumerate(PATTERNS)),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
