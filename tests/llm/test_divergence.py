"""The source audit against plain Python integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from martflow.llm import divergence


def audit_by_hand(rows, min_docs, top):
    small = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    used, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(small))
        used[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: c for (l, s), c in used.items() if l == lang}
        share, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s, p in share.items():
            pairs = [(-sum(apart(p[w], share[o][w]) for w in kept), o.encode(), o) for o in share if o != s]
            words = [(-apart(p[w], q[w]), w.encode(), w) for w in kept if own[s][w] and p[w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out += [(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(found)]
    return sorted(out)


def made_rows():
    rng = random.Random(11)
    words = "Garden river STONE brücke Über matin été É a b c d e f g 漢字".split()
    rows = [
        (" ".join(rng.choices(words[i % 5 :], k=rng.randint(1, 30))) + "1x_Y.", rng.choice(["en", "de x", None]), f"s{i % 6}")
        for i in range(160)
    ]
    return rows + rows[:4] + [(None, "en", "no text"), ("", "fr", "alone"), ("rare", "it", "a"), (None, "it", None), ("12 34", None, None)]


@pytest.mark.parametrize("slices", [False, True])
def test_audit_is_exact(spark, slices, monkeypatch):
    if slices:
        monkeypatch.setattr(divergence, "SLICE_TERMS", 7)
        monkeypatch.setattr(divergence, "SLICE_SUMS", 20)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, term long").repartition(3)
    got = sorted(tuple(r) for r in divergence.audit_sources(docs, min_docs=4, top=5).collect())
    assert got == audit_by_hand(rows, 4, 5)


def test_no_documents(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.audit_sources(none).collect() == []
