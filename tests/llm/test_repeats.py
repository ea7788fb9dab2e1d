"""Removal of repeated passages against a dictionary of all strings."""

import random

import numpy as np
import pytest

from martflow.llm import repeats
from martflow.llm.run_index import RunIndex

WIDTH = 50


def cut_by_hand(rows):
    """(key, removed spans, kept bytes) of each row, from the first key of every string."""
    texts = [(-(2**63) if k is None else k, (t or "").encode()) for k, t in rows]
    first = {}
    for key, text in texts:
        for i in range(len(text) - WIDTH + 1):
            s = text[i : i + WIDTH]
            first[s] = min(first.get(s, key), key)
    out = []
    for (key, text), (own, _) in zip(texts, rows):
        gone = np.zeros(len(text) + 2, dtype=bool)
        for i in range(len(text) - WIDTH + 1):
            if first[text[i : i + WIDTH]] < key:
                gone[i + 1 : i + 1 + WIDTH] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        kept = bytes(c for c, g in zip(text, gone[1:]) if not g)
        out.append((own, list(zip(edges[::2], edges[1::2])), kept))
    return sorted(out, key=repr)


def collected(df):
    rows = df.collect()
    return sorted(((r[0], [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows), key=repr)


def corpus(seed, docs, distinct):
    rng = random.Random(seed)
    words = "garden river stone bridge morning people walk every old near über 漢字".split()
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(distinct)]
    rows = []
    for _ in range(docs):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=9)) for _ in range(rng.randint(1, 9))]
        rows.append((rng.randrange(docs), rng.choice([" ", "\n", ""]).join(parts)))
    rows += [(-5, "ab" * 400), (3, "ab" * 300), (7, "x" * 50), (8, "x" * 49), (9, "x" * 51), (1, None), (2, ""), (None, passages[0])]
    return rows + rows[:3]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_go_from_all_but_the_first_document(spark, seed, monkeypatch):
    rows = corpus(seed, 150, 12)
    if seed == 2:
        # Many small blocks, most of which hold the same three passages.
        for name, value in (("BLOCK_BYTES", 3000), ("NOTE_BYTES", 40_000), ("INDEX_BYTES", 90_000)):
            monkeypatch.setattr(repeats, name, value)
        rows = corpus(seed, 500, 3)
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, kept string").repartition(3)
    assert collected(repeats.cut_repeats(docs)) == cut_by_hand(rows)


def test_no_documents(spark):
    assert repeats.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_index_names_the_first_owner_of_every_string():
    rng = random.Random(5)
    for _ in range(50):
        texts = list({bytes(rng.choices(b"ab\0", k=rng.randint(9, 40))) for _ in range(rng.randint(1, 40))})
        owners = np.array([rng.randint(-5, 20) for _ in texts])
        first = {}
        for text, owner in zip(texts, owners):
            for i in range(len(text) - 8):
                first[text[i : i + 9]] = min(first.get(text[i : i + 9], owner), owner)
        for text, found in zip(texts, RunIndex(texts, owners, 9).first_owners()):
            assert found.tolist() == [first[text[i : i + 9]] for i in range(len(text) - 8)]
