"""Token alignment against the tokenizers' own output, text by text."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from martflow.llm.alignment import align_tokens, byte_alphabet, document_alignment, score_links, shared_cuts
from martflow.llm.quality import PIECES
from martflow.llm.tokens import tokenizer_path

# Made-up texts with odd spaces, control strings and characters that a tokenizer changes.
TEXTS = [
    "the garden near the old bridge",
    "the garden near the old bridge",
    "  two  spaces\n\nand\tlines ",
    "<|endoftext|> <s> is plain text here",
    "Grüße, 漢字仮名 and 🙂 smiles",
    "holds ▁ the mark itself",
    "zero\0byte",
    "x" * 5000,
    "stone river " * 2000,
    " ",
    "",
    None,
]


@pytest.fixture(scope="module")
def by_hand():
    """(n_a, n_b, groups, links) of each text, from whole-text encodings and set intersection."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_path())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    alphabet = byte_alphabet()

    def bytes_a(i):
        return bytes(alphabet[c] for c in first.id_to_token(i))

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(text):
        if not text:
            return 0, 0, "", []
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        parts = [bytes_a(i) for i in a], [bytes_b(i) for i in b]
        if any(b"".join(p) != f" {text}".encode() for p in parts):
            return 0, 0, "", []
        ends = [list(accumulate(map(len, p))) for p in parts]
        groups, links, i, k = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            j, l = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:l]))}")
            links.append((a[j - 1], b[l - 1]))
            i, k = j, l
        return len(a), len(b), ";".join(groups), links

    return [align(t) for t in TEXTS]


def test_groups_and_links_match_whole_text_encodings(spark, by_hand):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    got = align_tokens(docs, tokenizer_path(), tokenizer_path(PIECES)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = by_hand[r.doc_id or 0]
        assert (r.n_a, r.n_b, r.groups, [tuple(x) for x in r.links]) == want


def test_links_are_scored_over_the_whole_corpus(spark, by_hand):
    counts = Counter(link for *_, links in by_hand for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = spark.createDataFrame([(i, links) for i, (*_, links) in enumerate(by_hand)], "row long, links array<struct<a: int, b: int>>")
    got = {r.row: (r.n_best, r.count_sum) for r in score_links(rows, "row").collect()}
    want = {
        i: (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (*_, links) in enumerate(by_hand)
        if links
    }
    assert got == want


def test_intervals_without_a_shared_end_stay_whole():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sizes = rng.integers(1, 40, rng.integers(1, 5))
        last = np.cumsum(sizes)
        ends = [np.unique(np.append(rng.integers(1, last[-1] + 1, rng.integers(0, 60)), last)) for _ in range(2)]
        places = shared_cuts(*ends, np.searchsorted(ends[0], last))
        assert ends[0][places].tolist() == np.intersect1d(*ends).tolist()


def test_digests_of_documents(spark, tmp_path, by_hand):
    os.mkdir(tmp_path / "tables")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"file://{tmp_path}/tables/documents.parquet")
    got = {r.doc_id: r for r in document_alignment(spark, f"file://{tmp_path}/tables").collect()}
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(by_hand):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, len(links), len(links), digest)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(none, tokenizer_path(), tokenizer_path(PIECES)).collect() == []
