"""Alignment of two tokenizers against sets of byte offsets, worked out token by token."""

from __future__ import annotations

import hashlib
import itertools
import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import alignment, encoders

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
BYTE_LEVEL = Tokenizer.from_file(FILES[0])
BYTE_LEVEL.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
ENCODER = encoders.ByteLevelEncoder(open(FILES[0], encoding="utf-8").read())


def plain_groups(text):
    """Lists of the ids in each group, cut where both tokenizers have ended a token."""
    if not text:
        return []
    letters = encoders.byte_level_bytes()
    a = [(i, bytes(letters[c] for c in BYTE_LEVEL.id_to_token(i))) for i in BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in PIECES.encode(text):
        piece = PIECES.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if PIECES.is_byte(i) else piece.replace("▁", " ").encode()))
    if {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
        return []
    ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in (a, b)]
    shared = sorted(set(ends[0]) & set(ends[1]))
    between = lambda side, ids, low, high: [i for (i, _), end in zip(ids, ends[side]) if low < end <= high]
    return [(between(0, a, low, high), between(1, b, low, high)) for low, high in zip([0, *shared], shared)]


def plain_alignment(texts):
    groups = [plain_groups(t) for t in texts]
    links = [[pair for a, b in g for pair in itertools.product(a, b)] for g in groups]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for g, found in zip(groups, links):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        rows.append((
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found), sum(counts[p] == best[p[0]] for p in found),
            sum(counts[p] for p in found), hashlib.sha256(written.encode()).hexdigest() if g else "",
        ))
    return rows


TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", None, "", "Größe, été; 日本語", "<|endoftext|> <s> </s> <0x41> <unk>", "a▁b",
    " two  spaces\n\n\tand more   ", "x" * 999, " " * 50, "=-" * 700 + "=" * 333, "\x00\x7f", "The dog sat on the cat's mat 12345678.", "\U0001f642\U0001f642",
]


@pytest.mark.parametrize("many, block, slice_chars", [(4096, 2_000_000, 1 << 20), (2, 10, 30)])
def test_alignment_equals_plain_offsets(spark, monkeypatch, many, block, slice_chars):
    monkeypatch.setattr(alignment, "MANY_LINKS", many)
    monkeypatch.setattr(alignment, "SLICE_CHARS", slice_chars)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, links string, row int")
    found = alignment.align_tokenizers(docs, *FILES, block_pairs=block).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain_alignment(TEXTS)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, None)], "doc_id int, text string")
    found = alignment.align_tokenizers(docs, *FILES).collect()
    expected = [(i, *r) for i, r in zip([1, 1, None, 2], plain_alignment(["a b", "a b", "c", None]))]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert alignment.align_tokenizers(docs.limit(0), *FILES).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<|endoftext|>", "'s", "  ", "\n", "\xa0", "é", "日", "²", " the", "!?", "\U0001f642", "a", "\U000323b0"]) | st.text(max_size=4), max_size=20).map("".join))
def test_fast_encoder_equals_the_tokenizer_library(text):
    assert ENCODER.encode(text) == BYTE_LEVEL.encode(text, add_special_tokens=False).ids


def test_very_long_gaps():
    text = "a" + " " * 300_000 + "b" + "\n" * 50_000
    assert ENCODER.encode(text) == BYTE_LEVEL.encode(text, add_special_tokens=False).ids


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_inner_tokens(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    assert alignment.inner_tokens(a, b) == ([i for i, x in enumerate(a) if x not in b], [j for j, y in enumerate(b) if y not in a])
