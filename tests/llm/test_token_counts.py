"""Token counts against the tokenizer library's own encoding."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import token_counts
from reelrank.llm.encoders import ByteLevelEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(FILE)
COUNTER = token_counts.PieceCounter(ByteLevelEncoder(open(FILE, encoding="utf-8").read()))
PARTS = st.sampled_from(["<|endoftext|>", "'s", "'ll", "  ", "\n", " \t", "\x1c", "\x85", "\xa0", "\u3000", "é", "日本", "²", "٣", " the", "!?", "_", "🙂", "a", "\U000323b0"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PARTS | st.text(max_size=5), max_size=20).map("".join), max_size=4))
def test_counts_equal_encoding(texts):
    expected = [len(TOKENIZER.encode(t, add_special_tokens=False)) for t in texts]
    assert COUNTER.count_all(texts) == expected


def test_table(spark):
    rows = [(1, None), (2, ""), (3, "hello  world"), (None, "é"), (3, "word " * 300_000), (5, "a" + " " * 300_000 + "\n" * 20_000 + "b"), (3, "hello  world")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_tokens string")
    found = [tuple(r) for r in token_counts.with_token_counts(docs, FILE, limit=3).collect()]
    lengths = [len(TOKENIZER.encode(t or "", add_special_tokens=False)) for _, t in rows]
    assert found == [(i, len((t or "").encode()), n, n > 3) for (i, t), n in zip(rows, lengths)]
    assert token_counts.with_token_counts(docs.limit(0), FILE).count() == 0
