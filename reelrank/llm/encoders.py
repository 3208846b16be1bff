"""Encoders of tokenizer files, with the bytes behind each token."""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How byte-level byte-pair encoders cut texts into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII characters only, at half the cost.
ASCII_PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: White space too long for the fast encoder's regular expressions.
LONG_GAP = re.compile(r"\s{10000}")


@functools.cache
def _unassigned() -> np.ndarray:
    """Whether Python knows no character of each code point."""
    return np.fromiter((unicodedata.category(chr(i)) == "Cn" for i in range(0x110000)), bool, 0x110000)


def has_new_characters(text: str) -> bool:
    """Whether libraries may disagree on what is a letter in the text, since they follow different versions of Unicode."""
    if text.isascii() or text.isprintable():
        return False
    return bool(_unassigned()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].any())


def pre_tokens(text: str) -> list[str]:
    """Parts of the text that are encoded independently of each other; the whole text where it isn't certain how to cut it."""
    if text.isascii():
        return ASCII_PRE_TOKEN.findall(text)
    return [text] if has_new_characters(text) else PRE_TOKEN.findall(text)


def byte_level_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 as it is, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Byte-pair encoder of a ``tokenizers`` file whose special strings are plain text."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        self.special = {t["content"] for t in rules["added_tokens"]}
        known = byte_level_bytes()
        ids = {bytes(known[c] for c in token): i for token, i in rules["model"]["vocab"].items() if token not in self.special}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        self.fast = tiktoken.Encoding("file", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ids, special_tokens={})
        self.definition = definition

    @functools.cached_property
    def thorough(self) -> Tokenizer:
        """The library's own encoder, slower and larger, for the few texts that the fast one can't take."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= 10_000 and LONG_GAP.search(text) or has_new_characters(text):
            return self.thorough.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceEncoder:
    """Encoder of a ``sentencepiece`` model, which puts a space before a text by itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in pieces]
        self.tokens = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in zip(pieces, names)
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)
