"""Tokenising text piece by piece with a byte-level BPE vocabulary.

A byte-level BPE tokenizer never merges across the start of a word: a single
space in front of a visible character always opens a new pre-token. Text cut
at those spaces therefore gives the same ids piece by piece as in one go, and
since few pieces are new, each distinct one is handed to the tokenizer once
and then looked up. Most new pieces are plain words and signs; the
vocabulary's merge rules are applied to those directly, which spares the
tokenizer's general splitting.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Characters of the pieces that a Python worker remembers; beyond it those seen in one text only are forgotten.
# A piece takes some 200 bytes besides, so with pieces of nine characters this is about 60 MB.
MEMO_CHARACTERS = 2_500_000

_WORD_START = re.compile(r" (?=\S)")
_WIDE_SPACE = re.compile(r" (?:\s|\Z)")
# A word in Latin letters with ASCII signs after it, and perhaps another on the next line. Each part
# is a pre-token; apostrophes are left out, as they could begin one with the letters after them.
_LETTERS, _SIGNS = "[A-Za-zÀ-ÖØ-öø-ɏ]+", r"[!-&(-/:-@\[-`{-~]*"
_PLAIN = re.compile(f"( {_LETTERS})({_SIGNS})(?:(\n)({_LETTERS})({_SIGNS}))?")
# Byte-level vocabularies write bytes without a visible character as the characters from 256 on.
VISIBLE_BYTES = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b == 32 or not chr(b).isprintable())}


def cut(text: str) -> list[str]:
    """Cut ``text`` in front of every word.

    The first piece is the text up to the first cut; each later piece follows
    a single space that is left out of it.
    """
    return _WORD_START.split(text) if _WIDE_SPACE.search(text) else text.split(" ")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content, checked for the properties that ``cut`` relies on."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    state = json.loads(content)
    split = state.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space"):
        raise ValueError(f"{path} is not a byte-level BPE that splits text at word starts")
    if state.get("normalizer"):
        raise ValueError(f"{path} rewrites text before splitting it")
    for token in state.get("added_tokens", []):
        if token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"]):
            raise ValueError(f"{path} has a special token that reaches over white space: {token['content']!r}")
        if not re.match(r"[^\w\s]+\w", token["content"]):
            raise ValueError(f"{path} has a special token that can be part of plain words or signs: {token['content']!r}")
    return content


class PieceEncoder:
    """Ids of whole texts, with every distinct piece encoded once."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.merges = self.tokenizer.model
        self.sign_ids = lru_cache(maxsize=10_000)(self.pre_token_ids)
        self.known: dict[str, bytes] = {}
        self.once: set[str] = set()
        self.characters = 0

    def pre_token_ids(self, pre_token: str) -> list[int]:
        """Ids of a single pre-token."""
        if pre_token.isascii() and pre_token.isprintable():
            visible = pre_token.replace(" ", chr(VISIBLE_BYTES[32]))
        else:
            visible = pre_token.encode().decode("latin-1").translate(VISIBLE_BYTES)
        return [token.id for token in self.merges.tokenize(visible)]

    def plain_ids(self, match: re.Match[str]) -> list[int]:
        """Ids of a piece of plain words and signs."""
        word, signs, line_break, next_word, next_signs = match.groups("")
        ids = self.pre_token_ids(word) + self.sign_ids(signs)
        return ids + self.sign_ids(line_break) + self.pre_token_ids(next_word) + self.sign_ids(next_signs) if line_break else ids

    def piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece, taken as text of its own."""
        plain = list(map(_PLAIN.fullmatch, pieces))
        others = [piece for piece, match in zip(pieces, plain) if match is None]
        found = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else ())
        return [self.plain_ids(match) if match else next(found).ids for match in plain]

    def forget(self) -> None:
        """Make room for new pieces."""
        for piece in self.once:
            del self.known[piece]
        self.once.clear()
        self.characters = sum(map(len, self.known))
        if self.characters > MEMO_CHARACTERS // 2:
            self.known.clear()
            self.characters = 0

    def release(self) -> None:
        """Give back the memory of all pieces, for a worker that may stay idle for long."""
        self.known, self.once, self.characters = {}, set(), 0
        pa.default_memory_pool().release_unused()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as packed integers of ``self.dtype``."""
        first, *rest = cut(text)
        pieces = set(rest)
        self.once -= pieces
        if self.characters > MEMO_CHARACTERS:
            self.forget()
        new = list(pieces.difference(self.known))
        if new:
            found = self.piece_ids([f" {piece}" for piece in new])
            self.known.update((piece, array(self.dtype.char, ids).tobytes()) for piece, ids in zip(new, found))
            self.once.update(new)
            self.characters += sum(map(len, new))
        start = array(self.dtype.char, self.piece_ids([first])[0]).tobytes() if first else b""
        return start + b"".join(map(self.known.__getitem__, rest))


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PieceEncoder(vocabulary)
