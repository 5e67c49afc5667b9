"""Aligned tokens against both libraries' own tokens of the whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import token_alignment
from tests.llm.test_operators import ODD_TEXTS, prose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [*ODD_TEXTS, " a  b \n  c\n d\t e ", "x ▁ y", "<s> <0x41>\x00", " ", " é  z\x1c w", "ka ka ka", prose(400, 3)]


def groups_of(text):
    """Groups of A and B ids, cut where tokens of both end."""
    tokenizer, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    if not text or "▁" in text:
        return []
    # A byte-level token has a character per byte.
    ids = tokenizer.encode(f" {text}", add_special_tokens=False).ids
    sides = [(ids, [len(tokenizer.id_to_token(i)) for i in ids])]
    ids = pieces.encode(text)
    sides.append((ids, [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in ids]))
    ends = [np.cumsum(lengths).tolist() for _, lengths in sides]
    groups, start = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, end in zip(ids, side) if start < end <= cut] for (ids, _), side in zip(sides, ends)])
        start = cut
    return groups


@pytest.mark.parametrize("chunk", [1 << 14, 3])
def test_alignment_equals_that_of_whole_texts(corpus, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_DOCUMENTS", chunk)
    monkeypatch.setattr(token_alignment, "STEP_ROWS", min(chunk, 1000))
    groups = [groups_of(text) for text in TEXTS]
    links = [Counter((a, b) for side_a, side_b in found for a in side_a for b in side_b) for found in groups]
    documents = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    aligned, pairs = token_alignment.align_tokens(corpus(TEXTS), *FILES)
    for row in aligned.collect():
        found, link = groups[row.doc_id], links[row.doc_id]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), link.total(),
            sum(n for pair, n in link.items() if documents[pair] == highest[pair[0]]), sum(n * documents[pair] for pair, n in link.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        ), TEXTS[row.doc_id]
    total = sum(links, Counter())
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs.collect()} == {pair: (n, total[pair]) for pair, n in documents.items()}


def test_bitmaps_give_back_what_they_hold():
    chance = np.random.default_rng(2)
    keys = np.unique(chance.integers(0, 40, 5000) << token_alignment.PAIR_SHIFT | chance.integers(0, 1 << 14, 5000))
    times = chance.integers(1, 3000, len(keys))
    found = token_alignment.pair_bitmaps(keys, times)
    value = np.arange(len(found["a"])) + 1
    sums = token_alignment.add_scores(found["bitmap"], {"score": value})
    document, pair = keys & (1 << 14) - 1, keys >> token_alignment.PAIR_SHIFT
    want = np.bincount(document, times * value[np.searchsorted(np.unique(pair), pair)])
    assert sums["place"].tolist() == np.flatnonzero(want).tolist() and sums["score"].tolist() == want[want > 0].tolist()


def test_no_documents(corpus):
    aligned, pairs = token_alignment.align_tokens(corpus([]), *FILES)
    assert aligned.count() == pairs.count() == 0
    aligned, pairs = token_alignment.align_tokens(corpus([None, ""]), *FILES)
    assert [tuple(r)[1:] for r in aligned.collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2 and pairs.count() == 0
