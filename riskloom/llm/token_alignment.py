"""Aligning the tokens that two tokenizers cut from the same texts.

A and B are a byte-level BPE and a sentencepiece vocabulary. Places where a
token of A and a token of B both end cut a text into groups. Every token of A in
a group links with every token of B in it. How many documents link two ids says
how well these ids go together in the whole corpus.

Counting is done on inverted bitmaps. A chunk of documents has one bitmap per
pair of ids, with a bit for each document that links them. How often it does so
is written in binary over several such bitmaps, the planes, which lie end to
end. What is stored are the gaps between set bits, mostly a byte each. The
planes' union gives the pair's document count, and counts are summed over the
chunks. Each pair's score then goes back to its bitmaps, and every chunk adds up
the scores of its documents from them. No row is made per document and pair.

Neither vocabulary joins a word to the space behind it, so each distinct word
is tokenised and aligned once, with the space in front.

Null and empty texts have no tokens, nor have texts that either vocabulary
fails to give back byte by byte, such as those with U+2581, which sentencepiece
reads as a space. Rows are told apart by their place, not their id.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from riskloom.llm import tables
from riskloom.llm.pretokens import VISIBLE_BYTES, read_vocabulary

# A chunk ends at so many documents, or once it has so many characters.
CHUNK_DOCUMENTS = 1 << 14
CHUNK_CHARACTERS = 1 << 23
# Words that a Python worker remembers from chunk to chunk.
MEMO_WORDS = 300_000

# A word starts at a space behind another word, or at a single space in front of it.
WORD_START = re.compile(r"(?<=\S) |(?<=[^ ]) (?=\S)")
# In texts without such spaces, every space starts a word.
OTHER_SPACE = re.compile(r"\A | (?:\s|\Z)")
PIECE_SPACE = "\u2581"
# How byte-level vocabularies split text before they merge: contractions, words, numbers, signs and white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The key of a bit: 20 bits for each id, 5 for the plane and 14 for the document.
PAIR_SHIFT, PLANE_SHIFT, ID_BITS = 19, 14, 20

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
SCORES = ["n_best", "count_sum"]
# Rows handled at a time.
STEP_ROWS = 1000


class WordAligner:
    """Tokens and links of words, each with the space in front, worked out once."""

    def __init__(self, vocabulary: str, pieces: bytes):
        byte_of = {chr(code): byte for byte, code in VISIBLE_BYTES.items()}
        names = json.loads(vocabulary)["model"]["vocab"]
        special = {token["content"] for token in json.loads(vocabulary)["added_tokens"]}
        # A token's rank is its id: the vocabulary lists them in the order of their merges.
        ranks = {bytes(byte_of.get(c, ord(c) & 255) for c in name): i for name, i in names.items() if name not in special}
        # Special tokens inside a text are text.
        self.bytes = Encoding("bytes", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = []
        for i in range(self.pieces.get_piece_size()):
            name = self.pieces.id_to_piece(i)
            self.bytes_b.append(bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(PIECE_SPACE, " ").encode())
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = list(map(len, ranks))
        self.length_b = np.array(list(map(len, self.bytes_b)))
        # Every id with each sign that can follow it in written groups.
        self.n_ids = max(len(self.length_a), len(self.length_b))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.n_ids)]
        self.written_length = np.array(list(map(len, self.written)))
        self.forget()

    def forget(self) -> None:
        """Start over with no word known. Place 0 is for the words that have no tokens."""
        self.known: dict[str, int] = {}
        self.groups = [""]
        self.counts = np.zeros((1, len(COUNTS)), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Tokenise and align new words."""
        # Most words can be tokenised in one go; white space at an end could join that of the next word.
        alone = [word for word in words if word.strip() != word or not word]
        words = [*set(words).difference(alone), *alone]
        texts = [f" {word}" for word in words]
        parts = ["".join(texts[: len(texts) - len(alone)]), *texts[len(texts) - len(alone) :]]
        a = np.concatenate([self.bytes.encode_to_numpy(part) for part in parts]).astype(np.int64)
        # An empty word is a space at a text's end, which sentencepiece drops from an empty text.
        ids_b = [ids or [self.pieces.piece_to_id(PIECE_SPACE)] for ids in self.pieces.encode(words, num_threads=1)]
        count_b = np.fromiter(map(len, ids_b), np.int64, len(words))
        b = np.fromiter(chain.from_iterable(ids_b), np.int64)
        if b"".join(map(self.bytes_b.__getitem__, b.tolist())) != "".join(texts).encode():
            lost = {word for word, text, ids in zip(words, texts, ids_b) if b"".join(self.bytes_b[i] for i in ids) != text.encode()}
            self.known.update(dict.fromkeys(lost, 0))
            return self.learn([word for word in words if word not in lost])

        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        size_a, size_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        first_a, first_b, links = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b, size_a * size_b
        group = np.repeat(np.arange(len(cuts)), links)
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        pairs = a[first_a[group] + nth // size_b[group]] << ID_BITS | b[first_b[group] + nth % size_b[group]]

        word_of = np.repeat(np.arange(len(words)), count_b)[first_b]
        counts = [np.bincount(word_of, values, len(words)) for values in (size_a, size_b, np.ones(len(cuts)), links)]
        # The tokens of each group in turn, those of A first, with the sign behind them.
        last_a, last_b = np.isin(ends_a, cuts, assume_unique=True), np.isin(ends_b, cuts, assume_unique=True)
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + first_b[group_a]] = a + self.n_ids * last_a
        line[np.arange(len(b)) + (first_a + size_a)[group_b]] = b + 2 * self.n_ids * last_b
        written = "".join(map(self.written.__getitem__, line.tolist()))
        ends = np.cumsum(self.written_length[line])[np.cumsum(counts[0] + counts[1]).astype(np.int64) - 1].tolist()
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += [written[start : end - 1] for start, end in zip([0, *ends], ends)]
        self.counts = np.concatenate([self.counts, np.stack(counts, axis=1).astype(np.int64)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Counts and written groups of each text, and a key for each link: its pair of ids and its text's place."""
        words = [WORD_START.split(text) if OTHER_SPACE.search(text) else text.split(" ") for text in texts]
        if len(self.known) > MEMO_WORDS:
            self.forget()
        new = set().union(*words).difference(self.known)
        if new:
            self.learn(list(new))
        places = [np.fromiter(map(self.known.__getitem__, some), np.int64, len(some)) for some in words]
        places = [some if text and some.all() else some[:0] for text, some in zip(texts, places)]
        counts = np.array([self.counts[some].sum(axis=0) for some in places]).reshape(len(texts), len(COUNTS))
        groups = [";".join(map(self.groups.__getitem__, some.tolist())) for some in places]
        word, text = np.concatenate(places), np.repeat(np.arange(len(texts)), [len(some) for some in places])
        ends, links = np.cumsum(self.counts[:, 3]), self.counts[word, 3]
        link = np.repeat(ends[word] - np.cumsum(links), links) + np.arange(links.sum())
        return counts, groups, self.pairs[link] << PAIR_SHIFT | np.repeat(text, links)


@lru_cache(maxsize=1)
def word_aligner(vocabulary: str, pieces: bytes) -> WordAligner:
    """The aligner of this Python worker, kept from task to task."""
    return WordAligner(vocabulary, pieces)


def write_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**21 in seven bits a byte, of which the last has its top bit clear, and the length of each."""
    lengths = 1 + (numbers >> 7 > 0) + (numbers >> 14 > 0)
    starts = np.cumsum(lengths) - lengths
    written = np.zeros(lengths.sum(), np.uint8)
    for byte in range(3):
        some = np.flatnonzero(lengths > byte)
        written[starts[some] + byte] = numbers[some] >> 7 * byte & 127 | (lengths[some] > byte + 1) << 7
    return written, lengths


def read_numbers(written: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that ``write_numbers`` wrote and where each one ends."""
    ends = np.flatnonzero(written < 128) + 1
    starts = np.concatenate([[0], ends[:-1]])
    numbers = np.zeros(len(ends), np.int64)
    for byte in range(3):
        some = np.flatnonzero(ends - starts > byte)
        numbers[some] |= (written[starts[some] + byte].astype(np.int64) & 127) << 7 * byte
    return numbers, ends


def starts_of_runs(values: np.ndarray) -> np.ndarray:
    """Where sorted values change, the first place included."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def pair_bitmaps(keys: np.ndarray, times: np.ndarray) -> dict[str, pa.Array]:
    """Bitmaps of a chunk, from the distinct keys of its links and how often each occurs."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first_keys = starts_of_runs(keys >> PAIR_SHIFT)
    documents = np.diff(np.concatenate([first_keys, [len(keys)]]))
    links = np.add.reduceat(times, first_keys) if len(keys) else times
    planes = [keys[times >> plane & 1 > 0] | plane << PLANE_SHIFT for plane in range(int(times.max(initial=0)).bit_length())]
    bits = np.sort(np.concatenate([keys[:0], *planes]), kind="stable")
    firsts = starts_of_runs(bits >> PAIR_SHIFT)
    # The first gap of a bitmap counts from its start.
    gaps = np.diff(bits, prepend=0)
    gaps[firsts] = bits[firsts] & (1 << PAIR_SHIFT) - 1
    written, lengths = write_numbers(gaps)
    ends = np.cumsum(lengths)
    offsets = np.concatenate([ends[firsts] - lengths[firsts], [len(written)]]).astype(np.int32)
    bitmaps = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(written)])
    pairs = bits[firsts] >> PAIR_SHIFT
    return {
        "a": pa.array(pairs >> ID_BITS, pa.int32()), "b": pa.array(pairs & (1 << ID_BITS) - 1, pa.int32()),
        "documents": pa.array(documents, pa.int64()), "links": pa.array(links, pa.int64()), "bitmap": bitmaps,
    }


def add_scores(bitmaps: pa.Array, scores: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Each document's links weighted with the scores of their pairs, from the pairs' bitmaps in one chunk."""
    offsets = np.frombuffer(bitmaps.buffers()[1], np.int32)[bitmaps.offset : bitmaps.offset + len(bitmaps) + 1]
    gaps, ends = read_numbers(np.frombuffer(bitmaps.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
    pair = np.searchsorted(offsets[1:] - offsets[0], ends)
    firsts = starts_of_runs(pair)
    bits = np.cumsum(gaps)
    bits -= np.repeat(bits[firsts] - gaps[firsts], np.diff(np.concatenate([firsts, [len(bits)]])))
    document, times = bits & (1 << PLANE_SHIFT) - 1, 1 << (bits >> PLANE_SHIFT)
    places = np.flatnonzero(np.bincount(document))
    sums = {name: np.zeros(len(places), np.int64) for name in scores}
    for name, values in scores.items():
        np.add.at(sums[name], np.searchsorted(places, document), times * values[pair])
    return {"place": places, **sums}


def align_tokens(
    documents: DataFrame, vocabulary_a: str, pieces_b: str, key: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align every text's tokens in two vocabularies, given as files; returns documents and pairs of ids.

    A document has its key, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``
    and a digest of its groups, written like ``1,2|3;4|5,6``. ``count_sum`` adds
    up its links' document counts; ``n_best`` of them have the highest count of
    their id of A. A pair has its ids ``a`` and ``b``, the number of
    ``documents`` and ``links`` that join them, and whether it is ``best``.
    """
    spark = documents.sparkSession
    with open(pieces_b, "rb") as file:
        shared = spark.sparkContext.broadcast((read_vocabulary(vocabulary_a), file.read()))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(*shared.value)
        number = TaskContext.get().partitionId() << 32
        placed = characters = 0
        keys, times = [], []

        def rows(length: int, **columns: pa.Array) -> pa.RecordBatch:
            columns["chunk"] = pa.repeat(pa.scalar(number, pa.int64()), length)
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(length, f.type)) for f in schema], schema=schema)

        def bitmaps() -> pa.RecordBatch:
            columns = pair_bitmaps(np.concatenate(keys), np.concatenate(times))
            return rows(len(columns["a"]), **columns)

        for batch in batches:
            schema = pa.schema([("chunk", pa.int64()), ("place", pa.int32()), ("key", batch.schema.field("key").type), *fields])
            for start in range(0, batch.num_rows, STEP_ROWS):
                some = batch.slice(start, STEP_ROWS)
                if keys and (placed + len(some) > CHUNK_DOCUMENTS or characters > CHUNK_CHARACTERS):
                    yield bitmaps()
                    number, placed, characters, keys, times = number + 1, 0, 0, [], []
                texts = [value or "" for value in some.column("text").to_pylist()]
                counts, groups, links = aligner.align(texts)
                found = np.unique(links, return_counts=True)
                keys.append(found[0] + placed)
                times.append(found[1])
                digests = [hashlib.sha256(value.encode()).hexdigest() if value else "" for value in groups]
                yield rows(
                    len(some), place=pa.array(np.arange(placed, placed + len(some)), pa.int32()), key=some.column("key"),
                    groups_sha256=pa.array(digests, pa.string()), **{name: pa.array(column) for name, column in zip(COUNTS, counts.T)},
                )
                placed, characters = placed + len(some), characters + sum(map(len, texts))
        if keys:
            yield bitmaps()

    fields = [
        *[(name, pa.int64()) for name in COUNTS], ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
        ("documents", pa.int64()), ("links", pa.int64()), ("bitmap", pa.binary()),
    ]
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = (
        f"chunk long, place int, key {texts.schema['key'].dataType.simpleString()}, {', '.join(f'{name} long' for name in COUNTS)}, "
        "groups_sha256 string, a int, b int, documents long, links long, bitmap binary"
    )
    written = tables.materialize(spark, texts.mapInArrow(chunks, schema), "token-links")

    bitmaps = written.where("bitmap is not null").select("chunk", "a", "b", "documents", "links", "bitmap")
    pairs = bitmaps.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    # An id of A has a row per id of B at most.
    pairs = pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))
    pairs = tables.materialize(spark, pairs, "token-pairs")

    def sums(bitmaps: pa.Table, scores: pa.Table) -> pa.Table:
        bitmaps = bitmaps.combine_chunks()
        pair = bitmaps.column("a").to_numpy().astype(np.int64) << ID_BITS | bitmaps.column("b").to_numpy()
        scored = scores.column("id_a").to_numpy().astype(np.int64) << ID_BITS | scores.column("id_b").to_numpy()
        order = np.argsort(scored)
        order = order[np.searchsorted(scored, pair, sorter=order)]
        values = [scores.column(name).to_numpy().astype(np.int64)[order] for name in ("best", "count")]
        found = add_scores(bitmaps.column("bitmap").chunk(0), dict(zip(SCORES, values)))
        return pa.table({"chunk": np.full(len(found["place"]), bitmaps.column("chunk")[0].as_py()), **found})

    # Only the pairs' ids travel to their scores; the bitmaps meet these in their chunk.
    places = bitmaps.select(F.col("chunk").alias("in_chunk"), "a", "b")
    scores = places.join(pairs.select("a", "b", "best", F.col("documents").alias("count")), ["a", "b"])
    scores = scores.select("in_chunk", F.col("a").alias("id_a"), F.col("b").alias("id_b"), "best", "count")
    scored = bitmaps.select("chunk", "a", "b", "bitmap").groupBy("chunk").cogroup(scores.groupBy("in_chunk"))
    scored = scored.applyInArrow(sums, f"chunk long, place long, {', '.join(f'{name} long' for name in SCORES)}")
    aligned = written.where("place is not null").join(scored, ["chunk", "place"], "left")
    scores = [F.coalesce(name, F.lit(0)).alias(name) for name in SCORES]
    return aligned.select(F.col("key").alias(key), *COUNTS, *scores, "groups_sha256"), pairs


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align all documents' tokens in a byte-level and a sentencepiece vocabulary."""
    files = tables.tokenizer_path("byte_bpe_50k.json"), tables.tokenizer_path("piece_bpe_32k.model")
    return align_tokens(tables.read(spark, tables_dir, "documents"), *files)[0]
