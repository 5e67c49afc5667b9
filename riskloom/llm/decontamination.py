"""Finding benchmark questions and answers inside training documents.

All benchmark text is normalised to lower-case words and cut into windows of
consecutive words. One Aho-Corasick automaton over the windows reads each
document's normalised text once, and every match is mapped back to the words,
and through them to the characters, of the original text.

A word is a run of ASCII letters, digits and non-ASCII characters. An item
shorter than a window is a window itself; null or wordless text has no words
and matches nothing. Each document row is judged by itself, so repeated rows
give repeated results. Rows of one item id count as one item; a null item id
takes part as the text "null".
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import tables

WINDOW_WORDS = 10
# Characters of benchmark text in one automaton, which needs about 100 times as
# much memory; a larger benchmark is scanned for in several passes.
AUTOMATON_TEXT = 4_000_000

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
# Lower-cases A-Z and turns every byte outside words into a space.
_NORMALISED = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())

Ranges = list[tuple[int, int]]


def normalise(text: str | None) -> bytes:
    """The UTF-8 text, as long as before, with A-Z lower-cased and all that is outside words blanked."""
    return (text or "").encode().translate(_NORMALISED)


class WindowScanner:
    """One automaton over the word windows of many items."""

    def __init__(self, items: tuple[tuple[str, str], ...], window_words: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = tuple(self.number.setdefault(word, len(self.number) + 1) for word in normalise(text).split())
            for i in range(max(1, len(words) - window_words + 1) if words else 0):
                owners.setdefault(words[i : i + window_words], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, found in owners.items():
            self.automaton.add_word(window, (len(window), found))
        self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, words: list[bytes]) -> tuple[Ranges, set[str]]:
        """Word ranges (first, past the last) that windows cover, and the items they come from."""
        numbers = tuple(map(self.number.get, words, repeat(0)))
        if self.empty or not any(numbers):
            return [], set()
        matches = list(self.automaton.iter(numbers))
        ranges = [(last + 1 - length, last + 1) for last, (length, _) in matches]
        return ranges, set().union(*(items for _, (_, items) in matches))


def merged(ranges: Ranges) -> Ranges:
    """The ranges in order, with overlapping and touching ones joined."""
    joined: Ranges = []
    for first, end in sorted(ranges):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def character_spans(text: str, ranges: Ranges) -> Ranges:
    """Character offsets in the original text of ranges of its words."""
    if not ranges:
        return []
    blank = np.frombuffer(b" " + normalise(text) + b" ", np.uint8) == 0x20
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    # Characters that begin before each byte offset.
    begun = np.concatenate([[0], np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)])
    return [(int(begun[starts[first]]), int(begun[ends[end - 1]])) for first, end in ranges]


@lru_cache(maxsize=1)
def window_scanner(items: tuple[tuple[str, str], ...], window_words: int) -> WindowScanner:
    """The scanner of this Python worker, kept from batch to batch."""
    return WindowScanner(items, window_words)


def benchmark_batches(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[tuple[str, str], ...]]:
    """Items and their texts, in batches that fit one automaton each."""
    rows = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("null")), F.coalesce(F.col(text).cast("string"), F.lit(""))
    ).distinct()
    batch, size = [], 0
    for row in rows.toLocalIterator():
        if size + len(row[1]) > AUTOMATON_TEXT and batch:
            yield tuple(batch)
            batch, size = [], 0
        batch.append(tuple(row))
        size += len(row[1])
    yield tuple(batch)


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    window_words: int = WINDOW_WORDS,
    column: str = "benchmark_text",
) -> DataFrame:
    """Add to each document a struct ``column`` of what it shares with the benchmark.

    ``n_words`` and ``n_hit`` count all words and those inside a benchmark
    window, ``items`` lists the items found, sorted as text, and ``ranges``
    and ``spans`` say where such words stand, as word numbers and as
    character offsets of the original text (``first``, past the last ``end``).
    """
    found = documents.withColumn(column, F.lit(None).cast(_FOUND))
    for passes, items in enumerate(benchmark_batches(benchmark, item, text)):
        if passes:
            found = tables.materialize(found.sparkSession, found, "benchmark-scan")
        scan = _scan_with(found.sparkSession.sparkContext.broadcast(items), window_words)
        found = found.withColumn(column, scan(F.col(text).cast("string"), column))
    return found


_PAIRS = "array<struct<first:bigint,end:bigint>>"
_FOUND = f"struct<n_words:bigint,n_hit:bigint,items:array<string>,ranges:{_PAIRS},spans:{_PAIRS}>"


def _scan_with(shared: Broadcast, window_words: int):
    """A column function that adds one automaton's matches to those of earlier passes."""

    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        scanner = window_scanner(shared.value, window_words)
        rows = []
        for text, earlier in zip(texts.to_pylist(), before.to_pylist()):
            words = normalise(text).split()
            ranges, items = scanner.scan(words)
            if earlier:
                ranges += [(r["first"], r["end"]) for r in earlier["ranges"]]
                items |= set(earlier["items"])
            ranges = merged(ranges)
            spans = character_spans(text or "", ranges)
            rows.append({
                "n_words": len(words),
                "n_hit": sum(end - first for first, end in ranges),
                "items": sorted(items),
                "ranges": [{"first": a, "end": b} for a, b in ranges],
                "spans": [{"first": a, "end": b} for a, b in spans],
            })
        return pa.array(rows, before.type)

    return F.arrow_udf(scan, _FOUND)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(documents, tables.read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "benchmark_text.n_words",
        "benchmark_text.n_hit",
        F.size("benchmark_text.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_text.items", ","), 256).alias("items_sha256"),
        (F.col("benchmark_text.n_hit") > 0).alias("contaminated"),
        "benchmark_text.spans",
    )
