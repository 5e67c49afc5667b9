"""Finding the licence of every file of a source tree.

A file's SPDX identifier line names its licence. Without one, passages of the
file are compared with licence notices by the cosine of their TF-IDF vectors.
Only words of the notices can add to a cosine, so documents are weighed over that
small vocabulary, with document frequencies counted over all files. A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file.

A passage is a run of as many words as the notice has, across line ends, and
names the same versions and variants as the notice. Short notices must be met word
for word, and a mere title counts only as a line of its own or after words that
grant a licence, since texts also mention licences that they are not under. Of
several notices the longest counts, as it says most. A licence file with other terms has the
licence "unknown", which its directory passes on like any other. Files with null
or blank text have no notice but inherit. Repeated rows get equal results; of several
licence files in a directory the one that fits best counts, ties to the smaller
name. Files without a path have no directory and inherit nothing.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import tables

_GPL = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
_FSF = "as published by the Free Software Foundation, either version"
_LATER = "of the License, or (at your option) any later version"
# Usual notices, headers and titles by SPDX identifier.
NOTICES = [
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"),
    *((f"GPL-{v}.0", f"GNU General Public License {form}{v}") for v in "123" for form in ("version ", "v")),
    *((f"GPL-{v}.0", f"This work is licensed under the GNU General Public License, version {v}.") for v in "123"),
    *((f"GPL-{v}.0", f"{_GPL} {_FSF} {v} {_LATER}") for v in "123"),
    # Without a version, any version may be chosen.
    ("GPL-1.0-or-later", _GPL),
    *((f"LGPL-{v}", f"GNU {kind} General Public License {form}{v}") for kind, v in (("Library", "2"), ("Lesser", "2.1"), ("Lesser", "3")) for form in ("version ", "v")),
    *((f"LGPL-{v}", f"{_GPL.replace('GNU', f'GNU {kind}')} {_FSF} {v} {_LATER}") for kind, v in (("Library", "2"), ("Lesser", "2.1"), ("Lesser", "3"))),
    *(("AGPL-3.0", f"GNU Affero General Public License {form}3") for form in ("version ", "v")),
    ("AGPL-3.0", f"{_GPL.replace('GNU', 'GNU Affero')} {_FSF} 3 {_LATER}"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the University of California, Berkeley and its contributors."),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License v 2.0"),
    ("BSL-1.0", "Boost Software License Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"CC-{kind}-4.0", f"{start}CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for start in ("", "Licensed under ")),
    *(
        (f"CC-{kind}-4.0", f"{start}Creative Commons {name} 4.0 International License")
        for kind, name in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for start in ("", "This work is licensed under a ")
    ),
]
MIN_COSINE = 0.7
# Notices of fewer words must be met word for word.
SHORT_WORDS = 8
# What comes before a licence's title where it is granted.
GRANTS = {("licensed", "under"), ("released", "under"), ("distributed", "under"), ("available", "under"), ("published", "under"), ("terms", "of")}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
# Notice files may hold mere credits; these hold terms.
TERMS_FILE = r"(?i)^(licen[cs]e|copying)([._-].*)?$"
UNKNOWN = "unknown"

_NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)")
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


VOCABULARY = frozenset(word for _, notice in NOTICES for word in words_of(notice))
# Words that tell versions and variants of a licence apart.
VARIANTS = frozenset(word for word in VOCABULARY if re.search(r"\d|^(by|attribution)-|^(lesser|library|affero)$", word))


def document_frequencies(files: DataFrame) -> tuple[int, dict[str, int]]:
    """Number of files, and how many hold each word of the notices."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found.update(VOCABULARY.intersection(words_of(text or "")))
                found[""] += 1
        yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())}, pa.schema({"word": pa.string(), "n": pa.int64()}))

    # One row per word of the notices.
    counts = dict(map(tuple, files.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n")).collect()))
    return counts.pop("", 0), counts


def is_granted(words: list[str], start: int, length: int, lines: list[int]) -> bool:
    """Whether the short notice at ``start`` gives a licence, rather than being mentioned.

    ``lines`` has the number of the line that each word stands in.
    """
    end = start + length
    title = words[start:end]
    before = start - 1 if start and words[start - 1] in ("the", "a", "an") else start
    if tuple(title[:2]) in GRANTS or title[0] == "this":
        grant = start
    elif tuple(words[max(0, before - 2) : before]) in GRANTS:
        grant = before - 2
    else:
        after = words[end : bisect_right(lines, lines[end - 1])]
        # Titles go with a short name or the date of the version.
        whole = set(after) <= set(title) or (len(after) <= 3 and re.fullmatch(r"(19|20)\d\d", after[-1]))
        return bool(whole) and (before == 0 or lines[before - 1] < lines[before])
    return not {"not", "never", "no"}.intersection(words[max(0, grant - 3) : grant])


class NoticeMatcher:
    """TF-IDF vectors of the notices, for comparing passages with."""

    def __init__(self, files: int, frequencies: dict[str, int]):
        self.rarest = math.log(files + 1) + 1
        self.weight = {word: math.log((files + 1) / (frequencies.get(word, 0) + 1)) + 1 for word in VOCABULARY}
        self.notices = []
        # Where in which notices a word stands, for words of which every similar passage has one.
        self.telling: dict[str, list[tuple[int, int]]] = {}
        for number, (name, text) in enumerate(NOTICES):
            words = words_of(text)
            vector = self.vector(Counter(words))
            self.notices.append((name, len(words), vector, VARIANTS.intersection(words)))
            rest = 1.0
            for word in sorted(vector, key=lambda word: (-vector[word], word)):
                if rest < MIN_COSINE**2:
                    break
                rest -= vector[word] ** 2
                self.telling.setdefault(word, []).extend((number, at) for at, other in enumerate(words) if other == word)

    def vector(self, counts: Counter[str]) -> dict[str, float]:
        """Unit vector of word counts; words outside the notices count as the rarest."""
        values = {word: n * self.weight.get(word, self.rarest) for word, n in counts.items()}
        length = math.sqrt(sum(value * value for value in values.values()))
        return {word: value / length for word, value in values.items()}

    def best(self, text: str, terms: bool) -> tuple[str, float] | None:
        """The licence that ``text`` names and how close its notice is; other text is an unknown licence if it holds ``terms``."""
        if named := _SPDX.search(text):
            return named[1].rstrip("-"), 1.0
        by_line = [words_of(line) for line in text.splitlines()]
        words = [word for line in by_line for word in line]
        lines = [number for number, line in enumerate(by_line) for _ in line]
        places = {(number, max(0, i - at)) for i, word in enumerate(words) if word in self.telling for number, at in self.telling[word]}
        found = []
        for number, start in places:
            name, length, notice, variants = self.notices[number]
            passage = words[start : start + length]
            if VARIANTS.intersection(passage) != variants:
                continue
            vector = self.vector(Counter(passage))
            cosine = sum(value * vector.get(word, 0.0) for word, value in notice.items())
            if cosine >= MIN_COSINE if length >= SHORT_WORDS else cosine >= 1 - 1e-9 and is_granted(words, start, length, lines):
                found.append((length, cosine, name))
        if found:
            _, cosine, name = max(found)
            return name, cosine
        return (UNKNOWN, 0.0) if terms and text.strip() else None


def find_licences(files: DataFrame) -> DataFrame:
    """Add to files (path, text): licence, cosine, and ``inherited_from``, the directory it comes from if not the file's own."""
    spark = files.sparkSession
    shared = spark.sparkContext.broadcast(NoticeMatcher(*document_frequencies(files)))

    def match(texts: pa.Array, terms: pa.Array) -> pa.Array:
        found = [shared.value.best(text or "", bool(t)) for text, t in zip(texts.to_pylist(), terms.to_pylist())]
        return pa.array([{"licence": f[0], "cosine": f[1]} if f else None for f in found], pa.struct({"licence": pa.string(), "cosine": pa.float64()}))

    name, directory = F.regexp_extract("path", r"[^/]*$", 0), F.regexp_replace("path", r"/?[^/]*$", "")
    own = F.arrow_udf(match, "struct<licence:string,cosine:double>")("text", F.coalesce(name.rlike(TERMS_FILE), F.lit(False)))
    kept = [column for column in files.columns if column not in ("text", "licence", "cosine", "directory", "own", "inherited_from")]
    rows = files.select(*kept, directory.alias("directory"), own.alias("own"))
    rows = tables.materialize(spark, rows, "file-licences")

    granted = rows.where(F.col("own").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
    granted = granted.groupBy(F.col("directory").alias("above")).agg(F.max_by("own", F.struct("own.cosine", "own.licence")).alias("grant"))
    # Each directory looks once at all directories above it.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    above = rows.select("directory").where("directory is not null").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = above.join(granted, "above").groupBy("directory").agg(F.max_by(F.struct("above", "grant"), F.length("above")).alias("near"))
    joined = rows.join(nearest, "directory", "left")
    return joined.select(
        *kept,
        F.coalesce("own.licence", "near.grant.licence").alias("licence"),
        F.coalesce("own.cosine", "near.grant.cosine").alias("cosine"),
        F.when(F.col("own").isNull(), F.col("near.above")).alias("inherited_from"),
    )
