"""Corpus operators against brute force, exact round trips and hand-made cases."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import (
    decontamination,
    licences,
    mixing,
    neighbours,
    quality,
    repeated_passages,
    simhash,
    token_counts,
    token_files,
)
from riskloom.llm.components import connected_components

WORDS = [a + b for a in "ka lo mi nu re so ta vi".split() for b in "ban del fir gom hul jar ket lim".split()]


def prose(n, seed):
    """Made-up text of ``n`` words."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD_TEXTS = [None, "", "   ", "a", "  two  spaces \n\n x ", "end ", "a<|endoftext|> b", "it's 12 o'clock now\x1cx", "日本 é", "go on.\nNo, sí. x\ny <|endoftext|>\nz a.b don't _ ü!\n\n é\n", prose(3000, 1), prose(50, 2), prose(50, 2)]


def test_token_counts_match_tokenizer(corpus):
    tokenizer = Tokenizer.from_file(vocabulary())
    rows = token_counts.count_tokens(corpus(ODD_TEXTS), vocabulary(), frequent_pieces=5).collect()
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.n_tokens for r in rows} == want
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(ODD_TEXTS)}


def test_token_files_round_trip(spark, corpus, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    token_files.write_token_files(corpus(ODD_TEXTS), vocabulary(), f"{scratch_dir}/files")
    tokenizer, start = Tokenizer.from_file(vocabulary()), 0
    for row in token_files.read_token_files(spark, f"{scratch_dir}/files").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packed_integers_of_every_length():
    values = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], np.uint64)
    assert token_files.unpack(*token_files.pack(values), len(values)).tolist() == values.tolist()


def test_near_fingerprints_link_as_all_pairs_do(spark):
    random_bits, values = random.Random(3), []
    for _ in range(30):
        value = random_bits.getrandbits(64)
        for _ in range(12):
            values.append(value)
            value ^= sum(1 << random_bits.randrange(64) for _ in range(random_bits.randint(1, 4)))
            value &= (1 << 64) - 1
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    label = {v: v for v in values}
    for _ in values:
        changed = False
        for a in values:
            low = min(label[b] for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
            changed |= low != label[a]
            label[a] = low
        if not changed:
            break
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for limit in (1000, 4):
        found = {r.node: r.component for r in connected_components(simhash.near_links(table, 3, limit), "a", "b").collect()}
        assert {v: found.get(v, v) for v in values} == label


def test_covering_masks_leave_any_positions_free():
    masks = simhash.covering_masks(3)
    for _ in range(2000):
        bits = sum(1 << i for i in random.sample(range(64), 3))
        assert any(mask & bits == 0 for mask in masks)


def test_near_duplicates_of_odd_texts(corpus):
    rows = {r.doc_id: r for r in simhash.near_duplicates(corpus(ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0].fingerprint == 0
    assert rows[2].component == 0 and rows[12].component == 11


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_benchmark_text_is_found_with_its_place(spark, corpus):
    items = [(1, prose(25, 5)), (2, "Short one"), (3, None), (4, "?!")]
    inside = f"Before, {prose(25, 5).upper().replace(' ', ' - ')}; after a short; one."
    rows = decontamination.find_benchmark_text(corpus([inside, prose(40, 6), None, ""]), spark.createDataFrame(items, "item_id long, text string"))
    first, *rest = [r.benchmark_text for r in rows.orderBy("doc_id").collect()]
    assert first["items"] == ["1", "2"] and first.n_hit == 27 and first.n_words == 30
    assert inside[first.spans[1].first : first.spans[1].end] == "short; one"
    assert [r.n_hit for r in rest] == [0, 0, 0]


@pytest.mark.parametrize("crowded", [1000, 0])
def test_repeated_passages_match_brute_force(corpus, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "KEY_SEGMENTS", crowded)
    shared = prose(60, 7)
    texts = [f"{prose(40, 8)} {shared}", f"{shared} {prose(30, 9)}", "x y z " * 20, prose(34, 10), prose(34, 10), None, "", f"a {shared[9:]}"]
    words = [(t or "").split() for t in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for row in repeated_passages.remove_repeated_passages(corpus(texts)).collect():
        w = words[row.doc_id]
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert row.kept_text == " ".join(x for i, x in enumerate(w) if i not in gone) and row.n_removed == len(gone)


def test_mix_meets_targets_to_the_word(corpus):
    texts = [prose(20 * (i % 7), i) for i in range(60)] + [None, " "]
    documents = corpus(texts, [["b", "a", None][i % 3] for i in range(62)])
    placed, pieces = mixing.mix_sources(documents, block_words=32)
    places, taken = {r.key: r for r in placed.collect()}, Counter()
    for piece in pieces.collect():
        taken[piece.key] += piece.n_words
    for source in ("a", "b", None):
        keys = [k for k, r in places.items() if r.source == source]
        assert abs(sum(taken[k] for k in keys) - places[keys[0]].target) <= 0.5
    assert all(taken[k] <= 3 * r.size for k, r in places.items())
    mixed = mixing.mixed_documents(documents, block_words=32).collect()
    assert {r.doc_id: len(r.text.split()) for r in mixed} == dict(taken)


def test_mix_of_many_shards_walks_each_source_in_order(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS_PER_ROW", 3)
    documents = corpus([prose(11 * (i % 9), i) for i in range(80)], [["a", "b", "c"][i % 5 // 2] for i in range(80)])
    placed, pieces = mixing.mix_sources(documents, block_words=16, shard_words=100, seed=3)
    places, found = placed.collect(), pieces.collect()
    want = Counter()
    for number in range(3):
        rows = [r for r in places if r.source_no == number]
        owner = [r.key for r in sorted(rows, key=lambda r: (r.start, r.size)) for _ in range(r.size)]
        full, left = len(owner) // 16, round(rows[0].target)
        for repeat in range(mixing.MAX_PASSES):
            seeds = np.full(full, (number * mixing.MAX_PASSES + repeat + 1) * 1_000_003 + 3)
            for block in [*mixing.permuted(np.arange(full), np.full(full, full), seeds).tolist(), full]:
                words = owner[block * 16 : block * 16 + 16][:left]
                want.update((number, repeat, key) for key in words)
                left -= len(words)
    taken = Counter()
    for piece in found:
        taken[piece.source_no, piece["pass"], piece.key] += piece.n_words
    assert taken == want
    # Every slot lies in one shard, and the shards share the slots about evenly.
    shards = {(piece.source_no, piece.slot): piece.shard for piece in found}
    assert len(shards) == len({(piece.source_no, piece.slot, piece.shard) for piece in found})
    assert len(set(shards.values())) > 10 and max(Counter(shards.values()).values()) < len(shards) / 4


def test_own_columns_do_not_clash_in_the_mix(corpus):
    documents = corpus([prose(40, 71), prose(40, 72)]).withColumns({name: F.lit(1) for name in ("_key", "row_hash", "copy", "takes", "a.b")})
    mixed = mixing.mixed_documents(documents, block_words=16)
    assert mixed.columns == documents.columns and mixed.count() == 2


def test_own_columns_do_not_clash_in_the_judgement(spark, corpus):
    documents = corpus([prose(40, 73), None]).withColumns({name: F.lit("own") for name in ("_host", "host", "site_share", "keep", "a.b")})
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    judged = quality.judge_documents(documents, labels, F.col("quality") == 1)
    assert [(r["_host"], r["host"], r["a.b"]) for r in judged.collect()] == [("own",) * 3] * 2
    assert judged.where("keep or not keep").count() == 2


def test_frequent_pieces_are_taken_by_frequency(spark):
    pieces = spark.createDataFrame([("a", 9), ("b", 5), ("c", 5), ("d", 2)], "piece string, occurrences long")
    found = [{r.piece for r in token_counts.most_frequent(pieces, limit).collect()} for limit in (0, 1, 2, 3, 9)]
    assert found == [set(), {"a"}, {"a"}, {"a", "b", "c"}, {"a", "b", "c", "d"}]


def test_rows_of_missing_and_shared_ids_stay_apart(spark, corpus):
    texts = [prose(60, 31), prose(60, 32), prose(60, 33), prose(60, 34), prose(60, 34), None]
    documents = corpus(texts).withColumn("doc_id", F.expr("if(doc_id < 2, null, 7L)"))
    placed, _ = mixing.mix_sources(documents, block_words=32)
    assert placed.count() == 6 and {r.source_size for r in placed.collect()} == {300}
    assert sorted(r.text for r in mixing.mixed_documents(documents, block_words=32).collect()) == sorted(texts[:5])
    tokenizer = Tokenizer.from_file(vocabulary())
    counts = token_counts.count_tokens(documents, vocabulary(), frequent_pieces=5).collect()
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert sorted(r.n_tokens for r in counts) == sorted(want)


def test_one_document_of_each_near_duplicate_group_stays(spark, corpus):
    texts = [prose(60, 41), prose(60, 41), prose(60, 42), prose(60, 43), prose(60, 44), prose(60, 44)]
    documents = corpus(texts).withColumn("doc_id", F.expr("case when doc_id < 2 then null when doc_id < 5 then 7L else 8L end"))
    kept = corpus_pipeline.keep_one_near_duplicate(spark, documents, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, texts[0]), (7, texts[2]), (7, texts[3]), (7, texts[4])])


def test_capped_targets_reshare_the_rest():
    assert mixing.target_sizes([10, 100, 0], [1, 1, 1]) == [30.0, 80.0, 0.0]
    size = np.full(50, 50)
    assert sorted(mixing.permuted(np.arange(50), size, np.full(50, 9))) == list(range(50))


def test_nearest_neighbours_recall_and_order(spark):
    random_vectors = np.random.default_rng(4).normal(size=(300, 16)).round(3)
    random_vectors[100:140] = random_vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table.where("vec_id % 20 = 0"), table, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, near in found.items():
        scores = (random_vectors * random_vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(300), -scores))[:10]) & set(near))
    assert len(found) == 15 and hits >= 0.9 * 150
    assert found[120][:10] == list(range(100, 110))


@pytest.mark.parametrize("few", [1024, 3])
def test_every_query_gets_all_its_neighbours(spark, few):
    vectors = np.random.default_rng(6).normal(size=(300, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 50
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v[:8].tolist()) for i, v in enumerate(vectors[20:35])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in neighbours.nearest(table, table, 20, few=few).collect())
    assert found == {**dict.fromkeys(range(300), 20), **dict.fromkeys(range(1000, 1015), 14)}


def test_quality_on_held_out_documents(spark, corpus):
    """Junk is made up of repeated capitals and signs."""
    junk = [" ".join(f"{w.upper()}!!" for w in prose(60, i).split()[:12] * 5) for i in range(80)]
    documents = corpus([prose(60, 500 + i) + "." for i in range(80)] + junk + [None, ""], ["a", "b", None] * 54)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 160, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge_documents(documents, labels, labels["quality"] == 1).where("keep").collect()}
    assert kept == set(range(80))


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        ("a/b/c/y.py", None), ("a/b/z.py", "text\nLicensed under the Apache License, Version 2.0.\nmore"), (None, "code"),
    ]
    rows = licences.find_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.inherited_from) for r in rows} == {
        "LICENSE": ("MIT", None), "a/x.py": ("MIT", ""), "a/b/LICENSE.txt": ("CC-BY-NC-4.0", None),
        "a/b/c/y.py": ("CC-BY-NC-4.0", "a/b"), "a/b/z.py": ("Apache-2.0", None), None: (None, None),
    }


def test_licences_by_identifier_title_and_wrapped_header(spark):
    gpl = "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version."
    files = [
        ("LICENSE", "MIT License"), ("a.c", "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */"), ("b.py", f"# This program is free software; you can redistribute it and/or modify\n{gpl}"),
        ("c.txt", f"{prose(80, 51)} licensed under the Apache License, Version 2.0. {prose(80, 52)}"), ("d.txt", "GNU Lesser General Public License version 2.1"),
        ("own/LICENSE", "All rights reserved. Ask before any use."), ("own/x.py", "code"), ("credits/NOTICE", "Thanks to all."), ("credits/x.py", "code"),
    ]
    rows = licences.find_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {
        "LICENSE": "MIT", "a.c": "GPL-2.0-only OR MIT", "b.py": "GPL-2.0", "c.txt": "Apache-2.0", "d.txt": "LGPL-2.1",
        "own/LICENSE": "unknown", "own/x.py": "unknown", "credits/NOTICE": "MIT", "credits/x.py": "MIT",
    }


def test_mentioned_licences_do_not_count(spark):
    files = [
        ("a.txt", "We do not use the GNU General Public License version 3 here"), ("b.txt", "This tool checks whether the MIT License applies"),
        ("c/LICENSE", "All rights reserved. See the MIT License for comparison."), ("c/x.py", "code"), ("d.txt", "It is not licensed under the MIT License."),
        ("e.txt", "The MIT License (MIT)\n\nCopyright"), ("f.txt", "    GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n"),
        ("g.txt", f"{prose(20, 61)} distributed under the terms of the MIT License {prose(20, 62)}"),
    ]
    rows = licences.find_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {
        "a.txt": None, "b.txt": None, "c/LICENSE": "unknown", "c/x.py": "unknown", "d.txt": None, "e.txt": "MIT", "f.txt": "GPL-3.0", "g.txt": "MIT",
    }
