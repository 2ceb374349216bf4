"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vatstream.llm import (decontamination, exact_dedup, language, licences, mixing, near_duplicates, packing, shards,
                           toxicity, warc)
from vatstream.llm.text import text_blocks
from vatstream.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, size string, bucket int"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _prose(rng: random.Random, n: int, stems: str = "ab cd ef gh ij kl mn op") -> str:
    parts = stems.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Prose, exact and near copies, repeated rows, nulls, odd white space and one long text."""
    rng = random.Random(4)
    texts = [_prose(rng, rng.randint(1, 120)) for _ in range(60)]
    for text in texts[:20]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "Changed"
        texts += [text.upper(), " ".join(words), "\t" + text.replace(" ", "\n", 2) + " "]
    texts += [None, "", " \n", "É Ñ", "é Ñ", "x", "X", "1 2 3", texts[0], texts[0], _prose(rng, 30_000)]
    made = [(i, t, "en" if i % 2 else None, [None, "b", "a", "ß"][i % 4], 0, "p", "s", 1) for i, t in enumerate(texts)]
    return [*made, made[3], made[3], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    path = new_work_dir(spark, "test-documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_equal_grouping_by_text(docs, rows, empty):
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault((row[1] or "").translate(LOWER), []).append(row[0])
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_shards_hold_every_row_once_and_differ_by_one_row(docs, rows, empty):
    got = shards.shuffle_into_shards(docs, shards=7, bucket_bytes=20_000).collect()
    assert sorted((tuple(r.record) for r in got), key=str) == sorted(rows, key=str)
    slots: dict[int, list[int]] = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shards.shuffle_into_shards(docs, shards=7, bucket_bytes=20_000).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert shards.shuffle_into_shards(empty).count() == 0


def _targets(sizes: dict, share: float, limit: float) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= limit * sizes[s]}
        for s in full or free:
            target[s] = limit * sizes[s] if full else weight[s] * level
            left -= target[s]
        free -= full or free
    return target


def test_mix_meets_the_targets_of_every_source(docs, rows, empty):
    sizes: dict = {}
    for row in rows:
        sizes[row[3]] = sizes.get(row[3], 0) + len(SPACED.findall(row[1] or ""))
    target = _targets(sizes, 1.5, 2.0)
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    taken: dict = {}
    for r in got:
        assert r.size == len(SPACED.findall(r.record.text or "")) and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[r.record.source])
        taken[r.record.source] = taken.get(r.record.source, 0) + r.taken
    assert len(got) == len(rows)
    for source, words in taken.items():
        assert abs(words - target[source]) <= 4
    applied = mixing.apply_mix(mixed)
    assert applied.columns == docs.columns
    assert sum(len(SPACED.findall(r.text)) for r in applied.collect()) == sum(taken.values())
    assert mixing.mix_sources(empty).count() == 0


def test_every_source_comes_near_its_target_whatever_the_sizes(spark):
    rng = random.Random(8)
    for sizes in [[570, 300, 70, 560, 150, 440], *([rng.randint(1, 900) for _ in range(7)] for _ in range(3))]:
        rows = [(i * 1000 + n, "w " * min(10, size - 10 * n), "en", f"s{i}", 0, "", "", 0)
                for i, size in enumerate(sizes) for n in range(-(-size // 10))]
        mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))
        got = mixed.groupBy("record.source").agg(F.sum("taken").alias("taken"), F.min("target").alias("target")).collect()
        target = _targets({f"s{i}": size for i, size in enumerate(sizes)}, 1.5, 2.0)
        for r in got:
            assert r.target == pytest.approx(target[r.source]) and abs(r.taken - r.target) <= 4, (sizes, r)


def _shingles(text: str | None) -> frozenset:
    words = SPACED.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_comparing_all_pairs(docs, rows, empty):
    sets, group = [_shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in group}
    want = [(r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group)]
    got = [tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_item_windows_equal_a_search_at_every_word(spark, docs, rows, empty):
    words = lambda text: ALPHANUMERIC.findall((text or "").translate(LOWER))
    long = words(rows[0][1]) + words(max((r[1] or "" for r in rows), key=len))[:40]
    texts = [(1, " ".join(long[-30:])), (2, "Changed"), (3, None), (10, "; ".join(long[-14:]).upper()), (10, "x"),
             (4, "never anywhere " * 9), (5, "É!"), (6, "--")]
    items = spark.createDataFrame(texts, "item_id long, text string")
    want = []
    for row in rows:
        own, hit, found = words(row[1]), set(), set()
        for item, text in texts:
            w = words(text)
            n = min(13, len(w))
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        want.append((row[0], len(own), len(hit), sorted(found)))
    got = [tuple(r) for r in decontamination.find_items(docs, items).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(w[2] for w in want)
    assert decontamination.find_items(empty, items).count() == 0
    assert {r.n_hit for r in decontamination.find_items(docs, items.limit(0)).collect()} == {0}


def test_archives_give_back_every_page(spark):
    pages = [(3, "http://a/ b?q=é", "<p>same</p>", "x"), (1, "http://a/\r\nWARC-Type: x", "<p>same</p>", "x"), (2, None, None, "x"),
             (5, "u", "", "x"), (6, "u", "é" * 50_000, "x"), (7, "u", "\r\n\r\nWARC/1.1", "x"), (None, "u", "alone", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, path string")
    index = warc.write_archives(table, new_work_dir(spark, "test-archives"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(pages)
    first = {None: None, 3: 1, 5: 2}
    for page, _, html, _ in pages:
        payload = (html or "").encode()
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[page].payload_bytes, got[page].refers_to) == (len(payload), first.get(page))
        assert got[page].payload == (None if first.get(page) else payload)
    some = warc.read_records(index.filter("page_id in (1, 7)")).collect()
    assert sorted(r.page_id for r in some) == [1, 7]
    assert warc.read_records(warc.write_archives(table.limit(0), new_work_dir(spark, "test-archives"))).count() == 0


def test_packed_rows_give_back_every_document(docs, rows, empty):
    path = packing.default_vocabulary()
    ranks = packing.read_ranks(path)
    tokens, end = {v: k for k, v in ranks.items()}, len(ranks)
    packed = packing.pack_tokens(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), path, row_tokens=256).collect()
    found: dict = {}
    for row in packed:
        ids = np.frombuffer(row.input_ids, dtype="<u2")
        assert len(ids) == 256 and row.cu_seqlens[-1] == row.n_tokens and row.position_resets == row.cu_seqlens[:-1]
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            found.setdefault(doc, []).append((at, ids[a:b].tolist()))
    texts = {}
    for doc, parts in found.items():
        ids = [i for _, part in sorted(parts) for i in part]
        assert ids.pop() == end
        texts[doc] = b"".join(tokens[i] for i in ids).decode()
    assert texts == {r[0]: r[1] or "" for r in rows if r[0] is not None}
    assert sum(r.n_tokens for r in packed) > 0.95 * 256 * (len(packed) - 4)
    assert packing.pack_tokens(empty, path).count() == 0


def test_best_fit_picks_the_tightest_row():
    sizes = np.random.default_rng(1).integers(1, 101, 400)
    free: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        fits = [i for i, f in enumerate(free) if f >= size]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= size
        else:
            free.append(100 - size)
    packed = packing.best_fit_decreasing(sizes, 100)
    assert sorted(100 - int(sizes[r].sum()) for r in packed) == sorted(free)


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(2)
    stems = {"aa": "the and ing tion er", "bb": "ung sch keit ein der", "cc": "eau ment que les é"}
    made = [(i, _prose(rng, 30, stems[lang]), lang) for i in range(300) for lang in [list(stems)[i % 3]]]
    model = language.fit_languages(spark.createDataFrame(made[:200], "doc_id long, text string, lang string"))
    odd = [(1000, None, None), (1001, "12 !?", None), (1002, "", None), (1003, "漢字", None)]
    test = spark.createDataFrame(made[200:] + odd, "lang_pred long, text string, score string")
    got = {r.record.lang_pred: r for r in language.identify_languages(test, model).collect()}
    assert all(got[i].lang_pred == lang and 0 < got[i].score <= 1 for i, _, lang in made[200:])
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred in stems
    assert language.identify_languages(empty, language.fit_languages(empty)).count() == 0


def test_texts_unlike_all_labelled_ones_are_dropped(spark):
    """The encoded data and the texts of the two known languages and the third are made up."""
    rng = random.Random(5)
    stems = {"aa": "the and ing tion er", "bb": "ung sch keit ein der"}
    made = [(i, _prose(rng, 5 + i, stems[lang]), lang) for i in range(200) for lang in [list(stems)[i % 2]]]
    odd = [(900, base64.b64encode(rng.randbytes(600)).decode(), None), (901, _prose(rng, 80, "lju bov zdra vom"), None)]
    table = spark.createDataFrame(made + odd, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    assert kept == set(range(200))


def test_unseen_forms_of_insults_are_found(spark, empty):
    """The insults and the texts around them are made up."""
    rng = random.Random(3)
    forms = [stem + end for stem in ("grumblox", "snarfik") for end in ("", "s", "er", "ing", "y", "o", "ette", "ish")]
    texts, labels = [], []
    for i in range(600):
        words = _prose(rng, 60).split(" ")
        if i % 3 == 0:
            words[rng.randrange(60)] = rng.choice(forms[:-2] if i < 450 else forms[-2:]).capitalize()
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.fit_toxicity(pa.array(texts[:450]), np.array(labels[:450]))
    made = [(i, t) for i, t in enumerate(texts[450:])] + [(900, None), (901, "")]
    got = {r.record.doc_id: r.score for r in
           toxicity.score_toxicity(spark.createDataFrame(made, "doc_id long, text string"), model).collect()}
    right = sum((got[i] >= toxicity.THRESHOLD) == (y == 1) for i, y in enumerate(labels[450:]))
    assert right >= 0.95 * 150 and got[900] == got[901] == 0
    assert toxicity.fit_toxicity(pa.array([], pa.string()), np.array([])).slope == 0


def test_several_mildly_toxic_words_add_up():
    """The texts are made up: clean ones may have one word of a kind, toxic ones have four."""
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(900):
        words = _prose(rng, 60).split(" ")
        for at in rng.sample(range(60), (4, 1, 0)[i % 3]):
            words[at] = "vexil" + rng.choice(["ta", "ro", "mu", "ne", "sy", "ga"])
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.fit_toxicity(pa.array(texts[:600]), np.array(labels[:600]))
    found = np.concatenate([model.probability(block) for _, _, block in
                            text_blocks(pa.array(texts[600:]), toxicity.ALPHANUMERIC)]) >= toxicity.THRESHOLD
    assert (found == np.array(labels[600:])).mean() >= 0.95


def test_copies_of_a_text_teach_languages_once(spark):
    """The texts are made up. Most rows are copies of one, which must not crowd out the others."""
    rng = random.Random(9)
    other = [(_prose(rng, 30, stems), lang) for lang, stems in (("x", "ab cd ef gh"), ("y", "ij kl mn op")) for _ in range(80)]
    table = spark.createDataFrame([("qu rs tu vw", "x")] * 4000 + other, "text string, lang string")
    model = language.fit_languages(table, sample_rows=400)
    tested = spark.createDataFrame(other, "text string, lang string")
    got = language.identify_languages(tested, model).select("record.lang", "lang_pred").collect()
    assert len(got) == 160 and all(r.lang == r.lang_pred for r in got)


def test_licence_notices_are_found_and_prose_is_not(spark, docs):
    """The texts around the notices are made up."""
    model = licences.fit_licences(docs)
    notices = [(i, f"ab cd ef\n{text}\ngh ij", name) for i, (name, text) in enumerate(
        (name, text) for name, texts in licences.NOTICES.items() for text in texts)]
    table = spark.createDataFrame([*notices, (90, None, ""), (91, "", ""), (92, "Released under a custom license.", "")],
                                  "doc_id long, text string, family string")
    got = {(r.doc_id, r.paragraph): r.family for r in licences.find_licences(table, model).collect()}
    assert got == {(i, 1): name for i, _, name in notices} | {(92, 0): "unknown"}
    assert licences.find_licences(docs, model).count() == 0


def test_short_licence_notices_are_found(spark, docs):
    """The documents are made up; some of those learned from have the notices, too."""
    short = {"All rights reserved.": "unknown", "CC BY-SA 4.0": "cc", "MPL 2.0": "mpl", "Available under LGPL 2.1": "gpl",
             "This file is under GPLv3.": "gpl"}
    table = spark.createDataFrame([(i, f"ab cd ef\n{text}") for i, text in enumerate(short)], "doc_id long, text string")
    model = licences.fit_licences(docs.select("doc_id", "text").union(table))
    got = {(r.doc_id, r.paragraph): r.family for r in licences.find_licences(table, model).collect()}
    assert got == {(i, 1): family for i, family in enumerate(short.values())}


def test_notices_far_from_every_wording_are_unknown_licences(spark, docs):
    """The documents are made up."""
    texts = {"SPDX-License-Identifier: GPL-3.0-or-later": "gpl", "SPDX-License-Identifier: Vendor-1.0": "unknown",
             "License: see vendor": "unknown"}
    table = spark.createDataFrame([(i, f"ab cd ef\n{text}") for i, text in enumerate(texts)], "doc_id long, text string")
    model = licences.fit_licences(docs)
    got = {(r.doc_id, r.paragraph): r.family for r in licences.find_licences(table, model).collect()}
    assert got == {(i, 1): family for i, family in enumerate(texts.values())}
    assert 0 < model.surely < 1


def test_wrapped_licence_notices_are_judged_as_a_whole(spark, docs):
    """The texts around the notices are made up."""
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General"
           " Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n"
           "(at your option) any later version.")
    table = spark.createDataFrame([(1, f"ab cd ef\n{gpl}\ngh ij"), (1, "MPL 2.0\nCC BY 4.0")], "doc_id long, text string")
    got = licences.find_licences(table, licences.fit_licences(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(1, 0, "mpl"), (1, 1, "cc"), (1, 1, "gpl")]


def test_held_out_fold_follows_the_checksum(spark):
    ids = spark.range(50).select("id", language.held_out(F.col("id"), 4, 2).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in ids)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, docs, rows):
    folder = new_work_dir(spark, "test-corpus")
    benchmark = " ".join(ALPHANUMERIC.findall(rows[5][1])[:20])
    docs.filter("doc_id is not null").write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    kept = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        path = new_work_dir(spark, "test-stage")
        stage(spark, kept, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns, name
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 5 not in ids and 0 in ids


def test_rows_are_dropped_by_their_own_text(spark):
    """The documents are made up; some share a doc_id, some have none."""
    rng = random.Random(6)
    a, b, c, item = (_prose(rng, 40) for _ in range(4))
    table = spark.createDataFrame([(1, a), (1, b), (2, a), (None, a), (None, c), (3, item), (3, c + " end"), (None, item)],
                                  "doc_id long, text string")
    folder = new_work_dir(spark, "test-corpus")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    once = corpus_pipeline.keep_one_near_duplicate(spark, table, folder)
    assert sorted(map(tuple, once.collect())) == sorted([(1, a), (1, b), (3, item), (3, c + " end")])
    clean = corpus_pipeline.drop_contaminated(spark, table, folder)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(
        map(str, [(1, a), (1, b), (2, a), (None, a), (None, c), (3, c + " end")]))
