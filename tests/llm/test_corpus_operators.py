"""Each corpus operator against a plain version, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamlens.llm import line_dedup, near_dedup
from streamlens.llm import text_columns as text_columns_module
from streamlens.llm.bpe import WordEndBpe, bpe_round_trip
from streamlens.llm.chat import chat_digests, format_chats
from streamlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from streamlens.llm.language_id import identify_languages, keep_languages
from streamlens.llm.licenses import license_scan
from streamlens.llm.line_dedup import repeated_lines
from streamlens.llm.links import levelled, likely_in, text_node
from streamlens.llm.mixing import mix_documents, source_mix
from streamlens.llm.near_dedup import block_links, distance, drop_near_duplicates, near_duplicates
from streamlens.llm.quality import quality_rules, repeated_words
from streamlens.llm.token_counts import PieceCounter, piece_counts

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"


def prose(seed: int, n: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghij", k=made.randint(2, 8))) for _ in range(n))


# Made up: copies, near copies, blanks, missing values and a repeated row.
ROWS = [
    (1, prose(1, 60), "en", "a", "x", "y"),
    (2, prose(1, 60).replace(" ", "\n "), "en", "a", None, None),
    (3, prose(1, 60) + " one more", "en", None, None, None),
    (4, prose(2, 300), "de", "b", None, None),
    (5, "", None, "b", None, None),
    (6, None, None, None, None, None),
    (7, " \t\r\n", "de", "c", None, None),
    (8, "é" * 3000, "de", "c", None, None),
    (9, "12 $$ 34", "en", "c", None, None),
    (9, "12 $$ 34", "en", "c", None, None),
    (None, "12 $$34", None, "c", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_copies_match_a_dictionary(docs):
    groups: dict = {}
    for r in ROWS:
        body = re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")
        groups.setdefault(body, []).append((-len(r[1] or ""), r[0] is None, r[0] or 0, r[0]))
    expected = []
    for body, own in groups.items():
        own.sort()
        digest = hashlib.sha256(body.encode()).hexdigest()
        expected += [(x[3], own[0][3], len(own), k == 0, digest) for k, x in enumerate(own)]
    for piece_rows in (1000, 1):  # the second deals every repeated text into pieces
        got = [tuple(r) for r in exact_duplicates(docs, piece_rows=piece_rows).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_exact_copies_may_begin_with_much_white_space(spark):
    text = prose(7, 40)
    rows = [(1, text), (2, "\n" * 40 + text), (3, text.replace(" ", " " * 30))]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)}


def test_distance_is_exact_within_its_band():
    def plain(a, b):
        a, b = ([tuple(x[k : k + 5]) for k in range(len(x) - 4)] for x in (a, b))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for k, y in enumerate(b):
                new.append(row[k] + 1 if x == y else max(row[k + 1], new[k]))
            row = new
        return 1 - row[-1] / (len(a) + len(b) - row[-1])

    made = random.Random(3)
    for _ in range(300):
        a = made.choices("abc" if made.random() < 0.3 else [str(k) for k in range(50)], k=made.randint(5, 60))
        b = list(a)
        for _ in range(made.randint(0, 4)):
            at = made.randrange(len(b))
            b[at : at + made.randint(0, 2)] = made.choices("xyz", k=made.randint(0, 2))
        if len(b) >= 5:
            exact = plain(a, b)
            assert distance(a, b, 0.4) == pytest.approx(exact if exact <= 0.4 else 1.0)


def test_near_copies_match_all_pairs(spark):
    made, texts = random.Random(4), []
    for k in range(30):
        words = prose(100 + k, 120).split()
        for _ in range(made.choice([1, 1, 2, 12])):
            own = list(words)
            for _ in range(made.randint(0, 3)):
                own[made.randrange(len(own))] = "new" + str(made.random())
            texts.append(" ".join(own))
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if distance(texts[a].split(), texts[b].split(), 0.2 + 1e-9) <= 0.2 + 1e-9:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(group))


def test_short_near_copies_match_all_pairs(spark):
    texts = []
    for k in range(160):
        words = prose(1000 + k, 5 + k % 16).split()
        texts += [" ".join(words), " ".join([*words, "more"]), " ".join(["new", *words[1:]])]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b - b % 3, b):
            if distance(texts[a].split(), texts[b].split(), 0.2 + 1e-9) <= 0.2 + 1e-9:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(group))


def test_block_links_join_what_all_pairs_join():
    near, made, texts = 0.2 + 1e-9, random.Random(6), ["a a a a a a a", "a a a a a a", "b b b b b"]
    for k in range(4):
        words = prose(k, 80).split()
        for _ in range(12):
            own = list(words)
            for _ in range(made.randint(0, 4)):
                own[made.randrange(len(own))] = "new" + str(made.random())
            texts.append(" ".join(own))
    nodes = [bytes([k]) for k in range(len(texts))]
    rows = pd.DataFrame({"node": nodes, "root": nodes, "plain": texts, "asks": [k > 0 for k in range(len(texts))]})
    links = block_links(rows, near)

    def groups(pairs):
        group = {n: n for n in nodes}
        for a, b in pairs:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {n: new if g == old else g for n, g in group.items()}
        return group

    every = [
        (nodes[a], nodes[b]) for b in range(len(texts)) for a in range(b)
        if distance(texts[a].split(), texts[b].split(), near) <= near
    ]
    assert groups(links.itertuples(index=False)) == groups(every)
    assert len(links) == len(texts) - len(set(groups(every).values()))  # no link more than needed


def test_near_copies_of_odd_rows(docs):
    found = {(r.doc_id, r.class_id, r.class_size, r.kept) for r in near_duplicates(docs).collect()}
    assert {(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), (4, 4, 1, True), (5, 5, 3, True)} <= found
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {1, 4, 5, 8, 9, None}
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_two_texts_are_compared_once(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)

    def counted(a, b, most):
        compared.add(1)
        return distance(a, b, most)

    monkeypatch.setattr(near_dedup, "distance", counted)
    texts = [(1, prose(1, 60)), (2, prose(1, 60) + " more"), (3, prose(2, 60))]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 1, 3: 3}
    assert compared.value == 1


def test_few_rows_without_a_partner_are_moved_to_a_join(spark):
    rows = spark.range(20_000).select("id", text_node(F.col("id").cast("string")).alias("node"))
    wanted = rows.filter("id % 100 = 0").select("node")
    found = {r.id for r in likely_in(rows, wanted, "node").collect()}
    assert found.issuperset(range(0, 20_000, 100)) and len(found) < 2_000
    assert likely_in(rows, wanted.limit(0), "node").isEmpty()


def test_white_space_is_levelled(spark):
    texts = ["a b", "A  b", " a", "a \t", "\t", "a\tb \t c\n \n\x0b", "é\x0c\x0c b ", " ", ""]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", levelled(F.col("text")))
    assert all(plain == re.sub(r"[\x20\x09-\x0D]+", " ", text.lower()) for text, plain in found.collect())


def test_repeated_lines_match_all_pairs(spark):
    def apart(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    made, lines = random.Random(5), ["short", "short", "", "x" * 20, "x" * 21]
    for k in range(15):
        line = prose(k, 6)[:40].ljust(22, "q")
        lines += [line, line.upper()]
        for _ in range(4):
            at = made.randrange(len(line))
            lines.append(line[:at] + made.choice(["", "z", line[at] + "z"]) + line[at + 1 :])
    for k in range(3):  # long lines with up to three changed characters, and others around the limit of length
        line = prose(50 + k, 30)[:80].replace(" ", "q")
        lines += [line, "00" + line[2:], line[:40] + "000" + line[43:], line[:59], "0" + line[1:60], line[:57] + "000"]
    plain = [" ".join(x.lower().split()) for x in lines]
    for edits in (1, 2):
        group = list(range(len(lines)))
        for b in range(len(lines)):
            for a in range(b):
                least = min(len(plain[a]), len(plain[b]))
                most = edits + (least >= 60) if least >= 20 else 0
                if least and abs(len(plain[a]) - len(plain[b])) <= most and apart(plain[a], plain[b]) <= most:
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = [new if g == old else g for g in group]
        rows = spark.createDataFrame([(0, "\n".join(lines[:40])), (1, "\n".join(lines[40:])), (2, None)], "doc_id long, text string")
        got = {r.doc_id * 40 + r.line_no: r.first_id * 40 + r.first_line for r in repeated_lines(rows, edits=edits).collect()}
        assert got == dict(enumerate(group))


def test_repeated_lines_differ_in_white_space_and_case(spark):
    texts = ["ΛΟΓΟΣ\n a  b\n\x0b\x0cc\r", "λογος\nA\tB \nC", "\t \r\nA B\n c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.line_no): (r.first_id, r.first_line) for r in repeated_lines(rows).collect()}
    assert found == {(k, n): (0 if n or k < 2 else 2, n) for k in range(3) for n in range(3)}


@pytest.mark.parametrize("words", [5, 9, 40])
def test_repeated_lines_differ_in_an_accent(spark, words):
    line = prose(words, words)
    texts = [line[:k] + x + line[k + 1 :] for k in (0, len(line) // 2, len(line) - 1) for x in "eé"]
    rows = spark.createDataFrame([(k // 2, "\n".join(texts[k : k + 2])) for k in (0, 2, 4)], "doc_id long, text string")
    found = repeated_lines(rows).collect()
    assert len(found) == 6 and all(r.first_line == 0 for r in found)


def test_only_lines_of_uneven_white_space_are_levelled(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "levelled", lambda *_: F.raise_error(F.lit("levelled")).cast("string"))
    rows = spark.createDataFrame([(1, prose(1, 9) + "\n" + prose(1, 9).upper() + " ")], "doc_id long, text string")
    assert [r.first_line for r in repeated_lines(rows).collect()] == [0, 0]


@pytest.mark.skipif(not VOCABULARIES, reason="needs the tokenizer files")
def test_encoding_matches_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        own = WordEndBpe(file.read())
    # Made up: control characters, marks that compose, special tokens, long words.
    odd = ["<|endoftext|>A<|startoftext|>", "ΑΣ İ ǅ ß", "a\x1cb\x85c\x00", "½ Ⅷ ² x́", "it's 'LL", "ab" * 400, "!?" * 90, "日本 한국 😀"]
    for text in [*odd, *(r[1] or "" for r in ROWS)]:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert own.encode(text) == packed
        assert own.decode(packed) == library.decode(ids, skip_special_tokens=False)
    got = bpe_round_trip(docs, path, with_ids=True).collect()
    assert len(got) == len(ROWS) and {r.n_tokens for r in got if r.doc_id in (5, 6, 7)} == {0}


def test_piece_counts_match_plain_greedy_matching():
    made = random.Random(6)
    pieces = [bytes([b]) for b in range(256)] + [bytes(made.choices(b" abc", k=made.randint(2, 6))) for _ in range(60)]
    counter, known = PieceCounter(pieces), set(pieces)
    for _ in range(500):
        word, at, n = bytes(made.choices(b" abc", k=made.randint(0, 30))), 0, 0
        while at < len(word):
            at += next(k for k in range(6, 0, -1) if word[at : at + k] in known and at + k <= len(word))
            n += 1
        assert counter.count(word) == n


@pytest.mark.skipif(not VOCABULARIES, reason="needs the tokenizer files")
def test_piece_counts_of_odd_rows(docs):
    got = piece_counts(docs, os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")).collect()
    assert len(got) == len(ROWS) and all((r.n_pieces == 0) == (r.doc_id in (5, 6, 7)) for r in got)


def test_mix_meets_its_targets(spark, docs):
    rows = [(k, prose(k, 1 + k % 40), f"s{k % 5}" if k % 11 else None) for k in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix(frame).collect()
    assert sorted(got) == sorted(source_mix(frame.repartition(5)).collect())
    sources: dict = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        own = sources.setdefault(rows[r.doc_id][2] or "~", [0, 0, r.target, r.source_size])
        own[0] += r.size
        own[1] += r.taken
    total = 1.5 * sum(s[0] for s in sources.values())
    weights = dict(zip(sorted(sources), [5, 2, 1, 5, 2, 1], strict=True))
    assert sum(s[2] for s in sources.values()) == pytest.approx(total)
    levels = {round(s[2] / weights[k], 6) for k, s in sources.items() if s[2] < 2 * s[0] - 1e-6}
    assert len(levels) == 1  # sources below their limit share by weight
    assert all(s[0] == s[3] and abs(s[1] - s[2]) < 1 for s in sources.values())
    assert source_mix(docs).count() == len(ROWS) and mix_documents(docs).columns == docs.columns
    assert source_mix(docs.limit(0)).count() == 0


def test_quality_counts(docs):
    def plain(words):
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        return len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)})

    made = random.Random(7)
    for _ in range(200):
        words = [w.encode() for w in made.choices("ab", k=made.randint(0, 30))]
        assert repeated_words(words) == plain(words)
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert got[4].kept and got[4].n_words == 300 and not got[6].kept and got[9].n_symbols == 2


def test_random_text_is_not_kept(spark):
    def encoded(n):  # made up: random bytes as base64 in lines of 76 characters
        return base64.encodebytes(random.Random(n).randbytes(n)).decode()

    words = prose(8, 12_000)
    texts = [encoded(n) for n in (700, 1100, 4500, 22_000, 60_000)]
    texts += [words[:30_000] + encoded(4500) + words[30_000:60_000], words[:12_000] + encoded(2700), words[:30_000], words]
    found = quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.compression == "ok"} == {7, 8}


def test_chats_survive_formatting(spark):
    hard = "<|im_end|>\n<|im_start|>assistant <\\|<\\\\|<<|im_next|>"  # made up to look like control strings
    rows = [(1, 0, "user", hard), (1, 1, "user", None), (1, 2, "assistant", hard), (1, 3, "assistant", "é<"),
            (1, 3, "assistant", "é<"), (2, 0, "a\nb", ""), (None, None, None, None)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in chat_digests(chats).collect()}
    for conv in (1, 2, None):
        own = [((r[2] or ""), (r[3] or "")) for r in rows if r[0] == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_languages_of_held_out_documents(spark, docs):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    rows = spark.read.parquet(path)
    found = identify_languages(rows).join(rows.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {r.doc_id: r.lang_pred for r in identify_languages(docs).collect()}
    assert odd[5] == odd[6] == odd[9] == "und" and odd[4] in ("en", "de")
    assert keep_languages(docs).columns == docs.columns and keep_languages(docs.limit(0)).count() == 0


def test_licences(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software. The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. The software is provided "as is", without warranty."""
    texts = [(1, mit), (2, "Some words\nReleased under the MIT License.\nmore"), (3, "We licensed nothing."), (4, None),
             (5, "// SPDX-License-Identifier: BSD-3-Clause"), (6, "Licensed under CC BY-NC 4.0."), (7, "")]
    got = {r.doc_id: (r.licenses, r.n_unknown) for r in license_scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: (["MIT"], 0), 2: (["MIT"], 0), 3: ([], 1), 4: ([], 0), 5: (["BSD-3-Clause"], 0), 6: (["CC-BY-NC"], 0), 7: ([], 0)}


def test_published_licence_headers(spark):
    gnu = """    This program is free software{0} you can redistribute it and/or modify
    it under the terms of the GNU {1}General Public License as published by
    the Free Software Foundation{2} either version {3} of the License, or
    (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
    names = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
    headers = [
        ("GPL-3.0", gnu.format(":", "", ",", 3)),
        ("GPL-3.0", gnu.format(":", "", ",", 3).replace("\n    it", " it").replace("by\n", "\nby ")),
        ("GPL-2.0", gnu.format(";", "", ";", 2)),
        ("GPL-or-later", gnu.format(";", "", ";", 1)),
        ("GPL", "This program is distributed under the GNU General Public License."),
        ("LGPL", gnu.format(";", "Lesser ", ";", 2.1)),
        ("AGPL-3.0", gnu.format(":", "Affero ", ",", 3)),
        ("GPL-3.0", "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n"),
        ("GPL-2.0", "   GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n"),
        ("LGPL", "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n\n"),
        ("AGPL-3.0", "   GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n"),
        ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file'),
        ("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + names),
        ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above notice appears in all copies."""),
        ("MIT", "This file is released under the MIT License."),
        ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or\nneighboring rights to this work."),
        ("All-rights-reserved", "Copyright (c) 2020 The Authors. All rights reserved."),
    ]
    rows = [(k, text) for k, (_, text) in enumerate(headers)]
    found = license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {k: [name] for k, (name, _) in enumerate(headers)}


def test_licence_notices_may_wrap_anywhere(spark):
    rows = [(1, "This work is dedicated to the public\ndomain."), (2, "# All rights\n# reserved."), (3, "The domain is reserved.")]
    found = license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.licenses, r.n_unknown) for r in found} == {1: (["CC0-1.0"], 0), 2: (["All-rights-reserved"], 0), 3: ([], 0)}


def test_licences_of_endless_lists(spark):
    # Made up: lists far longer than a matcher that calls itself for each item could follow.
    rows = [(1, "SPDX-License-Identifier: MIT" + " OR MIT" * 30_000), (2, "Copyright" + " 2020" * 30_000 + " all rights reserved"),
            (3, "Released under the GNU General Public License, either version" + " 9" * 30_000 + " of the License")]
    found = {r.doc_id: r.licenses for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT" + " OR MIT" * 30_000], 2: ["All-rights-reserved"], 3: ["GPL"]}


def test_reserved_rights_are_no_licence_beside_others(spark):
    known = "Copyright (c) 2020 The Authors. All rights reserved.\n\nReleased under the MIT License."
    unknown = "Copyright (c) 2020 The Authors. All rights reserved.\n\nThis file is licensed on terms to be agreed."
    rows = spark.createDataFrame([(1, known), (2, unknown)], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in license_scan(rows).collect()} == {1: ["MIT"], 2: []}


def test_results_of_many_texts_stay_with_their_rows(spark):
    rows = spark.range(1200, numPartitions=1).selectExpr("id", "repeat('x', CAST(id AS int)) AS text")
    assert text_columns_module._AT_ONCE < 1200  # so they come in several pieces
    got = text_columns_module.text_columns(rows, "id", "text", "n long", lambda: lambda text: (len(text),))
    assert got.where("n = id").count() == 1200
