"""Source divergence, secrets and token alignment against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from streamlens.llm.secrets import FormatAutomaton, known_spans, secret_scan
from streamlens.llm.source_divergence import source_divergence
from streamlens.llm.token_alignment import align_tokens

SCHEMA = "doc_id long, text string, lang string, source string, id string, block string, n string"


def table(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)


# ---- source divergence ----


def plain_divergence(rows, least):
    texts, uses = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in found]
        uses[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    out = set()
    for lang, own in texts.items():
        kept = [t for t, n in own.items() if n >= least]
        groups = {s: c for (x, s), c in uses.items() if x == lang}

        def share(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        shares, usual = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o) for o, q in shares.items() if o != s]
            terms = [(usual[t] - p[t], t) for t in kept if groups[s][t] and p[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[: 50 if part == "term" else None]
                out |= {(lang, s, part, item, -v, k) for k, (v, item) in enumerate(ranked, 1)}
    return out


def test_divergence_matches_a_plain_version(spark):
    made = random.Random(5)
    words = ["".join(made.choices("abcdefgHIJ", k=made.randint(1, 4))) for _ in range(900)] + ["Äpfel", "äpfel", "日本"]
    weights = [1 / (k + 1) for k in range(len(words))]
    rows = [
        (k, made.choice([" ", ", 7"]).join(made.choices(words, weights, k=made.randint(0, 80))), made.choice(["en", "de", None]),
         made.choice(["a", "b", "b", "b", None, "Ä"]))
        for k in range(600)
    ]
    rows += [(1000, None, "fr", "a"), (1001, "rare", "fr", "b"), (1001, "rare", "fr", "b"), (None, "", "it", None)]
    for least in (1, 5, 30):
        got = [tuple(r) for r in source_divergence(table(spark, rows), least_texts=least).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain_divergence(rows, least)


def test_divergence_of_many_sources(spark):
    rows = [(k, f"w{'abcdef'[k % 6]} x{'abcdefg'[k % 7]} common", "en", f"s{k % 90}") for k in range(1800)]
    got = {tuple(r) for r in source_divergence(table(spark, rows)).collect()}
    assert got == plain_divergence(rows, 30)


def test_divergence_of_a_very_long_text(spark):
    rows = [(1, "ab Cd " * 600_000, "en", "a"), (2, "ab", "en", "b")]
    got = {tuple(r) for r in source_divergence(table(spark, rows), least_texts=1).collect()}
    assert got == plain_divergence(rows, 1)


# ---- secrets; all credentials here are made up ----


def key(made: random.Random, prefix: str = "zq_", size: int = 30) -> str:
    return prefix + "".join(made.choices(string.ascii_letters + string.digits, k=size))


def plain_spans(text):
    found = []
    named = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(named, text, re.IGNORECASE | re.ASCII):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, m.end()))
    for kind, pattern, least in ((1, r"AKIA[A-Z0-9]+", 18), (2, r"[0-9a-f]+", 16)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if m.end() - m.start() >= least]
    return sorted(found)


def test_patterns_match_their_plain_form():
    made = random.Random(3)
    parts = ["token", "=", '"', ": ", "API_KEY", "apikey", "AKIA", "0123456789abcdef", "deadbeef", "X", "é", " ", "\n",
             "passwd", "secreT'=", "abcdefghijkl", "ZZ9", "ſecret", "AKIAAKIA012345", "-", "."]
    for _ in range(3000):
        text = "".join(made.choices(parts, k=12))
        assert known_spans(text) == plain_spans(text), text


def test_formats_are_found_without_their_names(spark):
    made = random.Random(8)
    words = ["internationalisation", "telecommunications", "mail5.example.com", "well-documented-thing", "a/path/to/some.file",
             "Donaudampfschifffahrt", "responsibilities", "misunderstandings", "2024-01-01T00:00:00", "counterproductive"]

    def prose():
        return " ".join(made.choices(words, k=8))

    rows = [(k, f"{prose()} token = '{key(made)}' {prose()}", None, None) for k in range(120)]
    bare = [(k, f"{prose()} é {key(made)} {prose()}", None, None) for k in range(1000, 1060)]
    clean = [(k, prose(), None, None) for k in range(2000, 2300)]
    odd = [(1, None, None, None), (2, "", None, None), (2, "", None, None), (None, "AKIA" + "Q7" * 8, None, None)]
    found = secret_scan(table(spark, rows + bare + clean + odd)).collect()
    texts = {r[0]: r[1] or "" for r in rows + bare + clean + odd if r[0] != 1 and r[0] != 2} | {1: "", 2: ""}
    assert len(found) == len(rows + bare + clean + odd)
    caught = 0
    for r in found:
        if r.doc_id in (1, 2):
            assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256, r.spans) in (
                (0, 0, 0, hashlib.sha256(b"").hexdigest(), ""), (1, 0, 0, r.base_sha256, r.spans))
            continue
        spans = plain_spans(texts[r.doc_id])
        base = ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)]
        extra = [s for s in r.spans.split(",") if s.startswith("format:")]
        if r.doc_id and 1000 <= r.doc_id < 2000:
            at = texts[r.doc_id].index("zq_")
            caught += extra == [f"format:{at}:{at + 33}"]
        else:
            assert not extra
    assert caught >= 57


def test_secrets_of_an_empty_table(spark):
    assert secret_scan(table(spark, [])).collect() == []


def test_automaton_keeps_a_fixed_beginning():
    made = random.Random(1)
    format_ = FormatAutomaton([key(made) for _ in range(300)])
    assert format_.bits(key(made)) + 15 < format_.bits(key(made, prefix=""))  # of 33 and 30 characters
    assert len(set(map(str, format_._next))) < 10_000


# ---- token alignment ----


def plain_alignment(rows, folder):
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [x for x in range(256) if x not in shown]
    letters = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(others)}

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()

    texts, pairs = [], Counter()
    for _, text, *_ in rows:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        sides = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a], [b_bytes(i) for i in ids_b]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            texts.append(None)
            continue
        ends = []
        for side in sides:
            at, own = 0, []
            for token in side:
                at += len(token)
                own.append(at)
            ends.append(own)
        places = [{end: k for k, end in enumerate(own, 1)} for own in ends]
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            k, m = places[0][cut], places[1][cut]
            groups.append((ids_a[i:k], ids_b[j:m]))
            i, j = k, m
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        pairs.update(set(links))
        texts.append((len(ids_a), len(ids_b), groups, links))
    best = Counter()
    for (x, _), n in pairs.items():
        best[x] = max(best[x], n)
    for found in texts:
        if found is None:
            yield (0,) * 6 + ("",)
            continue
        n_a, n_b, groups, links = found
        spelt = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        counts = [pairs[link] for link in links]
        n_best = sum(n == best[x] for n, (x, _) in zip(counts, links, strict=True))
        yield n_a, n_b, len(groups), len(links), n_best, sum(counts), hashlib.sha256(spelt.encode()).hexdigest()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_alignment_matches_a_plain_version(spark):
    made = random.Random(2)
    parts = ["hello", " ", " ", "  ", "\n", "\t ", "日本語", "é", "é", "𐍈", "<|endoftext|>", "<s>", "Straßenbahn", "'s", "don't",
             "12345", "\x00", "\x1f", "\x85", "\xa0", "　", "naïve", ".", "…", "<0x41>", "👩‍👩‍👧", "unbelievably", "aaaaaaa", "\r\n", "_"]
    rows = [(k, "".join(made.choices(parts, k=made.randint(1, 25))), "", "") for k in range(400)]
    rows += [(1000, None, "", ""), (1001, "", "", ""), (1002, " ", "", ""), (1003, "a▁b c", "", ""), (1004, "é" * 3000, "", "")]
    rows += [rows[0], (None, "no id", "", ""), (1005, "word " * 40_000, "", "")]
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    found = align_tokens(table(spark, rows), *files).collect()
    expected = [(r[0], *x) for r, x in zip(rows, plain_alignment(rows, folder), strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert align_tokens(table(spark, []), *files).collect() == []
