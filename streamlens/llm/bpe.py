"""Byte-pair encoding with certain cuts.

Two neighbouring symbols that no vocabulary token holds side by side can never be merged across, so
a word may be cut there before any merging. The fragments are encoded on their own and their ids
concatenated. This bounds the work on long words, and fragments repeat more often than words, so
most come from a cache.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: lower case, words by pattern,
bytes shown as letters, ``</w>`` after a word's last symbol.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
import weakref
from copy import copy
from functools import lru_cache
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame

from streamlens.llm.text_columns import text_columns

#: Unicode white space; other control characters count as symbols.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_GAPS = re.compile(f"[{_SPACE}]+")
_CACHED = 30_000_000  # bytes of cached results, about
_SHORT, _NEVER = 100, 1 << 60


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class _Cache(dict):
    """Results by key; emptied when full, so its memory is bounded."""

    def __init__(self, make):
        super().__init__()
        self._make, self._size = make, 0

    def __missing__(self, key):
        if self._size >= _CACHED:
            self.clear()
            self._size = 0
        self[key] = made = self._make(key)
        self._size += 200 + 2 * len(made)  # the key is about as long as its ids
        return made


class WordEndBpe:
    """Encodes texts to ids and decodes ids to token strings."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model, self._end = spec["model"], spec["model"]["end_of_word_suffix"]
        self._ids: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self._joined = {pair for token in self._ids for pair in pairwise(token.removesuffix(self._end))}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self._marks = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        all_ids = self._ids | added
        self._tokens = np.full(max(all_ids.values()) + 1, "", object)
        self._tokens[list(all_ids.values())] = list(all_ids)
        self._letters = byte_letters()
        self._packed = {t: np.uint32(i).tobytes() for t, i in self._ids.items()}
        self._start_caches()

    def _start_caches(self) -> None:
        own = weakref.proxy(self)  # so that the caches go when the encoder does
        self._fragments = _Cache(lambda fragment: own._encode_fragment(fragment))
        self._chunks = _Cache(lambda chunk: own._encode_chunk(chunk))

    def for_task(self) -> WordEndBpe:
        """An encoder with the same tables and caches of its own."""
        made = copy(self)
        made._start_caches()
        return made

    def _encode_fragment(self, fragment: tuple[str, bool]) -> bytes:
        """Ids of a fragment; the flag says that the word ends here."""
        text, ends = fragment
        parts = list(text)
        if ends:
            parts[-1] += self._end
        merged = (self._merge if len(parts) <= _SHORT else self._merge_long)(parts)
        return b"".join(map(self._packed.__getitem__, merged))

    def _merge(self, parts: list[str]) -> list[str]:
        """Join the neighbours of lowest rank, leftmost first, until none is left."""
        rank = self._ranks.get
        ranks = [rank(pair, _NEVER) for pair in pairwise(parts)]
        while ranks and (best := min(ranks)) != _NEVER:
            k = ranks.index(best)
            parts[k] += parts.pop(k + 1)
            del ranks[k]
            if k:
                ranks[k - 1] = rank((parts[k - 1], parts[k]), _NEVER)
            if k < len(ranks):
                ranks[k] = rank((parts[k], parts[k + 1]), _NEVER)
        return parts

    def _merge_long(self, parts: list[str | None]) -> list[str]:
        """The same with a heap and links, whose time grows little faster than the length."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(self._ranks[p], k, p) for k, p in enumerate(pairwise(parts)) if p in self._ranks]
        heapq.heapify(waiting)
        while waiting:
            _, k, pair = heapq.heappop(waiting)
            right = after[k]
            if parts[k] != pair[0] or right >= len(parts) or parts[right] != pair[1]:
                continue  # one of the two has been merged meanwhile
            parts[k], parts[right], after[k] = pair[0] + pair[1], None, after[right]
            if after[k] < len(parts):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < len(parts):
                    new = (parts[left], parts[after[left]])
                    if new in self._ranks:
                        heapq.heappush(waiting, (self._ranks[new], left, new))
        return [p for p in parts if p is not None]

    def _show(self, word: str) -> str:
        """The bytes of a word as letters; printable ASCII stands for itself."""
        if word.isascii() and word.isprintable():
            return word
        return "".join(map(self._letters.__getitem__, word.encode("utf-8", "replace")))

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of what stands between white space: its words, cut where no token can cross."""
        found = []
        plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        for word in _PIECES.findall(plain.lower()):
            shown, at = self._show(word), 0
            if not self._joined.issuperset(pairwise(shown)):
                for k, pair in enumerate(pairwise(shown), 1):
                    if pair not in self._joined:
                        found.append(self._fragments[shown[at:k], False])
                        at = k
            found.append(self._fragments[shown[at:], True])
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        found, at = [], 0
        for mark in [*self._marks.finditer(text), None]:
            found += map(self._chunks.__getitem__, _GAPS.split(text[at : mark.start() if mark else len(text)]))
            if mark:
                found.append(self._added[mark[0]])
                at = mark.end()
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The token strings of ids, with a space between them."""
        return " ".join(self._tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def _loaded(file: bytes) -> WordEndBpe:
    return WordEndBpe(file)


def bpe_round_trip(
    rows: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Encode each whole text and decode its ids again.

    ``vocabulary`` is the path of the tokenizer file; it is read once and sent to all tasks.
    Strings of added tokens inside a text become those tokens. A missing text counts as empty and
    has no ids; every row is encoded by itself, so repeated rows get equal results.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256``; ``with_ids`` adds ``ids``, those bytes themselves.
    """
    with open(vocabulary, "rb") as file:
        sent = rows.sparkSession.sparkContext.broadcast(file.read())

    def start():
        bpe = _loaded(sent.value).for_task()

        def coded(text: str | None) -> tuple:
            ids = bpe.encode(text or "")
            decoded = bpe.decode(ids).encode()
            digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()
            return (len(ids) // 4, *digests, *([ids] if with_ids else []))

        return coded

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return text_columns(rows, id_col, text_col, schema, start)
