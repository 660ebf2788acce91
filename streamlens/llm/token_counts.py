"""Counting greedy word pieces in linear time.

Greedy matching takes the longest vocabulary piece, then goes on after it. Done plainly, this reads
bytes again whenever a longer match fails. Here a trie of the pieces has a failure link at each
node: where to go on when the next byte has no branch, and how many pieces are complete by then.
Every byte is read once and only the number of pieces is kept, never the pieces.

A word is counted with a space before it, as byte-level vocabularies store the start of a word.
"""

from __future__ import annotations

import base64
from copy import copy
from functools import lru_cache

from pyspark.sql import DataFrame

from streamlens.llm.text_columns import text_columns

_CACHED = 30_000_000  # bytes of cached counts, about


class PieceCounter:
    """Counts the pieces of words. ``pieces`` must hold every single byte, so all words match."""

    def __init__(self, pieces: list[bytes]):
        self._next: list[dict[int, int]] = [{}]
        ends, depth = {0: False}, [0]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self._next[node]:
                    self._next[node][byte] = len(self._next)
                    self._next.append({})
                    depth.append(depth[node] + 1)
                    ends[len(depth) - 1] = False
                node = self._next[node][byte]
            ends[node] = True
        if not all(ends[self._next[0].get(b, 0)] for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self._link(ends)
        self._counts: dict[bytes, int] = {}
        self._size = 0

    def _link(self, ends: dict[int, bool]) -> None:
        """``_fail[v]``: the node for what remains of v's bytes after its first pieces are taken, and
        ``_popped[v]``: how many those are. Parents come before their children."""
        self._fail, self._popped = [0] * len(self._next), [0] * len(self._next)
        level = [0]
        while level:
            for parent in level:
                for byte, node in self._next[parent].items():
                    if ends[node]:
                        self._popped[node] = 1
                        continue
                    at, popped = self._fail[parent], self._popped[parent]
                    while byte not in self._next[at]:
                        popped += self._popped[at]
                        at = self._fail[at]
                    self._fail[node], self._popped[node] = self._next[at][byte], popped
            level = [child for parent in level for child in self._next[parent].values()]

    def count(self, word: bytes) -> int:
        """How many pieces greedy longest matching makes of ``word``."""
        branches, fail, popped = self._next, self._fail, self._popped
        node = total = 0
        for byte in word:
            while byte not in branches[node]:
                total += popped[node]
                node = fail[node]
            node = branches[node][byte]
        while node:
            total += popped[node]
            node = fail[node]
        return total

    def for_task(self) -> PieceCounter:
        """A counter with the same tables and a cache of its own, which goes when it does."""
        made = copy(self)
        made._counts, made._size = {}, 0
        return made

    def count_words(self, words: list[bytes]) -> int:
        counts, total = self._counts, 0
        for word in words:
            n = counts.get(word)
            if n is None:
                if self._size >= _CACHED:
                    counts.clear()
                    self._size = 0
                self._size += 150 + len(word)
                n = counts[word] = self.count(b" " + word)
            total += n
        return total


def rank_file_pieces(file: bytes) -> list[bytes]:
    """The pieces of a rank file: one in base64 on each line, before its rank."""
    return [base64.b64decode(line.split()[0]) for line in file.splitlines() if line.strip()]


@lru_cache(maxsize=2)
def _loaded(file: bytes) -> PieceCounter:
    return PieceCounter(rank_file_pieces(file))


def piece_counts(
    rows: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How many greedy word pieces each whole text has.

    ``vocabulary`` is the path of a rank file with every single byte; it is read once and sent to all
    tasks. Words are what ASCII white space separates. A missing or empty text has no words and no
    pieces. Repeated rows get equal results.

    Returns the id, ``n_words``, ``n_bytes`` (of the words) and ``n_pieces``.
    """
    with open(vocabulary, "rb") as file:
        sent = rows.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = _loaded(sent.value).for_task()

        def counted(text: str | None) -> tuple:
            words = (text or "").encode("utf-8", "replace").split()
            return len(words), sum(map(len, words)), counter.count_words(words)

        return counted

    return text_columns(rows, id_col, text_col, "n_words long, n_bytes long, n_pieces long", start)
