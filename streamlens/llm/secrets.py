"""Secrets in texts: by pattern, and by formats learnt from labelled credentials.

Patterns find what is called a token or password, access keys and hexadecimal keys. Credentials of the
same make also stand where no such word is near. Their format is inferred: the labelled ones form a prefix
tree with counts, and states whose continuations don't differ statistically are merged, which leaves a
small probabilistic automaton for each kind. A candidate is a secret if one of them spells it in far fewer
bits than the automaton of ordinary long words does.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.storing import stored
from streamlens.llm.text_columns import text_columns

#: A word that announces a credential, and the credential.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
HEX_KEY = re.compile("[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
#: Kinds of spans, in the order in which equal starts are listed.
KINDS = ["assign", "access", "hex", "format"]

_RUN = re.compile("[A-Za-z0-9+/_.=-]{16,}")
_WORD = re.compile("[A-Za-z0-9+/_.=-]{8,}")
_SYMBOLS = 67  # characters of a run, and its end
_PARTS = 32  # of each sample
_LONGEST = 200  # longer credentials are not learnt from


class FormatAutomaton:
    """A probabilistic automaton inferred from strings by merging the states of their prefix tree.

    Two states are merged if the shares of strings that end there or go on with each character, there and
    in all states behind, differ by no more than chance allows at the given ``doubt`` (Hoeffding's bound).
    """

    def __init__(self, strings: Iterable[str], doubt: float = 0.05):
        self._next: list[dict[str, int]] = [{}]
        self._seen, self._ends = [0], [0]
        for string in strings:
            state = 0
            self._seen[0] += 1
            for char in string:
                if char not in self._next[state]:
                    self._next[state][char] = len(self._next)
                    self._next.append({})
                    self._seen.append(0)
                    self._ends.append(0)
                state = self._next[state][char]
                self._seen[state] += 1
            self._ends[state] += 1
        # How often each character followed; kept apart from the states, which are shared once merged.
        self._flow = [{c: self._seen[s] for c, s in after.items()} for after in self._next]
        self._margin = math.sqrt(math.log(2 / doubt) / 2)
        self._merge_all()

    def _merge_all(self) -> None:
        done, waiting = [0], [(0, c) for c in self._next[0]]
        while waiting:
            waiting.sort(key=lambda edge: -self._flow[edge[0]][edge[1]])
            state, char = waiting.pop(0)
            new = self._next[state][char]
            if new in done:
                continue
            same = next((old for old in done if self._alike(old, new)), None)
            if same is None:
                done.append(new)
                waiting += [(new, c) for c in self._next[new]]
                continue
            self._next[state][char] = same
            self._fold(same, new)
            settled = set(done)
            edges = {(s, c) for s in done for c, after in self._next[s].items() if after not in settled}
            waiting = sorted(edges)

    def _alike(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self._seen[a], self._seen[b]
            most = self._margin * (n**-0.5 + m**-0.5)
            if abs(self._ends[a] / n - self._ends[b] / m) > most:
                return False
            for char in self._flow[a].keys() | self._flow[b].keys():
                if abs(self._flow[a].get(char, 0) / n - self._flow[b].get(char, 0) / m) > most:
                    return False
                if char in self._next[a] and char in self._next[b] and self._next[a][char] != self._next[b][char]:
                    waiting.append((self._next[a][char], self._next[b][char]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a tree of states to those that it is merged with."""
        waiting = [(into, tree)]
        while waiting:
            a, b = waiting.pop()
            self._seen[a] += self._seen[b]
            self._ends[a] += self._ends[b]
            for char, state in self._next[b].items():
                self._flow[a][char] = self._flow[a].get(char, 0) + self._flow[b][char]
                if char in self._next[a]:
                    waiting.append((self._next[a][char], state))
                else:
                    self._next[a][char] = state

    def bits(self, string: str) -> float:
        """The code length of a string; what was never seen at a state costs most and leads back to the start."""
        state, total = 0, 0.0
        for char in string:
            total -= math.log2((self._flow[state].get(char, 0) + 0.5) / (self._seen[state] + 0.5 * _SYMBOLS))
            state = self._next[state].get(char, 0)
        return total - math.log2((self._ends[state] + 0.5) / (self._seen[state] + 0.5 * _SYMBOLS))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find in a text: start, number of the kind and end."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    for run in _RUN.finditer(text):  # keys of the other kinds are parts of such runs
        for kind, pattern in ((1, ACCESS_KEY), (2, HEX_KEY)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, *run.span())]
    return sorted(found)


def _scan(text: str | None) -> tuple:
    """Known spans, labelled credentials, other runs and a long word of a text."""
    text = text or ""
    spans, labelled = known_spans(text), []
    for start, kind, end in spans:
        value = ASSIGNED.match(text, start)[2] if kind == 0 else text[start:end]
        if len(value) <= _LONGEST:
            labelled.append({"kind": KINDS[kind], "value": value})

    starts, reach = [s[0] for s in spans], list(accumulate((s[2] for s in spans), max))

    def free(match: re.Match) -> bool:
        before = bisect_left(starts, match.end())
        return not before or reach[before - 1] <= match.start()

    runs = [{"start": m.start(), "value": m[0].rstrip(".=-")} for m in _RUN.finditer(text) if free(m)]
    word = next((m[0].rstrip(".=-") for m in _WORD.finditer(text) if free(m)), None)
    listed = [{"start": start, "kind": kind, "end": end} for start, kind, end in spans]
    return listed, labelled, runs, word and word[:_LONGEST]


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _learnt(scanned: DataFrame, most: int) -> dict[str, FormatAutomaton]:
    """The automata of ordinary words and of each kind, from up to ``most`` strings of each."""
    labelled = scanned.select(F.explode("labelled").alias("x")).select("x.kind", "x.value").distinct()
    words = scanned.filter("word IS NOT NULL").select(F.lit("").alias("kind"), F.col("word").alias("value"), "id")
    samples = labelled.select("*", F.xxhash64("value").alias("key")).union(
        words.select("kind", "value", F.xxhash64("id", "value").alias("key"))
    )
    # Ranked in parts, so that no task has all words.
    place = F.row_number().over(Window.partitionBy("kind", F.pmod("key", F.lit(_PARTS))).orderBy("key", "value"))
    chosen = samples.withColumn("place", place).filter(F.col("place") <= -(-most // _PARTS))
    strings: dict[str, list[str]] = {}
    for row in chosen.orderBy("kind", "key", "value").collect():
        strings.setdefault(row["kind"], []).append(row["value"])
    return {kind: FormatAutomaton(own) for kind, own in strings.items()}


def secret_scan(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_learnt: int = 1000, margin: float = 1.0
) -> DataFrame:
    """The secrets in each whole text.

    Formats are learnt from what the patterns label, about ``most_learnt`` credentials of each kind at most, and
    from as many ordinary words. A run of 16 or more characters that no pattern covers is a secret too if its
    format saves ``margin`` bits a character. A missing text counts as empty; repeated rows get equal results.

    Returns the id, ``n_assign``, ``n_access`` and ``n_hex`` (spans of the patterns), ``base_sha256`` (of these
    spans as ``kind:start:end``, by start, joined by commas) and ``spans`` (all, written likewise; those found
    by their format are of kind ``format``). Places are code points, ends exclusive.
    """
    span = "array<struct<start: long, kind: int, end: long>>"
    strings = "array<struct<kind: string, value: string>>"
    schema = f"known {span}, labelled {strings}, runs array<struct<start: long, value: string>>, word string"
    scanned = stored(text_columns(rows, id_col, text_col, schema, lambda: _scan).withColumnRenamed(id_col, "id"), "runs")
    automata = _learnt(scanned, most_learnt)
    ordinary = automata.pop("", None)
    formats = list(automata.values())

    def is_secret(run: str) -> bool:
        return len(run) >= 16 and any(ordinary.bits(run) - f.bits(run) >= margin * len(run) for f in formats)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def found(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for known, runs in batches:
            made = []
            for own, others in zip(known, runs, strict=True):
                spans = [(s["start"], s["kind"], s["end"]) for s in own]
                base = _listed(spans)
                more = [(r["start"], 3, r["start"] + len(r["value"])) for r in others if ordinary and is_secret(r["value"])]
                counts = [sum(kind == k for _, kind, _ in spans) for k in range(3)]
                digest = hashlib.sha256(base.encode()).hexdigest()
                made.append((*counts, digest, _listed(sorted(spans + more)) if more else base))
            yield pd.DataFrame(made, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scanned.select(F.col("id").alias(id_col), found("known", "runs").alias("found")).select(id_col, "found.*")
