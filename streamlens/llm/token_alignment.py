"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into tokens; wherever both cut at the same byte, a group of tokens ends that
covers the same bytes in either. The spans that the tokenizers report give the cuts: character offsets
from the byte-level one, byte spans from the piece model. Tokens that hold only a part of a character
have no span of their own there; their decoded bytes give the exact place.

Neither tokenizer ever joins across a single space between two other characters, so texts are cut there
first. They are worked off in blocks of bounded size, in which each distinct stretch between such spaces
is tokenized once, many of them at a time. How many texts link a pair of tokens is counted per block, then
over the whole corpus, and each block gets back the counts of its own pairs only.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.llm.bpe import byte_letters
from streamlens.llm.storing import stored

_CUT = re.compile(r"(?<=\S) (?=\S)")
_BLOCK = 40_000_000  # characters of text in a block
_AT_ONCE = 200_000  # characters given to the tokenizers at once
_SLICE = 1_000_000  # characters of a text that are cut at once
_ROWS = 2000  # rows handed to Spark at once


class TokenAligner:
    """Aligns the tokens of a byte-level tokenizer file and a piece model."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self._a = Tokenizer.from_str(byte_level.decode())
        self._a.encode_special_tokens = True  # their strings inside a text are ordinary text
        self._a.no_truncation()
        self._a.no_padding()
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        a_bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items()}
        self._a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the piece model joins words across spaces")
        self._b_bytes = [
            bytes([int(name[3:-1], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self._sizes = [np.array(list(map(len, tokens))) for tokens in (self._a_bytes, self._b_bytes)]
        self._names = np.array([str(i) for i in range(max(len(self._a_bytes), len(names)))], object)

    def align(self, stretches: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The alignments of stretches of text, each read with a space before it.

        Returns an array with the numbers of A tokens, B tokens, groups, links and linked pairs of each, the
        groups spelt out, and for all stretches in turn the linked pairs and how many times they are. A pair
        is one number, the A id in its upper half. The counts of a stretch are -1 if the tokens don't give it
        back. Several stretches at once must not begin or end with white space.
        """
        text = " " + " ".join(stretches)
        coded = self._a.encode(text, add_special_tokens=False)
        pieces = self._b.encode(text[1:], return_type="proto").pieces
        ids_a = coded.ids
        found = [(p.id, p.begin, p.end) for p in pieces]
        plain = text.encode("utf-8", "replace")
        tokens = (map(self._a_bytes.__getitem__, ids_a), (self._b_bytes[x[0]] for x in found))
        if not all(b"".join(side) == plain for side in tokens):
            half = len(stretches) // 2
            if not half:
                return np.array([[-1, -1, -1, -1, 0]]), [b""], *np.zeros((2, 0), np.int64)
            one, two = self.align(stretches[:half]), self.align(stretches[half:])
            return tuple(x + y if isinstance(x, list) else np.concatenate([x, y]) for x, y in zip(one, two, strict=True))

        a, spans_a = np.array(ids_a), np.array(coded.offsets)
        at = np.cumsum(np.r_[0, _byte_sizes(text)])  # the byte of each character
        b, *spans_b = np.array(found).T
        spans_b = np.stack(spans_b, 1) + 1  # the piece model doesn't count the space that it adds in front
        spans_b[0, 0] = 0
        ends_a, ends_b = _ends(at[spans_a], self._sizes[0][a]), _ends(spans_b, self._sizes[1][b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)  # the group of each token
        n_a, n_b = np.bincount(of_a), np.bincount(of_b)
        last = np.searchsorted(cuts, at[np.cumsum([len(s) + 1 for s in stretches])])  # group of each stretch
        group, pairs, times = _links(of_a, a, of_b, b)
        n_pairs = np.bincount(group, minlength=len(cuts))
        counts = np.stack([n_a, n_b, np.ones_like(cuts), n_a * n_b, n_pairs], 1)
        counts = np.diff(np.cumsum(counts, axis=0)[last], axis=0, prepend=0)
        return counts, self._spelt(a, b, n_a, n_b, last), pairs, times

    def _spelt(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, last: np.ndarray) -> list[bytes]:
        """The groups of each stretch as text: ids with commas, A and B parted by a bar, groups by semicolons."""
        both = np.stack([n_a, n_b], 1).ravel()
        ends = np.cumsum(both)
        side = np.repeat(np.arange(len(both)) % 2, both)
        names, marks = np.empty(len(side), object), np.full(len(side), ",", object)
        names[side == 0], names[side == 1] = self._names[a], self._names[b]
        marks[ends[::2] - 1], marks[ends[1::2] - 1] = "|", ";"
        marks[ends[1::2][last] - 1] = " "
        return "".join(np.stack([names, marks], 1).ravel().tolist()).encode().split(b" ")[:-1]


def _byte_sizes(text: str) -> np.ndarray:
    """How many bytes each character has in UTF-8."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)


def _ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte where each token ends: that of its span, unless the token is a part of a character."""
    return np.where(spans[:, 1] - spans[:, 0] == sizes, spans[:, 1], np.cumsum(sizes))


def _links(of_a: np.ndarray, a: np.ndarray, of_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of ids that a group links: the group, the pair and how many times, by group."""
    (a, times_a), (b, times_b) = (np.unique(g << 32 | x, return_counts=True) for g, x in ((of_a, a), (of_b, b)))
    n_b = np.bincount(b >> 32)
    first_b = np.cumsum(n_b) - n_b
    each = n_b[a >> 32]
    left = np.repeat(np.arange(len(a)), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + first_b[a[left] >> 32]
    low = (1 << 32) - 1
    return a[left] >> 32, (a[left] & low) << 32 | b[right] & low, times_a[left] * times_b[right]


class _Block:
    """A block of texts as the numbers of their stretches."""

    def __init__(self, number: int):
        self.number, self.size = number, 0
        self._stretches: dict[str, int] = {}
        self._texts: list[tuple] = []

    def add(self, row_id, text: str | None) -> None:
        text, at, found = text or "", 0, []
        self.size += len(text) + 50
        while at < len(text):
            cut = _CUT.search(text, at + _SLICE)
            end = cut.start() if cut else len(text)
            parts = _CUT.split(text[at:end])
            found.append(np.array([self._stretches.setdefault(p, len(self._stretches)) for p in parts], np.int32))
            at = end + 1
        self._texts.append((row_id, np.concatenate(found) if found else np.zeros(0, np.int32)))

    def _batches(self) -> Iterator[list[int]]:
        """The numbers of stretches to be aligned together; those that end in white space stay alone."""
        part, size = [], 0
        for k, stretch in enumerate(self._stretches):
            if stretch[0].isspace() or stretch[-1].isspace():
                yield [k]
                continue
            if part and size + len(stretch) > _AT_ONCE:
                yield part
                part, size = [], 0
            part.append(k)
            size += len(stretch) + 1
        yield part

    def tables(self, aligner: TokenAligner) -> Iterator[pd.DataFrame]:
        """One row per text, with the pairs that it links, then one row per pair."""
        none, stretches = np.zeros(0, np.int64), list(self._stretches)
        counts, spelt = np.zeros((len(stretches), 5), np.int64), [b""] * len(stretches)
        starts, at, pairs, times = np.zeros(len(stretches), np.int64), 0, [none], [none]
        for batch in filter(None, self._batches()):
            counts[batch], names, own_pairs, own_times = aligner.align([stretches[k] for k in batch])
            for k, name in zip(batch, names, strict=True):
                spelt[k] = name
            starts[batch] = at + np.cumsum(counts[batch, 4]) - counts[batch, 4]
            pairs.append(own_pairs)
            times.append(own_times)
            at += len(own_pairs)
        pairs, linked = np.unique(np.concatenate(pairs), return_inverse=True)
        times, sizes = np.concatenate(times), counts[:, 4]
        holders, rows = np.zeros(len(pairs), np.int64), []
        names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
        for row_id, own in self._texts:
            if not len(own) or (counts[own, 0] < 0).any():
                rows.append((row_id, 0, 0, 0, 0, "", none, none))
            else:
                digest = hashlib.sha256(b";".join([spelt[k] for k in own.tolist()])).hexdigest()
                used, often = np.unique(own, return_counts=True)
                each = sizes[used]
                places = np.arange(each.sum()) + np.repeat(starts[used] - np.cumsum(each) + each, each)
                held, group = np.unique(linked[places], return_inverse=True)
                sums = np.bincount(group, times[places] * np.repeat(often, each)).astype(np.int64)
                holders[held] += 1
                rows.append((row_id, *counts[own, :4].sum(axis=0).tolist(), digest, held, sums))
            if len(rows) == _ROWS:
                yield pd.DataFrame(rows, columns=names).assign(block=self.number, pair=None, holders=None)
                rows = []
        yield pd.DataFrame(rows, columns=names).assign(block=self.number, pair=None, holders=None)
        yield pd.DataFrame({"pair": pairs, "holders": holders}).assign(block=self.number, **dict.fromkeys(names))


def _with_counts(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """``n_best`` and ``count_sum`` of the texts of a block from the counts of its pairs."""
    pairs = pairs.sort_values("pair")  # in the order in which the texts number them
    held, times = texts.pop("pairs"), texts.pop("times")
    for name, values in (("n_best", pairs["is_best"].to_numpy(np.int64)), ("count_sum", pairs["count"].to_numpy())):
        texts[name] = [int(values[k] @ n) if len(k) else 0 for k, n in zip(held, times, strict=True)]
    return texts.drop(columns="block")


def align_tokens(
    rows: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers cover each whole text.

    ``byte_level`` is the path of a byte-level BPE tokenizer file (A), ``pieces`` that of a piece model
    that adds a space in front (B); A reads the text with the same space. A group ends wherever tokens of
    both end; every A token of a group is linked to every B token of it. The count of a pair of ids is
    the number of texts that link it.

    Returns one row per input row: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    whose count no other pair of their A id exceeds), ``count_sum`` (of all links) and ``groups_sha256``
    (of the groups as ``a1,a2|b1;a3|b2``). Missing and empty texts, and those that either tokenizer doesn't
    give back exactly, have no tokens: zeros and an empty digest. Repeated rows count each time.
    """
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    sent = rows.sparkSession.sparkContext.broadcast(files)
    picked = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = picked.schema["id"].dataType.simpleString()

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, number = TokenAligner(*sent.value), TaskContext.get().partitionId() << 32
        block = _Block(number)
        for batch in batches:
            for row_id, text in zip(batch["id"].astype(object), batch["text"], strict=True):
                block.add(None if pd.isna(row_id) else row_id, text)
                if block.size >= _BLOCK:
                    yield from block.tables(aligner)
                    number += 1
                    block = _Block(number)
        yield from block.tables(aligner)

    texts = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    lists = "pairs array<int>, times array<long>, pair long, holders long"
    made = stored(picked.mapInPandas(coded, f"block long, {texts}, {lists}"), "alignments")

    held = made.filter("pair IS NOT NULL").select(F.col("block").alias("in_block"), "pair", "holders")
    counts = held.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    known = held.join(counts, "pair").select("in_block", "pair", "count", "is_best")
    whole = made.filter("pair IS NULL").drop("pair", "holders")
    joined = whole.groupBy("block").cogroup(known.groupBy("in_block")).applyInPandas(
        _with_counts, f"{texts}, n_best long, count_sum long"
    )
    return joined.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
