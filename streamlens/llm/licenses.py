"""Licence recognition by sentences and rules.

A text is cut into sentences, which are normalised to lower-case words. Patterns turn the known ones
into identifiers, and the sequence of identifiers is matched against ordered rules, each of which
names a licence and uses up the sentences that it matches. Licence texts wrap their lines, notices
often stand on a line without a full stop; so sentences are read twice, across line breaks and line
by line.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GIVEN = (
    r"(?:.* )?(?:licensed|released|distributed|available|provided|published|modify it) under "
    r"(?:the |an? )?(?:terms of )?(?:the |an? )?"
)
_BY_FSF = r"(?:as published by the free software foundation )?(?:either )?"
_DATED = r"(?: \d+)? [a-z]+ \d{4}.*"  # after the version in the title of a licence text

#: Identifiers of sentences and the patterns of their normalised words, whole sentences at a time.
SENTENCES = [
    ("spdx", r"(?:.* )?spdx license identifier.*"),
    ("mit-notice", _GIVEN + r"(?:mit|x11|expat) license.*"),
    ("apache-2-notice", _GIVEN + r"apache (?:software )?license (?:version )?2(?: 0)?.*"),
    ("agpl-3-notice", _GIVEN + r"gnu affero general public license.*"),  # there is no other version
    ("lgpl-notice", _GIVEN + r"gnu (?:lesser|library) general public license.*"),
    ("gpl-3-notice", _GIVEN + r"gnu general public license " + _BY_FSF + r"(?:version |v)?3.*"),
    ("gpl-2-notice", _GIVEN + r"gnu general public license " + _BY_FSF + r"(?:version |v)?2.*"),
    ("gpl-notice", _GIVEN + r"gnu general public license.*"),
    ("agpl-3-title", r"(?:.* )?gnu affero general public license version 3" + _DATED),
    ("lgpl-title", r"(?:.* )?gnu (?:lesser|library) general public license version [23](?: 1)?" + _DATED),
    ("gpl-3-title", r"(?:.* )?gnu general public license version 3" + _DATED),
    ("gpl-2-title", r"(?:.* )?gnu general public license version 2" + _DATED),
    ("mpl-2-notice", r".* terms of the mozilla public license v(?:ersion)? ?2 0.*"),
    ("cc-by-nc", _GIVEN + r"(?:cc|creative commons) (?:by nc|attribution noncommercial)(?! (?:sa|nd|share|no)).*"),
    ("cc-by-sa", _GIVEN + r"(?:cc|creative commons) (?:by sa|attribution sharealike).*"),
    ("cc-by", _GIVEN + r"(?:cc|creative commons) (?:by|attribution)(?! (?:nc|sa|nd|non|share|no)).*"),
    ("cc0", r".*(?:cc0 1 0|dedicated to the public domain|creative commons zero|waived all copyright and related or neighboring rights).*"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy .*"),
    ("mit-keep", r"the above copyright notice and this permission notice shall be included in all copies .*"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose .*"),
    ("as-is", r"(?:this|the) software is provided (?:by .* )?as is .*"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted .*"),
    ("bsd-source", r"(?:1 )?redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r"(?:2 )?redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-names", r"(?:3 )?neither the names? of .* may be used to endorse or promote products .*"),
    ("gpl-3-later", r"(?:.* )?either version 3 of the license or at your option any later version.*"),
    ("gpl-2-later", r"(?:.* )?either version 2 of the license or at your option any later version.*"),
    ("gpl-any-later", r"(?:.* )?either version \d[\d ]* of the license or at your option any later version.*"),
    ("reserved", r"(?:.* )?all rights reserved"),
    ("copyright", r"(?:.* )?copyright (?:c )?\d{4}.*"),
]

#: Licences and the sentences that make them, in this order; earlier rules go first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-keep", "as-is"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("AGPL-3.0", ["agpl-3-notice"]),
    ("LGPL", ["lgpl-notice"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("GPL-2.0", ["gpl-2-notice"]),
    ("GPL-3.0", ["gpl-notice", "gpl-3-later"]),
    ("GPL-2.0", ["gpl-notice", "gpl-2-later"]),
    ("GPL-or-later", ["gpl-notice", "gpl-any-later"]),
    ("AGPL-3.0", ["agpl-3-title"]),
    ("LGPL", ["lgpl-title"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("GPL", ["gpl-notice"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY", ["cc-by"]),
    ("CC0-1.0", ["cc0"]),
]
#: What a text states that reserves all rights and has no other licence sentence, known or not.
RESERVED = "All-rights-reserved"

#: A sentence without any of these in its normalised words is no licence sentence, known or not.
_HINTS = [
    "licens", "licenc", "copyright", "redistribution", "permission", "provided", "public domain",
    "rights reserved", "cc0", "neither the name", "creative commons",
]
#: Single words of the hints: line breaks and comment marks may stand between the words of a text.
_HINT_WORDS = sorted({max(hint.split(), key=len) for hint in _HINTS})
_END = r"(?<=[.;:!?])(?!(?<=\b[vV]\.)\s+\d)\s+"  # of a sentence, but not within "v. 2.0"
_SPDX = r"(?i)SPDX-License-Identifier:\s*([\w.+-]+(?: (?:AND|OR|WITH) [\w.+-]+)*+)"


def _has_any(text: Column, hints: list[str]) -> Column:
    """Whether a lower-case text has any of the hints; plain searches are much faster than a pattern."""
    return reduce(or_, (F.contains(text, F.lit(hint)) for hint in hints))


def _may_speak(text: Column) -> Column:
    return _has_any(F.lower(text), _HINT_WORDS)


def _identifiers(text: Column, break_at: str) -> Column:
    """Identifiers of the sentences between matches of ``break_at`` that speak of licences; '?' if unknown."""
    sentences = F.filter(F.split(text, break_at), _may_speak)
    words = F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    words = F.filter(words, lambda s: _has_any(s, _HINTS))

    def known(sentence: Column) -> Column:
        found = F.lit("?")
        for name, pattern in reversed(SENTENCES):
            found = F.when(sentence.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(found)
        return found

    return F.transform(words, known)


def _licences(identifiers: Column) -> Column:
    """The names of the rules that match, each using up its sentences."""
    rules = F.array(
        *(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in ids)).alias("ids")) for name, ids in RULES)
    )
    left = F.array_join(F.transform(identifiers, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")

    def use(done: Column, rule: Column) -> Column:
        hit = F.contains(done["left"], rule["ids"])
        return F.struct(
            F.replace(done["left"], rule["ids"], F.lit("|")).alias("left"),
            F.when(hit, F.array_append(done["found"], rule["name"])).otherwise(done["found"]).alias("found"),
        )

    begun = F.struct(left.alias("left"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, begun, use)["found"]


def _stated(across: Column, by_line: Column) -> Column:
    """The licences of both readings; a line may end before the version that the whole sentence gives."""
    whole, lines = _licences(across), _licences(by_line)
    versions = F.array(*(F.lit(v) for v in ("GPL-2.0", "GPL-3.0", "GPL-or-later")))
    cut = F.arrays_overlap(whole, versions) & ~F.array_contains(whole, "GPL")
    return F.concat(whole, F.when(cut, F.array_remove(lines, "GPL")).otherwise(lines))


def _reserved(identifiers: Column) -> Column:
    """Whether sentences reserve all rights and say no more than whose these are."""
    only = F.forall(identifiers, lambda i: i.isin("reserved", "copyright"))
    return only & F.array_contains(identifiers, "reserved")


def license_scan(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each whole text states.

    Returns one row per input row: the id, ``licenses`` (names in order, each once), ``sentences``
    (identifiers of the licence sentences in text order, '?' for one that speaks of a licence but isn't
    known) and ``n_unknown``. SPDX identifiers are taken as they stand. A missing or empty text has
    none. Rows are scanned by themselves, without a shuffle.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    speaks = _may_speak(text)

    def known(sentences: str) -> Column:
        return F.size(F.filter(sentences, lambda i: i != "?"))

    no_names = F.array().cast("array<string>")
    picked = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (
        picked.withColumns(
            {
                "across": F.when(speaks, _identifiers(text, _END + r"|\n\s*\n")).otherwise(no_names),
                "by_line": F.when(speaks, _identifiers(text, r"\n|" + _END)).otherwise(no_names),
                "spdx": F.when(speaks, F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1))).otherwise(no_names),
            }
        )
        .withColumn("sentences", F.when(known("by_line") > known("across"), F.col("by_line")).otherwise(F.col("across")))
        .select(
            F.col("id").alias(id_col),
            F.when(_reserved(F.col("sentences")) & (F.size("spdx") == 0), F.array(F.lit(RESERVED)))
            .otherwise(F.array_sort(F.array_distinct(F.concat(_stated(F.col("across"), F.col("by_line")), "spdx"))))
            .alias("licenses"),
            "sentences",
            F.size(F.filter("sentences", lambda i: i == "?")).cast("long").alias("n_unknown"),
        )
    )
