"""Licenses named or quoted in texts, found by an ordered list of signature rules.

Texts are reduced to lower-case words with one space between them, so that rules needn't care for
punctuation or line breaks. Every rule has a keyword, and an Aho-Corasick automaton finds the
keywords of all rules in one pass; only then are the regular expressions of those rules tried.

Rules stand in order of priority: phrases that must always be reported, sentences of license texts,
tags, grants, and names alone. A detection is dropped when a rule of higher priority covers all of its words.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, utf8, with_results

# Phrases reported wherever they stand, whatever else covers them.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences that stand in only one license text or its usual notice: label, keyword, the words after it.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", " of this software and associated documentation files"),
    ("boost-1", "permission is hereby granted free of charge to any person or organization", " obtaining a copy of the software"),
    ("isc", "permission to use copy modify and", "(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3-clause", "to endorse or promote products derived from this software", "(?: without specific prior written permission)?"),
    ("bsd", "redistribution and use in source and binary forms", " with or without modification are permitted"),
    ("apache-2", "you may not use this file except in compliance", " with the license"),
    ("gpl", "this program is free software you can redistribute it", " and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it", " and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("mpl-2", "this source code form is subject to the terms", " of the mozilla public license v 2 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla", " public license version 1 1"),
    ("epl-2", "this program and the accompanying materials are made available", " under the terms of the eclipse public license 2 0"),
    ("zlib", "altered source versions must be plainly marked", " as such"),
    ("unlicense", "this is free and unencumbered software", " released into the public domain"),
    ("cc0", "has waived all copyright and related", " or neighboring rights"),
    ("wtfpl", "do what the fuck you want to", " public license"),
    ("ofl-1.1", "this font software is licensed under the sil", " open font license version 1 1"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee", ""),
    ("beerware", "you can buy me a beer", " in return"),
    ("json", "the software shall be used for good not evil", ""),
    ("proprietary", "all rights reserved no part of this", "(?: \\w+){1,3} may be reproduced"),
    ("proprietary", "unauthorized copying of this file", " via any medium is strictly prohibited"),
]

# Names of licenses: label, keyword, the words after it. More exact names stand first.
NAMES = [
    ("mit", "mit license", ""),
    ("mit", "mit licence", ""),
    ("mit", "mit lizenz", ""),
    ("mit", "licence mit", ""),
    ("mit", "licencia mit", ""),
    ("mit", "expat license", ""),
    ("mit-0", "mit no attribution", "(?: license)?"),
    ("x11", "x11 license", ""),
    ("apache-2", "apache license", "(?: version| v)? (?:v2|2)(?: 0)?"),
    ("apache-2", "apache software license", "(?: version| v)? (?:v2|2)(?: 0)?"),
    ("apache-2", "apache 2", "(?: 0)?(?: licen[cs]e)?"),
    ("apache-2", "apache lizenz", "(?: version)? 2(?: 0)?"),
    ("apache-2", "licence apache", "(?: version)? 2(?: 0)?"),
    ("apache-2", "licencia apache", "(?: versión)? 2(?: 0)?"),
    ("apache-1.1", "apache software license", "(?: version)? 1 1"),
    ("apache", "apache license", ""),
    ("agpl-3", "gnu affero general public license", "(?: version| v)? (?:v3|3)(?: 0)?(?: or(?: any)? later(?: version)?)?"),
    ("agpl-3", "affero general public license", "(?: version| v)? (?:v3|3)(?: 0)?"),
    ("agpl-3", "agpl 3", "(?: 0)?"),
    ("agpl-3", "agplv3", ""),
    ("agpl", "affero general public license", ""),
    ("lgpl-3", "gnu lesser general public license", "(?: version| v)? (?:v3|3)(?: 0)?(?: or(?: any)? later(?: version)?)?"),
    ("lgpl-2.1", "gnu lesser general public license", "(?: version| v)? (?:v2|2) 1(?: or(?: any)? later(?: version)?)?"),
    ("lgpl-2", "gnu library general public license", "(?: version| v)? (?:v2|2)(?: 0)?"),
    ("lgpl-3", "lgpl 3", "(?: 0)?"),
    ("lgpl-3", "lgplv3", ""),
    ("lgpl-2.1", "lgpl 2 1", ""),
    ("lgpl-2.1", "lgplv2 1", ""),
    ("lgpl", "lesser general public license", ""),
    ("gpl-3", "gnu general public license", "(?: version| v)? (?:v3|3)(?: 0)?(?: or(?: any)? later(?: version)?)?"),
    ("gpl-2", "gnu general public license", "(?: version| v)? (?:v2|2)(?: 0)?(?: or(?: any)? later(?: version)?)?"),
    ("gpl-1", "gnu general public license", "(?: version| v)? (?:v1|1)(?: 0)?"),
    ("gpl-3", "gnu gpl", "(?: version| v)? (?:v3|3)(?: 0)?"),
    ("gpl-2", "gnu gpl", "(?: version| v)? (?:v2|2)(?: 0)?"),
    ("gpl-3", "gpl 3", "(?: 0)?"),
    ("gpl-3", "gpl version 3", ""),
    ("gpl-3", "gplv3", ""),
    ("gpl-2", "gpl 2", "(?: 0)?"),
    ("gpl-2", "gpl version 2", ""),
    ("gpl-2", "gplv2", ""),
    ("gpl", "gnu general public license", ""),
    ("gpl", "gnu gpl", ""),
    ("gpl", "gpl license", ""),
    ("gfdl", "gnu free documentation license", "(?: version)?(?: 1 [0-3])?"),
    ("bsd-2-clause", "bsd 2 clause", "(?: simplified)?(?: license)?"),
    ("bsd-2-clause", "2 clause bsd", "(?: license)?"),
    ("bsd-2-clause", "simplified bsd license", ""),
    ("bsd-2-clause", "freebsd license", ""),
    ("bsd-3-clause", "bsd 3 clause", "(?: new| revised)?(?: license)?"),
    ("bsd-3-clause", "3 clause bsd", "(?: license)?"),
    ("bsd-3-clause", "new bsd license", ""),
    ("bsd-3-clause", "modified bsd license", ""),
    ("bsd-4-clause", "bsd 4 clause", "(?: license)?"),
    ("bsd", "bsd license", ""),
    ("bsd", "bsd style license", ""),
    ("0bsd", "zero clause bsd", "(?: license)?"),
    ("mpl-2", "mozilla public license", "(?: version| v)? (?:v2|2)(?: 0)?"),
    ("mpl-1.1", "mozilla public license", "(?: version| v)? 1 1"),
    ("mpl-2", "mpl 2", "(?: 0)?"),
    ("mpl", "mozilla public license", ""),
    ("epl-2", "eclipse public license", "(?: version| v)? 2(?: 0)?"),
    ("epl-1", "eclipse public license", "(?: version| v)? 1(?: 0)?"),
    ("epl", "eclipse public license", ""),
    ("edl-1", "eclipse distribution license", "(?: version| v)? 1(?: 0)?"),
    ("cddl-1", "common development and distribution license", "(?: version)?(?: 1(?: [01])?)?"),
    ("cpl-1", "common public license", "(?: version)?(?: 1(?: 0)?)?"),
    ("ipl-1", "ibm public license", "(?: version)?(?: 1(?: 0)?)?"),
    ("isc", "isc license", ""),
    ("zlib", "zlib license", ""),
    ("libpng", "libpng license", ""),
    ("boost-1", "boost software license", "(?: version)?(?: 1(?: 0)?)?"),
    ("artistic-2", "artistic license", "(?: version)? 2(?: 0)?"),
    ("artistic-1", "artistic license", ""),
    ("postgresql", "postgresql license", ""),
    ("python-2", "python software foundation license", "(?: version)?(?: 2)?"),
    ("ruby", "ruby license", ""),
    ("php-3", "php license", "(?: version)?(?: 3(?: 01)?)?"),
    ("perl", "same terms as perl", "(?: itself)?"),
    ("openssl", "openssl license", ""),
    ("ncsa", "university of illinois ncsa open source license", ""),
    ("w3c", "w3c software", "(?: notice)?(?: and document)?(?: notice)? license"),
    ("unicode", "unicode license", ""),
    ("afl-3", "academic free license", "(?: version)?(?: 3(?: 0)?)?"),
    ("osl-3", "open software license", "(?: version)?(?: 3(?: 0)?)?"),
    ("eupl-1.2", "european union public licen", "[cs]e(?: version| v)?(?: 1 2)?"),
    ("cecill", "cecill", "(?: [bc])?(?: licen[cs]e)?"),
    ("ms-pl", "microsoft public license", ""),
    ("ms-rl", "microsoft reciprocal license", ""),
    ("ofl-1.1", "sil open font license", "(?: version)?(?: 1 1)?"),
    ("unlicense", "the unlicense", ""),
    ("wtfpl", "wtfpl", ""),
    ("sspl-1", "server side public license", "(?: version)?(?: 1)?"),
    ("busl-1.1", "business source license", "(?: version)?(?: 1 1)?"),
    ("elastic-2", "elastic license", "(?: version)?(?: 2(?: 0)?)?"),
    ("polyform-nc", "polyform noncommercial license", "(?: 1 0 0)?"),
    ("openrail", "openrail", "(?: m)?(?: license)?"),
    ("odbl-1", "open database license", "(?: version)?(?: 1(?: 0)?)?"),
    ("odc-by-1", "open data commons attribution license", ""),
    ("pddl-1", "public domain dedication and license", ""),
    ("cc-by-nc-nd", "attribution noncommercial noderivatives", "(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-sa", "attribution noncommercial sharealike", "(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", "creative commons attribution noncommercial", "(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", "creative commons attribution non commercial", "(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nd", "creative commons attribution noderivatives", "(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-sa", "creative commons attribution sharealike", "(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-sa", "creative commons attribution share alike", "(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by", "creative commons attribution", "(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-nd", "cc by nc nd", "(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", "(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", "(?: [1-4] [05])?"),
    ("cc-by", "cc by", "(?: [1-4] [05])?"),
    ("cc0", "cc0", "(?: 1 0)?(?: universal)?"),
    ("cc", "creative commons license", ""),
    ("public-domain", "released into the public domain", ""),
    ("public-domain", "dedicated to the public domain", ""),
]

# How names are introduced, with the confidence that the text itself is under the license; best first.
FORMS = [
    ("spdx license identifier", 1.0),
    ("(?:licensed|released|distributed|published|available|provided) under(?: the)?(?: terms of)?(?: the)?", 0.95),
    ("under(?: the)?(?: terms of)?(?: the)?", 0.8),
    ("licen[cs]e", 0.8),
    ("", 0.5),
]
FOUND = "array<struct<label: string, rule: int, first: bigint, words: bigint, confidence: double>>"
# Everything but ASCII letters, digits and what lies beyond ASCII parts words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: re.Pattern
    confidence: float


def ordered_rules(phrases: Mapping[str, str]) -> list[Rule]:
    """All rules, highest priority first. A pattern begins with a space and ends before one."""

    def rule(label: str, keyword: str, words: str, confidence: float) -> Rule:
        return Rule(label, keyword, re.compile(f" {words}(?= )"), confidence)

    rules = [rule(label, phrase, re.escape(phrase), 0.9) for phrase, label in phrases.items()]
    rules += [rule(label, keyword, keyword + rest, 1.0) for label, keyword, rest in SENTENCES]
    for form, confidence in FORMS:
        rules += [rule(label, keyword, f"{form} {keyword}{rest}".strip(), confidence) for label, keyword, rest in NAMES]
    return rules


class Scanner:
    """The rules with an automaton of their keywords."""

    def __init__(self, phrases: Mapping[str, str]):
        self.rules = ordered_rules(phrases)
        by_keyword: dict[str, list[int]] = {}
        for n, rule in enumerate(self.rules):
            by_keyword.setdefault(f" {rule.keyword}", []).append(n)
        self.keywords = ahocorasick.Automaton()
        for keyword, rules in by_keyword.items():
            self.keywords.add_word(keyword, rules)
        self.keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, rule)`` of all detections that no rule of higher priority covers, by start.

        ``text`` holds words with a space before and after each.
        """
        gated = {n for _, rules in self.keywords.iter(text) for n in rules}
        hits = [(*m.span(), n) for n in gated for m in self.rules[n].pattern.finditer(text)]
        hits.sort(key=lambda h: (h[0], -h[1], h[2]))
        kept, reach = [], {}  # reach: how far detections of a rule went so far
        for start, end, n in hits:
            if not any(other < n and far >= end for other, far in reach.items()):
                kept.append((start, end, n))
            reach[n] = max(end, reach.get(n, 0))
        return kept


@cache
def _scanner(phrases: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(dict(phrases))


def find_licenses(text: bytes, phrases: Mapping[str, str] = PHRASES) -> tuple[int, list[dict]]:
    """The number of words of a UTF-8 text and its detections, by their first word."""
    words = text.translate(_WORDS).split()
    plain = f" {b' '.join(words).decode()} "
    scanner = _scanner(tuple(phrases.items()))
    found, at, before = [], 0, 0
    for start, end, n in scanner.scan(plain):
        before += plain.count(" ", at, start)
        at = start
        rule = scanner.rules[n]
        found.append({"label": rule.label, "rule": n, "first": before, "words": plain.count(" ", start, end), "confidence": rule.confidence})
    return len(words), found


def scan_licenses(docs: DataFrame, keep: list[str], phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Columns ``keep`` with ``n_words`` and ``licenses``, the detections in every text.

    ``rule`` is the place of a rule in the order of priority; the ``phrases`` come first. Null texts
    are empty. ``keep`` must not hold either name.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        found = [find_licenses(text, phrases) for text in utf8(batch, "text")]
        return {"n_words": [n for n, _ in found], "licenses": [f for _, f in found]}

    return with_results(docs, f"n_words bigint, licenses {FOUND}", lambda: compute, keep)


def licenses_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its licenses, and where the always reported phrases stand.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about those phrases; ``labels``
    are those of all rules. ``score`` is the confidence of the surest detection, 0 without any.
    """
    phrases = F.filter("licenses", lambda f: f["rule"] < len(PHRASES))

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return scan_licenses(read(spark, root, "documents"), ["doc_id"]).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda f: f["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda f: f["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda f: f["confidence"])), F.lit(0.0)).alias("score"),
    )
