"""Recognise licences by their sentences.

Every sentence of a text is normalised and looked up among known licence
sentences.  Licence rules are ordered lists of such sentences: a rule fits
where its sentences follow each other in the text, with only few others in
between, and longer rules win over shorter ones they overlap."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import add_columns

# Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-licensed": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}

# Licence and the sentences that make it, in order.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-header", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache-header", "apache-use")),
    ("Apache-2.0", ("apache-licensed",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-3.0-only", ("gpl3-work",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("MPL-2.0", ("mpl-header",)),
    ("Unlicense", ("unlicense",)),
    ("all-rights-reserved", ("reserved",)),
)
# Other sentences allowed between two of a rule: list numbers, names, links.
GAP = 3

_NOT_WORD = re.compile(r"[\W_]+")
_FIRST_WORD = re.compile(r"[\W_]*([^\W_]+)")
# White space after a sentence, or a line break, which a sentence may go on after.
_BREAK = re.compile(r"((?<=[.;:!?])\s+|\n\s*)")


def normalise(sentence: str) -> str:
    return _NOT_WORD.sub(" ", sentence.lower()).strip()


KNOWN = {normalise(sentence): name for name, sentence in SENTENCES.items()}
_FIRST_WORDS = {sentence.split()[0] for sentence in KNOWN}
# What the lines of a wrapped sentence make together, up to the end of each.
_BEGINNINGS = {sentence[:at] for sentence in KNOWN for at in range(1, len(sentence) + 1) if sentence[at : at + 1] in ("", " ")}
_LONGEST_PART = 2 * max(map(len, KNOWN))
_RULES_BY_FIRST = defaultdict(list)
for _license, _names in sorted(RULES, key=lambda r: -len(r[1])):
    _RULES_BY_FIRST[_names[0]].append((_license, _names))


def known_sentences(text: str) -> list[tuple[int, str]]:
    """(number of the sentence, identifier) of the known sentences of a text.

    A line break may end a sentence or be part of a wrapped one: from each line
    on, lines are joined as long as they begin a known sentence, and the longest
    one counts.  Sentences are numbered by their marks and by blank lines."""
    pieces = _BREAK.split(text)
    parts, breaks = pieces[::2], pieces[1::2]
    found, number, at = [], 0, 0
    while at < len(parts):
        name, until = _longest_known(parts, breaks, at)
        if name:
            found.append((number, name))
        number += sum(not _may_go_on(parts, breaks, i) for i in range(at, min(until, len(breaks))))
        at = until
    return found


def _may_go_on(parts: list[str], breaks: list[str], at: int) -> bool:
    """Whether a sentence may go on after this part: at a single line break."""
    return parts[at][-1:] not in (*".;:!?",) and breaks[at].count("\n") == 1


def _longest_known(parts: list[str], breaks: list[str], first: int) -> tuple[str | None, int]:
    """The longest known sentence that starts with a part, and the part after
    it; None and the next part if there is none."""
    word = _FIRST_WORD.match(parts[first])
    best = (None, first + 1)
    if not word or word[1].lower() not in _FIRST_WORDS:
        return best
    joined = ""
    for at in range(first, len(parts)):
        if len(parts[at]) > _LONGEST_PART:
            break
        part = normalise(parts[at])
        joined = f"{joined} {part}" if joined else part
        if not part or joined not in _BEGINNINGS:
            break
        if joined in KNOWN:
            best = (KNOWN[joined], at + 1)
        if at == len(breaks) or not _may_go_on(parts, breaks, at):
            break
    return best


def find_licenses(text: str | None) -> list[str]:
    """The licences of a text in order, each as often as it is stated."""
    sentences = known_sentences(text) if text else []
    licenses, at = [], 0
    while at < len(sentences):
        license_, used = next(
            ((name, n) for name, rule in _RULES_BY_FIRST[sentences[at][1]] if (n := _fits(rule, sentences[at:]))), (None, 1)
        )
        if license_:
            licenses.append(license_)
        at += used
    return licenses


def _fits(rule: tuple[str, ...], sentences: list[tuple[int, str]]) -> int:
    """How many of the sentences the rule takes from the first on; 0 if it
    does not fit."""
    at = 0
    for n, wanted in enumerate(rule):
        while n and at < len(sentences) and sentences[at][1] != wanted:
            at += 1
        if at == len(sentences) or n and sentences[at][0] - before > GAP + 1:
            return 0
        before = sentences[at][0]
        at += 1
    return at


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``licenses``: the licences its text states, in order; an
    empty array for a text without any, an empty or a null one.  All rows and
    other columns come back; a column named ``licenses`` is replaced."""
    named = add_columns(docs, text, {"licenses": "string"}, lambda texts: (["\n".join(find_licenses(t)) for t in texts],))
    return named.withColumn("licenses", F.when(F.col("licenses") == "", F.array().cast("array<string>")).otherwise(F.split("licenses", "\n")))
