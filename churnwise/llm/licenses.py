"""License scan: set phrases, and license templates compiled to automata over words."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import map_texts, texts_of

PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

_MIT_GRANT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to use
copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
furnished to do so subject to the following conditions the above copyright notice and this permission notice [including the next
paragraph] shall be included in all copies or substantial portions of the software"""
_BSD_START = """redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and
the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the
following disclaimer in the documentation and or other materials provided with the distribution"""
_BSD_NAMES = "[3] neither the name of <12> nor the names of <3> contributors may be used to endorse or promote products derived from this software"
_GNU_END = "[as published by the free software foundation] [either] version {0}"

# Wording that must stand as it is; [words] may be missing and <n> stands for up to n words of any kind.
TEMPLATES = (
    (_MIT_GRANT, "mit"),
    ("[is] [released] [licensed] [distributed] under the [terms of the] mit license", "mit"),
    (_BSD_START + " this software is provided by", "bsd-2-clause"),
    (_BSD_START + " " + _BSD_NAMES, "bsd-3-clause"),
    (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
        "isc",
    ),
    ("licensed under the apache license version 2 [0]", "apache-2"),
    ("licensed under the [terms of the] gnu [general] public license " + _GNU_END.format("3"), "gpl-3"),
    ("licensed under the [terms of the] gnu general public license " + _GNU_END.format("2"), "gpl-2"),
    ("redistribute it and or modify it under the terms of the gnu general public license " + _GNU_END.format("3"), "gpl-3"),
    ("redistribute it and or modify it under the terms of the gnu general public license " + _GNU_END.format("2"), "gpl-2"),
    ("licensed under the general public license version 3", "gpl-3"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("licensed under [a] [the] cc by nc [4 0]", "cc-by-nc"),
    ("licensed under [a] [the] cc by sa [4 0]", "cc-by-sa"),
    ("licensed under [a] [the] creative commons attribution <1> noncommercial", "cc-by-nc"),
    ("licensed under [a] [the] creative commons attribution <1> sharealike", "cc-by-sa"),
    ("licensed under [a] [the] creative commons attribution 4 0 international", "cc-by"),
)
# Bytes to words: letters lowered, digits and everything beyond ASCII kept, the rest turned into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class TokenAutomaton:
    """A template as states and edges: on a given word, on any word, or on none."""

    def __init__(self, template: str):
        self.on_word: list[dict[str, int]] = [{}]
        self.on_any: list[int | None] = [None]
        self.free: list[list[int]] = [[]]
        end = 0
        for part in re.findall(r"\[[^]]*\]|<\d+>|[^\s\[\]<>]+", template):
            start = end
            if part[0] == "<":
                steps = [None] * int(part[1:-1])
            else:
                steps = part.strip("[]").split()
            skips = [end]
            for word in steps:
                self.on_word.append({})
                self.on_any.append(None)
                self.free.append([])
                if word is None:
                    self.on_any[end] = end + 1
                else:
                    self.on_word[end][word] = end + 1
                end += 1
                skips.append(end)
            if part[0] == "[":
                self.free[start].append(end)
            elif part[0] == "<":
                for state in skips[:-1]:
                    self.free[state].append(end)
        self.end = end

    def _closed(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            new = [s for s in self.free[waiting.pop()] if s not in states]
            states.update(new)
            waiting += new
        return states

    def first_words(self) -> set[str]:
        """The words an accepted text can start with."""
        return {w for s in self._closed({0}) for w in self.on_word[s]}

    def match(self, words: list[str], start: int) -> int:
        """End of the shortest accepted run of words that begins at ``start``, or -1."""
        states = self._closed({0})
        for place in range(start, len(words)):
            word = words[place]
            after = {self.on_word[s][word] for s in states if word in self.on_word[s]}
            after.update(self.on_any[s] for s in states if self.on_any[s] is not None)
            if not after:
                return -1
            states = self._closed(after)
            if self.end in states:
                return place + 1
        return -1


class LicenseScanner:
    """Finds phrases and templates in one text; built once per task."""

    def __init__(self, templates=TEMPLATES, phrases=PHRASES):
        self.phrases = [(f" {phrase} ".encode(), label) for phrase, label in phrases]
        self.automata = [(TokenAutomaton(template), label) for template, label in templates]
        self.by_first: dict[str, list[tuple[TokenAutomaton, str]]] = {}
        for automaton, label in self.automata:
            for word in automaton.first_words():
                self.by_first.setdefault(word, []).append((automaton, label))

    def __call__(self, text: str) -> tuple[int, list[int], list[str], list[str], int]:
        """(words, starts of phrases, their labels, labels of templates, words inside license wording)."""
        found = text.encode().translate(WORD_BYTES).split()
        joined = b" " + b" ".join(found) + b" "
        starts, base, labels, covered = [], set(), set(), set()
        for phrase, label in self.phrases:
            at, first, counted = joined.find(phrase), 0, 0
            while at >= 0:
                first += joined.count(b" ", counted, at)
                counted = at
                starts.append(first)
                covered.update(range(first, first + phrase.count(b" ") - 1))
                base.add(label)
                at = joined.find(phrase, at + 1)
        if b" licens" in joined or b" permi" in joined or b" public " in joined:
            words = [w.decode() for w in found]
            for place, word in enumerate(words):
                for automaton, label in self.by_first.get(word, ()):
                    end = automaton.match(words, place)
                    if end >= 0:
                        labels.add(label)
                        covered.update(range(place, end))
        return len(found), sorted(starts), sorted(base), sorted(base | labels), len(covered)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES, phrases=PHRASES) -> DataFrame:
    """Licenses named or quoted in every whole text, one row per input row.

    Columns: doc_id, n_words, ``places`` (word numbers at which a set phrase
    starts), base_labels (of phrases), labels (of phrases and templates), and
    license_words, the number of words inside such wording.  A template accepts
    a run of words when its mandatory words all stand in order, with nothing
    between them but its optional and replaceable parts.  Null and empty texts
    have no words and no labels.
    """
    columns = {"n_words": "bigint", "places": "array<bigint>", "base_labels": "array<string>", "labels": "array<string>", "license_words": "bigint"}
    return map_texts(texts_of(docs, id_col, text_col), columns, lambda: LicenseScanner(templates, phrases))


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every row of ``documents``; score is the share of words inside license wording."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        F.when(F.col("n_words") > 0, F.col("license_words") / F.col("n_words")).otherwise(F.lit(0.0)).alias("score"),
    )
