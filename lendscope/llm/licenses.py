"""License scan: names of licenses, and license texts matched against template markup.

A template is the wording of a notice with two kinds of markup: ``[...]`` is
optional, ``<n>`` stands for up to n words of any kind (holders, years,
project names). It is compiled into an automaton over words whose states are
the template's words; a passage is accepted only if every mandatory word is
there, in order, with nothing else between.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lendscope.llm.batches import small_batches

# License names that are looked up as plain phrases, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Public license notices and texts. [..] is optional, <n> is up to n words.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [,] version 2[.]0",
    "gpl-2.0": "licensed under the gnu general public license [as published by the free software foundation] [,] [either] version 2",
    "gpl-3.0": "licensed under the gnu general public license [as published by the free software foundation] [,] [either] version 3",
    "gpl-notice": """you can redistribute it and or modify it under the terms of the gnu general public license
        as published by the free software foundation [either] version <2> of the license or [at your option] any later version""",
    "mit-notice": "[released|licensed] under the mit license",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files [the software] to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
        and to permit persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [including the next paragraph] shall be included in all
        copies or substantial portions of the software""",
    "isc-text": """permission to use copy modify and or distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd-text": """redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met [1] redistributions of source code must retain the above copyright notice
        this list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the above
        copyright notice this list of conditions and the following disclaimer in the documentation and or other materials
        provided with the distribution""",
    "cc-by-4.0": "licensed under [a] [creative commons attribution|cc by] [license] 4 0",
    "cc-by-nc-4.0": "licensed under [a] cc by nc [license] 4 0",
    "cc-by-sa-4.0": "licensed under [a] cc by sa [license] 4 0",
}

# Words are runs of digits, a-z and everything above ASCII; the rest parts them.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class Template:
    """An automaton over words. A state is a place in the template; ``follows`` lists the places after it."""

    def __init__(self, label: str, markup: str):
        self.label = label
        self.at: list[bytes | None] = []  # the word of each place; None takes any word
        self.follows: list[set[int]] = []
        self.first: set[int] = set()
        ends, starts = {-1}, self.first  # places that may come last so far; -1 is before the first
        for part in re.findall(r"\[[^\]]*\]|<\d+>|[^\[<]+", markup):
            if part[0] == "[":
                after = set(ends)
                for choice in part[1:-1].split("|"):
                    after |= self._add(words_of(choice), ends, starts)
                ends = after
            elif part[0] == "<":
                for _ in range(int(part[1:-1])):
                    ends = ends | self._add([None], ends, starts)
            else:
                ends = self._add(words_of(part), ends, starts)
        self.last = ends - {-1}
        # a run of mandatory words that any match contains is what a text is searched for first
        runs = [b" ".join(words_of(x)) for x in re.split(r"\[[^\]]*\]|<\d+>", markup)]
        self.anchor = b" " + max(runs, key=len) + b" "

    def _add(self, words: list, ends: set[int], starts: set[int]) -> set[int]:
        for word in words:
            place = len(self.at)
            self.at.append(word)
            self.follows.append(set())
            for end in ends:
                (starts if end < 0 else self.follows[end]).add(place)
            ends = {place}
        return ends

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest match that begins at word ``start`` ends; -1 if there is none."""
        end, open_ = -1, self.first
        for i in range(start, len(words)):
            here = {p for p in open_ if self.at[p] is None or self.at[p] == words[i]}
            if not here:
                break
            if here & self.last:
                end = i + 1
            open_ = set().union(*(self.follows[p] for p in here))
        return end


@lru_cache(maxsize=1)
def _templates() -> list[Template]:
    return [Template(label, markup) for label, markup in TEMPLATES.items()]


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """First words of all places where ``phrase`` stands in ``joined`` (words with blanks on both sides)."""
    found, at, seen, word = [], joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", seen, at)
        seen = at
        found.append(word)
        at = joined.find(phrase, at + 1)
    return found


def scan(text: str | None) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int]]]:
    """Word count, named licenses ``(label, word)`` and matched templates ``(label, first word, end)`` of a text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    named = [(label, at) for phrase, label in PHRASES.items() for at in _places(joined, f" {phrase} ".encode())]
    matched = []
    for template in _templates():
        reach = len(template.at)
        tried = -1
        for anchor in _places(joined, template.anchor):
            for start in range(max(tried + 1, anchor - reach), anchor + 1):
                tried = start
                if (end := template.match(words, start)) >= 0:
                    matched.append((template.label, start, end))
    return len(words), sorted(named, key=lambda x: x[1]), matched


SCAN_SCHEMA = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_base", LongType()),
        StructField("first_word", LongType()),
        StructField("last_word", LongType()),
        StructField("base_labels", StringType()),
        StructField("labels", StringType()),
        StructField("score", DoubleType()),
    ]
)


@pandas_udf(SCAN_SCHEMA)
def license_summary(texts: pd.Series) -> pd.DataFrame:
    """A text's license names and notices.

    ``score`` is 1 if a whole notice matched, 0.5 if a license is only named,
    0 otherwise. Null texts count as empty; places are null where none is.
    """
    rows = []
    for text in texts:
        n_words, named, matched = scan(text)
        base = sorted({label for label, _ in named})
        both = sorted({*base, *(label for label, _, _ in matched)})
        places = (named[0][1], named[-1][1]) if named else (None, None)
        rows.append((n_words, len(named), *places, ",".join(base), ",".join(both), 1.0 if matched else 0.5 * bool(named)))
    out = pd.DataFrame(rows, columns=SCAN_SCHEMA.names)
    return out.astype({"first_word": "Int64", "last_word": "Int64"})


def documents_scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names or carries, and where."""
    small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", license_summary("text").alias("found")).select("doc_id", "found.*")
