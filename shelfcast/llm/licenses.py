"""Search for licence phrases and for short licence notices with small errors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are looked for word by word, without errors, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices that may have errors, as words joined by spaces, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under a creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge to any person": "mit",
    "released under the mit license": "mit",
    "subject to the terms of the mozilla public license": "mpl",
}

#: A notice may have one wrong, missing or added character for each so many of its own.
CHARS_PER_ERROR = 12

_WORD = re.compile("[^\\x00-/:-`{-\\x7f]+")


def _parts(notice: str, errors: int) -> Iterator[tuple[int, str]]:
    """The notice in ``errors + 1`` parts, with their places: no matter where the errors are,
    one part has none."""
    bounds = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    return ((a, notice[a:b]) for a, b in zip(bounds, bounds[1:]))


@cache
def _search() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    """One automaton for the parts of all notices, and each notice's pattern with errors."""
    parts, patterns = {}, {}
    for notice in NOTICES:
        errors = len(notice) // CHARS_PER_ERROR
        patterns[notice] = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}")
        for at, part in _parts(notice, errors):
            parts.setdefault(part, []).append((notice, at, errors))
    automaton = ahocorasick.Automaton()
    for part, places in parts.items():
        automaton.add_word(part, (len(part), places))
    automaton.make_automaton()
    return automaton, patterns


def find_notices(words: str) -> list[tuple[str, int, int, int]]:
    """``(notice, start, end, errors)`` of the notices in a text of words joined by spaces."""
    automaton, patterns = _search()
    found, searched = [], dict.fromkeys(patterns, -1)
    for last, (length, places) in automaton.iter(words):
        for notice, at, errors in places:
            start = last + 1 - length - at
            if start + len(notice) // 2 <= searched[notice]:
                continue
            window = max(0, start - errors), start + len(notice) + errors
            match = patterns[notice].search(words, *window)
            if match:
                found.append((notice, match.start(), match.end(), sum(match.fuzzy_counts)))
                searched[notice] = match.end()
    return found


def scan_text(text: str | None) -> tuple:
    """The row that ``scan`` returns for one text."""
    words = _WORD.findall((text or "").encode().lower().decode())
    joined = f" {' '.join(words)} "
    # A space stands before each word, so the spaces up to a place number its word.
    spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == ord(" "))
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = joined.find(f" {phrase} ")
        while at >= 0:
            places.append(int(np.searchsorted(spaces, at)))
            base.add(label)
            at = joined.find(f" {phrase} ", at + 1)
    spans, score = [], float(bool(places))
    for notice, start, end, errors in find_notices(joined):
        spans.append({"label": NOTICES[notice], "first_word": max(int(np.searchsorted(spaces, start, "right")) - 1, 0),
                      "last_word": int(np.searchsorted(spaces, end)) - 1, "errors": errors})
        score = max(score, 1 - errors / len(notice))
    labels = base | {s["label"] for s in spans}
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, spans)


_COLUMNS = {
    "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
    "base_labels": "string", "labels": "string", "score": "double",
    "spans": "array<struct<label: string, first_word: long, last_word: long, errors: long>>",
}


def scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  A to Z are
    lower-cased; words are runs of digits, letters and characters beyond ASCII.  Returns, one
    row per input row, ``n_words``; ``n_base``, the places where a phrase stands word by
    word; ``first_word, last_word``, where the first and last of them begin, null if there
    is none; ``base_labels`` of the phrases and ``labels`` of phrases and notices, sorted and
    joined by commas; ``score``, 1 for a phrase and less for a notice with errors; and
    ``spans``, the notices by their words.  A null text is like an empty one.

    The parts of a notice that errors can't all reach are searched for exactly, all at once;
    only around such places is the notice itself matched with errors.
    """
    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in _COLUMNS.items()))
    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan_text(t) for t in texts], columns=list(_COLUMNS))
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")
