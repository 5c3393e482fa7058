"""Find licence notices: exact phrases, and runs of words that contain most of a known notice.

The second part is a set-similarity join.  Words are ordered by how rare they are in
the corpus.  A run holds at least a share ``t`` of a notice's ``n`` words only if it has
one of the notice's ``n - ceil(t * n) + 1`` rarest words, so only texts with such
a word, and with enough of the others, are split into runs and compared.

Only DataFrame functions run here: no Python on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER = r"[0-9a-z\x{80}-\x{10FFFF}]"  # in lower-cased text: digits, a-z and everything beyond ASCII
WORD = LETTER + "+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
CONTAINMENT = 0.8
RUN = 2  # length of the compared runs, in lengths of the notice: leaves room for comment marks and inserted words

# Opening sentences of common licence notices, by label.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}


# A word's neighbour on either side must not belong to the word.
_START, _END = f"(?<!{LETTER})", f"(?!{LETTER})"


def _any_of(words: Iterable[str]) -> str:
    return _START + "(?:" + "|".join(w.replace(" ", GAP) for w in words) + ")" + _END


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _literals(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values))


def rank_words(docs: DataFrame, words: Iterable[str]) -> list[str]:
    """``words`` by the number of documents that hold them, rarest first.

    One pass over all texts gives one row with a count per word.
    """
    words = sorted(set(words))
    text = F.lower("text")
    # Substring search is much cheaper than matching whole words, and the order only steers the filters.
    counts = docs.select(*[F.count_if(text.contains(w)).alias(w) for w in words]).first()
    return sorted(words, key=lambda w: (counts[w], w))


def _most_shared(tokens: Column, words: list[str], length: int) -> Column:
    """How many of ``words`` the fullest run of ``length`` tokens holds; it can be moved to begin with one of them."""
    starts = F.array_compact(F.transform(tokens, lambda token, at: F.when(token.isin(words), at + 1)))
    return F.array_max(F.transform(starts, lambda start: F.size(F.array_intersect(_literals(words), F.slice(tokens, start, length)))))


def _notice_hits(text: Column, notices: Mapping[str, list[str]], ranked: list[str], containment: float) -> Column:
    """The notices that some run of words in ``text`` contains: array of (``label``, ``contained``).

    ``notices`` has each notice's words in order.  A run is ``RUN`` times as long as the
    notice, wherever its lines break.
    """
    order = {word: n for n, word in enumerate(ranked)}
    plans = []
    for label, words in notices.items():
        distinct = sorted(set(words), key=order.__getitem__)
        needed = math.ceil(containment * len(distinct) - 1e-9)
        prefix = distinct[: len(distinct) - needed + 1]
        # Substrings find every whole word and some more, so no notice is lost here.
        held = reduce(add, (text.contains(w).cast("int") for w in distinct))
        may_match = reduce(or_, (text.contains(w) for w in prefix)) & (held >= needed)
        plans.append((label, distinct, needed, RUN * len(words), may_match))

    def compare(tokens: Column) -> Column:
        hits = []
        for label, theirs, needed, length, may_match in plans:
            most = F.when(may_match, _most_shared(tokens, theirs, length))
            hits.append(F.when(most >= needed, F.struct(F.lit(label).alias("label"), (most / len(theirs)).alias("contained"))))
        return F.array_compact(F.array(*hits))

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.when(reduce(or_, (p[-1] for p in plans)), F.flatten(F.transform(F.array(words), compare)))


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Licence labels of every document.

    Needs ``text``.  Returns one row per input row: ``row`` (the input row as a
    struct, so no column name can clash), ``n_words``, ``n_base`` (places where a phrase
    stands), ``first_word`` and ``last_word`` (smallest and largest start of a phrase,
    counted in words from 0; else null), ``base_labels`` (of the phrases), ``labels`` (also of
    ``notices`` of which one run of words holds at least ``containment`` of the distinct words), both
    sorted arrays, and ``score``: 1 with a phrase, else the largest share of a notice found, else 0.

    Null texts count as empty.  Letters compare without case.
    """
    own_words = {label: re.findall(r"[0-9a-z]+", notice.lower()) for label, notice in notices.items()}
    ranked = rank_words(docs, (w for words in own_words.values() for w in words))
    phrase = _any_of(phrases)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.lower(F.coalesce(docs["text"], F.lit(""))).alias("text"))
    text, found = F.col("text"), F.col("n_base") > 0
    hint = reduce(or_, (reduce(and_, (text.contains(word) for word in p.split())) for p in phrases))
    rows = rows.withColumn("n_words", _n_words(text)).withColumn("n_base", F.when(hint, F.regexp_count(text, F.lit(phrase)).cast("long")).otherwise(0))
    before_first = F.element_at(F.split(text, phrase, 2), 1)
    before_last = F.regexp_extract(text, f"(?s)^(.*){phrase}", 1)
    base = F.array_compact(F.array(*[F.when(text.rlike(_any_of([p])), F.lit(label)) for p, label in phrases.items()]))
    rows = rows.withColumn("hits", _notice_hits(text, own_words, ranked, containment))
    rows = rows.withColumn("base_labels", F.when(found, F.array_sort(F.array_distinct(base))).otherwise(F.array().cast("array<string>")))
    more = F.coalesce(F.col("hits.label"), F.array().cast("array<string>"))
    best = F.coalesce(F.array_max("hits.contained"), F.lit(0.0))
    return rows.select(
        "row",
        "n_words",
        "n_base",
        F.when(found, _n_words(before_first)).alias("first_word"),
        F.when(found, _n_words(before_last)).alias("last_word"),
        "base_labels",
        F.array_sort(F.array_union("base_labels", more)).alias("labels"),
        F.when(found, F.lit(1.0)).otherwise(best).alias("score"),
    )
