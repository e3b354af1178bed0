"""License scans by an exact set-containment join of text blocks with notices.

The blocks of a text are all its runs of ``SPREAD`` times as many words as the
notice has.  They go across line breaks, because notices are often wrapped.  A
block matches if it contains at least ``CONTAINMENT`` of the notice's distinct
words.  The notices' words are ordered by how rare they are in the whole corpus.
A block that matches must hold one of the few rarest words of the notice (prefix
filter) and, from its first word of the notice on, enough of them (length and
positional filter), so hardly any block is compared in full, and no match is missed.
Words that tell a license from its relatives, such as its version, must all be there,
in the notice's order: version 2 of a license is not its version 3.

Notices are a fixed, small library; each task compares its own texts with it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.tables import documents

CONTAINMENT = 0.85
#: With 2, a notice may have as many other words between its own, such as comment marks or additions.
SPREAD = 2
#: Phrases that count wherever their words stand next to each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices by label, in the wording in which they are usually given.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
)
_WORD = W.byte_table(range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100))
SCANNED = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _words(texts: pa.Array) -> tuple:
    data, bounds = W.text_bytes(texts)
    data = W.lower(data)
    start, end, first = W.spans(_WORD[data], bounds)
    return data, bounds, start, W.hashes(data, start, end), first


def _hashed(text: str) -> list[int]:
    return _words(pa.array([text]))[3].tolist()


def word_counts(docs: DataFrame, vocabulary: list[int]) -> dict[int, int]:
    """How often each word of the vocabulary, given by hash, occurs in all texts."""
    known = np.array(sorted(vocabulary), np.uint64)

    def count(batches):
        total = np.zeros(len(known), np.int64)
        for batch in W.runs(batches):
            hashed = _words(batch.column("text"))[3]
            at = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
            total += np.bincount(at[known[at] == hashed], minlength=len(known))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(known), dtype=np.int32), "n": total})

    found = docs.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return dict.fromkeys(known.tolist(), 0) | {int(known[r["word"]]): r["n"] for r in found}


class Notice(NamedTuple):
    """A notice; its words are numbers in the vocabulary, and ``own`` and ``rare`` are tables over it.

    ``telling`` are those of its words that its label has too.
    """

    label: str
    words: list[int]
    telling: list[int]
    needed: int
    own: np.ndarray
    rare: np.ndarray


class Match(NamedTuple):
    """A run of words, from ``first`` to ``last``, that holds enough of a notice."""

    notice: Notice
    first: int
    last: int
    shared: frozenset[int]
    share: float
    fit: tuple[float, int]


def matches(notice: Notice, place: np.ndarray, word: np.ndarray, end: np.ndarray) -> Iterator[Match]:
    """The matches of a notice, each as the shortest run from its first word on.

    ``place`` tells where words of the vocabulary stand, ``word`` which they are
    and ``end`` where the text of each ends.  ``fit`` compares matches: by the
    share of the notice's neighbouring words that are neighbours here too, then by size.
    """
    own = notice.own[word]
    place, word, end = place[own], word[own], end[own]
    here = np.arange(len(place))
    beyond = np.searchsorted(place, np.minimum(place + SPREAD * len(notice.words), end))
    rare = np.concatenate([[0], np.cumsum(notice.rare[word])])
    pairs, size = set(zip(notice.words, notice.words[1:])), len(set(notice.words))
    for i in np.flatnonzero((beyond - here >= notice.needed) & (rare[beyond] > rare[here])):
        at, words = place[i : beyond[i]].tolist(), word[i : beyond[i]].tolist()
        shared, kept, told = set(), set(), 0
        for j, w in enumerate(words):
            if j and w == words[0]:
                break  # the run from the next word on holds the same words
            if j and at[j] == at[j - 1] + 1:
                kept.add((words[j - 1], w))
            tells = told < len(notice.telling) and w == notice.telling[told]
            told += tells
            if w not in shared or tells:
                shared.add(w)
                if len(shared) >= notice.needed and told == len(notice.telling):
                    fit = (len(kept & pairs) + 1) / (len(pairs) + 1)
                    yield Match(notice, at[0], at[j], frozenset(shared), len(shared) / size, (fit, size))


def covered(match: Match, by_first: dict[int, list[Match]], widest: int) -> bool:
    """Whether one better match holds the same words in the same place."""
    return any(
        m.fit > match.fit and m.last >= match.last and match.shared <= m.shared
        for first in range(match.last - widest + 1, match.first + 1)
        for m in by_first.get(first, ())
    )


def scan_licenses(docs: DataFrame, notices: tuple = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, word and phrase counts, labels and ``score`` for every row.

    A notice matches only with the words that its label has too, in their order.
    A text has the labels of all notices that match, but for those that only
    match words of a better match, as CC BY does inside CC BY-NC.  ``score`` is
    the largest share of a notice found, 1 with a phrase and 0 without either.  An empty or null text has no words and no labels.  Rows
    that repeat are scanned each by itself; further columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    hashed_notices = [_hashed(text) for _, text in notices]
    vocabulary = sorted(set().union(*hashed_notices))
    counts = word_counts(rows, vocabulary)
    known, number = np.array(vocabulary, np.uint64), {w: i for i, w in enumerate(vocabulary)}
    library = []
    for (label, _), hashed_notice in zip(notices, hashed_notices):
        rarest_first = sorted(set(hashed_notice), key=lambda w: (counts[w], w))
        needed = max(math.ceil(containment * len(rarest_first) - 1e-9), 1)
        own, rare = np.isin(known, np.array(rarest_first, np.uint64)), np.isin(known, np.array(rarest_first[: len(rarest_first) - needed + 1], np.uint64))
        in_label = set(_hashed(label))
        telling = [number[w] for w in hashed_notice if w in in_label]
        library.append(Notice(label, [number[w] for w in hashed_notice], telling, needed, own, rare))
    widest = SPREAD * max((len(notice.words) for notice in library), default=0)
    phrases = [(np.array(_hashed(p), np.uint64), label) for p, label in PHRASES.items()]

    def scan(batches):
        for batch in W.runs(batches):
            data, bounds, start, hashed, first = _words(batch.column("text"))
            n = batch.num_rows
            base, labels, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
            places = [[] for _ in range(n)]
            owner = W.owners(first)
            for phrase, label in phrases:
                size = len(phrase)
                if len(hashed) < size:
                    continue
                hit = owner[size - 1 :] == owner[: len(owner) - size + 1]
                for j, word in enumerate(phrase):
                    hit &= hashed[j : len(hashed) - size + 1 + j] == word
                for i in np.flatnonzero(hit):
                    base[owner[i]].add(label)
                    score[owner[i]] = 1.0
                    places[owner[i]].append(int(i - first[owner[i]]))
            if len(hashed):
                at = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
                member = known[at] == hashed
                place = np.flatnonzero(member)
                found = [m for notice in library for m in matches(notice, place, at[place], first[owner[place] + 1])]
                by_first = defaultdict(list)
                for m in found:
                    by_first[m.first].append(m)
                for m in found:
                    i = owner[m.first]
                    score[i] = max(score[i], m.share)
                    if m.notice.label not in labels[i] and not covered(m, by_first, widest):
                        labels[i].add(m.notice.label)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": np.diff(first),
                    "n_base": pa.array([len(p) for p in places], pa.int64()),
                    "first_word": pa.array([min(p, default=None) for p in places], pa.int64()),
                    "last_word": pa.array([max(p, default=None) for p in places], pa.int64()),
                    "base_labels": [",".join(sorted(b)) for b in base],
                    "labels": [",".join(sorted(b | m)) for b, m in zip(base, labels)],
                    "score": score,
                }
            )

    return rows.mapInArrow(scan, f"doc_id {id_type}, {SCANNED}")


def licenses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return scan_licenses(documents(spark, data_dir, "doc_id", "text"))
