"""Personal data in texts: four kinds by their exact form, others by a trained character tagger.

E-mail addresses, IP addresses, card numbers and international phone numbers
have a form that can be tested, so patterns find them.  People also write
addresses as ``name (at) host (dot) org`` and phone, social-security and bank
numbers in dozens of national forms.  For these a bidirectional LSTM with CRF
transitions (``tagger``) is trained on spans labelled where they were written
into stretches of the corpus, next to dates, amounts, versions, plain digits
and other look-alikes that are labelled as nothing.

A span of either tagged kind holds a digit or an ``at`` in brackets.  Only the
places within ``REACH`` characters of one are read, in windows that overlap by
half.  Where two windows overlap their scores are blended, each counting more
towards its middle; every window is decoded on the blended scores and decides
for its middle half, so the tags of a text fit together across windows.  A
tagged span that touches one found by pattern gives way to it.

Positions are in code points, with an exclusive end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.tables import documents
from custlife.llm.tagger import Tagger, characters

#: Kinds found by pattern, then those found by the tagger.
PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("address", "number")
KINDS = PATTERN_KINDS + TAGGED_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = r"[0-9]|[\[({<] ?[aA][tT] ?[\])}>]"

WINDOW, REACH = 64, 40
#: Windows decoded at a time.
WINDOWS = 512
#: Digits in a tagged number: from a local phone number to the longest bank account number.
LEAST_DIGITS, MOST_DIGITS = 7, 34
#: Texts whose stretches the training spans are written into, and the number of training windows.
TRAINING_TEXTS, TRAINING_WINDOWS = 500, 6000


def emails(text: str) -> Iterator[tuple[int, int]]:
    """The spans of e-mail addresses, found from their ``@`` so that a long run of letters costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield start, free
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def patterned(text: str) -> list[tuple[int, int, int]]:
    """Rank of the kind, start and end of all that the patterns find, in this order."""
    found = [(0, *span) for span in emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for rank, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (rank == 3 or passes_luhn(digits)):
                found.append((rank, *m.span()))
    return found


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text within ``REACH`` of a trigger."""
    start = end = None
    for m in re.finditer(_TRIGGER, text):
        if end is not None and m.start() - REACH <= end:
            end = m.end() + REACH
            continue
        if end is not None:
            yield start, min(end, len(text))
        start, end = max(m.start() - REACH, 0), m.end() + REACH
    if end is not None:
        yield start, min(end, len(text))


def _window_starts(text: str) -> Iterator[tuple[int, bool]]:
    """Where each window begins, and whether it goes on from the one before."""
    for start, end in _stretches(text):
        for at in range(start, end, WINDOW // 2):
            yield at - WINDOW // 4, at > start


def _blended(scores: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Scores where the halves that two windows share are a mean, weighted towards each window's middle."""
    half = WINDOW // 2
    first = np.flatnonzero(joined[1:])
    weight = np.linspace(1, 0, half, dtype=np.float32)[:, None, None]
    shared = weight * scores[half:, first] + (1 - weight) * scores[:half, first + 1]
    scores[half:, first] = shared
    scores[:half, first + 1] = shared
    return scores


def _read(text: str, model: Tagger) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and their tags, in order, in blocks of bounded size."""
    found = list(_window_starts(text))
    for at in range(0, len(found), WINDOWS):
        block = found[at : at + WINDOWS]
        windows = np.zeros((len(block), WINDOW), np.int64)
        for row, (start, _) in zip(windows, block):
            inside = characters(text[max(start, 0) : start + WINDOW])
            row[max(-start, 0) : max(-start, 0) + len(inside)] = inside
        tags = model.best(_blended(model.scores(windows), np.array([joined for _, joined in block])))
        middle = np.arange(WINDOW // 4, WINDOW - WINDOW // 4)
        yield (np.array([[start] for start, _ in block]) + middle).ravel(), tags[middle].T.ravel()


def tagged(text: str, model: Tagger) -> Iterator[tuple[int, int, int]]:
    """Rank of the kind, start and end of the tagger's spans.  Tags are 0, then begin and inside for each kind."""
    spans, last = [], None
    for places, tags in _read(text, model):
        for i in np.flatnonzero(tags):
            place, tag = int(places[i]), int(tags[i])
            kind = (tag - 1) // 2
            if last == (place - 1, kind) and tag % 2 == 0:
                spans[-1][2] = place + 1
            else:
                spans.append([kind, place, place + 1])
            last = (place, kind)
    for kind, start, end in spans:
        words = text[start:end]
        if re.search(_TRIGGER, words) and (kind == 0 or LEAST_DIGITS <= sum("0" <= c <= "9" for c in words) <= MOST_DIGITS):
            yield len(PATTERN_KINDS) + kind, start, end


def personal_spans(text: str, model: Tagger) -> list[tuple[int, int, int]]:
    """All spans, by kind and start.  Tagged ones never touch those found by pattern."""
    found = patterned(text)
    taken = sorted((start, end) for _, start, end in found)
    starts, ends = np.array([s for s, _ in taken]), np.maximum.accumulate([e for _, e in taken]) if taken else np.zeros(0)
    for span in tagged(text, model):
        before = np.searchsorted(starts, span[2])
        if before == 0 or ends[before - 1] <= span[1]:
            found.append(span)
    return sorted(found)


# Training spans.


def _example(pick: np.random.Generator) -> tuple[str, int]:
    """A made-up piece of text and its tagged kind, or -1 for a look-alike."""

    def d(n):
        return "".join(str(c) for c in pick.integers(0, 10, n))

    def name(low, high):
        return "".join(pick.choice(list("abcdefghijklmnoprstuvwyz"), pick.integers(low, high)))

    def one(*forms):
        return forms[pick.integers(len(forms))]()

    def written_address():
        user = name(2, 9) + one(lambda: "", lambda: "." + name(3, 9), lambda: d(2), lambda: "_" + name(2, 6))
        left, right = one(lambda: "()", lambda: "[]", lambda: "{}", lambda: "<>")
        gap = one(lambda: "", lambda: " ")
        dot = one(lambda: ".", lambda: f"{gap}{left}dot{right}{gap}", lambda: " dot ")
        return f"{user}{gap}{left}{one(lambda: 'at', lambda: 'AT')}{right}{gap}{name(3, 10)}{dot}{one(lambda: 'com', lambda: 'org', lambda: 'de', lambda: 'net')}"

    kind = int(pick.integers(0, 6))
    if kind <= 1:
        return written_address(), 0
    if kind <= 3:
        return one(
            lambda: f"({d(3)}) {d(3)}-{d(4)}",
            lambda: f"{d(3)}-{d(3)}-{d(4)}",
            lambda: f"{d(3)}.{d(3)}.{d(4)}",
            lambda: f"{d(3)}-{d(2)}-{d(4)}",
            lambda: f"0{d(3)}/{d(7)}",
            lambda: f"0{d(1)} {d(2)} {d(2)} {d(2)} {d(2)}",
            lambda: f"{name(2, 3).upper()}{d(2)} {d(4)} {d(4)} {d(4)} {d(4)} {d(2)}",
        ), 1
    return one(
        lambda: d(pick.integers(1, 21)),
        lambda: d(16),
        lambda: " ".join(d(4) for _ in range(4)),
        lambda: f"{d(4)}-{d(2)}-{d(2)}",
        lambda: f"{d(2)}.{d(2)}.{d(4)}",
        lambda: f"{d(2)}:{d(2)}:{d(2)}",
        lambda: f"${d(2)},{d(3)}.{d(2)}",
        lambda: f"{d(1)}.{d(2)}.{d(1)}",
        lambda: ".".join(str(n) for n in pick.integers(0, 256, 4)),
        lambda: "".join(pick.choice(list("0123456789abcdef"), pick.integers(20, 45))),
        lambda: "".join(pick.choice(list("0123456789ABCDEF"), pick.integers(20, 45))),
        lambda: f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}",
        lambda: f"({d(1)})",
        lambda: f"{d(3)}-{d(3)}",
        lambda: "-".join("".join(pick.choice(list("0123456789abcdef"), n)) for n in (8, 4, 4, 4, 12)),
        lambda: "(at) ",
        lambda: f"{name(2, 9)}@{name(3, 10)}.com",
    ), -1


def labelled_windows(contexts: list[str], n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of text with made-up spans and look-alikes written into them, and the tag of every character."""
    pick = np.random.default_rng(seed)
    contexts = [c for c in contexts if c] or [" "]
    windows, tags = np.zeros((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    for window, tag in zip(windows, tags):
        text, marks = "", [0] * (3 * WINDOW)
        while len(text) < WINDOW:
            around = contexts[pick.integers(len(contexts))]
            cut = int(pick.integers(0, len(around) + 1))
            text += around[cut : cut + int(pick.integers(2, WINDOW))] + (" ", " ", " ", "\n")[pick.integers(4)]
            words, kind = _example(pick)
            if kind >= 0:
                marks[len(text) : len(text) + len(words)] = [2 * kind + 1] + [2 * kind + 2] * (len(words) - 1)
            text += words + (" ", " ", ". ", ", ", ") ")[pick.integers(5)]
        at = int(pick.integers(-WINDOW // 4, len(text) - WINDOW * 3 // 4 + 1))
        inside, shift = characters(text[max(at, 0) : at + WINDOW]), max(-at, 0)
        window[shift : shift + len(inside)] = inside
        tag[shift : shift + len(inside)] = marks[max(at, 0) : max(at, 0) + len(inside)]
    return windows, tags


def train(docs: DataFrame, texts: int = TRAINING_TEXTS, windows: int = TRAINING_WINDOWS, seed: int = 0) -> Tagger:
    """A tagger trained on spans written into stretches of ``texts`` documents, chosen by a hash of their text."""
    place = F.pmod(F.xxhash64("text"), F.length("text")).cast("int") + 1
    stretch = F.regexp_replace(F.substring("text", place, F.lit(2 * WINDOW)), "[0-9@]", "").alias("stretch")
    # Only stretches travel: every task sends its first ones to the driver.
    found = docs.filter(F.length("text") > 0).select(F.xxhash64("text", F.lit(seed)).alias("order"), stretch)
    contexts = [r["stretch"] for r in found.orderBy("order", "stretch").limit(texts).collect()]
    return Tagger(1 + 2 * len(TAGGED_KINDS), seed).fit(*labelled_windows(contexts, windows, seed), seed=seed)


def find_personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: an array of ``kind``, ``start`` and ``end`` by kind and start.

    A null or empty text has none.  Rows that repeat are read each by itself,
    and further columns are ignored.
    """

    def find(batches: Iterable[pa.RecordBatch]):
        for batch in W.runs(batches):
            text = batch.column("text").fill_null("")
            spans = [()] * len(text)
            for i in np.flatnonzero(pc.match_substring_regex(text, _TRIGGER + "|@").to_numpy(zero_copy_only=False)):
                spans[i] = [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in personal_spans(text[i].as_py(), model)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long>>")


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans, and all spans of every document."""
    docs = documents(spark, data_dir, "doc_id", "text")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return find_personal_data(docs, train(docs)).select(
        "doc_id", *map(number, PATTERN_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans")
    )
