"""Source divergences against a brute-force count in whole numbers.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from custlife.llm import divergence

SCHEMA = "lang string, source string, text string, value long, term string"


def count_all(rows, least, top):
    in_docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole, of = shares(sum((counts[lang, s] for s in names), Counter())), {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(apart(of[s][t], of[o][t]) for t in kept), o.encode()) for o in names if o != s]
            more = [(-apart(of[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Two languages, ties, null columns, repeated rows, a long text, and a language with too few documents."""
    pick = random.Random(5)
    words = ["Ab", "ab", "É", "é", "cd9ef", "zz", "中文", "tie", "Tie", "x-y"]
    rows = [(pick.choice(("en", None)), pick.choice(("a", "b", "ü", None)), " ".join(pick.choices(words, k=pick.randrange(20)))) for _ in range(120)]
    return [*rows, rows[0], ("en", "only", None), ("en", "long", "ab. " * 50_000), ("rare", "a", "one"), ("rare", "b", "two")]


@pytest.mark.parametrize("small_tables", [False, True])
def test_equals_brute_force(spark, rows, monkeypatch, small_tables):
    if small_tables:
        for name in ("HELD_ENTRIES", "SOURCE_BLOCK", "CELLS"):
            monkeypatch.setattr(divergence, name, 3)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    found = [tuple(r) for r in divergence.divergences(docs, 10, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == count_all(rows, 10, 4)


def test_no_documents(spark):
    assert divergence.divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_large_counts():
    for count, total in ((7 * 10**14 + 3, 9 * 10**15 - 1), (5, 5), (1, 9 * 10**15 - 1)):
        assert divergence.shares(count, total) == 1 + 10**9 * count // total
