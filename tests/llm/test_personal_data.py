"""Personal data: patterns against plain regular expressions, the tagger by gradients and held-out accuracy.

All names, addresses and numbers here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from custlife.llm import personal_data as P
from custlife.llm import tagger

CONTEXTS = ["sie kam am Abend nach Hause und las, was auf dem Tisch lag", "the men at the door (both) had nothing to say. Then\nthey left", "élan à côté"]
SCHEMA = "doc_id long, text string, spans string, kind int"


@pytest.fixture(scope="module")
def model():
    return tagger.Tagger(5).fit(*P.labelled_windows(CONTEXTS, P.TRAINING_WINDOWS))


def plain(text):
    """The four kinds by their whole regular expressions, which take quadratic time on long runs."""
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    for rank, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9) for i, d in enumerate(digits[::-1]))
            if (
                rank == 0
                or (rank == 1 and max(map(int, m[0].split("."))) <= 255)
                or (rank == 2 and 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0)
                or (rank == 3 and 9 <= len(digits) <= 15)
            ):
                yield (rank, *m.span())


def test_patterns_equal_plain_expressions():
    pick = random.Random(2)
    parts = ["a@b.c", "_x@y.z", "@", ".", "-", " ", "é", "1", "22", "255", "0256", "4111 1111 1111 1111", "+1 (651) 555-0100", "+", "a.b-c", "..", "()", "4111111111111111"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randrange(14)))
        assert sorted(P.patterned(text)) == sorted(plain(text)), text


def test_long_runs_take_linear_time():
    assert P.patterned("a" * 300_000 + "@ " + "1" * 300_000 + "." * 1000 + "+1" + "(" * 300_000) == []


def test_gradients(monkeypatch):
    monkeypatch.setattr(tagger.np, "float32", np.float64)
    pick = np.random.default_rng(1)
    model = tagger.Tagger(3)
    windows, tags = pick.integers(0, tagger.CLASSES, (3, 6)), pick.integers(0, 3, (3, 6))
    _, found = model.gradients(windows, tags)
    for name, weights in model.of.items():
        place = (int(windows[0, 0]), 1) if name == "embed" else tuple(int(pick.integers(n)) for n in weights.shape)
        ends = []
        for change in (1e-5, -2e-5):
            weights[place] += change
            ends.append(model.gradients(windows, tags)[0])
        weights[place] += 1e-5
        assert (ends[0] - ends[1]) / 2e-5 == pytest.approx(float(found[name][place]), abs=1e-6)


def test_written_out_spans_are_found(model):
    pick = np.random.default_rng(99)
    found = wanted = false = other = 0
    for i in range(400):
        words, kind = P._example(pick)
        before = CONTEXTS[i % 3] * (i % 4) + " "
        spans = [s for s in P.personal_spans(before + words + " " + CONTEXTS[i % 2], model) if s[0] >= 4]
        if kind < 0:
            other, false = other + 1, false + bool(spans)
        else:
            wanted, found = wanted + 1, found + ((4 + kind, len(before), len(before) + len(words)) in spans)
    assert found / wanted > 0.9 and false / other < 0.05


def test_odd_rows(spark, model):
    secret = "Call 651-555-0100 or write to joanna (at) example (dot) org, jo@example.org."
    texts = [None, "", secret, secret, "no data here", (CONTEXTS[0] + " ") * 20_000 + secret + " 12" * 20_000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in P.find_personal_data(docs, model).collect()}
    all_three = [("email", "jo@example.org"), ("address", "joanna (at) example (dot) org"), ("number", "651-555-0100")]
    assert found == {0: [], 1: [], 2: all_three, 3: all_three, 4: [], 5: all_three}
    assert P.find_personal_data(docs.limit(0), model).count() == 0
    assert P.train(docs.limit(0), windows=64).of["out"].shape == (2 * tagger.UNITS, 5)
