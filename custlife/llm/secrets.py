"""Secret scans: credential patterns and a battery of randomness tests.

Known shapes (assignments, access keys, long hexadecimal strings) are found by
pattern.  Other credentials have no shape, but they are random.  Every run of
20 or more letters and digits is a candidate:

* Its encoding (hexadecimal, base 32, base 36, base 62 or base 64) is inferred
  and each character becomes its value in that alphabet.
* A chi-squared test of uniformity over five ranges of the alphabet, a runs
  test about the middle and a lag-one serial correlation are added up; the sum
  is chi-squared with six degrees of freedom for a random string.
* In text written by people common letters crowd together, so the same sum
  grows by at least ``DEPARTURE`` a character.  It also rarely changes between
  small letters, capitals and digits.  The chance that such text of the
  candidate's length comes as close to random as the candidate does, by the
  tests or by its changes, is its p-value, so a short string needs stronger
  evidence than a long one.  The p-values are cut by the Benjamini-Hochberg rule,
  which keeps the expected share of false finds in a document below
  ``FALSE_DISCOVERY``.

Everything is built from Spark SQL functions and needs no shuffle.  The time for
a text grows in proportion to its length and its matches.  Positions
are in code points, with an exclusive end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.llm.tables import documents

#: Kind: pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Twenty or more characters with a letter and a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
#: Encodings, the narrowest first: pattern and alphabet.  Letters stand in the order of their frequency in English.
_DIGITS, _SMALL, _LARGE = "0123456789", "etaoinshrdlcumwfgypbvkjxqz", "ETAOINSHRDLCUMWFGYPBVKJXQZ"
ENCODINGS = (
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", _LARGE + "234567"),
    ("^[0-9a-z]+$", _DIGITS + _SMALL),
    ("^[0-9A-Z]+$", _DIGITS + _LARGE),
    ("^[0-9A-Za-z]+$", _LARGE + _SMALL + _DIGITS),
    ("^[0-9A-Za-z_-]+$", _LARGE + _SMALL + _DIGITS + "-_"),
    ("", _LARGE + _SMALL + _DIGITS + "+/"),
)
#: A candidate whose tests are less likely than this for a random string is not random.
LEAST_RANDOM = 0.001
FALSE_DISCOVERY = 0.01
#: How much the tests of text written by people depart from random for each character, at least.
DEPARTURE = 1.2
#: How often such text changes between small letters, capitals and digits, at most.
CHANGES = 0.25
RANGES = 5
MASK = "[secret]"
#: Characters in a chunk when a text is cut at many places.
CHUNK = 4096
#: Running totals add up blocks of so many values first.
BLOCK = 64


def running(values: Column, add: Callable[[Column, Column], Column], depth: int = 2) -> Column:
    """For each of an array's whole numbers, 0 and all values before it put together by ``add``.

    Each block of values gets its total first, and each total what lies before
    it, so the time does not grow with the square of the array's size.
    """

    def before(block, start):
        return F.transform(block, lambda _, i: F.aggregate(F.slice(block, F.lit(1), i), start, add))

    if not depth:
        return before(values, F.lit(0))

    def joined(blocks):
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), add))
        starts = running(totals, add, depth - 1)
        return F.flatten(F.zip_with(blocks, starts, before))

    places = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return once(F.transform(places, lambda at: F.slice(values, at, F.lit(BLOCK))), joined)


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def found(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end and one group of each match, left to right, none overlapping."""
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    word = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(
        F.arrays_zip(match.alias("match"), word.alias("word")),
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(match)),
        lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m["match"]).alias("size"), m["word"].alias("word")),
    )

    def placed(sizes):
        before = running(F.transform(sizes, lambda m: m["gap"] + m["size"]), lambda total, n: total + n)
        return F.zip_with(
            sizes,
            before,
            lambda m, at: F.struct((at + m["gap"]).alias("start"), (at + m["gap"] + m["size"]).alias("end"), m["word"].alias("word")),
        )

    none = F.array().cast("array<struct<start:int,end:int,word:string>>")
    return F.when(text.rlike(pattern), once(sizes, placed)).otherwise(none)


def _values(word: Column) -> Column:
    """The characters' places in the alphabet of the word's encoding, from 0 to below 1."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(word.rlike(pattern), letters).otherwise(alphabet)
    return F.transform(F.split(word, "(?!^)(?!$)"), lambda c: (F.instr(alphabet, c) - 0.5) / F.length(alphabet))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def statistics(values: Column) -> Column:
    """What the tests need to know of a string: its size and halves, and how far it is from random."""
    n = F.size(values).cast("double")
    uniform = F.lit(0.0)
    for i in range(RANGES):
        inside = F.size(F.filter(values, lambda v: F.floor(v * RANGES) == i))
        uniform += F.pow(inside - n / RANGES, 2) * RANGES / n
    neighbours = F.zip_with(
        F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1), lambda a, b: (a - 0.5) * (b - 0.5)
    )
    return F.struct(
        n.alias("n"),
        F.size(F.filter(values, lambda v: v >= 0.5)).alias("high"),
        uniform.alias("uniform"),
        (F.size(F.filter(neighbours, lambda p: p < 0)) + 1).alias("runs"),
        # The values of a uniform string have mean 1/2 and variance 1/12.
        (_sum(neighbours) * 12).alias("serial"),
    )


def departure(s: Column) -> Column:
    """The sum of the three test statistics: chi-squared with six degrees of freedom for a random string."""
    expected = 2 * s["high"] * (s["n"] - s["high"]) / s["n"] + 1
    variance = F.greatest((expected - 1) * (expected - 2) / (s["n"] - 1), F.lit(0.05))
    return s["uniform"] + F.pow(s["runs"] - expected, 2) / variance + F.pow(s["serial"], 2) / (s["n"] - 1)


def chance_of_random(total: Column) -> Column:
    """The chance that a chi-squared value with six degrees of freedom is as large."""
    return F.exp(-total / 2) * (1 + total / 2 + total * total / 8)


def chance_of_text(total: Column, n: Column) -> Column:
    """The chance that the tests of ``n`` characters written by people come to no more than ``total``.

    Their sum is then noncentral chi-squared; its lower tail is that of a
    normal variable with the same mean and variance.
    """
    z = (total - 6 - DEPARTURE * n) / F.sqrt(12 + 4 * DEPARTURE * n)
    return F.when(z >= 0, 1.0).otherwise(F.exp(0.717 * z - 0.416 * z * z) / 2)


def chance_of_changes(word: Column) -> Column:
    """A bound on the chance that text written by people changes its kind of character as often."""
    kinds = F.translate(word, _SMALL + _LARGE + _DIGITS, "a" * 26 + "A" * 26 + "0" * 10)
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) - 1
    n = F.length(word) - 1
    rate = F.least(F.greatest(changes / n, F.lit(1e-9)), F.lit(1 - 1e-9))
    divergence = rate * F.log(rate / CHANGES) + (1 - rate) * F.log((1 - rate) / (1 - CHANGES))
    return F.when(rate <= CHANGES, 1.0).otherwise(F.exp(-n * divergence))


def _apart(candidates: Column, known: Column) -> Column:
    """The candidates that overlap none of the known spans, by one pass over both in order."""
    spans = F.array_sort(
        F.concat(
            F.transform(known, lambda s: F.struct(s["start"], F.lit(False).alias("new"), s["end"], F.lit(None).cast("double").alias("chance"))),
            F.transform(candidates, lambda s: F.struct(s["start"], F.lit(True).alias("new"), s["end"], s["chance"])),
        )
    )

    def free(spans):
        reach = running(F.transform(spans, lambda s: F.when(s["new"], 0).otherwise(s["end"])), larger)
        following = F.concat(F.slice(spans, F.lit(2), F.size(spans)), F.slice(spans, 1, 1))
        rows = F.zip_with(F.zip_with(spans, reach, lambda s, r: F.struct(s.alias("s"), r.alias("r"))), following, lambda a, b: F.struct(a["s"], a["r"], b["start"].alias("next")))
        alone = F.filter(rows, lambda x, i: x["s"]["new"] & (x["r"] <= x["s"]["start"]) & ((i == F.size(spans) - 1) | (x["next"] >= x["s"]["end"])))
        return F.transform(alone, lambda x: x["s"])

    return once(spans, free)


def _ordered(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind")))


def _tested(candidates: Column) -> Column:
    """Each candidate's span and its p-value, which is 1 for a string that is not random either."""
    steps = F.transform(candidates, lambda s: F.struct(s["start"], s["end"], s["word"], _values(s["word"]).alias("values")))
    steps = F.transform(steps, lambda s: F.struct(s["start"], s["end"], s["word"], statistics(s["values"]).alias("of")))
    steps = F.transform(steps, lambda s: F.struct(s["start"], s["end"], s["word"], departure(s["of"]).alias("total")))

    def chance(s):
        # Either kind of evidence will do, so the smaller chance counts twice.
        either = 2 * F.least(chance_of_text(s["total"], F.length(s["word"])), chance_of_changes(s["word"]))
        return F.when(chance_of_random(s["total"]) < LEAST_RANDOM, 1.0).otherwise(either)

    return F.transform(steps, lambda s: F.struct(s["start"], s["end"], chance(s).alias("chance")))


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__base`` and ``__spans``: arrays of start, rank, end and kind in order.

    Each step is a column of its own, so that Spark evaluates it once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        base.append(_ordered(F.filter(found(text, pattern, group), lambda s: F.length(s["word"]) >= least), kind, rank))
    docs = docs.withColumns({"__base": F.array_sort(F.concat(*base)), "__tested": found(text, CANDIDATE)})
    docs = docs.withColumn("__tested", F.when(F.size("__tested") > 0, _tested(F.col("__tested"))))
    chances = F.array_sort(F.transform("__tested", lambda s: s["chance"]))
    passed = F.transform(chances, lambda p, i: F.when(p <= (i + 1) * FALSE_DISCOVERY / F.size("__tested"), p))
    docs = docs.withColumn("__cut", F.coalesce(F.array_max(passed), F.lit(-1.0)))
    random = _apart(F.filter("__tested", lambda s: s["chance"] <= F.col("__cut")), F.col("__base"))
    random = F.when(F.size("__tested") > 0, random)
    every = F.array_sort(F.concat("__base", _ordered(random, "random", len(PATTERNS))))
    return docs.withColumn("__spans", F.coalesce(every, "__base"))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: an array of ``kind``, ``start`` and ``end`` by position.

    An empty or null text has none.  Rows that repeat are scanned each by
    itself, and further columns are ignored.
    """
    spans = F.transform("__spans", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return _with_spans(docs.select("doc_id", "text")).select("doc_id", spans.alias("secrets"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; overlapping ones share a mask."""

    def masked(chunks):
        def piece(start, end):
            # All of the text from one place to another; the chunks keep this from reading it from its start.
            first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
            inside = F.substring(F.element_at(chunks, first + 1), start - first * CHUNK + 1, end - start)
            ends = F.substring(F.element_at(chunks, last + 1), F.lit(1), end - last * CHUNK)
            between = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
            return F.when(first == last, inside).otherwise(F.concat(inside, between, ends))

        reach = running(F.transform("__spans", lambda s: s["end"]), larger)
        gaps = F.zip_with("__spans", reach, lambda s, r: F.struct(r.alias("start"), s["start"].alias("end")))
        rest = F.struct(F.array_max(F.transform("__spans", lambda s: s["end"])).alias("start"), F.length("text").alias("end"))
        gaps = F.concat(F.filter(gaps, lambda g: g["start"] <= g["end"]), F.array(rest))
        return F.array_join(F.transform(gaps, lambda g: piece(g["start"], g["end"])), MASK)

    # An empty chunk at the end, for a piece that ends with the text.
    chunks = F.concat(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), F.array(F.lit("")))
    text = F.when(F.size("__spans") > 0, once(chunks, masked)).otherwise(F.col("text"))
    return _with_spans(docs).withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans, and all spans of every document."""
    counts = [F.size(F.filter("__base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return _with_spans(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_written("__base"), 256).alias("base_sha256"), _written("__spans").alias("spans")
    )
