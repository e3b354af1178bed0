"""Mixing sources to target weights by temperature.

A source with share p of all tokens gets the weight ``p ** e``, normalised.  At
e = 1 the mix is the corpus as it is; towards 0 all sources weigh the same.
The exponent is found by bisection: the smallest one at which no source is
repeated more than ``most_passes`` times and the mix has at most the wanted
entropy.

The weights are then realised as passes over each source.  Each pass is a
pseudo-random permutation; the last one stops where the source's token budget
is met.  The budget of the mix is the smallest that uses every document at
least once, so mixing drops nothing.  Every source is spread evenly over the
blocks of the result, so each block is a small mix of the same weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlife.llm.tables import documents, stored

MOST_PASSES = 2.0
BLOCKS = 256
#: Rows whose running total is taken at once when the end of a last pass is looked for.
CELL_ROWS = 2000
#: With more sources than this, their weights are joined instead of broadcast.
BROADCAST_SOURCES = 100_000
#: Exponents tried in one pass over the source totals, and passes.
TRIED, ROUNDS = 15, 6


def word_count(text: str = "text") -> Column:
    """Blank-separated words, a cheap measure of tokens; the end of a document counts as one."""
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S++"))
    return (words + 1).cast("long")


def exponent(totals: DataFrame, most_passes: float = MOST_PASSES, entropy: float = math.inf) -> float:
    """The smallest exponent from 0 to 1 that keeps to both limits, for ``totals(tokens)`` by source."""
    summed = totals.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not summed[0]:
        return 1.0
    share = F.col("tokens") / F.lit(float(summed[0]))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / (TRIED + 1) for i in range(TRIED + 2)]
        sums = [f(F.pow(share, F.lit(e)) * x) for e in tried for f, x in ((F.sum, F.lit(1.0)), (F.sum, F.log(share)))]
        found = totals.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        for i, e in enumerate(tried):
            total, logs = found[2 * i], found[2 * i + 1]
            fits = (summed[2] / summed[1]) ** (1 - e) <= most_passes and math.log(total) - e * logs / total <= entropy
            if fits or i == len(tried) - 1:
                low, high = (tried[i - 1] if i else e), e
                break
    return high


def _place(key: str, turn: Column, seed: int) -> Column:
    """A row's place from 0 to below 1 in the permutation of a pass."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), turn, F.col(key)), 11) / F.lit(float(1 << 53))


def weights(sized: DataFrame, most_passes: float = MOST_PASSES, entropy: float = math.inf, seed: int = 0) -> DataFrame:
    """How often each source is used, for ``sized(key, source, tokens)``.

    ``source``, its ``tokens`` and ``weight``, the number of ``full_passes``
    and ``cut``: the place at which the last pass ends, 0 if there is none.
    """
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    totals = stored(totals, "mixing")
    e = exponent(totals, most_passes, entropy)
    most = totals.agg(F.max("tokens").alias("most"), F.sum(F.pow("tokens", F.lit(e))).alias("powers"))
    passes = F.pow(F.col("most") / F.col("tokens"), F.lit(1 - e))
    planned = totals.crossJoin(F.broadcast(most)).select(
        "source", "tokens", "rows", (F.pow("tokens", F.lit(e)) / F.col("powers")).alias("weight"),
        F.floor(passes + 1e-9).alias("full_passes"),
        (F.greatest(passes - F.floor(passes + 1e-9), F.lit(0.0)) * F.col("tokens")).alias("budget"),
    )
    planned = stored(planned, "mixing")
    last = sized.join(_small(planned.filter("budget >= 1")).drop("tokens"), sized["source"].eqNullSafe(planned["source"])).select(
        planned["source"], sized["tokens"], "budget", _place("key", F.col("full_passes"), seed).alias("place"),
        F.ceil(F.col("rows") / CELL_ROWS).alias("cells"),
    )
    last = stored(last.withColumn("cell", F.floor(F.col("place") * F.col("cells"))).drop("cells"), "mixing")
    cells = last.groupBy("source", "cell").agg(F.sum("tokens").alias("in_cell"), F.first("budget").alias("budget"))
    before = F.sum("in_cell").over(Window.partitionBy("source").orderBy("cell")) - F.col("in_cell")
    ends = cells.withColumn("before", before).filter("before < budget and before + in_cell >= budget")
    ends = ends.select(F.col("source").alias("s"), F.col("cell").alias("c"), "before")
    rows = last.join(_small(ends), F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    cuts = rows.withColumn("used", F.col("before") + running - F.col("tokens")).filter("used < budget")
    cuts = cuts.groupBy("source").agg(F.max("place").alias("cut")).select(F.col("source").alias("s"), "cut")
    return planned.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "tokens", "weight", "full_passes", F.coalesce("cut", F.lit(0.0)).alias("cut")
    )


def _small(table: DataFrame) -> DataFrame:
    """A table with a row for each source, broadcast if there are few enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def mix(docs: DataFrame, key: str, source: str, tokens: Column, seed: int = 0, **limits: float) -> DataFrame:
    """``docs`` repeated to the target weights, with a column ``mixed`` of ``pass``, ``block`` and ``place``.

    Rows belong in the order of ``mixed.block, mixed.place``.  A null source
    is a source; rows that repeat a key are used together.  ``limits`` are
    ``most_passes`` and ``entropy``.  An existing column ``mixed`` is replaced.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), tokens.alias("tokens"))
    plan = stored(weights(stored(sized, "mixing"), seed=seed, **limits), "mixing")
    plan = plan.select(F.struct("full_passes", "cut").alias("__plan"), F.col("source").alias("__source"))
    rows = docs.join(_small(plan), F.col(source).eqNullSafe(F.col("__source")))
    turns = F.sequence(F.lit(0).cast("long"), F.col("__plan.full_passes"))
    rows = rows.withColumn("__pass", F.explode(turns)).withColumn("__place", _place(key, F.col("__pass"), seed))
    rows = rows.filter("__pass < __plan.full_passes or (__plan.cut > 0 and __place <= __plan.cut)")
    through = (F.col("__pass") + F.col("__place")) / (F.col("__plan.full_passes") + F.col("__plan.cut") + 1e-12)
    block = F.least(F.floor(through * BLOCKS), F.lit(BLOCKS - 1)).cast("int")
    mixed = F.struct(F.col("__pass").alias("pass"), block.alias("block"), F.col("__place").alias("place"))
    return rows.withColumn("mixed", mixed).drop("__plan", "__source", "__pass", "__place")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents in mixed order, repeated to the target weights, with the columns they had."""
    mixed = mix(docs.withColumnsRenamed({"mixed": "__mixed"}), "doc_id", "source", word_count())
    mixed = mixed.repartitionByRange("mixed.block", "mixed.place").sortWithinPartitions("mixed.block", "mixed.place")
    return mixed.drop("mixed").withColumnsRenamed({"__mixed": "mixed"})


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mix uses, in which pass and block."""
    docs = documents(spark, data_dir, "doc_id", "source", "text")
    docs = stored(docs.select("doc_id", "source", word_count().alias("tokens")), "mixing")
    return mix(docs, "doc_id", "source", F.col("tokens")).select("doc_id", "source", "tokens", "mixed.pass", "mixed.block", "mixed.place")
