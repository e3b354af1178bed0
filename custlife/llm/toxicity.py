"""Toxicity scores from a small convolutional text classifier.

Each word and its first letters are looked up in a table of hashed embeddings,
so other endings of a word are known too; filters over one,
two and three words slide along the text, and the largest response of each
filter, wherever it is, feeds a logistic output.  The network is applied to every
whole text in a few array operations for each run of texts.

It learns from every labelled document.  In each pass the tasks train copies of
the network on their own documents, and the mean of the copies goes into the next
pass.  Only arrays of the network's size travel, whatever the number of documents.

Thresholds differ by language, which is told from the text's own short words.
The score is shifted so that each language's threshold lies at one half.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlife.llm import words as W
from custlife.llm.quality import only_listed
from custlife.llm.tables import documents, stored
from custlife.sources.tables import read_table

#: One in so many labelled documents sets the thresholds; the others train the network.
CALIBRATION = 4
#: A copy of the network learns from about so many documents in a pass, or more.
COPY_DOCUMENTS = 4000
#: Arrays that tasks add up travel in so many parts.
PARTS = 16
#: Thresholds are exact to one part in so many of a unit of log odds.
LEVELS = 1000
#: Bytes of a word that count as its first letters.
STEM = 5
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
#: A bucket's log odds start as if each label had so many texts with it.
CAUTION = 5
#: When thresholds are set, a clean text taken for toxic counts as so many toxic ones missed.
FALSE_ALARM = 5
EPOCHS, BATCH, RATE = 4, 64, 0.05
#: Frequent short words by which a language is told.
MARKS = {
    "en": "the of and to in that is for was with as are on be by this from or an it",
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "le la les des et en du une est que dans qui par pour au sur pas plus avec ce",
    "es": "el los las del que y un por con una su para es al lo como más se no ha",
}
_WORD = W.byte_table(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For all words in lower case, the hash of the word over that of its first letters, and the bounds of the texts."""
    data, bounds = W.text_bytes(texts)
    start, end, first = W.spans(_WORD[data], bounds)
    data = W.lower(data)
    stems = W.hashes(data, start, np.minimum(end, start + STEM)) >> np.uint64(32)
    return W.hashes(data, start, end) >> np.uint64(32) << np.uint64(32) | stems, first


_MARKS = [np.sort(word_hashes(pa.array([words]))[0]) for words in MARKS.values()]


def languages(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of the language whose marks each text has most of; one more than the last if it has none."""
    counts = np.stack([W.per_text(np.isin(words, marks), first) for marks in _MARKS])
    return np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), len(_MARKS))


class Network:
    """Hashed embeddings, filters of several widths, max pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.table = random.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[0, 0] = np.abs(f[0, 0]) + 0.5  # the first dimension starts as evidence for the label
        self.out = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = np.zeros(1, np.float32)
        self.shift = np.zeros(len(MARKS) + 1)

    @staticmethod
    def rows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (words % np.uint64(BUCKETS)).astype(np.int64), (words >> np.uint64(32)).astype(np.int64) % BUCKETS

    def texts_with(self, words: np.ndarray, first: np.ndarray, label: np.ndarray) -> np.ndarray:
        """For words and first letters, then by label: in how many texts each bucket occurs."""
        found, n = np.zeros((2, 2, BUCKETS)), len(first) - 1
        for counts, rows in zip(found, self.rows(words)):
            once = np.unique(rows * n + W.owners(first))
            for k in (0, 1):
                counts[k] += np.bincount(once[label[once % n] == k] // n, minlength=BUCKETS)
        return found

    def start_from(self, texts_with: np.ndarray, clean: float, toxic: float) -> None:
        """Set the first dimension to each bucket's smoothed log odds of the label, counted once a text."""
        odds = [np.log((with_ + CAUTION) / toxic) - np.log(without / clean + CAUTION / toxic) for without, with_ in texts_with]
        self.table[:, 0] = np.mean(odds, axis=0) / 2

    def weights(self) -> list[np.ndarray]:
        """All that training changes."""
        return [self.table, *self.filters, self.out, self.bias]

    def move(self, change: np.ndarray) -> None:
        """Add a change of all weights, given end to end."""
        sizes = np.cumsum([w.size for w in self.weights()])[:-1]
        table, *filters, out, bias = [w + c.reshape(w.shape) for w, c in zip(self.weights(), np.split(change, sizes))]
        self.table, self.filters, self.out, self.bias = table, filters, out, bias

    def pooled(self, words: np.ndarray, first: np.ndarray) -> tuple:
        """The largest response of each filter in each text, with what training needs to go back."""
        rows, last = self.rows(words), np.repeat(first[1:], np.diff(first))
        embedded = self.table[rows[0]] + self.table[rows[1]]
        filled, at = np.flatnonzero(np.diff(first)), np.arange(len(words))
        best, responses = np.zeros((len(first) - 1, len(self.out)), np.float32), []
        for k, f in enumerate(self.filters):
            response = embedded @ f[0]
            for j in range(1, len(f)):
                response[:-j] += np.where((at[:-j] + j < last[:-j])[:, None], embedded[j:] @ f[j], 0)
            responses.append(response)
            if len(filled):
                best[filled, k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(response, first[filled])
        return np.maximum(best, 0), rows, embedded, responses

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(words, first)[0] @ self.out + self.bias

    def step(self, words: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> None:
        """One step down the gradient of the weighted log loss."""
        best, rows, embedded, responses = self.pooled(words, first)
        error = (weight * (1 / (1 + np.exp(-(best @ self.out + self.bias))) - label) / len(label)).astype(np.float32)
        back = error[:, None] * self.out * (best > 0)
        owner = W.owners(first)
        for k, f in enumerate(self.filters):
            change = np.zeros_like(f)
            for i in range(FILTERS):
                column = k * FILTERS + i
                at = np.flatnonzero((responses[k][:, i] == best[owner, column]) & (best[owner, column] > 0))
                text, one = np.unique(owner[at], return_index=True)
                at, flow = at[one], back[text, column]
                for j in range(len(f)):
                    inside = at + j < first[text + 1]
                    change[j, :, i] += flow[inside] @ embedded[at[inside] + j]
                    for r in rows:
                        np.subtract.at(self.table, r[at[inside] + j], RATE * flow[inside, None] * f[j, :, i])
            f -= RATE * change
        self.out -= RATE * (error @ best)
        self.bias -= RATE * error.sum()

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, first = word_hashes(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(words, first) - self.shift[languages(words, first)], -30, 30)))


def _part(words: np.ndarray, first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(first)[texts]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return words[np.arange(bounds[-1]) + np.repeat(first[texts] - bounds[:-1], sizes)], bounds


def _threshold(found: dict[int, float]) -> float:
    """The middle of the widest gap among the cuts with the fewest weighted errors.

    ``found`` has, by level of the log odds, the weight of toxic texts less that of clean ones.
    """
    levels = sorted(found)
    errors = np.cumsum([0, *(found[level] for level in levels)]).round(6)
    edges = np.array([levels[0] - LEVELS, *levels, levels[-1] + LEVELS]) / LEVELS
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    i = int(gaps.argmax())
    return float((edges[i] + edges[i + 1]) / 2)


def _added(rows: DataFrame, numbers: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``numbers`` makes of each task's rows.  Tasks add them up by part."""
    form = "part int, numbers binary"

    def parts(found):
        for part, values in found:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "numbers": [values.astype(np.float32).tobytes()]})

    def make(batches):
        yield from parts(enumerate(np.array_split(numbers(batches), PARTS)))

    def add(batches):
        totals = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("numbers")):
                totals[part] = totals.get(part, 0) + np.frombuffer(values.as_buffer(), np.float32).astype(np.float64)
        yield from parts(totals.items())

    found = {r["part"]: r["numbers"] for r in rows.mapInArrow(make, form).repartition("part").mapInArrow(add, form).collect()}
    return np.frombuffer(b"".join(found[part] for part in sorted(found)), np.float32)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in W.runs(batches):
        yield *word_hashes(batch.column("text")), batch.column("label").to_numpy()


def train(labelled: DataFrame, seed: int = 0) -> Network:
    """A network trained on all of ``labelled(doc_id, text, label)``, with labels 0 and 1.

    With fewer than two labels every text scores below one half.
    """
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0
    rows = labelled.select("text", F.col("label").cast("int").alias("label"), calibrates.alias("calibrates"), F.xxhash64("doc_id").alias("place"))
    # Every pass reads the texts again, in an order that has nothing to do with their labels.
    rows = stored(rows.sortWithinPartitions("place").drop("place"), "toxicity")
    count = {(r["label"], r["calibrates"]): r["count"] for r in rows.groupBy("label", "calibrates").count().collect()}
    clean, toxic = (count.get((k, False), 0) + count.get((k, True), 0) for k in (0, 1))
    network = Network(seed)
    if not clean or not toxic:
        network.bias[:] = -5
        return network
    weight = np.array([0.5, 0.5]) * (clean + toxic) / (clean, toxic)
    learned = max(count.get((0, False), 0), 1), max(count.get((1, False), 0), 1)
    texts = rows.filter(~F.col("calibrates")).select("text", "label").coalesce(max(1, sum(learned) // COPY_DOCUMENTS))

    def texts_with(batches):
        return sum((network.texts_with(*run) for run in _hashed(batches)), np.zeros((2, 2, BUCKETS))).ravel()

    network.start_from(_added(texts, texts_with).reshape(2, 2, BUCKETS), *learned)
    for epoch in range(EPOCHS):
        shared = labelled.sparkSession.sparkContext.broadcast(network)

        def change(batches, shared=shared, epoch=epoch):
            own, random, n = copy.deepcopy(shared.value), np.random.default_rng([seed, epoch]), 0
            for words, first, label in _hashed(batches):
                n += len(label)
                for some in np.array_split(random.permutation(len(label)), -(-len(label) // BATCH)):
                    own.step(*_part(words, first, some), label[some], weight[label[some]])
            moved = [(a - b).ravel() for a, b in zip(own.weights(), shared.value.weights())]
            return np.concatenate(moved) * (n / sum(learned))

        network.move(_added(texts, change))
        shared.unpersist()
    _set_thresholds(network, rows.filter("calibrates").select("text", "label"), weight)
    return network


def _set_thresholds(network: Network, rows: DataFrame, weight: np.ndarray) -> None:
    """Set the shift of each language from all of ``rows``, counted by level of the log odds."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def levels(batches):
        for words, first, label in _hashed(batches):
            level = np.round(np.clip(shared.value.logits(words, first), -30, 30) * LEVELS).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"language": languages(words, first).astype(np.int32), "level": level, "label": label})

    counts = rows.mapInArrow(levels, "language int, level int, label int").groupBy("language", "level", "label").count().collect()

    def threshold(languages):
        found, texts = {}, [0, 0]
        for r in counts:
            if r["language"] in languages:
                texts[r["label"]] += r["count"]
                worth = weight[1] if r["label"] else -FALSE_ALARM * weight[0]
                found[r["level"]] = found.get(r["level"], 0) + worth * r["count"]
        return min(texts), _threshold(found) if found else 0.0

    network.shift[:] = threshold(range(len(MARKS) + 1))[1]
    for k in range(len(MARKS)):
        fewest, own = threshold([k])
        if fewest >= 30:
            network.shift[k] = own


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """``doc_id, text, label`` of every labelled document that is not held out."""
    usable = labels.filter(~held_out() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    return only_listed(docs.select("doc_id", "text"), usable)


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score, predicted`` for every row; only ``text`` decides.  Null counts as empty."""
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        for batch in W.runs(batches):
            found = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": found.astype(float), "predicted": (found >= 0.5).astype(np.int32)})

    return rows.mapInArrow(score, f"doc_id {id_type}, score double, predicted int")


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network trained on the labelled ones that are not held out."""
    docs = documents(spark, data_dir, "doc_id", "text")
    network = train(training_sample(docs, read_table(spark, data_dir, "labels")))
    return score_toxicity(docs, network).select("doc_id", held_out().alias("held_out"), "score", "predicted")
