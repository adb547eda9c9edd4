"""Document scores from a small masked language model.

Each word in turn is hidden and predicted from the two words on either side; the
sum of the log-probabilities is the document's pseudo-likelihood. Low scores
a word mark texts unlike the rest of the corpus.

Words are reduced to 1024 classes: one for each of the most common words, and
for the others one of 256 by hash. The network adds an embedding for each
neighbour, applies tanh, and predicts a class in two steps, its group and its
place in the group, so that neither step has more than 32 outcomes.

A word's probability is that of its class times the word's share of the uses of
its class, so that the probabilities of all words of the corpus add up to 1.
The uses of every word are a table, which is joined to the words of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.textarrays import chunks, list_array, row_numbers, word_hashes
from careweave.session import new_run_dir

COMMON, OTHERS, GROUP, HIDDEN = 768, 256, 32, 16
CLASSES = COMMON + OTHERS
SIDES = (-2, -1, 1, 2)
SHAPES = {"near": (len(SIDES), CLASSES + 1, HIDDEN), "bias": (HIDDEN,), "group": (HIDDEN, GROUP), "group_bias": (GROUP,), "place": (GROUP, HIDDEN, GROUP), "place_bias": (GROUP, GROUP)}
SIZES = {name: int(np.prod(shape)) for name, shape in SHAPES.items()}
SLICE = 4096
SCORED = ["row", "word", "doc_id", "n_words", "log_likelihood"]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words, counts = np.unique(word_hashes(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "uses"])


def word_uses(texts: DataFrame) -> DataFrame:
    """How often each word stands in all texts: word (its hash), uses. Written once to the shared folder."""
    path = new_run_dir(texts.sparkSession, "word-uses")
    counts = texts.select("text").mapInArrow(_word_counts, "word long, uses long")
    counts.groupBy("word").agg(F.sum("uses").alias("uses")).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def common_words(uses: DataFrame) -> np.ndarray:
    """Hashes of the most common words, most common first."""
    top = uses.orderBy(F.desc("uses"), "word").limit(COMMON).collect()
    return np.array([r["word"] for r in top], np.int64).view(np.uint64)


def shared_uses(uses: DataFrame, common: np.ndarray) -> np.ndarray:
    """For each class of several words how often these are used together; 1 for the classes of one word."""
    others = uses.where(~F.col("word").isin(common.view(np.int64).tolist()))
    sums = others.groupBy((F.shiftrightunsigned("word", 56) % OTHERS).alias("place")).agg(F.sum("uses").alias("uses")).collect()
    total = np.ones(CLASSES)
    for r in sums:
        total[COMMON + r["place"]] = r["uses"]
    return total


def _classes(column: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The class of each word, those of its neighbours (CLASSES beyond the text's ends), where texts start, and the words' hashes."""
    words, offsets = word_hashes(column)
    found = (COMMON + (words >> np.uint64(56)).astype(np.int64) % OTHERS).astype(np.int32)
    if len(common):
        order = np.argsort(common)
        at = np.minimum(np.searchsorted(common[order], words), len(common) - 1)
        known = common[order][at] == words
        found[known] = order[at[known]]
    counts = np.diff(offsets)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
    left = np.repeat(counts, counts) - place
    padded = np.concatenate([[0, 0], found, [0, 0]])
    near = np.stack([np.where((place + s >= 0) & (s < left), padded[2 + s : 2 + s + len(found)], CLASSES) for s in SIDES])
    return found, near, offsets, words


class WindowNetwork:
    """The network over one flat vector of parameters."""

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        for name, shape in SHAPES.items():
            setattr(self, name, flat[at : at + SIZES[name]].reshape(shape))
            at += SIZES[name]

    @classmethod
    def fresh(cls, seed: int = 0) -> WindowNetwork:
        return cls(np.random.default_rng(seed).normal(0, 0.1, sum(SIZES.values())).astype(np.float32))

    def pass_over(self, target: np.ndarray, near: np.ndarray, learn: WindowNetwork | None = None) -> np.ndarray:
        """Log-probabilities of the hidden classes. ``learn`` takes the gradient of their mean."""
        hidden = np.tanh(sum(self.near[k][near[k]] for k in range(len(SIDES))) + self.bias)
        order = np.argsort(target // GROUP, kind="stable")
        target, hidden = target[order], hidden[order]
        group, place = np.divmod(target, GROUP)
        rows = np.arange(len(target))

        def log_softmax(x: np.ndarray) -> np.ndarray:
            x = x - x.max(axis=1, keepdims=True)
            return x - np.log(np.exp(x).sum(axis=1, keepdims=True))

        first = log_softmax(hidden @ self.group + self.group_bias)
        starts = np.searchsorted(group, np.arange(GROUP + 1))
        parts = [(g, slice(starts[g], starts[g + 1])) for g in range(GROUP) if starts[g] < starts[g + 1]]
        second = np.empty((len(target), GROUP), np.float32)
        for g, part in parts:
            second[part] = hidden[part] @ self.place[g] + self.place_bias[g]
        second = log_softmax(second)
        scores = np.empty(len(target), np.float32)
        scores[order] = first[rows, group] + second[rows, place]
        if learn is not None:
            first, second = -np.exp(first) / len(target), -np.exp(second) / len(target)
            first[rows, group] += 1 / len(target)
            second[rows, place] += 1 / len(target)
            back = first @ self.group.T
            learn.group[:], learn.group_bias[:] = hidden.T @ first, first.sum(axis=0)
            learn.place[:], learn.place_bias[:] = 0, 0
            for g, part in parts:
                back[part] += second[part] @ self.place[g].T
                learn.place[g], learn.place_bias[g] = hidden[part].T @ second[part], second[part].sum(axis=0)
            back *= 1 - hidden * hidden
            learn.bias[:] = back.sum(axis=0)
            for k in range(len(SIDES)):
                of = near[k][order]
                for h in range(HIDDEN):
                    learn.near[k, :, h] = np.bincount(of, back[:, h], CLASSES + 1)
        return scores


def _train(batches: Iterator[pa.RecordBatch], common: np.ndarray, start: object, rate: float, size: int) -> Iterator[pa.RecordBatch]:
    """Learn from a partition's texts by Adagrad; yields the parameters in slices, with the words seen as their weight."""
    network, gradient = WindowNetwork(start.value.copy()), WindowNetwork(np.zeros_like(start.value))
    squares, seen = np.full_like(start.value, 1e-8), 0
    for batch in chunks(batches):
        target, near, _, _ = _classes(batch.column("text"), common)
        mixed = np.random.default_rng(len(target)).permutation(len(target))
        for first in range(0, len(target), size):
            some = mixed[first : first + size]
            network.pass_over(target[some], near[:, some], gradient)
            squares += gradient.flat**2
            network.flat += rate * gradient.flat / np.sqrt(squares)
        seen += len(target)
    if seen:
        places = np.append(np.arange(0, len(network.flat), SLICE), len(network.flat))
        count = len(places) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count), pa.int32()), pa.array(np.full(count, float(seen))), list_array(network.flat, places)], names=["slice", "seen", "values"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted means of the slices that reach a task, one running sum for each."""
    sums: dict[int, list] = {}
    for batch in batches:
        for number, seen, values in zip(batch.column("slice").to_pylist(), batch.column("seen").to_pylist(), batch.column("values"), strict=True):
            total = sums.setdefault(number, [0.0, 0.0])
            total[0] += seen
            total[1] = total[1] + seen * values.values.to_numpy().astype(np.float64)
    for number, (seen, values) in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([(values / seen).tolist()], pa.list_(pa.float32()))], names=["slice", "values"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def train_masked_lm(docs: DataFrame, common: np.ndarray, rounds: int = 3, rate: float = 0.05, size: int = 4096) -> np.ndarray:
    """Parameters learned from every text once.

    Documents are dealt to ``rounds`` by a hash. In a round each task learns
    from its share, beginning with the same parameters, and the results are
    averaged by words seen. Only the averaged parameters come to the driver.
    """
    flat = WindowNetwork.fresh().flat
    for number in range(rounds):
        share = _texts(docs).where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == number)
        sent = docs.sparkSession.sparkContext.broadcast(flat)
        learned = share.mapInArrow(partial(_train, common=common, start=sent, rate=rate, size=size), "slice int, seen double, values array<float>")
        slices = learned.repartition("slice").mapInArrow(_average, "slice int, values array<float>").orderBy("slice").collect()
        if slices:
            flat = np.concatenate([np.array(r["values"], np.float32) for r in slices])
    return flat


def _score(batches: Iterator[pa.RecordBatch], common: np.ndarray, shared: np.ndarray, parameters: object) -> Iterator[pa.RecordBatch]:
    """A row for each text, with its score but for the uses of words that share a class, and a row for each of these words."""
    network, less = WindowNetwork(parameters.value), np.log(shared)
    for batch in chunks(batches):
        target, near, offsets, words = _classes(batch.column("text"), common)
        scores = [network.pass_over(target[k : k + 32768], near[:, k : k + 32768]) for k in range(0, len(target), 32768)]
        sums = np.concatenate([[0.0], np.cumsum(np.concatenate(scores, dtype=np.float64) - less[target])]) if scores else np.zeros(1)
        rows, sharing = batch.column("row").to_numpy(), np.flatnonzero(target >= COMMON)
        # A text's own row meets no word that counts; its number as the word spreads these rows over the join.
        columns = [batch.column("row"), batch.column("row"), batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(sums[offsets[1:]] - sums[offsets[:-1]])]
        yield pa.RecordBatch.from_arrays(columns, names=SCORED)
        columns = [pa.array(rows[row_numbers(offsets)[sharing]]), pa.array(words[sharing].view(np.int64)), *(pa.nulls(len(sharing), k) for k in (pa.int64(), pa.int64(), pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=SCORED)


def pseudo_likelihood(docs: DataFrame, rounds: int = 3, rate: float = 0.05, size: int = 4096) -> DataFrame:
    """Train on all texts and score each: doc_id, n_words, log_likelihood (natural, summed) and its mean for a word.

    A text without words, or null, has the sum 0 and no mean. A small corpus
    needs a smaller ``size``, the words between updates, to learn enough.
    """
    uses = word_uses(_texts(docs))
    common = common_words(uses)
    sent = docs.sparkSession.sparkContext.broadcast(train_masked_lm(docs, common, rounds, rate, size))
    score = partial(_score, common=common, shared=shared_uses(uses, common), parameters=sent)
    parts = _texts(docs).withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, "row long, word long, doc_id long, n_words long, log_likelihood double")
    parts = parts.join(uses.select("word", F.log("uses").alias("log_uses")), "word", "left")
    scored = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum(F.coalesce("log_likelihood", "log_uses")).alias("log_likelihood")
    )
    return scored.drop("row").withColumn("mean_log_likelihood", F.expr("try_divide(log_likelihood, n_words)"))
