"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

The probability of a token is that of its class, given the tokens before it, times its own share of
the class. The class factor is a softmax over hashed features: the previous token, the pair before,
and single tokens further back. Its weights come from gradient updates that every partition of the
training text makes on its own, averaged over all partitions in each round.

Frequent words have classes by the company they keep: the common word that most typically comes
before them. All other words share classes by how they end, and their counts stay in a table that
is joined and never gathered, so the model rests on the counts of every training token. Words that
were seen once are always among these, so the classes know how seldom a word is new.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import column_texts, documents, stored

LEXICON_WORDS = 200_000
ANCHORS = 32
ENDINGS = 16
ADDED = 0.1
HASH_BITS = 16
SKIPS = (1, 2, 3)
ROUNDS = 1
STEP = 0.3
CHUNK = 8192
SHORT_RUN = 4
TASK_TOKENS = 20_000_000
END = b"\n"  # no word holds white space


def tokens(text: str) -> list[bytes]:
    """Words of a text, A-Z lower-cased, and one end."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    found.append(END)
    return found


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all tokens of ``docs``, counted per batch before they are shuffled."""

    def count(batches):
        for batch in batches:
            seen: Counter = Counter()
            for text in column_texts(batch):
                seen.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                             names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon(dict):
    """Numbers of the frequent words; other words are numbered by their ending, after them."""

    def __init__(self, words: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.size = len(words)
        self.start = self.size + ENDINGS

    def __missing__(self, word: bytes) -> int:
        return self.size + crc32(word[-2:]) % ENDINGS

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def histories(ids: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in a row, and the hashed feature rows of what comes before each."""
    pad = np.full(max(SKIPS), start)
    line = np.concatenate([x for doc in ids for x in (pad, doc)])
    real = np.concatenate([x for doc in ids for x in (pad < 0, doc >= 0)])
    at = np.flatnonzero(real)
    back = [line[at - n] for n in SKIPS]
    keys = [b * 0x9E3779B1 + n * 0x85EBCA77 for n, b in zip(SKIPS, back)]
    keys.append((back[0] * 0xC2B2AE3D + back[1]) * 0x27D4EB2F + 7)
    rows = np.stack([(k ^ (k >> 17)) & (2**HASH_BITS - 1) for k in keys]).astype(np.uint16)
    return line[at], rows


def numbered(docs: DataFrame, training: Column, words: list[bytes]) -> DataFrame:
    """Every text as word numbers, written once for all later steps: ``doc_id, held_out, row, ids, rare``.

    ``ids`` holds 32-bit numbers, ``rare`` the words outside the lexicon ``words`` and how often each occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def number(batches):
        lexicon, unique = Lexicon(shared.value), np.random.default_rng()
        for batch in batches:
            ids, names, times, ends = [], [], [], [0]
            for text in column_texts(batch):
                found = tokens(text)
                line = lexicon.encode(found)
                others = Counter(found[k] for k in np.flatnonzero(line >= lexicon.size).tolist())
                ids.append(line.astype(np.int32).tobytes())
                names.extend(others.keys())
                times.extend(others.values())
                ends.append(len(names))
            pairs = pa.StructArray.from_arrays([pa.array(names, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(unique.integers(0, 2**63, batch.num_rows)), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], names=["doc_id", "held_out", "row", "ids", "rare"])

    return stored(docs.select("doc_id", (~training).alias("held_out"), "text").mapInArrow(
        number, "doc_id long, held_out boolean, row long, ids binary, rare array<struct<word: binary, times: long>>"), "word-numbers")


def id_lines(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_buffer(), np.int32) for ids in batch.column(batch.schema.get_field_index("ids"))]


def class_log_odds(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log probabilities of the classes; the last row of ``weights`` is the constant feature."""
    scores = weights.take(rows[0], 0) + weights[-1]
    for r in rows[1:]:
        scores += weights.take(r, 0)
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def sums_of_runs(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over runs of ``order`` that begin at ``first``; most runs are short."""
    length = np.diff(np.append(first, len(order)))
    total = values.take(order[first], 0)
    for k in range(1, SHORT_RUN):
        at = np.flatnonzero((length > k) & (length <= SHORT_RUN))
        total[at] += values.take(order[first[at] + k], 0)
    at = np.flatnonzero(length > SHORT_RUN)
    if len(at):
        held = values.take(order[np.repeat(length > SHORT_RUN, length)], 0)
        total[at] = np.add.reduceat(held, np.cumsum(length[at]) - length[at], 0)
    return total


def descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient update; each feature row has its own learning rate."""
    slope = np.exp(class_log_odds(weights, rows))
    slope[np.arange(len(classes)), classes] -= 1
    for r in (*rows, None):
        if r is None:
            touched, total = np.array([len(weights) - 1]), slope.sum(0, keepdims=True)
        else:
            order = np.argsort(r, kind="stable")
            ordered = r[order]
            first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
            touched, total = ordered[first], sums_of_runs(slope, order, first)
        squares[touched] += np.einsum("ij,ij->i", total, total) / total.shape[1]
        total *= (STEP / np.sqrt(squares[touched] + 1e-3)).astype(np.float32)[:, None]
        weights[touched] = weights.take(touched, 0) - total


class Model:
    """What scoring needs: classes of words, their shares within classes and softmax weights."""

    def __init__(self, counts: np.ndarray, classes: np.ndarray, endings: dict[int, tuple[int, int]]):
        self.size, self.start = len(counts), len(counts) + ENDINGS
        self.classes = np.concatenate((classes, ANCHORS + np.arange(ENDINGS)))
        self.weights = np.zeros((2**HASH_BITS + 1, ANCHORS + ENDINGS), np.float32)
        of_class = np.bincount(classes, counts, ANCHORS)
        rare = np.array([endings.get(k, (0, 0)) for k in range(ENDINGS)], float)
        self.share = np.concatenate((np.log10(counts / of_class[classes]), -np.log10(rare[:, 0] + ADDED * (rare[:, 1] + 1))))
        self.smoothed = np.concatenate((np.log10(counts + ADDED), np.zeros(ENDINGS)))


def word_classes(lines: DataFrame, size: int) -> np.ndarray:
    """Class of each of ``size`` words: which of the most frequent words comes before it most typically in ``lines``."""

    def follow(batches):
        for batch in batches:
            pairs = []
            for line in id_lines(batch):
                ids = line[:-1].astype(np.int64)
                last = np.maximum.accumulate(np.where(ids < ANCHORS, np.arange(len(ids)), -1))[:-1]
                known = (last >= 0) & (ids[1:] < size)
                pairs.append(ids[1:][known] * ANCHORS + ids[last[known]])
            pair, n = np.unique(np.concatenate(pairs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair // ANCHORS), pa.array(pair % ANCHORS), pa.array(n)],
                                             names=["word", "anchor", "n"])

    pairs = lines.select("ids").mapInArrow(follow, "word long, anchor long, n long")
    pairs = stored(pairs.groupBy("word", "anchor").agg(F.sum("n").alias("n")), "word-pairs")
    usual = {r.anchor: r.n for r in pairs.groupBy("anchor").agg(F.sum("n").alias("n")).collect()}
    if not usual:
        return np.zeros(size, np.int64)
    rate = F.create_map(*[F.lit(x) for k, n in usual.items() for x in (k, float(n))])
    best = pairs.groupBy("word").agg(F.max_by("anchor", (F.col("n") - 0.5) / rate[F.col("anchor")]).alias("anchor"))
    classes = np.arange(size) % ANCHORS  # words that follow none of them
    found = best.toArrow()  # one row for each word of the lexicon at most
    classes[found["word"].to_numpy()] = found["anchor"].to_numpy()
    return classes


def average(updates: DataFrame, parts: int) -> np.ndarray:
    """Mean of weight blocks ``block, task, n, values`` over all tasks, in two steps of bounded size."""

    def add(table):
        total = sum(np.frombuffer(v.as_py(), np.float32).astype(float) for v in table["values"])
        return pa.table({"block": table["block"][:1], "task": pa.array([0], pa.int32()),
                         "n": [sum(table["n"].to_pylist())], "values": [total.astype(np.float32).tobytes()]})

    layout = "block int, task int, n long, values binary"
    merged = updates.groupBy("block", F.col("task") % 256).applyInArrow(lambda key, table: add(table), layout)
    merged = merged.groupBy("block").applyInArrow(lambda key, table: add(table), layout)
    blocks = {r.block: np.frombuffer(r["values"], np.float32) / r.n for r in merged.collect()}  # one model in size
    return np.concatenate([blocks[i] for i in range(parts)]) if blocks else np.zeros(0, np.float32)


def train(lines: DataFrame, tokens_held: int, model: Model, rounds: int = ROUNDS) -> None:
    """Fit the class weights; each round passes over all training text once.

    Every task sends a whole model, so there are only as many tasks as keep the cores busy, or as give each about
    ``TASK_TOKENS``. On a large input the models sent are thus a small, fixed share of it, and a lost task costs the
    same at every size.
    """
    parts, tasks = 64, max(2 * lines.sparkSession.sparkContext.defaultParallelism, -(-tokens_held // TASK_TOKENS))
    for _ in range(rounds):
        shared = lines.sparkSession.sparkContext.broadcast(model)

        def update(batches, shared=shared):
            from pyspark import TaskContext

            start = shared.value
            weights, squares = start.weights.copy(), np.zeros(len(start.weights), np.float32)
            seen = 0
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    line, rows = histories(id_lines(batch.slice(at, 500)), start.start)
                    order = np.random.default_rng(at).permutation(-(-len(line) // CHUNK))
                    for k in order.tolist():
                        cut = slice(k * CHUNK, (k + 1) * CHUNK)
                        descend(weights, squares, rows[:, cut], start.classes[line[cut]])
                    seen += len(line)
            if seen:
                blocks = [b.tobytes() for b in np.array_split(weights.ravel() * np.float32(seen), parts)]
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int32()), pa.array([task] * parts, pa.int32()),
                     pa.array([seen] * parts, pa.int64()), pa.array(blocks, pa.binary())],
                    names=["block", "task", "n", "values"])

        mean = average(lines.select("ids").coalesce(tasks).mapInArrow(update, "block int, task int, n long, values binary"), parts)
        if len(mean):
            model.weights = mean.reshape(model.weights.shape)


def log_probabilities(docs: DataFrame, training: Column) -> DataFrame:
    """Base-10 log probability of every text in ``docs``, learned from the rows where ``training``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. The base score
    is that of single words with 0.1 added to every count. A null text is empty and consists of its
    end. Repeated rows are scored each. Without training text every token is unknown.
    """
    spark = docs.sparkSession
    known = docs.where(training)
    counts = stored(word_counts(known), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    lexicon = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(LEXICON_WORDS).toArrow()
    words, frequency = lexicon["word"].to_pylist(), lexicon["n"].to_numpy().astype(float)
    rare = counts
    if words:
        least, last = int(frequency[-1]), F.lit(words[-1])
        rare = counts.where((F.col("n") < least) | (F.col("n") == least) & (F.col("word") > last))
    ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS).alias("ending")
    endings = {r.ending: (r.n, r.v) for r in rare.groupBy(ending).agg(F.sum("n").alias("n"), F.count("word").alias("v")).collect()}
    texts = numbered(docs, training, words)
    lines = texts.where("NOT held_out")
    model = Model(frequency, word_classes(lines, len(words)) if words else np.zeros(0, np.int64), endings)
    train(lines, total, model)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        fixed = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = id_lines(part)
                line, rows = histories(ids, fixed.start)
                gained = fixed.share[line]
                for a in range(0, len(line), CHUNK):
                    cut = slice(a, a + CHUNK)
                    odds = class_log_odds(fixed.weights, rows[:, cut])
                    gained[cut] += odds[np.arange(len(odds)), fixed.classes[line[cut]]] / np.log(10)
                first = np.cumsum([0] + [len(i) for i in ids[:-1]])
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:3], pa.array([len(i) for i in ids], pa.int64()),
                    pa.array(np.add.reduceat((line < fixed.size).astype(np.int64), first)),
                    pa.array(np.add.reduceat(fixed.smoothed[line], first)), pa.array(np.add.reduceat(gained, first))],
                    names=["doc_id", "held_out", "row", "n_tokens", "n_known", "base", "score"])

    scored = texts.select("doc_id", "held_out", "row", "ids").mapInArrow(
        score, "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base double, score double")
    found = texts.select("row", F.inline("rare")).join(rare, "word", "left")
    rest = found.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rest"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"))
    scale = float(np.log10(total + ADDED * (distinct + 1)))
    extra = F.coalesce("rest", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + extra - F.col("n_tokens") * scale).alias("base_score"), (F.col("score") + extra).alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from the nine tenths that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return log_probabilities(documents(spark, data_dir), ~held_out)
