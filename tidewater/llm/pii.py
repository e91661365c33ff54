"""Personal data found by patterns and by a semi-Markov conditional random field.

Patterns give the certain spans: e-mail addresses, IP addresses, card and phone numbers. The random
field adds spans in other spellings. It divides the tokens around digits and at-signs into segments
and scores each candidate segment as a whole: how many digits it has, whether they pass the card
check, how it begins and ends. Dynamic programming over segments of bounded length then picks
boundaries and types together. It learns from pattern matches, some of them respelled.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import column_texts, documents

KINDS = ("email", "ip", "card", "phone")
TRAINING_REGIONS = 1500
LONGEST_SEGMENT = 14
REGION_TOKENS = 400

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AT_SIGN = r"@|[\[(]at[\])]"
REGION = re.compile(rf"(?<!\S)(?:\S*(?:[0-9]|{AT_SIGN})\S*[ ]?)+")
TOKEN = re.compile(rf"{AT_SIGN}|[A-Za-z]+|[0-9]+|\s+|.", re.S)


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``start, kind, end`` of every pattern match that passes its checks, in order."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:  # searching from the at-signs keeps long runs of letters cheap
        start, host = at, HOST.match(text, at)
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        last = at + 1
        if host and start < at:
            last = host.end()
            found.append((start, 0, last))
        at = text.find("@", last)
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def regions(text: str):
    """Tokens (``start, end``) of each stretch that may hold personal data, and how many of them may start a span.

    Long stretches are split into pieces that overlap by the longest segment. A span that starts in the
    overlap belongs to the later piece, which holds all of it.
    """
    for m in REGION.finditer(text):
        tokens = [t.span() for t in TOKEN.finditer(text, m.start(), m.end())]
        step = REGION_TOKENS - LONGEST_SEGMENT
        for at in range(0, max(1, len(tokens) - LONGEST_SEGMENT), step):
            piece = tokens[at:at + REGION_TOKENS]
            yield piece, len(piece) if at + REGION_TOKENS >= len(tokens) else step


def segment_features(span: str) -> list[float]:
    digits, signs = digits_of(span), len(re.findall(AT_SIGN, span))
    n, parts = len(digits), span.split(".")
    letters = sum(c.isalpha() for c in span)
    octets = len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) <= 255 for p in parts)
    host = re.search(rf"(?:{AT_SIGN})[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$", span)
    closed = span.count("(") == span.count(")") and span.count("[") == span.count("]")
    return [1, signs == 1, signs > 1, bool(host), octets, letters > 0, letters > 0 and not signs, 14 <= n <= 19,
            14 <= n <= 19 and luhn(digits) and not letters, 10 <= n <= 13 and not letters and not octets, n < 10, n > 19,
            span[0] == "+", "(" in span, "-" in span, " " in span, closed, span[-1].isalnum(), span[0].isalnum(),
            len(parts) > 1, bool(set(span) - set("0123456789 ().+-")) and not signs]


N_FEATURES = len(segment_features("1"))


def candidates(text: str, tokens: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token bounds and features of the segments that may be personal data."""
    bounds, rows = [], []
    plain = [text[a:b].isspace() for a, b in tokens]
    for i in range(len(tokens)):
        for j in range(i + 1, min(len(tokens), i + LONGEST_SEGMENT) + 1):
            span = text[tokens[i][0]:tokens[j - 1][1]]
            if plain[i] or plain[j - 1] or len(span) < 6 or len(span) > 120:
                continue
            if len(digits_of(span)) >= 4 or re.search(AT_SIGN, span):
                bounds.append((i, j))
                rows.append(segment_features(span))
    return np.array(bounds, int).reshape(-1, 2), np.array(rows, float).reshape(-1, N_FEATURES)


class SemiMarkov:
    """Segment weights for each kind and a weight for each pair of neighbouring labels.

    Label 0 is a single token outside of personal data; it has no segment weights.
    """

    def __init__(self):
        self.w = np.zeros((N_FEATURES, len(KINDS)))
        self.next = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def lattice(self, n: int, bounds: np.ndarray, rows: np.ndarray):
        """For each end position, its segments as ``start, label, score, row``."""
        ends = [[(j - 1, 0, 0.0, -1)] if j else [] for j in range(n + 1)]
        for r, ((i, j), scores) in enumerate(zip(bounds.tolist(), (rows @ self.w).tolist())):
            ends[j] += [(i, y + 1, s, r) for y, s in enumerate(scores)]
        return ends

    def best(self, n: int, bounds: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int]]:
        """The likeliest division: ``start, end, label`` in tokens for each entity."""
        top = np.full((n + 1, len(self.next)), -np.inf)
        top[0, 0], back = 0, {}
        for j, segments in enumerate(self.lattice(n, bounds, rows)):
            for i, y, score, _ in segments:
                before = top[i] + self.next[:, y]
                k = int(before.argmax())
                if before[k] + score > top[j, y]:
                    top[j, y], back[j, y] = before[k] + score, (i, k)
        found, j, y = [], n, int(top[n].argmax())
        while j:
            i, k = back[j, y]
            if y:
                found.append((i, j, y))
            j, y = i, k
        return found

    def learn(self, n: int, bounds: np.ndarray, rows: np.ndarray, truth: list[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the log-likelihood of the true division."""
        ends, states = self.lattice(n, bounds, rows), len(self.next)
        ahead, behind = np.full((n + 1, states), -np.inf), np.full((n + 1, states), -np.inf)
        ahead[0, 0], behind[n] = 0, 0
        with np.errstate(divide="ignore"):
            for j in range(1, n + 1):
                for i, y, score, _ in ends[j]:
                    ahead[j, y] = np.logaddexp(ahead[j, y], np.logaddexp.reduce(ahead[i] + self.next[:, y]) + score)
            for j in range(n, 0, -1):
                for i, y, score, _ in ends[j]:
                    behind[i] = np.logaddexp(behind[i], self.next[:, y] + score + behind[j, y])
        total = behind[0, 0]
        grad, step = np.zeros_like(self.w), np.zeros_like(self.next)
        for j in range(1, n + 1):
            for i, y, score, r in ends[j]:
                p = np.exp(ahead[i] + self.next[:, y] + score + behind[j, y] - total)
                step[:, y] -= p
                if y:
                    grad[:, y - 1] -= p.sum() * rows[r]
        rows_of, at, last = {tuple(b): r for r, b in enumerate(bounds.tolist())}, 0, 0
        for i, j, y in sorted(truth) + [(n, n, -1)]:
            for _ in range(at, i):
                step[last, 0] += 1
                last = 0
            if y > 0:
                step[last, y] += 1
                grad[:, y - 1] += rows[rows_of[i, j]]
                at, last = j, y
        self.w += rate * (grad - 0.001 * self.w)
        self.next += rate * step


def respelled(span: str, kind: str, dice: random.Random) -> str:
    """The span as it is or in another usual spelling."""
    if dice.random() < 0.5:
        return span
    if kind == "email":
        return span.replace("@", dice.choice(["[at]", "(at)"]))
    if kind == "phone":
        return dice.choice([span[1:], "00" + span[1:], "+" + re.sub(r"\D+", ".", span[1:])])
    digits = digits_of(span)
    return ".".join(re.findall(".{1,4}", digits)) if kind == "card" else span


def example(text: str, dice: random.Random):
    """Tokens, segments and true division of a text with some of its pattern matches respelled."""
    out, truth, at = "", [], 0
    for start, kind, end in pattern_spans(text):
        if start >= at:
            out += text[at:start]
            new = respelled(text[start:end], kind, dice)
            truth.append((len(out), len(out) + len(new), KINDS.index(kind) + 1))
            out, at = out + new, end
    out += text[at:]
    tokens = [t.span() for t in TOKEN.finditer(out)][:REGION_TOKENS]
    bounds, rows = candidates(out, tokens)
    first, last = {a: i for i, (a, _) in enumerate(tokens)}, {b: i + 1 for i, (_, b) in enumerate(tokens)}
    known = {tuple(b) for b in bounds.tolist()}
    named = [(first.get(a, -1), last.get(b, -1), y) for a, b, y in truth]
    return (len(tokens), bounds, rows, named) if all((i, j) in known for i, j, _ in named) else None


def train(docs: DataFrame, examples: int = TRAINING_REGIONS, passes: int = 4) -> SemiMarkov:
    """Learn from at most ``examples`` stretches of text around digits and at-signs, picked by hash."""

    def cut(batches):
        for batch in batches:
            found = [t[max(0, r[0][0] - 20):r[-1][1] + 20] for t in column_texts(batch) for r, _ in regions(t)]
            yield pa.RecordBatch.from_arrays([pa.array([f[:300] for f in found], pa.string())], names=["near"])

    picked = docs.select("text").mapInArrow(cut, "near string").distinct().orderBy(F.xxhash64("near"), "near").limit(examples)
    model, dice = SemiMarkov(), random.Random(0)
    texts = [r.near for r in picked.collect()]  # at most ``examples`` short strings
    for turn in range(passes):
        dice.shuffle(texts)
        for text in texts:
            made = example(text, dice)
            if made:
                model.learn(*made, rate=0.1 / (1 + turn))
    return model


def personal_spans(text: str, model: SemiMarkov) -> tuple[list[tuple[int, str, int]], list[tuple[int, str, int]]]:
    """Pattern spans, and these together with the model's spans that overlap none of them."""
    base = pattern_spans(text)
    added, taken, ahead = [], [], sorted(((a, b) for a, _, b in base), reverse=True)
    for tokens, fresh in regions(text):
        taken = [(a, b) for a, b in taken if b > tokens[0][0]]
        while ahead and ahead[-1][0] < tokens[-1][1]:
            taken.append(ahead.pop())
        rest = " ".join(text[s:e] for s, e in words_of(text, tokens) if not any(a <= s and e <= b for a, b in taken))
        if len(digits_of(rest)) < 4 and not re.search(AT_SIGN, rest):  # no candidate is left
            continue
        bounds, rows = candidates(text, tokens)
        if len(bounds):
            for i, j, y in model.best(len(tokens), bounds, rows):
                a, b = tokens[i][0], tokens[j - 1][1]
                if i < fresh and all(b <= s or e <= a for s, e in taken):
                    added.append((a, KINDS[y - 1], b))
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[1])))


def words_of(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Bounds of the runs between white space within ``tokens``."""
    return [m.span() for m in re.compile(r"\S+").finditer(text, tokens[0][0], tokens[-1][1])]


def written(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: SemiMarkov) -> DataFrame:
    """``doc_id``, the number of pattern spans of each kind, their digest and all ``spans`` of every
    row of ``docs``, as kind:start:end in code points. Null and empty texts have none."""

    def work(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), column_texts(batch)):
                base, spans = personal_spans(text, model)
                counts = [sum(k == kind for _, k, _ in base) for kind in KINDS]
                rows.append((doc_id, *counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"]
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, f"doc_id long, {counts}, base_sha256 string, spans string")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = documents(spark, data_dir)
    return find_personal_data(docs, train(docs))
