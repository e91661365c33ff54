"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. Pieces are dealt into groups
of bounded size. Each group starts from a best-fit packing and is then improved by local search:
the emptiest sequences move a piece to a fuller one, exchange a piece for a smaller one or two
pieces for one, always raising the sum of squared fills, until sequences run empty and vanish.
Sequences that stay underfull are taken apart and packed again with those of other groups.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.common import column_texts, documents, stored

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 4096
SETTLED = 0.97
TRIED_BINS = 48
COMMON = re.compile(r"[\t-\r\x20-\x7e\xa1-ɏ]*")
# how byte-level BPE vocabularies of this family split text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file, as little-endian 32-bit integers.

    Texts of common characters go through a faster encoder with the same vocabulary; texts with
    others, or with the vocabulary's special tokens, through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.special = [t.content for t in self.exact.get_added_tokens_decoder().values()]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        octet = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(octet[c] for c in token): i for token, i in self.exact.get_vocab(False).items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if COMMON.fullmatch(text) and not any(s in text for s in self.special):
            return np.array(self.fast.encode_ordinary(text), "<u4")
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")


def pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every document.

    A document is its token ids and an end id, so null and empty texts are one token. Only the
    first piece of a longer document may be shorter than a sequence.
    """
    loaded: list[ByteTokenizer] = []

    def work(batches):
        loaded or loaded.append(ByteTokenizer(tokenizer))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), column_texts(batch)):
                ids = np.append(loaded[0].ids(text), np.uint32(END_ID)).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                rows += [(doc_id, i, a, b - a, crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE.types)], schema=PIECE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, piece int, start long, length long, ids_crc32 long")


PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64())])


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers; each item, longest first, goes where the least room is left."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], -1))
        if at == len(room):
            bins.append([i])
            insort(room, (capacity - lengths[i], len(bins) - 1))
        else:
            free, b = room.pop(at)
            bins[b].append(i)
            insort(room, (free - lengths[i], b))
    return bins


def best_change(giver: list[int], taker: list[int], free: int, lengths: list[int]) -> tuple[int, list[int], list[int]]:
    """The change that moves most tokens into ``taker``: its size, what goes in and what comes out."""
    mine: dict[int, list[int]] = {}
    for i in giver:
        mine.setdefault(lengths[i], []).append(i)
    theirs = {lengths[i]: i for i in taker}  # one of each length will do; a bin holds few different ones
    best = max(((a, same[:1], []) for a, same in mine.items() if a <= free), default=(0, [], []))
    given = [(a, same[:1]) for a, same in mine.items()]
    given += [(a + b, [x[0], y[0]]) for (a, x), (b, y) in combinations(mine.items(), 2)]
    given += [(2 * a, same[:2]) for a, same in mine.items() if len(same) > 1]
    for out, k in theirs.items():
        for a, some in given:
            if best[0] < a - out <= free:
                best = (a - out, some, [k])
    return best


def improve(bins: list[list[int]], lengths: list[int], capacity: int, tried: int = TRIED_BINS) -> list[list[int]]:
    """Local search between underfull bins; every change raises the sum of squared fills.

    It starts with the ``tried`` emptiest bins. As long as there are more bins than the lengths need, further
    ones take the place of the fullest that allow no change any more, until all have had their turn.
    """
    fill, needed = [sum(lengths[i] for i in b) for b in bins], -(-sum(lengths) // capacity)
    waiting = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__, reverse=True)
    order = [waiting.pop() for _ in range(min(tried, len(waiting)))]
    changed = True
    while changed or waiting and sum(map(bool, bins)) > needed:
        if not changed:
            order = sorted(order, key=fill.__getitem__)[:tried // 2]
            order += [waiting.pop() for _ in range(min(tried - len(order), len(waiting)))]
        changed = False
        order.sort(key=fill.__getitem__)
        for n, giver in enumerate(order):
            for taker in reversed(order[n + 1:]):
                if fill[giver] > fill[taker] or fill[taker] == capacity or not bins[giver]:
                    continue
                size, gone, back = best_change(bins[giver], bins[taker], capacity - fill[taker], lengths)
                if size:
                    bins[giver] = [i for i in bins[giver] if i not in gone] + back
                    bins[taker] = [i for i in bins[taker] if i not in back] + gone
                    fill[giver], fill[taker], changed = fill[giver] - size, fill[taker] + size, True
        order = [b for b in order if bins[b] and fill[b] < capacity]
    return [b for b in bins if b]


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """``items`` with ``sequence_id`` and the gapless ``offset`` of each in its sequence.

    ``items`` holds ``length``, from 1 to ``capacity``. Groups hold about ``group`` items.
    """
    names = items.columns
    layout = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema)

    def pack_group(turn: int):
        def run(key, table):
            lengths = table["length"].to_pylist()
            bins = improve(best_fit(lengths, capacity), lengths, capacity)
            order = np.array([i for b in bins for i in b], np.int64)
            fill = [sum(lengths[i] for i in b) for b in bins]
            first = (turn << 56) + (key[0].as_py() << 24)
            columns = {"sequence_id": [first + n for n, b in enumerate(bins) for _ in b],
                       "offset": [o for b in bins for o in np.cumsum([0] + [lengths[i] for i in b[:-1]]).tolist()],
                       "fill": [f for f, b in zip(fill, bins) for _ in b]}
            out = table.select(names).take(pa.array(order))
            for name, values in columns.items():
                out = out.append_column(name, pa.array(values, pa.int64()))
            return out

        return run

    whole = F.col("length") == capacity
    done = items.where(whole).select(*names, F.monotonically_increasing_id().alias("sequence_id"),
                                     F.lit(0).cast("long").alias("offset"))
    rest, left, turn = items.where(~whole), None, 1
    while True:
        n = rest.count()
        groups = max(1, -(-n // group))
        dealt = rest.withColumn("bin_group", F.pmod(F.xxhash64(*names), F.lit(groups)).cast("long"))
        packed = stored(dealt.groupBy("bin_group").applyInArrow(
            pack_group(turn), f"{layout}, sequence_id long, offset long, fill long"), "packed-pieces")
        last = groups == 1 or left is not None and n > left / 2  # what is left no longer shrinks
        settled = packed if last else packed.where(F.col("fill") >= SETTLED * capacity)
        done = done.union(settled.drop("fill"))
        if last:
            return done
        rest, left, turn = packed.where(F.col("fill") < SETTLED * capacity).select(*names), n, turn + 1


def packed_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all ``docs`` with their places in sequences of at most ``length`` tokens."""
    return pack(stored(pieces(docs, tokenizer, length), "document-pieces"), length)


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    return packed_documents(documents(spark, data_dir), vocabulary_file())
