r"""Log-probabilities of texts from a bigram model whose counts lie in a log-frequency Bloom filter.

The filter holds words and pairs of neighbouring words with quantised counts: an n-gram whose count reaches the q-th step of
a growing scale is entered q times, as (n-gram, 1) to (n-gram, q). Asking for (n-gram, 1), (n-gram, 2) and so on until one is
missing gives the step back. An n-gram is never taken for rarer than it is, and seldom for more frequent.

The filter is built in parts, one for each share of the n-grams' codes, by the tasks that count them. All n-grams are in it,
so its size grows with them. Up to ``max_bytes`` it is broadcast. A larger one stays in its parts: texts then send their
n-grams to them by a shuffle and get the same counts back.

Pairs are smoothed by Witten and Bell's rule: a word that was followed by ``t`` different words in ``n`` occurrences leaves
``t / (n + t)`` to words not seen after it. ``t`` is taken to be a power of ``n``, the one that gives all words together as
many different pairs as there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.llm.arrowtext import flat, lower, mixed, slices
from aerograph.llm.tables import schema_with
from aerograph.llm.words import byte_class, word_codes, word_places
from aerograph.operators.scans import fixed

SPACE = byte_class(" \t\n\x0b\x0c\r")
END = np.uint64(1)  # the code of a text's end
SMOOTHING = 0.1  # added to every word's count
# words whose counts workers may hold because they are common
COMMON_WORDS = 1_000_000
# occurrences counted by a task of the filter
PART_TOKENS = 4_000_000
HASHES, BITS = 5, 13  # by entry; the bits of one entry lie in one block of 64
CODE_BYTES = 6  # of an n-gram's code; two share one far more seldom than the filter errs
COUNT_BYTES = 4  # of an n-gram's count in some texts
MAX_BYTES = 1 << 29
GROWTH = 1.25


def steps() -> np.ndarray:
    """The counts at which the quantised count rises by one: 1, 2, 3 ... and, further up, always a quarter more."""
    scale = [1]
    while scale[-1] < 1 << 60:
        scale.append(max(scale[-1] + 1, int(scale[-1] * GROWTH)))
    return np.array(scale, np.int64)


STEPS = steps()
# what a quantised count stands for; 0 for none
MEANT = np.append(0.0, np.append((STEPS[:-1] + STEPS[1:] - 1) / 2, STEPS[-1]))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of the texts, each text followed by its end, and the places where texts begin and end."""
    data, bounds = flat(texts)
    data = lower(data)
    starts, sizes, owner = word_places(data, bounds, SPACE)
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)) + 1)
    codes = np.full(ends[-1] if len(ends) else 0, END)
    codes[np.arange(len(starts)) + owner] = word_codes(data, starts, sizes)
    return codes, np.append(0, ends)


def pairs(codes: np.ndarray) -> np.ndarray:
    """Code of each token with the one before it; a text's first word follows the end of another."""
    return mixed(np.append(END, codes[:-1]) * np.uint64(0xD1342543DE82EF95) + codes)


def short(codes: np.ndarray) -> np.ndarray:
    """The codes under which the filter knows n-grams, in the same order."""
    return codes >> np.uint64(64 - 8 * CODE_BYTES)


def share(values: np.ndarray, parts: np.ndarray | np.uint64) -> np.ndarray:
    """Numbers below 2**32 brought into a range of this size, in the same order."""
    return values * parts >> np.uint64(32)


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the filter that holds each n-gram; sorted n-grams ask for one part after the other."""
    return share(grams >> np.uint64(8 * CODE_BYTES - 32), np.uint64(parts)).astype(np.int64)


def entry(grams: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """A number below 2**32 for each n-gram's entry, which chooses its block, and the bits to set there."""
    hashes = mixed(grams + np.uint64(0x9E3779B97F4A7C15 * step % (1 << 64)))
    bits = np.zeros(len(grams), np.uint64)
    for turn in range(HASHES):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * turn) & np.uint64(63))
    return hashes >> np.uint64(32), bits


def filter_part(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A Bloom filter of n-grams with quantised counts, as blocks of 64 bits."""
    level = np.searchsorted(STEPS, counts, "right")
    blocks = np.zeros(max(1, -(-int(level.sum()) * BITS // 64)), np.uint64)
    for step in range(1, int(level.max(initial=0)) + 1):
        place, bits = entry(grams[level >= step], step)
        np.bitwise_or.at(blocks, share(place, np.uint64(len(blocks))).astype(np.int64), bits)
    return blocks


class CountFilter:
    """Parts of a filter, of these sizes (in blocks), one after the other; empty at first."""

    def __init__(self, sizes: np.ndarray):
        self.sizes = sizes.astype(np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.blocks = np.zeros(int(sizes.sum()), np.uint64)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The quantised counts of these n-grams. Fastest when they are sorted."""
        level, at, part = np.zeros(len(grams), np.uint8), np.arange(len(grams)), part_of(grams, len(self.sizes))
        sizes, starts = self.sizes[part], self.starts[part]
        for step in range(1, len(STEPS) + 1):
            place, bits = entry(grams, step)
            held = self.blocks[(starts + share(place, sizes)).astype(np.int64)] & bits == bits
            at, grams, sizes, starts = at[held], grams[held], sizes[held], starts[held]
            if not len(at):
                break
            level[at] = step
        return level

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """About how often these n-grams were seen."""
        return MEANT[self.levels(grams)]


class ToldCounts:
    """Counts of the n-grams that were asked for, by the levels that a filter gave for them."""

    def __init__(self, grams: np.ndarray, levels: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.told = grams[order], MEANT[levels[order]]

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return self.told[np.searchsorted(self.grams, grams)]


def planes(values: np.ndarray, width: int) -> bytes:
    """Numbers of ``width`` bytes: first the lowest byte of each, then the next ones. Small numbers so leave long runs of zeros."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(held: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(held) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(held, np.uint8).reshape(width, -1).T
    return values.view("<u8").ravel()


def packed(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The parts that sorted n-grams belong to, where each part's n-grams begin, and their codes as bytes.

    Each code is told by its difference from the one before, which shuffles compress to two thirds.
    """
    to, first = np.unique(part_of(grams, parts), return_index=True)
    return to.astype(np.int32), first, [planes(np.diff(x, prepend=np.uint64(0)), CODE_BYTES) for x in np.split(grams, first[1:])][:len(to)]


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """The n-grams in all rows of a column of packed codes."""
    return np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(from_planes(x, CODE_BYTES)) for x in column.to_pylist())])


@dataclass
class Model:
    words: DataFrame  # every word's code, with n learnt occurrences and m in all texts
    common: np.ndarray  # codes of common words, sorted
    common_counts: np.ndarray
    common_size: int  # words of this size (see word_size) or more are common
    filter: CountFilter | ToldCounts | None
    parts: DataFrame | None  # of a filter too large to be broadcast
    n_parts: int
    tokens: int
    distinct: int
    spread: float  # the power of a word's count that tells how many different words follow it

    def unseen(self) -> float:
        """What the counts of all words add up to once smoothed, with one unknown word."""
        return self.tokens + SMOOTHING * (self.distinct + 1)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Occurrences of every token ``code``: ``n`` in texts to ``learn`` from, ``m`` in all."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                codes, bounds = tokens(part.column("text"))
                learnt = np.repeat(part.column("learn").to_numpy(zero_copy_only=False), np.diff(bounds))
                found, place = np.unique(codes, return_inverse=True)
                n, m = (np.bincount(p, minlength=len(found)) for p in (place[learnt], place))
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n), pa.array(m)], ["code", "n", "m"])

    return texts.mapInArrow(counted, "code long, n long, m long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))


def build_filter(texts: DataFrame, parts: int) -> DataFrame:
    """The filter of the words and pairs in ``texts``: for each part its blocks, and how many different ones it holds."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                codes, _ = tokens(batch.column("text").slice(start, end - start))
                found, n = np.unique(short(np.concatenate([codes, pairs(codes)])), return_counts=True)
                to, first, grams = packed(found, parts)
                counts = [planes(x, COUNT_BYTES) for x in np.split(n, first[1:])][:len(to)]
                yield pa.RecordBatch.from_arrays([pa.array(to), pa.array(grams, pa.binary()), pa.array(counts, pa.binary())], ["part", "codes", "n"])

    def built(table: pa.Table) -> pa.Table:
        grams, n = unpacked(table["codes"]), np.concatenate([from_planes(x, COUNT_BYTES) for x in table["n"].to_pylist()])
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        held = filter_part(grams[first], np.add.reduceat(n.astype(np.int64), first))
        return pa.table({"part": table["part"][:1], "blocks": pa.array([held.tobytes()], pa.binary()), "distinct": pa.array([len(first)])})

    return fixed(texts.select("text").mapInArrow(counted, "part int, codes binary, n binary")
                 .groupBy("part").applyInArrow(built, "part int, blocks binary, distinct long"))


def whole_filter(held: DataFrame, sizes: np.ndarray) -> CountFilter:
    """All parts of a filter in one."""
    whole = CountFilter(sizes)
    for part, blocks in held.select("part", "blocks").toLocalIterator():  # so that the driver holds the filter once
        start = int(whole.starts[part])
        whole.blocks[start:start + len(blocks) // 8] = np.frombuffer(blocks, np.uint64)
    return whole


def word_size(count: str) -> Column:
    """How frequent a word is, on a scale of four steps to each doubling."""
    return F.floor(F.log2(count) * 4)


def followers_power(words: DataFrame, n_pairs: int) -> float:
    """The power of a word's count that gives all words together ``n_pairs`` different words to follow them."""
    alike = words.where("n > 0").groupBy(word_size("n")).agg(F.count(F.lit(1)), F.avg("n")).collect()  # a row for each size
    number, count = (np.array([r[i] for r in alike], float) for i in (1, 2))
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if (number * count**middle).sum() < n_pairs else (low, middle)
    return low


def chosen(docs: DataFrame, learn: Column, keep: tuple[str, ...]) -> DataFrame:
    return docs.select(*keep, F.coalesce(learn, F.lit(False)).alias("learn"), docs["text"].alias("text"))


def fit(docs: DataFrame, learn: Column, max_bytes: int = MAX_BYTES) -> Model:
    """Learn from the texts for which ``learn`` is true; the others only tell which words will be asked for.

    ``max_bytes`` is the size up to which the filter is broadcast. It changes no result.
    """
    texts = chosen(docs, learn, ())
    words = fixed(count_tokens(texts))
    n_tokens, all_tokens, distinct = (x or 0 for x in words.agg(F.sum("n"), F.sum("m"), F.count_if(F.col("n") > 0)).first())
    # as many of the most frequent words as workers may hold
    common_size, held = 0, 0
    for size, n in sorted(words.groupBy(word_size("m")).count().collect(), reverse=True):  # a row for each size
        held += n
        if held > COMMON_WORDS:
            common_size = size + 1
            break
    common = words.where(word_size("m") >= common_size).select("code", "n").toArrow()
    # a code that no word has keeps the table from being empty
    codes, counts = np.append(common["code"].to_numpy().astype(np.uint64), np.uint64(0)), np.append(common["n"].to_numpy(), 0)
    order = np.argsort(codes)
    n_parts = all_tokens // PART_TOKENS + 1
    parts, sizes, n_grams = build_filter(texts.where("learn"), n_parts), np.ones(n_parts, np.int64), 0
    for part, size, n in parts.select("part", F.length("blocks"), "distinct").collect():  # a row for each part
        sizes[part], n_grams = size // 8, n_grams + n
    held = whole_filter(parts, sizes) if sizes.sum() * 8 <= max_bytes else None
    return Model(words, codes[order], counts[order], common_size, held, parts if held is None else None, n_parts, n_tokens, distinct,
                 followers_power(words, n_grams - distinct))


def token_scores(codes: np.ndarray, word: np.ndarray, place: np.ndarray, model: Model) -> np.ndarray:
    """The log10 probability of every token after the one before it; ``place`` tells where it is in ``word``."""
    n = model.filter.counts(short(word))[place]
    before = np.append(model.filter.counts(short(np.array([END]))), n[:-1])
    pair, place = np.unique(pairs(codes), return_inverse=True)
    both = np.minimum(model.filter.counts(short(pair))[place], np.minimum(n, before))
    alone = (n + SMOOTHING) / model.unseen()
    others = before**model.spread
    known = before > 0
    return np.log10(np.where(known, (both + others * alone) / np.where(known, before + others, 1), alone))


def scored(part: pa.RecordBatch, known: Model) -> pa.RecordBatch:
    """Scores of some texts, as far as common words and the filter tell them; rare words are listed."""
    codes, bounds = tokens(part.column("text"))
    word, place = np.unique(codes, return_inverse=True)
    at = np.minimum(np.searchsorted(known.common, word), len(known.common) - 1)
    common = known.common[at] == word
    n, common = np.where(common, known.common_counts[at], 0)[place], common[place]
    total = lambda values: np.add.reduceat(values, bounds[:-1])
    rare = np.append(0, np.cumsum(~common))[bounds]
    return pa.RecordBatch.from_arrays(
        [*part.columns[:-2], pa.array(np.diff(bounds)), pa.array(total((n > 0).astype(np.int64))),
         pa.array(total(np.where(common, np.log10(n + SMOOTHING), 0))), pa.array(total(token_scores(codes, word, place, known))),
         pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(codes[~common].astype(np.int64)))],
        [*part.schema.names[:-2], "n_tokens", "_known", "_logs", "score", "_rare"])


def asked_counts(texts: DataFrame, model: Model) -> DataFrame:
    """The n-grams of each ``_group`` of texts with their levels, told by the tasks that hold the filter's parts."""
    n_parts = model.n_parts

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, first = np.unique(batch.column("_group").to_numpy(), return_index=True)  # they lie one after the other
            for group, start, end in zip(groups, first, np.append(first[1:], batch.num_rows)):
                codes, _ = tokens(batch.column("text").slice(start, end - start))
                to, _, grams = packed(np.unique(short(np.concatenate([codes, pairs(codes)]))), n_parts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(to), group)), pa.array(to), pa.array(grams, pa.binary())], ["_group", "part", "codes"])

    def told(questions: pa.Table, held: pa.Table) -> pa.Table:
        blocks = joined(held["blocks"], np.uint64) if held.num_rows else np.zeros(1, np.uint64)
        part = CountFilter(np.array([len(blocks)]))
        part.blocks = blocks
        levels = part.levels(unpacked(questions["codes"]))
        ends = np.cumsum([0, *(len(c) // CODE_BYTES for c in questions["codes"].to_pylist())])
        answers = pa.array([levels[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        return pa.table({"_group": questions["_group"], "codes": questions["codes"], "levels": answers})

    questions = texts.select("_group", "text").mapInArrow(asked, "_group long, part int, codes binary")
    return (questions.groupBy("part").cogroup(model.parts.select("part", "blocks").groupBy("part"))
            .applyInArrow(told, "_group long, codes binary, levels binary"))


def in_groups(texts: DataFrame) -> DataFrame:
    """Number groups of neighbouring texts, each of a bounded total size, as ``_group``."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, end in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(end - start, group)), *batch.slice(start, end - start).columns],
                                                 ["_group", *batch.schema.names])
                group += 1

    return fixed(texts.mapInArrow(numbered, T.StructType([T.StructField("_group", T.LongType()), *texts.schema.fields])))


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The log10 probability of every whole text.

    Tokens are words (A-Z in lower case, cut at ASCII white space) and the text's end. Returns the columns in ``keep`` and
    ``n_tokens``, ``n_known`` (tokens that were learnt), ``base_score`` (from exact counts of single words, a tenth added to
    each) and ``score`` (from the filter). Null and empty texts have their end only. Each row gives one row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(replace(model, words=None, parts=None))

    def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                yield scored(batch.slice(start, end - start), sent.value)

    def by_group(texts: pa.Table, counts: pa.Table) -> pa.Table:
        told = ToldCounts(unpacked(counts["codes"]), joined(counts["levels"], np.uint8))
        part = texts.drop_columns(["_group"]).combine_chunks().to_batches()[0]
        return pa.Table.from_batches([scored(part, replace(sent.value, filter=told))])

    texts = chosen(docs, F.lit(False), keep)
    schema = schema_with(texts.drop("learn", "text"), "n_tokens long, _known long, _logs double, score double, _rare array<long>")
    if model.filter is None:
        texts = in_groups(texts)
        found = texts.groupBy("_group").cogroup(asked_counts(texts, model).groupBy("_group")).applyInArrow(by_group, schema)
    else:
        found = texts.mapInArrow(by_slice, schema)
    told = fixed(found.withColumn("_row", F.monotonically_increasing_id()))
    # the counts of rare words come by a join; none of them occurs often enough to burden a task
    rare = model.words.where(word_size("m") < model.common_size).select("code", "n")
    found = (told.select("_row", F.explode("_rare").alias("code")).join(rare, "code").groupBy("_row")
             .agg(F.count_if(F.col("n") > 0).alias("_more"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("_more_logs")))
    logs = F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0))
    return told.drop("_rare").join(found, "_row", "left").select(
        *keep, "n_tokens", (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * float(np.log10(model.unseen()))).alias("base_score"), "score")
