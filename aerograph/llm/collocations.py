r"""Phrases whose words stand together more often than chance would have it.

Every word is a suffix: it begins a phrase of up to ``LONGEST`` words. Suffixes are routed to tasks by their leading
words and sorted there by a multikey quicksort, which parts them by one word at a time into smaller, equal and greater.
The size of an equal part is the count of its phrase; parts that are too small for a phrase to be frequent are left alone.

Two things keep this in bounds. A suffix ends where a pair of words is not frequent, as no frequent phrase goes further;
which pairs are, workers look up in a table of fixed size that errs only by letting a suffix run on. And a word with more
occurrences than a task should get never decides alone where its suffixes go: the words after it do as well. Suffixes of
nothing but such words go anywhere, and the counts of their phrases are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.llm.arrowtext import flat, lower, mixed, slices
from aerograph.llm.words import byte_class, spelled, word_codes, word_places
from aerograph.operators.scans import fixed

LONGEST = 5
BREAKS = byte_class(".,;:!?\n\x0b\x0c\r")
GAPS = BREAKS | byte_class(" \t")
# suffixes that a task sorts
TASK_ROWS = 500_000
# words that workers may hold because they are common
COMMON_WORDS = 1_000_000
TABLE_BITS = 27
_SEGMENT = 32_768  # bits that Spark's bitmap functions put in one value


def texts_by_language(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(docs["lang"], F.lit("und"))
    return docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), docs["text"].alias("text"))


def coded(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a slice of texts: the bytes, each word's start, size, text and code, and whether the next one is in its piece."""
    data, bounds = flat(part.column("text"))
    data = lower(data)
    starts, sizes, owner = word_places(data, bounds, GAPS)
    codes = mixed(word_codes(data, starts, sizes) ^ part.column("salt").to_numpy().astype(np.uint64)[owner])
    piece = np.cumsum(BREAKS[data])[starts] if len(starts) else starts
    follows = np.append((piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1]), False)[:len(starts)]
    return data, starts, sizes, owner, codes, follows


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every word by ``code``, which also tells its language ``lang``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                *_, owner, codes, _ = coded(part)
                found, first, n = np.unique(codes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), part.column("lang").take(pa.array(owner[first])), pa.array(n)], ["code", "lang", "n"])

    return texts.mapInArrow(counted, "code long, lang string, n long").groupBy("code", "lang").agg(F.sum("n").alias("n"))


def spelling(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """The ``word`` of every ``code``, looked up in the texts."""
    wanted = texts.sparkSession.sparkContext.broadcast(lookup_table(codes))

    def spelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                data, starts, sizes, _, found, _ = coded(batch.slice(start, end - start))
                at = np.flatnonzero(listed_in(wanted.value, found))
                found, first = np.unique(found[at], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), spelled(data, starts[at[first]], sizes[at[first]])],
                                                 ["code", "word"])

    return texts.mapInArrow(spelt, "code long, word string").distinct().join(codes, "code", "left_semi")


def lookup_table(codes: DataFrame) -> np.ndarray:
    """A bit for each ``code`` in a table of ``2**TABLE_BITS`` bits, whatever their number."""
    place = F.shiftrightunsigned("code", 64 - TABLE_BITS)
    parts = (codes.groupBy(F.shiftrightunsigned(place, 15).alias("segment"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(_SEGMENT - 1))).alias("bits")))
    table = np.zeros(((1 << TABLE_BITS) // _SEGMENT, _SEGMENT // 8), np.uint8)
    for segment, bits in parts.collect():  # at most one row per segment of the table
        table[segment] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def listed_in(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_pairs(texts: DataFrame, known_words) -> DataFrame:
    """Occurrences ``n`` of every pair of neighbouring frequent words, by ``code``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                *_, codes, follows = coded(batch.slice(start, end - start))
                known = listed_in(known_words.value, codes)
                at = np.flatnonzero(follows[:-1] & known[:-1] & known[1:])
                found, n = np.unique(pair_codes(codes[at], codes[at + 1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["code", "n"])

    return texts.mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def routed_suffixes(texts: DataFrame, known_words, known_pairs, common: np.ndarray, tasks: int) -> DataFrame:
    """Suffixes of two words or more, packed by the ``task`` that shall sort them; zeros follow their last word.

    ``common`` are the codes of words with more occurrences than a task should get.
    """
    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                *_, codes, follows = coded(batch.slice(start, end - start))
                known = listed_in(known_words.value, codes)
                onward = follows.copy()
                onward[:-1] &= known[:-1] & known[1:]
                at = np.flatnonzero(onward)
                onward[at] = listed_in(known_pairs.value, pair_codes(codes[at], codes[at + 1]))
                at, end_of_text = np.flatnonzero(onward), np.zeros(LONGEST, np.uint64)
                onward, often = (np.append(x, end_of_text > 0) for x in (onward, np.isin(codes, common)))
                codes = np.append(codes, end_of_text)

                suffixes, runs = np.zeros((len(at), LONGEST), np.uint64), np.ones(len(at), bool)
                # the leading words up to the first that is not common say where to
                route, undecided = np.zeros(len(at), np.uint64), runs.copy()
                for k in range(LONGEST):
                    suffixes[runs, k] = codes[at[runs] + k]
                    route = np.where(runs & undecided, pair_codes(route, suffixes[:, k]), route)
                    undecided &= ~runs | often[at + k]
                    runs &= onward[at + k]
                route = np.where(undecided, mixed(at.astype(np.uint64)), route) % np.uint64(tasks)
                order = np.argsort(route, kind="stable")
                to, first = np.unique(route[order], return_index=True)
                packed = np.split(suffixes[order], first[1:])[:len(to)]
                yield pa.RecordBatch.from_arrays([pa.array(to.astype(np.int32)), pa.array([p.tobytes() for p in packed], pa.binary())],
                                                 ["task", "suffixes"])

    return texts.mapInArrow(routed, "task int, suffixes binary")


def phrase_counts(suffixes: np.ndarray, common: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Phrases that begin at least ``least`` of the suffixes, with their counts; of common words alone, all phrases.

    A multikey quicksort of pointers: a part is split by the word at its depth, and its equal part goes one word deeper.
    """
    pointers, parts = np.arange(len(suffixes)), [(0, len(suffixes), 0, True)]
    common = set(common.tolist())
    while parts:
        start, end, depth, only_common = parts.pop()
        part = pointers[start:end]
        words = suffixes[part, depth]
        sample = np.sort(words[::len(words) // 32 + 1])
        pivot = sample[len(sample) // 2]
        smaller, greater = words < pivot, words > pivot
        low, high = start + int(np.count_nonzero(smaller)), end - int(np.count_nonzero(greater))
        pointers[start:end] = np.concatenate([part[smaller], part[words == pivot], part[greater]])
        # phrases of common words alone are counted in several tasks, so few here may still be many
        enough = 1 if only_common and common else least
        parts += [(a, b, depth, only_common) for a, b in ((start, low), (high, end)) if b - a >= enough]
        only_common = only_common and int(pivot) in common
        if pivot and high - low >= (1 if only_common else least):
            if depth:
                yield suffixes[pointers[low], :depth + 1], high - low
            if depth + 1 < LONGEST:
                parts.append((low, high, depth + 1, only_common))


def count_phrases(routed: DataFrame, common: np.ndarray, least: int) -> DataFrame:
    """All phrases of two words or more that occur ``least`` times: ``words`` (their codes) and ``n``."""
    def sorted_out(table: pa.Table) -> pa.Table:
        suffixes = np.frombuffer(b"".join(table["suffixes"].to_pylist()), np.uint64).reshape(-1, LONGEST)
        found = list(phrase_counts(suffixes, common, least))
        return pa.table({"words": pa.array([w.astype(np.int64) for w, _ in found], pa.list_(pa.int64())),
                         "n": pa.array([n for _, n in found], pa.int64())})

    counted = routed.groupBy("task").applyInArrow(sorted_out, "words array<long>, n long")
    return counted.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def without_absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that stand inside a longer one with at least ``percent`` of their count."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("words", i, k))))
    longer = (phrases.where(size > 2).select(F.explode(F.array_distinct(inner)).alias("words"), "n")
              .groupBy("words").agg(F.max("n").alias("longer")))
    kept = F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("n"))
    return phrases.join(longer, "words", "left").where(kept).select("words", "n")


def exact_score(a: Column, total: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * total / (left * right))``, in whole numbers of up to 38 digits."""
    whole = lambda c, digits: c.cast(f"decimal({digits},0)")
    over = whole(F.lit(1000), 4) * whole(a, 16) * whole(total, 16)
    return F.call_function("div", over, whole(left, 18) * whole(right, 18))


def scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with the parts ``l`` and ``r`` of the cut that scores lowest, and its ``score``.

    ``counts`` has ``words`` and ``n`` of every possible part, ``totals`` the ``lang`` and ``total`` of every first word.
    """
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = phrases.select("words", F.col("n").alias("a"), cut).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    parts = (cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
             .join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
             .join(totals, F.get("words", F.lit(0)) == F.col("code")))
    best = F.min(F.struct(exact_score(F.col("a"), F.col("total"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("best")
    return (parts.groupBy("lang", "words", "a", F.col("total").alias("n")).agg(best)
            .select("lang", "words", "a", "best.l", "best.r", "n", "best.score"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, absorbed_percent: int = 100,
                 task_rows: int = TASK_ROWS) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of every language, by how far their count exceeds chance.

    Texts are cut into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs; A-Z count as lower case.
    A phrase occurs at least ``least`` times, overlaps included. Its score is its count times the language's words, over
    the product of the counts of its two parts, in thousandths; of all ways to cut it in two, the one with the lowest score
    counts. Phrases are left out that stand inside a longer one with ``absorbed_percent`` of their count.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its parts),
    ``n`` (words of the language) and ``score``. Ties go to the higher count, then to the phrase that comes first. Null and
    empty texts have no words; each row counts, repeated ones too.
    """
    sent, texts = docs.sparkSession.sparkContext.broadcast, texts_by_language(docs)
    often = F.col("n") >= least
    # frequent words, and all others of a language as one row without a word
    words = fixed(count_words(texts).groupBy(F.when(often, F.col("code")).alias("code"), "lang").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.where("code IS NOT NULL")
    n_words = words.agg(F.sum("n")).first()[0] or 0
    # a word is common by its share of all words, so there are no more than COMMON_WORDS
    limit = max(task_rows, n_words // COMMON_WORDS)
    common = np.array([r.code for r in known.where(F.col("n") > limit).select("code").collect()], np.int64).astype(np.uint64)

    known_words = sent(lookup_table(known))
    pairs = fixed(count_pairs(texts, known_words).where(often))
    n_suffixes = pairs.agg(F.sum("n")).first()[0] or 0
    routed = routed_suffixes(texts, known_words, sent(lookup_table(pairs)), common, n_suffixes // task_rows + 1)
    phrases = fixed(count_phrases(routed, common, least))

    counts = phrases.union(known.select(F.array("code"), "n"))
    found = fixed(scored(without_absorbed(phrases, absorbed_percent), counts, known.join(totals, "lang").select("code", "lang", "total")))
    # the best of each share of a language first, so that no task ranks all its phrases
    order = [F.col("score").desc(), F.col("a").desc()]
    for group in (["lang", F.pmod(F.xxhash64("words"), F.lit(64))], ["lang"]):
        found = found.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("place") <= top)
    found = fixed(found.drop("place"))
    spelt = spelling(texts, found.select(F.explode("words").alias("code")).distinct())
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = (found.select("*", F.posexplode("words").alias("at", "code")).join(spelt, "code")
             .groupBy("lang", "words", "a", "l", "r", "n", "score").agg(text.alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    return (named.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
