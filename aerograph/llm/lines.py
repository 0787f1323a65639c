"""Fuzzy line deduplication by MinHash over character shingles.

1. Lines are sketched in place: for each line of a text, MinHash values of its
   character 5-grams (UTF-8 bytes, A-Z in lower case) in bands, worked out over flat
   arrays for many texts at once. Equal lines are one from here on. Bands are shuffled once, packed
   as bytes, and only those that several lines share are kept. One bit of each of 32 MinHash values goes with
   them, so that lines which share a band by chance are told apart before their texts are read.
2. Lines that share a band are candidates, and their exact Jaccard similarity decides. Each is compared
   with the band's first and last line by key, which links most lines that are alike.
3. In the bands whose lines are not all linked by then, all are compared with all. A large band is cut
   into blocks, and every two blocks meet in one task.
4. The links join into components. Of each component the line that comes first, by document and place,
   stays; all others are taken out of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.arrowtext import flat, lower, slices
from aerograph.llm.components import components
from aerograph.llm.jaccard import band_keys, meetings, multipliers
from aerograph.llm.shingles import run_hashes
from aerograph.llm.tables import small
from aerograph.llm.words import spelled
from aerograph.operators.scans import fixed

SHINGLE = 5
# bytes of text sketched at once, few enough for a processor's cache
SLICE_BYTES = 400_000
# a pair shares a band with a chance of 97 per cent at 80 per cent similarity, 99.7 at 85 and 99.99 at 90, and of
# 1 in 10**5 at 10 per cent, so that unlike lines stay apart
BANDS, ROWS = 12, 6
# times that the shingles of a line are dealt out over its MinHash values
DEALS = 6
# bits of a line's outline, one from each of so many MinHash values, and how many may differ between lines that are
# compared: more do with a chance of 1 in 6,000 at 80 per cent similarity, of 11 in 12 at 10 per cent
OUTLINE, APART = 32, 10
# lines of a band whose outlines are all compared; in a larger band all lines stay
OUTLINED = 64
# bands of lines that a task groups
PART_BANDS = 1_000_000
# bits of a page of a sieve, and bits for each of its keys: one other key in 270 passes
PAGE, SIEVE_BITS = 32_768, 32
# shingles that at most so many lines hold are counted pair by pair, others by a matrix product of so many at a time
RARE, COLUMNS = 8, 4_096
_NONE = np.uint32(0xFFFFFFFF)


def least_hashes(codes: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of each run of hashed shingles; ``sizes`` has the runs' lengths, none 0.

    The shingles of a run are dealt out over the values by hash, and each value is the least of those it gets. What
    stays without one is filled from further deals, and in the end from all shingles of the run. Long runs so take
    one or two passes instead of one for each value.
    """
    factors = multipliers(count + DEALS)
    least = np.full((len(sizes), count), _NONE)
    todo = np.arange(len(sizes))
    for factor in factors[count:]:
        hashed = codes * factor
        hashed ^= hashed >> np.uint32(15)
        place = ((hashed >> np.uint32(16)) * np.uint32(count)) >> np.uint32(16)
        dealt = np.full(len(todo) * count, _NONE)
        np.minimum.at(dealt, np.repeat(np.arange(len(todo)) * count, sizes[todo]) + place, hashed * np.uint32(0x2C1B3C6D))
        least[todo] = np.where(least[todo] == _NONE, dealt.reshape(-1, count), least[todo])
        unfilled = (least[todo] == _NONE).any(axis=1)
        codes, todo = codes[np.repeat(unfilled, sizes[todo])], todo[unfilled]
        if not len(todo):
            return least
    starts = np.cumsum(sizes[todo]) - sizes[todo]
    filled = np.stack([np.minimum.reduceat(codes * f, starts) for f in factors[:count]], axis=1)
    least[todo] = np.where(least[todo] == _NONE, filled, least[todo])
    return least


def shingle_places(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the shingles of each line begin, and how many it has; a line shorter than a shingle is one as a whole."""
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts), counts


def line_sketches(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key, the band keys and the outline of each line, none of them empty."""
    data = lower(data)
    keys = run_hashes(data, starts, sizes)
    padded = np.append(data, np.zeros(SHINGLE, np.uint8)).astype(np.uint32)
    code = np.zeros(len(data), np.uint32)
    for i in range(SHINGLE):
        code = code * np.uint32(0x9E3779B1) + padded[i:len(data) + i]
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    code ^= code >> np.uint32(13)
    short = sizes < SHINGLE
    code[starts[short]] = keys[short].astype(np.uint32)
    places, counts = shingle_places(starts, sizes)
    least = least_hashes(code[places], counts, BANDS * ROWS)
    bits = (least[:, :OUTLINE] >> np.uint32(9) & np.uint32(1)) << np.arange(OUTLINE, dtype=np.uint32)
    return keys.astype(np.int64), band_keys(least, ROWS), np.bitwise_or.reduce(bits, axis=1)


def shingle_sets(column: pa.Array) -> np.ndarray:
    """The distinct shingles of all lines of a column, none empty, each with its line's place in the upper bits; sorted."""
    data, bounds = flat(column)
    data, sizes = lower(data), np.diff(bounds)
    padded = np.append(data, np.zeros(SHINGLE, np.uint8)).astype(np.uint64)
    code = np.zeros(len(data), np.uint64)
    for i in range(SHINGLE):
        code = code << np.uint64(8) | padded[i:len(data) + i]
    short = np.flatnonzero(sizes < SHINGLE)
    # what follows a short line is no part of it
    beyond = (8 * (SHINGLE - sizes[short])).astype(np.uint64)
    code[bounds[short]] = code[bounds[short]] >> beyond << beyond
    places, counts = shingle_places(bounds[:-1], sizes)
    found = np.sort(code[places] | np.repeat(np.arange(len(sizes), dtype=np.uint64), counts) << np.uint64(8 * SHINGLE))
    return found[np.append(True, found[1:] != found[:-1])]


def alike(left: pa.Array, right: pa.Array, percent: int) -> np.ndarray:
    """Whether the lines of each pair have a Jaccard similarity of ``percent`` per cent or more."""
    a, b = shingle_sets(left), shingle_sets(right)
    both = np.sort(np.concatenate([a, b]))
    shared = both[1:][both[1:] == both[:-1]]
    n, s, t = (np.bincount((x >> np.uint64(8 * SHINGLE)).astype(np.int64), minlength=len(left)) for x in (shared, a, b))
    return 100 * n >= percent * (s + t - n)


def shared_shingles(found: np.ndarray, count: int) -> np.ndarray:
    """How many shingles every two of ``count`` lines share (above the diagonal); ``found`` is what ``shingle_sets`` gives."""
    line, item = (found >> np.uint64(8 * SHINGLE)).astype(np.int64), found << np.uint64(64 - 8 * SHINGLE)
    order = np.argsort(item, kind="stable")
    line, item = line[order], item[order]
    starts = np.flatnonzero(np.append(True, item[1:] != item[:-1]))
    holders = np.diff(np.append(starts, len(item)))
    column, rare = np.repeat(np.cumsum(holders > RARE) - 1, holders), np.repeat(holders <= RARE, holders)
    few, few_items = line[rare], item[rare]
    pairs = [few[:-d][same] * count + few[d:][same] for d in range(1, RARE) for same in [few_items[d:] == few_items[:-d]]]
    shared = np.bincount(np.concatenate(pairs), minlength=count * count).reshape(count, count)
    line, column = line[~rare], column[~rare]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((count, column[high - 1] - start + 1), np.float32)
        held[line[low:high], column[low:high] - start] = 1
        shared += (held @ held.T).astype(np.int64)
    return shared


def groups_alike(column: pa.Array, percent: int) -> np.ndarray:
    """For each line of a column the first one of its group; lines that are alike are in one, directly or through others."""
    found = shingle_sets(column)
    sizes = np.bincount((found >> np.uint64(8 * SHINGLE)).astype(np.int64), minlength=len(column))
    shared = shared_shingles(found, len(column))
    linked = np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1)
    linked |= linked.T
    np.fill_diagonal(linked, True)
    first = np.arange(len(column))
    while True:
        least = np.where(linked, first, len(column)).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def solid_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every line of a column of texts that is not blank: all bytes, the lines' starts and sizes, their texts, and their places there, from 0."""
    data, bounds = flat(column)
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))[:len(starts)]
    ends -= (data[ends - 1] == 10) & (ends > starts)
    text = np.searchsorted(bounds, starts, "right") - 1
    line = np.searchsorted(breaks, starts) - np.searchsorted(breaks, bounds[text])
    solid = np.append(0, np.cumsum((data != 32) & (data != 9) & (data != 13)))
    told = solid[ends] > solid[starts]
    return data, starts[told], (ends - starts)[told], text[told], line[told]


def line_places(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: ``doc_id``, ``text_key`` (a hash of the text), ``line`` (its place in the text, from 0) and ``line_key``."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(start, end - start)
                data, starts, sizes, text, line = solid_lines(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(text)) for c in ("doc_id", "text_key")), pa.array(line.astype(np.int32)),
                     pa.array(run_hashes(lower(data), starts, sizes).astype(np.int64))], ["doc_id", "text_key", "line", "line_key"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        placed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, line int, line_key long")


def line_bands(docs: DataFrame, parts: int) -> DataFrame:
    """The bands of all lines that are not blank, dealt out to ``part`` and packed: ``bands``, ``keys`` of their lines and ``outlines``."""
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text"), SLICE_BYTES):
                data, starts, sizes, *_ = solid_lines(batch.column("text").slice(start, end - start))
                if len(starts):
                    keys, bands, outlines = line_sketches(data, starts, sizes)
                    codes = bands.ravel().view(np.uint64)
                    part = ((codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                    order = np.argsort(part, kind="stable")
                    to, first = np.unique(part[order], return_index=True)
                    columns = (codes.astype(np.uint32)[order], keys[order // BANDS], outlines[order // BANDS])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(to), *(pa.array([x.tobytes() for x in np.split(c, first[1:])], pa.binary()) for c in columns)],
                        ["part", "bands", "keys", "outlines"])

    return docs.select("text").mapInArrow(banded, "part int, bands binary, keys binary, outlines binary")


def close_outlines(bands: np.ndarray, outlines: np.ndarray) -> np.ndarray:
    """Whether each line of sorted ``bands`` has an outline like that of another one in its band; lines of large bands all do."""
    _, place, sizes = np.unique(bands, return_inverse=True, return_counts=True)
    close, at = sizes[place] > OUTLINED, np.arange(len(bands))
    for step in range(1, OUTLINED):
        at = at[:np.searchsorted(at, len(bands) - step)]
        at = at[bands[at] == bands[at + step]]
        if not len(at):
            break
        like = at[np.bitwise_count(outlines[at] ^ outlines[at + step]) <= APART]
        close[like] = close[like + step] = True
    return close


def shared_bands(docs: DataFrame, lines: int) -> DataFrame:
    """Lines that share a band: ``line_key``, the ``first`` and ``last`` line of the band by key, and the ``band`` if it has more than three.

    ``first`` and ``last`` are null where the line is not to be compared with them. ``lines`` is about how many there are.
    """
    def met(table: pa.Table) -> pa.Table:
        bands, keys, outlines = (np.frombuffer(b"".join(table[c].to_pylist()), kind)
                                 for c, kind in (("bands", np.uint32), ("keys", np.int64), ("outlines", np.uint32)))
        order = np.lexsort((keys, bands))
        bands, keys, outlines = bands[order], keys[order], outlines[order]
        for chosen in (lambda: np.append(True, (bands[1:] != bands[:-1]) | (keys[1:] != keys[:-1])), lambda: close_outlines(bands, outlines)):
            kept = chosen()
            bands, keys, outlines = bands[kept], keys[kept], outlines[kept]
        _, starts, place, sizes = np.unique(bands, return_index=True, return_inverse=True, return_counts=True)
        at, first, last, size = np.arange(len(bands)), starts[place], (starts + sizes - 1)[place], sizes[place]
        far = lambda other: (at == other) | (np.bitwise_count(outlines ^ outlines[other]) > APART)
        band = (table["part"][0].as_py() << 32) + bands.astype(np.int64)
        return pa.table({
            "line_key": keys, "first": pa.array(keys[first], mask=far(first)), "last": pa.array(keys[last], mask=far(last) | (at == first)),
            "band": pa.array(band, mask=size <= 3)}).filter(pa.array((size > 3) | (at != first)))

    return (line_bands(docs, lines * BANDS // PART_BANDS + 1).groupBy("part")
            .applyInArrow(met, "line_key long, first long, last long, band long"))


def candidates(members: DataFrame) -> DataFrame:
    """Pairs of line keys to compare: each line with the first and the last one of every band that it shares."""
    return (members.select("line_key", F.explode(F.array("first", "last")).alias("other")).where("other IS NOT NULL")
            .select(F.greatest("line_key", "other").alias("a"), F.least("line_key", "other").alias("b")).distinct())


def compared(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose lines are alike; ``texts`` has each ``line_key`` with its ``text``."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(pc.binary_join_element_wise(batch.column("left"), batch.column("right"), "")):
                part = batch.slice(start, end - start)
                yield part.select(["a", "b"]).filter(pa.array(alike(part.column("left"), part.column("right"), percent)))

    return (pairs.join(texts.select(F.col("line_key").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("line_key").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(kept, "a long, b long"))


def band_links(members: DataFrame, group: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` among all lines of the bands that hold lines of several components.

    ``members`` has each ``line_key`` of every ``band``, ``group`` the ``component`` of each ``node`` linked so far. Bands of up
    to three lines are left out: their first and last line have met all others that may be like them.
    """
    shown = members.select(F.col("band").alias("component"), F.col("line_key").alias("set_key"))
    of = F.coalesce(group["component"], "set_key")
    mixed = fixed(shown.join(group, F.col("set_key") == group["node"], "left").groupBy(shown["component"])
                  .agg(F.count(F.lit(1)).alias("sets"), F.min(of).alias("least"), F.max(of).alias("most"))
                  .where("sets > 3 AND least < most").select("component", "sets"))
    dealt = shown.join(small(mixed.select("component")), "component").join(texts.withColumnRenamed("line_key", "set_key"), "set_key")

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("component", "ascending"), ("set_key", "ascending")])
        keys, band = (table[c].to_numpy() for c in ("set_key", "component"))
        starts = np.flatnonzero(np.append(True, band[1:] != band[:-1]))
        first = np.concatenate([start + groups_alike(table["text"].slice(start, end - start).combine_chunks(), percent)
                                for start, end in zip(starts, np.append(starts[1:], len(keys)))])
        apart = first != np.arange(len(keys))
        return pa.table({"a": keys[apart], "b": keys[first[apart]]})

    return meetings(dealt, mixed).groupBy("lot", "i", "j").applyInArrow(links, "a long, b long")


def sieve(keys: DataFrame) -> np.ndarray:
    """Two bits set for each ``line_key``, by which ``sifted`` finds these keys among others."""
    size = (keys.count() * SIEVE_BITS // PAGE + 1) * PAGE
    slots = keys.select(F.explode(F.array("line_key", F.shiftright("line_key", 29))).alias("code")).select(F.pmod("code", F.lit(size)).alias("slot"))
    pages = slots.groupBy(F.floor(F.col("slot") / PAGE).alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % PAGE).alias("bits"))
    held = np.zeros((size // PAGE, PAGE // 8), np.uint8)
    for page, bits in pages.collect():  # four bytes for each key
        held[page] = np.frombuffer(bits, np.uint8)
    return held.ravel()


def sifted(keys: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Whether each key may be one of those in the sieve; all that are in it pass, and few others."""
    slots = np.stack([keys, keys >> 29]) % (8 * len(held))
    return (held[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).all(axis=0)


def line_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``line_key`` and ``text`` of the lines in ``keys``, and of few others."""
    held = sieve(keys)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text"), SLICE_BYTES):
                data, starts, sizes, *_ = solid_lines(batch.column("text").slice(start, end - start))
                codes, first = np.unique(run_hashes(lower(data), starts, sizes).astype(np.int64), return_index=True)
                wanted = sifted(codes, held)
                first = first[wanted]
                yield pa.RecordBatch.from_arrays([pa.array(codes[wanted]), spelled(data, starts[first], sizes[first])], ["line_key", "text"])

    return docs.select("text").mapInArrow(found, "line_key long, text string").groupBy("line_key").agg(F.first("text").alias("text"))


def places_among(told: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``told`` whose ``line_key`` is in ``keys``, and few others."""
    held = sieve(keys)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sifted(batch.column("line_key").to_numpy(), held)))

    return told.mapInArrow(found, told.schema)


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to take out: ``doc_id``, ``text_key`` and ``line``, of each component all but the first by document and place."""
    told = fixed(line_places(docs))
    members = fixed(shared_bands(docs, told.count()))
    pairs = fixed(candidates(members))
    texts = fixed(line_texts(docs, fixed(members.select("line_key").union(pairs.select("b")).distinct())))
    # one comparison links most lines; the others are for those that it leaves apart
    nearest = pairs.groupBy("a").agg(F.min("b").alias("b"))
    group = small(fixed(components(compared(nearest, texts, percent))))
    of = lambda key: group.select(F.col("node").alias(key), F.col("component").alias(f"{key}_group"))
    apart = (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
             .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b").join(nearest, ["a", "b"], "left_anti"))
    linked = fixed(components(group.union(compared(apart, texts, percent))))
    same = small(fixed(components(linked.union(band_links(members.where("band IS NOT NULL"), small(linked), texts, percent)))))

    # most lines are like no other, and needn't be shuffled
    repeated = told.groupBy("line_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line_key")
    several = fixed(places_among(told, fixed(repeated.union(same.select("node")))))
    place = F.struct("doc_id", "text_key", "line")
    grouped = (several.join(same, several["line_key"] == same["node"], "left")
               .select("doc_id", "text_key", "line", F.coalesce("component", "line_key").alias("group")))
    firsts = small(fixed(grouped.groupBy("group").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")))
    return grouped.join(firsts, "group").where(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_key", "line")


def dedupe_lines(docs: DataFrame, percent: int = 80, keep: Sequence[str] = ()) -> DataFrame:
    """Keep one line of every group of lines whose character 5-grams have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, the columns named in ``keep``, ``text`` without the repeated lines, ``n_lines`` of the text
    as it was and ``n_removed``. Blank lines are no copies of one another and stay. A text whose every line is repeated
    becomes empty; its row stays, and null texts stay null. Rows equal in ``doc_id`` and ``text`` are one document and lose
    the same lines.
    """
    gone = (repeated_lines(docs, percent).groupBy(F.col("doc_id").alias("_d"), F.col("text_key").alias("_k"))
            .agg(F.collect_set("line").alias("_gone")))
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    rest = [c for c in keep if c not in ("doc_id", "text")]
    return (docs.select("doc_id", "text", *rest).join(gone, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.xxhash64("text") == F.col("_k")), "left")
            .select("doc_id", *rest, F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left).alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed")))
