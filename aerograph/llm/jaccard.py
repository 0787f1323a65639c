"""N-gram Jaccard join: groups of texts whose shingle sets are similar.

1. Every text is sketched: its shingle set's size, a key of the whole set, and
   MinHash values in bands. Texts with equal sets are one from here on.
2. Sets that share a band are joined to clusters. A pair at 90 per cent
   similarity shares none with a chance of 1 in 10**9, at 80 per cent 1 in 10**4.
3. The texts of the clusters, and only these, are joined exactly by a prefix tree
   (see ``prefix_tree``). A large cluster is cut into blocks, and every two
   blocks meet in one task.
4. The links found join into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.arrowtext import mixed, slices
from aerograph.llm.components import components
from aerograph.llm.prefix_tree import linked
from aerograph.llm.shingles import word_sets
from aerograph.llm.tables import schema_with, small
from aerograph.operators.scans import fixed

BANDS, ROWS = 24, 5
# sets of a block; two blocks meet in a task
BLOCK = 1_000


def multipliers(count: int) -> np.ndarray:
    """Odd factors, each of which puts hashed values in another order."""
    return mixed(np.arange(7, 7 + count, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` MinHash values (the last axis), different for each band."""
    groups = least.reshape(*least.shape[:-1], -1, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, groups.shape[-2] + 1, dtype=np.uint64), groups.shape[:-1])
    for i in range(rows):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + groups[..., i])
    return key.astype(np.int64)


def set_key(items: np.ndarray) -> int:
    return int(np.add.reduce(mixed(items ^ np.uint64(0x5851F42D4C957F2D))).astype(np.int64))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_key`` and ``bands`` of every text; no key without shingles."""
    factors = multipliers(BANDS * ROWS)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                found = word_sets(part.column("text"), words)
                least = [np.array([(s32 * f).min() for f in factors]) if len(s) else None
                         for s in found for s32 in [mixed(s).astype(np.uint32)]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array([len(s) for s in found], pa.int64()),
                     pa.array([set_key(s) if len(s) else None for s in found], pa.int64()),
                     pa.array([None if m is None else band_keys(m, ROWS) for m in least], pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    chosen = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = schema_with(chosen.drop("text"), "n_shingles long, set_key long, bands array<long>")
    return chosen.mapInArrow(sketched, schema)


def clusters(keyed: DataFrame) -> DataFrame:
    """Candidate clusters: ``node`` and ``component`` of the set keys that share a band with another.

    ``keyed`` has ``set_key`` and ``bands``.
    """
    shown = keyed.select(F.explode("bands").alias("band"), "set_key")
    shared = fixed(shown.groupBy("band").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most"))
                   .where("least < most").drop("most"))
    return components(shown.join(small(shared, 1_000_000), "band").where("set_key != least").select("set_key", "least").distinct())


def meetings(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``members`` dealt out so that every two of a cluster meet in a task, named by ``lot``, ``i`` and ``j``.

    ``members`` has ``component`` and ``set_key``, ``sizes`` how many ``sets`` each component has.
    """
    lots = int((sizes.agg(F.sum("sets")).first()[0] or 0) // BLOCK + 1)
    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    # small clusters share a lot; of a large one, each set goes where its block meets another
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least("own", o).alias("i"), F.greatest("own", o).alias("j")))
    return (members.join(small(sizes), "component").withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("meet", F.explode(meets))
            .withColumn("lot", F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(lots))))
            .select("lot", "meet.i", "meet.j", *members.columns))


def verified(near: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links inside clusters: ``a`` and ``b``, each set with one that stands for its group.

    ``near`` is what ``clusters`` found; ``members`` has ``set_key``, ``component`` and ``text`` of each of its sets once.
    """
    sizes = fixed(near.groupBy("component").agg(F.count(F.lit(1)).alias("sets")))
    dealt = meetings(members.select("component", "set_key", "text"), sizes)

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("component", "ascending"), ("set_key", "ascending")])
        keys, cluster = (table[c].to_numpy() for c in ("set_key", "component"))
        starts = np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1]))
        out = [np.zeros((0, 2), np.int64)]
        for start, end in zip(starts, np.append(starts[1:], len(keys))):
            text = table["text"].slice(start, end - start).combine_chunks()
            groups = linked(word_sets(text, words), percent)
            out.append(np.stack([keys[start:end], keys[start:end][groups]], axis=1))
        pairs = np.concatenate(out)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.groupBy("lot", "i", "j").applyInArrow(links, "a long, b long")


def text_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``n_shingles`` and ``group`` of every row; no group without shingles.

    Texts of one group are linked by a Jaccard similarity of ``percent`` per cent or more, directly or through others.
    """
    docs = docs.select("doc_id", "text")
    told = fixed(sketches(docs, words))
    keyed = told.where("set_key IS NOT NULL")
    near = fixed(clusters(keyed.select("set_key", "bands")))
    # one text for each set of a cluster
    wanted = small(fixed(keyed.join(small(near), keyed["set_key"] == near["node"]).groupBy("set_key", "component")
                         .agg(F.min(F.struct("doc_id", "text_key")).alias("at"))
                         .select("set_key", "component", F.col("at.doc_id").alias("d"), F.col("at.text_key").alias("k"))))
    texts = (docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("d")) & (F.xxhash64("text") == F.col("k")))
             .groupBy("set_key", "component").agg(F.first("text").alias("text")))
    linked_sets = small(fixed(components(verified(near, texts, words, percent))))

    return (told.join(linked_sets, told["set_key"] == linked_sets["node"], "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component", "set_key").alias("group")))


def jaccard_groups(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` per cent or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that is reached over such links.
    Texts without words (null and empty ones too) have no shingles, are linked with nothing and keep their own id;
    texts of fewer words have them all as one shingle. Every row gives one row. Rows without a ``doc_id`` can be
    linked, but give no component its name.
    """
    grouped = text_groups(docs, words, percent)
    names = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    names = small(fixed(names.where("n > 1").drop("n")))
    return (grouped.join(names, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
