"""Mixing sources to target weights by capped water-filling.

The mix holds ``share`` times the words of the corpus. Every source asks for
its weight's part of it, but no source is repeated more than ``max_epochs``
times: sources above that are clamped, and what they leave over goes to the
others by weight until no source is above its limit.

A source's target is then met by whole repetitions of all of its documents and
one partial repetition. The partial one takes documents in a seeded random
order of 65,536 slots until the target is reached; the documents of the slot in
which it is reached give the same part of their words each. Which slot that is
follows from the sizes of all slots, so the documents themselves are
never shuffled, whatever part of them one source holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.llm.tables import small, word_count
from aerograph.operators.scans import fixed

SLOTS = 65_536


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Targets by capped water-filling.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources in
    code-point order, null last, take the weights in turn, from the start again
    when they run out. Adds ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    asked = fixed(sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(max_epochs)))
    budget = (asked.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("most")
        left = asked.agg(F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)).alias("taken"),
                         F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not left["weight"]:
            break
        # clamped sources hand their excess on, so the level only rises
        risen = (budget - left["taken"]) / left["weight"]
        if risen <= level:
            break
        level = risen
    return asked.select("source", "source_size",
                        F.least(F.col("weight") * F.lit(level), F.col("most")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """How much of every document the mix takes.

    Returns ``doc_id``, the columns named in ``keep``, and:

    * ``size``: words of the text (0 for null or blank texts),
    * ``source_size`` and ``target``: words that the source has and should give,
    * ``taken``: words that the mix takes of this document, repetitions counted,
    * ``copies``: the same as whole documents, for a mix that cuts none.

    A null source is a source of its own. Repeated rows count and are taken as
    often as they occur. An empty table gives an empty result. The same rows and
    seed give the same mix, however they are partitioned.
    """
    slot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), slot.alias("slot"))
    slots = fixed(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")),
                             weights, share, max_epochs)

    # the slot in which the partial repetition ends: at most SLOTS rows per source
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    filled = (slots.withColumn("start", F.coalesce(F.sum("slot_size").over(before), F.lit(0))).alias("s")
              .join(small(targets).alias("t"), same)
              .select("t.source", "source_size", "target", "slot", "start", "slot_size", whole.alias("whole"))
              .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    reached = F.col("start") + F.col("slot_size") > F.col("rest")
    last = F.min(F.when(reached, F.struct("slot", ((F.col("rest") - F.col("start")) / F.greatest("slot_size", F.lit(1)))
                                          .alias("part"))))
    ends = fixed(filled.groupBy("source", "source_size", "target", "whole").agg(last.alias("last")))

    ends = small(ends.select(F.col("source").alias("_source"), "source_size", "target", "whole",
                             F.coalesce("last.slot", F.lit(SLOTS)).alias("last_slot"),
                             F.coalesce("last.part", F.lit(0.0)).alias("part")))
    part = (F.when(F.col("_slot") < F.col("last_slot"), 1.0)
            .when(F.col("_slot") == F.col("last_slot"), F.col("part")).otherwise(0.0))
    rows = docs.select("doc_id", F.struct(*keep).alias("_kept") if keep else F.lit(None).alias("_kept"),
                       F.col("source").alias("_of"), word_count(F.col("text")).alias("size"), slot.alias("_slot"))
    return (rows.join(ends, F.col("_of").eqNullSafe(F.col("_source")))
            .select("doc_id", *[F.col("_kept")[c].alias(c) for c in keep if c != "doc_id"],
                    "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + F.round(part * F.col("size"))).cast("long").alias("taken"),
                    (F.col("whole") + F.round(part)).cast("int").alias("copies")))
