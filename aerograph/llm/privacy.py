r"""Finding and removing personal data by patterns and by what words give away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. The
words that stand in one line with such a value may give it away as well. How
strongly they do is estimated from the whole corpus: of a value ``e`` and a word
``t``, the pointwise mutual information ``log(p(e, t) / (p(e) p(t)))`` is set against
the information ``-log p(e)`` of the value itself. At 1, the word says all; words over
the disclosure threshold are marked wherever they stand in a text with the value.
Probabilities are shares of distinct lines, so copies of a text are no evidence. They are smoothed, so that values on one
line are judged as well.

The patterns are written so that a search never starts twice in one run of characters and
takes time in proportion to the text, whatever the length of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.llm.tables import small
from aerograph.operators.scans import fixed

EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PART = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"[\p{L}\p{N}]+"
KINDS = ("email", "ip", "card", "phone", "term")
SPAN = "struct<start:int,end:int,text:string>"


def located(text: Column, pattern: Column) -> Column:
    """Leftmost matches that do not overlap, as an array of ``start``, ``end`` (code points) and ``text``."""
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    steps = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def further(done: Column, step: Column) -> Column:
        start, hit = done["at"] + step["gap"], step["hit"]
        span = F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("text"))
        return F.struct((start + F.coalesce(F.length(hit), F.lit(0))).alias("at"),
                        F.when(hit.isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.aggregate(steps, none, further, lambda done: done["spans"])


def of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"),
                                                 s["end"].alias("end"), s["text"].alias("text")))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts twice, cast out by nines."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    counted = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, v * 2 - 9).otherwise(v * 2))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0


def pattern_spans(text: Column) -> Column:
    """All valid values in a text: an array of ``start``, ``kind`` (place in KINDS), ``end``, ``text``, by start."""
    digits = lambda s: F.regexp_replace(s["text"], "[^0-9]", "")
    n_digits = lambda s: F.length(digits(s))
    kinds = (
        (text.contains("@"), EMAIL, lambda s: F.lit(True)),
        (text.rlike(r"[0-9]\.[0-9]"), IP, lambda s: s["text"].rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
        (text.rlike(CARD), CARD, lambda s: n_digits(s).between(14, 19) & passes_luhn(digits(s))),
        (text.contains("+"), PHONE, lambda s: n_digits(s).between(10, 15)),
    )
    found = [F.when(may, of_kind(F.filter(located(text, F.lit(pattern)), valid), k))
             .otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>"))
             for k, (may, pattern, valid) in enumerate(kinds)]
    return F.array_sort(F.concat(*found))


def line_at(text: Column, start: Column) -> Column:
    """The line that holds the character at ``start``."""
    return F.concat(F.substring_index(F.substring(text, F.lit(1), start), "\n", -1),
                    F.substring_index(F.substring(text, start + 1, F.length(text)), "\n", 1))


def revealing_terms(seen: DataFrame, docs: DataFrame, threshold: float, smoothing: float) -> DataFrame:
    """Words that disclose a value: ``value``, ``term`` and their ``disclosure``.

    ``seen`` has a row for each value found: ``value`` and its ``line``. How often a word's lines hold the value is
    smoothed towards the value's share of all lines by ``smoothing`` lines, so that a few lines say less than many.
    """
    lines = fixed(seen.select("value", "line").distinct())
    values = small(fixed(lines.groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))))
    words = lambda line: F.array_distinct(F.regexp_extract_all(line, F.lit(TERM), F.lit(0)))
    pairs = fixed(lines.select("value", F.explode(words(F.replace("line", F.col("value"), F.lit(" ")))).alias("term")).groupBy("value", "term").agg(F.count(F.lit(1)).alias("n_both")))

    # each distinct line once, so that its words are counted where it lies; the empty word stands for the line itself
    every = docs.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    counted = (every.select(F.explode(F.concat(F.array(F.lit("")), words(F.col("line")))).alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    wanted = pairs.select("term").union(docs.sparkSession.range(1).select(F.lit(""))).distinct()
    terms = fixed(counted.join(wanted, "term"))
    total = terms.where("term = ''").agg(F.max("n_term")).first()[0] or 1
    share = F.least(F.col("n_value") / F.lit(float(total)), F.lit(1 - 1e-9))
    given = (F.col("n_both") + F.lit(smoothing) * share) / (F.col("n_term") + F.lit(smoothing))
    return (pairs.join(values, "value").join(small(terms), "term")
            .select("value", "term", (F.log(given / share) / -F.log(share)).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def personal_spans(docs: DataFrame, threshold: float = 0.8, smoothing: float = 1.0) -> DataFrame:
    """Personal data in every text.

    Returns ``doc_id``, ``text_key`` (a hash of the text) and ``base`` and ``spans``: arrays of ``start``, ``kind``
    (place in KINDS), ``end`` and ``text`` by start and kind; ``spans`` holds ``base`` and the revealing words that
    lie outside of it. Null texts count as empty and have no spans. Each row gives a row, repeated ones included.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_key"), pattern_spans(F.col("text")).alias("base"), "text")
    lines = F.transform("base", lambda s: F.struct(s["text"].alias("value"), line_at(F.col("text"), s["start"]).alias("line")))
    found = fixed(keyed.select("doc_id", "text_key", "base", lines.alias("lines")))

    seen = found.select("doc_id", "text_key", F.explode("lines").alias("l")).select("doc_id", "text_key", "l.*")
    terms = fixed(revealing_terms(seen, texts, threshold, smoothing))
    told = fixed(seen.join(small(terms), "value").groupBy("doc_id", "text_key").agg(F.collect_set("term").alias("terms")))
    told = small(told.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "terms"))

    any_term = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    marked = (texts.withColumn("text_key", F.xxhash64("text"))
              .join(told, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
              .groupBy("d", "k").agg(F.first(located(F.col("text"), any_term)).alias("more")))
    apart = F.filter(of_kind(F.col("more"), len(KINDS) - 1), lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", apart)))
    return (found.join(marked, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left")
            .select("doc_id", "text_key", "base", spans.alias("spans")))


def without(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind, like ``[email]``; the later of two that overlap is left out."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit("").alias("said"), F.lit(0).alias("at"))

    def further(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(
            F.concat(done["said"], between, F.get(names, span["kind"])).alias("said"), span["end"].alias("at")))

    return F.aggregate(spans, start, further,
                       lambda done: F.concat(done["said"], F.substring(text, done["at"] + 1, F.length(text))))


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
