"""Place names that differ only in how they are written."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aerograph.operators.scans import fixed
from aerograph.operators.selection import checked_broadcast

# the characters that Unicode counts as white space
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_name(name: str) -> str:
    """Single spaces between words and none around them, lower case, Unicode composed form."""
    words = re.sub(f"[{WHITE_SPACE}]+", " ", name).strip(" ")
    return unicodedata.normalize("NFC", words.lower())


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def lost_spellings(readings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Spellings of watched places that an exact-name filter loses.

    One row per watched ``location`` and different text among the readings that is the same name by ``plain_name``:
    ``spelling``, how many readings have it, and the latest of their times, ``last_seen``. Null names match nothing.

    Spark has no function for composed forms, so names pass through Python; readings are counted by name before, and
    only distinct names get there.
    """
    named = readings.where(F.col("location").isNotNull()).groupBy(F.col("location").alias("spelling")).agg(
        F.count(F.lit(1)).alias("reading_count"), F.max("timestamp").alias("last_seen"))
    watched = watchlist.select("location").where(F.col("location").isNotNull()).distinct()
    alike = named.withColumn("_plain", plain_names("spelling")).join(
        checked_broadcast(watched.withColumn("_plain", plain_names("location"))), "_plain")
    return alike.where("spelling != location").select("location", "spelling", "reading_count", "last_seen")


def repaired_names(readings: DataFrame, replies: DataFrame) -> DataFrame:
    """Readings under a name that the weather service does not use, with the name it gives in reply to that spelling.

    ``replies`` has the ``requested`` text and the ``location`` of each reply. The reading's own name stays as ``spelling``.
    Names that the service uses itself, null names, texts never requested and texts answered with different names give no
    row. Replies are first reduced to one row for each requested text.
    """
    named = replies.where(F.col("location").isNotNull())
    answered = (named.groupBy("requested").agg(F.min("location").alias("_name"), F.max("location").alias("_other"))
                .where(F.col("requested").isNotNull() & (F.col("_name") == F.col("_other"))))
    own = named.select(F.col("location").alias("requested")).distinct()
    repairs = checked_broadcast(fixed(answered.join(own, "requested", "left_anti").select("requested", "_name")))
    found = readings.withColumnRenamed("location", "spelling").join(repairs, F.col("spelling") == F.col("requested"))
    return found.withColumn("location", F.col("_name")).drop("requested", "_name")
