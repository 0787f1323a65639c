"""Strict ISO-8601 instant parsing as native column expressions.

Spark's lenient parsers accept far too much (``2024`` or ``12:30:00`` parse,
the latter as today), so the text is first matched against an explicit
grammar, then rebuilt in one canonical layout and handed to
``try_to_timestamp``, which rejects impossible calendar dates and times.
Text without a zone means UTC. An offset may be anything below a day: the time is
read as UTC and then shifted by it.

Nearly all texts are a date and a time with seconds. Once matched against that form, a
plain cast reads them, for a fraction of the work. What it gives up on takes the long way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# date, then optionally T or one space and HH:mm:ss with up to six fraction
# digits, then optionally Z or an offset +-HH:mm
STRICT_INSTANT = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))?(Z|[+-]\d{2}:\d{2})?$"

# as above, but the seconds are optional too (HH:mm alone is accepted)
LIVE_INSTANT = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?)?"
                r"(Z|[+-]\d{2}:\d{2})?$")

# the usual form, in which a cast to a timestamp means the same as the steps below
_PLAIN_INSTANT = r"^[1-9]\d{3}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?\z"


def _plain(text: Column) -> Column:
    return F.when(text.rlike(_PLAIN_INSTANT), text.try_cast("timestamp"))


def _shifted(text: Column) -> Column:
    """The instant of a date-time with seconds and perhaps an offset; ``T`` counts as a space."""
    local = F.try_to_timestamp(F.translate(F.regexp_replace(text, r"(Z|[+-]\d{2}:\d{2})$", ""), "T", " "), F.lit(_FORMAT))
    zone = F.regexp_extract(text, r"([+-](?:[01]\d|2[0-3]):[0-5]\d)$", 1)
    minutes = F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")
    east = F.when(zone.startswith("+"), minutes).otherwise(-minutes)
    return (F.when(zone != "", F.timestamp_add("MINUTE", -east, local))
            .when(~text.rlike(r"[+-]\d{2}:\d{2}$"), local))


def strict_instant(text: Column) -> Column:
    """Instant of ``yyyy-MM-dd[( |T)HH:mm:ss[.f{1,6}]][Z|+-HH:mm]``, else null.

    The grammar is checked once; the text is then completed by two rewrites
    (a bare date gets midnight, a missing zone gets ``+00:00``). Each step
    reads the previous one exactly once, so nothing is evaluated twice.
    """
    timed = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1 00:00:00$2")
    return F.coalesce(_plain(text), F.when(text.rlike(STRICT_INSTANT), _shifted(timed)))


def live_instant(text: Column) -> Column:
    """Instant of ``yyyy-MM-dd[( |T)HH:mm[:ss[.f{1,6}]]][Z|+-HH:mm]``, else null."""
    timed = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1 00:00:00$2")
    seconds = F.regexp_replace(timed, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1:00$2")
    return F.coalesce(_plain(text), F.when(text.rlike(LIVE_INSTANT), _shifted(seconds)))
