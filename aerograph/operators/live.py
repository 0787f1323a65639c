"""The live view: latest state per place, alerts and banner from live readings.

Live readings are cleaned differently from stream readings: a message needs
both a ``timestamp`` and a ``location`` key, an unusable time falls back to
the as-of clock, an absent metric becomes 0.0 and a null or non-numeric one
drops the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.functions import payload as P
from aerograph.functions.conditions import condition_class, condition_icon
from aerograph.functions.numbers import decimal_text_to_double, finite_or_null
from aerograph.functions.rules import fired_live_rules, heat_index as heat_index_expr
from aerograph.functions.timeparse import live_instant
from aerograph.operators.history import clock
from aerograph.operators.scans import best_before, number_rows
from aerograph.operators.selection import filter_locations, with_watch_position
from aerograph.schemas import ARRIVAL_ORDER, ARRIVAL_TS, METRICS

# the dashboard's poll takes at most this many valid messages
MAX_MESSAGES = 200


def require_keys(messages: DataFrame) -> DataFrame:
    """Messages whose value is one JSON object holding both ``timestamp`` and ``location`` keys."""
    df = P.payload_fields(messages)
    return df.where(F.col(P.OBJECT_FLAG) & P.present("timestamp") & P.present("location"))


def fill_event_time(accepted: DataFrame, as_of=None) -> DataFrame:
    """Event time of each accepted message; the as-of clock when missing or unparsable.

    Text is read as ``yyyy-MM-dd[( |T)HH:mm[:ss[.f{1,6}]]][Z|+-HH:mm]``;
    a JSON null or unusable text gives ``as_of``; a number or any other
    non-text value drops the message.
    """
    ts_text = P.text("timestamp")
    parsed = F.when(P.is_string("timestamp"), F.coalesce(live_instant(ts_text), clock(as_of))) \
        .when(P.is_json_null("timestamp"), clock(as_of))
    return P.fence(accepted.withColumn("_event_ts", parsed)).where(F.col("_event_ts").isNotNull())


def _live_metric(name: str):
    """(value, usable): absent -> 0.0; number -> value; decimal text -> its number; else unusable."""
    value = (F.when(~P.present(name), F.lit(0.0))
             .when(P.is_number(name), finite_or_null(P.number(name)))
             .when(P.is_string(name), decimal_text_to_double(P.text(name))))
    return value


def coerce_with_defaults(timed: DataFrame) -> DataFrame:
    """The live readings: metrics as numbers (0.0 when absent), unusable messages dropped."""
    metrics = {m: _live_metric(m) for m in METRICS}
    condition = F.when(~P.present("condition"), F.lit("")).otherwise(P.text("condition"))
    df = timed.select("partition", "offset", F.col("timestamp").alias(ARRIVAL_TS),
                      F.col("_event_ts").alias("timestamp"), P.text("location").alias("location"),
                      *[metrics[m].alias(m) for m in METRICS], condition.alias("condition"))
    usable = F.lit(True)
    for m in METRICS:
        usable = usable & F.col(m).isNotNull()
    return P.fence(df).where(usable)


def live_readings(messages: DataFrame, as_of=None) -> DataFrame:
    """``coerce_with_defaults(fill_event_time(require_keys(messages)))``."""
    return coerce_with_defaults(fill_event_time(require_keys(messages), as_of))


LIVE_COLUMNS = ["partition", "offset", "timestamp", "location", *METRICS, "condition"]


def bounded_batch(live: DataFrame, max_messages: int = MAX_MESSAGES) -> DataFrame:
    """The first ``max_messages`` live readings in arrival order, ranked from 1.

    Spark keeps the top rows per task and merges them (no full sort), and the
    ranking runs over at most ``max_messages`` rows, which is one poll.
    """
    first = live.orderBy(*ARRIVAL_ORDER).limit(max_messages)
    ranked = first.withColumn("arrival_rank", F.row_number().over(Window.orderBy(*ARRIVAL_ORDER)))
    return ranked


def heat_index(live: DataFrame) -> DataFrame:
    return live.withColumn("heat_index", heat_index_expr())


def _newest_key():
    return [F.col("timestamp").alias("_o1"), F.col(ARRIVAL_TS).alias("_o2"),
            F.col("partition").alias("_o3"), F.col("offset").alias("_o4")]


def latest_per_location(live: DataFrame) -> DataFrame:
    """Each non-null place's whole newest reading (ties: latest arrival).

    ``max`` over a struct led by the ordering keys pre-aggregates in every
    task before the shuffle, so a hot place is no harder than the others.
    """
    rest = [c for c in live.columns if c != "location"]
    best = F.max(F.struct(*_newest_key(), *[F.col(c) for c in rest])).alias("_best")
    return (live.where(F.col("location").isNotNull()).groupBy("location").agg(best)
            .select("location", *[F.col(f"_best.{c}").alias(c) for c in rest]))


def latest_by_request(live: DataFrame, requests: DataFrame) -> DataFrame:
    """The latest reading of every requested place as it stood at ``requested_at``.

    A row for each request and distinct non-null name that has a live reading which had arrived by then: the newest of
    these by event time, ties to the latest arrival. Event times ahead of the request count; messages that arrive after it
    never do. Requests without names give no rows, and a repeated request gives its rows once.
    """
    probes = (requests.select("request_id", F.col("requested_at").alias(ARRIVAL_TS), F.explode("locations").alias("location"))
              .where(F.col("location").isNotNull()).distinct())
    rest = [c for c in LIVE_COLUMNS if c != "location"]
    newest = F.struct(*_newest_key(), *rest).alias("_reading")
    readings = filter_locations(live, probes).select("location", ARRIVAL_TS, newest)
    found = best_before(readings, probes, "location", ARRIVAL_TS, "_reading")
    return found.select("request_id", "location", *[f"_reading.{c}" for c in rest])


def last_condition(live: DataFrame) -> DataFrame:
    """Each non-null place's newest non-null condition (``""`` counts), null if none."""
    pick = F.max(F.when(F.col("condition").isNotNull(), F.struct(*_newest_key(), F.col("condition"))))
    return (live.where(F.col("location").isNotNull()).groupBy("location")
            .agg(pick.alias("_best")).select("location", F.col("_best.condition").alias("condition")))


def classify_conditions(df: DataFrame) -> DataFrame:
    return (df.withColumn("condition_class", condition_class(F.col("condition")))
            .withColumn("icon", condition_icon(F.col("condition"))))


def prevailing_condition(live: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row: the most common last condition over the selected places, with its icon.

    One vote per selected place with readings; null votes are ignored; ties go
    to the smallest text in code point order; ``""`` when nobody votes.
    """
    votes = last_condition(filter_locations(live, watchlist)).where(F.col("condition").isNotNull())
    tally = votes.groupBy("condition").agg(F.count(F.lit(1)).alias("_votes"))
    # most votes first, then the smallest text
    ranked = tally.agg(F.min_by(F.col("condition"), F.struct((-F.col("_votes")).alias("v"),
                                                             F.col("condition").alias("c"))).alias("condition"))
    banner = ranked.select(F.coalesce(F.col("condition"), F.lit("")).alias("prevailing_condition"))
    return banner.select("prevailing_condition",
                         condition_class(F.col("prevailing_condition")).alias("condition_class"),
                         condition_icon(F.col("prevailing_condition")).alias("icon"))


def sort_by_location(latest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The latest table for watch-list places that have readings, numbered by place name."""
    selected = filter_locations(latest, watchlist)
    numbered = selected.withColumn("position", F.row_number().over(Window.orderBy("location")).cast("int"))
    return numbered.select("position", "location", "timestamp", *METRICS, "condition").orderBy("position")


def live_alerts(table: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every live rule that holds on each selected place's latest reading.

    Ordered by the place's watch-list position, then rule number.
    """
    placed = with_watch_position(table, watchlist)
    fired = placed.select("watch_position", "location", F.explode(fired_live_rules()).alias("_a"))
    return (fired.select(F.col("watch_position").cast("int").alias("watch_position"), "location",
                         F.col("_a.rule").cast("int").alias("rule"), F.col("_a.message").alias("message"))
            .orderBy("watch_position", "rule"))


def sort_newest_first(live: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The selected places' live readings, numbered newest first (ties: later arrival first)."""
    selected = filter_locations(live, watchlist)
    order = [F.col("timestamp").desc(), *[F.col(c).desc() for c in ARRIVAL_ORDER]]
    return number_rows(selected, order).select("position", *LIVE_COLUMNS)


def live_metric_series(live: DataFrame, watchlist: DataFrame, metrics=tuple(METRICS)) -> DataFrame:
    """One row per selected live reading and metric; defaulted 0.0 values included."""
    selected = filter_locations(live, watchlist)
    return selected.unpivot(["partition", "offset", "location", "timestamp"], list(metrics), "metric", "value")


__all__ = ["require_keys", "fill_event_time", "coerce_with_defaults", "live_readings", "bounded_batch",
           "heat_index", "latest_per_location", "latest_by_request", "last_condition", "classify_conditions",
           "prevailing_condition", "sort_by_location", "live_alerts", "sort_newest_first",
           "live_metric_series"]
