"""Alert rules as data, with two evaluators.

The streaming job's rules name the first rule a reading breaks; the live
dashboard's rules fire every rule that holds. Comparisons are strict and a
null metric never matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerograph.functions.numbers import double_text, one_decimal_text


@dataclass(frozen=True)
class StreamRule:
    name: str
    metric: str
    op: str          # ">" or "<"
    threshold: float
    text: str        # message before the value
    unit: str        # unit after one space

    def holds(self) -> Column:
        c = F.col(self.metric)
        return c > F.lit(self.threshold) if self.op == ">" else c < F.lit(self.threshold)

    def message(self) -> Column:
        return F.concat(F.lit(self.text), double_text(F.col(self.metric)), F.lit(" " + self.unit))


# the streaming job's five rules, in priority order (the degree sign is U+00B0)
STREAM_RULES = (
    StreamRule("HIGH_TEMP", "temperature_c", ">", 40.0, "High temperature detected: ", "°C"),
    StreamRule("LOW_TEMP", "temperature_c", "<", -5.0, "Low temperature detected: ", "°C"),
    StreamRule("HIGH_HUMIDITY", "humidity", ">", 95.0, "High humidity detected: ", "%"),
    StreamRule("LOW_PRESSURE", "pressure_mb", "<", 980.0, "Low pressure detected: ", "hPa"),
    StreamRule("HIGH_PRESSURE", "pressure_mb", ">", 1040.0, "High pressure detected: ", "hPa"),
)

# any of these makes an alert CRITICAL, whichever rule fired
CRITICAL_WHEN = (("temperature_c", ">", 45.0), ("temperature_c", "<", -10.0),
                 ("humidity", ">", 98.0), ("pressure_mb", "<", 970.0))


def _compare(metric: str, op: str, threshold: float) -> Column:
    c = F.col(metric)
    return c > F.lit(threshold) if op == ">" else c < F.lit(threshold)


def any_rule(rules=STREAM_RULES) -> Column:
    """True when some rule holds (nulls count as not holding)."""
    cond = F.lit(False)
    for rule in rules:
        cond = cond | F.coalesce(rule.holds(), F.lit(False))
    return cond


def first_rule(rules=STREAM_RULES) -> Column:
    """Name of the first rule that holds, in priority order."""
    expr = None
    for rule in rules:
        expr = F.when(rule.holds(), F.lit(rule.name)) if expr is None else expr.when(rule.holds(), F.lit(rule.name))
    return expr


def severity(critical=CRITICAL_WHEN) -> Column:
    """CRITICAL when any critical threshold holds over the whole reading, else WARNING."""
    cond = F.lit(False)
    for metric, op, threshold in critical:
        cond = cond | F.coalesce(_compare(metric, op, threshold), F.lit(False))
    return F.when(cond, F.lit("CRITICAL")).otherwise(F.lit("WARNING"))


def alert_message(alert_type: Column, rules=STREAM_RULES) -> Column:
    """The text of the alert named by ``alert_type``, with the offending value."""
    expr = None
    for rule in rules:
        hit = alert_type == F.lit(rule.name)
        expr = F.when(hit, rule.message()) if expr is None else expr.when(hit, rule.message())
    return expr


def heat_index() -> Column:
    """``temperature_c + 0.2 * (humidity * 0.1)`` in exactly that order; not the meteorological index."""
    return F.col("temperature_c") + F.lit(0.2) * (F.col("humidity") * F.lit(0.1))


# the dashboard's three live rules; every rule that holds fires. Emoji:
# U+1F525 fire, U+26C8 U+FE0F thunder cloud and rain, U+1F4A8 dash symbol
FIRE = "\U0001F525"
STORM = "\u26c8\ufe0f"
WIND = "\U0001F4A8"


def live_rules() -> list[tuple[int, Column, Column]]:
    """(rule number, condition, message) of the three live rules, in order."""
    hi = heat_index()
    return [
        (1, hi > F.lit(40.0),
         F.concat(F.lit(f"{FIRE} Extreme Heat Index: "), one_decimal_text(hi), F.lit("°C"))),
        (2, F.col("pressure_mb") < F.lit(995.0),
         F.concat(F.lit(f"{STORM} Storm Warning: Low Pressure "), double_text(F.col("pressure_mb")), F.lit(" mb"))),
        (3, F.col("wind_kph") > F.lit(40.0),
         F.concat(F.lit(f"{WIND} Strong Winds: "), double_text(F.col("wind_kph")), F.lit(" kph"))),
    ]


def fired_live_rules() -> Column:
    """Array of (rule, message) structs for every live rule that holds."""
    return F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(number).alias("rule"), message.alias("message")))
        for number, cond, message in live_rules()
    ]))
