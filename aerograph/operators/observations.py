"""Landed weather-API replies to flat readings, and readings to message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.functions.payload import between_brackets, fence, framed_as_object
from aerograph.schemas import METRICS

# JSON paths of the reply that make a reading, by output column
REPLY_PATHS = {
    "location": "$.location.name",
    "temperature_c": "$.current.temp_c",
    "humidity": "$.current.humidity",
    "pressure_mb": "$.current.pressure_mb",
    "wind_kph": "$.current.wind_kph",
    "condition": "$.current.condition.text",
}
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# ISO-8601 in UTC, microseconds, explicit +00:00 offset (the session zone is UTC)
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _node(path: str) -> Column:
    return F.try_variant_get(F.col("_body"), path, "variant")


def _reply_checks(df: DataFrame) -> DataFrame:
    body = F.col("body")
    parsed = F.when(framed_as_object(body), F.try_parse_json(between_brackets(body)))
    whole = F.try_variant_get(parsed, "$[1]._end", "boolean") & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    only = F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))
    df = df.withColumn("_body", only)
    paths_ok = F.lit(True)
    for path in REPLY_PATHS.values():
        paths_ok = paths_ok & _node(path).isNotNull()
    condition_is_object = F.coalesce(F.schema_of_variant(_node("$.current.condition")).startswith("OBJECT"),
                                     F.lit(False))
    return fence(df.withColumn("_json_ok", F.col("_body").isNotNull())
                 .withColumn("_paths_ok", F.coalesce(paths_ok, F.lit(False)) & condition_is_object))


def _metric(path: str) -> Column:
    node = _node(path)
    kind = F.schema_of_variant(node)
    is_number = kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(node, "$", "string").try_cast("double"))


def _text(path: str) -> Column:
    return F.try_variant_get(_node(path), "$", "string")


def flatten_observations(replies: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One flat reading per 200 reply whose body holds every needed path.

    ``timestamp`` is the fetch time, ``location`` the name the reply gives.
    Metrics are JSON numbers as doubles; null or text values become null. ``keep``
    names columns of the reply that stay.
    """
    df = _reply_checks(replies.where(F.col("status") == 200)).where(F.col("_json_ok") & F.col("_paths_ok"))
    return df.select(*keep, F.col("fetched_at").alias("timestamp"),
                     _text(REPLY_PATHS["location"]).alias("location"),
                     *[_metric(REPLY_PATHS[m]).alias(m) for m in METRICS],
                     _text(REPLY_PATHS["condition"]).alias("condition"))


def skipped_responses(replies: DataFrame) -> DataFrame:
    """Replies that give no reading, with the first reason that holds.

    ``no_reply`` (null status), ``status`` (not 200), ``bad_json`` (null, cut
    short, not JSON or not an object), ``missing_path`` (a needed path absent
    or ``current.condition`` not an object).
    """
    df = _reply_checks(replies)
    reason = (F.when(F.col("status").isNull(), F.lit("no_reply"))
              .when(F.col("status") != 200, F.lit("status"))
              .when(~F.col("_json_ok"), F.lit("bad_json"))
              .when(~F.col("_paths_ok"), F.lit("missing_path")))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "status", "reason"))


def payload_struct() -> Column:
    ts = F.concat(F.date_format(F.col("timestamp"), PAYLOAD_TIME_FORMAT), F.lit("+00:00"))
    return F.struct(ts.alias("timestamp"), F.col("location"), *[F.col(m) for m in METRICS], F.col("condition"))


def encode_readings(readings: DataFrame, key: str = "response_id") -> DataFrame:
    """One UTF-8 JSON payload per reading with all seven keys; nulls written as null."""
    value = F.to_json(payload_struct(), {"ignoreNullFields": "false"}).cast("binary")
    return readings.withColumn("value", value)
