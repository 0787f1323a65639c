"""Column lists of the shapes the operators produce."""

METRICS = ["temperature_c", "humidity", "pressure_mb", "wind_kph"]

# message coordinates; (partition, offset) identifies a message
MESSAGE_KEY = ["partition", "offset"]
# broker append time of a message, kept beside the decoded event time
ARRIVAL_TS = "arrival_ts"
ARRIVAL_ORDER = [ARRIVAL_TS, "partition", "offset"]

READING = ["timestamp", "location", *METRICS, "condition"]
STREAM_READING = [*MESSAGE_KEY, *READING]
DECODED = [*MESSAGE_KEY, "timestamp_text", "location", *METRICS, "condition"]

STORED_DOC = ["_id", "timestamp_native", "timestamp_text", "location", *METRICS, "condition"]
HISTORY_ROW = ["_id", *READING]

WINDOW_STATS = ["window_start", "window_end", "location",
                "avg_temp", "max_temp", "min_temp", "temp_stddev",
                "avg_humidity", "max_humidity", "min_humidity",
                "avg_pressure", "max_pressure", "min_pressure",
                "avg_wind", "reading_count"]

ALERT = ["alert_type", "severity", "alert_message"]
LIVE_ALERT = ["watch_position", "location", "rule", "message"]
LATEST_TABLE = ["position", "location", "timestamp", *METRICS, "condition"]
