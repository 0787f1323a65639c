"""The physical plans: pushdown, partition pruning, native expressions only."""

from aerograph.operators import decode as D
from aerograph.plans import history, live
from aerograph.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_cutoff_reaches_the_parquet_scan(spark, small_dir):
    plan = _plan(history.filter_time_range(spark, small_dir, "24h"))
    assert "PushedFilters: [Or(IsNull(timestamp_native),GreaterThanOrEqual(timestamp_native," in plan


def test_status_filter_reaches_the_scan(spark, small_dir):
    from aerograph.plans import observations

    assert "EqualTo(status,200)" in _plan(observations.flatten_observations(spark, small_dir))


def test_no_python_in_the_hot_paths(spark, small_dir):
    frames = [history.drop_incomplete(spark, small_dir), history.history_requests_batch(spark, small_dir),
              live.live_alerts(spark, small_dir), live.sort_newest_first(spark, small_dir),
              D.stream_readings(tables.messages(spark, small_dir))]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:2000]


def test_selection_is_broadcast(spark, small_dir):
    plan = _plan(history.filter_locations(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
