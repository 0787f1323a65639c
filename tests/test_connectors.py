from aerograph.sources.stores import Store, TopicSink


def test_store_options():
    mongo = Store(format="mongodb", database="WeatherDB", collection="Alerts")
    assert mongo.writer_options() == {"database": "WeatherDB", "collection": "Alerts"}
    files = Store(path="/data/readings", partition_by=("event_date",))
    assert files.writer_options() == {"path": "/data/readings"}


def test_publish_round_trip(spark, small_dir, tmp_path):
    from aerograph.operators import observations as O
    from aerograph.sources import tables
    from aerograph.sources.stores import publish_messages, read_published

    encoded = O.encode_readings(O.flatten_observations(tables.responses(spark, small_dir)))
    sink = TopicSink(format="json-lines", path=str(tmp_path / "out"))
    publish_messages(encoded, sink)
    publish_messages(encoded, sink)  # a rerun replaces the folder: each payload once
    back = sorted(bytes(r.value) for r in read_published(spark, sink).collect())
    assert back == sorted(bytes(r.value) for r in encoded.select("value").collect())


def test_history_from_a_parquet_store(spark, small_dir, tmp_path):
    from aerograph.plans import history
    from aerograph.sources import tables

    path = str(tmp_path / "stored")
    tables.stored_readings(spark, small_dir).drop("condition").write.parquet(path)
    docs = history.scan_history_store(spark, Store(path=path))
    assert docs.columns == history.scan_history(spark, small_dir).columns
    assert docs.count() == tables.stored_readings(spark, small_dir).count()
    assert docs.where("condition is not null").count() == 0
