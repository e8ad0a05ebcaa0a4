"""The command-line jobs run end to end on files."""

from __future__ import annotations

from marthouse.__main__ import run
from marthouse.sinks.files import write_csv
from marthouse.sinks.versions import read_version


def test_transform_then_reload(spark, odd, scratch, capsys):
    raw = spark.read.parquet(f"{odd}/temp_readings.parquet").withColumnRenamed("out_in", "out/in")
    write_csv(raw, f"{scratch}/raw")
    run(spark, ["transform-readings", f"{scratch}/raw", f"{scratch}/out"])
    assert "rows_kept=" in capsys.readouterr().out
    run(spark, ["reload-outputs", f"{scratch}/out", f"{scratch}/mart"])
    assert read_version(spark, f"{scratch}/mart", "iot_temp_daily").count() > 0


def test_consume_shows_messages(spark, odd, capsys):
    run(spark, ["consume", "test-topic", "--table", f"{odd}/topic_messages.parquet", "--show", "5"])
    assert "message" in capsys.readouterr().out


def test_stream_ingest_command(spark, odd, scratch, capsys):
    run(spark, ["stream-ingest", f"{scratch}/t", f"{scratch}/c", "--table", f"{odd}/topic_messages.parquet"])
    n = spark.read.parquet(f"{odd}/topic_messages.parquet").count()
    assert f"records {n}" in capsys.readouterr().out


def test_publish_and_export_commands(spark, odd, scratch, capsys):
    run(spark, ["publish-messages", "test-topic", "10", "--folder", f"{scratch}/topic"])
    assert spark.read.parquet(f"{scratch}/topic").count() == 10
    run(spark, ["export-collections", odd, f"{scratch}/exports"])
    assert "web_sessions" in capsys.readouterr().out
