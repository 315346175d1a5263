"""Late and future-dated touches in the ingest stream."""

from __future__ import annotations

from frames import table, ts

from subtrack.streaming import touches as T


def test_future_dates_do_not_drop_good_rows_and_late_rows_are_counted(spark, tmp_path):
    # Made-up deliveries: the first has a wrong future date, the last comes two months late.
    deliveries = [("2030-01-01", "2024-03-01"), ("2024-03-01", "2024-03-02"), ("2024-03-05", "2024-03-05"),
                  ("2024-01-01", "2024-03-06")]
    source = str(tmp_path / "source")
    for k, (event, received) in enumerate(deliveries):
        row = dict(touch_id=k, event_occurred_ts=ts(event), received_ts=ts(received))
        table(spark, "touches", [row]).coalesce(1).write.mode("append").parquet(source)
        query = T.ingest_touches(spark, source, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
    assert sorted(r.touch_id for r in T.read_touch_table(spark, str(tmp_path / "table")).collect()) == [0, 1, 2]
    assert T.late_rows(query) == 1


def _state_partitions(checkpoint):
    """Numbers of partition folders of each stateful step."""
    return {len([p for p in step.iterdir() if p.name.isdigit()]) for step in checkpoint.glob("state/[0-9]*")}


def test_count_streams_keep_their_state_in_few_partitions(spark, tmp_path):
    source, setting = str(tmp_path / "source"), "spark.sql.shuffle.partitions"
    row = dict(touch_id=1, person_id=1, event_occurred_ts=ts("2024-03-01"), received_ts=ts("2024-03-01"))
    table(spark, "touches", [row]).write.parquet(source)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "30")
    try:
        for query in T.daily_source_counts(spark, source, str(tmp_path / "counts"), str(tmp_path / "checkpoint")):
            query.awaitTermination()
        assert spark.conf.get(setting) == "30"
    finally:
        spark.conf.set(setting, before)
    assert [_state_partitions(tmp_path / "checkpoint" / name) for name in ("touches", "people")] == [{24}, {24}]


def test_the_ingest_stream_keeps_its_state_in_few_partitions(spark, tmp_path):
    source, setting = str(tmp_path / "source"), "spark.sql.shuffle.partitions"
    row = dict(touch_id=1, person_id=1, event_occurred_ts=ts("2024-03-01"), received_ts=ts("2024-03-01"))
    table(spark, "touches", [row]).write.parquet(source)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "30")
    try:
        T.ingest_touches(spark, source, str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    finally:
        spark.conf.set(setting, before)
    assert _state_partitions(tmp_path / "checkpoint") == {24}
