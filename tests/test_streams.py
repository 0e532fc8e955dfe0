"""Streams over small landing folders, stopped and started again between arrivals."""

from __future__ import annotations

from pathlib import Path

import pytest
from trip_rows import raw_frame, raw_row, ts, zones_frame

from farebox.operators import marts, staging
from farebox.plans import warehouse_jobs as jobs
from farebox.sources.warehouse import Warehouse
from farebox.streaming import streams


def land(spark, folder, month: int, rows: int) -> str:
    """Writes one landing file with made-up trips and returns its name."""
    name = f"yellow_tripdata_2025-{month:02d}.parquet"
    frame = raw_frame(spark, [raw_row()] * rows).drop("source_file").toPandas()
    frame.to_parquet(folder / name, coerce_timestamps="us")
    return name


def test_file_ledger_records_each_file_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MAX_FILES", 1)
    landing, ledger, checkpoint = tmp_path / "landing", str(tmp_path / "ledger"), tmp_path / "checkpoint"
    landing.mkdir()
    names = [land(spark, landing, 1, 3), land(spark, landing, 2, 1)]
    streams.stream_file_ledger(spark, str(landing), ledger, str(checkpoint))
    names.append(land(spark, landing, 3, 2))
    (checkpoint / "commits" / "1").unlink()  # as if the stream had stopped before it noted its last batch
    (checkpoint / "commits" / ".1.crc").unlink(missing_ok=True)
    streams.stream_file_ledger(spark, str(landing), ledger, str(checkpoint))
    found = streams.read_file_ledger(spark, ledger).orderBy("file_name").collect()
    assert [(r.file_name, r.row_count) for r in found] == list(zip(names, [3, 1, 2]))
    assert len({r.batch_id for r in found}) == 3 and max(r.batch_id for r in found) == found[2].batch_id
    assert all(r.loaded_at is not None for r in found)


@pytest.mark.parametrize("table", ["trip_summary", "daily_zone_metrics"])
def test_streamed_marts_rewrite_only_changed_dates(spark, tmp_path, table, monkeypatch):
    wh, zones = Warehouse(spark, str(tmp_path / "wh")), zones_frame(spark, [(10, "Alderside", "Mill Row")])
    run, build = (streams.stream_summary, marts.trip_summary) if table == "trip_summary" else (streams.stream_zone_metrics, marts.zone_metrics)

    def trip(day: int, hour: int, month: int, **values):
        times = {"tpep_pickup_datetime": ts(f"2025-01-{day:02d} {hour:02d}:00:00"), "tpep_dropoff_datetime": ts(f"2025-01-{day:02d} {hour:02d}:09:00")}
        return raw_row(**times, source_file=f"yellow_tripdata_2025-{month:02d}.parquet", **values)

    first = [trip(5, 8, 1), trip(6, 8, 1), trip(6, 9, 1, PULocationID=99)]
    late = [trip(6, 8, 2, tip_amount=0.1), trip(7, 8, 2)]
    wh.append("staged_trips", staging.stage_trips(raw_frame(spark, first)))
    run(spark, wh, zones, str(tmp_path / "checkpoint"))
    fifth = sorted(Path(wh.path(table), "pickup_date=2025-01-05").glob("*.parquet"))

    # The second batch stops after the sixth has gone from the table, and is repeated.
    wh.append("staged_trips", staging.stage_trips(raw_frame(spark, late)))
    replace = Warehouse.replace_partitions

    def lose_dates(self, name, df):
        replace(self, name, df.limit(0))
        for f in Path(wh.path(table), "pickup_date=2025-01-06").glob("*"):
            f.unlink()
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "replace_partitions", lose_dates)
        with pytest.raises(Exception, match="made-up crash"):
            run(spark, wh, zones, str(tmp_path / "checkpoint"))
    run(spark, wh, zones, str(tmp_path / "checkpoint"))
    expected = build(staging.stage_trips(raw_frame(spark, first + late)), zones)
    assert sorted(map(tuple, wh.read(table).collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(Path(wh.path(table), "pickup_date=2025-01-05").glob("*.parquet")) == fifth


def test_a_streamed_batch_is_dealt_out_before_it_is_sorted(spark, tmp_path, monkeypatch):
    wh, parts, dedup = Warehouse(spark, str(tmp_path / "wh")), [], streams.dedup_trips
    jobs.load_raw_rows(wh, raw_frame(spark, [raw_row(), raw_row(), raw_row(fare_amount=1.0, total_amount=5.0)]).coalesce(1), ["yellow_tripdata_2025-01.parquet"])
    monkeypatch.setattr(streams, "dedup_trips", lambda batch: parts.append(batch._jdf.queryExecution().optimizedPlan().toString()) or dedup(batch))
    streams.stream_stage(spark, wh, str(tmp_path / "checkpoint"))
    assert len(parts) == 1 and "REBALANCE" in parts[0]
    assert wh.read("staged_trips").count() == 2


def test_rows_of_a_landing_file_are_dealt_out_before_they_are_written(spark, tmp_path):
    name, landing, raw = "yellow_tripdata_2025-01.parquet", tmp_path / "landing", tmp_path / "raw"
    landing.mkdir()
    times = [ts(f"2025-01-{day:02d} 08:00:00") for day in range(1, 29)]
    raw_frame(spark, [raw_row(tpep_pickup_datetime=time) for time in times]).drop("source_file").toPandas().to_parquet(landing / name, coerce_timestamps="us")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        streams.stream_landing_files(spark, str(landing), str(raw), str(tmp_path / "checkpoint"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((raw / f"source_file={name}").glob("*.parquet"))) > 1
    assert sorted(r.tpep_pickup_datetime for r in spark.read.parquet(str(raw)).collect()) == times
