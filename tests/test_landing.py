"""Landing folders of real files: half-finished downloads, drifted columns and repeated loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import warehouse_jobs as jobs
from farebox.sources.warehouse import Warehouse

from trip_rows import raw_frame, raw_row

JAN, FEB, MAR = (f"yellow_tripdata_2025-0{m}.parquet" for m in (1, 2, 3))


def put(spark, folder, name, distances, change=lambda df: df):
    """Writes one landing file with a made-up trip for each distance."""
    rows = raw_frame(spark, [raw_row(trip_distance=d) for d in distances]).drop("source_file")
    written = folder.parent / "written" / name
    change(rows).coalesce(1).write.parquet(str(written))
    next(written.glob("*.parquet")).rename(folder / name)


@pytest.fixture()
def folder(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    put(spark, folder, JAN, [1.0, 2.0])
    put(spark, folder, FEB, [3.0], lambda df: df.select(*reversed(df.columns)).withColumn("passenger_count", F.col("passenger_count").cast("double")).withColumn("note", F.lit(7)))
    # Made-up remains of a download, and files of others.
    (folder / f"{MAR}.part").write_bytes(b"PAR1 cut off")
    (folder / "_manifest.json").write_text("{}")
    (folder / "green_tripdata_2025-01.parquet").write_bytes(b"not a trip file")
    return folder


def test_new_files_are_loaded_once(spark, folder, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def loaded():
        return sorted((r.source_file, r.trip_distance, r.passenger_count) for r in wh.read("raw_trips").collect())

    assert jobs.load_new_files(wh, str(folder)) == [JAN, FEB]
    first = [(JAN, 1.0, 1), (JAN, 2.0, 1), (FEB, 3.0, 1)]
    assert loaded() == first
    assert jobs.load_new_files(wh, str(folder)) == [] and loaded() == first
    put(spark, folder, MAR, [4.0])
    assert jobs.load_new_files(wh, str(folder)) == [MAR] and loaded() == [*first, (MAR, 4.0, 1)]
    assert {(r.file_name, r.row_count) for r in wh.read("loaded_files").collect()} == {(JAN, 2), (FEB, 1), (MAR, 1)}
