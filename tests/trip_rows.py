"""Small trip and zone tables that tests build row by row."""

from __future__ import annotations

import datetime as dt

from farebox import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def raw_row(**values) -> tuple:
    """One raw trip row: a plain valid trip, with the given columns replaced."""
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": ts("2025-01-06 08:00:00"),
        "tpep_dropoff_datetime": ts("2025-01-06 08:10:30"),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 10,
        "DOLocationID": 20,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 3.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 16.5,
        "congestion_surcharge": 0.0,
        "Airport_fee": 0.0,
        "cbd_congestion_fee": 0.0,
        "source_file": "yellow_tripdata_2025-01.parquet",
    }
    unknown = set(values) - set(row)
    assert not unknown, unknown
    row.update(values)
    return tuple(row[c] for c in schemas.RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def zones_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.ZONES)
