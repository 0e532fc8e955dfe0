"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is a complete query over the input tables registered as views
under their own names (``yellow_trips``, ``taxi_zones``, ``landing_files``,
``loaded_files``, ``revised_trips``, ``month_revisions``).  The test suite runs them in DuckDB and
compares with the Spark results.  Sums follow the same exact rule as the
engine for amounts of two decimals: those are summed as whole cents and durations as whole seconds.
"""

from __future__ import annotations

# Cleaning rules, trip key, typed staged columns and the survivor rule.
STAGED_CTE = """
cleaned AS (
    SELECT * FROM yellow_trips
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
      AND trip_distance > 0 AND trip_distance < 200
      AND total_amount > 0 AND total_amount < 1000
      AND passenger_count BETWEEN 1 AND 8
),
projected AS (
    SELECT
        md5(concat_ws('|', source_file,
            CAST(tpep_pickup_datetime AS VARCHAR), CAST(tpep_dropoff_datetime AS VARCHAR),
            CAST(PULocationID AS VARCHAR), CAST(DOLocationID AS VARCHAR),
            CAST(total_amount AS VARCHAR), CAST(passenger_count AS VARCHAR),
            CAST(trip_distance AS VARCHAR), CAST(tip_amount AS VARCHAR))) AS trip_id,
        source_file,
        tpep_pickup_datetime AS pickup_at,
        tpep_dropoff_datetime AS dropoff_at,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        CAST(PULocationID AS INTEGER) AS pickup_zone_id,
        CAST(DOLocationID AS INTEGER) AS dropoff_zone_id,
        CAST(passenger_count AS INTEGER) AS passenger_count,
        trip_distance,
        CAST(payment_type AS INTEGER) AS payment_type_id,
        fare_amount, tip_amount, tolls_amount, total_amount,
        CAST(datediff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60.0 AS duration_min
    FROM cleaned
),
staged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trip_id
            ORDER BY payment_type_id ASC NULLS LAST, fare_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST
        ) AS rn
        FROM projected
    ) WHERE rn = 1
)"""

# Pickup zone names with 'Unknown' for missing matches or names.
ENRICHED_CTE = """
zones AS (SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone FROM taxi_zones),
enriched AS (
    SELECT s.*, coalesce(z.Borough, 'Unknown') AS borough, coalesce(z.Zone, 'Unknown') AS zone
    FROM staged s LEFT JOIN zones z ON s.pickup_zone_id = z.LocationID
)"""

SUMMARY_CTE = """
summary AS (
    SELECT
        pickup_date,
        CAST(hour(pickup_at) AS INTEGER) AS hour_of_day,
        CAST(dayofweek(pickup_at) AS INTEGER) AS day_of_week,
        borough AS pickup_borough,
        CASE payment_type_id WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' ELSE 'Other' END AS payment_type,
        CAST(count(*) AS BIGINT) AS trips,
        CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
        CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS fare_sum,
        CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS tip_sum,
        CAST(sum(CAST(round(trip_distance * 100) AS BIGINT)) AS DOUBLE) / 100 AS distance_sum,
        CAST(sum(CAST(round(duration_min * 60) AS BIGINT)) AS DOUBLE) / 60 AS duration_sum
    FROM enriched
    GROUP BY ALL
)"""

ZONE_METRICS_CTE = """
zone_metrics AS (
    SELECT
        pickup_date, borough, zone,
        CAST(count(*) AS BIGINT) AS pickups,
        CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
        CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS tip_sum,
        CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS fare_sum
    FROM enriched
    GROUP BY ALL
)"""

MARTS_PRELUDE = f"WITH {STAGED_CTE},{ENRICHED_CTE},{SUMMARY_CTE},{ZONE_METRICS_CTE}"

# The dashboard's sample filter: a date range, three boroughs, two labels, hours 6 to 21.
SAMPLE_FILTER_WHERE = """
    pickup_date BETWEEN DATE '2024-10-01' AND DATE '2025-02-28'
    AND pickup_borough IN ('Alderside', 'Airfield', 'Unknown')
    AND payment_type IN ('Credit card', 'Cash')
    AND hour_of_day BETWEEN 6 AND 21"""
SAMPLE_ZONE_FILTER_WHERE = """
    pickup_date BETWEEN DATE '2024-10-01' AND DATE '2025-02-28'
    AND borough IN ('Alderside', 'Airfield', 'Unknown')"""

CLEAN_TRIP_ROWS_SQL = f"WITH {STAGED_CTE} SELECT * FROM cleaned"

PROJECT_TRIP_COLUMNS_SQL = f"WITH {STAGED_CTE} SELECT * FROM projected"

STAGE_TRIPS_SQL = f"WITH {STAGED_CTE} SELECT * FROM staged"

TRIP_IDS_SQL = """
SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       total_amount, passenger_count, trip_distance, tip_amount,
       md5(concat_ws('|', source_file,
           CAST(tpep_pickup_datetime AS VARCHAR), CAST(tpep_dropoff_datetime AS VARCHAR),
           CAST(PULocationID AS VARCHAR), CAST(DOLocationID AS VARCHAR),
           CAST(total_amount AS VARCHAR), CAST(passenger_count AS VARCHAR),
           CAST(trip_distance AS VARCHAR), CAST(tip_amount AS VARCHAR))) AS trip_id
FROM yellow_trips"""

CALENDAR_PARTS_SQL = f"""WITH {STAGED_CTE}
SELECT trip_id, pickup_date, CAST(hour(pickup_at) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(pickup_at) AS INTEGER) AS day_of_week
FROM staged"""

TRIP_DURATIONS_SQL = f"WITH {STAGED_CTE} SELECT trip_id, duration_min FROM staged"

PAYMENT_LABELS_SQL = f"""WITH {STAGED_CTE}
SELECT trip_id, payment_type_id,
       CASE payment_type_id WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
           WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' ELSE 'Other' END AS payment_type
FROM staged"""

ENRICH_PICKUP_ZONES_SQL = f"""WITH {STAGED_CTE},{ENRICHED_CTE}
SELECT trip_id, pickup_zone_id, borough, zone FROM enriched"""

BUILD_TRIP_SUMMARY_SQL = f"{MARTS_PRELUDE} SELECT * FROM summary"

BUILD_ZONE_METRICS_SQL = f"{MARTS_PRELUDE} SELECT * FROM zone_metrics"

DAILY_TREND_FROM_LANDING_SQL = f"""{MARTS_PRELUDE}
SELECT pickup_date, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       (CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100) / sum(trips) AS avg_fare
FROM summary GROUP BY pickup_date"""

_KPIS_BODY = """
SELECT CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       (CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100) / sum(trips) AS avg_fare,
       CAST(coalesce(sum(CAST(round(tip_sum * 100) AS BIGINT)), 0) AS DOUBLE)
           / nullif(CAST(coalesce(sum(CAST(round(fare_sum * 100) AS BIGINT)), 0) AS DOUBLE), 0) AS tip_pct,
       (CAST(sum(CAST(round(distance_sum * 100) AS BIGINT)) AS DOUBLE) / 100) / sum(trips) AS avg_dist,
       (CAST(sum(CAST(round(duration_sum * 60) AS BIGINT)) AS DOUBLE) / 60) / sum(trips) AS avg_dur
FROM {source}
HAVING sum(trips) > 0"""

DASHBOARD_KPIS_SQL = MARTS_PRELUDE + _KPIS_BODY.format(source="summary")

KPIS_FILTERED_SQL = (
    MARTS_PRELUDE
    + f", filtered AS (SELECT * FROM summary WHERE {SAMPLE_FILTER_WHERE})"
    + _KPIS_BODY.format(source="filtered")
)

FILTER_SUMMARY_SQL = f"{MARTS_PRELUDE} SELECT * FROM summary WHERE {SAMPLE_FILTER_WHERE}"

FILTER_ZONE_METRICS_SQL = f"{MARTS_PRELUDE} SELECT * FROM zone_metrics WHERE {SAMPLE_ZONE_FILTER_WHERE}"

DAILY_TREND_FILTERED_SQL = f"""{MARTS_PRELUDE}
SELECT pickup_date, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       (CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100) / sum(trips) AS avg_fare
FROM summary WHERE {SAMPLE_FILTER_WHERE} GROUP BY pickup_date"""

REVENUE_BY_PAYMENT_SQL = f"""{MARTS_PRELUDE}
SELECT payment_type, CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM summary GROUP BY payment_type"""

REVENUE_BY_PAYMENT_FILTERED_SQL = f"""{MARTS_PRELUDE}
SELECT payment_type, CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM summary WHERE {SAMPLE_FILTER_WHERE} GROUP BY payment_type"""

_HEATMAP_BODY = """
SELECT day_of_week, hour_of_day, CAST(sum(trips) AS BIGINT) AS trips,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_of_week + 1] AS weekday
FROM summary {where} GROUP BY day_of_week, hour_of_day"""

DEMAND_HEATMAP_SQL = MARTS_PRELUDE + _HEATMAP_BODY.format(where="")

DEMAND_HEATMAP_FILTERED_SQL = MARTS_PRELUDE + _HEATMAP_BODY.format(where="WHERE " + SAMPLE_FILTER_WHERE)

FILTER_DOMAINS_SQL = f"""{MARTS_PRELUDE}
SELECT 'start_date' AS dimension, strftime(min(pickup_date), '%Y-%m-%d') AS value FROM summary
UNION ALL SELECT 'end_date', strftime(max(pickup_date), '%Y-%m-%d') FROM summary
UNION ALL SELECT DISTINCT 'borough', pickup_borough FROM summary
UNION ALL SELECT DISTINCT 'payment_type', payment_type FROM summary"""

_TOP_ZONES_BODY = """
SELECT zone, borough, CAST(sum(pickups) AS BIGINT) AS pickups,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM zone_metrics {where}
GROUP BY zone, borough
ORDER BY pickups DESC, zone COLLATE "C" ASC, borough COLLATE "C" ASC
LIMIT {n}"""

TOP_ZONES_SQL = MARTS_PRELUDE + _TOP_ZONES_BODY.format(where="", n=10)

TOP_ZONES_FILTERED_SQL = MARTS_PRELUDE + _TOP_ZONES_BODY.format(where="WHERE " + SAMPLE_ZONE_FILTER_WHERE, n=5)

_TRIP_COLUMNS = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
    store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee"""

RELOAD_NEWEST_REVISIONS_SQL = f"""
SELECT {_TRIP_COLUMNS}, source_file, NULL AS revision_seq, NULL AS published_at
FROM yellow_trips WHERE source_file NOT IN (SELECT file_name FROM month_revisions)
UNION ALL
SELECT {_TRIP_COLUMNS}, file_name, revision_seq, published_at FROM month_revisions AS v
WHERE published_at = (SELECT max(published_at) FROM month_revisions WHERE file_name = v.file_name)
"""

NEEDED_LOOKBACK_SQL = f"""
WITH {STAGED_CTE},
late AS (
    SELECT datediff('day', pickup_date, CAST(strptime(source_file[17:23] || '-01', '%Y-%m-%d') AS DATE) - 1) AS delay
    FROM staged WHERE source_file <> 'yellow_tripdata_2024-07.parquet'
),
delays AS (SELECT delay FROM late WHERE delay >= 0),
days AS (SELECT DISTINCT delay FROM delays UNION SELECT 0),
caught AS (SELECT d.delay, (SELECT count(*) FROM delays WHERE delay <= d.delay) AS n, (SELECT count(*) FROM delays) AS late FROM days d)
SELECT CAST(percent AS INTEGER) AS percent, CAST(min(delay) AS INTEGER) AS lookback_days, max(late) - min(n) AS missed_trips
FROM caught, (VALUES (50), (90), (95), (99), (100)) AS p(percent) WHERE n * 100 >= percent * late GROUP BY percent
"""

UNUSUAL_ZONE_DAYS_SQL = f"""
{MARTS_PRELUDE},
days AS (SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS pickup_date),
held AS (SELECT * FROM zone_metrics WHERE pickup_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'),
counts AS (
    SELECT d.pickup_date, z.borough, z.zone, coalesce(h.pickups, 0) AS pickups
    FROM days d CROSS JOIN (SELECT DISTINCT borough, zone FROM held) z
    LEFT JOIN held h ON h.pickup_date = d.pickup_date AND h.borough = z.borough AND h.zone = z.zone
),
usual AS (SELECT *, median(pickups) OVER (PARTITION BY borough, zone, dayofweek(pickup_date)) AS usual_pickups FROM counts),
spreads AS (SELECT *, median(abs(pickups - usual_pickups)) OVER (PARTITION BY borough, zone, dayofweek(pickup_date)) AS away FROM usual)
SELECT pickup_date, borough, zone, pickups, usual_pickups FROM spreads
WHERE abs(pickups - usual_pickups) > 3.5 * greatest(1.4826 * away, sqrt(usual_pickups), 1)
"""
