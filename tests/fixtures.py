"""Synthetic trajectories for detector tests, derived from the generic ``events`` table.

Made up for the tests: every 100 events become one vehicle and every 10 vehicles a platoon
with fixed roles (leader and follower, ramp merger, cut-in trio, stopped pair, short track,
dirty track); the platoon number moves each role across a detection threshold. The same
statement runs in DuckDB, and the result is written as a ``track_points`` table of two
recordings that share vehicle ids, so recordings must never mix.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

PLATOON_SQL = """
WITH e AS (
  SELECT event_id AS src_order,
         CAST(FLOOR(event_id / 100) AS BIGINT) + 1   AS v,
         CAST(FLOOR(event_id / 1000) AS BIGINT)      AS g,
         CAST(FLOOR(event_id / 1000) AS BIGINT) % 10 AS c,
         CAST(FLOOR(event_id / 100) AS BIGINT) % 10  AS r,
         event_id % 100                              AS k,
         CAST(FLOOR(value) AS BIGINT) % 7            AS j
  FROM events
), f AS (
  SELECT *, 1 + 60 * g + CASE WHEN r = 9 AND k % 20 = 19 THEN k - 1 ELSE k END AS fr FROM e
)
SELECT src_order AS line_no, v AS Vehicle_ID, fr AS Frame_ID, CAST(100 AS BIGINT) AS Total_Frames,
  1700000000000 + 100 * fr AS Global_Time,
  CASE WHEN r = 9 AND k % 20 = 3 THEN 0e0
       WHEN r = 2 THEN 90 - (0.20e0 + 0.05e0 * (9 - c)) * LEAST(k, 60)
       WHEN r = 5 AND k < 50 THEN 42e0
       WHEN r IN (6, 7) THEN 6e0 WHEN r IN (0, 1, 8) THEN 18e0 ELSE 30e0 END AS Local_X,
  CASE WHEN r = 9 AND k % 20 = 7 THEN -50e0 WHEN r = 6 THEN 450e0 WHEN r = 7 THEN 425e0 - 30 * c
       ELSE 4 * k + 0.013e0 * j + CASE r WHEN 0 THEN 400 WHEN 1 THEN 345 - 25 * c WHEN 2 THEN 300
            WHEN 3 THEN 500 WHEN 4 THEN 380 WHEN 5 THEN CASE WHEN c = 2 THEN 330 ELSE 440 END
            WHEN 8 THEN 290 - 25 * c ELSE 310 END END AS Local_Y,
  0e0 AS Global_X, 0e0 AS Global_Y, 15e0 AS v_Length, 6e0 AS v_Width, CAST(2 AS BIGINT) AS v_Class,
  CASE WHEN r = 9 AND k % 20 = 11 THEN NULL WHEN r IN (6, 7) THEN 0e0
       WHEN r = 4 AND k > 50 THEN 32 + c + 0.011e0 * j ELSE 40 + 0.011e0 * j END AS v_Vel,
  CASE WHEN r = 9 AND k % 20 = 15 THEN 99e0 ELSE j - 3e0 END AS v_Acc,
  CAST(CASE WHEN r = 8 AND k >= 40 THEN 7 WHEN r = 0 AND c = 3 AND k >= 70 THEN 1
       WHEN r = 2 THEN CASE WHEN k < 60 THEN 6 ELSE 5 END
       WHEN r = 5 AND k < 50 AND c <> 1 THEN 4
       WHEN r IN (6, 7) THEN 1 WHEN r IN (0, 1, 8) THEN 2 ELSE 3 END AS BIGINT) AS Lane_ID,
  CASE WHEN r = 7 AND k BETWEEN 40 AND 44 THEN NULL WHEN r IN (1, 7) THEN v - 1 WHEN r = 8 THEN v - 7
       WHEN r = 4 THEN CASE WHEN k < 50 THEN v - 1 ELSE v + 1 END
       WHEN r = 9 THEN v - 5 ELSE 0 END AS Preceding,
  CAST(0 AS BIGINT) AS Following,
  CASE WHEN r = 4 AND c <> 3 THEN 60e0 END AS Space_Headway, CAST(NULL AS DOUBLE) AS Time_Headway
FROM f
"""

COLUMNS = (
    "recording_id, line_no, Vehicle_ID, Frame_ID, Total_Frames, Global_Time, Local_X, Local_Y, "
    "Global_X, Global_Y, v_Length, v_Width, v_Class, v_Vel, v_Acc, Lane_ID, Preceding, Following, "
    "Space_Headway, Time_Headway"
)


def build_platoons(data_root: str, scale: str = "sf0.01") -> str:
    """Write the fixture as ``<folder>/track_points.parquet`` and return the folder."""
    folder = tempfile.mkdtemp(prefix="trackmine-fixture-", dir="/tmp")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{data_root}/{scale}/events.parquet')")
    con.execute(
        f"COPY (SELECT {COLUMNS} FROM (SELECT CAST(rec AS BIGINT) AS recording_id, p.* FROM ({PLATOON_SQL}) p, "
        f"(VALUES (1), (2)) t(rec))) TO '{os.path.join(folder, 'track_points.parquet')}' (FORMAT parquet)"
    )
    return folder
