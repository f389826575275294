"""Column names and types shared by all stages."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of a raw trajectory file (NGSIM layout), with their declared types.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Vehicle_ID", T.LongType()),
    ("Frame_ID", T.LongType()),
    ("Total_Frames", T.LongType()),
    ("Global_Time", T.LongType()),
    ("Local_X", T.DoubleType()),
    ("Local_Y", T.DoubleType()),
    ("Global_X", T.DoubleType()),
    ("Global_Y", T.DoubleType()),
    ("v_Length", T.DoubleType()),
    ("v_Width", T.DoubleType()),
    ("v_Class", T.LongType()),
    ("v_Vel", T.DoubleType()),
    ("v_Acc", T.DoubleType()),
    ("Lane_ID", T.LongType()),
    ("Preceding", T.LongType()),
    ("Following", T.LongType()),
    ("Space_Headway", T.DoubleType()),
    ("Time_Headway", T.DoubleType()),
]
SOURCE_NAMES = [n for n, _ in SOURCE_COLUMNS]
DOUBLE_SOURCE = [n for n, t in SOURCE_COLUMNS if isinstance(t, T.DoubleType)]
LONG_SOURCE = [n for n, t in SOURCE_COLUMNS if isinstance(t, T.LongType)]

# Optional columns and the value a missing one is filled with; all others are mandatory.
FILL_VALUES = {"Preceding": 0, "Following": 0, "Space_Headway": -1.0, "Time_Headway": -1.0}
MANDATORY = [n for n in SOURCE_NAMES if n not in FILL_VALUES]

RAW_COLUMNS = ["recording_id", "line_no", *SOURCE_NAMES]

CONVERTED = ["x_m", "y_m", "speed_ms", "accel_ms2", "length_m", "width_m", "time_s"]
LAGGED = ["prev_lane", "prev_speed", "prev_x", "prev_y", "lateral_disp"]
CLEAN_COLUMNS = ["recording_id", *SOURCE_NAMES, *CONVERTED, *LAGGED]

SCENARIO_TYPES = ["car_following", "onramp_merge", "lane_cutin"]

# Per-type event columns, in the order they appear in the unified event table.
EVENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("leader_id", T.LongType()),
    ("duration_frames", T.LongType()),
    ("avg_gap_m", T.DoubleType()),
    ("avg_thw_s", T.DoubleType()),
    ("from_lane", T.LongType()),
    ("to_lane", T.LongType()),
    ("lateral_disp_m", T.DoubleType()),
    ("cutter_id", T.LongType()),
    ("old_leader_id", T.LongType()),
    ("cutin_frame", T.LongType()),
    ("speed_drop_ms", T.DoubleType()),
    ("gap_after_m", T.DoubleType()),
]
EVENT_NAMES = [n for n, _ in EVENT_COLUMNS]
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("scenario_type", T.StringType()),
        T.StructField("ego_id", T.LongType()),
        T.StructField("start_frame", T.LongType()),
        T.StructField("end_frame", T.LongType()),
        *[T.StructField(n, t) for n, t in EVENT_COLUMNS],
        T.StructField("event_rank", T.LongType()),
    ]
)
# Sample payloads keep every event column except cutin_frame, which is part of the key.
SAMPLE_EVENT_NAMES = [n for n in EVENT_NAMES if n != "cutin_frame"]

EVENT_KEY = ["recording_id", "scenario_type", "ego_id", "event_start_frame", "cutin_frame"]

EGO_POINT = T.StructType(
    [
        T.StructField("frame", T.LongType()),
        T.StructField("x_m", T.DoubleType()),
        T.StructField("y_m", T.DoubleType()),
        T.StructField("speed_ms", T.DoubleType()),
        T.StructField("accel_ms2", T.DoubleType()),
        T.StructField("Lane_ID", T.LongType()),
    ]
)
NEIGHBOUR = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("frames", T.ArrayType(T.LongType())),
        T.StructField("x_m", T.ArrayType(T.DoubleType())),
        T.StructField("y_m", T.ArrayType(T.DoubleType())),
        T.StructField("speed_ms", T.ArrayType(T.DoubleType())),
        T.StructField("lane_ids", T.ArrayType(T.LongType())),
    ]
)
EGO_TRAJECTORY = T.ArrayType(EGO_POINT)
SURROUNDING = T.ArrayType(NEIGHBOUR)

SAMPLE_COLUMNS = [
    *EVENT_KEY,
    "window_start_frame",
    "window_end_frame",
    "ego_frame_count",
    "ego_trajectory",
    "surrounding_vehicles",
    "num_surrounding",
    *SAMPLE_EVENT_NAMES,
]
STORED_SAMPLE_COLUMNS = [*SAMPLE_COLUMNS, "ingested_at"]
