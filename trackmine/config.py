"""Thresholds and physical constants, kept in frozen dataclasses so a run is reproducible.

Defaults describe a 1,650 ft highway segment recorded at 10 Hz with five mainline lanes and
one on-ramp lane, in the NGSIM I-80 layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

FT_TO_M = 0.3048


@dataclass(frozen=True)
class CleanConfig:
    """Rules that turn raw observations into clean tracks."""

    segment_length_ft: float = 1650.0
    min_lane: int = 1
    max_lane: int = 6
    # plausibility bounds, applied to values converted to metres
    speed_ms: tuple[float, float] = (0.0, 50.0)
    accel_ms2: tuple[float, float] = (-10.0, 10.0)
    length_m: tuple[float, float] = (1.0, 30.0)
    width_m: tuple[float, float] = (0.5, 5.0)
    # a track with more lines than twice its frames plus ``spare_lines``, or than ``most_lines``,
    # is reduced to one line per frame before tracks are gathered; the result is the same
    spare_lines: int = 100
    most_lines: int = 20_000


@dataclass(frozen=True)
class DetectConfig:
    """Scenario detection thresholds."""

    ramp_lane: int = 6
    mainline_lanes: tuple[int, ...] = (1, 2, 3, 4, 5)
    # car following
    min_run_rows: int = 30
    min_same_lane_ratio: float = 0.8
    max_gap_m: float = 80.0
    min_thw_s: float = 0.5
    max_thw_s: float = 4.0
    moving_speed_ms: float = 1.0
    # on-ramp merge
    merge_lookback_frames: int = 50
    merge_min_lateral_m: float = 1.5
    # lateral_disp is stored in metres; this factor is applied to its sum once more,
    # so the default threshold is effectively 1.5 / 0.3048 m. Use 1.0 for true metres.
    lateral_scale: float = FT_TO_M
    # lane cut-in
    cutin_lane_window: int = 10
    cutin_before_frames: int = 20
    cutin_after_frames: int = 30
    cutin_min_speed_drop_ms: float = 1.0


@dataclass(frozen=True)
class SampleConfig:
    """Sample windowing and neighbourhood rules."""

    window_rows: int = 50
    half_window: int = 25
    neighbour_radius_m: float = 60.0
    min_coverage: float = 0.70
    frame_rate_hz: float = 10.0
    payload_decimals: int = 3


@dataclass(frozen=True)
class ValidateConfig:
    """Thresholds of the independent recheck; some differ from detection on purpose."""

    min_lane_match_ratio: float = 0.8
    max_gap_m: float = 80.0
    min_thw_s: float = 0.5
    max_thw_s: float = 5.0
    moving_speed_ms: float = 1.0
    min_leader_ahead_ratio: float = 0.7
    ramp_lane: int = 6
    mainline_lanes: tuple[int, ...] = (1, 2, 3, 4, 5)
    merge_min_lateral_m: float = 1.5
    lateral_scale: float = FT_TO_M
    cutter_lane_window: int = 15
    before_frames: int = 20
    after_frames: int = 30
    ahead_frames: int = 20
    min_speed_drop_ms: float = 1.0


@dataclass(frozen=True)
class PipelineConfig:
    """Everything one batch run needs."""

    clean: CleanConfig = field(default_factory=CleanConfig)
    detect: DetectConfig = field(default_factory=DetectConfig)
    sample: SampleConfig = field(default_factory=SampleConfig)
