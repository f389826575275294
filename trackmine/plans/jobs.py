"""One job per published table: each takes a session and a data folder and returns a frame.

The folder holds the Parquet tables ``track_points``, ``trajectory_lines``, ``recordings``,
``road_sites``, ``arrivals`` and ``stored_samples``. Jobs share intermediates through
:func:`trackmine.plans.stage.materialize`, so the clean table and the events are computed
once per job.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmine.config import CleanConfig, DetectConfig, SampleConfig
from trackmine.functions.numeric import round_half_even
from trackmine.operators import clean as clean_ops
from trackmine.operators import audit, calibrate, detect, forecast, gaps, overlaps, paths, platoons as platoon_ops, profiles, replay, samples, scenes, smoothing, traffic, validate, waves
from trackmine.plans import batch, reports
from trackmine.plans.stage import materialize
from trackmine.plans.store import read_by_recording, write_by_recording
from trackmine.schemas import CLEAN_COLUMNS, EVENT_KEY, RAW_COLUMNS, SAMPLE_COLUMNS, STORED_SAMPLE_COLUMNS
from trackmine.session import scratch_path
from trackmine.sources import stored, text
from trackmine.sources.tables import read_table, track_points, trajectory_lines
from trackmine.streaming import incremental

log = logging.getLogger(__name__)

# Session setting naming the folder under which jobs write their runs.
OUTPUT_KEY = "trackmine.output.dir"

EV = ["recording_id", "event_rank"]
TRACK_KEY = ["recording_id", "Vehicle_ID"]


def clean_points(spark: SparkSession, folder: str, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """Clean tracks of the typed observation table, materialised once."""
    return materialize(clean_ops.clean_tracks(track_points(spark, folder), cfg), "clean", TRACK_KEY)


def peak_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tracks of the peak-hour recordings, materialised once."""
    return materialize(clean_ops.clean_tracks(read_table(spark, folder, "peak_points")), "clean", TRACK_KEY)


def events_of(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    return materialize(detect.all_events(clean, cfg), "events")


# --------------------------------------------------------------------------- cleaning


def coerce_and_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with non-finite values nulled, incomplete rows dropped, pointers filled."""
    return clean_ops.coerce_and_fill(track_points(spark, folder))


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first complete observation per recording, vehicle and frame."""
    return clean_ops.dedup_first(track_points(spark, folder))


def road_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated observations on the segment, in known lanes, physically plausible."""
    return clean_ops.road_filters(track_points(spark, folder))


def monotonic_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose frame never falls below an earlier line's frame of the vehicle."""
    return clean_ops.monotonic_frames(track_points(spark, folder))


def clean_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Unique, converted vehicle tracks with lagged fields, stored by recording."""
    return _stored_clean(spark, clean_ops.clean_tracks(track_points(spark, folder)), "clean")


def _stored_clean(spark: SparkSession, clean: DataFrame, name: str) -> DataFrame:
    out = run_folder(spark, name, stamped=True)
    clean_ops.write_clean(clean, out)
    return read_by_recording(spark, out).select(*CLEAN_COLUMNS)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleaning rule per recording."""
    return clean_ops.cleaning_funnel(track_points(spark, folder))


def clean_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, vehicles and frame range of the clean tracks per recording."""
    return clean_ops.clean_profile(clean_ops.clean_tracks(track_points(spark, folder)))


# --------------------------------------------------------------------------- detection


def leader_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Constant-leader runs per track, measured against the leader."""
    return detect.leader_runs(clean_points(spark, folder))


def leader_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows paired with their leader's row at the same frame."""
    return detect.leader_matches(clean_points(spark, folder))


def car_following(spark: SparkSession, folder: str) -> DataFrame:
    """Car-following events."""
    return detect.car_following(clean_points(spark, folder))


def ramp_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Ramp-to-mainline steps with the lateral movement around them."""
    return detect.ramp_transitions(clean_ops.clean_tracks(track_points(spark, folder)))


def onramp_merge(spark: SparkSession, folder: str) -> DataFrame:
    """On-ramp merge events."""
    return detect.onramp_merge(clean_ops.clean_tracks(track_points(spark, folder)))


def leader_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Leader changes with the ego's speed before and after."""
    return detect.leader_changes(clean_ops.clean_tracks(track_points(spark, folder)))


def cutter_lane_use(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each new leader changed lane around the leader change."""
    return detect.cutter_lane_use(clean_points(spark, folder))


def lane_cutin(spark: SparkSession, folder: str) -> DataFrame:
    """Lane cut-in events."""
    return detect.lane_cutin(clean_points(spark, folder))


def all_events(spark: SparkSession, folder: str) -> DataFrame:
    """All scenario events with a stable per-recording rank, stored by type and recording."""
    events = events_of(clean_points(spark, folder))
    detect.write_events(events, run_folder(spark, "events", stamped=True))
    return events


def lane_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every mainline lane change of the peak-hour recordings with its lateral speed."""
    return traffic.lane_changes(clean_ops.clean_tracks(read_table(spark, folder, "peak_points")))


def traffic_state(spark: SparkSession, folder: str) -> DataFrame:
    """Flow, density and mean speed per recording, mainline lane and minute."""
    return traffic.traffic_state(clean_ops.clean_tracks(track_points(spark, folder)))


def following_headway_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Time-headway histogram of car following per site in the peak-hour recordings."""
    return traffic.headway_distribution(detect.car_following(peak_clean(spark, folder)), read_table(spark, folder, "peak_recordings"))


def conflict_events(spark: SparkSession, folder: str) -> DataFrame:
    """Near-collisions with the vehicle ahead in the peak-hour recordings."""
    return traffic.conflict_events(peak_clean(spark, folder))


def compound_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping events of different types that share a vehicle, in the peak-hour recordings."""
    return overlaps.compound_scenarios(events_of(peak_clean(spark, folder)))


def sample_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Events that stored samples cover or miss, and stored samples that match no event."""
    return overlaps.reconcile_samples(events_of(clean_points(spark, folder)), read_table(spark, folder, "stored_samples"))


def gap_filled_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tracks with short dropouts filled, split into segments at long ones."""
    return replay.gap_filled_tracks(clean_ops.clean_tracks(track_points(spark, folder)))


def smoothed_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle tracks without measurement noise, in segments without gaps."""
    return smoothing.smoothed_tracks(clean_ops.clean_tracks(track_points(spark, folder)))


def follower_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Driver model parameters per site, fitted to car following in the peak-hour recordings."""
    clean = peak_clean(spark, folder)
    return calibrate.fit_driver_model(
        calibrate.following_points(clean, detect.car_following(clean), read_table(spark, folder, "peak_recordings")))


def stop_and_go_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Connected regions of slow traffic per recording and lane, with their extent and speed."""
    return waves.stop_and_go_waves(clean_ops.clean_tracks(track_points(spark, folder)))


def platoons(spark: SparkSession, folder: str) -> DataFrame:
    """Strings of three or more vehicles that follow one another in the peak-hour recordings."""
    clean = peak_clean(spark, folder)
    return platoon_ops.platoons(clean, detect.car_following(clean))


def lane_change_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each vehicle of the peak-hour recordings changes lane in the next three seconds."""
    return forecast.forecast_lane_changes(peak_clean(spark, folder))


def leader_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose stated leader is not the vehicle ahead."""
    return gaps.leader_audit(clean_points(spark, folder))


def merge_gap_choices(spark: SparkSession, folder: str) -> DataFrame:
    """The gaps offered to and taken by merging vehicles of the peak-hour recordings."""
    clean = peak_clean(spark, folder)
    return gaps.merge_gap_choices(clean, detect.onramp_merge(clean))


def mergeable_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of speed, acceleration and gap per site, from one stored summary per recording."""
    points, out = track_points(spark, folder), run_folder(spark, "profiles")
    profiles.store_profiles(clean_points(spark, folder), points.select("recording_id"), out)
    return profiles.site_percentiles(spark, out, read_table(spark, folder, "recordings"))


# --------------------------------------------------------------------------- sampling


def _key(events: DataFrame) -> DataFrame:
    return samples.event_key_columns(events).select(*EV, *EVENT_KEY[1:])


def track_index(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each clean row in its track and the track length."""
    return samples.track_index(clean_ops.clean_tracks(track_points(spark, folder)))


def window_bounds_gap_aware(spark: SparkSession, folder: str, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """The 50-row ego window of each event whose ego track is long enough."""
    clean = clean_points(spark, folder)
    ev = events_of(clean)
    marks, pts = samples.gap_aware_points(clean, ev, cfg)
    span = pts.groupBy(*EV).agg(
        F.min("frame").alias("window_start_frame"), F.max("frame").alias("window_end_frame")
    )
    kept = marks.filter(F.col("track_rows") >= cfg.window_rows).join(span, EV)
    return kept.join(_key(ev), EV).select(
        *EVENT_KEY, "first_row", "track_rows", "window_start_frame", "window_end_frame"
    )


def window_bounds_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """The clamped 50-frame window of each event whose ego has a row in it."""
    clean = clean_points(spark, folder)
    ev = events_of(clean)
    out = samples.fixed_windows(clean, ev)
    return out.join(_key(ev), EV).select(*EVENT_KEY, "window_start_frame", "window_end_frame", "ego_rows")


def ego_points(spark: SparkSession, folder: str, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """The ego's rows in each gap-aware window, payload rounded as stored."""
    clean = clean_points(spark, folder)
    ev = events_of(clean)
    pts = samples.ego_points_gap_aware(clean, ev, cfg)
    d = cfg.payload_decimals
    pts = pts.select(
        *EV, "pos", "frame",
        *[round_half_even(c, d).alias(c) for c in ["x_m", "y_m", "speed_ms", "accel_ms2"]],
        "Lane_ID",
    )
    return pts.join(_key(ev), EV).select(
        *EVENT_KEY, "pos", "frame", "x_m", "y_m", "speed_ms", "accel_ms2", "Lane_ID"
    )


def neighbours_gap_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles around each gap-aware sample."""
    clean = clean_points(spark, folder)
    ev = events_of(clean)
    out = samples.neighbours_gap_aware(clean, ev)
    return out.join(_key(ev), EV).select(*EVENT_KEY, "vehicle_id", "rows", "coverage", "distance_m")


def neighbours_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles around each fixed-range sample."""
    clean = clean_points(spark, folder)
    ev = events_of(clean)
    out = samples.neighbours_fixed(clean, ev)
    return out.join(_key(ev), EV).select(*EVENT_KEY, "vehicle_id", "rows", "distance_m")


def samples_gap_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-aware samples of every detected event, stored by recording."""
    clean = clean_points(spark, folder)
    out = run_folder(spark, "samples", stamped=True)
    write_by_recording(samples.samples_gap_aware(clean, events_of(clean)).select(*SAMPLE_COLUMNS), out, small=True)
    return read_by_recording(spark, out).select(*SAMPLE_COLUMNS)


def samples_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-range samples of every detected event."""
    clean = clean_points(spark, folder)
    return samples.samples_fixed(clean, events_of(clean)).select(*SAMPLE_COLUMNS)


def skipped_events(spark: SparkSession, folder: str, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """Events without a gap-aware sample: their ego track is shorter than a window."""
    clean = clean_points(spark, folder)
    ev = events_of(clean)
    marks = samples.gap_aware_marks(clean, ev, cfg).filter(F.col("track_rows") < cfg.window_rows)
    return marks.join(_key(ev), EV).select(
        *EVENT_KEY, F.lit("short_track").alias("reason"), "track_rows"
    )


# --------------------------------------------------------------------------- text files


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations parsed from raw text files, one row per kept line.

    Each line is parsed once and stored. A report of the dropped lines of every file is stored
    beside the run's other output; files that failed for want of a source column are logged.
    """
    lines = trajectory_lines(spark, folder)
    parsed = materialize(text.parsed_lines(lines), "parsed-lines")
    report = run_folder(spark, "text-scan-report", stamped=True)
    text.scan_report(lines, parsed.filter("reason is not null").select("recording_id", "reason")).write.parquet(report)
    totals = spark.read.parquet(report).agg(F.count_if(F.expr("missing_columns is null or size(missing_columns) > 0")), F.sum("dropped_lines")).first()
    if totals[0] or totals[1]:
        log.warning("text scan: %s files failed for want of a source column, %s lines dropped; see %s", *totals, report)
    return parsed.filter("reason is null").select(*RAW_COLUMNS)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines the scan drops, with the reason."""
    return text.rejected_lines(trajectory_lines(spark, folder))


def clean_text_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tracks of recordings delivered as raw text, stored by recording."""
    return _stored_clean(spark, clean_ops.clean_tracks(text.text_scan(trajectory_lines(spark, folder))), "clean-text")


# --------------------------------------------------------------------------- batch runs


def run_folder(spark: SparkSession, name: str, stamped: bool = False) -> str:
    """Output folder of a run: below ``trackmine.output.dir`` if set, else a fresh shared folder.

    ``stamped`` adds the UTC time, for output that stands by itself; runs that replace what a
    recording stored before keep one folder.
    """
    if stamped:
        name = f"{name}_{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}Z"
    base = spark.conf.get(OUTPUT_KEY, None)
    if base:
        return f"{base.rstrip('/')}/{name}"
    return scratch_path(spark, name)


def _sources(spark: SparkSession, folder: str):
    return track_points(spark, folder), trajectory_lines(spark, folder)


def _all_clean(spark: SparkSession, folder: str) -> DataFrame:
    points, lines = _sources(spark, folder)
    return materialize(clean_ops.clean_tracks(batch.raw_observations(points, lines)), "clean", TRACK_KEY)


def sink_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-aware samples in stored form, written under a run folder and read back."""
    clean = clean_points(spark, folder)
    stored = batch.sink_form(samples.samples_gap_aware(clean, events_of(clean)), batch.utc_stamp())
    out = run_folder(spark, "scenario_windows", stamped=True)
    write_by_recording(stored, out, small=True)
    return read_by_recording(spark, out).select(*STORED_SAMPLE_COLUMNS)


def scenario_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job over every recording; returns the stored samples."""
    points, lines = _sources(spark, folder)
    out = run_folder(spark, "run")
    batch.run_batch(spark, points, lines, out)
    return batch.read_stored_samples(spark, out, batch.recordings_of(points, lines))


def scenario_run_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job with fixed-range windows; returns the stored samples."""
    points, lines = _sources(spark, folder)
    out = run_folder(spark, "run-fixed")
    batch.run_batch(spark, points, lines, out, windower="fixed")
    return batch.read_stored_samples(spark, out, batch.recordings_of(points, lines))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording: status, clean rows, vehicles, events by type, samples and skipped."""
    points, lines = _sources(spark, folder)
    clean = _all_clean(spark, folder)
    ev = events_of(clean)
    sm = samples.samples_gap_aware(clean, ev)
    return batch.summarize(batch.recordings_of(points, lines), clean, ev, sm)


def event_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Events of a run, written per type and recording, read back into one table."""
    clean = clean_points(spark, folder)
    out = run_folder(spark, "events", stamped=True)
    detect.write_events(events_of(clean), f"{out}/events")
    return stored.read_event_tables(spark, f"{out}/events")


def scenario_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and gap-aware samples per scenario type."""
    clean = clean_points(spark, folder)
    ev = events_of(clean)
    return reports.scenario_counts(ev, samples.samples_gap_aware(clean, ev))


def site_scenario_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Events per recorded hour by road site and scenario type."""
    clean = clean_points(spark, folder)
    return reports.site_scenario_rates(
        events_of(clean), track_points(spark, folder), read_table(spark, folder, "recordings"),
        read_table(spark, folder, "road_sites"),
    )


def recording_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw observations lost to each cleaning rule per recording."""
    return reports.recording_quality(track_points(spark, folder), read_table(spark, folder, "recordings"))


def arrival_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Announced recordings with replays and late announcements."""
    return reports.arrival_backlog(read_table(spark, folder, "arrivals"))


def incremental_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Stored samples after streaming every announcement through the batch job."""
    points, lines = _sources(spark, folder)
    out = run_folder(spark, "incremental")
    incremental.process_arrivals(
        spark, incremental.file_glob(f"{folder.rstrip('/')}/arrivals.parquet"), points, lines, out,
        f"{out}/_checkpoint",
    )
    return incremental.processed_samples(spark, read_table(spark, folder, "arrivals"), out)


# --------------------------------------------------------------------------- stored samples


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return stored.decode_samples(read_table(spark, folder, "stored_samples"))


def stored_sample_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Stored samples with parsed payloads and integer ids."""
    return _decoded(spark, folder)


def _named_clean(spark: SparkSession, folder: str, decoded: DataFrame) -> DataFrame:
    """Clean tracks of the vehicles that the samples name; cleaning works per vehicle."""
    named = decoded.select("recording_id", F.explode(F.array("ego_id", "leader_id", "cutter_id")).alias("Vehicle_ID"))
    raw = track_points(spark, folder).join(named.distinct(), TRACK_KEY, "left_semi")
    return materialize(clean_ops.clean_tracks(raw), "clean", TRACK_KEY)


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    decoded = _decoded(spark, folder)
    return materialize(validate.validate_stored(decoded, _named_clean(spark, folder, decoded)))


def validate_following(spark: SparkSession, folder: str) -> DataFrame:
    """Recheck of stored car-following samples."""
    dec = _decoded(spark, folder)
    clean = _named_clean(spark, folder, dec)
    res = validate.validate_stored(dec.filter(F.col("scenario_type") == "car_following"), clean)
    return res.select(*validate.RESULT_COLUMNS[:8], "check_lane_match_ratio", "check_avg_gap_m",
                      "check_avg_thw_s", "check_leader_ahead_ratio")


def validate_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Recheck of stored on-ramp merge samples."""
    dec = _decoded(spark, folder)
    clean = _named_clean(spark, folder, dec)
    res = validate.validate_stored(dec.filter(F.col("scenario_type") == "onramp_merge"), clean)
    return res.select(*validate.RESULT_COLUMNS[:8], "check_starts_on_ramp", "check_ends_in_mainline",
                      "check_lane_transition_present", "check_lateral_disp_m")


def validate_cutin(spark: SparkSession, folder: str) -> DataFrame:
    """Recheck of stored cut-in samples."""
    dec = _decoded(spark, folder)
    clean = _named_clean(spark, folder, dec)
    res = validate.validate_stored(dec.filter(F.col("scenario_type") == "lane_cutin"), clean)
    return res.select(*validate.RESULT_COLUMNS[:8], "check_cutter_changed_lane", "check_speed_drop_ms",
                      "check_cutter_ends_ahead")


def validate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored sample of a known type validated; also stored as CSV, with a text report."""
    results = _validated(spark, folder)
    validate.write_validation(results, run_folder(spark, "validation", stamped=True))
    return results.select(*validate.RESULT_COLUMNS)


def pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Validated samples passed, per type and overall."""
    return validate.pass_rates(_validated(spark, folder))


def passed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Measured gap and speed drop of passed samples."""
    return validate.passed_metrics(_validated(spark, folder))


def top_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The three most common failure messages per type."""
    return validate.top_failures(_validated(spark, folder))


def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed samples per type and reason code."""
    return validate.failure_reasons(_validated(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The validation report as numbered text lines."""
    return validate.report_lines(_validated(spark, folder))


def validate_run(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of a fresh run, rechecked as if they had been stored."""
    clean = clean_points(spark, folder)
    ev = events_of(clean)
    sm = materialize(samples.samples_gap_aware(clean, ev))
    res = validate.validate_all(sm, clean, EV)
    keyed = sm.select(*EV, *EVENT_KEY[1:], F.col("window_start_frame").alias("window_start"),
                      F.col("window_end_frame").alias("window_end"))
    return keyed.join(res, EV).select(
        *EVENT_KEY, "window_start", "window_end", "passed", "issues", *[c for c, _ in validate.CHECK_COLUMNS]
    )


# --------------------------------------------------------------------------- audit


def frame_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Stored windows without 50 frames, unsorted, or with many frame gaps."""
    return audit.frame_issues(_decoded(spark, folder))


def first_frame_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty frame-audit issues and how many remain."""
    return audit.first_frame_issues(_decoded(spark, folder))


def trajectory_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Stored samples by trajectory point count."""
    return audit.trajectory_lengths(_decoded(spark, folder))


def frame_count_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the stored ego_frame_count column."""
    return audit.frame_count_stats(read_table(spark, folder, "stored_samples"))


def frame_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Frame-id steps between consecutive stored trajectory points."""
    return audit.frame_steps(_decoded(spark, folder))


def window_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored window durations in seconds."""
    return audit.window_durations(read_table(spark, folder, "stored_samples"))


def frames_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stored windows per type and whether all have 50 points."""
    return audit.frames_by_type(_decoded(spark, folder))


# --------------------------------------------------------------------------- scenes


def _unique(spark: SparkSession, folder: str) -> DataFrame:
    return stored.unique_samples(_decoded(spark, folder))


def exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """The first three samples of each type for display."""
    return scenes.exemplars(_unique(spark, folder))


def similar_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stored samples most like each exemplar."""
    unique = _unique(spark, folder)
    return paths.similar_samples(unique, scenes.exemplars(unique))


def covering_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty stored samples that represent all."""
    return paths.covering_samples(_unique(spark, folder))


def scene_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled vehicles of each sample scene at their last position."""
    return scenes.scene_actors(_unique(spark, folder))


def scene_trails(spark: SparkSession, folder: str) -> DataFrame:
    """Thinned vehicle paths of each sample scene."""
    return scenes.scene_trails(_unique(spark, folder))


def scene_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Direction of travel at the end of each vehicle's path."""
    return scenes.scene_headings(_unique(spark, folder))


def scene_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Padded longitudinal extent of each sample scene."""
    return scenes.scene_extent(_unique(spark, folder))


def following_series(spark: SparkSession, folder: str) -> DataFrame:
    """Ego and leader speed over time for following samples."""
    return scenes.following_series(_unique(spark, folder))


def merge_series(spark: SparkSession, folder: str) -> DataFrame:
    """Ego lane over time for merge samples."""
    return scenes.merge_series(_unique(spark, folder))


def cutin_series(spark: SparkSession, folder: str) -> DataFrame:
    """Ego speed over time for cut-in samples."""
    return scenes.cutin_series(_unique(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sample durations in 20 equal bins."""
    return scenes.duration_histogram(_unique(spark, folder))


def neighbour_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Samples per neighbour count on fixed bins."""
    return scenes.neighbour_histogram(_unique(spark, folder))


def text_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw text file: lines dropped by reason and the source columns its header lacks."""
    return text.scan_report(trajectory_lines(spark, folder))
