"""Explicit schemas for the input and product tables. Readers never use schema inference."""

STATIONS = """
    station string, station_name string, h0 double, d0_min double, z0 double,
    mag_lat_deg double, k_limits array<double>, cutover timestamp
"""

# x, y and z are deviations of H, D and Z from their baselines, not geographic components.
VARIOMETER = (
    "station string, ts timestamp, x double, y double, z double, received_at timestamp"
)

SCALAR_READINGS = "station string, ts timestamp, f double, received_at timestamp"

ARCHIVE_MINUTES = "station string, ts timestamp, x double, y double, h double"

IAGA_FILES = "file_path string, landed_at timestamp, file_text string"

BASELINE_FILES = "file_path string, station string, file_year int, file_text string"

MODEL_FILES = "file_path string, station string, file_text string"

FEED_PAYLOADS = """
    payload_id bigint, feed string, fetched_at timestamp, http_status int, page_month date,
    body string
"""

DISTURBANCE_STORE = """
    station string, ts timestamp, e_avg double, sq double, sc double, dist double, dlat double
"""

K_STORE = """
    station string, time_calc timestamp, window_start timestamp, window_end timestamp,
    range_h double, range_d double, range_used double, component_used string,
    k_est int, qc_flag int, n_valid_h int, n_valid_d int, sr_start timestamp, sr_end timestamp,
    quiet_days_used int, sr_run_id bigint, sr_months_used int, created_at timestamp
"""

SR_RUNS = """
    run_id bigint, station string, run_time timestamp, sr_start timestamp, sr_end timestamp,
    quiet_days_used int, sr_months_used int, run_source string, notes string
"""

SR_CURVES = "run_id bigint, minute_of_day int, sr_h double"

TABLE_SCHEMAS = {
    "stations": STATIONS,
    "variometer": VARIOMETER,
    "scalar_readings": SCALAR_READINGS,
    "archive_minutes": ARCHIVE_MINUTES,
    "iaga_files": IAGA_FILES,
    "baseline_files": BASELINE_FILES,
    "model_files": MODEL_FILES,
    "feed_payloads": FEED_PAYLOADS,
    "disturbance_store": DISTURBANCE_STORE,
    "k_store": K_STORE,
    "sr_runs": SR_RUNS,
    "sr_curves": SR_CURVES,
}
