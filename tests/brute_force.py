"""Brute-force reference implementations that process one station, window and day at a time."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial import polynomial

from tests.compare import to_pandas

MINUTE, HOUR, DAY = (pd.Timedelta(1, unit) for unit in ("min", "h", "D"))
LIVE_DELAY = pd.Timedelta(seconds=62)
COMPONENT_COLUMNS = ["sq", "sc", "dist", "dlat"]
ANCHOR_U = 2 * (60 * np.arange(24) + 30) / 1439 - 1
BAND_CENTRES = {
    **{f"daily_{k}": k / 1440 for k in range(1, 13)},
    "monthly": 1 / 43200,
    "annual": 1 / 525600,
}


def minute_of_day(timestamps) -> np.ndarray:
    timestamps = pd.DatetimeIndex(timestamps)
    return np.asarray(60 * timestamps.hour + timestamps.minute)


def hampel(x: np.ndarray, width: int = 9, sigmas: float = 6) -> pd.DataFrame:
    median, mad = np.full((2, len(x)), np.nan)
    if len(x) > 2 * width:
        windows = sliding_window_view(x, 2 * width + 1)
        median[width:-width] = np.median(windows, axis=1)
        mad[width:-width] = np.median(
            np.abs(windows - median[width:-width, None]), axis=1
        )
    threshold = np.where(mad > 0, sigmas * 1.4826 * mad, np.nan)
    flagged = np.abs(x - median) > threshold
    spike = flagged & ~np.roll(flagged, 1) & ~np.roll(flagged, -1)
    return pd.DataFrame(
        {
            "local_median": median,
            "threshold": threshold,
            "flagged": flagged,
            "spike": spike,
        }
    )


def clean_minutes(
    samples: pd.DataFrame, h0: float, mode: str = "median", **hampel_options
) -> pd.Series:
    """Despike samples and return mean H per minute. Samples must be sorted by time and value."""
    hampel_df = hampel(samples["x"].to_numpy(), **hampel_options)
    replacement = {
        "median": hampel_df["local_median"],
        "blank": np.nan,
        "off": samples["x"],
    }[mode]
    x = pd.Series(np.where(hampel_df["spike"], replacement, samples["x"]))
    by_minute = x.groupby(pd.DatetimeIndex(samples["ts"]).floor("min"))
    return (h0 + by_minute.mean()).where(by_minute.count() >= 20)


def filter_complete_days(minutes: pd.Series) -> dict[pd.Timestamp, pd.Series]:
    valid = minutes.dropna()
    return {
        day: h for day, h in valid.groupby(valid.index.floor("D")) if len(h) >= 1200
    }


def select_quiet_days(days: dict[pd.Timestamp, pd.Series]) -> list[pd.Timestamp]:
    ranked = sorted(
        days, key=lambda day: (round(np.abs(np.diff(days[day])).mean(), 9), day)
    )
    months = {day.to_period("M") for day in days}
    return sorted(
        day
        for month in months
        for day in [d for d in ranked if d.to_period("M") == month][:5]
    )


def profile(h: pd.Series) -> pd.Series:
    return (h - h.median()).groupby(h.index.hour).median().reindex(range(24))


def compute_anchors(days: list[pd.Series]) -> np.ndarray:
    medians = pd.concat(map(profile, days), axis=1).median(axis=1)
    return medians.interpolate(limit_direction="both").to_numpy()


def spline(anchors: np.ndarray) -> np.ndarray:
    """Evaluate a periodic cubic spline at each minute by solving for its second derivatives."""
    neighbours = np.roll(np.eye(24), 1, axis=1) + np.roll(np.eye(24), -1, axis=1)
    curvature = np.linalg.solve(
        neighbours + 4 * np.eye(24), neighbours @ anchors - 2 * anchors
    )
    left, offset = np.divmod((np.arange(1440) - 30) % 1440, 60)
    right, u = (left + 1) % 24, offset / 60
    v = 1 - u
    linear_term = v * anchors[left] + u * anchors[right]
    return linear_term + (v**3 - v) * curvature[left] + (u**3 - u) * curvature[right]


def rank_candidate_models(anchors: np.ndarray) -> pd.DataFrame:
    curves = {"spline": spline(anchors)}
    for family in ("poly", "cheb"):
        for degree in range(3, 9):
            coeffs = polynomial.polyfit(ANCHOR_U, anchors, degree)
            curves[f"{family}_{degree}"] = polynomial.polyval(
                np.linspace(-1, 1, 1440), coeffs
            )
    df = pd.DataFrame({"model": list(curves), "curve": list(curves.values())})
    df["rmse"] = [
        np.sqrt(np.mean((curve[30::60] - anchors) ** 2)) for curve in df["curve"]
    ]
    df["roughness"] = [np.mean(np.diff(curve, 2) ** 2) for curve in df["curve"]]
    df["score"] = df["rmse"] + 0.001 * df["roughness"]
    return df.assign(rank=df["score"].round(12).rank(method="first")).sort_values(
        "rank"
    )


@dataclass
class Curve:
    values: np.ndarray | None
    run_id: int | None = None
    months: int | None = None
    n_quiet: int | None = None
    anchors: np.ndarray | None = None
    model: str | None = None


def build_curve(days: dict[pd.Timestamp, pd.Series], target_day: pd.Timestamp) -> Curve:
    for months in range(1, 7):
        start_day = target_day - pd.DateOffset(months=months)
        quiet_days = [
            days[d]
            for d in select_quiet_days(
                {d: h for d, h in days.items() if start_day <= d <= target_day}
            )
        ]
        if len(quiet_days) >= 3:
            anchors = compute_anchors(quiet_days)
            best = rank_candidate_models(anchors).iloc[0]
            baseline = np.median([h.median() for h in quiet_days])
            return Curve(
                baseline + best["curve"],
                None,
                months,
                len(quiet_days),
                anchors,
                best["model"],
            )
    return Curve(None)


def compute_k_index(minutes: pd.Series, curve: Curve, limits: np.ndarray) -> dict:
    result = {
        "stored_run_id": curve.run_id,
        "n_valid_h": 0,
        "range_h": None,
        "k_est": None,
    }
    if curve.values is None or minutes.empty:
        return {"status": "no_sr" if curve.values is None else "empty_window", **result}
    residuals = (minutes - curve.values[minute_of_day(minutes.index)]).dropna()
    result["n_valid_h"] = len(residuals)
    if len(residuals) < 120:
        return {"status": "warming_up", **result}
    range_h = residuals.max() - residuals.min()
    k = int((np.round(limits, 6) <= round(range_h, 6)).sum())
    return {"status": "ok", **result, "range_h": range_h, "k_est": k}


def filled(observed: pd.Series) -> pd.Series:
    return observed.asfreq("min").interpolate(limit=120).dropna()


def band_masks(n: int) -> dict[str, np.ndarray]:
    frequency = np.abs(np.fft.fftfreq(n))
    masks = {
        band: np.abs(frequency - c) < 0.046831 * c / 2
        for band, c in BAND_CENTRES.items()
    }
    masks["secular"] = frequency <= 1 / 1576800
    return {**masks, "rest": ~np.any(list(masks.values()), axis=0)}


def decompose(observed: pd.Series, latitude: float) -> pd.DataFrame:
    series = filled(observed)
    spectrum = np.fft.fft(series)
    masks = band_masks(len(series))
    sq = np.fft.ifft(spectrum * ~(masks["secular"] | masks["rest"])).real
    sc = np.fft.ifft(spectrum * masks["secular"]).real
    dist = series - sq - sc
    return pd.DataFrame(
        {"sq": sq, "sc": sc, "dist": dist, "dlat": dist / np.cos(np.radians(latitude))}
    )


class ReferenceStation:
    def __init__(self, network: ReferenceNetwork, code: str) -> None:
        self.network, self.code = network, code
        self.settings = network["stations"].set_index("station").loc[code]
        archive, samples = (
            self.rows(name) for name in ("archive_minutes", "variometer")
        )
        archive = archive[archive["ts"] < self.settings.cutover].dropna(subset="h")
        self.archived = archive.groupby(archive["ts"].dt.floor("min"))["h"].mean()
        live = samples[samples["ts"] >= self.settings.cutover].dropna(subset="x")
        self.live = live.sort_values(["ts", "x"])
        self.minutes = self.stitch(self.live)
        self.days = filter_complete_days(self.minutes)
        self.built_curve = cache(lambda day: build_curve(self.days, day))

    def rows(self, table_name: str) -> pd.DataFrame:
        return self.network[table_name].loc[lambda df: df["station"] == self.code]

    def stitch(self, live: pd.DataFrame, **despike_options) -> pd.Series:
        minutes = clean_minutes(live, self.settings.h0, **despike_options)
        return pd.concat([self.archived, minutes]) if len(minutes) else self.archived

    def window(
        self, window_end: pd.Timestamp, live: pd.DataFrame, **despike_options
    ) -> pd.Series:
        window_start = window_end - 179 * MINUTE
        samples = live[
            live["ts"].between(window_start, window_end + MINUTE, inclusive="left")
        ]
        return self.stitch(samples, **despike_options)[window_start:window_end]

    @cache
    def stored_curve(self, day: pd.Timestamp) -> Curve | None:
        runs = self.rows("sr_runs").query("run_source == 'mixto'")
        run_ids = runs["run_id"][runs["run_time"].dt.floor("D") == day]
        if run_ids.empty:
            return None
        points = self.network["sr_curves"].loc[lambda df: df["run_id"] == run_ids.max()]
        values = points.set_index("minute_of_day")["sr_h"].reindex(range(1440))
        values = values.interpolate(limit_direction="both").to_numpy()
        return Curve(None if points.empty else values, run_ids.max())

    def closes(self, freq: str) -> pd.DatetimeIndex:
        start = self.minutes.index[0].floor("h" if freq == "h" else "D")
        return pd.date_range(start, self.minutes.index[-1], freq=freq)

    def k(
        self, window_end: pd.Timestamp, force: bool = False, **despike_options
    ) -> dict:
        day = window_end.floor("D")
        curve = (None if force else self.stored_curve(day)) or self.built_curve(day)
        result = compute_k_index(
            self.window(window_end, self.live, **despike_options),
            curve,
            self.settings.k_limits,
        )
        return {"station": self.code, "time_calc": window_end, **result}

    def live_k(self) -> list[dict]:
        rows = []
        curve_cache = {}
        last_ts = self.rows("variometer")["ts"].max()
        first_hour = self.settings.cutover.ceil("h")
        for window_end in (
            [] if pd.isna(last_ts) else pd.date_range(first_hour, last_ts, freq="h")
        ):
            day = window_end.floor("D")
            received = self.live[self.live["received_at"] < window_end + LIVE_DELAY]
            curve = self.stored_curve(day) or curve_cache.get(day)
            if curve is None:
                curve = build_curve(filter_complete_days(self.stitch(received)), day)
                curve_cache[day] = None if curve.values is None else curve
            result = compute_k_index(
                self.window(window_end, received), curve, self.settings.k_limits
            )
            if result.pop("status") == "ok":
                rows.append({"station": self.code, "time_calc": window_end, **result})
        return rows


class ReferenceNetwork:
    def __init__(self, folder: str) -> None:
        self.folder = folder

    @cache
    def __getitem__(self, table_name: str) -> pd.DataFrame:
        return to_pandas(pq.read_table(f"{self.folder}/{table_name}.parquet"))

    @cached_property
    def stations(self) -> list[ReferenceStation]:
        codes = {*self["archive_minutes"]["station"], *self["variometer"]["station"]}
        candidates = (
            ReferenceStation(self, code)
            for code in sorted(codes & set(self["stations"]["station"]))
        )
        return [station for station in candidates if len(station.minutes)]

    @cached_property
    def latitudes(self) -> pd.Series:
        return self["stations"].set_index("station")["mag_lat_deg"]

    @cached_property
    def models(self) -> pd.DataFrame:
        files = self["model_files"].assign(
            name=lambda df: df["file_path"].str.split("/").str[-1]
        )
        files = files[files["name"].str.fullmatch(r"coef_SQ_poly1_.*\.json")]
        rows = []
        latest_files = (
            files.sort_values(["name", "file_path"]).groupby("station").tail(1)
        )
        for file in latest_files.itertuples():
            try:
                coef = json.loads(file.file_text)["coef"]
                rows.append((file.station, float(coef["a0"]), float(coef["a1"])))
            except (ValueError, KeyError, TypeError):
                continue
        return pd.DataFrame(rows, columns=["station", "a0", "a1"])

    def built_curves(self) -> list[tuple[str, pd.Timestamp, Curve]]:
        curves = [
            (s.code, day, s.built_curve(day))
            for s in self.stations
            for day in s.closes("D")
        ]
        return [entry for entry in curves if entry[2].values is not None]

    def minute_residuals(
        self, predicate: str, models: pd.DataFrame | None = None
    ) -> pd.Series:
        df = self["variometer"].dropna(subset=["ts", "x"]).merge(self["stations"])
        df = df.merge(self.models if models is None else models)
        df["deadline"] = df["ts"].dt.floor("min") + LIVE_DELAY
        df = df.query(predicate)
        residuals = df["h0"] + df["x"] - (df["a0"] + df["a1"] * minute_of_day(df["ts"]))
        return residuals.groupby([df["station"], df["ts"].dt.floor("min")]).mean()

    def merged(self, residuals: pd.Series) -> pd.DataFrame:
        target_df = self["disturbance_store"].set_index(["station", "ts"])
        df = target_df.reindex(target_df.index.union(residuals.index))
        df.loc[residuals.index, "e_avg"] = residuals
        in_target = df.index.isin(target_df.index)
        in_source = df.index.isin(residuals.index)
        action = np.select([~in_source, in_target], ["kept", "updated"], "inserted")
        return df.assign(action=action).reset_index()

    def decomposed(self, df: pd.DataFrame, recent: int | None = None) -> pd.DataFrame:
        df = df.sort_values(["station", "ts"]).assign(updated=False)
        for code, group in df.groupby("station"):
            observed = group.set_index("ts")["e_avg"].dropna()
            if code in self.latitudes and len(observed) >= 1440:
                components = decompose(
                    observed.tail(recent or len(observed)), self.latitudes[code]
                )
                update_mask = group["ts"].isin(components.index)
                if recent:
                    update_mask &= group["sq"].isna() | (
                        group["ts"] >= group["ts"].max() - 2 * HOUR
                    )
                df.loc[group.index[update_mask], COMPONENT_COLUMNS] = components.loc[
                    group["ts"][update_mask]
                ].to_numpy()
                df.loc[group.index[update_mask], "updated"] = True
        return df
