"""Command line: run one query over a folder of Parquet tables.

    python -m fleetlens QUERY FOLDER [--param NAME=VALUE ...] [--output PATH] [--show N]

Parameters are passed to the query as keyword arguments (as numbers where it takes numbers);
``--output`` writes the result as Parquet, otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens.operators import approx, checks, density, display, fleet, gps, maps, motion, quality, scores, search, trips
from fleetlens.plans import audit, behaviour, estimate, export, forecast, ingest, rollups, track, views, zones
from fleetlens.session import build_session
from fleetlens.streaming import jobs

QUERIES: dict[str, Callable[..., DataFrame]] = {
    f.__name__: f
    for module in (approx, checks, density, display, fleet, gps, maps, motion, quality, scores, search, trips)
    for f in vars(module).values()
    if callable(f) and getattr(f, "__wrapped__", None) is not None and f.__module__ == module.__name__
}
QUERIES.update({
    "gps_points_ingest": ingest.gps_points_ingest,
    "daily_scores_load": ingest.daily_scores_load,
    "behaviour_profiles_load": ingest.behaviour_profiles_load,
    "grid_daily_rollup": rollups.grid_daily_rollup,
    "daily_points_rollup": rollups.daily_points_rollup,
    "latest_position_rollup": rollups.latest_position_rollup,
    "hotspot_summary_refresh": rollups.hotspot_summary_refresh,
    "alert_points_rollup": rollups.alert_points_rollup,
    "behaviour_profile_build": behaviour.behaviour_profile_build,
    "track_build": track.track_build,
    "shared_device_ids": track.shared_device_ids,
    "score_alert_audit": audit.score_alert_audit,
    "alert_forecast": forecast.alert_forecast,
    "alert_zones": zones.alert_zones,
    "day_score_estimate": estimate.day_score_estimate,
    "normalized_export": export.normalized_export,
    "device_summary": views.device_summary,
    "driver_score": views.driver_score,
    "device_full_analysis": views.device_full_analysis,
    "stream_gps_ingest": jobs.stream_gps_ingest,
    "stream_hotspot_refresh": jobs.stream_hotspot_refresh,
    "stream_trips": jobs.stream_trips,
    "stream_hourly_alerts": jobs.stream_hourly_alerts,
    "stream_decelerations": jobs.stream_decelerations,
})


def _arguments(query: Callable[..., DataFrame], params: dict[str, str]) -> dict[str, object]:
    """``params`` as the query takes them: numbers where it declares numbers, else text."""
    declared = inspect.signature(query).parameters
    kinds = {name: str(declared[name].annotation) if name in declared else "" for name in params}
    return {
        name: text if "str" in kinds[name] or not kinds[name] else float(text) if "float" in kinds[name] else int(text)
        for name, text in params.items()
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens", description="Run one fleetlens query.")
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("folder", help="folder holding gps_points, driver_daily_scores, device_behaviour_profile")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    result = QUERIES[args.query](spark, args.folder, **_arguments(QUERIES[args.query], params))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
