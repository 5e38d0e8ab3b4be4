"""Command line: run a job over a data folder, or start the streaming jobs.

    python -m fleetscope jobs
    python -m fleetscope run health_ranking --data /data/monitor --show 20
    python -m fleetscope run summary_report --data /data/monitor --out /data/reports/summary
    python -m fleetscope monitor --source s3a://bucket/raw_logs/ --root s3a://bucket/monitor/
    python -m fleetscope run monitored_dashboard --data s3a://bucket/monitor/
    python -m fleetscope land --source s3a://bucket/raw_logs/ --root s3a://bucket/landed/
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetscope.config import DEFAULT_LIMITS
from fleetscope.plans import jobs
from fleetscope.session import build_session


def job_names() -> list[str]:
    """Every public job of (spark, data_dir) in `fleetscope.plans.jobs`."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and name not in {
            "history", "telemetry", "telemetry_files", "known_nodes", "live_history",
            "new_history_rows", "files_history_rows",
        }:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetscope", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--out", help="also write the result here as Parquet")
    for name in ("monitor", "land"):
        s = sub.add_parser(name, help=f"start the {name} stream over uploaded JSON files")
        s.add_argument("--source", required=True, help="prefix the upload files land in")
        s.add_argument("--root", required=True, help="folder for the stream's tables and checkpoints")
        s.add_argument("--once", action="store_true", help="process the files available now, then stop")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0
    spark = build_session(master=args.master)
    if args.command == "run":
        if args.job not in job_names():
            parser.error(f"unknown job {args.job!r}; see `python -m fleetscope jobs`")
        df = getattr(jobs, args.job)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        if args.show:
            df.show(args.show, truncate=False)
        return 0

    from fleetscope.sources.files import raw_file_listing
    from fleetscope.streaming import landing, monitor

    listing = raw_file_listing(spark, args.source, stream=True, max_files=DEFAULT_LIMITS.max_files_per_trigger)
    root = args.root.rstrip("/")
    if args.command == "monitor":
        paths = monitor.MonitorPaths.under(root)
        if args.once:
            monitor.monitor_available(listing, paths)
        else:
            monitor.start_monitor(listing, paths).awaitTermination()
    else:
        paths = landing.LandingPaths(f"{root}/telemetry", f"{root}/quarantine", f"{root}/checkpoints/landing")
        for q in landing.start_landing(listing, paths, available_now=args.once):
            q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
