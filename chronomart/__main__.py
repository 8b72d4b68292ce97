"""Command line: ``python -m chronomart <job> SOURCE_DIR [--root ROOT] [--show N]``.

Jobs: ``full-build``, ``resume``, ``cube-rebuild``, ``metrics`` (build, then the monthly metrics),
``stream`` (the streamed domain history), and any profiling or analysis job by its name, for
example ``version_continuity`` or ``subpage_count_spikes``.
"""

from __future__ import annotations

import argparse

from chronomart.plans import analysis, build, profiling
from chronomart.session import build_session
from chronomart.streaming import domain_history

BUILD_JOBS = {
    "full-build": build.full_build,
    "resume": build.build_resume,
    "cube-rebuild": build.cube_rebuild,
    "metrics": build.star_schema_entry,
}


def _named_job(name: str):
    for module in (profiling, analysis):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chronomart", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--root", help="build root (default: under spark.sql.warehouse.dir)")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job in BUILD_JOBS:
        result = BUILD_JOBS[args.job](spark, args.source_dir, root=args.root)
    elif args.job == "stream":
        result = domain_history.domain_history_stream(spark, args.source_dir, root=args.root)
    else:
        result = _named_job(args.job)(spark, args.source_dir)
    result.orderBy(*result.columns[:1]).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
