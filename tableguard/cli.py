"""Command-line interface for running and listing jobs."""

import argparse
import difflib
import inspect
import os
import tempfile
from collections.abc import Sequence

from tableguard.jobs import discover_jobs
from tableguard.plans.stores import open_source
from tableguard.session import build_session
from tableguard.sources.parquet import write_table
from tableguard.sources.scratch import LOCAL_SCRATCH

# CLI options forwarded as keyword arguments to jobs that accept them.
_JOB_OPTION_NAMES = ("dest", "every")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the requested job."""
    jobs = dict(sorted(discover_jobs().items()))
    summaries = (
        f"  {name:31}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tableguard",
        description="Audit, repair and safely change related tables.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs below")
    parser.add_argument(
        "source", help="a folder of Parquet tables, or an earlier job's --dest"
    )
    parser.add_argument("--dest", help="the folder to publish changed tables in")
    parser.add_argument(
        "--every", help="keep a stream running at an interval like '30 seconds'"
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    args = parser.parse_args(argv)

    if args.job not in jobs:
        suggestions = difflib.get_close_matches(args.job, jobs, cutoff=0)
        parser.error(
            f"there is no job {args.job}; the closest are {', '.join(suggestions)}"
        )
    job = jobs[args.job]
    options = {
        name: value for name in _JOB_OPTION_NAMES if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")

    os.environ.setdefault(LOCAL_SCRATCH, tempfile.gettempdir())
    spark = build_session(f"tableguard {args.job}")
    result = job(spark, args.source, **options)
    if args.output:
        result = write_table(result, args.output)
    result.show()
    if args.dest:
        store = open_source(spark, args.dest)
        print(
            f"Version {store.version} of {store.root}: {', '.join(sorted(store.published))}"
        )
        for name, value in store.notes.items():
            print(f"{name}: {value}")
