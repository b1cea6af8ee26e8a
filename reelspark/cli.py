"""Entry point for running registered jobs from the command line or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from reelspark.plans.registry import JOBS
from reelspark.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelspark", description="Movie analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "data_dir", help="folder that holds the inputs as <name>.parquet"
    )
    run_parser.add_argument("--root", help="folder for the tables that the job stores")
    run_parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = (
            f"{name:31}{job.__doc__.splitlines()[0]}\n" for name, job in JOBS.items()
        )
        print("".join(summaries), end="")
        return

    job = JOBS[args.job]
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores no tables and takes no --root")
    job_kwargs = {"root": args.root} if args.root else {}
    result = job(build_session(f"reelspark {args.job}"), args.data_dir, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
