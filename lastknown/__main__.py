"""Run a ready-made job from the command line."""

import argparse
import logging
from collections.abc import Sequence

from lastknown.plans import get_all_jobs
from lastknown.session import create_session_builder


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(prog="lastknown", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and what they do")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument(
        "data_dir", help="the folder with one <table>.parquet per table"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "".join(
                f"{name:30} {job.__doc__.splitlines()[0]}\n"
                for name, job in jobs.items()
            ),
            end="",
        )
        return
    logging.basicConfig()
    logging.getLogger("lastknown").setLevel(logging.INFO)
    result_df = jobs[args.job](create_session_builder().getOrCreate(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
