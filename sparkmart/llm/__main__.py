"""Run one job over a corpus, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from sparkmart.llm import jobs
from sparkmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m sparkmart.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder"
    )
    args = parser.parse_args(argv)
    getattr(jobs, args.job)(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
