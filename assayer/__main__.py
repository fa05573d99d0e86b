"""Command line: list or run the jobs, fit a study on your own files, or score files with one."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from assayer.jobs.catalog import find_jobs
from assayer.jobs.studies import Specification, StoredStudy, fit_study
from assayer.session import build_session
from assayer.sources.delimited import write_predictions


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("assayer").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayer", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("tables_dir", help="the folder of input tables")
    run.add_argument(
        "--job", choices=find_jobs(), metavar="JOB", default="store_market_year_trend"
    )
    run.add_argument(
        "--output", help="a new folder for the result and the job's reports"
    )
    run.set_defaults(command=_run_job)

    fit = subparsers.add_parser(
        "fit", help="fit a study on your own files, and store it"
    )
    fit.add_argument(
        "specification", type=Path, help="a local TOML file that describes the study"
    )
    fit.add_argument("input", help="the labelled files")
    fit.add_argument("study_dir", help="a new folder for the model and its reports")
    fit.set_defaults(command=_fit)

    score = subparsers.add_parser("score", help="score files with a stored study")
    score.add_argument("study_dir", help="the folder that fit wrote")
    score.add_argument(
        "input", help="files in the format of the labelled ones; no label is needed"
    )
    score.add_argument("output", help="a new folder for the scored rows, as Parquet")
    score.add_argument(
        "--only", metavar="COLUMN", help="write just the key and this one, as CSV"
    )
    score.set_defaults(command=_score_study)
    return parser


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output} if accepts_output_dir else {}
    result_df = job(build_session(), options.tables_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(f"{options.output}/result")
    else:
        result_df.show(50, truncate=False)


def _fit(options: argparse.Namespace) -> None:
    specification = Specification.parse(
        options.specification.read_text(encoding="utf-8")
    )
    fit_study(build_session(), specification, options.input, options.study_dir)


def _score_study(options: argparse.Namespace) -> None:
    study = StoredStudy.load(build_session(), options.study_dir)
    scored_df = study.score(options.input)
    if options.only:
        write_predictions(
            scored_df, options.output, study.layout.result_key, options.only
        )
    else:
        scored_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
