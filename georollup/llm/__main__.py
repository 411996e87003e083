"""Run one operator over a corpus and write its result, one row for each document, as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from georollup.llm import reports
from georollup.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        reports.document_fingerprints,
        reports.quality_verdicts,
        reports.token_digests,
        reports.near_duplicates,
        reports.source_mix,
        reports.toxicity_scores,
        reports.language_predictions,
        reports.texts_without_boilerplate,
        reports.license_labels,
        reports.quality_grades,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m georollup.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "source", help="folder with documents.parquet and labels.parquet"
        )
        subparser.add_argument("result", help="new folder for the Parquet files")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("georollup")
    JOBS[args.job](spark, args.source).write.parquet(args.result)


if __name__ == "__main__":
    main()
