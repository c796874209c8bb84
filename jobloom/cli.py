"""The command line: check, explain, preview or run a job document, or analyse a folder of documents."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobloom.catalogue.documents import read_catalogue
from jobloom.catalogue.graph import JobGraph
from jobloom.catalogue.validation import validate_documents
from jobloom.errors import DocumentError, JobError
from jobloom.plans.audit import run_audit
from jobloom.plans.chain import run_jobs
from jobloom.plans.incremental import run_incremental
from jobloom.plans.job import PREVIEW_ROWS, build_plan
from jobloom.plans.spec import JobSpec, load_jobs
from jobloom.sinks.writer import Sink, write
from jobloom.streaming.job import run_stream

_CATALOGUE_REPORTS = {
    "validate": validate_documents,
    "lineage": lambda catalogue: JobGraph(catalogue).lineage(),
    "usage": lambda catalogue: JobGraph(catalogue).dataset_usage(),
    "order": lambda catalogue: JobGraph(catalogue).run_order(),
    "impact": lambda catalogue: JobGraph(catalogue).source_impact(),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, 2 if the job is rejected. Spark runtime errors propagate."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("jobloom").getOrCreate()
    try:
        arguments.action(spark, arguments)
    except (JobError, AnalysisException) as error:
        print(
            f"jobloom: {error}",
            *getattr(error, "__notes__", ()),
            sep="\n",
            file=sys.stderr,
        )
        return 2
    return 0


def _check(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for job in load_jobs(spark, arguments.document, dict(arguments.set)):
        print(f"{job.name}: ok")


def _explain(spark: SparkSession, arguments: argparse.Namespace) -> None:
    build_plan(spark, _load_selected_job(spark, arguments), caller_steps=()).explain(
        "formatted"
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    def show_preview(df: DataFrame) -> DataFrame:
        df.show(PREVIEW_ROWS)
        return df

    parameters = dict(arguments.set)
    jobs_to_preview = (
        load_jobs(spark, arguments.document, parameters) if arguments.show else []
    )
    steps = {job.name: [show_preview] for job in jobs_to_preview}
    run_jobs(
        spark,
        arguments.document,
        state=arguments.state,
        steps=steps,
        parameters=parameters,
    )


def _preview(spark: SparkSession, arguments: argparse.Namespace) -> None:
    build_plan(
        spark, _load_selected_job(spark, arguments).unsalted(), caller_steps=()
    ).show(arguments.rows)


def _load_selected_job(spark: SparkSession, arguments: argparse.Namespace) -> JobSpec:
    jobs = {
        job.name: job
        for job in load_jobs(
            spark, arguments.document, dict(arguments.set), needs_output=False
        )
    }
    name = arguments.job or next(iter(jobs))
    if name not in jobs:
        raise DocumentError(f"the document has no job {name!r}, only {list(jobs)}")
    return jobs[name]


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_stream(
        spark,
        arguments.document,
        state=arguments.state,
        every=arguments.every,
        parameters=dict(arguments.set),
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    log_df = run_incremental(
        spark, arguments.document, state=arguments.state, parameters=dict(arguments.set)
    )
    log_df.orderBy("run_no", ascending=False).show(arguments.rows)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report_df = run_audit(spark, arguments.document, parameters=dict(arguments.set))
    report_df.orderBy("broken", ascending=False).show(arguments.rows)


def _catalogue(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report_df = _CATALOGUE_REPORTS[arguments.report](
        read_catalogue(spark, arguments.folder)
    )
    if arguments.output:
        write(report_df, Sink(arguments.output))
    else:
        report_df.show(arguments.rows, truncate=False)


def _parse_parameter(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("jobloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    document_options = argparse.ArgumentParser(add_help=False)
    document_options.add_argument("document", help="path of a JSON job document")
    document_options.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="fill in ${NAME}",
    )
    job_options = argparse.ArgumentParser(add_help=False, parents=[document_options])
    job_options.add_argument(
        "--job", metavar="NAME", help="which job of a list; the first by default"
    )
    display_options = argparse.ArgumentParser(add_help=False)
    display_options.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="how many rows to show"
    )

    check_parser = subparsers.add_parser(
        "check",
        parents=[document_options],
        help="find faults in a document without opening any data",
    )
    check_parser.set_defaults(action=_check)

    explain_parser = subparsers.add_parser(
        "explain",
        parents=[job_options],
        help="show Spark's plan for a job, write nothing",
    )
    explain_parser.set_defaults(action=_explain)

    run_parser = subparsers.add_parser(
        "run", parents=[document_options], help="run a job or a list of jobs"
    )
    run_parser.add_argument(
        "--state",
        help="folder in which progress is kept; give it again to resume after a stop",
    )
    run_parser.add_argument(
        "--show",
        action="store_true",
        help="show some rows of each result before it is written",
    )
    run_parser.set_defaults(action=_run)

    preview_parser = subparsers.add_parser(
        "preview",
        parents=[job_options, display_options],
        help="show rows of a job's result, write nothing",
    )
    preview_parser.set_defaults(action=_preview)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[document_options],
        help="run a job on the files that have arrived",
    )
    stream_parser.add_argument(
        "--state", required=True, help="folder in which the stream keeps its position"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a micro-batch every INTERVAL",
    )
    stream_parser.set_defaults(action=_stream)

    load_parser = subparsers.add_parser(
        "load",
        parents=[document_options, display_options],
        help="append the unseen records of new deliveries",
    )
    load_parser.add_argument(
        "--state",
        required=True,
        help="folder in which the log of loaded deliveries is kept",
    )
    load_parser.set_defaults(action=_load)

    audit_parser = subparsers.add_parser(
        "audit",
        parents=[document_options, display_options],
        help="check datasets against a document's rules",
    )
    audit_parser.set_defaults(action=_audit)

    catalogue_parser = subparsers.add_parser(
        "catalogue", parents=[display_options], help="analyse a folder of job documents"
    )
    catalogue_parser.add_argument("report", choices=_CATALOGUE_REPORTS)
    catalogue_parser.add_argument("folder")
    catalogue_parser.add_argument(
        "--output", help="write the whole report to this new Parquet folder"
    )
    catalogue_parser.set_defaults(action=_catalogue)
    return parser
