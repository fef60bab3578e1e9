"""Build, maintain, check and describe warehouse tables on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sparkmart.catalog.listings import column_listing
from sparkmart.catalog.live import read_live_catalog
from sparkmart.errors import ConfigurationError, SparkmartError
from sparkmart.operators.relations import create_schema
from sparkmart.plans import Job, all_jobs
from sparkmart.plans.database_export import export_catalog
from sparkmart.plans.warehouse import warehouse_build
from sparkmart.session import JDBC_URL, build_session
from sparkmart.sources.databases import Database


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sparkmart").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SparkmartError, AnalysisException) as error:
        raise SystemExit(f"sparkmart: {error}") from error


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    options = {
        name: getattr(arguments, name) for name in _get_job_options(arguments.job)
    }
    spark = _create_session(
        arguments, lasting=bool(options.get("target") or options.get("schema"))
    )
    _write_or_show(arguments.job(spark, arguments.input, **options), arguments)


def _build_warehouse(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments, lasting=True)
    create_schema(spark, arguments.schema, arguments.location)
    mart = warehouse_build(spark, arguments.input, arguments.schema)
    print(f"{arguments.schema} is up to date; its mart has {mart.count()} rows")
    checks = spark.table(f"{arguments.schema}.check_results")
    checks.orderBy("check_name").show(truncate=False)
    if arguments.strict and (n_not_passed := checks.where("outcome != 'pass'").count()):
        raise SystemExit(f"sparkmart: {n_not_passed} checks did not pass")


def _describe_schema(arguments: argparse.Namespace) -> None:
    catalog = read_live_catalog(
        _create_session(arguments, lasting=True), [arguments.schema]
    )
    _write_or_show(
        column_listing(catalog).orderBy("table_name", "column_index"), arguments
    )


def _export_catalog(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments, lasting=False)
    url = spark.conf.get(JDBC_URL, None)
    if not url:
        raise ConfigurationError(
            f"set {JDBC_URL} to the database whose catalog is wanted"
        )
    export_catalog(Database(spark, url), arguments.schema, arguments.output)


def _create_session(arguments: argparse.Namespace, *, lasting: bool) -> SparkSession:
    """Create a session. If `lasting`, default to the Hive catalog so tables persist across runs."""
    catalog_conf = {"spark.sql.catalogImplementation": "hive"} if lasting else {}
    return build_session({**catalog_conf, **dict(arguments.conf)})


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=40)


def _get_job_options(job: Job) -> dict[str, object]:
    """Return the job's parameters after the session and the input folder, with their defaults."""
    _, _, *options = inspect.signature(job).parameters.values()
    return {option.name: option.default for option in options}


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    conf_parser, input_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    conf_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    input_parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="holds the input tables"
    )
    output_parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="sparkmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run one job")
    jobs = run.add_subparsers(
        required=True, metavar="JOB", help="a name that `jobs` lists"
    )
    for name, job in all_jobs().items():
        _add_job_arguments(
            jobs.add_parser(name, parents=[input_parser, output_parser, conf_parser]),
            job,
        )

    build = commands.add_parser(
        "build", parents=[input_parser, conf_parser], help="update a warehouse"
    )
    build.add_argument(
        "--schema", required=True, help="the schema that holds the warehouse"
    )
    build.add_argument(
        "--location", metavar="FOLDER", help="where a new schema keeps its files"
    )
    build.add_argument(
        "--strict", action="store_true", help="fail unless all checks pass"
    )
    build.set_defaults(command=_build_warehouse)

    describe = commands.add_parser(
        "describe",
        parents=[output_parser, conf_parser],
        help="list the columns of a schema's relations",
    )
    describe.add_argument("--schema", required=True)
    describe.set_defaults(command=_describe_schema)

    export = commands.add_parser(
        "export-catalog",
        parents=[conf_parser],
        help="copy a database's catalog to input tables",
    )
    export.add_argument(
        "--schema", required=True, help="the schema of its system views"
    )
    export.add_argument(
        "--output", required=True, metavar="FOLDER", help="gets the six tables"
    )
    export.set_defaults(command=_export_catalog)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.description = inspect.getdoc(job)
    parser.set_defaults(command=_run_job, job=job)
    for name, default in _get_job_options(job).items():
        flag = f"--{name.replace('_', '-')}"
        if default is None:
            parser.add_argument(flag)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"({default})"
            )
