"""Build, check and certify SaaS metrics. Exits with 1 when a check, gate or audit fails."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyseal.certification.certificates import GATE_NAMES, with_verdicts
from tallyseal.evidence.folder import EvidenceFolder, IncompleteEvidence
from tallyseal.evidence.manifests import MANIFEST
from tallyseal.evidence.reports import alerts, format_alert_lines
from tallyseal.feeds.loader import check_csv_folder, load_feeds, read_registry
from tallyseal.functions.periods import GRAINS
from tallyseal.metrics.definitions import Catalog, DefinitionError
from tallyseal.metrics.evaluate import metric_series
from tallyseal.metrics.project import MetricProject
from tallyseal.metrics.saas import inject_refund_bug
from tallyseal.plans.build import build, check_warehouse, describe_failed_checks
from tallyseal.plans.by_period import certify_periods
from tallyseal.plans.certify import (
    certify_csv_folder,
    certify_warehouse,
    explain_certificates,
)
from tallyseal.plans.daily import STAGES, DailyRun, StageNotReady
from tallyseal.quality.regression import load_model_tests, no_inputs, run_model_tests
from tallyseal.quality.screening import ScreenedInputs, screen_inputs
from tallyseal.quality.tieout import tie_out_facts
from tallyseal.queries import discover_queries
from tallyseal.session import start_session
from tallyseal.settings import (
    DEFAULT_LIMITS,
    DEFAULT_PERIOD,
    GateLimits,
    ReportingPeriod,
)
from tallyseal.sources.scratch import cached
from tallyseal.sources.tables import TableFolder, TableProvider
from tallyseal.streaming.load_checks import LoadChecksStream
from tallyseal.streaming.revenue import NetRevenueStream
from tallyseal.streaming.usage import (
    ActiveUsersStream,
    DeduplicatedEventsStream,
    SessionsStream,
    UsageFactStream,
)
from tallyseal.warehouse.clustering import publish_clustered
from tallyseal.warehouse.incremental import (
    IncrementalRevenueFact,
    IncrementalUsageFact,
    IncrementalUserDimension,
)
from tallyseal.warehouse.models import Models, StoredWarehouse

PASSED, FAILED, MISUSED = 0, 1, 2

_PAGE_ROWS = 1000

_STREAMS = {
    "usage-fact": UsageFactStream,
    "active-users": ActiveUsersStream,
    "events": DeduplicatedEventsStream,
    "sessions": SessionsStream,
    "net-mrr": NetRevenueStream,
}

_DATE = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "metric": {"help": "name of a metric"},
    "name": {"help": "name of a ready-made query"},
    "tests": {"help": "TOML file that declares tests of models"},
    "job": {"choices": _STREAMS},
    "--csv": {"required": True, "help": "folder of headed CSV files"},
    "--inputs": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--screened": {
        "action": "store_true",
        "help": "the inputs are the output of 'screen'; use the rows that it kept",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--project": {
        "help": "folder that declares models, checks, metrics and a registry of your own"
    },
    "--only": {"metavar": "NAME", "help": "run only the check or test of this name"},
    "--over": {
        "metavar": "INPUTS",
        "help": "folder of the inputs that a test does not give; else they are empty",
    },
    "--registry": {
        "help": "the metric registry, as a CSV or Parquet file; by default the project's"
    },
    "--by-period": {
        "action": "store_true",
        "help": "reconcile every period instead of the totals",
    },
    "--evidence": {
        "required": True,
        "help": "folder of the certificates, scorecard and manifest",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--save-to": {"help": "folder in which to store the result instead of showing it"},
    "--inbox": {
        "required": True,
        "help": "folder in which Parquet files arrive, under the name of their feed",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 hour'; by default stop once caught up"
    },
    "--first-day": {**_DATE, "help": "first day of the reporting calendar"},
    "--last-day": {**_DATE, "help": "last day of the reporting calendar"},
    "--as-of": {**_DATE, "help": "day from which freshness is measured"},
    "--period": {
        "type": date.fromisoformat,
        "nargs": 3,
        "metavar": ("FIRST_DAY", "LAST_DAY", "AS_OF"),
    },
    "--max-lag-days": {
        "type": int,
        "default": DEFAULT_LIMITS.daily_lag_days,
        "help": "allowed lag of daily usage",
    },
    "--tolerance": {
        "type": float,
        "default": DEFAULT_LIMITS.tolerance,
        "help": "allowed relative gap between totals",
    },
    "--forget-refunds": {
        "action": "store_true",
        "help": "plant the refund bug, to see reconciliation catch it",
    },
    "--grain": {"choices": GRAINS, "help": "by default the metric's own"},
    "--stage": {"choices": STAGES, "help": "run only this stage"},
}
_PERIOD_OPTIONS = ("--first-day", "--last-day", "--as-of")
_METRICS = ("--project", "--registry")
_LIMIT_OPTIONS = ("--max-lag-days", "--tolerance")

Handler = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Start a Spark session if ``spark`` is not provided."""
    parser = ArgumentParser(prog="tallyseal", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        return args.handler(spark or start_session(), args) or PASSED
    except (
        DefinitionError,
        StageNotReady,
        IncompleteEvidence,
        FileNotFoundError,
    ) as error:
        return _report_error(str(error), MISUSED)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _report_error(error.getMessage(), MISUSED)


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_command("load", "--csv", "--output")
def _load(spark: SparkSession, args: Namespace) -> int:
    """Load CSV files into input tables and quarantine malformed lines."""
    tables = load_feeds(spark, args.csv, args.output)
    _show(tables["load_report"].orderBy("feed", "file_name"))
    return _report_file_problems(tables)


@_command("check-csv", "--csv", "--save-to")
def _check_csv(spark: SparkSession, args: Namespace) -> int:
    """List CSV columns that are missing, unexpected, duplicated, out of order or malformed."""
    invalid_df = (
        check_csv_folder(spark, args.csv)
        .filter("status != 'ok' OR bad_values > 0")
        .orderBy("path", "column_name")
    )
    return _fail_if_not_empty(
        invalid_df,
        f"{args.csv} does not have the declared columns",
        _get_output_writer(args, "csv_columns"),
    )


@_command("screen", "--inputs", "--output", *_PERIOD_OPTIONS)
def _screen(spark: SparkSession, args: Namespace) -> None:
    """Split the inputs into valid and quarantined rows."""
    screen_inputs(spark, TableFolder(spark, args.inputs), args.output, _period(args))


@_command(
    "build",
    "--inputs",
    "--screened",
    "--warehouse",
    "--project",
    *_PERIOD_OPTIONS,
    "--max-lag-days",
)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema, the golden values and the freshness table."""
    project = _project(args)
    build_args = (
        _period(args),
        GateLimits(daily_lag_days=args.max_lag_days),
        project.golden,
        project.models,
    )
    _show(
        build(spark, _inputs(spark, args), args.warehouse, *build_args)[
            "cert_freshness"
        ]
    )


@_command("test", "--inputs", "--screened", "--warehouse", "--project", "--only")
def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the data checks on the inputs and the warehouse, and store the rows that violate each query check."""
    project = _project(args)
    report = check_warehouse(
        spark,
        _inputs(spark, args),
        args.warehouse,
        _select_checks(project.checks, args),
        project.models,
    )
    _show(report)
    return _report_errors(describe_failed_checks(report))


@_command(
    "test-models", "tests", "--over", "--project", "--period", "--output", "--only"
)
def _test_models(spark: SparkSession, args: Namespace) -> int:
    """Test models or model changes against expected rows, without modifying existing tables."""
    project = _project(args)
    inputs = TableFolder(spark, args.over) if args.over else no_inputs(spark)
    period = ReportingPeriod(*args.period) if args.period else DEFAULT_PERIOD
    current_models = Models(
        spark, inputs, period, project.limits(), project.golden, project.models
    )
    diffs = run_model_tests(
        current_models, _select_checks(load_model_tests(args.tests), args), args.output
    )
    exit_codes = [
        _fail_if_not_empty(rows, f"{name} failed: its rows differ", _show)
        for name, rows in diffs.items()
    ]
    print(f"{exit_codes.count(PASSED)} of {len(exit_codes)} tests passed")
    return max(exit_codes, default=PASSED)


@_command("tieout", "--inputs", "--screened", "--warehouse", "--save-to")
def _tieout(spark: SparkSession, args: Namespace) -> int:
    """List the periods in which the fact tables do not match the inputs."""
    tieout_df = tie_out_facts(_inputs(spark, args), TableFolder(spark, args.warehouse))
    failed_df = tieout_df.filter("status = 'FAIL'").orderBy("fact_name", "period_start")
    return _fail_if_not_empty(
        failed_df,
        f"the facts in {args.warehouse} do not match the inputs",
        _get_output_writer(args, "tieout"),
    )


@_command(
    "certify",
    "--warehouse",
    *_METRICS,
    "--evidence",
    "--as-of",
    *_LIMIT_OPTIONS,
    "--by-period",
    "--forget-refunds",
)
def _certify(spark: SparkSession, args: Namespace) -> int:
    """Evaluate the gates for the registered metrics and write the evidence."""
    warehouse = _warehouse(spark, args)
    evidence = EvidenceFolder(spark, args.evidence)
    certify = certify_periods if args.by_period else certify_warehouse
    return _report_certification(
        certify(
            warehouse,
            _registry(spark, args),
            evidence,
            args.as_of,
            _catalog(args),
            _limits(args),
        )
    )


@_command(
    "certify-csv",
    "--csv",
    *_METRICS,
    "--output",
    *_PERIOD_OPTIONS,
    *_LIMIT_OPTIONS,
    "--forget-refunds",
)
def _certify_csv(spark: SparkSession, args: Namespace) -> int:
    """Run end-to-end certification from CSV files."""
    project = _project(args)
    certify_args = (
        _period(args),
        _catalog(args),
        _limits(args),
        project.golden,
        project.models,
    )
    certificates = certify_csv_folder(
        spark, args.csv, _registry(spark, args), args.output, *certify_args
    )
    return max(
        _report_file_problems(TableFolder(spark, f"{args.output}/inputs")),
        _report_certification(certificates),
    )


@_command("explain", "metric", "--warehouse", "--evidence")
def _explain(spark: SparkSession, args: Namespace) -> int:
    """Show the likely cause of a certificate's variance."""
    warehouse = TableFolder(spark, args.warehouse)
    evidence = EvidenceFolder(spark, args.evidence)
    diagnosis = explain_certificates(warehouse, evidence, args.metric).first()
    if diagnosis is None:
        return _report_error(f"{args.evidence} holds no certificate of {args.metric}")
    print(
        f"cause: {diagnosis.cause}\nconfidence: {diagnosis.confidence}\n{diagnosis.explanation}"
    )
    return PASSED


@_command("pack", "--evidence")
def _pack(spark: SparkSession, args: Namespace) -> None:
    """Seal a folder by writing a checksum manifest of its files."""
    EvidenceFolder(spark, args.evidence).pack()


@_command("verify", "--evidence", "--save-to")
def _verify(spark: SparkSession, args: Namespace) -> int:
    """List files changed, removed or added since the manifest was written, and any modified certificates."""
    evidence = EvidenceFolder(spark, args.evidence)
    if not evidence.has(MANIFEST):
        return _report_error(f"{args.evidence} is not sealed")
    audit_df = evidence.audit().unionByName(evidence.verify_certificates())
    failed_df = audit_df.filter("verdict NOT IN ('intact', 'valid')").orderBy(
        "file_name"
    )
    return _fail_if_not_empty(
        failed_df,
        f"{args.evidence} is not as it was issued",
        _get_output_writer(args, "audit"),
    )


@_command(
    "daily",
    "--inputs",
    "--screened",
    *_METRICS,
    "--output",
    *_PERIOD_OPTIONS,
    *_LIMIT_OPTIONS,
    "--stage",
)
def _daily(spark: SparkSession, args: Namespace) -> int:
    """Build, test, certify and pack. An interrupted run resumes where it stopped."""
    run_args = _period(args), _limits(args), _registry(spark, args)
    run = DailyRun.of_project(
        spark, _inputs(spark, args), _project(args), args.output, *run_args
    )
    results = [run.run_stage(args.stage)] if args.stage else run.run()
    for stage, status, num_items, num_failures in results:
        print(
            f"{stage}: {status}"
            + (
                ""
                if num_items is None
                else f" ({num_items} items, {num_failures} failed)"
            )
        )
    return (
        PASSED
        if all(result.status == "success" for result in results)
        else _report_error("\n".join(run.complaints()))
    )


@_command("metric", "metric", "--warehouse", "--project", "--grain", "--save-to")
def _metric(spark: SparkSession, args: Namespace) -> None:
    """Show a governed metric over time."""
    series = metric_series(
        _warehouse(spark, args), _catalog(args), args.metric, args.grain
    )
    _get_output_writer(args, args.metric)(series.orderBy("metric_time"))


@_command("publish", "--warehouse", "--output")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy of the fact tables, clustered by period for data skipping."""
    publish_clustered(spark, TableFolder(spark, args.warehouse), args.output)


@_command("merge", "--inputs", "--output")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one batch of the four feeds into the fact tables and the user dimension."""
    batch = TableFolder(spark, args.inputs)
    IncrementalUserDimension(spark, args.output).merge(batch["users"])
    IncrementalUsageFact(spark, args.output).merge(batch["usage_events"])
    IncrementalRevenueFact(spark, args.output).merge(
        batch["subscriptions"], batch["refunds"]
    )


@_command("stream", "job", "--inbox", "--output", "--every")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    _STREAMS[args.job](spark, args.output).start(
        args.inbox, args.every
    ).awaitTermination()


@_command("watch", "--inbox", "--inputs", "--output", "--every")
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming usage rows against the users input table, and report by load date."""
    job = LoadChecksStream(spark, args.output, TableFolder(spark, args.inputs)["users"])
    job.start(args.inbox, args.every).awaitTermination()
    _show(job.read().orderBy("load_date", ascending=False))


@_command("query", "name", "--inputs", "--period", "--save-to")
def _query(spark: SparkSession, args: Namespace) -> int:
    """Run a predefined query."""
    queries = discover_queries()
    if args.name not in queries:
        return _report_error(
            f"unknown query {args.name}; choose from {', '.join(sorted(queries))}",
            MISUSED,
        )
    query = queries[args.name]
    if args.period and "period" not in inspect.signature(query).parameters:
        return _report_error(f"{args.name} takes no period", MISUSED)
    result = query(
        spark,
        args.inputs,
        **({"period": ReportingPeriod(*args.period)} if args.period else {}),
    )
    _get_output_writer(args, args.name)(result)
    return PASSED


def _period(args: Namespace) -> ReportingPeriod:
    return ReportingPeriod(args.first_day, args.last_day, args.as_of)


def _project(args: Namespace) -> MetricProject:
    return MetricProject.load(args.project) if args.project else MetricProject()


def _limits(args: Namespace) -> GateLimits:
    return _project(args).limits(
        GateLimits(tolerance=args.tolerance, daily_lag_days=args.max_lag_days)
    )


def _catalog(args: Namespace) -> Catalog:
    catalog = _project(args).catalog
    return (
        inject_refund_bug(catalog)
        if getattr(args, "forget_refunds", False)
        else catalog
    )


def _registry(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_registry(spark, args.registry)
        if args.registry
        else _project(args).registry(spark)
    )


def _warehouse(spark: SparkSession, args: Namespace) -> TableProvider:
    return StoredWarehouse(
        TableFolder(spark, args.warehouse), own=_project(args).models
    )


def _select_checks(checks: Sequence, args: Namespace) -> Sequence:
    """Return the checks or tests matching ``--only``, or all of them if it is not set."""
    if args.only and args.only not in (
        names := sorted({check.name for check in checks})
    ):
        raise DefinitionError(
            f"nothing is named {args.only}; choose from {', '.join(names)}"
        )
    return [check for check in checks if args.only in (None, check.name)]


def _inputs(spark: SparkSession, args: Namespace) -> TableProvider:
    folder = TableFolder(spark, args.inputs)
    return ScreenedInputs(folder) if args.screened else folder


def _report_certification(certificates: DataFrame) -> int:
    """Print the gate results and report each uncertified metric."""
    _show(
        with_verdicts(certificates)
        .select("metric", *GATE_NAMES, "variance_pct")
        .orderBy("metric")
    )
    return _report_errors(format_alert_lines(alerts(certificates)))


def _report_file_problems(tables: TableFolder) -> int:
    header_exit_code = _fail_if_not_empty(
        tables["header_mismatches"],
        "some files were loaded against their own header",
        _show,
    )
    return max(
        header_exit_code,
        _fail_if_not_empty(
            tables["skipped_files"], "some files were skipped for their names", _show
        ),
    )


def _fail_if_not_empty(
    failed_df: DataFrame, error_message: str, report: Callable[[DataFrame], None]
) -> int:
    with cached(failed_df):
        if failed_df.isEmpty():
            return PASSED
        report(failed_df)
    return _report_error(error_message)


def _get_output_writer(args: Namespace, table_name: str) -> Callable[[DataFrame], None]:
    """Return a function that writes a result to a table under ``--save-to`` if set, or prints it otherwise."""
    return (
        (
            lambda rows: TableFolder(rows.sparkSession, args.save_to).write(
                table_name, rows
            )
        )
        if args.save_to
        else _show
    )


def _show(rows: DataFrame) -> None:
    """Print all rows in pages, fetching one partition at a time instead of collecting the full result."""
    aliases = [f"_{i}" for i in range(len(rows.columns))]
    string_cols = (
        coalesce(col(alias).cast("string"), lit("NULL")) for alias in aliases
    )
    row_iter = rows.toDF(*aliases).select(*string_cols).toLocalIterator()
    _print_page(rows.columns, list(islice(row_iter, _PAGE_ROWS)))
    while page := list(islice(row_iter, _PAGE_ROWS)):
        _print_page(rows.columns, page)


def _print_page(column_names: Sequence[str], rows: Sequence[Sequence[str]]) -> None:
    widths = [max(map(len, column)) for column in zip(column_names, *rows, strict=True)]
    border = f"+{'+'.join('-' * width for width in widths)}+"
    header, *body = (
        f"|{'|'.join(map(str.ljust, row, widths))}|" for row in (column_names, *rows)
    )
    print(border, header, border, *body, border, "", sep="\n")


def _report_errors(messages: Sequence[str]) -> int:
    return _report_error("\n".join(messages)) if messages else PASSED


def _report_error(message: str, exit_code: int = FAILED) -> int:
    print(message, file=sys.stderr)
    return exit_code
