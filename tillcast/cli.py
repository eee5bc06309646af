"""Command-line interface with one subcommand per job, for manual and scheduled runs."""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.models.candidates import ALL_CANDIDATES, FOREST, MODEL_NAMES
from tillcast.models.recursive import HORIZON_DAYS, forecast_ahead
from tillcast.models.store import load_model
from tillcast.operators.exports import audit_exports
from tillcast.operators.monitoring import RECENT_ENTRIES
from tillcast.operators.series import build_serving_series
from tillcast.plans import (
    analysis,
    bootstrap,
    ingest,
    maintenance,
    monitoring,
    nightly,
    release,
    segments,
    serving,
)
from tillcast.plans.refresh import adopt_model, refresh_model
from tillcast.plans.service import refresh_predictions_from_log, serve_day
from tillcast.plans.silver import build_silver, merge_feed
from tillcast.plans.training import EXPERIMENT, train_models
from tillcast.queries import all_queries
from tillcast.runtime import log
from tillcast.schemas import FEED_MESSAGE
from tillcast.session import build_session
from tillcast.sources.bronze import read_bronze
from tillcast.sources.exports import read_exports
from tillcast.sources.files import plain_name
from tillcast.sources.layout import Layout
from tillcast.sources.silver import SilverLayer
from tillcast.sources.tables import SchemaMismatchError, read_table
from tillcast.streaming import revenue
from tillcast.streaming.ingest import start_ingest
from tillcast.streaming.monitoring import start_matching, start_monitoring
from tillcast.streaming.running import TriggerConfig
from tillcast.streaming.serving import start_scoring

# A job returns a DataFrame to display or a StreamingQuery to await. Any other return value is ignored.
Job = Callable[[SparkSession, Namespace], object]

MAX_DISPLAY_ROWS = 500

_SEGMENT_JOBS = {
    "linear": segments.linear_per_series,
    "seasonal": segments.seasonal_per_series,
    "best-family": segments.choose_family_per_series,
    "pooled": segments.pool_series,
}
_PATH_OPTION_HELP = {
    "actuals": "table of booked revenue per day",
    "base": "folder of the installation",
    "bronze": "folder of the bronze sheets",
    "checkpoint": "folder in which the stream records its progress",
    "data": "folder of input tables; a bronze folder will do for queries that read only the sheets",
    "feed": "folder of Parquet files with later invoice lines",
    "landing": "folder with CSV exports in sheet=<sheet>/",
    "log": "the prediction log",
    "model": "saved model, Spark ML pipeline or table of trees",
    "out": "folder for the job's tables",
    "quarantine": "folder for rejected requests",
    "requests": "Parquet table of requests, or a folder of request bodies with --json-files",
    "silver": "folder of the silver tables",
}
_KEEP_SILVER_HELP = (
    "use the stored silver lines, with merged deliveries, instead of rebuilding them"
)
_JSON_FILES_HELP = "each *.json file is the body of one request"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if a path is missing, already exists or has a mismatched schema."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"tillcast {args.command}", args.master)
    try:
        result = args.job(spark, args)
    except (FileNotFoundError, FileExistsError, SchemaMismatchError) as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        log.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.prints and isinstance(result, DataFrame):
        result.show(getattr(args, "n", MAX_DISPLAY_ROWS), truncate=False)
    log.info("Finished %s", args.command)
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in the `job` attribute."""
    parser = ArgumentParser(
        "tillcast",
        description="Retail revenue analytics and forecasting on Apache Spark.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    commands = _CommandBuilder(parser)
    _add_data_jobs(commands)
    _add_model_jobs(commands)
    _add_service_jobs(commands)
    _add_streams(commands)
    _add_queries(commands)
    return parser


class _CommandBuilder:
    """Registers subcommands. Path options are given as space-separated keys of `_PATH_OPTION_HELP`."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )

    def add(
        self,
        name: str,
        summary: str,
        job: Job,
        required_paths: str,
        optional_paths: str = "",
        prints: bool = False,
    ) -> ArgumentParser:
        subparser = self._parsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job, prints=prints)
        for option in required_paths.split():
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTION_HELP[option]
            )
        for option in optional_paths.split():
            subparser.add_argument(f"--{option}", help=_PATH_OPTION_HELP[option])
        return subparser

    def add_stream(
        self,
        name: str,
        summary: str,
        job: Job,
        required_paths: str,
        optional_paths: str = "",
    ) -> ArgumentParser:
        subparser = self.add(name, summary, job, required_paths, optional_paths)
        subparser.add_argument(
            "--interval", help="keep running with this trigger, such as '1 minute'"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="take at most this many files at a time"
        )
        return subparser


def _add_data_jobs(commands: _CommandBuilder) -> None:
    commands.add(
        "ingest",
        "replace the bronze sheets for which there are CSV exports, and quarantine broken lines",
        lambda spark, args: ingest.ingest_exports(spark, args.landing, args.bronze),
        "landing bronze",
    )
    commands.add(
        "import-sheets",
        "load sheets that are already Parquet, with the exports' column names, into bronze",
        lambda spark, args: ingest.import_sheets(spark, dict(args.sheets), args.bronze),
        "bronze",
    ).add_argument("sheets", nargs="+", type=_parse_named_path, metavar="SHEET=PATH")
    commands.add(
        "audit",
        "show the exports with the most broken lines",
        _run_audit,
        "landing",
        prints=True,
    )
    commands.add(
        "silver",
        "clean and deduplicate bronze into the silver tables, with quality reports",
        lambda spark, args: build_silver(spark, args.bronze, args.silver),
        "bronze silver",
    )
    commands.add(
        "merge-feed",
        "add the feed's new lines to the silver tables",
        lambda spark, args: merge_feed(
            read_table(spark, args.feed, FEED_MESSAGE), SilverLayer(spark, args.silver)
        ),
        "feed silver",
    )
    commands.add(
        "product-days",
        "keep daily revenue per product: start afresh from --bronze, add the new messages of --feed",
        _run_product_days,
        "out",
        "bronze feed",
    )
    commands.add(
        "analyse",
        "write every product, country, calendar and customer report",
        _run_analysis,
        "base",
        "bronze",
        prints=True,
    ).add_argument("--keep-silver", action="store_true", help=_KEEP_SILVER_HELP)


def _add_model_jobs(commands: _CommandBuilder) -> None:
    commands.add(
        "bootstrap",
        "set up an installation from CSV exports, up to its first nightly run",
        lambda spark, args: bootstrap.bootstrap(spark, args.landing, args.base),
        "landing base",
    )
    train_parser = commands.add(
        "train",
        "tune, compare and log all model families",
        _run_training,
        "base",
        "bronze",
        prints=True,
    )
    train_parser.add_argument("--experiment", default=EXPERIMENT)
    train_parser.add_argument(
        "--keep-silver", action="store_true", help=_KEEP_SILVER_HELP
    )

    segments_parser = commands.add(
        "train-segments",
        "train on every product's or country's series",
        _run_segments,
        "base",
    )
    segments_parser.add_argument("method", choices=_SEGMENT_JOBS)
    segments_parser.add_argument(
        "--by", choices=("stock_code", "country"), default="stock_code"
    )

    commands.add(
        "backtest",
        "replay monthly retraining of the linear model",
        lambda spark, args: segments.backtest(_read_silver_lines(spark, args)).orderBy(
            "month_start"
        ),
        "base",
        prints=True,
    )
    release_parser = commands.add(
        "release",
        "register, promote and publish the best logged run",
        _run_release,
        "base",
    )
    release_parser.add_argument(
        "name",
        type=plain_name,
        help="repeating a release by name registers no further version",
    )
    release_parser.add_argument("--family", choices=MODEL_NAMES, default=FOREST)
    release_parser.add_argument("--experiment", default=EXPERIMENT)
    commands.add(
        "adopt",
        "put a forest that was trained elsewhere into service",
        lambda spark, args: adopt_model(spark, args.base, args.model),
        "base model",
    )
    refresh_parser = commands.add(
        "refresh",
        "retrain the forest, and publish it if it is better",
        _run_refresh,
        "base",
        "feed",
    )
    refresh_parser.add_argument(
        "name",
        type=plain_name,
        help="repeating a refresh by name registers no further version",
    )


def _add_service_jobs(commands: _CommandBuilder) -> None:
    nightly_parser = commands.add(
        "nightly",
        "build features, check drift, score and publish",
        _run_nightly,
        "base",
        "bronze model",
    )
    schedule_group = nightly_parser.add_mutually_exclusive_group()
    schedule_group.add_argument(
        "--run-at", type=datetime.fromisoformat, help="the run's time, by default now"
    )
    schedule_group.add_argument(
        "--catch-up",
        nargs="+",
        type=date.fromisoformat,
        metavar="DATE",
        help="make up for these days",
    )

    commands.add(
        "score-products",
        "score every day of every product's series",
        lambda spark, args: nightly.score_products(
            spark, args.base, args.bronze, args.model, args.run_date
        ),
        "base",
        "bronze model",
    ).add_argument(
        "--run-date", type=date.fromisoformat, help="by default today, in UTC"
    )

    commands.add(
        "forecast",
        "show the shop's predicted revenue for the days after its last sale",
        _run_forecast,
        "base",
        "bronze model",
        prints=True,
    ).add_argument(
        "--days",
        type=int,
        default=HORIZON_DAYS,
        help="how many, by default %(default)s",
    )

    score_parser = commands.add(
        "score",
        "score stored requests into the log and show the first answers",
        _run_scoring,
        "requests model log quarantine",
        prints=True,
    )
    score_parser.add_argument(
        "--segment",
        type=plain_name,
        help="repeating a run by name adds nothing to the log",
    )
    score_parser.add_argument(
        "--json-files", action="store_true", help=_JSON_FILES_HELP
    )

    commands.add(
        "monitor",
        "show the log's volume, distribution and errors",
        lambda spark, args: monitoring.summarize_log(
            spark, args.log, args.actuals, args.latest_only
        ),
        "log",
        "actuals",
        prints=True,
    ).add_argument(
        "--latest-only",
        action="store_true",
        help="count each day once, with its latest prediction",
    )
    commands.add(
        "recent",
        "show the last logged predictions, by day",
        lambda spark, args: monitoring.recent_log_entries(
            spark, args.log, args.n
        ).orderBy("chart_position"),
        "log",
        prints=True,
    ).add_argument(
        "-n", type=int, default=RECENT_ENTRIES, help="how many, by default %(default)s"
    )
    commands.add(
        "serve-day",
        "run the nightly job, score stored requests, refill the current predictions and show the last entries",
        _run_serve_day,
        "base requests",
        "bronze model",
        prints=True,
    ).add_argument(
        "-n", type=int, default=RECENT_ENTRIES, help="how many, by default %(default)s"
    )
    commands.add(
        "load-log",
        "turn the log into a typed table and set unreadable lines aside",
        lambda spark, args: monitoring.load_log(spark, args.log, args.out),
        "log out",
    )


def _add_streams(commands: _CommandBuilder) -> None:
    commands.add_stream(
        "stream-ingest",
        "append CSV exports to bronze as they land",
        lambda spark, args: start_ingest(
            spark, args.landing, args.bronze, _get_trigger_settings(args)
        ),
        "landing bronze",
    )
    commands.add_stream(
        "stream-score",
        "score requests as they arrive",
        lambda spark, args: start_scoring(
            spark,
            args.requests,
            args.model,
            args.log,
            args.quarantine,
            args.checkpoint,
            _get_trigger_settings(args),
            args.json_files,
        ),
        "requests model log quarantine checkpoint",
    ).add_argument("--json-files", action="store_true", help=_JSON_FILES_HELP)
    commands.add_stream(
        "stream-monitor",
        "keep the log's statistics per day of logging current",
        lambda spark, args: start_monitoring(
            spark, args.log, args.actuals, args.out, _get_trigger_settings(args)
        ),
        "log out",
        "actuals",
    )
    commands.add_stream(
        "stream-match",
        "match logged predictions with actuals that arrive as files, however late",
        lambda spark, args: start_matching(
            spark, args.log, args.actuals, args.out, _get_trigger_settings(args)
        ),
        "log actuals out",
    )
    commands.add_stream(
        "stream-revenue",
        "keep the feed's daily revenue current",
        lambda spark, args: revenue.start_daily_revenue(
            spark, args.feed, args.out, _get_trigger_settings(args)
        ),
        "feed out",
    )
    commands.add_stream(
        "stream-close",
        "close each day after a waiting time and set later lines aside",
        lambda spark, args: revenue.start_daily_close(
            spark,
            args.feed,
            args.out,
            _get_trigger_settings(args),
            timedelta(hours=args.waiting_hours),
        ),
        "feed out",
    ).add_argument(
        "--waiting-hours",
        type=float,
        default=revenue.ALLOWED_LATENESS / timedelta(hours=1),
    )
    commands.add_stream(
        "stream-features",
        "keep features and predictions current for the sheets and the feed together",
        lambda spark, args: revenue.start_features(
            spark,
            args.bronze,
            args.feed,
            args.model,
            args.out,
            _get_trigger_settings(args),
        ),
        "bronze feed model out",
    )


def _add_queries(commands: _CommandBuilder) -> None:
    queries = all_queries()

    def run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
        result = queries[args.name](spark, args.data)
        if not args.save_to:
            return result
        result.write.parquet(args.save_to)
        return None

    query_parser = commands.add(
        "query",
        "show the first rows of a ready-made query, or save all",
        run_query,
        "data",
        prints=True,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--save-to",
        help="write the result as a Parquet table, which must not exist yet",
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    audit_df = audit_exports(read_exports(spark, args.landing))
    return audit_df.orderBy(
        (audit_df["wrong_width_lines"] + audit_df["bad_value_lines"]).desc(),
        "file_name",
        "sheet",
    )


def _run_product_days(spark: SparkSession, args: Namespace) -> None:
    table = maintenance.DailyProductSalesTable(spark, args.out)
    if args.bronze:
        table.initialize(read_bronze(spark, args.bronze, check=True))
    if args.feed:
        table.add_feed(read_table(spark, args.feed, FEED_MESSAGE))


def _run_analysis(spark: SparkSession, args: Namespace) -> DataFrame:
    return analysis.analyse_sales(
        spark, args.base, args.bronze, args.keep_silver
    ).orderBy("report", "place")


def _run_training(spark: SparkSession, args: Namespace) -> DataFrame:
    comparison = train_models(
        spark, args.base, args.bronze, ALL_CANDIDATES, args.experiment, args.keep_silver
    )
    return comparison.orderBy("place")


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    feed = read_table(spark, args.feed, FEED_MESSAGE) if args.feed else None
    refresh_model(spark, args.base, args.name, feed)


def _run_serve_day(spark: SparkSession, args: Namespace) -> DataFrame:
    serve_day(spark, args.base, args.requests, args.bronze, args.model)
    return (
        refresh_predictions_from_log(spark, args.base, args.n)
        .filter("is_recent")
        .orderBy("log_position")
    )


def _run_segments(spark: SparkSession, args: Namespace) -> None:
    _SEGMENT_JOBS[args.method](_read_silver_lines(spark, args), args.by, args.base)


def _run_release(spark: SparkSession, args: Namespace) -> None:
    if (
        release.release_best_run(
            spark, args.base, args.name, args.family, args.experiment
        )
        is None
    ):
        raise FileNotFoundError(
            f"Nothing was released; train a {args.family} model in {args.base} first"
        )


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    job = nightly.NightlyForecast(spark, args.base, args.bronze, args.model)
    if args.catch_up:
        job.catch_up(args.catch_up)
    else:
        job.run(args.run_at)


def _run_forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    layout = Layout(args.base)
    series = build_serving_series(
        read_bronze(spark, args.bronze or layout.bronze, check=True)
    )
    model = load_model(spark, args.model or layout.production_model)
    return forecast_ahead(series, model, horizon=args.days).orderBy("step")


def _run_scoring(spark: SparkSession, args: Namespace) -> DataFrame:
    responses = serving.score_requests(
        spark,
        args.requests,
        args.model,
        args.log,
        args.quarantine,
        args.segment,
        args.json_files,
    )
    return responses.orderBy("request_id", "record_no")


def _read_silver_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return SilverLayer(spark, Layout(args.base).silver).read_lines()


def _get_trigger_settings(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.files_per_batch, args.interval)


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise ArgumentTypeError(f"expected SHEET=PATH, not {text!r}")
    return name, path
