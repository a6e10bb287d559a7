"""Load, clean and report on marketplace data with Spark."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import jobs as analytics_jobs
from marketlake.config import Config, ConfigError, resolve_option
from marketlake.models import jobs as model_jobs
from marketlake.plans import bronze, erasure, pipeline, silver, upkeep
from marketlake.plans import jobs as plan_jobs
from marketlake.quality import jobs as quality_jobs
from marketlake.session import build_session
from marketlake.sources.csv_exports import CsvFiles
from marketlake.sources.parquet import LandingTable, ParquetTable
from marketlake.sources.protocols import Topic
from marketlake.streaming import jobs as streaming_jobs
from marketlake.streaming.consumer import LIVE_TRIGGER_INTERVAL, Consumer
from marketlake.streaming.publishing import publish_order_items
from marketlake.streaming.streams import STREAMS, Site


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure is raised, so that the process ends with an error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    try:
        args.command(args)
    except ConfigError as error:
        parser.error(str(error))


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs that need nothing but a session and a data folder."""
    return {
        name: job
        for module in (
            plan_jobs,
            streaming_jobs,
            quality_jobs,
            analytics_jobs,
            model_jobs,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and _required_parameters(job) == ["spark", "data_dir"]
    }


def run(args: argparse.Namespace) -> None:
    """Load the configured sources to bronze, clean them into silver and publish the reports."""
    config = Config.load(args.config)
    if "bronze" in args.stages and not config.sources:
        raise ConfigError("The configuration has no sources.")
    pipeline.run(
        _create_session(config),
        config.sources,
        config.lake,
        args.stages,
        args.incremental,
        config.destinations,
    )


def correct(args: argparse.Namespace) -> None:
    """Upsert the rows of some configured sources into silver, and publish the reports again."""
    config = Config.load(args.config)
    spark = _create_session(config)
    sources = {
        name: resolve_option(config.sources, name, "source") for name in args.entities
    }
    increment = {
        name: silver.RULES[name].clean(source.read(spark))
        for name, source in sources.items()
    }
    pipeline.apply_corrections(spark, increment, config.lake, config.destinations)


def erase(args: argparse.Namespace) -> None:
    """Erase the customers that the configured source no longer has from bronze, silver and gold."""
    config = Config.load(args.config)
    erasure.erase_closed_customers(
        config.lake,
        resolve_option(config.sources, "customers", "source").read(
            _create_session(config)
        ),
    )


def send(args: argparse.Namespace) -> None:
    """Publish order-item CSV files to the topic, and store the lines that are rejected."""
    config = Config.load(args.config)
    topic = _get_topic(config)
    spark = _create_session(config)
    files = CsvFiles(args.csv)
    rejects = ParquetTable(args.rejects or config.lake.landing("rejected_lines"))
    publish_order_items(
        files.lines(spark),
        topic,
        rejects,
        files.header(spark),
        default_ids=not args.null_ids,
    )


def stream(args: argparse.Namespace) -> None:
    """Consume the topic into one of the lake's tables."""
    config = Config.load(args.config)
    topic = _get_topic(config)
    spark = _create_session(config)
    consumer = Consumer(
        config.lake.checkpoint(args.name), None if args.once else args.every
    )
    messages = (
        topic.follow(spark, consumer.checkpoint)
        if args.from_now
        else topic.stream(spark)
    )
    site = Site(config.lake, silver.Tables.of_lake(spark, config.lake), config.store)
    STREAMS[args.name](site).start(messages, consumer).awaitTermination()


def compact(args: argparse.Namespace) -> None:
    """Copy the landed order items into few large files."""
    config = Config.load(args.config)
    landing = LandingTable(config.lake.landing("order_items"))
    upkeep.compact_landing(
        _create_session(config),
        landing,
        ParquetTable(args.target),
        args.file_megabytes << 20,
    )


def preview(args: argparse.Namespace) -> None:
    """Show a few rows of a configured source."""
    config = Config.load(args.config)
    resolve_option(config.sources, args.source, "source").read(
        _create_session(config)
    ).show(plan_jobs.PREVIEW_ROWS)


def sql(args: argparse.Namespace) -> None:
    """Run SQL over the views silver_order_items, silver_customers, silver_products and silver_sellers."""
    _write_or_show(
        plan_jobs.sql_over_silver_views(build_session(), args.data_dir, args.statement),
        args.output,
    )


def job(args: argparse.Namespace) -> None:
    """Run one job over a lake or a folder of extracts."""
    chosen = resolve_option(available_jobs(), args.name, "job")
    if args.lake and "lake_dir" not in inspect.signature(chosen).parameters:
        raise ConfigError(
            f"The job {args.name} stores nothing in a lake; use --output to keep its result."
        )
    options = dict(_parse_option(chosen, text) for text in args.set) | (
        {"lake_dir": args.lake} if args.lake else {}
    )
    _write_or_show(chosen(build_session(), args.data_dir, **options), args.output)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, function in available_jobs().items():
        print(f"{name:<32}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable[[argparse.Namespace], None], **positionals: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(command=handler)
        for name, meaning in positionals.items():
            added.add_argument(name, help=meaning)
        return added

    config = "the TOML configuration"
    data_dir = "a lake or a folder of extracts"
    output = "a new Parquet folder for the result, instead of showing its first rows"

    options = command(run, config=config)
    options.add_argument(
        "--stages", nargs="+", choices=pipeline.STAGES, default=pipeline.STAGES
    )
    options.add_argument(
        "--incremental",
        choices=bronze.ITEM_RULES,
        help="append to bronze, with this rule for items",
    )

    command(correct, config=config).add_argument(
        "entities", nargs="+", choices=silver.RULES
    )
    command(erase, config=config)

    options = command(send, config=config, csv="a CSV file, folder or pattern")
    options.add_argument(
        "--rejects",
        help="the Parquet folder to replace with rejected lines, instead of the lake's",
    )
    options.add_argument(
        "--null-ids", action="store_true", help="send missing ids as null instead of 0"
    )

    options = command(stream, config=config)
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--every",
        default=LIVE_TRIGGER_INTERVAL,
        help="the interval between batches (%(default)s)",
    )
    options.add_argument(
        "--once", action="store_true", help="stop when the available messages are done"
    )
    options.add_argument(
        "--from-now",
        action="store_true",
        help="skip the messages sent before the first start",
    )

    options = command(compact, config=config, target="the Parquet folder to replace")
    options.add_argument(
        "--file-megabytes", type=int, default=upkeep.DEFAULT_FILE_BYTES >> 20
    )

    command(preview, config=config, source="the source's name")
    command(sql, data_dir=data_dir, statement="the SQL text").add_argument(
        "--output", help=output
    )

    options = command(job, name="the job's name", data_dir=data_dir)
    options.add_argument(
        "--lake",
        help="the lake in which the job keeps its tables, instead of a temporary one",
    )
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further text or day",
    )
    options.add_argument("--output", help=output)

    command(jobs)
    return parser


def _parse_option(function: Callable, assignment: str) -> tuple[str, object]:
    readers = {str: str, str | None: str, datetime.date: datetime.date.fromisoformat}
    parameters = inspect.signature(function).parameters.values()
    settable = {
        parameter.name: readers[parameter.annotation]
        for parameter in parameters
        if parameter.default is not parameter.empty and parameter.annotation in readers
    }
    name, _, text = assignment.partition("=")
    return name, resolve_option(settable, name, "option")(text)


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _create_session(config: Config) -> SparkSession:
    return build_session(hive=config.hive, settings=config.spark_settings)


def _get_topic(config: Config) -> Topic:
    if not config.topic:
        raise ConfigError("The configuration has no topic.")
    return config.topic


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output, "errorifexists")
    else:
        result.show()
