"""The command line: `python -m buzzloom COMMAND`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame

from buzzloom.catalog import Job, get_all_jobs
from buzzloom.models.encoder import Encoder
from buzzloom.models.registry import PRODUCTION, STAGING, ModelRegistry
from buzzloom.models.scoring import KEYWORDS_FUNCTION, Labeller, Routing
from buzzloom.plans.dashboard import publish_dashboard
from buzzloom.plans.export import daily_snapshot_export
from buzzloom.plans.file_quality import read_proposed_schema
from buzzloom.plans.polling import poll_now
from buzzloom.plans.posts import refresh_metrics
from buzzloom.plans.publishing import retrain_and_promote
from buzzloom.plans.stored_gold import audit_gold
from buzzloom.schemas import SILVER_COLUMNS
from buzzloom.session import build_session
from buzzloom.sources.landing import LandingZone
from buzzloom.sources.search_service import SearchService, read_searches
from buzzloom.sources.tables import read_table
from buzzloom.storage.generations import current_tables
from buzzloom.streaming.archive import archive
from buzzloom.streaming.chain import MedallionPipeline
from buzzloom.streaming.silver import SilverLoad
from buzzloom.topics import TECHNOLOGIES, Source


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    try:
        result = options.command(options)
    except (ValueError, FileNotFoundError) as problem:
        raise SystemExit(f"buzzloom: {problem}") from problem
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _list(options: argparse.Namespace) -> None:
    """List the jobs that `run` takes."""
    for name, function in get_all_jobs().items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    """Tell what a job does and which parameters it takes."""
    function = _get_job(options.job)
    print(inspect.getdoc(function))
    for parameter in _parameters(function).values():
        print(f"  {parameter.name} (default: {parameter.default})")


def _run(options: argparse.Namespace) -> DataFrame:
    """Run a job on a folder of input tables."""
    function = _get_job(options.job)
    parameters = _parameters(function)
    given = dict(
        options.set, **({"out_dir": options.out_dir} if options.out_dir else {})
    )
    if unknown := given.keys() - parameters.keys():
        raise ValueError(
            f"{options.job} takes no {', '.join(sorted(unknown))}; see `buzzloom describe {options.job}`"
        )
    arguments = {
        name: _parse_parameter(text, parameters[name].annotation)
        for name, text in given.items()
    }
    return function(build_session(), options.data_dir, **arguments)


def _poll(options: argparse.Namespace) -> DataFrame:
    """Poll one search now and land the posts above its stored mark."""
    spark = build_session()
    (search,) = read_searches(spark, options.data_dir, options.query_name)
    return poll_now(
        SearchService.from_tables(spark, options.data_dir),
        LandingZone(spark, options.landing),
        search,
    )


def _archive(options: argparse.Namespace) -> None:
    """Append the newly landed files to the input tables that `run` reads."""
    archive(LandingZone(build_session(), options.landing), options.data_dir)


def _export(options: argparse.Namespace) -> DataFrame:
    """Export one search's whole window as dated CSV and JSON."""
    return daily_snapshot_export(
        build_session(),
        options.data_dir,
        options.out_dir,
        options.query_name,
        options.day,
    )


def _fit(options: argparse.Namespace) -> DataFrame | None:
    """Publish the next version of the classifiers to Staging, and save the keyword extractor."""
    spark = build_session()
    registry = ModelRegistry(spark, options.models)
    table = partial(read_table, spark, options.data_dir)
    registry.publish_extractor(table("word_vectors"))
    if options.test_from:
        return retrain_and_promote(
            registry,
            table("labelled_posts"),
            _parse_parameter(options.test_from, datetime),
        )
    return registry.promote(registry.publish(table("labelled_posts")), STAGING)


def _promote(options: argparse.Namespace) -> None:
    """Put classifiers into Production without a test: the named versions, or else all in Staging."""
    registry = ModelRegistry(build_session(), options.models)
    registry.promote(dict(options.use) or registry.stage(STAGING), PRODUCTION)


def _load(options: argparse.Namespace) -> None:
    """Load landed files into the silver table and, given models, into the gold tables."""
    spark = build_session()
    sources = options.source or TECHNOLOGIES
    labeller = extractor = proposal = None
    if options.models:
        routes = (
            {} if options.classifier else {source.tag: source.tag for source in sources}
        )
        labeller, extractor = _models(options, Routing(routes, options.classifier))
    if options.schemas:
        proposal = read_proposed_schema(
            spark, options.schemas, *(source.folder for source in sources)
        )
    landing = LandingZone(spark, options.landing)
    load = partial(
        SilverLoad.from_files,
        landing,
        sources=sources,
        columns=options.columns,
        proposal=proposal,
    )
    chain = MedallionPipeline(
        spark, options.tables, load, labeller, extractor, options.full_refresh
    )
    if options.every:
        chain.run_continuously(options.every)
    else:
        chain.catch_up()


def _dashboard(options: argparse.Namespace) -> DataFrame:
    """Publish the dashboard's tables from those of `load`, and show its scorecard."""
    return publish_dashboard(
        current_tables(build_session(), options.tables), options.out_dir
    )["scorecard"]


def _tables(options: argparse.Namespace) -> None:
    """List the tables of `load` with their versions and comments."""
    for name, table in current_tables(build_session(), options.tables).items():
        print(f"{name:14} version {table.version:<6} {table.comment}")


def _audit(options: argparse.Namespace) -> DataFrame:
    """Check that the gold tables of `load` agree with its silver table."""
    tables = current_tables(build_session(), options.tables)
    return audit_gold(
        *(tables[name].read() for name in ("silver_posts", "predictions", "keywords"))
    )


def _refresh(options: argparse.Namespace) -> DataFrame:
    """Update the silver table's counts from the daily snapshots. The next `load` passes them on to gold."""
    spark = build_session()
    snapshots = read_table(spark, options.data_dir, "snapshot_posts")
    return refresh_metrics(
        current_tables(spark, options.tables)["silver_posts"], snapshots
    )


def _sql(options: argparse.Namespace) -> DataFrame:
    """Run SQL over the tables of `load` and, given models, with the scoring functions."""
    spark = build_session()
    for name, table in current_tables(spark, options.tables).items():
        table.register(name)
    if options.models:
        staged = ModelRegistry(spark, options.models).stage(options.stage)
        labeller, extractor = _models(options, Routing(dict(zip(staged, staged))))
        labeller.register(spark)
        extractor.register(KEYWORDS_FUNCTION)
    return spark.sql(options.statement)


def _models(options: argparse.Namespace, routing: Routing) -> tuple[Labeller, Encoder]:
    registry = ModelRegistry(build_session(), options.models)
    return (
        registry.labeller(options.stage, routing, dict(options.use)),
        registry.extractor(),
    )


def _choice(text: str) -> tuple[str, str | int]:
    name, _, choice = text.rpartition("=")
    return name, int(choice) if choice.isdecimal() else choice


def _get_job(name: str) -> Job:
    if (function := get_all_jobs().get(name)) is None:
        raise ValueError(f"there is no job named {name!r}; see `buzzloom list`")
    return function


def _parameters(function: Job) -> dict[str, inspect.Parameter]:
    """A job's parameters after `spark` and `data_dir`."""
    return dict(list(inspect.signature(function).parameters.items())[2:])


def _parse_parameter(text: str, annotation: type) -> object:
    """The text as a value of a parameter's type. A time without a zone is in UTC."""
    kind = next(iter(get_args(annotation)), annotation)
    value = kind.fromisoformat(text) if kind in (date, datetime) else kind(text)
    return value.replace(tzinfo=value.tzinfo or UTC) if kind is datetime else value


def _source(text: str) -> Source:
    folder, _, tag = text.rpartition("=")
    return Source(folder or tag, tag)


def _build_parser() -> argparse.ArgumentParser:
    def shared(flag: str, **settings) -> argparse.ArgumentParser:
        group = argparse.ArgumentParser(add_help=False)
        group.add_argument(flag, **settings)
        return group

    data = shared("--data-dir", required=True, help="folder of input tables")
    landing = shared("--landing", required=True, help="root of the landing zone")
    tables = shared(
        "--tables", required=True, help="root of the silver and gold tables"
    )
    models = shared("--models", help="folder written by `fit`")
    models.add_argument(
        "--stage", default=PRODUCTION, help="the stage whose classifiers score"
    )
    chosen = shared(
        "--use",
        type=_choice,
        action="append",
        default=[],
        help="NAME=VERSION or NAME=STAGE",
    )
    result = shared(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    result.add_argument("--rows", type=int, default=20, help="rows to show")

    parser = argparse.ArgumentParser(
        prog="buzzloom", description="Analytics of short public posts on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        text = function.__doc__
        added = commands.add_parser(name, parents=parents, help=text, description=text)
        added.set_defaults(command=function)
        return added

    command(_list)
    command(_describe).add_argument("job")
    run = command(_run, data, result)
    run.add_argument("job")
    run.add_argument(
        "--out-dir", help="where the job keeps its tables and its progress"
    )
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a job parameter",
    )
    command(_poll, data, landing, result).add_argument("query_name")
    command(_archive, data, landing)
    export = command(_export, data, result)
    export.add_argument("query_name")
    export.add_argument("--out-dir", required=True, help="root of the exports")
    export.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day of the export; the feed's last by default",
    )
    fit = command(_fit, data, result)
    fit.add_argument("--models", required=True, help="where to save the models")
    fit.add_argument(
        "--test-from",
        help="hold back the examples from this time on, and promote what passes on them",
    )
    command(_promote, chosen).add_argument(
        "--models", required=True, help="folder written by `fit`"
    )
    load = command(_load, landing, tables, models, chosen)
    load.add_argument(
        "--source",
        type=_source,
        action="append",
        help="FOLDER=TAG; both technologies by default",
    )
    load.add_argument(
        "--columns",
        nargs="+",
        default=SILVER_COLUMNS,
        help="columns that the silver table keeps",
    )
    load.add_argument(
        "--schemas",
        help="out-dir of landed_schema_inference; keeps undeclared fields in `extra`",
    )
    load.add_argument(
        "--classifier", help="one label set for all posts, instead of each tag's own"
    )
    load.add_argument(
        "--every", help="keep running and look for files this often, as in '30 seconds'"
    )
    load.add_argument(
        "--full-refresh", action="store_true", help="rebuild the tables from scratch"
    )
    command(_dashboard, tables, result).add_argument(
        "--out-dir", required=True, help="where the dashboard reads"
    )
    command(_tables, tables)
    command(_audit, tables, result)
    command(_refresh, data, tables, result)
    command(_sql, tables, models, chosen, result).add_argument("statement")
    return parser
