"""The command line. Results are printed, or written as Parquet with ``--save``."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from facetwise.catalogue import get_all_queries, get_required_options
from facetwise.evaluation.tables import compare_results
from facetwise.generation.model import LanguageModel
from facetwise.generation.sql_writing import DryRun, batched_dry_run
from facetwise.indexing.deploy import deploy
from facetwise.indexing.deployments import newest_submissions
from facetwise.indexing.embedding import hashed_terms
from facetwise.indexing.index import SearchIndex
from facetwise.knowledge.imports import import_instructions, import_pairs
from facetwise.modeling.dictionary import apply_dictionary
from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import Manifest
from facetwise.plans.rules import usable_part
from facetwise.retrieval.approximate import search_index
from facetwise.retrieval.inverted_file import InvertedFile
from facetwise.service.cache_refresh import refresh_cache
from facetwise.service.requests import summarize_error, run_sql
from facetwise.session import build_session
from facetwise.sources.dataset import FileSource, load_dataset
from facetwise.sources.results import ResultCache
from facetwise.sources.store import Store
from facetwise.sources.tables import TableFolder, read_tables
from facetwise.streaming.arrivals import CHANGE_SCHEMA, RECORD_SCHEMA, read_file_stream
from facetwise.streaming.feed import append_mission_feed
from facetwise.streaming.knowledge import start_index_stream
from facetwise.streaming.metrics import start_daily_usage_stream
from facetwise.streaming.windows import WindowedMetric

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("facetwise").setLevel(logging.INFO)
    try:
        result = arguments.run(build_session(arguments.master), arguments)
        if result is not None and arguments.save:
            result.write.parquet(arguments.save)
        elif result is not None:
            result.show(arguments.show, truncate=100)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"facetwise: {summarize_error(error)}", file=sys.stderr)
        return 1
    return 0


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    query = get_all_queries().get(arguments.name)
    if query is None:
        raise ValueError(f"There is no query {arguments.name!r}; 'list' shows them all")
    given = ("output", "model", "judge", "embedder", "dry_run")
    options = {name: value for name in given if (value := getattr(arguments, name))}
    refused = sorted(options.keys() - inspect.signature(query).parameters.keys())
    if refused:
        raise ValueError(f"{arguments.name} takes no --{refused[0].replace('_', '-')}")
    missing = [name for name in get_required_options(query) if name not in options]
    if missing:
        raise ValueError(f"{arguments.name} needs --{missing[0].replace('_', '-')}")
    return query(spark, arguments.data, **options)


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run SQL over a manifest and deliver JSON records."""
    manifest = _manifest(arguments)
    tables = _tables(spark, arguments)
    return run_sql(
        spark, manifest, arguments.statement, arguments.output, arguments.limit, tables
    )


def _metric(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Group a manifest's metric by dimensions and a time grain."""
    cache = ResultCache(spark, arguments.cache) if arguments.cache else None
    layer = SemanticLayer(spark, _manifest(arguments), _tables(spark, arguments), cache)
    return layer.metric(arguments.name, arguments.measures, arguments.where).by(
        *arguments.by, grain=arguments.grain
    )


def _refresh(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Recompute the changed periods of a stored metric, or all of them if no change is named."""
    layer = SemanticLayer(
        spark,
        _manifest(arguments),
        _tables(spark, arguments),
        ResultCache(spark, arguments.output),
    )
    stored = layer.stored_metric(arguments.name)
    if arguments.changed or arguments.days:
        stored.refresh(
            {model: spark.read.parquet(path) for model, path in arguments.changed},
            arguments.days,
        )
    else:
        stored.rebuild()
    return stored.log().filter("is_latest").orderBy("period")


def _update(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Refresh all that a manifest caches, from a folder with one NAME.parquet of changed rows per source table."""
    layer = SemanticLayer(
        spark,
        _manifest(arguments),
        _tables(spark, arguments),
        ResultCache(spark, arguments.output),
    )
    outcomes = refresh_cache(layer, TableFolder(spark, arguments.changes))
    if failed := outcomes.filter("outcome = 'failed'").collect():
        raise ValueError(
            "; ".join(f"{row.item} was not refreshed: {row.error}" for row in failed)
        )
    return outcomes


def _follow(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Keep a manifest's metric current from the Parquet files that arrive in a folder."""
    store = Store(spark, arguments.output)
    lateness = timedelta(hours=arguments.lateness_hours)
    declared = (_manifest(arguments), arguments.name, arguments.grain)
    metric = WindowedMetric(
        store, *declared, lateness, arguments.by, _tables(spark, arguments)
    )
    stream = read_file_stream(
        spark, arguments.inbox, spark.read.parquet(arguments.inbox).schema
    )
    metric.follow(stream, arguments.arrival, arguments.interval).awaitTermination()
    return metric.totals()


def _index(spark: SparkSession, arguments: Arguments) -> None:
    """Build a search index from a Parquet table of embedded documents."""
    arguments.index_type(spark, arguments.output).build(
        spark.read.parquet(arguments.documents)
    )


def _patch(spark: SparkSession, arguments: Arguments) -> None:
    """Add embedded documents to a search index, and remove items from it."""
    changes = (
        spark.read.parquet(path) if path else None
        for path in (arguments.add, arguments.remove)
    )
    arguments.index_type(spark, arguments.output).patch(*changes)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite the updated parts of a search index, so that searching them is cheap again."""
    SearchIndex(spark, arguments.output).compact()


def _search(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Find the nearest documents in a search index for a Parquet table of embedded questions."""
    questions = spark.read.parquet(arguments.questions)
    index = arguments.index_type(spark, arguments.index)
    if isinstance(index, InvertedFile):
        return index.search(questions, arguments.key)
    return search_index(questions, index, arguments.key)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load CSV and Parquet files into named catalog tables."""
    sources = [FileSource(table, path) for table, path in arguments.table]
    load_dataset(spark, sources, arguments.schema, arguments.output)


def _deploy(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Deploy each project's newest manifest into a search index."""
    submissions = newest_submissions(spark.read.parquet(arguments.log))
    return deploy(
        submissions,
        SearchIndex(spark, arguments.output),
        arguments.embedder,
        arguments.force,
    )


def _import(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Import example pairs or instructions from CSV files."""
    job = import_pairs if arguments.kind == "pairs" else import_instructions
    return (
        job(spark, arguments.files, Store(spark, arguments.output))
        .records.groupBy("status")
        .count()
    )


def _dictionary(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge an edited data dictionary into the live manifests."""
    return apply_dictionary(
        spark.read.parquet(arguments.log),
        arguments.files,
        Store(spark, arguments.output),
    )


def _compare(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compare Parquet results with an expected one."""
    candidates = {path: spark.read.parquet(path) for path in arguments.candidates}
    return compare_results(spark.read.parquet(arguments.expected), candidates)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Process the Parquet files that arrive in a folder, resuming where the last run stopped."""
    output = arguments.output
    interval = arguments.interval
    stream = read_file_stream(
        spark,
        arguments.inbox,
        CHANGE_SCHEMA if arguments.job == "index" else RECORD_SCHEMA,
    )
    if arguments.job == "index":
        query = start_index_stream(
            stream, SearchIndex(spark, output), arguments.embedder, interval
        )
    elif arguments.job == "usage":
        query = start_daily_usage_stream(
            stream, Store(spark, output), arguments.lateness, interval
        )
    elif arguments.data:
        dimensions = read_tables(spark, arguments.data, "learners", "course_contents")
        query = append_mission_feed(
            stream, *dimensions, Store(spark, output), arguments.lateness, interval
        )
    else:
        raise ValueError(
            "The feed needs --data, the folder with learners and course_contents"
        )
    query.awaitTermination()


def _manifest(arguments: Arguments) -> Manifest:
    if not arguments.lenient:
        return Manifest.load(arguments.manifest)
    manifest, reasons = usable_part(
        Path(arguments.manifest).read_text(encoding="utf-8")
    )
    for reason in reasons:
        print(f"facetwise: left out: {reason}", file=sys.stderr)
    return manifest


def _tables(spark: SparkSession, arguments: Arguments) -> TableFolder | None:
    return TableFolder(spark, arguments.data) if arguments.data else None


def _function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot import {name}: {error}") from None


def _model(name: str) -> LanguageModel:
    return LanguageModel(name, _function(name.partition("@")[0]))


def _dry_run(name: str) -> DryRun:
    return batched_dry_run(_function(name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="facetwise", description="Semantic analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    function = {"type": _function, "metavar": "MODULE:FUNCTION"}
    data_help = "folder with one NAME.parquet per table"
    lenient_help = "leave out flawed declarations instead of refusing the manifest"
    interval_help = "keep running, with a batch every such time, e.g. '1 minute'"

    def command(run: Callable, needs_output: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, or all local cores",
        )
        sub.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        sub.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        if needs_output:
            sub.add_argument(
                "--output",
                required=True,
                metavar="FOLDER",
                help="where the job keeps its tables",
            )
        return sub

    sub = command(_query, needs_output=False)
    sub.add_argument("name")
    sub.add_argument("--data", required=True, help=data_help)
    sub.add_argument(
        "--output", metavar="FOLDER", help="where a job that writes keeps its tables"
    )
    model = {"type": _model, "metavar": "MODULE:FUNCTION[@VERSION]"}
    sub.add_argument(
        "--model", help="replies are stored under this whole name", **model
    )
    sub.add_argument(
        "--judge",
        help="the model that judges an evaluation; by default --model",
        **model,
    )
    sub.add_argument(
        "--dry-run",
        type=_dry_run,
        metavar=function["metavar"],
        help="checks generated SQL",
    )
    sub.add_argument("--embedder", **function)

    def on_manifest(
        run: Callable, subject: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        sub = command(run, needs_output)
        sub.add_argument("manifest")
        sub.add_argument("--lenient", action="store_true", help=lenient_help)
        sub.add_argument(subject)
        sub.add_argument("--data", help=f"{data_help}; by default Spark's catalog")
        return sub

    sub = on_manifest(_sql, "statement")
    sub.add_argument("--limit", type=int)

    sub = on_manifest(_metric, "name", needs_output=False)
    sub.add_argument("--measures", nargs="+")
    sub.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    sub.add_argument("--grain")
    sub.add_argument("--where")
    sub.add_argument(
        "--cache", metavar="FOLDER", help="serve cached objects from this folder"
    )

    sub = on_manifest(_refresh, "name")
    sub.add_argument(
        "--changed", nargs=2, action="append", default=[], metavar=("MODEL", "PARQUET")
    )
    sub.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        default=[],
        help="days whose facts changed",
    )

    on_manifest(_update, "changes")

    sub = on_manifest(_follow, "name")
    sub.add_argument(
        "inbox",
        help="folder in which rows of the metric's base arrive; it must hold a file already",
    )
    sub.add_argument("--grain", required=True)
    sub.add_argument("--lateness-hours", type=float, required=True)
    sub.add_argument(
        "--arrival", metavar="FIELD", help="the time at which a row arrived"
    )
    sub.add_argument("--by", nargs="*", metavar="DIMENSION")
    sub.add_argument("--interval", help=interval_help)

    def on_index(run: Callable, needs_output: bool = True) -> argparse.ArgumentParser:
        sub = command(run, needs_output)
        choice = {
            "dest": "index_type",
            "action": "store_const",
            "const": InvertedFile,
            "default": SearchIndex,
        }
        sub.add_argument(
            "--across-projects",
            help="the index is an inverted file, which ignores projects",
            **choice,
        )
        return sub

    on_index(_index).add_argument("documents")

    sub = on_index(_patch)
    sub.add_argument("--add", metavar="PARQUET", help="embedded documents")
    sub.add_argument(
        "--remove",
        metavar="PARQUET",
        help="project_id, doc_kind and item_id; across projects, doc_id",
    )

    command(_compact)

    sub = on_index(_search, needs_output=False)
    sub.add_argument("index")
    sub.add_argument("questions")
    sub.add_argument(
        "--key", required=True, help="the column that identifies a question"
    )

    sub = command(_load)
    sub.add_argument("schema")
    sub.add_argument(
        "--table", nargs=2, action="append", required=True, metavar=("NAME", "PATH")
    )

    sub = command(_deploy)
    sub.add_argument("log", help="Parquet table of submitted manifests")
    sub.add_argument("--embedder", default=hashed_terms, **function)
    sub.add_argument(
        "--force", action="store_true", help="also deploy unchanged manifests"
    )

    sub = command(_import)
    sub.add_argument("kind", choices=["pairs", "instructions"])
    sub.add_argument("files")

    sub = command(_dictionary)
    sub.add_argument("log", help="Parquet table of submitted manifests")
    sub.add_argument("files")

    sub = command(_compare, needs_output=False)
    sub.add_argument("expected")
    sub.add_argument("candidates", nargs="+")

    sub = command(_stream)
    sub.add_argument("job", choices=["usage", "feed", "index"])
    sub.add_argument("inbox")
    sub.add_argument("--data", help=data_help)
    sub.add_argument("--embedder", default=hashed_terms, **function)
    sub.add_argument("--interval", help=interval_help)
    sub.add_argument(
        "--lateness", help="drop records that are later than this, e.g. '30 days'"
    )
    return parser
