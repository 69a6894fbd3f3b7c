"""The command line: the batch stages, the dashboard, the streaming jobs and the ready-made queries."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import clean, full_run, gold, incremental, ingest, migration, reports
from reelwise.jobs.dashboard import Dashboard
from reelwise.operators.profiling import profile_columns
from reelwise.plans.inputs import Inputs
from reelwise.plans.registry import QUERIES
from reelwise.schemas import LIST_LENGTH
from reelwise.scratch import cleaning_up
from reelwise.session import build_session
from reelwise.sources.delimited import LATIN_1, UTF_8
from reelwise.sources.delivery import Delivery, restore_source_files
from reelwise.storage.catalog import ManagedTableError
from reelwise.storage.database import PARQUET, Database, MissingTableError
from reelwise.streaming.feed import (
    CleanFeed,
    DailyMovieRatings,
    TrendingTitles,
    UserFeatures,
)
from reelwise.streaming.ingest import RatingFileIngest, read_line_stream
from reelwise.streaming.job import StreamJob
from reelwise.streaming.lookups import LookupAnswers, LookupConversions
from reelwise.streaming.online_model import OnlineModel

# What each streaming job takes after its database, given the folder that is named on the command line.
_STREAM_INPUTS: dict[type[StreamJob], Callable[[Inputs], tuple]] = {
    RatingFileIngest: lambda inputs: (read_line_stream(inputs.spark, inputs.folder),),
    CleanFeed: lambda inputs: (inputs.stream("rating_feed"),),
    UserFeatures: lambda inputs: (inputs.stream("rating_feed"),),
    DailyMovieRatings: lambda inputs: (inputs.stream("rating_feed"),),
    TrendingTitles: lambda inputs: (inputs.clean_movies(),),
    LookupAnswers: lambda inputs: (inputs.stream("lookup_requests"),),
    LookupConversions: lambda inputs: (
        inputs.stream("lookup_requests"),
        inputs.stream("rating_feed"),
    ),
    OnlineModel: lambda inputs: (inputs.stream("rating_feed"),),
}
_STREAM_JOBS = {job.name: job for job in _STREAM_INPUTS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    with cleaning_up():
        try:
            result = arguments.command(arguments)
        except MissingTableError as error:
            parser.exit(1, f"{error} Run the stage that writes it first.\n")
        except ManagedTableError as error:
            parser.exit(
                1, f"{error} To lose a managed table's data, pass --replace-managed.\n"
            )
        if result is not None:
            result.show(arguments.rows, truncate=60)


def _restore(arguments: Namespace) -> None:
    """Write the source files that an export has archived line by line."""
    export = Inputs(_spark(), arguments.data_dir)
    restore_source_files(
        export, folder=arguments.source_dir, catalog_encoding=arguments.encoding
    )


def _run(arguments: Namespace) -> DataFrame:
    """Run every stage, from the source files to the dashboard's tables."""
    return full_run.run_full_pipeline(
        _source_dataset(arguments), _database(arguments), arguments.length
    ).summary()


def _prepare(arguments: Namespace) -> DataFrame:
    """Build the raw and clean tables only, and show how far their ids agree."""
    return full_run.run_clean_pipeline(_source_dataset(arguments), _database(arguments))


def _ingest(arguments: Namespace) -> DataFrame:
    """Load the source files into the raw tables."""
    return ingest.ingest_raw(_source_dataset(arguments), _database(arguments))


def _clean(arguments: Namespace) -> DataFrame:
    """Rebuild the clean tables from the raw ones."""
    return clean.build_clean(_database(arguments))


def _recommend(arguments: Namespace) -> DataFrame:
    """Train on the clean ratings and publish the gold table."""
    return gold.build_recommendations(_database(arguments), arguments.length)


def _feed(arguments: Namespace) -> DataFrame:
    """Merge an export's rating feed into the clean ratings, and rescore its users from the stored model."""
    database = _database(arguments)
    feed = Inputs(_spark(), arguments.data_dir).read("rating_feed")
    for batch in incremental.arrival_batches(feed, arguments.batches):
        incremental.merge_and_rescore(database, batch)
    return Dashboard(database).summary()


def _tables(arguments: Namespace) -> DataFrame:
    """List the stored tables with their sizes and columns."""
    return reports.build_table_inventory(_database(arguments))


def _preview(arguments: Namespace) -> DataFrame:
    """Show five rows of a stored table."""
    return _database(arguments).read(arguments.table).limit(5)


def _profile(arguments: Namespace) -> DataFrame:
    """Show a stored table's shape, types, nulls and summary statistics."""
    return profile_columns(_database(arguments).read(arguments.table))


def _report(arguments: Namespace) -> DataFrame:
    """Show the raw and clean tables' sizes and nulls, the most rated titles, the genres and the segments."""
    return reports.build_overview(_database(arguments))


def _drop(arguments: Namespace) -> None:
    """Drop tables from the database."""
    _database(arguments).drop(*arguments.table)


def _migrate(arguments: Namespace) -> DataFrame:
    """Copy all tables to another database in the format of --format, and compare every row with its source."""
    target = {
        "database": arguments.target,
        "location": arguments.target_location,
        "catalog": arguments.target_catalog,
    }
    return migration.migrate(
        _database(arguments), _database(Namespace(**vars(arguments) | target))
    )


def _lookup(arguments: Namespace) -> DataFrame:
    """Show a user's top recommendation, or their first few."""
    dashboard = Dashboard(_database(arguments), arguments.backup)
    if arguments.top is None:
        return dashboard.lookup(arguments.user_id)
    return dashboard.recommendations(arguments.user_id, arguments.top)


def _dashboard(arguments: Namespace) -> DataFrame:
    """Show the users served, the baseline's error and the movies most often recommended first."""
    dashboard = Dashboard(_database(arguments), arguments.backup)
    dashboard.summary().show()
    return dashboard.most_recommended()


def _stream(arguments: Namespace) -> DataFrame:
    """Run a streaming job from where it last stopped."""
    job_class = _STREAM_JOBS[arguments.job]
    job = job_class(
        _database(arguments),
        *_STREAM_INPUTS[job_class](Inputs(_spark(), arguments.folder)),
    )
    job.start(arguments.every).awaitTermination()
    return job.result()


def _query(arguments: Namespace) -> DataFrame:
    """Run a ready-made query over an export."""
    result = QUERIES[arguments.name].run(_spark(), arguments.data_dir)
    if arguments.output is None:
        return result
    result.write.parquet(arguments.output)
    return _spark().read.parquet(arguments.output)


def _queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.purpose}")


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _database(arguments: Namespace) -> Database:
    return Database(
        _spark(),
        arguments.database,
        arguments.location,
        arguments.run_id,
        catalog_name=arguments.catalog,
        table_format=arguments.format,
        replace_managed=arguments.replace_managed,
    )


def _source_dataset(arguments: Namespace) -> Delivery:
    return Delivery(_spark(), arguments.source_dir, arguments.encoding)


def _build_parser() -> ArgumentParser:
    export, files, database, lists, backup = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    export.add_argument("data_dir", help="folder of an export's Parquet tables")
    files.add_argument(
        "source_dir", help="folder of ratings.dat, movies.dat and users.dat"
    )
    files.add_argument(
        "--encoding",
        choices=[LATIN_1, UTF_8],
        default=LATIN_1,
        help="encoding of movies.dat",
    )
    database.add_argument(
        "--location", help="folder of the database, unless the catalog knows it"
    )
    database.add_argument(
        "--database", default="reelwise", help="name of the database in the catalog"
    )
    database.add_argument(
        "--catalog",
        help="catalog of the database, by default the session's current one",
    )
    database.add_argument(
        "--format", default=PARQUET, help="Spark format of the tables that are written"
    )
    database.add_argument(
        "--replace-managed",
        action="store_true",
        help="allow replacing and dropping managed tables",
    )
    database.add_argument(
        "--run-id",
        help="start again with the same id to skip the tables that are finished",
    )
    lists.add_argument(
        "--length", type=int, default=LIST_LENGTH, help="recommendations per user"
    )
    backup.add_argument(
        "--backup", help="Parquet folder to read if the gold table is missing"
    )

    parser = ArgumentParser(
        prog="reelwise",
        description="Ratings analytics and movie recommendations on Spark.",
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows of the result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], DataFrame | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_restore, export, files)
    add(_run, files, database, lists)
    add(_prepare, files, database)
    add(_ingest, files, database)
    add(_clean, database)
    add(_recommend, database, lists)
    add(_feed, export, database).add_argument(
        "--batches", type=int, default=1, help="batches to cut the feed into"
    )
    add(_tables, database)
    add(_preview, database).add_argument("table")
    add(_profile, database).add_argument("table")
    add(_report, database)
    add(_drop, database).add_argument("table", nargs="+")
    migrate = add(_migrate, database)
    migrate.add_argument("target", help="name of the database to copy to")
    migrate.add_argument(
        "--target-location", help="its folder, unless the catalog knows it"
    )
    migrate.add_argument("--target-catalog", help="its catalog")
    lookup = add(_lookup, database, backup)
    lookup.add_argument("user_id", type=int)
    lookup.add_argument("--top", type=int, help="number of ranks to show")
    add(_dashboard, database, backup)
    stream = add(_stream, database)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "folder",
        help=f"an export, or for {RatingFileIngest.name} a folder of text files",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    query = add(_query, export)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output", help="new folder to write the whole result to as Parquet"
    )
    add(_queries)
    return parser
