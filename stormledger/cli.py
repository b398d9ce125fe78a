"""Run any stage of the weather-risk pipeline, the whole daily chain, a stream or a named query."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormledger import schemas
from stormledger.operators.fetching import ForecastService, make_replay_service
from stormledger.operators.trends import FACTORS
from stormledger.plans import extract, load, publish, recover, refine
from stormledger.plans.refresh import STAGES, RefreshPipeline
from stormledger.queries.catalog import named_queries
from stormledger.session import DATABASE_URL, LAKE_DIR, WAREHOUSE_DIR, build_session
from stormledger.sources.csv_files import Promises, read_city_list, write_csv
from stormledger.sources.database import Database
from stormledger.sources.layers import Lake, Layer
from stormledger.sources.live_service import LiveService
from stormledger.sources.tables import read_locations, run_dates
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.arrivals import read_landing_stream
from stormledger.streaming.forecasts import AlertChanges, LatestForecasts, RegionOutlook
from stormledger.streaming.refresh import IncrementalRefresh
from stormledger.streaming.replies import FetchHealth, ReplyLanding, read_landed_bronze

RUN_REJECTED = 3

_STREAMS = ("refresh", "replies", "fetch-health", "latest", "outlook", "alerts")


class Commands:
    """One method per command. It returns true if a run failed the quality gate or was refused."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def extract(self) -> None:
        """Fetch a forecast for every listed city into Bronze."""
        extract.extract(self._lake(), self._city_list(), *self._service_and_runs())

    def refetch(self) -> None:
        """Ask again for the cities whose fetch failed, and add them to Bronze."""
        extract.refetch(self._lake(), self._city_list(), *self._service_and_runs())

    def clean(self) -> bool:
        """Clean Bronze runs into Silver."""
        lake = self._lake()
        if self.options.csv:
            extract.import_bronze_csv(
                lake, self.options.csv, self.options.csv_run, self._csv_promises()
            )
        if self.options.streamed:
            lake.bronze.write(
                read_landed_bronze(self.spark, self.options.streamed, self.options.run)
            )
        bronze = (
            lake.bronze.read([self.options.csv_run])
            if self.options.csv_run
            else self._chosen_runs(lake.bronze)
        )
        if self.options.lenient:
            refine.quarantine_payloads(lake, bronze)
            refine.clean_with_quarantine(lake, bronze)
            return False
        return any(
            "problem" in outcome for outcome in refine.clean(lake, bronze).values()
        )

    def score(self) -> None:
        """Score Silver runs into Gold."""
        lake = self._lake()
        refine.score(lake, self._chosen_runs(lake.silver))

    def load(self) -> bool:
        """Load Gold runs into the warehouse, without scoring them again."""
        if self.options.csv:
            done = load.load_csv(
                self._warehouse(),
                self.options.csv,
                self.options.csv_run,
                self._csv_promises(),
            )
        else:
            done = load.load(self._warehouse(), self._chosen_runs(self._lake().gold))
        return bool(done.admission.refused)

    def refresh(self) -> bool:
        """Extract, clean, score and load, carrying on from wherever the last attempt stopped."""
        chain = RefreshPipeline(
            self._lake(), self._warehouse(), retry_seconds=self.options.retry_seconds
        )
        service, runs = self._service_and_runs()
        if self.options.again:
            chain.ledger.reopen(runs)
        chain.run(self._city_list(), service, runs, self.options.until)
        return any(chain.status(run) in ("failed_quality", "refused") for run in runs)

    def backfill(self) -> None:
        """Load refused Gold runs without the cities that block them, and replace no newer forecast."""
        outcomes = recover.backfill(self._lake(), self._warehouse(), self.options.run)
        outcomes.groupBy("run_date", "outcome").count().orderBy(
            "run_date", "outcome"
        ).show(4 * len(self.options.run))

    def repair(self) -> None:
        """Mend the tables until they keep every database constraint."""
        recover.repair(self._warehouse(), self.options.quarantine)

    def adopt(self) -> None:
        """Create the warehouse on top of a data folder's tables, without copying or changing them."""
        self._warehouse(origin=self.options.data_dir)

    def compact(self) -> None:
        """Keep only the last loaded fact of each city and date."""
        load.compact_facts(self._warehouse())

    def unused(self) -> None:
        """Print the warehouse folders that updates have left behind, for a retention job to expire."""
        warehouse = self._warehouse()
        for table in (warehouse.regions, warehouse.cities, warehouse.facts):
            for folder in table.unused_folders():
                print(folder)

    def export(self) -> None:
        """Write runs of a layer as CSV files."""
        rows = self._chosen_runs(getattr(self._lake(), self.options.layer))
        write_csv(rows, self.options.output, keep_empty_text=True)

    def publish(self) -> None:
        """Write the dashboard's datasets, and print the folder that holds them."""
        options = self.options
        star = self._warehouse().snapshot()
        publish.publish_datasets(
            star,
            options.output,
            options.region,
            options.min_risk,
            options.city,
            options.factor,
        )
        print(publish.current_publication(self.spark, options.output))

    def publish_database(self) -> None:
        """Bring a database's copy of the warehouse up to date."""
        database = Database(self.spark, self._setting(None, DATABASE_URL))
        if self.options.reconcile:
            for table, (removed, sent) in database.reconcile(
                self._warehouse().snapshot()
            ).items():
                print(f"{table}: {removed} removed, {sent} sent")
        else:
            publish.publish_changes(self._warehouse().snapshot(), database)

    def stream(self) -> None:
        """Run a streaming job on the deliveries to a landing folder."""
        spark, options = self.spark, self.options
        where = spark, options.root
        schema, open_job = {
            "refresh": (
                schemas.PAYLOADS,
                lambda: IncrementalRefresh(*where, self._warehouse().root),
            ),
            "replies": (
                schemas.RESPONSES,
                lambda: ReplyLanding(*where, self._city_list()),
            ),
            "fetch-health": (schemas.RESPONSES, lambda: FetchHealth(*where)),
            "latest": (schemas.SILVER, lambda: LatestForecasts(*where)),
            "outlook": (schemas.SILVER, lambda: RegionOutlook(*where)),
            "alerts": (schemas.SILVER, lambda: AlertChanges(*where)),
        }[options.job]
        if options.max_bytes and options.job in ("refresh", "alerts"):
            raise SystemExit(
                f"stormledger: --max-bytes could split a run, and the {options.job} job needs them whole"
            )
        arrivals = read_landing_stream(
            spark, options.landing, schema, options.max_bytes
        )
        open_job().start(arrivals, options.every).awaitTermination()

    def query(self) -> None:
        """Run a named query, and show or save its result."""
        options = self.options
        parameters = {name: _parse_parameter(text) for name, text in options.parameters}
        result = named_queries()[options.name](
            self.spark, options.data_dir, **parameters
        )
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.show, truncate=False)

    def _setting(self, given: str | None, key: str) -> str:
        value = given or self.spark.conf.get(key, None)
        if not value:
            raise SystemExit(
                f"stormledger: this command needs the Spark setting {key}, or its option"
            )
        return value

    def _lake(self) -> Lake:
        return Lake(
            self.spark,
            self._setting(self.options.lake, LAKE_DIR),
            self.options.all_metrics,
        )

    def _warehouse(self, origin: str | None = None) -> Warehouse:
        return Warehouse(
            self.spark, self._setting(self.options.warehouse, WAREHOUSE_DIR), origin
        )

    def _chosen_runs(self, layer: Layer) -> DataFrame:
        return layer.read(
            None if self.options.all_runs else self.options.run or layer.runs()[-1:]
        )

    def _csv_promises(self) -> Promises:
        return Promises(self.options.same_header, self.options.single_line)

    def _city_list(self) -> DataFrame:
        path = self.options.cities
        if path is None:
            raise SystemExit("stormledger: this command needs --cities")
        if path.rstrip("/").endswith(".parquet"):
            return read_locations(self.spark, path)
        return read_city_list(self.spark, path)

    def _service_and_runs(self) -> tuple[ForecastService, list[date]]:
        if self.options.replies is None:
            return LiveService(tasks=self.options.fetch_tasks), self.options.run or [
                date.today()
            ]
        responses = self.spark.read.schema(schemas.RESPONSES).parquet(
            self.options.replies
        )
        return make_replay_service(responses), self.options.run or run_dates(responses)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is ``RUN_REJECTED`` if a run failed the gate or was refused."""
    options = _build_parser().parse_args(arguments)
    if options.action is None:
        for name, query in named_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stormledger").setLevel(logging.INFO)
    rejected = options.action(Commands(build_session(dict(options.conf)), options))
    return RUN_REJECTED if rejected else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stormledger", description=__doc__)
    parser.add_argument(
        "--lake", help=f"root folder of the layers (default: {LAKE_DIR})"
    )
    parser.add_argument(
        "--warehouse", help=f"root folder of the tables (default: {WAREHOUSE_DIR})"
    )
    parser.add_argument(
        "--all-metrics",
        action="store_true",
        help="keep every metric of a run in Silver and Gold",
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    commands = parser.add_subparsers(metavar="command", required=True)

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = _get_docstring_summary(action)
        subparser = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    fetching = argparse.ArgumentParser(add_help=False)
    fetching.add_argument(
        "--cities", required=True, help="the city list, as CSV or as a .parquet table"
    )
    fetching.add_argument(
        "--run",
        type=date.fromisoformat,
        action="append",
        help="default: today, or all logged",
    )
    fetching.add_argument(
        "--replies", help="a Parquet log of replies to use instead of the live service"
    )
    fetching.add_argument(
        "--fetch-tasks",
        type=int,
        help="how many tasks may call the live service at once",
    )

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--run",
        type=date.fromisoformat,
        action="append",
        help="default: the latest run",
    )
    stored.add_argument("--all-runs", action="store_true")

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("--csv", help="take the input layer from these CSV files")
    files.add_argument(
        "--csv-run",
        type=date.fromisoformat,
        help="the run of CSV files that don't name theirs",
    )
    files.add_argument(
        "--same-header",
        action="store_true",
        help="all CSV files have one header, which saves a pass",
    )
    files.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field has a line break; split files",
    )

    command(Commands.extract, fetching)
    command(Commands.refetch, fetching)
    clean = command(Commands.clean, stored, files)
    clean.add_argument(
        "--lenient",
        action="store_true",
        help="quarantine bad rows instead of failing the run",
    )
    clean.add_argument(
        "--streamed",
        metavar="ROOT",
        help="take Bronze from the root of the replies stream",
    )
    command(Commands.score, stored)
    command(Commands.load, stored, files)

    refresh = command(Commands.refresh, fetching)
    refresh.add_argument(
        "--again", action="store_true", help="redo runs that the ledger has as finished"
    )
    refresh.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )
    refresh.add_argument(
        "--retry-seconds", type=float, default=300, help="pause before retrying a stage"
    )

    command(Commands.backfill).add_argument(
        "--run", type=date.fromisoformat, action="append", required=True
    )
    command(Commands.repair).add_argument(
        "quarantine", help="a new folder for the rows that are removed"
    )
    command(Commands.adopt).add_argument("data_dir")
    command(Commands.compact)
    command(Commands.unused)

    export = command(Commands.export, stored)
    export.add_argument("layer", choices=("bronze", "silver", "gold"))
    export.add_argument("output")

    datasets = command(Commands.publish)
    datasets.add_argument("output")
    datasets.add_argument("--region")
    datasets.add_argument("--min-risk", type=float, default=0)
    datasets.add_argument("--city", help="the city of the trend chart")
    datasets.add_argument(
        "--factor", choices=FACTORS, help="the factor of the trend chart (default: all)"
    )
    database = command(Commands.publish_database)
    database.add_argument(
        "--reconcile",
        action="store_true",
        help="compare all rows, as after repair or compact",
    )

    stream = command(Commands.stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("landing")
    stream.add_argument("root", help="where the job keeps its tables and progress")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--max-bytes", type=int, help="the most input to take into one micro-batch"
    )
    stream.add_argument("--cities", help="the city list, for the replies job")

    query = command(Commands.query)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument(
        "data_dir", help="a data folder, or for dashboard queries also a JDBC address"
    )
    query.add_argument(
        "parameters", type=_pair, nargs="*", help="as name=value; null stands for none"
    )
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query.add_argument(
        "--show", type=int, default=20, help="how many rows to print otherwise"
    )
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        action=None
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, value


def _parse_parameter(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text
