"""Command-line interface. Each command is one job that a scheduler can submit."""

import datetime
import inspect
import logging
import os
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from license_atlas.errors import ConfigurationError, JobError
from license_atlas.geocoding.cache import DatabaseCache, GeoCache
from license_atlas.geocoding.calls import read_run_history, summarize_runs
from license_atlas.geocoding.clients import AddressSearchClient, BatchUploadClient
from license_atlas.geocoding.geocoders import LiveGeocoder
from license_atlas.learning.classifier import Classifier
from license_atlas.learning.pretrained import by_parser, installed_parser
from license_atlas.learning.tagger import AddressTagger
from license_atlas.operators.feeds import with_input_order
from license_atlas.operators.locations import repair_keys
from license_atlas.operators.quote_scan import rejoin_quoted_lines
from license_atlas.operators.records import (
    Standardizer,
    standardize_by_grammar,
    replace_null_markers,
)
from license_atlas.operators.renames import undo_renames
from license_atlas.plans.gold import build_florida, build_texas
from license_atlas.plans.history import rebuild_days
from license_atlas.plans.ingest import ingest, load_downloads
from license_atlas.plans.mapping import export_state, merge_exports
from license_atlas.plans.refresh import refresh
from license_atlas.plans.warehouse import Warehouse
from license_atlas.profiles import FLORIDA, REGISTRY, STATES, TEXAS
from license_atlas.queries.catalog import QUERIES
from license_atlas.schemas import GOLD, INPUT_TABLES, NATIONAL_EXPORT, STATE_EXPORT
from license_atlas.session import start_session
from license_atlas.sources.commits import VersionedOutput
from license_atlas.sources.database import Database
from license_atlas.sources.exports import CsvExport, publish_geojson
from license_atlas.sources.files import get_input_files
from license_atlas.sources.inputs import Inputs
from license_atlas.sources.landed import read_landed_lines
from license_atlas.sources.tables import Table, publish

TOKEN_VARIABLE = "GEOCODER_ACCESS_TOKEN"

_LAYOUTS = {
    "fl_licenses": FLORIDA.layout,
    "tx_licenses": TEXAS.layout,
    "tax_outlets": REGISTRY,
}

log = logging.getLogger("license_atlas")


def _load_extracts(
    spark: SparkSession, args: Namespace, *names: str
) -> list[DataFrame]:
    """Load the named extracts from the input tables or from one day's downloads."""
    if args.data:
        inputs = Inputs(spark, args.data)
        return [
            inputs.optional(n) if _LAYOUTS[n].is_optional else inputs[n] for n in names
        ]
    day = args.day or datetime.datetime.now(datetime.UTC).date()
    lines = read_landed_lines(spark, args.landed, day)
    if args.quoted_line_breaks:
        is_multiline = lines.feed.isin(args.quoted_line_breaks)
        lines = lines.filter(~is_multiline).union(
            rejoin_quoted_lines(lines.filter(is_multiline))
        )
    else:
        lines = rejoin_quoted_lines(lines)

    def load_extract(name: str) -> DataFrame:
        layout = (
            _LAYOUTS[name].widened() if args.wide else _LAYOUTS[name]
        ).for_whole_files()
        records = ingest(lines, layout, f"{args.out}/ingested/{name}").rows
        if args.undo_renames and layout.keeps_other_columns:
            records = undo_renames(records, layout)
        return with_input_order(records, layout)

    return list(map(load_extract, names))


def _create_standardizer(spark: SparkSession, args: Namespace) -> Standardizer:
    if args.tagger:
        return AddressTagger(Classifier.load(spark, args.tagger)).standardize
    if not args.usaddress:
        return standardize_by_grammar
    if parser := installed_parser():
        return by_parser(parser)
    raise ConfigurationError("--usaddress needs the usaddress package")


def _geocoder(args: Namespace) -> LiveGeocoder:
    token = os.environ.get(TOKEN_VARIABLE)
    search = (
        AddressSearchClient(args.search_url, token)
        if args.search_url and token
        else None
    )
    return LiveGeocoder(BatchUploadClient(args.batch_url), search)


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from the extracts to the national export."""
    standardize = _create_standardizer(spark, args)
    warehouse = Warehouse(spark, args.out)
    refresh(
        *_load_extracts(spark, args, *_LAYOUTS), _geocoder(args), warehouse, standardize
    )


def _cmd_gold(spark: SparkSession, args: Namespace) -> None:
    """Replace one state's raw snapshot and gold table."""
    standardize = _create_standardizer(spark, args)
    warehouse = Warehouse(spark, args.out)
    database = Database.from_settings(spark) if args.to_database else None
    if args.state == FLORIDA.code:
        extracts = _load_extracts(spark, args, "fl_licenses")
        gold = build_florida(*extracts, warehouse, standardize)
    else:
        extracts = _load_extracts(spark, args, "tx_licenses", "tax_outlets")
        gold = build_texas(*extracts, warehouse, standardize)
    if database:
        database.replace_raw(
            args.state, _flatten_records(replace_null_markers(extracts[0]))
        )
        database.replace_gold(args.state, gold.rows, GOLD[args.state])


def _flatten_records(records: DataFrame) -> DataFrame:
    """Flatten records for a SQL table: serialize arrays and maps as JSON, and drop structs.

    Input order is then recorded only by file and line.
    """
    dtypes = dict(records.dtypes)
    as_json = {
        n: F.to_json(n)
        for n, dtype in dtypes.items()
        if dtype.startswith(("array", "map"))
    }
    return records.withColumns(as_json).drop(
        *[n for n in dtypes if dtypes[n].startswith("struct")]
    )


def _cmd_map(spark: SparkSession, args: Namespace) -> None:
    """Geocode one state's new locations and replace its export."""
    state = args.state
    warehouse = Warehouse(spark, args.out)
    if args.from_database:
        gold = Database.from_settings(spark).read_gold(state)
    else:
        gold = Table(
            spark, args.gold or warehouse.gold(state).path, GOLD[state]
        ).read_input()
    if args.cache_table:
        cache = DatabaseCache(Database.from_settings(spark), args.cache_table)
    else:
        cache = GeoCache(spark, args.cache) if args.cache else warehouse.cache()
    export_state(
        gold,
        STATES[state],
        _geocoder(args),
        cache,
        warehouse.geocode_run(state),
        CsvExport(
            spark,
            args.export or warehouse.state_export(state).path,
            STATE_EXPORT[state],
        ),
    )


def _cmd_merge(spark: SparkSession, args: Namespace) -> None:
    """Union the state exports into the national export."""
    exports = {
        state: CsvExport(spark, path, STATE_EXPORT[state])
        for state, path in args.exports
    }
    merge_exports(exports, CsvExport(spark, args.national, NATIONAL_EXPORT))


def _cmd_geojson(spark: SparkSession, args: Namespace) -> None:
    """Convert the national export to a GeoJSON layer for map viewers."""
    publish_geojson(
        CsvExport(spark, args.national, NATIONAL_EXPORT).read_input(), args.layer
    )


def _cmd_land(spark: SparkSession, args: Namespace) -> None:
    """Write all downloaded files to the `feed_lines` input table, one record per line."""
    lines = rejoin_quoted_lines(read_landed_lines(spark, args.landed))
    publish(lines, f"{args.data}/feed_lines.parquet")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the downloads for all days into raw tables and list files that yielded no rows."""
    result = load_downloads(spark, args.landed, args.out, args.state or STATES)
    result.manifest.filter("status != 'loaded'").show(truncate=False)


def _cmd_rebuild_days(spark: SparkSession, args: Namespace) -> None:
    """Backfill the gold tables for the given days, or for all missing days."""
    rebuild_days(
        Inputs(spark, args.data)["feed_lines"], f"{args.out}/gold_by_day", args.day
    )


def _cmd_import_cache(spark: SparkSession, args: Namespace) -> None:
    """Import keys from another geocode cache, stored in Parquet files or the SQL database."""
    cache = Warehouse(spark, args.out).cache()
    if args.parquet:
        reader = spark.read.schema(INPUT_TABLES["geo_cache"])
        cache.import_files(
            get_input_files(reader.parquet(args.parquet, recursiveFileLookup=True))
        )
    else:
        entries = Database.from_settings(spark).read_cache(args.table)
        log.info("imported %d keys", cache.extend(repair_keys(entries)).count())


def _cmd_compact_cache(spark: SparkSession, args: Namespace) -> None:
    """Compact the cache to one point per key and recompute its bucket count."""
    log.info(
        "the cache has %d keys", Warehouse(spark, args.out).cache().compact().count()
    )


def _cmd_runs(spark: SparkSession, args: Namespace) -> None:
    """Print each geocoder run's number, state, provider, keys requested and keys found."""
    for run in summarize_runs(
        read_run_history(spark, Warehouse(spark, args.out).runs_path)
    ).collect():
        print(*run, sep="\t")


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a job or report by name, and store its result under results/."""
    query = QUERIES[args.name]
    options = (
        {"out_dir": args.out}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    publish(query(spark, args.data, **options), f"{args.out}/results/{args.name}").show(
        args.show
    )


def _cmd_folders(spark: SparkSession, args: Namespace) -> None:
    """Print an output's current folders, or the superseded ones that can be deleted."""
    output = VersionedOutput(spark, args.path)
    for folder in (
        output.superseded_folders() if args.superseded else output.input_paths()
    ):
        print(folder)


def _parse_state_and_path(text: str) -> tuple[str, str]:
    state, _, path = text.partition("=")
    if state not in STATES or not path:
        raise ArgumentTypeError(f"expected STATE=PATH with one of {', '.join(STATES)}")
    return state, path


def _build_parser() -> ArgumentParser:
    day_opts = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    data_help = "folder of the input tables"
    landed_help = "folder of downloads, as DAY/FEED/FILE"

    out = ArgumentParser(add_help=False)
    out.add_argument(
        "--out", required=True, help="folder in which the jobs keep their tables"
    )

    data = ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help=data_help)

    extracts = ArgumentParser(add_help=False)
    source_group = extracts.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=data_help)
    source_group.add_argument("--landed", help=landed_help)
    extracts.add_argument(
        "--day", **day_opts, help="day of the downloads (default: today in UTC)"
    )
    extracts.add_argument(
        "--wide", action="store_true", help="allow Florida files of any width"
    )
    extracts.add_argument(
        "--quoted-line-breaks",
        action="append",
        choices=[feed for layout in _LAYOUTS.values() for feed in layout.feeds],
        metavar="FEED",
        help="look for line breaks inside quotes only in this feed, not in all; may be repeated",
    )
    extracts.add_argument(
        "--undo-renames", action="store_true", help="find renamed Texas columns"
    )
    addr_group = extracts.add_mutually_exclusive_group()
    addr_group.add_argument(
        "--tagger", help="standardize addresses with this saved tagger"
    )
    addr_group.add_argument(
        "--usaddress", action="store_true", help="or with the usaddress package"
    )

    services = ArgumentParser(add_help=False)
    services.add_argument(
        "--batch-url", required=True, help="endpoint of the batch geocoder"
    )
    services.add_argument(
        "--search-url", help=f"per-address geocoder, used with ${TOKEN_VARIABLE}"
    )

    parser = ArgumentParser(prog="license_atlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _cmd_refresh, extracts, services, out)

    gold_cmd = add_command("gold", _cmd_gold, extracts, out)
    gold_cmd.add_argument("state", choices=STATES)
    gold_cmd.add_argument(
        "--to-database", action="store_true", help="also replace the SQL tables"
    )

    map_cmd = add_command("map", _cmd_map, services, out)
    map_cmd.add_argument("state", choices=STATES)
    map_cmd.add_argument(
        "--from-database", action="store_true", help="read the SQL gold table"
    )
    map_cmd.add_argument(
        "--cache-table", help="keep the cache in this table of the SQL database"
    )
    for name in ("gold", "cache", "export"):
        map_cmd.add_argument(
            f"--{name}", help=f"location of the {name}, if not under --out"
        )

    merge_cmd = add_command("merge", _cmd_merge)
    merge_cmd.add_argument(
        "exports", nargs="+", type=_parse_state_and_path, metavar="STATE=PATH"
    )
    merge_cmd.add_argument(
        "--national", required=True, help="location of the national export"
    )

    geojson_cmd = add_command("geojson", _cmd_geojson)
    geojson_cmd.add_argument(
        "--national", required=True, help="location of the national export"
    )
    geojson_cmd.add_argument(
        "--layer", required=True, help="location of the GeoJSON layer"
    )

    add_command("land", _cmd_land, data).add_argument(
        "--landed", required=True, help=landed_help
    )
    load_cmd = add_command("load", _load, out)
    load_cmd.add_argument("--landed", required=True, help=landed_help)
    load_cmd.add_argument(
        "--state", action="append", choices=STATES, help="load only this state"
    )
    add_command("rebuild-days", _cmd_rebuild_days, data, out).add_argument(
        "--day", **day_opts, action="append"
    )
    cache_group = add_command(
        "import-cache", _cmd_import_cache, out
    ).add_mutually_exclusive_group()
    cache_group.add_argument(
        "--table", default="geo_cache", help="table of the SQL database"
    )
    cache_group.add_argument(
        "--parquet", help="file or folder; only changed files are read again"
    )
    add_command("compact-cache", _cmd_compact_cache, out)
    add_command("runs", _cmd_runs, out)

    query_cmd = add_command("query", _cmd_query, data, out)
    query_cmd.add_argument("name", choices=QUERIES, metavar="NAME")
    query_cmd.add_argument(
        "--show", type=int, default=20, help="number of rows to print"
    )
    query_cmd.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )

    folders_cmd = add_command("folders", _cmd_folders)
    folders_cmd.add_argument("path")
    folders_cmd.add_argument("--superseded", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or start_session(), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
