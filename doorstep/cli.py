"""Command-line interface. Each subcommand is a function whose parameters define its options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from doorstep import queries
from doorstep.operators.consistency import SCHOOL_LEVEL_COMPARISON, Comparison
from doorstep.operators.countries import Countries
from doorstep.operators.download_list import listed_surveys
from doorstep.operators.modules import Modules
from doorstep.operators.people import PersonMerge
from doorstep.plans import (
    acquire,
    check,
    households,
    ingest,
    load,
    merge,
    progress,
    publish,
    reconcile,
    refresh,
    retire,
    revalidate,
)
from doorstep.programme import PROGRAMME_NAME_CONF, all_wanted_variables
from doorstep.session import build_session
from doorstep.sources.file_tree import list_files
from doorstep.sources.hosts import Host, RecordedHost, WebHost
from doorstep.sources.listing_pages import extract_links, read_pages
from doorstep.sources.module_files import LENIENT_SPSS_CONF, module_file_inventory
from doorstep.sources.tables import Tables, read_download_list, read_table, save_table
from doorstep.stores.bucketed_modules import BucketedModules
from doorstep.stores.person_collection import PersonCollection
from doorstep.streaming import citations, downloads, people
from doorstep.streaming.arrivals import read_parquet_stream

_OPTIONS = {
    "aliases": {
        "help": "name corrections (origin, raw_name, canonical), CSV or Parquet"
    },
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "bucketed": {"help": "folder that bucket-tables has written"},
    "catalogue": {"help": "survey catalogue, CSV or Parquet"},
    "collection": {"help": "folder of a person collection"},
    "countries": {"help": "country list (country_id, country_name_en), CSV or Parquet"},
    "deliveries": {"help": "CSV files, or folders of them", "nargs": "+"},
    "download_list": {"help": "surveys to fetch, such as a manifest; CSV or Parquet"},
    "every": {"help": "keep running and look for files this often, as in '5 minutes'"},
    "extra": {"help": "further variables to load in every round", "nargs": "+"},
    "first": {
        "help": "take only this many surveys from the top of the list",
        "type": int,
    },
    "keep": {"help": "releases to keep of each survey, at least 1", "type": int},
    "manifest": {"help": "folder of a download manifest"},
    "name": {
        "help": "which query",
        "choices": sorted(queries.by_name()),
        "metavar": "NAME",
    },
    "observations": {
        "help": "extract of the indicator database with its notes, CSV or Parquet"
    },
    "output": {"help": "folder to write into"},
    "pages": {"help": "folder tree of saved listing pages"},
    "pair": {
        "help": "variables to compare",
        "nargs": 2,
        "metavar": ("ROSTER", "WOMEN"),
    },
    "report": {"help": "CSV files of a mismatch report"},
    "responses": {
        "help": "Parquet table of recorded responses to use in place of the network"
    },
    "root": {"help": "folder that holds data_downloaded"},
    "roster_arrivals": {
        "help": "folder in which Parquet files of roster records arrive"
    },
    "roster_line": {"help": "roster variable that the women's line number refers to"},
    "round_no": {"help": "round to check", "type": int},
    "rule": {
        "help": "how notes are read",
        "choices": [reconcile.STANDING, reconcile.CORRECTED],
    },
    "spss_files": {"help": "folder that holds SPSS files, at any depth"},
    "tables": {"help": "folder of the Parquet tables"},
    "tolerance_years": {
        "help": "count periods this far apart as one survey",
        "type": int,
    },
    "women_arrivals": {
        "help": "folder in which Parquet files of women's records arrive"
    },
}

_COMMANDS: list[Callable[..., DataFrame]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    run = options.pop("run")
    conf_args = {
        key: options.pop(key) for key in (PROGRAMME_NAME_CONF, LENIENT_SPSS_CONF)
    }
    spark_conf = {key: value for key, value in conf_args.items() if value}
    run(build_session(f"doorstep {run.__name__}", spark_conf), **options).show(
        truncate=40
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Household surveys on Spark."
    )
    parser.add_argument(
        "--programme",
        dest=PROGRAMME_NAME_CONF,
        metavar="NAME",
        help="the programme's name in ids, links and citations",
    )
    parser.add_argument(
        "--lenient-spss",
        dest=LENIENT_SPSS_CONF,
        action="store_const",
        const="true",
        help="also read SPSS files with text variables or ranges of missing codes",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for run in _COMMANDS:
        name = run.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for param in list(inspect.signature(run).parameters.values())[1:]:
            arg_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                **arg_kwargs,
                **_OPTIONS[param.name],
            )
    return parser


def _command(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    _COMMANDS.append(run)
    return run


@_command
def load_catalogue(spark, catalogue, output):
    """Load the catalogue's CSV export and flag rows that would break the reconciliation."""
    return load.load_catalogue(spark, catalogue, output)


@_command
def load_observations(spark, deliveries, output):
    """Merge CSV deliveries of the indicator database into a stored table."""
    return load.load_observations(spark, deliveries, output)


@_command
def page_links(spark, pages, output):
    """Extract the download links from saved listing pages."""
    return save_table(extract_links(read_pages(spark, pages)), f"{output}/page_links")


@_command
def mismatch_report(spark, pages, catalogue, observations, countries, aliases, output):
    """Report the surveys that are only downloadable or only cited."""
    paths = pages, catalogue, observations, countries, aliases
    return reconcile.report_mismatches(
        reconcile.Reconciliation.from_files(spark, *paths), output
    )


@_command
def download_manifest(spark, report, output, tolerance_years=0):
    """Build the manifest of national surveys to download from a mismatch report."""
    return reconcile.write_download_manifest(spark, report, output, tolerance_years)


@_command
def merge_download_list(spark, download_list, manifest, output):
    """Merge a new manifest into the stored download list."""
    list_df = read_download_list(spark, download_list)
    return reconcile.merge_download_list(
        list_df, reconcile.read_manifest(spark, manifest), output
    )


@_command
def pending_fetches(spark, download_list, root, output):
    """List the surveys whose archive is not stored yet."""
    pending_df = acquire.pending_fetches(read_download_list(spark, download_list), root)
    return save_table(pending_df, f"{output}/pending_fetches")


@_command
def fetch_archives(spark, download_list, root, responses=None):
    """Fetch the listed surveys' ZIPs without unpacking them."""
    list_df = read_download_list(spark, download_list)
    return acquire.fetch_archives(list_df, _host(spark, responses), root)


@_command
def acquire_archives(spark, download_list, root, first=None, responses=None):
    """Fetch, unpack and store the listed surveys."""
    list_df = read_download_list(spark, download_list)
    return acquire.acquire_archives(list_df, _host(spark, responses), root, first)


@_command
def revalidate_archives(spark, download_list, root, responses=None):
    """Fetch the listed surveys that are new or re-released, skipping up-to-date ones."""
    list_df = read_download_list(spark, download_list)
    return revalidate.revalidate_archives(list_df, _host(spark, responses), root)


@_command
def resume_extraction(spark, root):
    """Extract files from stored ZIPs that are missing from their survey folders."""
    return acquire.resume_extraction(spark, root)


@_command
def list_module_files(spark, root, output):
    """List the module files in the download tree and report which surveys can be merged."""
    return save_table(
        module_file_inventory(list_files(spark, root)), f"{output}/module_files"
    )


@_command
def file_codebook(spark, root, output):
    """Build the codebook of all downloaded module files."""
    return ingest.write_codebook(spark, root, output)


@_command
def ingest_answers(spark, root, output, extra=()):
    """Read the selected variables from all module files into one long-format table."""
    return ingest.ingest_answers(spark, root, output, extra)


@_command
def load_spss_files(spark, spss_files, output):
    """Load arbitrary SPSS files with all their string and numeric variables."""
    return ingest.load_spss_files(spark, spss_files, output)


@_command
def merge_files(spark, root, output, extra=()):
    """Merge the downloaded SPSS files into person tables and a variable dictionary."""
    return merge.write_people_from_files(spark, root, output, extra)


@_command
def merge_tables(spark, tables, output, extra=()):
    """Merge the module tables into person tables and a variable dictionary."""
    return merge.write_people(PersonMerge(Modules.read(spark, tables), extra), output)


@_command
def bucket_tables(spark, tables, output):
    """Bucket the module tables by person so that they can be joined without a shuffle."""
    return BucketedModules.save(Modules.read(spark, tables), output).keys


@_command
def merge_bucketed(spark, bucketed, output, extra=()):
    """Merge bucketed module tables into person tables and a variable dictionary."""
    return merge.write_people(
        PersonMerge(BucketedModules.open(spark, bucketed), extra), output
    )


@_command
def update_collection(spark, root, output, extra=()):
    """Add newly downloaded surveys to the person collection written by an earlier merge."""
    files = ingest.read_module_files(spark, root, output, all_wanted_variables(extra))
    collection = PersonCollection(spark, f"{output}/{merge.COLLECTION}")
    return merge.update_collection(merge.merge_of_files(files, extra), collection)


@_command
def retire_releases(spark, collection, keep):
    """Retire all but each survey's newest releases, and list the files that can be deleted."""
    return retire.retire_old_releases(spark, collection, keep)


@_command
def survey_progress(spark, tables, root, output):
    """Report each survey's pipeline progress, from the catalogue to the indicator database."""
    return progress.report_progress(Tables(spark, tables), root, output)


@_command
def check_files(spark, root, output, round_no=5, pair=None, roster_line="HL1"):
    """Compare an answer between the roster and the women's module in the SPSS files."""
    return check.check_module_files(
        spark, root, output, _parse_comparison(round_no, pair, roster_line)
    )


@_command
def check_tables(spark, tables, output, round_no=5, pair=None, roster_line="HL1"):
    """Compare an answer between the roster and the women's module in the module tables."""
    comparison = _parse_comparison(round_no, pair, roster_line)
    return check.write_consistency_report(
        Modules.read(spark, tables), output, comparison
    )


@_command
def archives_to_people(spark, download_list, output, extra=(), responses=None):
    """Acquire the listed surveys and merge their modules."""
    surveys_df = listed_surveys(read_download_list(spark, download_list))
    return refresh.acquire_and_merge_surveys(
        surveys_df, _host(spark, responses), output, extra
    )


@_command
def full_refresh(
    spark,
    pages,
    catalogue,
    observations,
    countries,
    aliases,
    output,
    rule=reconcile.STANDING,
    tolerance_years=0,
    extra=(),
    responses=None,
):
    """Find the coverage gaps, acquire those surveys and merge their person records."""
    paths = pages, catalogue, observations, countries, aliases
    inputs = replace(reconcile.Reconciliation.from_files(spark, *paths), rule=rule)
    return refresh.full_refresh(
        inputs, _host(spark, responses), output, extra, tolerance_years
    )


@_command
def steered_refresh(
    spark,
    pages,
    catalogue,
    observations,
    countries,
    aliases,
    output,
    rule=reconcile.CORRECTED,
    tolerance_years=1,
    extra=(),
    responses=None,
):
    """Record a decision on every downloadable survey; acquire and merge only the missing ones."""
    paths = pages, catalogue, observations, countries, aliases
    inputs = replace(reconcile.Reconciliation.from_files(spark, *paths), rule=rule)
    return refresh.selective_refresh(
        inputs, _host(spark, responses), output, extra, tolerance_years
    )


@_command
def full_interviews(spark, root, output):
    """Store all cases and variables from the SPSS files, plus each interview's full record."""
    return save_table(
        ingest.ingest_interview_records(spark, root, output), f"{output}/interviews"
    )


@_command
def household_table(spark, tables, output):
    """Aggregate the module tables to one row per household."""
    return households.write_households(Modules.read(spark, tables), output)


@_command
def publish_figures(spark, tables, output):
    """Add literacy figures for uncited surveys to the database written by load-observations."""
    countries = Countries.from_tables(Tables(spark, tables))
    return publish.publish_literacy_figures(
        Modules.read(spark, tables), countries, output
    )


@_command
def query(spark, name, tables, output):
    """Run a predefined query and write its output as Parquet to `result`."""
    query_fn = queries.by_name()[name]
    kwargs = (
        {"output": output} if "output" in inspect.signature(query_fn).parameters else {}
    )
    return save_table(query_fn(spark, tables, **kwargs), f"{output}/result")


@_command
def stream_holdings(spark, arrivals, tables, output, every=None):
    """Incrementally update the table of cited surveys as observations arrive."""
    observations_df = read_parquet_stream(spark, arrivals, "observations")
    countries = Countries.from_tables(Tables(spark, tables))
    return citations.maintain_holdings(observations_df, countries, output, every)


@_command
def stream_open_gaps(spark, arrivals, tables, output, every=None):
    """Close each coverage gap when an observation that cites it arrives."""
    observations_df = read_parquet_stream(spark, arrivals, "observations")
    static_tables = Tables(spark, tables)
    catalogue_df = static_tables["survey_catalogue"]
    countries = Countries.from_tables(static_tables)
    return citations.maintain_open_gaps(
        observations_df, catalogue_df, countries, output, every
    )


@_command
def stream_daily_citations(spark, arrivals, output, every=None):
    """Count incoming, citing and late observations per publication day."""
    observations_df = read_parquet_stream(spark, arrivals, "observations")
    return citations.maintain_daily_citations(observations_df, output, every)


@_command
def stream_latest_links(spark, arrivals, output, every=None):
    """Track each survey's latest link as saved pages arrive."""
    pages_df = read_parquet_stream(spark, arrivals, "saved_pages")
    return downloads.maintain_latest_links(pages_df, output, every)


@_command
def stream_archive_intake(spark, arrivals, output, every=None):
    """Unpack and classify archives as they arrive."""
    responses_df = read_parquet_stream(spark, arrivals, "host_responses")
    return downloads.ingest_archives(responses_df, output, every)


@_command
def stream_person_collection(spark, arrivals, output, extra=(), every=None):
    """Incrementally update the person collection as module files arrive."""
    files_df = read_parquet_stream(spark, arrivals, "survey_files")
    return people.maintain_person_collection(files_df, output, extra, every)


@_command
def stream_disagreements(
    spark, roster_arrivals, women_arrivals, tables, output, every=None
):
    """Compare school levels between separate streams of roster and women's records."""
    roster_df = read_parquet_stream(spark, roster_arrivals, "roster")
    women_df = read_parquet_stream(spark, women_arrivals, "women")
    variables_df = Tables(spark, tables)["module_variables"]
    return people.collect_disagreements(
        roster_df, women_df, variables_df, output, every=every
    )


def _host(spark: SparkSession, responses: str | None) -> Host:
    return (
        RecordedHost(read_table(spark, responses, "host_responses"))
        if responses
        else WebHost()
    )


def _parse_comparison(
    round_no: int, pair: Sequence[str] | None, roster_line: str
) -> Comparison:
    line_col = "ln" if roster_line.upper() == "HL1" else roster_line.lower()
    if pair is None:
        return replace(SCHOOL_LEVEL_COMPARISON, round_no=round_no, roster_line=line_col)
    return Comparison(round_no, pair[0].lower(), pair[1].lower(), roster_line=line_col)
