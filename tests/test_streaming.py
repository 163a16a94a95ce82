"""Tests that each streaming job matches the batch result after out-of-order input and a restart."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import count, count_distinct, expr

from doorstep.operators.countries import Countries
from doorstep.sources.tables import Tables
from doorstep.stores.batch_tables import KeyedTable
from doorstep.streaming import citations, downloads, people
from doorstep.streaming.arrivals import (
    read_parquet_stream,
    run_streams,
    parquet_stream_writer,
)
from doorstep.streaming.first_arrivals import RANGE_BITS, deduplicate_by_id
from tests.support import plain_coverage, plain_files
from tests.support.builders import read_rows, write_rows
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.plain_coverage import group_rows, parse_period_years
from tests.support.stopping import stopped_after, stopped_at


class TwoBatchFeed:
    """Streaming test source that delivers a table's rows in two batches, in random order."""

    def __init__(self, spark, data_dir, table_name, folder):
        self._table = table_name
        self._folder = folder / f"arriving_{table_name}"
        self._rows = read_rows(data_dir, table_name)
        Random(2).shuffle(self._rows)
        self.deliver(0)
        self.stream = read_parquet_stream(spark, str(self._folder), table_name)

    def deliver(self, batch_no):
        write_rows(
            self._folder / f"{batch_no}.parquet", self._table, self._rows[batch_no::2]
        )


@pytest.fixture
def feed(spark, data_dir, tmp_path):
    return lambda table_name: TwoBatchFeed(spark, data_dir, table_name, tmp_path)


@pytest.fixture
def countries(spark, data_dir):
    return Countries.from_tables(Tables(spark, data_dir))


def run_with_restart(job, sources, injected_failure):
    """Process the first batch of each source, fail during the second, then restart the job."""
    job()
    for source in sources:
        source.deliver(1)
    with injected_failure:
        job()
    return job()


def distinct(observations):
    return list({row["obs_id"]: row for row in observations}.values())


def test_holdings(feed, countries, data_dir, tmp_path):
    observations = feed("observations")
    result_df = run_with_restart(
        lambda: citations.maintain_holdings(
            observations.stream, countries, str(tmp_path)
        ),
        [observations],
        stopped_after(KeyedTable, "accumulate"),
    )
    citation_rows = distinct(plain_coverage.get_citations(data_dir))
    expected = []
    for key, rows in group_rows(citation_rows, "country", "year", "iso").items():
        load_times = [row["loaded_at"] for row in rows]
        expected.append((*key, len(rows), min(load_times), max(load_times)))
    assert_rows_equal(result_df, expected)


def test_deduplicates_ids_with_one_state_row_per_range(spark, tmp_path):
    # This hour occurs twice in the test time zone, when daylight saving time ends.
    ambiguous_ts = datetime(2024, 4, 6, 13, 30, 0, 7, tzinfo=UTC)
    batches = [[*range(0, 70_000, 2), 4, -1, 2**62], [*range(70_000), -1, -(2**63)]]
    for batch_no, ids in enumerate(batches):
        rows = [{"obs_id": obs_id, "loaded_at": ambiguous_ts} for obs_id in ids]
        write_rows(tmp_path / f"in/{batch_no}.parquet", "observations", rows)
        deduplicated_df = deduplicate_by_id(
            read_parquet_stream(spark, f"{tmp_path}/in", "observations"), "obs_id"
        )
        run_streams(
            {"ids": parquet_stream_writer(deduplicated_df, f"{tmp_path}/out")},
            str(tmp_path),
            None,
        )

    grouped = spark.read.parquet(f"{tmp_path}/out").groupBy("loaded_at", "note")
    counts_df = grouped.agg(count("*"), count_distinct("obs_id"))
    assert_rows_equal(counts_df, [(ambiguous_ts, None, 70_003, 70_003)])
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoints/ids").count() == 6
    )


def test_open_gaps(spark, feed, countries, data_dir, tmp_path):
    observations = feed("observations")
    catalogue_df = Tables(spark, data_dir)["survey_catalogue"]
    result_df = run_with_restart(
        lambda: citations.maintain_open_gaps(
            observations.stream, catalogue_df, countries, str(tmp_path)
        ),
        [observations],
        stopped_after(KeyedTable, "upsert"),
    )
    citations_by_iso = group_rows(run_sql("corrected_citations", data_dir), "iso")
    expected = []
    for survey in run_sql("survey_citation_counts", data_dir):
        matches = [
            row
            for row in citations_by_iso[survey["iso"],]
            if parse_period_years(row["year"]) & parse_period_years(survey["year"])
        ]
        closed_at, closed_by = min(
            ((row["loaded_at"], row["obs_id"]) for row in matches), default=(None, None)
        )
        expected.append(
            survey
            | {"is_open": not matches, "closed_at": closed_at, "closed_by": closed_by}
        )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("stopped", [stopped_at, stopped_after])
def test_daily_citations(spark, feed, data_dir, tmp_path, stopped):
    observations = feed("observations")
    result_df = run_with_restart(
        lambda: citations.maintain_daily_citations(observations.stream, str(tmp_path)),
        [observations],
        stopped(KeyedTable, "upsert"),
    )
    citing_obs_ids = {row["obs_id"] for row in plain_coverage.get_citations(data_dir)}
    rows = distinct(read_rows(data_dir, "observations"))
    rows_by_day = group_rows(
        (
            row | {"day": row["published_at"] and row["published_at"].date()}
            for row in rows
        ),
        "day",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "undated_observations")),
        rows_by_day.pop((None,), []),
    )
    expected = []
    for (day,), rows in rows_by_day.items():
        late_count = sum(
            row["loaded_at"] - row["published_at"] > timedelta(hours=24) for row in rows
        )
        expected.append(
            (
                day,
                len(rows),
                sum(row["obs_id"] in citing_obs_ids for row in rows),
                late_count,
            )
        )
    assert_rows_equal(result_df, expected)
    id_ranges = {
        row["obs_id"] >> RANGE_BITS for rows in rows_by_day.values() for row in rows
    }
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoints/days")
    assert state_df.count() == len(id_ranges)


def test_latest_links(feed, data_dir, tmp_path):
    pages = feed("saved_pages")
    result_df = run_with_restart(
        lambda: downloads.maintain_latest_links(pages.stream, str(tmp_path)),
        [pages],
        stopped_after(KeyedTable, "accumulate"),
    )
    links = plain_coverage.page_links(data_dir)
    expected = []
    for key, rows in group_rows(links, *plain_coverage.LISTING_KEY).items():
        if None not in key:
            by_page = sorted(group_rows(rows, "saved_at", "page_path").items())
            ((first_seen, _), _), ((last_seen, path), latest_rows) = (
                by_page[0],
                by_page[-1],
            )
            link = min(row["link"] for row in latest_rows)
            expected.append((*key, link, path, first_seen, last_seen, len(rows)))
    assert_rows_equal(result_df, expected)


def test_archive_ingestion(spark, feed, data_dir, tmp_path):
    responses = feed("host_responses")
    downloads.ingest_archives(responses.stream, str(tmp_path))
    # Delete the commit files to simulate a failure just after the write, so the batch is replayed.
    for commit_file in (tmp_path / "checkpoints/members/commits").iterdir():
        commit_file.unlink()
    responses.deliver(1)
    downloads.ingest_archives(responses.stream, str(tmp_path))
    log_df = downloads.ingest_archives(responses.stream, str(tmp_path))

    expected_log, expected_members = [], []
    for row in (
        row
        for row in read_rows(data_dir, "host_responses")
        if row["http_status"] == 200
    ):
        entries = plain_files.read_zip_entries(row["body"])
        extracted = {
            name: content
            for name, (_, content) in plain_files.flatten(entries or []).items()
        }
        kind_counts = Counter(map(plain_files.kind_of, extracted))
        if entries is None:
            expected_log.append((row["url"], False, None, None, None, None))
            expected_members.append(
                (row["url"], "bad_archive", None, row["body"] or b"")
            )
        else:
            metrics = len(entries) - len(extracted), sum(map(len, extracted.values()))
            expected_log.append(
                (
                    row["url"],
                    True,
                    kind_counts["microdata"],
                    kind_counts["documentation"],
                    *metrics,
                )
            )
            expected_members += [
                (row["url"], plain_files.kind_of(name), name, extracted[name])
                for name in extracted
            ]
    assert_rows_equal(log_df, expected_log)
    members_df = spark.read.parquet(str(tmp_path / "members")).filter(
        "kind <> 'archive'"
    )
    concat_chunks = expr("listagg(body) WITHIN GROUP (ORDER BY chunk_no)")
    assert_rows_equal(
        members_df.dropna(subset="body")
        .groupBy("url", "kind", "name")
        .agg(concat_chunks),
        expected_members,
    )


@pytest.mark.parametrize("merged_batches", [2, 8])
def test_disagreements(spark, feed, data_dir, tmp_path, monkeypatch, merged_batches):
    monkeypatch.setattr("doorstep.stores.survey_history.MERGED_BATCHES", merged_batches)
    roster, women = feed("roster"), feed("women")
    variables_df = Tables(spark, data_dir)["module_variables"]
    result_df = run_with_restart(
        lambda: people.collect_disagreements(
            roster.stream, women.stream, variables_df, str(tmp_path)
        ),
        [roster, women],
        stopped_after(people.AppendTable, "append"),
    )
    records = [row for row in run_sql("decoded_records", data_dir) if row["round"] == 5]
    by_person = group_rows(records, "module", "person")
    pairs = (
        (
            w["record_id"],
            h["record_id"],
            w["survey"],
            h["answer"]["ed4a"],
            w["answer"]["wb4"],
        )
        for w in records
        if w["module"] == "wm"
        for h in by_person["hl", w["person"]]
    )
    assert_rows_equal(
        result_df, [pair for pair in pairs if pair[4] not in (None, pair[3])]
    )
