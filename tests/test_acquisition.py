"""Tests for fetching, extracting and storing archives, and merging them into person records."""

import io
import random
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pytest
import requests
from doorstep.plans import reconcile, refresh
from doorstep.queries import downloads
from doorstep.sources.hosts import RecordedHost
from doorstep.sources.tables import Tables
from doorstep.streaming.downloads import ingest_archives
from tests.support import plain_files as plain
from tests.support.builders import (
    read_rows,
    build_spss_file,
    write_tables,
    build_zip_file,
)
from tests.support.compare import assert_rows_equal
from tests.support.plain_coverage import (
    available_surveys,
    group_rows,
    manifest_links,
    parse_period_years,
)
from tests.support.stopping import stopped_at


class SpyHost:
    """A `RecordedHost` wrapper that tracks the surveys requested in the most recent fetch."""

    def __init__(self, spark, data_dir):
        self._host = RecordedHost(Tables(spark, data_dir)["host_responses"])
        self.asked = None

    def fetch(self, links_df, root):
        self.asked = {row.survey for row in links_df.collect()}
        return self._host.fetch(links_df, root)


def get_size_and_hash(body):
    return len(body), sha256(body).hexdigest()


def fetch_listed_bodies(data_dir):
    links = {
        survey: line["link"]
        for survey, line in plain.get_first_line_by_survey(data_dir).items()
    }
    return plain.fetch_all(data_dir, links)


def expected_inventory(data_dir):
    rows = []
    for survey, body in fetch_listed_bodies(data_dir).items():
        if body is None or (entries := plain.read_zip_entries(body)) is None:
            rows.append(
                (
                    survey,
                    "fetch_error" if body is None else "bad_archive",
                    None,
                    None,
                    None,
                )
            )
            continue
        rows.append((survey, "archive", f"{survey}.zip", *get_size_and_hash(body)))
        for name, (_, member) in plain.flatten(entries).items():
            rows.append((survey, plain.kind_of(name), name, *get_size_and_hash(member)))
    return rows


@pytest.fixture
def three_surveys(tmp_path):
    """Write tables where survey A has a valid ZIP, B a sign-in page and C an unknown link."""
    bodies = {
        "A": build_zip_file(("x/hl.sav", b"data"), ("x/read.txt", b"paper")),
        "B": b"Sign in",
    }
    lines = [
        {"line_no": n, "iso": iso, "round": "HELS5", "year": "2014", "link": iso}
        for n, iso in enumerate("ABC")
    ]
    responses = [
        {"url": url, "http_status": 200, "body": body} for url, body in bodies.items()
    ]
    return write_tables(
        tmp_path / "tables", {"download_list": lines, "host_responses": responses}
    )


def test_archive_members(spark, data_dir, tmp_path):
    responses = (
        row
        for row in read_rows(data_dir, "host_responses")
        if row["http_status"] == 200
    )
    archives = {row["url"]: plain.read_zip_entries(row["body"]) for row in responses}
    expected = [
        (
            url,
            path,
            name,
            plain.kind_of(name),
            *get_size_and_hash(body),
            plain.flatten(entries)[name][0] == path,
        )
        for url, entries in archives.items()
        for path, body in dict(entries or []).items()
        for name in path.split("/")[-1:]
    ]
    assert_rows_equal(
        downloads.archive_members(spark, data_dir, str(tmp_path)), expected
    )
    bad_archives_df = spark.read.csv(
        str(tmp_path / "bad_archives"), header=True
    ).select("url")
    assert_rows_equal(
        bad_archives_df,
        [(url,) for url, entries in archives.items() if entries is None],
    )


def test_rerun_with_extra_variables_remerges_completed_surveys(spark, tmp_path):
    roster_sav = build_spss_file(["LN", "WS1"], [[1, 4]])
    body = build_zip_file(
        ("hl.sav", roster_sav), ("wm.sav", build_spss_file(["LN"], [[1]]))
    )
    responses = [{"url": "u", "http_status": 200, "body": body}]
    host = SpyHost(spark, write_tables(tmp_path / "in", {"host_responses": responses}))
    surveys_df = spark.createDataFrame([("A_HELS5_2014", "u")], ["survey", "link"])
    for extra_variables in ([], ["WS1"]):
        refresh.acquire_and_merge_surveys(
            surveys_df, host, str(tmp_path), extra_variables
        )
    people_df = refresh.SurveyWarehouse(spark, str(tmp_path)).collection.people()
    assert_rows_equal(people_df.select("ws1"), [("4.0",)])
    assert not host.asked


def test_full_refresh_applies_new_rule_and_tolerance_after_failed_run(spark, tmp_path):
    catalogue_row = {"round": "HELS5", "country": "New Tavia", "datasets": "Available"}
    tables = {
        "survey_catalogue": [
            catalogue_row | {"year": year} for year in ("2001", "2010", "2014")
        ],
        "country_codes": [{"country_id": "TAVIA", "country_name_en": "New Tavia"}],
        "observations": [
            {"obs_id": y, "note": f"New Tavia HELS {y}."} for y in (2010, 2015)
        ],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    inputs = reconcile.Reconciliation.from_tables(Tables(spark, input_dir))
    host = SpyHost(spark, input_dir)
    output_dir = str(tmp_path / "out")
    with stopped_at(refresh.SurveyWarehouse, "merge_new_surveys"):
        refresh.full_refresh(inputs, host, output_dir)
    assert len(host.asked) == 3
    refresh.full_refresh(
        replace(inputs, rule="corrected"), host, output_dir, tolerance_years=1
    )
    assert host.asked == {"TAVIA_HELS5_2001"}
