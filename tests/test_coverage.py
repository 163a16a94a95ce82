"""Test catalogue and citation reconciliation against a pure Python reference implementation."""

import csv
from pathlib import Path
from urllib.parse import unquote

import pytest

from doorstep.operators import reconciliation
from doorstep.plans import reconcile
from doorstep.queries import citations, coverage, downloads
from doorstep.sources.tables import Tables
from tests.support import plain_coverage as plain
from tests.support.builders import read_rows, write_tree
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.plain_coverage import group_rows, parse_period_years
from tests.support.plain_files import get_first_line_by_survey


def read_csv_rows(directory):
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def export_spreadsheet_csv(data_dir, table, output_dir):
    """Write a table as a spreadsheet-style CSV: BOM, uppercase headers and reordered columns."""
    rows = read_rows(data_dir, table)
    path = output_dir / f"{table}.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["", *(name.upper() for name in reversed(rows[0]))])
        writer.writerows([n, *reversed(row.values())] for n, row in enumerate(rows))
    return str(path)


def test_mismatch_report_from_pages_and_csv_files(spark, data_dir, tmp_path):
    pages = {
        row["page_path"]: row["html"].encode()
        for row in read_rows(data_dir, "saved_pages")
    }
    tables = ("survey_catalogue", "observations", "country_codes", "country_aliases")
    inputs = reconcile.Reconciliation.from_files(
        spark,
        write_tree(tmp_path / "pages", pages),
        *(export_spreadsheet_csv(data_dir, t, tmp_path) for t in tables),
    )
    write_tree(
        tmp_path / "out",
        {"mismatch_report/part-old.csv": b"row_no\n0\n", "notes.txt": b""},
    )

    report_df = reconcile.report_mismatches(inputs, str(tmp_path / "out"))

    expected = plain.mismatch_report(data_dir)
    assert_rows_equal(report_df, expected)
    written_rows = read_csv_rows(tmp_path / "out/mismatch_report")
    assert [int(row["row_no"]) for row in written_rows] == list(range(len(expected)))
    assert len(read_csv_rows(tmp_path / "out/unmatched_names")) == len(
        run_sql("unmatched_names", data_dir)
    )
    assert (tmp_path / "out/notes.txt").exists()


def test_available_surveys(spark, data_dir):
    assert_rows_equal(
        coverage.available_surveys(spark, data_dir), plain.available_surveys(data_dir)
    )


def test_download_manifest_rows_and_csv_header(spark, data_dir, tmp_path):
    manifest_df = coverage.download_manifest(spark, data_dir, str(tmp_path))
    assert_rows_equal(manifest_df, plain.download_manifest(data_dir))
    for path in (tmp_path / "download_manifest").glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfiso,round,")


def test_near_matches(spark, data_dir):
    expected = {
        (row["iso"], row["round"], row["year"], period, len(shared_years))
        for row, periods in plain.get_uncited_with_cited_periods(data_dir)
        for period in periods
        if (
            shared_years := parse_period_years(row["year"]) & parse_period_years(period)
        )
    }
    assert expected
    assert_rows_equal(coverage.near_matches(spark, data_dir), expected)


def test_gap_tolerance_sweep(spark, data_dir):
    distances = {
        (row["iso"], row["round"], row["year"]): [
            abs(year - cited_year)
            for year in parse_period_years(row["year"])
            for p in periods
            for cited_year in parse_period_years(p)
        ]
        for row, periods in plain.get_uncited_with_cited_periods(data_dir)
    }
    expected = []
    for tolerance in range(4):
        gaps = [
            key[0]
            for key, diffs in distances.items()
            if all(d > tolerance for d in diffs)
        ]
        expected.append(
            (tolerance, len(distances) - len(gaps), len(gaps), len(set(gaps)))
        )
    assert_rows_equal(coverage.gap_tolerance_sweep(spark, data_dir), expected)


def test_tolerance_sweep_returns_zeros_for_empty_report(spark):
    report_df = spark.createDataFrame(
        [], ", ".join(f"{c} string" for c in plain.REPORT_COLUMNS)
    )
    assert_rows_equal(
        reconciliation.sweep_tolerance(report_df), [(n, 0, 0, 0) for n in range(4)]
    )


@pytest.mark.parametrize(
    ("tolerance", "left"), [(0, ["2012", "2015", "soon"]), (1, ["2012", "soon"])]
)
def test_adjacent_years_are_gaps_unless_within_tolerance(spark, tolerance, left):
    catalogue_rows = [
        {"iso": "TAVIA", "country_x": "Tavia", "year": y}
        for y in ("2012", "2015", "2016", "soon")
    ]
    citation_row = {"iso": "TAVIA", "country_y": "Tavia", "year": "2016-2017"}
    schema = ", ".join(f"{c} string" for c in plain.REPORT_COLUMNS)
    manifest_df = reconciliation.download_manifest(
        spark.createDataFrame([*catalogue_rows, citation_row], schema), tolerance
    )
    assert sorted(row.year for row in manifest_df.collect()) == left


def test_false_gaps(spark, data_dir):
    holdings = group_rows(run_sql("corrected_holdings", data_dir), "iso")
    expected = []
    for iso, round_name, year in group_rows(
        plain.download_manifest(data_dir), "iso", "round", "year"
    ):
        if matches := [
            h
            for h in holdings[iso,]
            if parse_period_years(h["year"]) & parse_period_years(year)
        ]:
            observation_count = sum(h["observations"] for h in matches)
            has_exact_match = any(h["year"] == year for h in matches)
            expected.append(
                (
                    iso,
                    round_name,
                    year,
                    len(matches),
                    observation_count,
                    has_exact_match,
                )
            )
    assert expected
    assert_rows_equal(coverage.false_gaps(spark, data_dir), expected)


def test_link_coverage_audit(spark, data_dir):
    catalogue_by_key = group_rows(
        read_rows(data_dir, "survey_catalogue"), *plain.LISTING_KEY
    )
    links_by_key = group_rows(plain.page_links(data_dir), *plain.LISTING_KEY)
    expected = []
    for key in {*catalogue_by_key, *links_by_key}:
        available_count = sum(
            row["datasets"] == "Available" for row in catalogue_by_key[key]
        )
        links = [row["link"] for row in links_by_key[key]]
        findings = {
            "not_in_catalogue": not catalogue_by_key[key],
            "not_marked_available": not available_count,
            "no_link": not links,
            "several_links": len(set(links)) > 1,
            "ok": True,
        }
        if available_count or links:
            counts = (
                len(catalogue_by_key[key]),
                available_count,
                len(links),
                len(set(links)),
            )
            expected.append((*key, *counts, next(filter(findings.get, findings))))
    assert_rows_equal(coverage.link_coverage_audit(spark, data_dir), expected)


def test_link_field_check(spark, data_dir):
    expected = []
    for line in read_rows(data_dir, "download_list"):
        year, country, round_name = plain.parse_link_fields(line["link"]).values()
        _, iso = plain.standardiser(data_dir)("catalogue", country)
        parsed = (year, round_name, iso)
        fields_match = None not in parsed and parsed == (
            line["year"],
            line["round"],
            line["iso"],
        )
        decoded = line["link"] and unquote(line["link"])
        expected.append(
            (line["line_no"], decoded, year, country, round_name, iso, fields_match)
        )
    assert_rows_equal(downloads.link_field_check(spark, data_dir), expected)


def test_alias_suggestions_find_all_candidates(spark, data_dir):
    codes = [
        (row["country_name_en"], row["country_id"])
        for row in read_rows(data_dir, "country_codes")
    ]
    expected = []
    for row in run_sql("unmatched_names", data_dir):
        if row["stage"] == "after" and row["country"] is not None:
            raw = row["country"].lower()
            candidates = (
                code for code in codes if abs(len(code[0].lower()) - len(raw)) <= 2
            )
            scored = (
                (plain.edit_distance(raw, code[0].lower()), *code)
                for code in candidates
            )
            matches = [candidate for candidate in scored if candidate[0] <= 2]
            distance, name, iso = min(matches, default=(None, None, None))
            expected.append(
                (row["origin"], row["country"], name, iso, distance, len(matches))
            )
    assert_rows_equal(citations.alias_suggestions(spark, data_dir), expected)


def test_download_list_merge_is_correct_and_idempotent(spark, data_dir, tmp_path):
    old = {
        survey: line["link"]
        for survey, line in get_first_line_by_survey(data_dir).items()
    }
    new = plain.manifest_links(data_dir)
    expected = [(survey, "added", new[survey]) for survey in new.keys() - old.keys()]
    expected += [(survey, "retired", old[survey]) for survey in old.keys() - new.keys()]
    for survey in old.keys() & new.keys():
        relinked = new[survey] not in (None, old[survey])
        expected.append(
            (survey, "relinked", new[survey])
            if relinked
            else (survey, "kept", old[survey])
        )

    assert_rows_equal(
        coverage.download_list_merge(spark, data_dir, str(tmp_path)), expected
    )
    target_table = reconcile.get_download_list_table(spark, str(tmp_path))
    expected_state = [
        (survey, link, action == "retired") for survey, action, link in expected
    ]
    assert_rows_equal(target_table.read(), expected_state)

    manifest_df = spark.createDataFrame(
        list(new.items()), "filename string, link string"
    )
    rerun_df = reconcile.merge_download_list(
        Tables(spark, data_dir)["download_list"], manifest_df, str(tmp_path)
    )
    assert {row["action"] for row in collect_rows(rerun_df)} == {"kept", "retired"}
    assert_rows_equal(target_table.read(), expected_state)
