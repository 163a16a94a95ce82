"""Test the readers and writers. The corrupt files and malformed markup are synthetic."""

import io
import struct
from datetime import UTC, datetime

import numpy as np
import pytest
import requests
from hypothesis import strategies as st

from doorstep.plans import load
from doorstep.sources import file_tree
from doorstep.sources.csv_files import read_csv, write_csv
from doorstep.sources.hosts import RecordedHost, WebHost
from doorstep.sources.listing_pages import extract_links, read_pages
from doorstep.sources.tables import Tables
from tests.support import plain_coverage as plain
from tests.support.builders import (
    read_rows,
    read_tree,
    build_spss_file,
    make_variable,
    write_tree,
)
from tests.support.compare import assert_rows_equal, collect_rows

SAMPLE_SPSS_FILE = build_spss_file(
    [
        make_variable("Question", "¿Sí? ", {1: "Oui ", 2.5: "Sans réponse"}, [8, 9]),
        "hh1",
    ],
    [[1, 1000], [None, 0.5], [9, 2]] * 4,
)
values = st.none() | st.integers(-200, 300) | st.floats(-1e300, 1e300)


def test_distributed_listing_includes_nested_and_hidden_files(spark, tmp_path):
    files = {f"a/b/{n}/c/_{n} [x]%20:é.gz": b"x" * n for n in range(6)} | {
        ".hidden": b""
    }
    root = write_tree(tmp_path / "a root", files)
    listing_df = file_tree.list_files(spark, f"file:{root}", visit=3)
    assert_rows_equal(
        file_tree.read_files(listing_df, root).select("file_path", "body"),
        files.items(),
    )


def test_list_files_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        file_tree.list_files(spark, str(tmp_path / "mistyped"))


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("a/../../out", b"x")], "file_path string, body binary"
    )
    with pytest.raises(Exception, match="not a path inside the tree"):
        file_tree.write_files(files_df, str(tmp_path / "tree"))
    assert not read_tree(tmp_path)


def test_extracts_links_from_saved_pages(spark, data_dir, tmp_path):
    pages = {
        row["page_path"]: row["html"].encode()
        for row in read_rows(data_dir, "saved_pages")
    }
    root = write_tree(tmp_path, pages | {"logo.png": b"\x89PNG\xff\xfe<span"})
    assert_rows_equal(
        extract_links(read_pages(spark, root)).drop("saved_at"),
        plain.page_links(data_dir),
    )


def test_extracts_links_from_unusual_markup(spark):
    pages = {
        "twice": '<a href="1"></a><span>Available</span><link href="2"><span>Available</span>',
        "nested": '<a href="1"></a><span><a href="2"></a><span>&#65;vailable</span></span>',
        "broken": '</div><![odd]><a href="1" href="no"/></p><span>Available',
    }
    links_df = extract_links(
        spark.createDataFrame(pages.items(), "page string, html string")
    )
    links_by_page = {"twice": "211", "nested": "21", "broken": "1"}
    expected = [
        (page, pos, link)
        for page, links in links_by_page.items()
        for pos, link in enumerate(links)
    ]
    assert_rows_equal(links_df.select("page", "pos", "link"), expected)


def test_web_host_matches_recorded_host(spark, awkward_dir, tmp_path):
    recorded = {row["url"]: row for row in read_rows(awkward_dir, "host_responses")}

    class ReplaySession(requests.Session):
        """Replay recorded responses without opening a connection. Redirects are root-relative."""

        def get(self, url, **kwargs):
            if url.lstrip("/") not in recorded:
                raise requests.ConnectionError(url)
            row = recorded[url.lstrip("/")]
            response = requests.Response()
            response.status_code, response.raw = row["http_status"], io.BytesIO(
                row["body"] or b""
            )
            if row["redirect_to"]:
                response.headers["Location"] = "/" + row["redirect_to"]
            return response

    tables = Tables(spark, awkward_dir)
    links_df = tables["download_list"].selectExpr(
        "string(line_no) AS file_path", "link"
    )
    web_rows = collect_rows(
        WebHost(connections=2, new_session=ReplaySession).fetch(
            links_df, str(tmp_path / "web")
        )
    )
    expected = [
        row | {"final_url": row["final_url"] and row["final_url"].lstrip("/")}
        for row in web_rows
    ]
    replayed_df = RecordedHost(tables["host_responses"]).fetch(
        links_df, str(tmp_path / "log")
    )
    assert_rows_equal(replayed_df, expected)
    assert read_tree(tmp_path / "web") == read_tree(tmp_path / "log") != {}
    assert len({row["outcome"] for row in web_rows}) == 5


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_csv_round_trip(spark, tmp_path, byte_order_mark):
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        "\t",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "#x",
        "é" * 70_000,
        None,
    ]
    timestamp = datetime(2024, 4, 6, 13, 30, 0, 7, tzinfo=UTC)
    rows = [(text, 0.1 + 0.2, timestamp, text) for text in texts] + [
        (None, None, None, None)
    ]
    schema = "first string, number double, moment timestamp, last string"
    write_csv(
        spark.createDataFrame(rows, schema), str(tmp_path / "csv"), byte_order_mark
    )
    assert_rows_equal(read_csv(spark, str(tmp_path / "csv"), schema), rows)


def test_read_csv_rejects_header_with_missing_column(spark, tmp_path):
    write_tree(
        tmp_path, {"a.csv": b"round,year\nHELS5,2014\n", "b.csv": b"round\nHELS5\n"}
    )
    with pytest.raises(ValueError, match="lacks year"):
        read_csv(spark, str(tmp_path / "b.csv"), "round string, year string")
    with pytest.raises(Exception, match="lacks year|CSV header"):
        read_csv(spark, str(tmp_path), "round string, year string").collect()


@pytest.mark.parametrize("path", ["thesis", "thesis/draft.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, path):
    write_tree(tmp_path, {"thesis/draft.txt": b"Chapter 1"})
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / path))
    assert read_tree(tmp_path) == {"thesis/draft.txt": b"Chapter 1"}


def test_catalogue_load_flags_invalid_rows(spark, data_dir, tmp_path):
    write_csv(
        Tables(spark, data_dir)["survey_catalogue"],
        str(tmp_path / "in"),
        byte_order_mark=True,
    )
    catalogue, expected = read_rows(data_dir, "survey_catalogue"), []
    for key, rows in plain.group_rows(catalogue, *plain.LISTING_KEY).items():
        problems = {
            "missing_key": None in key,
            "bad_round": key[2] not in [f"HELS{n}" for n in range(10)],
            "bad_period": not plain.parse_period_years(key[0]),
            "repeated_key": len(rows) > 1,
        }
        expected += [
            row | {"problem": next(filter(problems.get, problems), None)}
            for row in rows
        ]

    assert_rows_equal(
        load.load_catalogue(spark, str(tmp_path / "in"), str(tmp_path)), expected
    )
    flagged_df = read_csv(
        spark, str(tmp_path / "flagged_rows"), "year string, problem string"
    )
    assert_rows_equal(flagged_df, [row for row in expected if row["problem"]])


def test_observations_load_is_idempotent_and_order_independent(
    spark, data_dir, tmp_path
):
    observations_df = Tables(spark, data_dir)["observations"]
    early_path = str(tmp_path / "early")
    late_path = str(tmp_path / "late")
    write_csv(observations_df.filter("month(loaded_at) < 5"), early_path)
    write_csv(observations_df.filter("month(loaded_at) >= 5"), late_path)

    for input_paths in (late_path, [early_path, late_path], early_path):
        stored_df = load.load_observations(spark, input_paths, str(tmp_path))

    rows_by_id = {row["obs_id"]: row for row in read_rows(data_dir, "observations")}
    assert_rows_equal(
        stored_df,
        [[None if v == "" else v for v in row.values()] for row in rows_by_id.values()],
    )
