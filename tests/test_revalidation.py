"""Tests for refreshing downloads after re-releases, interrupted transfers and storage failures.

The host, its files and all failures are simulated. No test opens a network connection.
"""

import io
import random
from datetime import UTC, datetime
from email.utils import format_datetime, parsedate_to_datetime
from pathlib import Path

import pytest
import requests

from doorstep.plans import progress
from doorstep.sources.csv_files import read_csv
from doorstep.sources.file_tree import READ_CHUNK_BYTES, Folder, measure
from doorstep.sources.hosts import WebHost
from doorstep.sources.tables import Tables
from tests.support import plain_tree
from tests.support.builders import read_tree, write_tables, build_zip_file
from tests.support.compare import assert_rows_equal, collect_rows

MARCH, MAY, JULY = (datetime(2024, month, 1, tzinfo=UTC) for month in (3, 5, 7))
FAILURE_OUTCOMES = ("bad_archive", "fetch_error")
RELEASE_ZIP = build_zip_file(
    ("a/hl.sav", b"new"), ("wm.sav", b"same"), ("../read.txt", b"paper")
)


def make_download_list(*links):
    return [
        {"line_no": line_no, "iso": iso, "round": "R", "year": "Y", "link": link}
        for line_no, (iso, link) in enumerate(zip("ABCDEFG", links))
    ]


def read_tree_without_tables(root):
    """Read the file tree, excluding the stored tables because their file names are random."""
    table_dirs = ("inventory/", "revalidations/")
    return {
        path: body
        for path, body in read_tree(root).items()
        if not path.startswith(table_dirs)
    }


@pytest.fixture
def releases(tmp_path):
    """Write input tables covering six revalidation scenarios.

    A is stale, B is current, C is new, D returns an invalid ZIP, E returns a 404 and F has no
    remote modification time.
    """
    stored_files = {
        "A_R_Y/microdata/hl.sav": (MARCH, b"old"),
        "A_R_Y/microdata/wm.sav": (JULY, b"same"),
        "A_R_Y/copy/hl.sav": (JULY, b"stray"),
        "A_R_Y.zip": (JULY, b"stopped"),
        "B_R_Y/microdata/hl.sav": (MAY, b"as old as the release"),
        "D_R_Y/microdata/hl.sav": (MARCH, b"d"),
        "E_R_Y.zip": (MARCH, b"e"),
        "F_R_Y/microdata/wm.sav": (JULY, b"same"),
        "unlisted/microdata/hl.sav": (MARCH, b"u"),
    }
    tables = {
        "download_list": make_download_list(
            "moved", "zip", "zip", "page", "gone", "undated"
        ),
        "host_responses": [
            {
                "url": "moved",
                "http_status": 301,
                "redirect_to": "zip",
                "modified_at": MARCH,
            },
            {"url": "zip", "http_status": 200, "modified_at": MAY, "body": RELEASE_ZIP},
            {"url": "page", "http_status": 200, "modified_at": MAY, "body": b"Sign in"},
            {"url": "gone", "http_status": 404, "modified_at": MAY},
            {"url": "undated", "http_status": 200, "body": RELEASE_ZIP},
        ],
        "survey_files": [
            {
                "file_path": f"data_downloaded/{path}",
                "modified_at": modified_at,
                "body": body,
            }
            for path, (modified_at, body) in stored_files.items()
        ],
    }
    return write_tables(tmp_path / "tables", tables)


def make_fake_session(body, released_at, transfer_log_path, breaks_after=None):
    """Return a fake session class that serves conditional and range requests.

    The size of each chunk sent is appended to the file at `transfer_log_path`.
    """

    class FakeResponseStream(io.BytesIO):
        def read(self, size=-1):
            if self.tell() == breaks_after:
                raise requests.ConnectionError("broken on purpose")
            with open(transfer_log_path, "a") as log_file:
                print(len(chunk := super().read(size)), file=log_file)
            return chunk

    class FakeSession(requests.Session):
        def get(self, url, headers, **kwargs):
            response = requests.Response()
            last_modified = format_datetime(released_at, usegmt=True)
            response.status_code, response.headers["Last-Modified"], start = (
                200,
                last_modified,
                0,
            )
            if_modified_since = headers.get("If-Modified-Since")
            if if_modified_since and released_at <= parsedate_to_datetime(
                if_modified_since
            ):
                response.status_code, start = 304, len(body)
            elif headers.get("If-Range") == last_modified:
                response.status_code, start = 206, int(
                    headers["Range"][len("bytes=") : -1]
                )
                response.headers["Content-Range"] = (
                    f"bytes {start}-{len(body) - 1}/{len(body)}"
                )
            response.raw = FakeResponseStream(body[start:])
            return response

    return FakeSession


def test_interrupted_download_resumes_unless_remote_file_changed(spark, tmp_path):
    old_body, new_body = (
        random.Random(seed).randbytes(3 * READ_CHUNK_BYTES + 5) for seed in range(2)
    )

    def fetch(path, body, released_at, stored_at=None, breaks_after=None):
        (log_path := tmp_path / "sent").write_text("")
        host = WebHost(
            1,
            new_session=make_fake_session(
                body, released_at, str(log_path), breaks_after
            ),
        )
        schema = "link string, file_path string, stored_at timestamp"
        links_df = spark.createDataFrame([("u", path, stored_at)], schema)
        (row,) = collect_rows(host.fetch_if_newer(links_df, str(tmp_path / "tree")))
        return (
            row["outcome"],
            row["is_current"],
            sum(map(int, log_path.read_text().split())),
        )

    for path in "ab":
        interrupted_result = fetch(
            path, old_body, MARCH, breaks_after=2 * READ_CHUNK_BYTES
        )
        assert interrupted_result == ("unreachable", False, 2 * READ_CHUNK_BYTES)
    assert fetch("a", old_body, MARCH) == ("ok", False, READ_CHUNK_BYTES + 5)
    assert fetch("b", new_body, MAY, stored_at=MARCH) == ("ok", False, len(new_body))
    assert fetch("c", new_body, MAY, stored_at=MAY) == ("ok", True, 0)
    stored_files = {
        path: body
        for path, body in read_tree(tmp_path / "tree").items()
        if "/" not in path
    }
    assert stored_files == {"a": old_body, "b": new_body}


def test_interrupted_write_leaves_no_partial_files(spark, tmp_path):
    def generate_chunk_then_fail():
        yield bytes(3 * READ_CHUNK_BYTES)
        assert not list(tmp_path.glob("data_downloaded/**/*.*"))
        raise RuntimeError("stopped on purpose")

    with pytest.raises(RuntimeError, match="on purpose"):
        Folder(str(tmp_path)).write(
            "data_downloaded/A/microdata/hl.sav", generate_chunk_then_fail()
        )
    assert read_tree(tmp_path) == {}


def test_reports_progress_for_every_survey(spark, data_dir, download_tree, tmp_path):
    expected = list(plain_tree.expected_progress(data_dir))
    assert len({row["stage"] for row in expected}) >= 4
    report_df = progress.report_progress(
        Tables(spark, data_dir), download_tree, str(tmp_path)
    )
    assert_rows_equal(report_df, expected)
    schema = "survey string, cited boolean, unreadable_files bigint, stage string"
    assert_rows_equal(read_csv(spark, f"{tmp_path}/survey_progress", schema), expected)
