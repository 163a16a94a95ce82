"""Pure-Python reference implementations of download tree revalidation and progress reporting."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import plain_files as plain
from tests.support.builders import read_rows, write_tree
from tests.support.compare import run_sql
from tests.support.plain_coverage import survey_id, parse_period_years


def write_tree_with_mtimes(root, data_dir):
    """Write the `survey_files` rows as files under `root` and set their modification times."""
    files = read_rows(data_dir, "survey_files")
    write_tree(root, {file["file_path"]: file["body"] for file in files})
    for file in files:
        micros = (
            file["modified_at"] - datetime(1970, 1, 1, tzinfo=UTC)
        ) // timedelta.resolution
        os.utime(Path(root, file["file_path"]), ns=(1000 * micros,) * 2)
    return str(root)


def expected_revalidation(data_dir):
    """Return each listed survey's expected outcome and the resulting tree as {path: bytes}."""
    files = read_rows(data_dir, "survey_files")
    responses = {row["url"]: row for row in read_rows(data_dir, "host_responses")}
    links = {
        survey: line["link"]
        for survey, line in plain.get_first_line_by_survey(data_dir).items()
    }
    rows, tree = [], {file["file_path"]: file["body"] for file in files}
    for survey, body in plain.fetch_all(data_dir, links).items():
        survey_dir, url = f"data_downloaded/{survey}", links[survey]
        stored_files = [
            file for file in files if file["file_path"].startswith(f"{survey_dir}/")
        ]
        stored_files += [
            file for file in files if file["file_path"] == f"{survey_dir}.zip"
        ]
        while body is not None and responses[url]["http_status"] != 200:
            url = responses[url]["redirect_to"]
        stored_at = min((file["modified_at"] for file in stored_files), default=None)
        released_at = None if body is None else responses[url]["modified_at"]
        old_files, new_files = {}, {}
        if body is None:
            outcome = "fetch_error"
        elif stored_at and released_at and released_at <= stored_at:
            outcome = "current"
        elif (entries := plain.read_zip_entries(body)) is None:
            outcome = "bad_archive"
        else:
            outcome = "replaced" if stored_files else "added"
            new_files = {f"{survey_dir}/{survey}.zip": body}
            for name, (_, member) in plain.flatten(entries).items():
                new_files[f"{survey_dir}/{plain.kind_of(name)}/{name}"] = member
            old_files = {
                file["file_path"]: tree.pop(file["file_path"]) for file in stored_files
            }
            tree |= new_files
        n_common = len(old_files.keys() & new_files.keys())
        n_unchanged = len(old_files.items() & new_files.items())
        counts = (
            len(new_files) - n_common,
            len(old_files) - n_common,
            n_common - n_unchanged,
            n_unchanged,
        )
        rows.append((survey, outcome, stored_at, released_at, *counts))
    return rows, tree


def expected_progress(data_dir):
    files = plain.module_files(data_dir)
    surveys_by_stage = {
        "loaded": {row["survey"] for row in read_rows(data_dir, "module_variables")},
        "extracted": {file["survey"] for file in files},
        "listed": set(plain.get_first_line_by_survey(data_dir)),
        "downloadable": set(map(survey_id, run_sql("survey_citation_counts", data_dir)))
        - {None},
    }
    holdings = run_sql("corrected_holdings", data_dir)
    for survey in set().union(*surveys_by_stage.values()):
        id_parts = survey.split("_")
        is_cited = len(id_parts) == 3 and any(
            row["iso"] == id_parts[0]
            and parse_period_years(row["year"]) & parse_period_years(id_parts[2])
            for row in holdings
        )
        flags = {"cited": is_cited} | {
            stage: survey in surveys for stage, surveys in surveys_by_stage.items()
        }
        n_unreadable = sum(
            file["survey"] == survey and "cases" not in file for file in files
        )
        stage = next(filter(flags.get, flags))
        yield flags | {
            "survey": survey,
            "unreadable_files": n_unreadable,
            "stage": stage,
        }
