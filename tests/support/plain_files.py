"""Pure-Python reference implementations of fetching, ZIP extraction, SPSS parsing and merging."""

import io
import math
import re
import struct
import zipfile
import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from doorstep.programme import wanted_variables
from tests.support.builders import SYSTEM_MISSING, read_rows
from tests.support.plain_coverage import group_rows, survey_id

MODULE_TITLES = {"hl": "Household", "mn": "Man", "wm": "Woman"}
WANTED_VARIABLES = wanted_variables()


def parse_round(survey):
    match = re.search(r"HELS(\d)", survey)
    return match and int(match[1])


def get_first_line_by_survey(data_dir):
    """Map each survey ID to its first line in the download list."""
    lines = sorted(
        read_rows(data_dir, "download_list"), key=lambda line: -line["line_no"]
    )
    return {survey_id(line): line for line in lines if survey_id(line) is not None}


def fetch_all(data_dir, links):
    """Map each survey ID to its link's response body, or None if the fetch fails."""
    responses = {row["url"]: row for row in read_rows(data_dir, "host_responses")}

    def fetch(url, redirect_count):
        if url not in responses or redirect_count > 30:
            return None
        if responses[url]["http_status"] in (301, 302, 303, 307, 308):
            return fetch(responses[url]["redirect_to"], redirect_count + 1)
        return (
            (responses[url]["body"] or b"")
            if responses[url]["http_status"] == 200
            else None
        )

    return {survey: fetch(link, 0) for survey, link in links.items()}


def read_zip_entries(body):
    """Return (path, bytes) for each file in a ZIP archive, or None if the archive is invalid."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(body or b""))
        return [
            (e.filename, archive.read(e)) for e in archive.infolist() if not e.is_dir()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def flatten(entries):
    """Map each basename to (path, bytes), keeping the path that sorts last on a collision."""
    return {
        path.split("/")[-1]: (path, body)
        for path, body in sorted(dict(entries).items())
    }


def kind_of(name):
    return "documentation" if name[-3:] in ("doc", "DOC", "txt") else "microdata"


def detect_module(name):
    return next(
        (module for module in MODULE_TITLES if name.lower().endswith(f"{module}.sav")),
        None,
    )


def read_spss(body):
    """Parse an SPSS system file, returning None if it is unreadable.

    The result contains `variables`, keyed by lowercase name, and `cases`, as dicts of codes.
    """
    stream = io.BytesIO(body)

    def read(fmt):
        return struct.unpack("<" + fmt, stream.read(struct.calcsize("<" + fmt)))

    try:
        magic, compressed, case_count, bias = read("4s68xi4xid84x")
        variables = _read_variables(read) if magic == b"$FL2" else None
        values = _read_values(read, compressed, bias)
        cases = [{name: next(values) for name in variables} for _ in range(case_count)]
    except (struct.error, StopIteration, TypeError):
        return None
    for case in cases:
        for name, value in case.items():
            if (
                value == SYSTEM_MISSING
                or math.isnan(value)
                or value in variables[name]["missing"]
            ):
                case[name] = None
        keys = {
            "hh1": case.get("hh1"),
            "hh2": case.get("hh2"),
            "ln": case.get("hl1", case.get("ln")),
        }
        if any(value and value % 1 for value in keys.values()):
            return None
        case.update(
            {
                name: None if value is None else int(value)
                for name, value in keys.items()
            }
        )
    return {"variables": variables, "cases": cases}


def _read_variables(read):
    variables, long_names, labels = [], {}, {}
    while (record_type := read("i")[0]) != 999:
        if record_type == 2:
            has_label, missing_count, short_name = read("4x2i8x8s")
            size = read("i")[0] if has_label else 0
            label = read(f"{size}s{-size % 4}x")[0].decode() if has_label else None
            metadata = {
                "var": short_name.decode().strip(),
                "label": label,
                "labels": {},
            }
            variables.append(metadata | {"missing": read(f"{missing_count}d")})
        elif record_type == 3:
            labels = {}
            for _ in range(read("i")[0]):
                code, size = read("dB")
                labels[code] = read(f"{size}s{-(size + 1) % 8}x")[0].decode()
        elif record_type == 4:
            for position in read(f"{read('i')[0]}i"):
                variables[position - 1]["labels"] = labels
        else:
            subtype, size, count = read("3i")
            content = read(f"{size * count}s")[0]
            if subtype == 13:
                long_names = dict(
                    pair.split("=") for pair in content.decode().split("\t")
                )
    read("i")
    renamed_variables = [
        v | {"var": long_names.get(v["var"], v["var"])} for v in variables
    ]
    return {v["var"].lower(): v for v in renamed_variables}


def _read_values(read, compressed, bias):
    while True:
        for command in read("8B") if compressed else [253]:
            if command == 252:
                return
            if command == 253:
                yield read("d")[0]
            elif command:
                yield SYSTEM_MISSING if command == 255 else command - bias


def decode_answer(file, case, name):
    code = case.get(name)
    if code is None or name.endswith("weight"):
        return code
    return file["variables"][name]["labels"].get(code, f"{code:.1f}")


@cache
def module_files(data_dir):
    """Return the download tree's module files. Readable files include `variables` and `cases`."""
    files = []
    for row in read_rows(data_dir, "survey_files"):
        *dirs, name = row["file_path"].split("/")
        if len(dirs) >= 2 and dirs[-1] == "microdata" and detect_module(name):
            content = read_spss(row["body"]) or {}
            files.append(
                row | content | {"survey": dirs[-2], "module": detect_module(name)}
            )
    return files


def get_readable_files_by_survey(data_dir):
    """Group readable module files by survey, keeping only rounds that the merge supports."""
    files = (
        f
        for f in module_files(data_dir)
        if "cases" in f and parse_round(f["survey"]) in WANTED_VARIABLES
    )
    return {survey: files for (survey,), files in group_rows(files, "survey").items()}


def group_cases_by_key(files):
    """Group (file, case) pairs by person key, then by module."""
    cases_by_person = defaultdict(lambda: defaultdict(list))
    for file in files:
        for case in file["cases"]:
            cases_by_person[case["hh1"], case["hh2"], case["ln"]][
                file["module"]
            ].append((file, case))
    return cases_by_person
