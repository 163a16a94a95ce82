"""Build small files and tables for tests. All test data is synthetic."""

import io
import struct
import sys
import warnings
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from doorstep.sources.tables import SCHEMAS

SYSTEM_MISSING = -sys.float_info.max

_LABELS_TYPE = "array<struct<code: double, label: string>>"
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "labels": pa.list_(pa.struct([("code", pa.float64()), ("label", pa.string())])),
}


def arrow_schema(table):
    columns = (
        column.split()
        for column in SCHEMAS[table].replace(_LABELS_TYPE, "labels").split(", ")
    )
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


def write_tables(data_dir, tables):
    """Write every table as Parquet and return the directory. Those not in `tables` are empty."""
    for name in SCHEMAS:
        write_rows(Path(data_dir, f"{name}.parquet"), name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_tree(root, files):
    Path(root).mkdir(parents=True, exist_ok=True)
    for path, body in files.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(body)
    return str(root)


def read_tree(root):
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def build_zip_file(*members, compression=zipfile.ZIP_STORED):
    """Build a ZIP archive from (path, bytes) pairs. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for path, body in members:
            archive.writestr(zipfile.ZipInfo(path), body, compression)
    return buffer.getvalue()


def make_variable(var, label=None, labels=None, missing=(), **file):
    """Build a `module_variables` row, also usable as a variable definition in `build_spss_file`."""
    value_labels = [
        {"code": float(code), "label": text} for code, text in (labels or {}).items()
    ]
    missing_codes = [float(code) for code in missing]
    return file | {
        "var": var,
        "label": label,
        "value_labels": value_labels,
        "missing_codes": missing_codes,
    }


def build_spss_file(variables, cases, compressed=True, declared_count=None):
    """Build an SPSS system file.

    Variables are names or `make_variable` rows. None in a case is written as system-missing.
    """
    variables = [make_variable(v) if isinstance(v, str) else v for v in variables]
    case_count = len(cases) if declared_count is None else declared_count
    header_fields = struct.pack(
        "<5id", 2, len(variables), compressed, 0, case_count, 100.0
    )
    parts = [(b"$FL2".ljust(64) + header_fields).ljust(176)]
    for n, v in enumerate(variables):
        missing = v["missing_codes"]
        variable_fields = (
            v.get("width", 0),
            v["label"] is not None,
            v.get("missing_count", len(missing)),
        )
        parts += [_pack_ints(2, *variable_fields, 0, 0), b"V%-7d" % n]
        if v["label"] is not None:
            parts += [
                _pack_ints(len(v["label"].encode())),
                _pad_bytes(v["label"].encode(), 4),
            ]
        parts.append(struct.pack(f"<{len(missing)}d", *missing))
    for n, v in enumerate(variables):
        if v["value_labels"]:
            parts.append(_pack_ints(3, len(v["value_labels"])))
            for entry in v["value_labels"]:
                text = entry["label"].encode()
                parts += [
                    struct.pack("<d", entry["code"]),
                    _pad_bytes(bytes([len(text)]) + text, 8),
                ]
            parts.append(_pack_ints(4, 1, n + 1))
    long_names = "\t".join(f"V{n}={v['var']}" for n, v in enumerate(variables)).encode()
    parts += [_pack_ints(7, 13, 1, len(long_names)), long_names, _pack_ints(999, 0)]

    values = [value for case in cases for value in case]
    if compressed:
        parts += [
            _encode_command_block(values[i : i + 8]) for i in range(0, len(values), 8)
        ]
    else:
        parts += [
            struct.pack("<d", SYSTEM_MISSING if value is None else value)
            for value in values
        ]
    return b"".join(parts)


def _pack_ints(*numbers):
    return struct.pack(f"<{len(numbers)}i", *numbers)


def _pad_bytes(data, alignment):
    return data + b" " * (-len(data) % alignment)


def _encode_command_block(values):
    commands = [
        255 if v is None else int(v) + 100 if v in range(-99, 152) else 253
        for v in values
    ]
    raw_values = [value for value, command in zip(values, commands) if command == 253]
    return bytes(commands).ljust(8, b"\0") + struct.pack(
        f"<{len(raw_values)}d", *raw_values
    )
