"""Tests for splitting large SPSS and CSV files across tasks, using synthetic files (some truncated)."""

import csv
import gzip
import io
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from doorstep.plans import ingest
from doorstep.sources import byte_ranges, file_tree
from doorstep.sources.csv_files import BYTE_ORDER_MARK, read_csv
from doorstep.sources.csv_records import scan_quotes
from doorstep.sources.module_files import list_module_files
from doorstep.stores.spss_store import SpssStore
from tests.support.builders import build_spss_file, make_variable, write_tree
from tests.support.compare import assert_rows_equal

# Doubles whose bytes look like SPSS compression opcodes: "raw value", "end of file" and padding.
COMMAND_LIKE_VALUES = [
    struct.unpack("<d", bytes([byte] * 7 + [64]))[0] for byte in (253, 252, 0)
]
values = st.none() | st.integers(-200, 300) | st.sampled_from(COMMAND_LIKE_VALUES)


def get_split_ranges(content, scan, split_size):
    ranges = [
        [
            result._asdict()
            for result in scan(
                io.BytesIO(content), offset, min(offset + split_size, len(content))
            )
        ]
        for offset in range(0, len(content), split_size)
    ]
    file = {"ranges": ranges, "size_bytes": len(content)}
    return [row["stretch"] for row in byte_ranges._resolve_splits(file)]


def test_large_directory_listing_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tree, "ENTRIES_PER_FOLDER", 3)
    included = {
        f"{folder}{n}.html": bytes(n)
        for folder in ("", "a/", "a/b/")
        for n in range(40)
    }
    excluded = dict.fromkeys(
        ["closed/1.html", "_staging/2.html", "3.css", "a/4.css"], b""
    )
    root = write_tree(tmp_path, included | excluded)
    files_df = file_tree.list_files(
        spark,
        root,
        enters=lambda path: path != "closed",
        keeps=lambda path: "html" in path,
    )
    assert_rows_equal(
        files_df.drop("modified_at"),
        [(path, len(content)) for path, content in included.items()],
    )
    partition_counts_df = files_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 20


fields = st.one_of(
    st.text('a,"\n\r', max_size=6).map(
        lambda text: '"' + text.replace('"', '""') + '"'
    ),
    st.sampled_from(["", "a", '5" disk', 'a""b', "é"]),
)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.lists(fields, min_size=1, max_size=3), min_size=1, max_size=8),
    st.sampled_from(["", BYTE_ORDER_MARK]),
    st.sampled_from(["\n", "\r\n"]),
    st.integers(1, 12),
)
def test_splits_start_at_first_record_boundary_in_each_range(
    rows, bom, line_ending, split_size
):
    records = [(",".join(row) + line_ending).encode() for row in rows]
    records[0] = bom.encode() + records[0]
    offsets = np.cumsum([0, *map(len, records[:-1])]).tolist()
    first_offset_by_range = {
        offset // split_size: offset for offset in reversed(offsets)
    }
    splits = get_split_ranges(b"".join(records), scan_quotes, split_size)
    assert [split.start for split in splits] == sorted(first_offset_by_range.values())


def test_single_csv_file_is_parsed_in_parallel(spark, configure, tmp_path):
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    notes = ["a\r\nb", '"', '1,"x"\n2,y\n', " é ", "\\", "\n" * 3000, "#x", None]
    rows = [(n, rng.choice(notes)) for n in range(300)]
    csv.writer(buffer).writerows([("", "ID", "Note"), *((0, *row) for row in rows)])
    content = (BYTE_ORDER_MARK + buffer.getvalue() + '\r\n0,300,5" disk').encode()
    files = {
        "a é%20.csv": content,
        "c.csv": b",id,note\n0,-1,x\n",
        "b.csv.gz": gzip.compress(content),
    }
    root = write_tree(tmp_path / "in 100%", files)
    rows = [
        (n, note and note.replace("\r\n", "\n"))
        for n, note in [*rows, (300, '5" disk')]
    ]

    configure({byte_ranges.MAX_SPLIT_BYTES_CONF: "1000"})
    result_df = read_csv(spark, root, "id bigint, note string")
    assert_rows_equal(result_df, [*rows, *rows, (-1, "x")])
    assert result_df.select(spark_partition_id()).distinct().count() >= 4 + 1

    write_tree(
        tmp_path / "mixed",
        {"a.csv": content, "b.csv": content.replace(b"ID,Note", b"Note,ID")},
    )
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, str(tmp_path / "mixed"), "note string").collect()


def test_listing_skips_microdata_directories_of_other_rounds(
    spark, tmp_path, monkeypatch
):
    class AssertingFolder(file_tree.Folder):
        def entries(self, path, detailed):
            assert not path.endswith(("HELS4_2010/microdata", "pilot/microdata")), path
            return super().entries(path, detailed)

    monkeypatch.setattr(file_tree, "Folder", AssertingFolder)
    surveys = [
        "A_HELS5_2014",
        "A_HELS4_2010",
        "pilot",
        "A_HELS4_2010/copy/B_HELS5_2015",
    ]
    root = write_tree(
        tmp_path, {f"{survey}/microdata/hl.SAV": b"" for survey in surveys}
    )
    result_df = list_module_files(spark, root, [5]).select("survey")
    assert_rows_equal(result_df, [("A_HELS5_2014",), ("B_HELS5_2015",)])


def encode_text_slots(text, num_slots):
    return struct.unpack(f"<{num_slots}d", text.encode().ljust(8 * num_slots))


def test_spss_load_handles_strings_numerics_and_missing_ranges(
    spark, configure, tmp_path
):
    configure({byte_ranges.MAX_SPLIT_BYTES_CONF: "700"})
    name_vars = [
        make_variable("Name", "Who?") | {"width": 12},
        make_variable("") | {"width": -1},
    ]
    age_var = make_variable("AGE", missing=[97, 99, 0]) | {"missing_count": -3}
    people = [
        (" Zoé Ñandú", 96.0, 96.0),
        ("", 97, None),
        ("a", 0, None),
        ("b", None, None),
    ] * 20
    cases = [[*encode_text_slots(text, 2), raw_age] for text, raw_age, _ in people]
    name_vars[0]["width"] = len(people[0][0].encode())
    files = {
        "plain.sav": build_spss_file([*name_vars, age_var], cases, compressed=False),
        "in/packed.SAV": build_spss_file([*name_vars, age_var], cases),
        "words.sav": build_spss_file(
            [make_variable("W") | {"width": 3}], [encode_text_slots("yes", 1)]
        ),
        "cut.sav": build_spss_file([*name_vars, age_var], cases)[:-8],
        "notes.txt": b"",
    }
    cells_df = ingest.load_spss_files(
        spark, write_tree(tmp_path / "in", files), str(tmp_path)
    )

    expected = [("words.sav", 0, "W", None, "yes")]
    for path in ("plain.sav", "in/packed.SAV"):
        expected += [
            (path, n, "Name", None, person[0]) for n, person in enumerate(people)
        ]
        expected += [
            (path, n, "AGE", person[2], None) for n, person in enumerate(people)
        ]
    assert_rows_equal(cells_df, expected)
    loaded_df = SpssStore(spark, str(tmp_path)).load("in/packed.SAV")
    assert loaded_df.dtypes == [
        ("case_no", "bigint"),
        ("Name", "string"),
        ("AGE", "double"),
    ]
    assert_rows_equal(
        loaded_df, [(n, text, age) for n, (text, _, age) in enumerate(people)]
    )
    quarantined_df = read_csv(
        spark, f"{tmp_path}/unreadable_files", "file_path string, problem string"
    )
    assert_rows_equal(quarantined_df, [("cut.sav", "79 cases where 80 are declared")])
