"""End-to-end tests for the command-line interface."""

import pytest

from doorstep import cli
from doorstep.sources.csv_files import read_csv
from tests.support.builders import (
    read_tree,
    build_spss_file,
    make_variable,
    write_rows,
    write_tree,
    build_zip_file,
)
from tests.support.compare import assert_rows_equal, run_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda command: cli.main(command.split())


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert "full-refresh" in capsys.readouterr().out


def test_pipeline_commands_support_custom_programme_name(
    spark, run, configure, tmp_path
):
    configure({cli.PROGRAMME_NAME_CONF: "WAVE"})
    link = "https://depot.example/WAVE4/Delta/Old%20Korin/2010/Datasets/all.zip"
    value_labels = {1: "Yes", 2: "No"}
    roster_sav = build_spss_file(
        ["HH1", "HH2", "HL1", "HL7", make_variable("ED3", "Ever?", value_labels)],
        [[1, 1, 3, 1, 1]],
    )
    women_sav = build_spss_file(
        ["HH1", "HH2", "LN", make_variable("WB3", "You?", value_labels)], [[1, 1, 1, 2]]
    )
    inputs = {
        "pages/1.html": f'<p><a href="{link}">zip</a><span>Available</span></p>',
        "catalogue.csv": "round,region,country,year,status,reports,datasets\n"
        "WAVE4,Delta,Old Korin,2010,,,Available\nWAVE5,Delta,Tavia,2016-2017,,,Available\n",
        "notes.csv": "NOTE\nTavia WAVE 2016-17.\n",
        "countries.csv": "COUNTRY_ID,COUNTRY_NAME_EN\nTAV,Tavia\nKOR,Korin\n",
        "aliases.csv": "origin,raw_name,canonical\ncatalogue,Old Korin,Korin\n",
    }
    root = write_tree(tmp_path, {path: text.encode() for path, text in inputs.items()})
    response = {
        "url": link,
        "http_status": 200,
        "body": build_zip_file(("hl.sav", roster_sav), ("wm.sav", women_sav)),
    }
    write_rows(f"{root}/host.parquet", "host_responses", [response])

    run(
        f"mismatch-report --pages {root}/pages --catalogue {root}/catalogue.csv --output {root}"
        f" --observations {root}/notes.csv --countries {root}/countries.csv --aliases {root}/aliases.csv"
    )
    run(f"download-manifest --report {root}/mismatch_report --output {root}")
    run(
        f"acquire-archives --download-list {root}/download_manifest --root {root}/store"
        f" --responses {root}/host.parquet"
    )
    run(
        f"check-files --root {root}/store --output {root} --round-no 4 --pair ED3 WB3 --roster-line HL7"
    )

    assert (
        read_tree(f"{root}/store")["data_downloaded/KOR_WAVE4_2010/microdata/wm.sav"]
        == women_sav
    )
    disagreements_df = spark.read.parquet(f"{root}/disagreements")
    actual_df = disagreements_df.select(
        "survey", "ed3", "wb3", "ed3_label", "wb3_label"
    )
    assert_rows_equal(actual_df, [("KOR_WAVE4_2010", "Yes", "No", "Ever?", "You?")])


def test_check_tables_handles_variable_present_in_both_modules(
    spark, run, awkward_dir, tmp_path
):
    run(f"check-tables --tables {awkward_dir} --output {tmp_path} --pair ED4A ED4A")

    report_df = spark.read.parquet(f"{tmp_path}/disagreements")
    assert {"ed4a_hl", "ed4a_wm", "ed4a_hl_label", "ed4a_wm_label"} <= set(
        report_df.columns
    )
    counts_df = read_csv(
        spark, f"{tmp_path}/disagreement_counts", "survey string, disagreements bigint"
    )
    assert_rows_equal(counts_df, report_df.groupBy("survey").count().collect())
    skipped_df = read_csv(
        spark, f"{tmp_path}/surveys_skipped", "survey string, status string"
    )
    assert ("KORIN_HELS5_2016", "missing_module") in skipped_df.collect()


def test_query_by_name(spark, run, awkward_dir, tmp_path):
    run(f"query --name module_overlap --tables {awkward_dir} --output {tmp_path}")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"), run_sql("module_overlap", awkward_dir)
    )
