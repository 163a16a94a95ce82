"""Tests on small synthetic surveys with hand-calculated results, covering ties and nulls."""

import pytest

from doorstep.plans import publish
from doorstep.queries import coverage, estimates, quality
from doorstep.sources.csv_files import read_csv
from doorstep.sources.file_tree import Folder
from tests.support.builders import make_variable, write_tables
from tests.support.compare import assert_rows_equal
from tests.support.stopping import stopped_at

SURVEY = "TAVIA_HELS5_2014"
LEVEL_LABELS = {1: "Primary", 2: "Higher"}
MODULE_FILES = {"roster": (1, "hl"), "women": (2, "wm"), "men": (3, "mn")}
VARIABLES = {
    "roster": [
        make_variable("ED4A", "Level?", LEVEL_LABELS, [9]),
        make_variable("ED8A", None, LEVEL_LABELS),
        make_variable("HH3"),
        make_variable("HH6", missing=[9]),
    ],
    "women": [
        make_variable("wb4", "Your level?", LEVEL_LABELS, [9]),
        make_variable("HH3"),
    ],
}


@pytest.fixture
def tables(tmp_path):
    """Return a table writer. Modules are [header, *rows]; IDs start at 0 and hh1/hh2 default to 1."""

    def write(**overrides):
        table_rows = {
            "country_codes": [{"country_id": "TAVIA", "country_name_en": "New Tavia"}]
        }
        table_rows["module_variables"] = [
            entry | dict(zip(("file_id", "module"), MODULE_FILES[name]), survey=SURVEY)
            for name, entries in VARIABLES.items()
            for entry in entries
        ]
        for name in MODULE_FILES.keys() & overrides.keys():
            header, *rows = overrides.pop(name)
            defaults = {
                "survey": SURVEY,
                "file_id": MODULE_FILES[name][0],
                "hh1": 1,
                "hh2": 1,
            }
            table_rows[name] = [
                defaults | dict(zip(header.split(), row), record_id=n)
                for n, row in enumerate(rows)
            ]
        return write_tables(tmp_path / "tables", table_rows | overrides)

    return write


def test_consistency_report_and_summary(spark, tables):
    input_dir = tables(
        roster=[
            "hl1 ed4a survey",
            (1, 1),
            (2, 1),
            (3, 9),
            (4, 2),
            (1, 1, "NEW_HELS5_2015"),
        ],
        women=["ln wb4", (1, 1), (2, 2), (3, 1), (4, 9), (5, 1)],
    )
    columns = [
        "woman_record_id",
        "roster_record_id",
        "ed4a",
        "wb4",
        "ed4a_label",
        "wb4_label",
    ]
    assert_rows_equal(
        quality.consistency_report(spark, input_dir).select(columns),
        [
            (1, 1, "Primary", "Higher", "Level?", "Your level?"),
            (2, 2, None, "Primary", "Level?", "Your level?"),
            (4, None, None, "Primary", None, "Your level?"),
        ],
    )
    assert_rows_equal(
        quality.consistency_summary(spark, input_dir),
        [(SURVEY, "checked", 4, 3), ("NEW_HELS5_2015", "missing_module", None, None)],
    )


def test_level_agreement(spark, tables):
    input_dir = tables(
        roster=["hl1 ed4a", (1, 1), (1, 1), (2, 1), (3, 2), (None, 2), (5, 9)],
        women=["ln wb4", (1, 1), (2, 2), (3, 1), (None, 2), (5, 1)],
    )
    expected = (SURVEY, 5, 0.6, 0.52, 1 / 6, "Higher", "Primary")
    assert_rows_equal(quality.level_agreement(spark, input_dir), [expected])


def test_interviewer_disagreement(spark, tables):
    # Interviewer ID -> (total pairs, mismatched pairs).
    pair_counts = {
        1: (10, 5),
        2: (10, 5),
        3: (20, 10),
        4: (10, 4),
        5: (9, 9),
        None: (10, 10),
    }
    answers = [
        (interviewer, 1 + (n < mismatches))
        for interviewer, (total, mismatches) in pair_counts.items()
        for n in range(total)
    ]
    input_dir = tables(
        roster=["hl1 ed4a", *((line, 1) for line in range(len(answers)))],
        women=["ln hh3 wb4", *((line, *row) for line, row in enumerate(answers))],
    )
    assert_rows_equal(
        quality.interviewer_disagreement(spark, input_dir).drop("survey"),
        [(1, 3.0, 20, 10, 0.5), (2, 1.0, 10, 5, 0.5), (3, 2.0, 10, 5, 0.5)],
    )


def test_line_key_comparison_prefers_default_key_on_tie(spark, tables):
    input_dir = tables(
        roster=["hl1 hl7 ed4a", (1, 2, 1), (1, 2, 1), (2, 0, 2), (None, None, 1)],
        women=["ln wb4", (1, 1), (2, 1), (None, 1), (2, 9)],
    )
    assert_rows_equal(
        quality.line_key_comparison(spark, input_dir), [(SURVEY, 4, 3, 2, 1, 1, "HL1")]
    )


def test_literacy_standard_errors(spark, tables):
    input_dir = tables(
        women=[
            "hh1 wb7 wmweight",
            (1, 3, 1),
            (1, 1, 1),
            (2, 3, 2),
            (None, 1, 5),
            (3, 4, 1),
        ],
        men=["hh1 mwb7 mnweight", (1, 3, 1), (2, 1, 0)],
    )
    assert_rows_equal(
        estimates.literacy_standard_errors(spark, input_dir),
        [(SURVEY, "wm", 2, 0.75, 0.25), (SURVEY, "mn", 1, 1.0, None)],
    )


def test_literacy_trends(spark, tables):
    first = "TAVIA_HELS4_2009-2010"
    tied = "TAVIA_HELS5_2013-2015"
    other = "OTHER_HELS5_2014"
    literacy_codes = {
        SURVEY: 3,
        tied: 1,
        first: 3,
        other: 1,
        "TAVIA_HELS5_2016-2015": 3,
    }
    input_dir = tables(
        women=[
            "survey wb7 wb2 wmweight",
            *((*row, 20, 1) for row in literacy_codes.items()),
        ]
    )
    assert_rows_equal(
        estimates.literacy_trends(spark, input_dir),
        [
            (first, "TAVIA", "New Tavia", 2009.5, 1.0, None, None, None),
            (tied, "TAVIA", "New Tavia", 2014.0, 0.0, first, 1.0, 4.5),
            (SURVEY, "TAVIA", "New Tavia", 2014.0, 1.0, tied, 0.0, 0.0),
            (other, "OTHER", None, 2014.0, 0.0, None, None, None),
        ],
    )


def test_period_groups(spark, tables):
    catalogue_periods = ["2000-2001", "2002-2003", "2004", "2004", "2009-2008", None]
    notes = ["Tavia HELS 2001-02.", "Tavia HELS 2004."]
    input_dir = tables(
        survey_catalogue=[
            {"country": "New Tavia", "year": year} for year in catalogue_periods
        ],
        observations=[{"obs_id": n, "note": note} for n, note in enumerate(notes)],
        country_aliases=[
            {"origin": "notes", "raw_name": "Tavia", "canonical": "New Tavia"}
        ],
    )
    assert_rows_equal(
        coverage.period_groups(spark, input_dir).drop("iso"),
        [
            ("2000-2001", True, False, 2000, 2003, 3),
            ("2001-2002", False, True, 2000, 2003, 3),
            ("2002-2003", True, False, 2000, 2003, 3),
            ("2004", True, True, 2004, 2004, 1),
        ],
    )


def test_coverage_returns_grand_total_row_for_empty_input(spark, tables):
    assert_rows_equal(
        coverage.coverage_by_region_round(spark, tables()),
        [(None, None, 0, 0, 0, None)],
    )


def test_pupil_flow_rates(spark, tables):
    input_dir = tables(
        roster=[
            "ed7 hhweight ed8a ed8b ed5 ed6a ed6b",
            (1, 3.0, 1, 1, 1, 1, 2),
            (1, 2.0, 1, 1, 1, 1, 1),
            (1, 2.0, 1, 1, 1, 1, 1),
            (1, 1.0, 1, 1, 2),
            (1, 1.0, 1, 2, 1, 0, 5),
            (1, 1.0, 1, 3, 1, 2, 1),
            (1, 1.0, 1, 3, 1, 2, 97),
            (1, 0.0, 1, 3, 2),
            (2, 1.0, 1, 3, 2),
            (1, 1.0, 7, 3, 2),
            (1, 1.0, 3, 0, 2),
        ]
    )
    assert_rows_equal(
        estimates.pupil_flow_rates(spark, input_dir).drop("survey"),
        [
            ("Primary", 1.0, 4, 0.375, 0.5, 0.125, 1.0),
            ("Primary", 2.0, 1, 0.0, 1.0, 0.0, 0.75),
            ("Primary", 3.0, 1, 1.0, 0.0, 0.0, 0.75),
            ("3.0", 0.0, 1, 0.0, 0.0, 1.0, 1.0),
        ],
    )


def test_publish_literacy_figures_is_idempotent(spark, tables, tmp_path):
    exclusion_reasons = {
        "TAVIA_HELS4_2009-2010": "already_cited",
        "TAVIA_HELS4_20x9": "invalid_period",
        "OTHER_HELS4_2009": "unknown_country",
        "TAVIA_HELS4_2009_b": "malformed_id",
        "TAVIA_HELS2_2000": "no_respondents",
    }
    women = [
        (1, 20, 3, 3.0),
        (2, 30, 1, 1.0),
        (3, 50, 3, 1.0),
        *((1, 20, 3, 1, s) for s in exclusion_reasons),
    ]
    input_dir = tables(
        roster=["hl1 hh6", (1, 1), (1, 2), (2, 9), (None, 2)],
        women=["ln wb2 wb7 wmweight survey", *women],
        men=["ln mwb2 mwb7 mnweight", (None, 20, 2, 4.0)],
        observations=[{"obs_id": 7, "note": "New Tavia HELS 2010-11."}] * 2,
    )
    output_dir = str(tmp_path)
    database = publish.indicator_database(spark, str(tmp_path))
    with stopped_at(publish, "number_rows"):
        estimates.publish_literacy_figures(spark, input_dir, output_dir)
    with stopped_at(Folder, "write"):
        estimates.publish_literacy_figures(spark, input_dir, output_dir)
    assert database.read().count() == 2

    figures = [
        ("ALL", 8, 37.5, 3),
        ("F", 9, 75.0, 2),
        ("M", 10, 0.0, 1),
        ("TOWN", 11, 100.0, 1),
    ]
    assert_rows_equal(
        estimates.publish_literacy_figures(spark, input_dir, output_dir),
        [
            (SURVEY, f"READ.ADULT.{name}", *rest, "New Tavia HELS 2014.")
            for name, *rest in figures
        ],
    )
    excluded_df = read_csv(
        spark, f"{output_dir}/surveys_left_out", "survey string, reason string"
    )
    assert_rows_equal(excluded_df, exclusion_reasons.items())
    assert_rows_equal(
        estimates.publish_literacy_figures(spark, input_dir, output_dir), []
    )
    assert_rows_equal(database.read().select("obs_id"), zip([7, 7, 8, 9, 10, 11]))
