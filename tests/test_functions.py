"""Test column expressions on hand-picked cases. The malformed notes and links are synthetic."""

from random import Random
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, struct

from doorstep.functions import paths, periods, surveys, urls
from doorstep.functions.citations import parse_corrected_citation
from doorstep.operators import holdings
from doorstep.operators.codebook import Codebook
from doorstep.programme import PROGRAMME_NAME_CONF, wanted_variables
from doorstep.sources.tables import SCHEMAS
from tests.support.builders import make_variable
from tests.support.compare import assert_rows_equal


def assert_column_mapping(spark, column_fn, cases):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(input_df.select("text", column_fn(col("text"))).collect()) == cases


def test_percent_decoding_matches_standard_library(spark):
    escapes = "%20 %25 %C3 %a9 %E2 %82 %AC %ED %A0 %80 %F0 %9F %F4 %90 %C0".split()
    tokens = [*escapes, "%", "%2", "%zz", "%-1", "+", "é", "/", "a"]
    rng = Random(3)
    links = {"".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(5_000)}
    assert_column_mapping(
        spark,
        urls.percent_decode,
        {link: unquote(link) for link in links} | {None: None},
    )


def test_parse_url_fields(spark):
    cases = {
        "https://h/HELS5/R/Land (14 Areas)/2015-2016/D/x_HELS4.zip": (
            "2015-2016",
            "Land (14 Areas)",
            "HELS4",
        ),
        "https://h/HELS5/R//2015/x.zip": ("2015", None, "HELS5"),
        "https://h/none.zip": (None, None, None),
    }
    assert_column_mapping(
        spark, lambda url: struct(*urls.parse_url_fields(url).values()), cases
    )


def test_extract_citations(spark):
    cases = {
        "Tavia HELS 2014. Text": ("Tavia", "2014"),
        "Curaçe HELS 2016-17.": ("Curaçe", "2016-17"),
        "Tavia HELS 2016-17": ("Tavia", "2016"),
        "Tavia  HELS 2014.": ("Tavia", "HELS"),
        "Tavia HELS 2014. 25 cases": ("Tavia", "2014."),
    }
    unmatched = [
        "Tavia HELS 2014",
        "New Tavia HELS 2014.",
        "Tavia\tHELS 2014.",
        "",
        None,
    ]
    notes_df = spark.createDataFrame(
        [(note,) for note in [*cases, *unmatched]], "note string"
    )
    assert_rows_equal(
        holdings.extract_citations(notes_df),
        [(note, *parsed) for note, parsed in cases.items()],
    )


def test_extract_and_parse_corrected_citations(spark):
    cases = {
        " New  Tavia\tHELS  1998-99": ("New  Tavia", "1998-1999"),
        "Tavia HELS 1999–00.": ("Tavia", "1999-2000"),
        "Tavia HELS 2019/20": ("Tavia", "2019-2020"),
        "Tavia HELS 2014-14": ("Tavia", "2014"),
        "Tavia HELS 2014-123": ("Tavia", "2014"),
        "A HELS 12345 HELS 2016-2014": ("A HELS 12345", "2016-2014"),
    }
    notes_df = spark.createDataFrame(
        [(note,) for note in [*cases, "A\nB HELS 2014"]], "note string"
    )
    citations_df = holdings.extract_corrected_citations(notes_df)
    fields_df = citations_df.select(
        "note", *parse_corrected_citation(col("citation")).values()
    )
    assert_rows_equal(fields_df, [(note, *parsed) for note, parsed in cases.items()])


def test_period_expansion_preserves_known_bugs(spark):
    cases = {
        "2016-17": "2016-2017",
        "2016-2017": "2016-2017",
        "2019-20": "2019-20",
        "1998-99": "1998-2099",
        "1995-1996": "1995-201996",
    }
    assert_column_mapping(spark, periods.expand_short_end, cases)


def test_calendar_years_expands_only_valid_periods(spark):
    invalid = dict.fromkeys(
        ["2016-2014", "2014 ", "2014\n", "2014-15", "٢٠١٤", "", None]
    )
    valid = {"2014": [2014], "2014-2014": [2014], "1999-2001": [1999, 2000, 2001]}
    assert_column_mapping(spark, periods.calendar_years, valid | invalid)


def test_classifies_archive_members_by_suffix(spark):
    cases = dict.fromkeys(["a.doc", "a.DOC", "a.txt", "fieldtxt"], "documentation")
    cases |= dict.fromkeys(["a.TXT", "a.docx", "a.pdf", "a.txt\n"], "microdata")
    assert_column_mapping(spark, paths.member_kind, cases)


def test_extracts_survey_from_archive_path(spark):
    cases = dict.fromkeys(
        ["data_downloaded/S.1.zip", "data_downloaded/S.1/S.1.zip"], "S.1"
    )
    cases |= dict.fromkeys(
        ["data_downloaded/S/T.zip", "old/data_downloaded/S.zip", "S.zip"]
    )
    assert_column_mapping(spark, paths.survey_of_archive, cases)


def test_round_number_uses_first_match(spark):
    cases = {"A_HELS5_HELS3_2014": 5, "HELS_HELS61": 6, "A_hels5_2014": None}
    assert_column_mapping(spark, lambda _: surveys.round_number("text"), cases)


def test_programme_name_rejects_regex_injection(configure):
    configure({PROGRAMME_NAME_CONF: ".*"})
    with pytest.raises(ValueError, match="ASCII letters"):
        surveys.round_number()


def test_wanted_variables_by_round():
    assert {n: len(names) for n, names in wanted_variables().items()} == {
        3: 35,
        4: 37,
        5: 40,
        6: 55,
    }
    assert all("hh6" in names for names in wanted_variables(["HH6"]).values())


def test_answers_are_decoded_with_per_file_codebook(spark):
    entries = [
        make_variable(
            "ED3", labels={1: "Yes ", 9: "No answer"}, missing=[9], file_id=1
        ),
        make_variable("ed3", labels={1: "Oui", 9: "Sans réponse"}, file_id=2),
    ]
    cases = [
        (1, 1.0, "Yes "),
        (2, 1.0, "Oui"),
        (1, 9.0, None),
        (2, 9.0, "Sans réponse"),
        (3, 1.0, "1.0"),
        (1, 12345678.0, "12345678.0"),
        (1, -1234.26, "-1234.3"),
        (1, float("nan"), None),
        (1, None, None),
    ]
    codebook = Codebook(spark.createDataFrame(entries, SCHEMAS["module_variables"]))
    records_df = spark.createDataFrame(
        [case[:2] for case in cases], "file_id bigint, raw double"
    )
    assert_rows_equal(
        codebook.decode(records_df.withColumn("ed3", col("raw")), ["ed3"]), cases
    )
