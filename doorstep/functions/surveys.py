"""Build and parse survey ids of the form `<country code>_<round>_<period>`."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_substr

from doorstep.functions.text import extract_first_group, recode
from doorstep.programme import MERGED_ROUNDS, MODULES, programme_name, wanted_variables


def survey_id(
    iso_col: str = "iso", round_col: str = "round", year_col: str = "year"
) -> Column:
    """Concatenate the three columns into a survey id. Return null if any of them is null."""
    return concat(iso_col, lit("_"), round_col, lit("_"), year_col)


def round_name(survey_col: str = "survey") -> Column:
    """Extract the round name, such as `HELS5`, from a survey id, or null if absent."""
    return extract_first_group(col(survey_col), rf"({programme_name()}\d)")


def round_number(survey_col: str = "survey") -> Column:
    """Extract the round number from a survey id, or null if absent."""
    return regexp_substr(survey_col, lit(rf"(?<={programme_name()})\d")).cast("int")


def is_in_merged_round() -> Column:
    """Check whether the round of the row's `survey` has selected variables. Never returns null."""
    return round_number().isin(MERGED_ROUNDS).eqNullSafe(True)


def is_selected_variable(name: Column, extra_variables: Iterable[str] = ()) -> Column:
    """Check whether a lower-case variable name is selected for the round of the row's `survey`."""
    round_conditions = {
        n: name.isin(sorted(names))
        for n, names in wanted_variables(extra_variables).items()
    }
    return recode(round_number(), round_conditions)


def module_title(module_col: str = "module") -> Column:
    """Map the module codes `hl`, `wm` and `mn` to `Household`, `Woman` and `Man`."""
    return recode(col(module_col), MODULES)
