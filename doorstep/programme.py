"""Survey programme metadata: name, questionnaire modules and variables by round."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

PROGRAMME_NAME_CONF = "spark.doorstep.programme"
DEFAULT_PROGRAMME_NAME = "HELS"

# Maps module code (also its file name suffix) to title, in order of merge precedence.
MODULES = {"hl": "Household", "mn": "Man", "wm": "Woman"}
WEIGHT_COLUMNS = {"hl": "hhweight", "mn": "mnweight", "wm": "wmweight"}

HOUSEHOLD_KEY = ("survey", "hh1", "hh2")
PERSON_KEY = (*HOUSEHOLD_KEY, "ln")
KEY_VARIABLES = ("hh1", "hh2", "hl1", "ln")

# Household variables duplicated across modules. A merged person record keeps one copy of each.
SHARED_VARIABLES = ("hh3", "hh9", "hh10")

# Variables present in every person table, grouped by source module.
STANDARD_VARIABLES = {
    "hl": (
        "hh46 hh47 hl4 hl6 ed2 ed3 ed4 ed4a ed4b ed5 ed6 ed6a ed6b ed7 ed8a ed8b "
        "ed9 ed10 ed15 ed16 hhweight"
    ).split(),
    "wm": "ed4a wm7 wm17 wm10 wm11 wm12 wm14 wb2 wb3 wb4 wb5 wb6a wb6b wb7 wb14 wmweight".split(),
    "mn": "mwm7 mwm17 mwb2 mwb3 mwb4 mwb5 mwb6 mwb7 mwb14 mnweight".split(),
}

# Key, weight, literacy and education variables to load: common to all rounds, then per round.
_COMMON_WANTED_VARIABLES = (
    "hh1 hh2 hh3 hl1 hl4 hl6 ln hh_weight hhweight wmweight "
    "ed4a ed4b ed5 ed6 ed6a ed6b ed8 ed8a ed8b wb6a wb6b wb12a wb12b"
)
_WANTED_VARIABLES_BY_ROUND = {
    3: "hh9 hh10 ed2 ed3 ed4 ed7 wm7 wm10 wm11 wm12 wm13 wm14",
    4: "hh9 hh10 ed3 ed7 wm7 wb3 wb4 wb5 wb6 wb7 mwm7 mwb3 mwb5 mwb7",
    5: "hh9 hh10 ed3 ed7 wm7 wb3 wb4 wb5 wb6 wb7 mwm7 mwb3 mwb4 mwb5 mwb6 mwb7 mnweight",
    6: (
        "hh46 hh47 ed4 ed9 ed10 ed15 ed16 wm17 wb2 wb5 wb6 wb7 wb8 wb9 wb10 wb11 wb12 wb13 wb14 "
        "mwm17 mwb2 mwb5 mwb6 mwb7 mwb8 mwb9 mwb10 mwb11 mwb12 mwb13 mwb14 mnweight"
    ),
}
MERGED_ROUNDS = list(_WANTED_VARIABLES_BY_ROUND)
ROUND_WITHOUT_READING_TEST = 2

# Maps question, module and round to the answer variable. Variable names differ between rounds.
QUESTIONS = {
    "age": {
        "hl": dict.fromkeys(MERGED_ROUNDS, "hl6"),
        "wm": dict.fromkeys(MERGED_ROUNDS, "wb2"),
        "mn": dict.fromkeys(MERGED_ROUNDS, "mwb2"),
    },
    "result": {
        "hl": {3: "hh9", 4: "hh9", 5: "hh9", 6: "hh46"},
        "wm": {3: "wm7", 4: "wm7", 5: "wm7", 6: "wm17"},
        "mn": {4: "mwm7", 5: "mwm7", 6: "mwm17"},
    },
    "ever": {
        "hl": {3: "ed2", 4: "ed3", 5: "ed3", 6: "ed4"},
        "wm": {3: "wm10", 4: "wb3", 5: "wb3", 6: "wb5"},
        "mn": {4: "mwb3", 5: "mwb3", 6: "mwb5"},
    },
    "level": {
        "hl": {3: "ed3", 4: "ed4a", 5: "ed4a", 6: "ed5"},
        "wm": {3: "wm11", 4: "wb4", 5: "wb4", 6: "wb6a"},
        "mn": {4: "mwb4", 5: "mwb4", 6: "mwb6"},
    },
    "grade": {
        "hl": {4: "ed4b", 5: "ed4b", 6: "ed6"},
        "wm": {3: "wm12", 4: "wb5", 5: "wb5", 6: "wb6b"},
        "mn": {4: "mwb5", 5: "mwb5"},
    },
    "in_school": {"hl": {3: "ed4", 4: "ed5", 5: "ed5", 6: "ed9"}},
    "reading": {
        "wm": {3: "wm14", 4: "wb7", 5: "wb7", 6: "wb14"},
        "mn": {4: "mwb7", 5: "mwb7", 6: "mwb14"},
    },
}

# Response codes that are consistent across all files.
YES, NO = 1, 2
MALE, FEMALE = 1, 2
TOWN, COUNTRYSIDE = 1, 2
INTERVIEW_COMPLETED = 1
READS_NOTHING, READS_SOME, READS_ALL = 1, 2, 3

INTERVIEW_AGES = (15, 49)
SCHOOL_AGES = (6, 17)
# Higher values are sentinels for "not known" or "no answer", even if a file does not declare them.
MAX_AGE = 95


def programme_name() -> str:
    """Return the programme name used in survey IDs, links and citations."""
    name = SparkSession.active().conf.get(PROGRAMME_NAME_CONF, DEFAULT_PROGRAMME_NAME)
    if not (name.isascii() and name.isalpha()):
        raise ValueError(
            f"{PROGRAMME_NAME_CONF} must consist of ASCII letters, not {name!r}"
        )
    return name


def wanted_variables(extra_variables: Iterable[str] = ()) -> dict[int, frozenset[str]]:
    """Return the lowercase variable names to load per round, adding `extra_variables` to each."""
    common = {
        *_COMMON_WANTED_VARIABLES.split(),
        *(name.lower() for name in extra_variables),
    }
    return {
        round_no: frozenset(common.union(names.split()))
        for round_no, names in _WANTED_VARIABLES_BY_ROUND.items()
    }


def all_wanted_variables(extra_variables: Iterable[str] = ()) -> frozenset[str]:
    """Return the union of the variable names to load across all rounds."""
    return frozenset().union(*wanted_variables(extra_variables).values())


def is_weight(variable: str) -> bool:
    """Return whether a variable is a sampling weight, which stays numeric and is never decoded."""
    return variable.lower().endswith("weight")
