"""Build and parse paths in the download directory tree.

data_downloaded/<survey>.zip                  fetched, not yet unpacked
data_downloaded/<survey>/<survey>.zip         unpacked
data_downloaded/<survey>/microdata/<name>
data_downloaded/<survey>/documentation/<name>
incoming/<survey>.zip                         new release, staged until the survey is updated
set_aside/<survey>/<digest>.zip               quarantined download or replaced ZIP
superseded/<survey>/<digest>/<name>           file removed or changed by a new release
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    right,
    sha2,
    substring_index,
    when,
)

from doorstep.functions.text import extract_first_group
from doorstep.programme import MODULES

DOWNLOADS = "data_downloaded"
INCOMING = "incoming"
SET_ASIDE, SUPERSEDED = "set_aside", "superseded"
ARCHIVE = "archive"
MICRODATA = "microdata"
DOCUMENTATION = "documentation"

# Documentation file suffixes. Matching is case-sensitive and does not require a dot.
DOCUMENTATION_EXTENSIONS = ("doc", "DOC", "txt")

# File system restrictions on file names.
_MAX_NAME_BYTES = 255
_UNSAFE_CHARACTER = r"[/\x00]"


def base_name(path: Column) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def member_kind(name: Column) -> Column:
    """Classify an archive member into its target folder: documentation, otherwise microdata."""
    is_documentation = name.rlike(rf"({'|'.join(DOCUMENTATION_EXTENSIONS)})\z")
    return when(is_documentation, DOCUMENTATION).otherwise(MICRODATA)


def archive_name(survey: Column) -> Column:
    """Return the file name of a survey's ZIP."""
    return concat(survey, lit(".zip"))


def is_safe_name(name: Column) -> Column:
    """Check that `name` is a valid file name that does not allow path traversal."""
    has_valid_length = octet_length(name).between(1, _MAX_NAME_BYTES)
    return has_valid_length & ~name.isin(".", "..") & ~name.rlike(_UNSAFE_CHARACTER)


def sanitize_name(name: Column) -> Column:
    """Return `name` if it is safe, otherwise its SHA-256 digest plus its sanitized suffix."""
    suffix = regexp_replace(right(name, lit(24)), _UNSAFE_CHARACTER, "_")
    return when(is_safe_name(name), name).otherwise(concat(sha2(name, 256), suffix))


def unpacked_path(survey: Column, kind: Column, name: Column) -> Column:
    """Build the path of a file in an unpacked survey. The ZIP itself has the kind `archive`."""
    return concat_ws("/", lit(DOWNLOADS), survey, nullif(kind, lit(ARCHIVE)), name)


def stored_path(survey: Column, kind: Column, name: Column) -> Column:
    """Build `unpacked_path` with sanitized names. A null `name` defaults to the survey's ZIP."""
    return unpacked_path(
        sanitize_name(survey), kind, sanitize_name(coalesce(name, archive_name(survey)))
    )


def download_path(survey: Column) -> Column:
    """Build the path of a survey's ZIP before it is unpacked."""
    return concat_ws("/", lit(DOWNLOADS), sanitize_name(archive_name(survey)))


def incoming_path(survey: Column) -> Column:
    """Build the staging path that holds a new release's ZIP while the survey folder is updated."""
    return concat_ws("/", lit(INCOMING), sanitize_name(archive_name(survey)))


def superseded_path(survey: Column, digest: Column, old_path: Column) -> Column:
    """Build the backup path for the previous version of a survey file."""
    return concat_ws(
        "/", lit(SUPERSEDED), sanitize_name(survey), digest, base_name(old_path)
    )


def extract_survey_folder(path: Column) -> Column:
    """Extract the survey folder name from a path under it or from its sibling ZIP, else null."""
    return extract_first_group(path, rf"^{DOWNLOADS}/([^/]+)(?:/|\.zip\z)")


def survey_of_archive(path: Column) -> Column:
    """Extract the survey from the path of its ZIP, unpacked or not; null for any other path."""
    return extract_first_group(path, rf"^{DOWNLOADS}/([^/]*)(?:/\1)?\.zip\z")


def extract_microdata_survey(path: Column) -> Column:
    """Extract the survey from a path ending in `<survey>/microdata/<name>`, else null."""
    return extract_first_group(path, rf"(?:^|/)([^/]+)/{MICRODATA}/[^/]*\z")


def extract_module_code(path: Column) -> Column:
    """Extract `hl`, `wm` or `mn` from a case-insensitive `<code>.sav` suffix, else null."""
    return lower(extract_first_group(path, rf"(?i)({'|'.join(MODULES)})\.sav\z"))
