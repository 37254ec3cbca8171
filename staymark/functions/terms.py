"""Expressions for extracting terms from members' page visits and diagnosis codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TOPIC = "unknown"

# ICD-10 codes prioritised by the programme, keyed by flag column name.
PRIORITY_CONDITIONS = {
    "has_diabetes": "E11.9",
    "has_hypertension": "I10",
    "has_diet_counselling": "Z71.3",
}


def extract_visit_topic(url: Column | str = "url") -> Column:
    """Extract the topic from a URL of the form ``https://host.tld/<topic>/page``.

    Takes the second slash-separated segment of the second dot-separated segment, so hosts with two
    dots or none yield ``unknown``, as does a null URL. Case and query strings are preserved.
    """
    after_host_name = F.get(F.split(url, r"\.", 3), 1)
    return F.coalesce(F.get(F.split(after_host_name, "/", 3), 1), F.lit(UNKNOWN_TOPIC))


def claim_chapter(icd_code: Column | str = "icd_code") -> Column:
    """Return the first character of a diagnosis code, or null if the code is empty or null."""
    first_char = F.substring(icd_code, 1, 1)
    return F.when(first_char != "", first_char)


def is_priority_code(icd_code: str = "icd_code") -> Column:
    """Check whether a code exactly matches one of the priority conditions."""
    return F.col(icd_code).isin(*PRIORITY_CONDITIONS.values())
