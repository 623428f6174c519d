"""Extract and normalise contact details: names, emails, phone numbers and profile links."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.expressions import as_column
from hireloom.functions.text import normalise_label

UNKNOWN_NAME = "Unknown Candidate"
PROFILE_HOST = "code.example"

# The email pattern, and heuristics for rejecting a resume's first line as a name.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
NON_NAME_PATTERN = r"@|http|www|\d{5}"
NAME_LENGTH_LIMIT = 60

# The first match always begins at the start of a run of address characters. Anchoring it there
# with a lookbehind keeps the search linear on long runs without an '@'.
EMAIL_SEARCH_PATTERN = rf"(?<![a-zA-Z0-9._%+-]){EMAIL_PATTERN}"

# URLs, and digit sequences long enough to be phone numbers.
_URL_SEARCH_PATTERN = rf"(?:https?://|www\.|{re.escape(PROFILE_HOST)}/)\S*+"
_PHONE_SEARCH_PATTERN = r"\+?\d(?:[ ().-]{0,2}+\d){8,}+"


def remove_contacts(text: Column | str) -> Column:
    """Replace each email address, URL and phone number with a newline."""
    return F.regexp_replace(
        text,
        f"{EMAIL_SEARCH_PATTERN}|{_URL_SEARCH_PATTERN}|{_PHONE_SEARCH_PATTERN}",
        "\n",
    )


def candidate_name(text: Column | str) -> Column:
    """Extract the candidate's name from the first non-blank line.

    Falls back to ``UNKNOWN_NAME`` if the line is missing, too long or looks like contact details.
    """
    line = F.regexp_extract(text, r"(?U)\S(?:[^\r\n]*\S)?", 0)
    is_short = F.length(line).between(1, NAME_LENGTH_LIMIT - 1)
    return F.when(is_short & ~line.rlike(f"(?U){NON_NAME_PATTERN}"), line).otherwise(
        UNKNOWN_NAME
    )


def first_email(text: Column | str) -> Column:
    """Return the first email address in the text verbatim, or null if there is none."""
    return F.regexp_substr(text, F.lit(EMAIL_SEARCH_PATTERN))


def extract_profile_login(text: Column | str, host: str = PROFILE_HOST) -> Column:
    """Return the login from the first developer profile URL, or null if there is none."""
    return F.nullif(
        F.regexp_extract(text, rf"{re.escape(host)}/([A-Za-z0-9-]+)", 1), F.lit("")
    )


def normalise_email(email: Column | str) -> Column:
    """Trim and lowercase an email for use as a match key. Placeholders without '@' become null."""
    return F.when(as_column(email).contains("@"), normalise_label(email))


def normalise_phone(phone: Column | str) -> Column:
    """Return the digits of a phone number for use as a match key, or null if it has none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))
