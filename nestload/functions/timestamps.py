"""Parsing the upstream date text used for cutoffs and survivor order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: a date, optionally followed by 'T' or a space and a time with
# an optional fraction of up to six digits, optionally followed by 'Z' or a
# +HH:MM / -HH:MM offset.
DATE_TEXT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))?(?:Z|[+-]\d{2}:\d{2})?$"
)
# The same forms inside optional surrounding white space, with a catch-all
# alternative: every text matches, and text in any other form leaves both
# groups empty.
_NORMALISING_PATTERN = (
    r"(?s)^\s*(?:(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))?(?:Z|[+-]\d{2}:\d{2})?\s*|.*)$"
)


def parse_timestamp_utc(text: Column | str) -> Column:
    """Parse date text into ``timestamp_ntz``, keeping the wall clock.

    Any zone suffix is dropped rather than applied, so ``10:00-05:00`` reads as
    10:00.  Text in any other form, blank text and impossible dates give null,
    never an error.  The work stays in the JVM (regex plus ``try_cast``).
    """
    col = F.col(text) if isinstance(text, str) else text
    # One regex pass rewrites an accepted text to "date time" (or "date") and
    # any other text to blank, which the cast turns into null.
    normalised = F.trim(F.regexp_replace(col, _NORMALISING_PATTERN, "$1 $2"))
    return normalised.try_cast("timestamp_ntz")
