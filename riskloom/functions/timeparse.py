"""Reading payment start times written as ISO-8601 text.

Accepted text, after trimming surrounding white space, is
``YYYY-MM-DDTHH:MM:SS`` with an optional decimal fraction, followed by ``Z``
or an offset ``+HH:MM`` / ``-HH:MM``, and must name a real date and time.
Everything is expressed with built-in column functions so the check runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted start-time text: date, 'T', time, optional fraction, then Z or +HH:MM / -HH:MM.
TIME_TEXT_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\s*\z"


def is_blank_time(text: Column) -> Column:
    """True when the text is null or has nothing but white space."""
    return text.isNull() | ~text.rlike(r"\S")


def parse_event_time(text: Column) -> Column:
    """UTC instant named by valid time text, else null.

    The shape check rejects day-first dates, epoch numbers and missing zones;
    the cast then rejects impossible dates and hours without raising. It passes
    over surrounding white space itself, so no trimmed copy is made.
    """
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp"))


def is_malformed_time(text: Column, event_time: Column | None = None) -> Column:
    """True when non-blank text does not name a valid instant; ``event_time`` is the instant where it is known already."""
    instant = parse_event_time(text) if event_time is None else event_time
    return instant.isNull() & ~is_blank_time(text)
