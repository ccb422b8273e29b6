"""Column expressions that turn raw fare-quote text into typed features.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside whole-stage code generation and
Catalyst can fuse, prune and push it down.  Nothing here calls Python per row.

The rules follow how the raw fare job reads its scraped file:

* a journey date is ``d/MM/yyyy`` (day of one or two digits, two-digit month,
  four-digit year, and a real calendar day), anything else is null;
* a price or a clock part is an integer when it is an optional sign followed by
  digits that fit in 32 bits, else null;
* a duration is ``<h>h <m>m``, ``<h>h`` or ``<m>m``; other text is (0, 0); a form
  whose parts are not integers stops the job, naming the value;
* a stop count is one of five exact phrases; any other value stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop-count phrases in ordinal order: position i is encoded as i.
STOP_PHRASES = ("non-stop", "1 stop", "2 stops", "3 stops", "4 stops")

# Spelling variant of the extra-information note and its canonical form.
INFO_VARIANT = "No info"
INFO_CANONICAL = "No Info"

JOURNEY_DATE_FORMAT = "d/MM/yyyy"
_JOURNEY_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{2}/[0-9]{4}\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

ON_INVALID_FAIL = "fail"
ON_INVALID_NULL = "null"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """Text as a 32-bit integer: optional sign and digits only, in range, else null.

    ``try_cast`` alone would also accept surrounding whitespace, so the shape is
    checked first.
    """
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def journey_date(c: str | Column) -> Column:
    """Parse ``d/MM/yyyy``; text of any other shape or an impossible day is null."""
    c = _col(c)
    return F.when(
        c.rlike(_JOURNEY_DATE_SHAPE),
        F.try_to_date(c, JOURNEY_DATE_FORMAT),
    )


def price_label(c: str | Column) -> Column:
    """A price read as a strict 32-bit integer, then as a double label."""
    return strict_int(c).cast("double")


def _clock_piece(c: Column, i: int) -> Column:
    piece = F.trim(F.get(F.split(c, ":"), i))
    return strict_int(piece)


def clock_hour(c: str | Column) -> Column:
    """First ``:``-piece of a clock time as an integer; no range check."""
    return _clock_piece(_col(c), 0)


def clock_minute(c: str | Column) -> Column:
    """Second ``:``-piece of a clock time as an integer; no range check."""
    return _clock_piece(_col(c), 1)


def before_first_space(c: str | Column) -> Column:
    """Text before the first space, or the whole text when it has none."""
    return F.substring_index(_col(c), " ", 1)


def _invalid(value: Column, what: str, on_invalid: str) -> Column:
    if on_invalid == ON_INVALID_NULL:
        return F.lit(None).cast("int")
    if on_invalid != ON_INVALID_FAIL:
        raise ValueError(f"on_invalid must be 'fail' or 'null', not {on_invalid!r}")
    return F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), value, F.lit("'")))


def duration_form(c: str | Column) -> Column:
    """Which duration form applies first: ``hm``, ``h``, ``m`` or ``none``."""
    c = _col(c)
    return (
        F.when(c.contains("h ") & c.endswith("m"), F.lit("hm"))
        .when(c.endswith("h"), F.lit("h"))
        .when(c.endswith("m"), F.lit("m"))
        .otherwise(F.lit("none"))
    )


def _without_last_char(c: Column) -> Column:
    return F.substring(c, F.lit(1), F.length(c) - 1)


def _duration_parts(c: Column) -> tuple[Column, Column, Column]:
    """The form, and the hour and minute integers it names (null when unreadable)."""
    form = duration_form(c)
    after_first_h = F.substring(c, F.instr(c, "h ") + 2, F.length(c))
    hours = F.when(form == "hm", strict_int(F.substring_index(c, "h ", 1))).when(
        form == "h", strict_int(_without_last_char(c))
    )
    minutes = F.when(form == "hm", strict_int(_without_last_char(after_first_h))).when(
        form == "m", strict_int(_without_last_char(c))
    )
    return form, hours, minutes


def duration_is_fatal(c: str | Column) -> Column:
    """True where the duration has an h/m form whose parts are not integers."""
    c = _col(c)
    form, hours, minutes = _duration_parts(c)
    return (
        F.when(c.isNull() | (form == "none"), F.lit(False))
        .when(form == "hm", hours.isNull() | minutes.isNull())
        .when(form == "h", hours.isNull())
        .otherwise(minutes.isNull())
    )


def duration_is_zero(c: str | Column) -> Column:
    """True where the duration reads as (0, 0): no form applies, or its parts are both 0."""
    c = _col(c)
    return ~duration_is_fatal(c) & (duration_hours(c, ON_INVALID_NULL) == 0) & (
        duration_minutes(c, ON_INVALID_NULL) == 0)


def duration_hours(c: str | Column, on_invalid: str = ON_INVALID_FAIL) -> Column:
    """Hours of a ``<h>h <m>m`` or ``<h>h`` duration; 0 for ``<m>m`` and other text.

    An h/m form whose parts are not integers fails, naming the value, or is
    null when ``on_invalid="null"``.
    """
    c = _col(c)
    form, hours, _ = _duration_parts(c)
    return (
        F.when(duration_is_fatal(c), _invalid(c, "duration", on_invalid))
        .when(form.isin("hm", "h"), hours)
        .otherwise(F.lit(0))
    )


def duration_minutes(c: str | Column, on_invalid: str = ON_INVALID_FAIL) -> Column:
    """Minutes of a ``<h>h <m>m`` or ``<m>m`` duration; 0 for ``<h>h`` and other text.

    Minutes never carry into hours: ``1h 75m`` is (1, 75).
    """
    c = _col(c)
    form, _, minutes = _duration_parts(c)
    return (
        F.when(duration_is_fatal(c), _invalid(c, "duration", on_invalid))
        .when(form.isin("hm", "m"), minutes)
        .otherwise(F.lit(0))
    )


def stops_number(c: str | Column, on_invalid: str = ON_INVALID_FAIL) -> Column:
    """Encode a stop-count phrase as 0 to 4, matched exactly; others fail or are null."""
    c = _col(c)
    expr = None
    for i, phrase in enumerate(STOP_PHRASES):
        expr = (F.when if expr is None else expr.when)(c == phrase, F.lit(i))
    return expr.otherwise(
        _invalid(F.coalesce(c, F.lit("null")), "stop count", on_invalid)
    )


def stops_is_known(c: str | Column) -> Column:
    """True where the stop count is one of the five phrases (null is not)."""
    return F.coalesce(_col(c).isin(*STOP_PHRASES), F.lit(False))


def normalize_info(c: str | Column) -> Column:
    """Rewrite every case-sensitive occurrence of the variant note to the canonical one."""
    return F.replace(_col(c), F.lit(INFO_VARIANT), F.lit(INFO_CANONICAL))
