"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch size in hundreds of metres: unit coordinates scale to 105 by 68.
PITCH_LENGTH = 1.05
PITCH_WIDTH = 0.68

# Fixed pound-to-euro rate of the valuation page.
GBP_TO_EUR = 1.19

# Text shown for a profile field that could not be extracted ("no data").
NO_DATA = "No hay datos"

# The site that the stored pages come from, its search page and link base.
SITE_ROOT = "https://futbol.example.org/"
LINK_BASE = "https://futbol.example.org/es/"
SEARCH_PREFIX = "https://futbol.example.org/es/busqueda?q="
SEARCH_SUFFIX = "&tipo=j"
PROFILE_PREFIX = "https://futbol.example.org/es/j/"

# Parameter value meaning "no filter" in the shot search ("all").
NO_FILTER = "Todos"

# The shot results and body parts the event data defines.
SHOT_RESULTS = ["Goal", "OwnGoal", "MissedShots", "BlockedShot", "SavedShot", "ShotOnPost"]
SHOT_TYPES = ["RightFoot", "LeftFoot", "Head", "OtherBodyPart"]


def is_goal() -> Column:
    """A shot whose result is exactly `Goal` (an own goal is not a goal)."""
    return F.col("shotResult") == F.lit("Goal")


def present(c: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def ratio(num: Column, den: Column) -> Column:
    """num / den in floating point; null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def calendar_age(birth: Column, as_of: dt.date | str | None = None) -> Column:
    """Year of `as_of` minus birth year; month and day are ignored.

    The age is one too high before the birthday, on purpose: it is the
    directory's definition. `as_of` defaults to the current date.
    """
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return (F.year(ref) - F.year(birth)).cast("int")


def pitch_x(c: Column, length: float = PITCH_LENGTH) -> Column:
    return c * F.lit(length)


def pitch_y(c: Column, width: float = PITCH_WIDTH) -> Column:
    return c * F.lit(width)


def to_euros(c: Column, rate: float = GBP_TO_EUR) -> Column:
    return c * F.lit(rate)


def money_text(c: Column, symbol: str = "€") -> Column:
    """`1,234,567.89 €`: two decimals rounded half-even on the exact double.

    `format_number` rounds the double's exact binary value half to even,
    which is how Python's string formatting rounds too.
    """
    return F.when(c.isNotNull(), F.concat(F.format_number(c, 2), F.lit(" " + symbol)))


def rounded(c: Column, places: int) -> Column:
    """Round the exact binary value half to even at `places` decimals.

    `round` rounds half up and `bround` rounds the decimal literal, so
    0.0625 and 0.0125 both go wrong with one of them; `format_number` gets
    both right, and the text reads back as the rounded double.
    """
    return F.regexp_replace(F.format_number(c, places), ",", "").try_cast("double")


def double_text(c: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    At least one digit follows the point (`70.0`, `0.333`, `1190000.0`,
    `0.00001`). Spark writes a double with its shortest digits, switching
    to scientific notation (`1.19E7`) outside 1e-3 to 1e7; the decimal
    point is moved back into place with string functions, so no digit is
    gained or lost at any magnitude. On Java 17 magnitudes of 1e15 and more
    may carry one digit beyond the shortest (the text still reads back to
    the same double); below that the digits are the shortest. NaN and
    infinities keep Spark's spelling.
    """
    s = c.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    digits = F.replace(unsigned, F.lit("."), F.lit(""))
    point = F.instr(unsigned, ".") - 1 + exponent
    n = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    trimmed = F.regexp_replace(F.regexp_replace(shifted, r"(\.\d*?)0+$", "$1"), r"\.$", ".0")
    plain = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), trimmed)
    scientific = s.contains("E") & ~F.isnan(c) & ~s.contains("Infinity")
    return F.when(c.isNull(), F.lit(None)).when(scientific, plain).otherwise(s)


def search_url(name: Column, prefix: str = SEARCH_PREFIX, suffix: str = SEARCH_SUFFIX) -> Column:
    """Search-page URL of a name: every space becomes `+`, nothing else changes."""
    return F.concat(F.lit(prefix), F.replace(name, F.lit(" "), F.lit("+")), F.lit(suffix))
