"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (general category Zs): U+0020, U+00A0, U+1680,
# U+2000-U+200A, U+202F, U+205F and U+3000. Tabs and line breaks are not Zs.
_ZS_EDGES = r"^\p{Zs}+|\p{Zs}+\z"

# White space as Python's str.strip removes it: Zs plus tabs, line breaks,
# vertical tab, form feed, file/group/record/unit separators, U+0085,
# U+2028 and U+2029.
_WS_CLASS = r"[\p{Zs}\t\n\u000B\f\r\u001C-\u001F\u0085\u2028\u2029]"
_WS_EDGES = "^" + _WS_CLASS + "+|" + _WS_CLASS + r"+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space_separators(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators, keeping tabs."""
    return F.regexp_replace(_col(c), _ZS_EDGES, "")


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind, tabs included."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def remove_white_space(c: Column | str) -> Column:
    """Remove white space of every kind, also inside the text."""
    return F.regexp_replace(_col(c), _WS_CLASS, "")


def parse_count(c: Column | str, name: str) -> Column:
    """Read population text such as ``'12,345'`` as a long.

    Commas are dropped; an empty or NULL cell is 0; any other non-digit text
    fails the job rather than turning into NULL.
    """
    digits = F.regexp_replace(_col(c), ",", "")
    return (
        F.when(digits.isNull() | (digits == ""), F.lit(0).cast("long"))
        .when(digits.rlike(r"^[0-9]+\z"), digits.cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"not a count in {name}: "), _col(c))))
        .cast("long")
    )
