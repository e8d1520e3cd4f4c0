"""Column expressions for normalizing codes and parsing category paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantcast.schema import CATEGORY_LEVELS, MISSING

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_code(code: Column | str) -> Column:
    """Uppercase a code and trim surrounding whitespace, including tabs and non-breaking spaces."""
    return F.upper(F.btrim(code, F.lit(WHITE_SPACE)))


def normalized_code_columns(*col_names: str) -> dict[str, Column]:
    """Map each column name to its normalized expression, for use with `withColumns`."""
    return {name: normalize_code(name) for name in col_names}


def fill_missing_code(code: Column | str) -> Column:
    """Replace null codes with the `MISSING` sentinel."""
    return F.coalesce(code, F.lit(MISSING))


def path_depth(path: Column | str) -> Column:
    """Count the dot-separated levels in a category path, returning 0 for null."""
    return F.coalesce(
        F.octet_length(path) - F.octet_length(F.replace(path, F.lit("."))) + 1, F.lit(0)
    )


def path_levels(path: Column | str) -> dict[str, Column]:
    """Split a category path into four named level columns. Absent levels become `MISSING`; empty ones stay empty."""
    segments = F.split(path, r"\.")
    return {
        name: fill_missing_code(F.get(segments, position))
        for position, name in enumerate(CATEGORY_LEVELS)
    }
