"""String functions for names and prefixed IDs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, format_string, lit, regexp_substr

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def prefixed_id(prefix: str, number: Column | str, width: int) -> Column:
    """Build a zero-padded ID such as IND0042. Unlike `lpad`, this does not truncate numbers longer than `width`."""
    return concat(lit(prefix), format_string(f"%0{width}d", number))


def id_number(prefix: str, id_col: Column | str) -> Column:
    """Extract the numeric part of an ID, or null unless the ID is `prefix` followed by 1 to 18 ASCII digits."""
    return regexp_substr(
        id_col, lit(rf"(?<=\A{re.escape(prefix)})[0-9]{{1,18}}\z")
    ).cast("bigint")
