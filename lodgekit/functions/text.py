"""Text expressions that stay inside Spark's JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece ends after every character that is neither a letter nor a digit, so
# each piece is one run of letters and digits plus the character that ended it.
_AFTER_NON_ALNUM = r"(?<=[^\p{L}\p{N}])"


def title_case(col) -> Column:
    """Upper-case the first character of each run of letters and digits, lower-case the rest.

    Unlike ``initcap``, which only breaks words at spaces, any character that
    is not a letter or digit starts a new run: ``co-LIVING pg`` gives
    ``Co-Living Pg`` and ``a_b/c`` gives ``A_B/C``.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, _AFTER_NON_ALNUM)
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substr(p, F.lit(1), F.lit(1))), F.lower(F.substr(p, F.lit(2)))))
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def normalise_name(col) -> Column:
    """Leading and trailing white space removed, lower-cased: how people compare names by eye."""
    from lodgekit.functions.labels import strip_space

    c = F.col(col) if isinstance(col, str) else col
    return F.lower(strip_space(c))
