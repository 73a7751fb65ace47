"""Text cleaning rules.

``trim`` removes only spaces and ``initcap`` capitalises only after spaces, so
neither matches the cleaning rules: names are stripped of any Unicode white
space and title-cased after every non-letter (``o'neil-smith`` → ``O'Neil-Smith``,
``500MG`` → ``500Mg``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inserted after each non-letter so that initcap starts a word there; NUL never occurs in text.
_MARK = "\u0000 "
# All characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\u000b\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines, Unicode spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    ``initcap`` starts a word only after a space, so a marker space is put after
    every non-letter, ``initcap`` applied, and the markers removed again. All three
    steps are plain string expressions inside generated code. Text of plain letters and
    spaces, by far the most common, needs no markers.
    """
    marked = F.regexp_replace(c, r"(\P{L})", "$1" + _MARK)
    return F.when(c.rlike(r"^[A-Za-z ]*\z"), F.initcap(c)).otherwise(F.replace(F.initcap(marked), F.lit(_MARK), F.lit("")))


def collapse_ws(c: Column) -> Column:
    """Strip, lower-case and turn inner runs of white space into one space."""
    return F.lower(F.regexp_replace(strip(c), r"(?U)\s+", " "))
