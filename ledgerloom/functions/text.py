"""Text rules for charge codes and vehicle registrations."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts (Unicode white space plus the ASCII
# separators), derived from the running interpreter rather than written out.  Spark's trim()
# only removes the ASCII space, so stripping uses btrim() with this set.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_code(c: Column | str) -> Column:
    """Charge code without white space at either end; case, inner text and Unicode form kept.

    A code of only white space becomes the empty string and null stays null.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def vehicle_key(c: Column | str) -> Column:
    """Registration number with all white space removed and upper-cased ('ab 12345' = 'AB12345')."""
    return F.upper(F.translate(_col(c), WHITESPACE, ""))


def code_text(c: Column | str) -> Column:
    """A charge code as text: numeric pass-on codes are written as decimal digits."""
    return _col(c).cast("string")
