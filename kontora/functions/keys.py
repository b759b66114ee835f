"""Keys and code manipulation for ledger segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The state-account segment sent to the planning service is the item code
# followed by this suffix, so leaf accounts under one item merge.
LEGACY_CODE_SUFFIX = "000000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values joined with no separator.

    NULL when any part is NULL (``concat`` semantics, unlike ``concat_ws``,
    which would skip NULLs and make different groups collide).
    """
    return F.md5(F.concat(*[_col(c) for c in cols]))


def legacy_code_suffix(c: Column | str, suffix: str = LEGACY_CODE_SUFFIX) -> Column:
    """Append ``suffix``; a suffix, not padding to a width."""
    return F.concat(_col(c), F.lit(suffix))


def code_tail(c: Column | str, n: int = 2) -> Column:
    """Last ``n`` characters; shorter input is returned whole, NULL stays NULL."""
    return F.right(_col(c), F.lit(n))


def code_length(c: Column | str) -> Column:
    """Length in characters (not bytes)."""
    return F.char_length(_col(c))


def year_start(year: int) -> Column:
    """1 January of ``year`` as a date literal."""
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))
