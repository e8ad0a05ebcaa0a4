"""Text helpers: array joining and byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_no_null_elements(c: Column | str, what: str) -> Column:
    """Pass an array through, failing the job if any element is NULL."""
    c = _col(c)
    return F.when(F.exists(c, lambda x: x.isNull()),
                  F.raise_error(F.lit(f"{what}: NULL element"))).otherwise(c)


def join_array(c: Column | str, sep: str = ", ", what: str = "array") -> Column:
    """Join array elements into text, in order, without escaping.

    A NULL or empty array gives the empty string, never NULL; a NULL element
    fails the job.
    """
    return F.concat_ws(sep, require_no_null_elements(c, what))


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))
