"""Text cleaning, hashing and URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tabs, line breaks, U+00A0, U+3000, ...
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.trim(col, F.lit(_WHITE_SPACE))


def blank_to_empty(col: Column) -> Column:
    """Strip Unicode white space and turn NULL into ''."""
    return F.coalesce(strip_ws(col), F.lit(""))


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(F.encode(col, "UTF-8"), 256)


# Scheme, optional user info, then the host up to a port, path, query or fragment.
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^/?#:]*)"


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, NULL when there is none."""
    return F.lower(F.nullif(F.regexp_extract(url, _HOST, 2), F.lit("")))
