"""Text expressions: trimming, validation patterns, escaping and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as browsers' String.prototype.trim sees it (ASCII space and
# controls, no-break spaces, the Unicode space separators, line separators
# and the byte-order mark).  Spark's trim() only removes ASCII spaces.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
NON_WHITESPACE_AT = r"[^\t\n\x0B\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff@]"

# The shop's email rule: something@something.something, no white space or
# second '@' anywhere, matched over the whole text.
EMAIL_PATTERN = rf"\A{NON_WHITESPACE_AT}+@{NON_WHITESPACE_AT}+\.{NON_WHITESPACE_AT}+\z"

# A plain decimal number written as text, such as "12.50" or "-3" (no
# thousands separators, no decimal comma, no exponent).
MOST = 2**31 - 1  # largest quantity a line can hold
PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def trim_ws(c: Column) -> Column:
    """Strip outer white space, tabs and line breaks included."""
    return F.regexp_replace(c, rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def is_blank(c: Column) -> Column:
    return trim_ws(c) == F.lit("")


def is_email(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def html_escape(c: Column) -> Column:
    """Escape & < > " ' for HTML, the ampersand first."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#039;"))


def pesos(amount: Column) -> Column:
    """Format a money amount the Argentine way: ``$ 39.999,88`` (no-break space)."""
    return F.concat(F.lit("$\u00a0"), F.translate(F.format_number(amount, 2), ",.", ".,"))


def uri_component(c: Column) -> Column:
    """Percent-encode text like encodeURIComponent: spaces as %20, and ! ' ( ) ~ * kept."""
    out = F.replace(F.url_encode(c), F.lit("+"), F.lit("%20"))
    for raw, enc in (("!", "%21"), ("'", "%27"), ("(", "%28"), (")", "%29"), ("~", "%7E")):
        out = F.replace(out, F.lit(enc), F.lit(raw))
    return out


def iso_utc(ts: Column) -> Column:
    """Timestamp as ISO-8601 text in UTC with milliseconds, e.g. ``2025-01-01T10:00:00.123Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
