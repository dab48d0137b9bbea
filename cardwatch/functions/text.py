"""Text helpers for rendering messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML escapes, applied with '&' first so no escape is escaped twice.
_HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def html_text(value: Column) -> Column:
    """Value as HTML-safe text; NULL becomes empty text."""
    out = F.coalesce(value.cast("string"), F.lit(""))
    for raw, escaped in _HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def money_text(value: Column) -> Column:
    """Amount with thousands separators and two decimals, as in 1,234.50."""
    return F.coalesce(F.format_number(value.cast("double"), 2), F.lit(""))


def yes_no(flag: Column) -> Column:
    """'Yes' for true; 'No' for false and for NULL."""
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))


def utc_time_text(ts: Column) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' followed by its UTC offset."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss XXX"), F.lit(""))
