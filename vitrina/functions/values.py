"""General column helpers: finiteness, Unicode trimming, UTC text and hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, no-break spaces included: tab to
# carriage return, space, next line, no-break space, ogham space mark, en
# quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")
# The capture-time text form of the collections.
CAPTURE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = col_of(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def finite_or_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(is_finite(c), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    ``trim`` with an explicit character set is a plain scan of both ends,
    several times cheaper than a regular expression.
    """
    return F.trim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def collapse_spaces(c: Column | str) -> Column:
    """Turn each run of Unicode white space into one space, none at the ends."""
    return F.trim(F.regexp_replace(col_of(c), r"[\t-\r\x1c-\x1f\x85\p{Z}]+", " "))


def utc_text(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction dropped.

    Works from epoch microseconds, so the result never depends on the
    session time zone or on daylight-saving gaps.
    """
    micros = F.unix_micros(col_of(ts))
    seconds = F.floor(micros / F.lit(1_000_000)).cast("long")
    days = F.floor(seconds / F.lit(86_400)).cast("long")
    of_day = seconds - days * F.lit(86_400)
    return F.when(
        micros.isNotNull(),
        F.concat(
            F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
            F.lit(" "),
            F.lpad(F.floor(of_day / 3600).cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(F.floor((of_day % 3600) / 60).cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad((of_day % 60).cast("string"), 2, "0"),
        ))


def capture_day(text: Column | str) -> Column:
    """The date of a ``yyyy-MM-dd HH:mm:ss`` text, null unless it is valid."""
    text = col_of(text)
    return F.when(text.rlike(CAPTURE_TIME_PATTERN),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def capture_micros(text: Column | str) -> Column:
    """Microseconds since 1970 of a ``yyyy-MM-dd HH:mm:ss`` text in UTC, null
    unless it is valid."""
    text = col_of(text)
    hours, minutes, seconds = (F.try_element_at(F.split(F.substring(text, 12, 8), ":"), F.lit(i)).try_cast("bigint") for i in (1, 2, 3))
    return (((F.unix_date(capture_day(text)) * F.lit(24) + hours) * 60 + minutes) * 60 + seconds) * 1_000_000


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``."""
    day = col_of(day)
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def url_host(url: Column | str) -> Column:
    """Lower-cased host of an absolute URL, without user info or port."""
    url = col_of(url)
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.regexp_replace(authority, r"^.*@", "")
    host = F.when(host.startswith("["), F.regexp_extract(host, r"^(\[[^\]]*\])", 1)) \
        .otherwise(F.regexp_replace(host, r":[0-9]*$", ""))
    return F.when(url.isNotNull(), F.lower(host))
