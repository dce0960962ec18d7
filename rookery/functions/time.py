"""Time-zone independent date and time columns.

Games are stamped in UTC.  Spark's ``hour``/``to_date`` follow the session
time zone, so these helpers work from epoch seconds instead and give the
same answer in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def parse_pgn_datetime(date_text: Column, time_text: Column) -> Column:
    """PGN ``UTCDate`` (yyyy.MM.dd) and ``UTCTime`` (HH:mm:ss) as a UTC
    timestamp; NULL when either is missing or not a real date or time."""
    text = F.concat_ws(" ", date_text, time_text, F.lit("+0000"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy.MM.dd HH:mm:ss Z"))
    return F.when(date_text.isNotNull() & time_text.isNotNull(), parsed)


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text such as ``2025-03-04T01:40:26.277000Z`` as a timestamp;
    NULL when unparsable.  Text without an offset is in UTC."""
    zoned = F.when(text.rlike(r"T[0-9:.]+$"), F.concat(text, F.lit("Z"))).otherwise(text)
    return zoned.try_cast("timestamp")


def day_chunk(ts: Column, tiebreak: Column) -> Column:
    """A coarse key that never decreases along the order
    ``(ts NULLS FIRST, tiebreak)``: the UTC day, or for undated rows the
    first two characters of the tie-break.  Used to split one player's
    history into bounded pieces for ordered scans."""
    return F.struct(
        ts.isNotNull().alias("dated"),
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).alias("day"),
        F.when(ts.isNull(), F.substring(tiebreak, 1, 2)).alias("prefix"),
    )
