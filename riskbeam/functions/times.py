"""Time expressions: compact delivery times and run stamps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbeam.functions.text import col_of

# Layout of a run stamp in the report.
RUN_STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
# Layout of a normalised review time.
REVIEW_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def compact_time(c: str | Column) -> Column:
    """Read a compact ``yyyyMMddHHmm`` value that may be cut short.

    Only 1 to 12 ASCII digits are accepted; missing digits on the right mean
    zero, so ``20240305`` is midnight and ``202403051`` is 10:00. The fields
    are assembled with ``try_make_timestamp_ntz``, which gives null for
    impossible times (day 00, 30 February, hour 24) instead of rolling them
    over. The result is a ``timestamp_ntz``: no time-zone shift happens.
    """
    raw = col_of(c)
    padded = F.rpad(raw, 12, "0")

    def part(pos: int, length: int) -> Column:
        return F.substring(padded, pos, length).try_cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0)
    )
    return F.when(raw.rlike(r"^[0-9]{1,12}\z"), stamp)


def ntz_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the given wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def review_text(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), REVIEW_TEXT_PATTERN)


def run_stamp(run_ts: datetime | str | None = None) -> str:
    """The run's time stamp as ``yyyy-MM-dd HH:mm:ss`` text, in UTC.

    Taken once per run on the driver, so every row of a run carries the same
    text; a caller may pass a fixed time (or ready text) to reproduce a run.
    """
    if isinstance(run_ts, str):
        return run_ts
    if run_ts is None:
        run_ts = datetime.now(timezone.utc)
    elif run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(timezone.utc)
    return run_ts.strftime(RUN_STAMP_FORMAT)
