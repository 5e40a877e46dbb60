"""SQL expressions for timestamps."""

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def elapsed_ms(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``, truncated toward zero."""
    return f"((unix_micros({end}) - unix_micros({start})) div 1000)"


def truncate_to_month(instant: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(to_date({instant}), 'month')"


def to_time_bucket(instant: str, bucket_seconds: int) -> str:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return f"floor(unix_seconds({instant}) / {bucket_seconds})"


def earliness(instant: str) -> str:
    """Return a sort key that ranks the earliest timestamp highest and null lowest."""
    return f"-unix_micros({instant})"
