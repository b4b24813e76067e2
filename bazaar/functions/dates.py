"""Date parameters."""

from __future__ import annotations

import datetime as dt


def parse_filter_time(text: str | None) -> dt.datetime | None:
    """A date ('2024-03-01') or date and time ('2024-03-01T09:30') as UTC; anything else means no filter."""
    if text is None:
        return None
    value = text.strip()
    for fmt in ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(value, fmt).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
    return None
