"""Click-id parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from convfunnel.schema import SECONDARY_CLICK_PARAM


def secondary_click_id(request: Column | str, param: str = SECONDARY_CLICK_PARAM) -> Column:
    """First ``<param>=<id>`` in a tag request string, NULL when there is none.

    The id is one or more ASCII letters, digits or underscores; matching is
    case-sensitive and unanchored, so a later occurrence is ignored and a
    hyphen or a non-ASCII letter ends the id. ``regexp_extract`` returns ``''``
    for no match, which cannot be a real id, so it is turned into NULL.
    """
    col = F.col(request) if isinstance(request, str) else request
    pattern = f"{param}=([A-Za-z0-9_]+)"
    return F.nullif(F.regexp_extract(col, pattern, 1), F.lit(""))
