import datetime as dt
import math
from collections import Counter


def value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def bag(rows):
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(value(x) for x in r) for r in rows)
