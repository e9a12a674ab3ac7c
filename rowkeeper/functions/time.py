"""The statement clock: one fixed ``now`` per batch, as a timestamp without zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(now: str | dt.datetime) -> Column:
    if isinstance(now, dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(now).cast("timestamp_ntz")
