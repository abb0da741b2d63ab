"""Exact medians per group, also of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.operators.chunks import ranked


def exact_medians(df: DataFrame, keys: list[str], value: str, ties: list[str], name: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """``keys`` and the median ``name`` of each group's ``value``; of an even number, the mean of the middle two.

    ``ties`` are columns that tell equal values apart.  ``df`` is read more
    than once, so pass a stored table.  Values are ranked in a distributed
    sort: ``percentile`` would hold all of a group's values in one task.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if sizes.count() <= cfg.max_broadcast_rows:
        sizes = F.broadcast(sizes)
    rows = ranked(df.select(*dict.fromkeys([*keys, value, *ties])), keys, [F.col(c) for c in (value, *ties)], "_rank", cfg)
    middle = F.col("_rank").between(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    return rows.join(sizes, keys).filter(middle).groupBy(*keys).agg(F.avg(value).alias(name))
