"""Skew-safe ordered passes over keyed data.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
A busy vehicle (or the shared ID of unconfigured devices) can hold a large
share of all rows, and that single task then sorts it alone.  The helpers here
split only such *hot* keys into consecutive ranges ("chunks") of an ordering
position, run the window per ``(key, chunk)``, and stitch the chunks together
with a small carry table computed over per-chunk summaries.

How the pieces are sized:

* Per-key statistics are an aggregate with map-side partial aggregation, so
  computing them never moves a hot key to one task.
* A key is hot when it has more than ``chunk_rows`` rows, so there are at most
  ``rows / chunk_rows`` hot keys.  That bound, together with a measured count,
  decides whether the hot-key table is broadcast.
* A hot key is cut where its rows are: at quantiles of the position, so that
  each chunk has about ``chunk_rows`` rows however unevenly the positions are
  spread.  The number of chunks is known before the carry table is broadcast.
* Positions that leave few gaps, as arrival numbers do, are cut at multiples of
  ``chunk_rows`` instead, which needs no quantiles and no join.
* Everything else (non-hot keys) stays in a single chunk ``0``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.storage import new_run_dir, overwrite

CHUNK = "_chunk"
HOT = "_hot"


@dataclass
class ChunkPlan:
    """How to split the keys of one DataFrame into ordered chunks."""

    keys: list[str]
    position: Column
    hot: DataFrame | None
    hot_keys: int
    max_chunks: int
    broadcast_hot: bool
    limit: int
    inline_ids: list | None = None
    fixed_span: int | None = None

    @property
    def split(self) -> bool:
        """True when at least one key is split into several chunks."""
        return self.hot_keys > 0

    @property
    def broadcast_carry(self) -> bool:
        """True when the per-chunk carry table is small enough to broadcast."""
        return self.max_chunks <= self.limit

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``_chunk`` (0 for keys that are not split) and ``_hot`` to ``df``."""
        if not self.split:
            return df.withColumn(CHUNK, F.lit(0).cast("long")).withColumn(HOT, F.lit(False))
        if self.inline_ids is not None:
            hot = F.col(self.keys[0]).isin(self.inline_ids)
            chunk = F.when(hot, F.floor(self.position / F.lit(self.fixed_span))).otherwise(F.lit(0))
            return df.withColumn(HOT, hot).withColumn(CHUNK, chunk.cast("long"))
        hot = F.broadcast(self.hot) if self.broadcast_hot else self.hot
        renamed = [f"_k{i}" for i in range(len(self.keys))]
        cond = [df[k] == hot[r] for k, r in zip(self.keys, renamed)]
        return (
            df.join(hot, cond, "left")
            .withColumn(CHUNK, F.coalesce(_cuts_up_to(self.position), F.lit(0)).cast("long"))
            .withColumn(HOT, F.col("_cuts").isNotNull())
            .drop("_cuts", *renamed)
        )


def _grouped(cuts: Column) -> Column:
    """A sorted array as an array of arrays, about as many as each has values, so that a search looks at few."""
    size = F.ceil(F.sqrt(F.size(cuts))).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.size(cuts), F.lit(1)), F.greatest(size, F.lit(1)))
    return F.transform(starts, lambda i: F.slice(cuts, i, F.greatest(size, F.lit(1))))


def _cuts_up_to(position: Column) -> Column:
    """How many values of ``_cuts`` (see :func:`_grouped`) are at most ``position``."""
    groups = F.size(F.filter("_cuts", lambda g: F.get(g, F.lit(0)) <= position))
    last = F.get("_cuts", groups - 1)
    before = (groups - 1) * F.size(F.get("_cuts", F.lit(0)))
    return F.when(groups > 0, before + F.size(F.filter(last, lambda cut: cut <= position)))


def plan_chunks(
    df: DataFrame, keys: list[str], position: Column, cfg: FleetConfig = DEFAULT, unique_position: bool = False
) -> ChunkPlan:
    """Find the keys of ``df`` with more than ``cfg.chunk_rows`` rows and size their chunks.

    ``position`` must be a numeric (long) expression over ``df`` that is the
    leading ordering column of the pass; chunks are ranges of it, so every
    row of chunk ``c`` precedes every row of chunk ``c + 1``.

    With ``unique_position`` (the position never repeats within a key, as
    ``seq`` within a vehicle) and a single key column, a small set of hot
    keys is tested by hash-set membership and split into fixed ranges of
    ``chunk_rows`` positions, which holds at most ``chunk_rows`` rows each;
    the plan then needs no join to assign chunks.  Where that would make more
    than twice the chunks that the rows need, the ranges follow the rows.
    Runs one aggregate job to learn how many keys are hot, and another for
    the quantiles of hot keys.
    """
    target = cfg.chunk_rows
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(position).alias("_lo"), F.max(position).alias("_hi")
    )
    fixed = F.floor(F.col("_hi") / target) - F.floor(F.col("_lo") / target) + 1
    hot = stats.filter(F.col("_n") > target).withColumns({"_parts": F.ceil(F.col("_n") / target), "_fixed": fixed})
    found = hot.agg(F.count("*").alias("keys"), F.sum("_parts").alias("parts"), F.max("_parts").alias("most"), F.sum("_fixed").alias("fixed")).first()
    hot_keys, limit = found["keys"], cfg.max_broadcast_rows
    if hot_keys == 0:
        return ChunkPlan(keys, position, None, 0, 0, False, limit)
    # The hot-key table is tiny (at most rows / chunk_rows entries).  Writing
    # it to the shared folder lets later plans read it instead of rescanning
    # the input, and as a file scan it lets Spark reuse one shuffle wherever
    # the plan needs it.
    renamed = [f"_k{i}" for i in range(len(keys))]
    hot = hot.select(*(F.col(k).alias(r) for k, r in zip(keys, renamed)), "_parts")
    hot = overwrite(hot, new_run_dir(df.sparkSession, "hot-keys"))
    if unique_position and len(keys) == 1 and hot_keys <= cfg.max_inline_keys and found["fixed"] <= 2 * found["parts"] + hot_keys:
        # At most max_inline_keys IDs: a bounded list of keys, not data rows.
        ids = [r["_k0"] for r in hot.select("_k0").collect()]
        return ChunkPlan(keys, position, None, hot_keys, found["fixed"], False, limit, inline_ids=ids, fixed_span=target)
    few, most = hot_keys <= limit, found["most"]
    wanted = F.broadcast(hot) if few else hot
    rows = df.select(*keys, position.alias("_position")).join(wanted, [df[k] == wanted[r] for k, r in zip(keys, renamed)])
    shares = [i / most for i in range(1, most)]
    cuts = rows.groupBy(*renamed, "_parts").agg(F.percentile_approx("_position", shares, 20 * max(most, 500)).alias("_all"))
    own = F.transform(F.sequence(F.lit(1), F.col("_parts") - 1), lambda i: F.get("_all", (F.floor(i * most / F.col("_parts")) - 1).cast("int")))
    cuts = cuts.withColumn("_own", F.array_distinct(own)).select(*renamed, _grouped(F.col("_own")).alias("_cuts"))
    cuts = overwrite(cuts, new_run_dir(df.sparkSession, "hot-key-cuts"))
    return ChunkPlan(keys, position, cuts, hot_keys, found["parts"], few, limit)


def ranked(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank", cfg: FleetConfig = DEFAULT) -> DataFrame:
    """``row_number()`` over ``partitionBy(keys).orderBy(order)`` without hot-key tasks.

    ``order`` must break every tie, so that the numbering survives task
    retries.  When a key has more than ``chunk_rows`` rows, all rows are range
    partitioned by key and order, about ``chunk_rows`` to a range however the
    values are spread, and stored with their range's number; each range then
    continues the count of the ranges before it.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("most"), F.sum("n").alias("all")).first()
    if (sizes["most"] or 0) <= cfg.chunk_rows:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
    ranges = -(-sizes["all"] // cfg.chunk_rows)
    ranged = df.repartitionByRange(ranges, *keys, *order).withColumn(CHUNK, F.spark_partition_id())
    ranged = overwrite(ranged, new_run_dir(df.sparkSession, "ranges"))
    within = F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(*order))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = ranged.withColumn("_rn", within).join(starts, [*keys, CHUNK])
    return out.withColumn(name, F.col("_rn") + F.col("_before")).drop("_rn", "_before", CHUNK)


def greatest_before(
    df: DataFrame, keys: list[str], position: str, value: Column, name: str, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """``df`` with column ``name``: the greatest ``value`` of the key's rows at smaller positions, null if none.

    ``position`` (a long column) never repeats within a key.  Hot keys are
    split, and each chunk takes over the greatest value of the chunks before.
    """
    plan = plan_chunks(df, keys, F.col(position), cfg, unique_position=True)
    chunked = plan.apply(df).withColumn("_value", value)
    before = Window.partitionBy(*keys, CHUNK).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    out = chunked.withColumn(name, F.max("_value").over(before))
    if plan.split:
        tops = chunked.filter(F.col(HOT)).groupBy(*keys, CHUNK).agg(F.max("_value").alias("_top"))
        earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        carry = tops.select(*keys, CHUNK, F.max("_top").over(earlier).alias("_carried"))
        if plan.broadcast_carry:
            carry = F.broadcast(carry)
        out = out.join(carry, [*keys, CHUNK], "left").withColumn(name, F.greatest(name, "_carried")).drop("_carried")
    return out.drop("_value", CHUNK, HOT)
