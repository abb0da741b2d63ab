"""Per-vehicle trajectory: legs, speeds, running average speed and distance.

A vehicle's pings are taken in arrival order (``seq``).  Each ping forms a
*leg* with the ping that arrived just before it, whatever that ping's time or
position: a late or implausible ping still becomes the next one's previous
ping, and every leg counts towards distance.  A leg yields a speed only when
its time strictly increases and the speed lies within the plausibility cap.

The whole table comes from one ordered pass, :func:`trajectory`.  It shuffles
the pings once, by vehicle (and, for very busy vehicles, by seq range; see
:mod:`fleetpulse.operators.chunks`), and computes ``lag`` and running sums in
that single exchange.  Every other query here is a projection or filter of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.functions.geo import center_km, haversine_km
from fleetpulse.functions.time import seconds_between
from fleetpulse.operators.chunks import CHUNK, HOT, plan_chunks
from fleetpulse.schemas import ENRICHED_COLUMNS, PING_COLUMNS

# Running sums are accumulated as exact decimals: decimal addition is
# associative, so a vehicle split into chunks gets exactly the totals of a
# single pass, and a running distance never decreases.  The width leaves room
# for sums, so that Spark never trims digits of one.
EXACT = "decimal(30,15)"

FIRST = "first"
NON_INCREASING = "non_increasing_time"
IMPLAUSIBLE = "implausible_speed"
OK = "ok"


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One row per report: copies delivered more than once share ``(taxi_id, seq)``.

    Reports that repeat a time and position under another ``seq`` are genuine
    and stay.  The shuffle is keyed by both columns, so a busy vehicle spreads
    over all tasks.
    """
    return pings.select(*PING_COLUMNS).dropDuplicates(["taxi_id", "seq"])


def number_pings(pings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row per report, numbered by ``seq`` within its vehicle.

    ``number`` counts from 1 within each ``(taxi_id, _chunk)``; a vehicle has
    one chunk, or several in the order of ``seq`` if it is busy.  Collapsing
    copies and numbering take a single shuffle of the pings.
    """
    base = pings.select(*PING_COLUMNS)
    plan = plan_chunks(base, ["taxi_id"], F.col("seq"), cfg, unique_position=True)
    # Reports without a seq come first, as they do within a chunk.
    chunked = plan.apply(base).withColumn(CHUNK, F.coalesce(CHUNK, F.lit(-(2**63))))
    w = Window.partitionBy("taxi_id", CHUNK).orderBy("seq")
    copy = (F.row_number().over(w) > 1) & F.lag("seq").over(w).eqNullSafe(F.col("seq"))
    numbered = chunked.select(*PING_COLUMNS, CHUNK, F.dense_rank().over(w).cast("long").alias("number"), copy.alias("_copy"))
    return numbered.filter(~F.col("_copy")).drop("_copy")


def with_legs(df: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Add the leg measures of each row against ``prev_seq, prev_ts, prev_longitude, prev_latitude``.

    Each measure is its own column and the next one reads it by name, so
    every value (the haversine above all) is computed once per row.
    """
    elapsed = seconds_between(F.col("prev_ts"), F.col("ts"))
    leg_km = F.when(
        F.col("prev_seq").isNotNull(),
        haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"), cfg.earth_radius_km),
    )
    out = df.withColumns({"elapsed_s": elapsed, "leg_km": leg_km})
    out = out.withColumn("raw_speed_kmh", _raw_speed())
    out = out.withColumn(
        "leg_status", leg_status_of(F.col("prev_seq"), F.col("elapsed_s"), F.col("raw_speed_kmh"), cfg)
    )
    return out.withColumn("speed_kmh", F.when(F.col("leg_status") == OK, F.col("raw_speed_kmh")))


def _raw_speed() -> Column:
    return F.when(F.col("elapsed_s") > 0, F.col("leg_km") / (F.col("elapsed_s") / F.lit(3600.0)))


def _avg_speed() -> Column:
    return F.when(F.col("leg_status") == OK, F.col("speed_sum").cast("double") / F.col("speed_samples"))


#: Columns that :func:`with_derived` works out from the others, so that stored trajectories can leave them out.
DERIVED = ("raw_speed_kmh", "speed_kmh", "avg_speed_kmh", "total_km")


def with_derived(rows: DataFrame) -> DataFrame:
    """Trajectory rows stored without the columns :data:`DERIVED`, with these added: exactly the values of the pass."""
    out = rows.withColumns({"raw_speed_kmh": _raw_speed(), "avg_speed_kmh": _avg_speed(), "total_km": F.col("exact_km").cast("double")})
    return out.withColumn("speed_kmh", F.when(F.col("leg_status") == OK, F.col("raw_speed_kmh")))


def leg_status_of(prev_seq: Column, elapsed_s: Column, raw_speed: Column, cfg: FleetConfig = DEFAULT) -> Column:
    """'first', 'non_increasing_time', 'implausible_speed' or 'ok'; both ends of 0..cap are ok."""
    return (
        F.when(prev_seq.isNull(), F.lit(FIRST))
        .when(elapsed_s <= 0, F.lit(NON_INCREASING))
        .when(~raw_speed.between(F.lit(0.0), F.lit(cfg.max_speed_kmh)), F.lit(IMPLAUSIBLE))
        .otherwise(F.lit(OK))
    )


def _exact(c: Column) -> Column:
    return c.cast(EXACT)


def _carry(summary: DataFrame, cfg: FleetConfig) -> DataFrame:
    """Per-(vehicle, chunk) values carried in from all earlier chunks.

    ``summary`` has one row per chunk with its first and last ping and the
    sums over the legs inside the chunk; a state row (chunk null) stands for
    everything processed before.  The leg that crosses into a chunk is
    computed here from the previous chunk's last ping.
    """
    wc = Window.partitionBy("taxi_id").orderBy(CHUNK)
    s = summary.withColumn("_prev", F.lag("_last").over(wc))
    prev, first = F.col("_prev"), F.col("_first")
    has_leg = prev.isNotNull() & first.isNotNull()
    s = s.withColumns(
        {
            "_b_km": F.when(
                has_leg,
                haversine_km(prev["latitude"], prev["longitude"], first["latitude"], first["longitude"], cfg.earth_radius_km),
            ),
            "_b_el": F.when(has_leg, seconds_between(prev["ts"], first["ts"])),
        }
    )
    s = s.withColumn("_b_speed", F.when(F.col("_b_el") > 0, F.col("_b_km") / (F.col("_b_el") / F.lit(3600.0))))
    s = s.withColumn("_b_ok", F.coalesce(F.col("_b_speed").between(F.lit(0.0), F.lit(cfg.max_speed_kmh)), F.lit(False)))
    b_km, b_speed, b_ok = F.col("_b_km"), F.col("_b_speed"), F.col("_b_ok")
    zero = _exact(F.lit(0))
    chunk_km = F.coalesce(F.col("_km"), zero) + F.coalesce(_exact(b_km), zero)
    chunk_n = F.coalesce(F.col("_n"), F.lit(0)) + F.when(b_ok, 1).otherwise(0)
    chunk_sum = F.coalesce(F.col("_sum"), zero) + F.when(b_ok, _exact(b_speed)).otherwise(zero)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    return s.select(
        "taxi_id",
        CHUNK,
        F.col("_prev"),
        _exact(F.coalesce(F.sum(chunk_km).over(before), zero)).alias("_base_km"),
        F.coalesce(F.sum(chunk_n).over(before), F.lit(0)).cast("long").alias("_base_n"),
        _exact(F.coalesce(F.sum(chunk_sum).over(before), zero)).alias("_base_sum"),
    ).filter(F.col(CHUNK).isNotNull())


def trajectory(
    pings: DataFrame,
    cfg: FleetConfig = DEFAULT,
    state: DataFrame | None = None,
    position: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """The full per-ping trajectory table.

    Input: ``taxi_id, seq, ts, longitude, latitude``; copies of a report
    (equal ``taxi_id`` and ``seq``) are collapsed and reports without a
    vehicle ID are left out.  ``state``, when given, is what earlier rounds
    left per vehicle (see :func:`totals`); all pings must then be newer than
    the state's ``last_seq``.  ``seq`` may be a struct, compared field by
    field; ``position`` then names its leading field, a long.

    Output, one row per distinct ``(taxi_id, seq)``: the ping, ``prev_seq,
    prev_ts, prev_longitude, prev_latitude, elapsed_s, leg_km,
    raw_speed_kmh, leg_status, speed_kmh, avg_speed_kmh, speed_samples,
    speed_sum, exact_km, total_km, center_km, zone``.  ``speed_sum`` and
    ``exact_km`` are the exact running sums that a later round continues.

    ``bucket``, an expression of ``taxi_id``, makes the one shuffle lay the
    rows out by it: they come with a column ``bucket``, each task holding few
    buckets in order, ready to be stored by bucket.  It needs ``state`` unset.
    """
    if bucket is not None and state is not None:
        raise ValueError("rows that continue a state can't be laid out by bucket")
    # A report without a vehicle ID cannot form legs.
    base = pings.select(*PING_COLUMNS).filter(F.col("taxi_id").isNotNull())
    plan = plan_chunks(base, ["taxi_id"], F.col(position or "seq"), cfg, unique_position=position is None)
    chunked, keys = plan.apply(base), ["taxi_id", CHUNK]
    if bucket is not None:
        keys = ["bucket", *keys]
        chunked = chunked.withColumn("bucket", bucket)
        # A constant chunk is no key to the optimizer, which would then shuffle again.
        chunked = chunked.repartitionByRange(*(keys if plan.split else keys[:-1]))
    w = Window.partitionBy(*keys).orderBy("seq")
    lagged = chunked.select(
        "*", *[F.lag(c).over(w).alias("_p_" + c) for c in ("seq", "ts", "longitude", "latitude")]
    )
    # Copies of a report sort next to each other; keep the first of each run.
    distinct = lagged.filter(F.col("_p_seq").isNull() | (F.col("_p_seq") != F.col("seq")))

    named_prev = {"prev_" + c: F.col("_p_" + c) for c in ("seq", "ts", "longitude", "latitude")}
    if not plan.split and state is None:
        rows = distinct.withColumns(
            {"_base_km": _exact(F.lit(0)), "_base_n": F.lit(0).cast("long"), "_base_sum": _exact(F.lit(0)), **named_prev}
        )
    elif not plan.split:
        # Every vehicle is one chunk, so what it carries in is its stored
        # state.  Joining on (taxi_id, chunk 0) keeps the pings' shuffle
        # layout; only the per-vehicle state table moves.
        carry = state.select(
            "taxi_id",
            F.lit(0).cast("long").alias(CHUNK),
            F.struct(
                F.col("last_seq").alias("seq"),
                F.col("last_ts").alias("ts"),
                F.col("last_longitude").alias("longitude"),
                F.col("last_latitude").alias("latitude"),
            ).alias("_prev"),
            _exact(F.col("total_km")).alias("_base_km"),
            F.col("speed_samples").cast("long").alias("_base_n"),
            _exact(F.col("speed_sum")).alias("_base_sum"),
        )
        rows = distinct.join(carry, ["taxi_id", CHUNK], "left").withColumns(
            {"prev_" + c: F.coalesce(F.col("_p_" + c), F.col("_prev")[c]) for c in ("seq", "ts", "longitude", "latitude")}
        )
    else:
        inner = with_legs(distinct.withColumns(named_prev), cfg)
        if state is None:
            inner = inner.filter(F.col(HOT))
        summary = inner.groupBy(*keys).agg(
            F.min_by(F.struct("seq", "ts", "longitude", "latitude"), F.col("seq")).alias("_first"),
            F.max_by(F.struct("seq", "ts", "longitude", "latitude"), F.col("seq")).alias("_last"),
            _exact(F.sum(_exact(F.col("leg_km")))).alias("_km"),
            F.count("speed_kmh").alias("_n"),
            _exact(F.sum(_exact(F.col("speed_kmh")))).alias("_sum"),
        )
        if state is not None:
            point = summary.schema["_first"].dataType
            summary = summary.unionByName(
                state.select(
                    "taxi_id",
                    F.lit(None).cast("long").alias(CHUNK),
                    F.lit(None).cast(point).alias("_first"),
                    F.struct(
                        F.col("last_seq").alias("seq"),
                        F.col("last_ts").alias("ts"),
                        F.col("last_longitude").alias("longitude"),
                        F.col("last_latitude").alias("latitude"),
                    ).alias("_last"),
                    _exact(F.col("total_km")).alias("_km"),
                    F.col("speed_samples").alias("_n"),
                    _exact(F.col("speed_sum")).alias("_sum"),
                )
            )
        carry = _carry(summary, cfg)
        if state is None and plan.broadcast_carry:
            carry = F.broadcast(carry)
        rows = distinct.join(carry, ["taxi_id", CHUNK], "left")
        # Only rows of split vehicles (or with carried state) take a previous
        # ping from the carry table.  Reading ``_hot`` here also keeps this
        # branch's shuffle identical to the summary branch's, so Spark runs
        # that shuffle once and reuses it.
        carried = F.col(HOT) | F.lit(state is not None)
        rows = rows.withColumns(
            {
                "prev_" + c: F.when(carried, F.coalesce(F.col("_p_" + c), F.col("_prev")[c])).otherwise(F.col("_p_" + c))
                for c in ("seq", "ts", "longitude", "latitude")
            }
        )

    legs = with_legs(rows, cfg)
    # The carried totals enter as the first addend of each chunk, so a running
    # sum over a chunk continues exactly where the previous chunk stopped.
    chunk_first = F.col("_p_seq").isNull()
    ok = F.col("leg_status") == OK
    run = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = _exact(F.lit(0))
    km_term = _exact(F.coalesce(_exact(F.col("leg_km")), zero) + F.when(chunk_first, F.coalesce(F.col("_base_km"), zero)).otherwise(zero))
    n_term = F.when(ok, 1).otherwise(0) + F.when(chunk_first, F.coalesce(F.col("_base_n"), F.lit(0))).otherwise(0)
    sum_term = _exact(
        F.when(ok, _exact(F.col("speed_kmh"))).otherwise(zero)
        + F.when(chunk_first, F.coalesce(F.col("_base_sum"), zero)).otherwise(zero)
    )
    out = legs.withColumns(
        {
            "exact_km": _exact(F.sum(km_term).over(run)),
            "speed_samples": F.sum(n_term).over(run).cast("long"),
            "speed_sum": _exact(F.sum(sum_term).over(run)),
        }
    )
    return _finish(out, cfg, [] if bucket is None else ["bucket"])


def _finish(out: DataFrame, cfg: FleetConfig, kept: list[str]) -> DataFrame:
    cols = [
        *PING_COLUMNS,
        "prev_seq",
        "prev_ts",
        "prev_longitude",
        "prev_latitude",
        "elapsed_s",
        "leg_km",
        "raw_speed_kmh",
        "leg_status",
        "speed_kmh",
        _avg_speed().alias("avg_speed_kmh"),
        "speed_samples",
        "speed_sum",
        "exact_km",
        F.col("exact_km").cast("double").alias("total_km"),
        *kept,
    ]
    return with_zone(out.select(*cols), cfg)


def with_zone(df: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Add ``center_km`` and the geofence ``zone`` of each ping.

    Exactly ``inner_km`` is inside and exactly ``outer_km`` is a warning.
    """
    d = center_km(F.col("latitude"), F.col("longitude"), cfg)
    return df.withColumn("center_km", d).withColumn("zone", zone_of(F.col("center_km"), cfg))


def zone_of(distance_km: Column, cfg: FleetConfig = DEFAULT) -> Column:
    """'violation' beyond the outer radius, 'warning' beyond the inner one, else 'inside'."""
    return (
        F.when(distance_km > cfg.outer_km, F.lit("violation"))
        .when(distance_km > cfg.inner_km, F.lit("warning"))
        .otherwise(F.lit("inside"))
    )


def enriched(pings: DataFrame, cfg: FleetConfig = DEFAULT, state: DataFrame | None = None) -> DataFrame:
    """The per-ping trajectory table in its published columns."""
    return trajectory(pings, cfg, state).select(*ENRICHED_COLUMNS)


def totals(rows: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """What ``rows`` of a trajectory leave per vehicle: its last ping, running sums and alert counts.

    The aggregate is partial-then-final, so a busy vehicle is never one task.
    """
    ok = F.col("leg_status") == OK
    last = {
        "seq": "last_seq", "ts": "last_ts", "longitude": "last_longitude", "latitude": "last_latitude",
        "speed_samples": "speed_samples", "speed_sum": "speed_sum", "exact_km": "total_km",
    }
    found = rows.groupBy("taxi_id").agg(
        *(F.max_by(c, F.col("seq")).alias(name) for c, name in last.items()),
        F.max_by("speed_kmh", F.when(ok, F.col("seq"))).alias("latest_speed_kmh"),
        F.count(F.lit(1)).alias("pings"),
        F.count_if(F.col("speed_kmh") > F.lit(cfg.speed_limit_kmh)).alias("speeding_legs"),
        F.count_if(F.col("zone") == "warning").alias("warning_pings"),
        F.count_if(F.col("zone") == "violation").alias("violation_pings"),
    )
    return found.select("taxi_id", *last.values(), "latest_speed_kmh", *COUNTS)


COUNTS = ("pings", "speeding_legs", "warning_pings", "violation_pings")


def next_state(rows: DataFrame, state: DataFrame | None = None, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per-vehicle state after ``rows``, which all come later than ``state``: counts add up, the rest is the newest."""
    new = totals(rows, cfg)
    if state is None:
        return new
    old, new = state.alias("old"), new.alias("new")
    has_new = F.col("new.last_seq").isNotNull()

    def merged(c: str) -> Column:
        before, after = F.col(f"old.{c}"), F.col(f"new.{c}")
        if c in COUNTS:
            return (F.coalesce(before, F.lit(0)) + F.coalesce(after, F.lit(0))).alias(c)
        if c == "latest_speed_kmh":
            return F.coalesce(after, before).alias(c)
        return F.when(has_new, after).otherwise(before).alias(c)

    return old.join(new, "taxi_id", "full_outer").select("taxi_id", *(merged(c) for c in state.columns if c != "taxi_id"))
