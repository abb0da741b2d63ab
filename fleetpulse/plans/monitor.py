"""The whole monitor as batch jobs: one pass, and successive rounds with carried state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.operators import alerts, views
from fleetpulse.operators.trajectory import next_state, trajectory
from fleetpulse.plans.batch import pings_of
from fleetpulse.schemas import ENRICHED_COLUMNS
from fleetpulse.storage import new_run_dir, overwrite


def run_monitor(pings: DataFrame, out: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Write the enriched, alert and per-vehicle summary tables below ``out``.

    The trajectory is computed once and stored; alerts and the summary are
    read from the stored table.  Each table is replaced, so a rerun leaves
    the same tables.  Returns the dashboard row.
    """
    traj = overwrite(trajectory(pings, cfg), f"{out}/trajectory")
    overwrite(traj.select(*ENRICHED_COLUMNS), f"{out}/enriched")
    overwrite(alerts.alert_messages(traj, cfg), f"{out}/alerts")
    summary = overwrite(views.taxi_summary(traj, cfg), f"{out}/summary")
    return views.dashboard_from_summary(summary)


def batch_monitor(spark: SparkSession, tables: str) -> DataFrame:
    return run_monitor(pings_of(spark, tables), new_run_dir(spark, "batch_monitor"))


def enrich_in_rounds(pings: DataFrame, bounds: list[int], out: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Enrich pings round by round, carrying each vehicle's state between rounds.

    Round ``k`` takes the pings with ``bounds[k] <= seq < bounds[k + 1]``
    and only the state written by round ``k - 1``: last ping, count and sum
    of valid speeds, and total distance.  Each round appends its rows under
    ``out/rows/round=k`` and writes its state under ``out/state/round=k``.
    The union of all rounds equals a single pass over all pings.  The pings
    are first stored by round, so that each round reads only its own.
    """
    spark = pings.sparkSession
    state = None
    number = sum((F.when(F.col("seq") >= bound, 1).otherwise(0) for bound in bounds[1:-1]), F.lit(0))
    within = pings.filter((F.col("seq") >= bounds[0]) & (F.col("seq") < bounds[-1])).withColumn("round", number)
    within = overwrite(within, f"{out}/pings", ["round"])
    for k in range(len(bounds) - 1):
        part = within.filter(F.col("round") == k).drop("round")
        rows = overwrite(trajectory(part, cfg, state), f"{out}/rows/round={k}")
        state = overwrite(next_state(rows, state), f"{out}/state/round={k}")
    return spark.read.parquet(f"{out}/rows").select(*ENRICHED_COLUMNS)


def seq_bounds(pings: DataFrame, rounds: int) -> list[int]:
    """Split the seq range of ``pings`` into ``rounds`` consecutive ranges."""
    lo, hi = pings.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return [0, 1]
    step = max(1, (hi - lo + rounds) // rounds)
    return [lo + i * step for i in range(rounds)] + [hi + 1]


def daily_incremental_enrich(spark: SparkSession, tables: str, rounds: int = 7) -> DataFrame:
    pings = pings_of(spark, tables)
    return enrich_in_rounds(pings, seq_bounds(pings, rounds), new_run_dir(spark, "incremental_enrich"))
