"""Ingest jobs: track files and the location log into typed tables, and back out to the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.operators.chunks import CHUNK
from fleetpulse.plans.batch import messages_of, pings_of, track_files_of
from fleetpulse.operators.trajectory import number_pings
from fleetpulse.sinks.log import TableLog
from fleetpulse.sources import messages as msg
from fleetpulse.sources import tracks
from fleetpulse.storage import new_run_dir, overwrite


def load_tracks(files: DataFrame, pings_path: str, rejects_path: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Load track files into the canonical pings table, quarantining malformed lines.

    The files are parsed once into a staging table next to ``pings_path``.
    Rejected lines go to ``rejects_path`` with their path, line number and
    text; accepted rows get a per-vehicle ``seq`` by time, path and line, and
    replace the table at ``pings_path``.  A rerun replaces both tables.
    """
    lines = overwrite(tracks.parse_lines(files), f"{pings_path}_lines")
    overwrite(lines.filter(~F.col("accepted")).select("path", "line_no", "line"), rejects_path)
    ordered = tracks.rank_accepted(lines, cfg).select("taxi_id", "seq", "ts", "longitude", "latitude")
    return overwrite(ordered, pings_path)


def ingest_log(messages: DataFrame, locations_path: str, quarantine_path: str) -> DataFrame:
    """Decode the whole log into typed location rows and a quarantine.

    Both tables are replaced, so running again gives the same tables rather
    than a second copy.  Decoding runs once: the decoded rows are written
    with their verdict and both outputs are read from that table.
    """
    decoded = msg.decode_messages(messages)
    staged = overwrite(decoded, f"{locations_path}_decoded")
    overwrite(msg.rejected_messages(staged), quarantine_path)
    return overwrite(msg.accepted_locations(staged), locations_path)


def load_track_files(spark: SparkSession, tables: str) -> DataFrame:
    out = new_run_dir(spark, "load_track_files")
    return load_tracks(track_files_of(spark, tables), f"{out}/pings", f"{out}/track_rejects")


def ingest_location_log(spark: SparkSession, tables: str) -> DataFrame:
    out = new_run_dir(spark, "ingest_location_log")
    return ingest_log(messages_of(spark, tables), f"{out}/locations", f"{out}/quarantine")


def publish_messages(spark: SparkSession, tables: str, partitions: int = 8) -> DataFrame:
    """Export distinct pings as keyed JSON messages to a log table."""
    out = new_run_dir(spark, "publish_messages")
    # Typed rows take a fraction of the room of their messages, so those are only made on the way into the log.
    numbered = overwrite(number_pings(pings_of(spark, tables)), f"{out}/pings")
    encoded = msg.encode_messages(numbered, CHUNK, "number")
    return TableLog(f"{out}/log", partitions=partitions).publish(encoded, numbered=True)


def replay_tracks_to_log(spark: SparkSession, tables: str, partitions: int = 8) -> DataFrame:
    """Load track files, order each vehicle's rows by time and publish every row."""
    out = new_run_dir(spark, "replay_tracks_to_log")
    files = track_files_of(spark, tables)
    lines = overwrite(tracks.parse_lines(files), f"{out}/lines")
    overwrite(lines.filter(~F.col("accepted")).select("path", "line_no", "line"), f"{out}/track_rejects")
    ordered = overwrite(tracks.rank_accepted(lines), f"{out}/ordered")
    encoded = msg.encode_messages(ordered)
    return TableLog(f"{out}/log", partitions=partitions).publish(encoded, dense_seq=True)
