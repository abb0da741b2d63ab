"""Parsing uploaded per-vehicle track files.

A track file is named ``<taxi_id>.txt``; each line is
``taxi_id,yyyy-MM-dd HH:mm:ss,longitude,latitude`` without a header.  The
vehicle ID always comes from the file name: the first field of a line is
ignored, even when it disagrees.

Files arrive as rows (``path, modified_at, content``), so a file is split
into lines inside its own task; nothing is shuffled until lines are ranked
per vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.functions.text import is_plain_decimal
from fleetpulse.functions.time import strict_timestamp
from fleetpulse.operators.chunks import ranked

_BLANK = r"^\s*\z"


def only_txt(files: DataFrame) -> DataFrame:
    """Keep files whose path ends in ``.txt`` (case-sensitive)."""
    return files.filter(F.col("path").endswith(".txt"))


def id_from_path(path: Column) -> Column:
    """The file name without folders and without its final ``.txt``, kept as text."""
    return F.regexp_extract(path, r"([^/]*)\.txt\z", 1)


def id_from_filename(files: DataFrame) -> DataFrame:
    """``path, taxi_id`` of every ``.txt`` file, empty files included."""
    return only_txt(files).select("path", id_from_path(F.col("path")).alias("taxi_id"))


def _strip_cr(raw: Column) -> Column:
    return F.regexp_replace(raw, "\r\\z", "")


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def line_checks(line: Column) -> dict[str, Column]:
    """Typed values and the rejection reason of one track line (null reason = accepted)."""
    fields = _fields(line)
    n = F.size(fields)
    ts = strict_timestamp(F.get(fields, 1))
    lon_text, lat_text = F.get(fields, 2), F.get(fields, 3)
    reason = (
        F.when(n != 4, F.concat(F.lit("expected 4 fields, found "), n.cast("string")))
        .when(ts.isNull(), F.lit("time is not yyyy-MM-dd HH:mm:ss"))
        .when(~is_plain_decimal(lon_text), F.lit("longitude is not a plain decimal"))
        .when(~is_plain_decimal(lat_text), F.lit("latitude is not a plain decimal"))
    )
    return {
        "n_fields": n,
        "ts": ts,
        "longitude": F.when(is_plain_decimal(lon_text), lon_text.try_cast("double")),
        "latitude": F.when(is_plain_decimal(lat_text), lat_text.try_cast("double")),
        "reason": reason,
    }


def track_lines(files: DataFrame) -> DataFrame:
    """Non-blank lines of ``.txt`` files: ``path, modified_at, line_no, line``.

    Lines split on ``\\n`` with one trailing ``\\r`` dropped; ``line_no``
    counts every line from 1, blank ones included.
    """
    parts = only_txt(files).select(
        "path", "modified_at", F.posexplode(F.split(F.col("content"), "\n", -1)).alias("pos", "raw")
    )
    lines = parts.select(
        "path", "modified_at", (F.col("pos") + 1).cast("long").alias("line_no"), _strip_cr(F.col("raw")).alias("line")
    )
    return lines.filter(~F.col("line").rlike(_BLANK))


def scan_tracks(files: DataFrame) -> DataFrame:
    """Raw line rows: ``path, line_no, n_fields, f1..f4`` as written (missing fields are null)."""
    lines = track_lines(files)
    fields = _fields(F.col("line"))
    return lines.select(
        "path",
        "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        *[F.get(fields, i).alias(f"f{i + 1}") for i in range(4)],
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Every non-blank line with its checks: ``path, modified_at, line_no, line,
    accepted, reason, taxi_id, ts, longitude, latitude`` (typed values null unless accepted)."""
    lines = track_lines(files)
    checks = line_checks(F.col("line"))
    parsed = lines.withColumns({"reason": checks["reason"]}).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    return parsed.select(
        "path",
        "modified_at",
        "line_no",
        "line",
        "accepted",
        "reason",
        F.when(ok, id_from_path(F.col("path"))).alias("taxi_id"),
        F.when(ok, checks["ts"]).alias("ts"),
        F.when(ok, checks["longitude"]).alias("longitude"),
        F.when(ok, checks["latitude"]).alias("latitude"),
    )


def scan_tolerant(files: DataFrame) -> DataFrame:
    """Typed track rows with malformed lines marked rejected instead of failing the read."""
    return parse_lines(files).select(
        "path", "line_no", "accepted", "reason", "taxi_id", "ts", "longitude", "latitude"
    )


def normalize_timestamps(files: DataFrame) -> DataFrame:
    """``path, line_no, ts_text, ts``: the second field of each line and its strict parse."""
    lines = track_lines(files)
    ts_text = F.get(_fields(F.col("line")), 1)
    return lines.select("path", "line_no", ts_text.alias("ts_text"), strict_timestamp(ts_text).alias("ts"))


def merge_tracks(files: DataFrame) -> DataFrame:
    """Accepted rows of all track files in one table, repeated lines and re-sent files kept."""
    return (
        parse_lines(files)
        .filter(F.col("accepted"))
        .select("taxi_id", "ts", "longitude", "latitude", "path", "line_no")
    )


def track_rejects(files: DataFrame) -> DataFrame:
    """Malformed lines with their file, line number and raw text, for quarantine."""
    return parse_lines(files).filter(~F.col("accepted")).select("path", "line_no", "line")


def order_by_time(files: DataFrame, cfg: FleetConfig = DEFAULT, staging: str | None = None) -> DataFrame:
    """Accepted rows with ``seq``, each vehicle's 1-based rank by ``ts``, path and line.

    The rank is computed in balanced ranges (see
    :func:`fleetpulse.operators.chunks.ranked`), so a vehicle with a very
    large history is not sorted by a single task.  Ranking reads its input
    twice; with ``staging`` the parsed lines are written there first, so
    the files are parsed once.
    """
    lines = parse_lines(files)
    if staging is not None:
        lines.write.mode("overwrite").parquet(staging)
        lines = files.sparkSession.read.schema(lines.schema).parquet(staging)
    return rank_accepted(lines, cfg)


def rank_accepted(lines: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Rank the accepted rows of parsed lines (see :func:`parse_lines`) like :func:`order_by_time`."""
    order = [F.col("ts"), F.col("path"), F.col("line_no")]
    out = ranked(lines.filter(F.col("accepted")), ["taxi_id"], order, name="seq", cfg=cfg)
    return out.select("taxi_id", "seq", "ts", "longitude", "latitude", "path", "line_no")


def track_file_report(files: DataFrame) -> DataFrame:
    """One row per ``.txt`` file: line counts and the time range of accepted rows.

    Computed inside each file's row with array functions, so the report needs
    no shuffle however many files there are.
    """
    txt = only_txt(files)
    raw = F.split(F.col("content"), "\n", -1)
    lines = F.filter(F.transform(raw, _strip_cr), lambda l: ~l.rlike(_BLANK))

    def accepted_ts(line: Column) -> Column:
        c = line_checks(line)
        return F.when(c["reason"].isNull(), c["ts"])

    stamps = F.filter(F.transform(F.col("_lines"), accepted_ts), lambda t: t.isNotNull())
    with_lines = txt.withColumn("_lines", lines).withColumn("_ts", stamps)
    return with_lines.select(
        "path",
        id_from_path(F.col("path")).alias("taxi_id"),
        F.size("_lines").cast("long").alias("lines"),
        F.size("_ts").cast("long").alias("accepted"),
        (F.size("_lines") - F.size("_ts")).cast("long").alias("rejected"),
        F.array_min("_ts").alias("first_ts"),
        F.array_max("_ts").alias("last_ts"),
        "modified_at",
    )
