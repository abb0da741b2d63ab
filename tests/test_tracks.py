"""Track-file parsing on invented files with every kind of malformed line."""

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.config import FleetConfig
from fleetpulse.plans.ingest import load_tracks
from fleetpulse.schemas import TRACK_FILES
from fleetpulse.sources import tracks

UP = dt.datetime(2024, 3, 5, 12, 0, 0)

# Invented track files for the test, including dirty lines.
FILES = [
    (
        "tracks/d1/b1/0123.txt",
        UP,
        "9,2024-03-04 08:00:00,116.1,39.9\r\n"  # line 1: CRLF, first field disagrees
        "9,2024-03-04 08:00:00,116.1,39.9\n"  # line 2: repeat of line 1
        "\n"  # line 3: blank
        "taxi_id,timestamp,longitude,latitude\n"  # line 4: header
        "0123,2024-03-04 07:59:00,-116.2,+39.8\n"  # line 5: earlier time, signs
        "0123,2024-03-04 08:01:00,116.3\n"  # line 6: short row
        "0123,2024-03-04 08:02:00,116.3,39.9,x\n"  # line 7: extra field
        "0123,2024-03-04T08:03:00,116.3,39.9\n"  # line 8: ISO time
        "0123,2024-02-30 08:04:00,116.3,39.9\n"  # line 9: impossible date
        "0123,2024-03-04 08:05:00,,39.9\n"  # line 10: empty coordinate
        "0123,2024-03-04 08:06:00,1e2,39.9\n"  # line 11: exponent
        "0123,2024-03-04 08:07:00, 116.3,39.9\n"  # line 12: padded number
        "   \t\n"  # line 13: white space only
        "0123,2024-03-04 08:08:00,116.4,40.0",  # line 14: no final newline
    ),
    ("tracks/d1/b1/123.txt", UP, "123,2024-03-04 09:00:00,116.0,39.0\n"),
    ("tracks/d1/b2/0123.txt", UP, "0123,2024-03-04 08:00:00,116.5,39.5\n"),
    ("tracks/d1/b2/empty.txt", UP, ""),
    ("tracks/d1/b2/5.txt.part", UP, "5,2024-03-04 09:00:00,116.0,39.0\n"),
    ("tracks/d1/b2/NOTES", UP, "not a track\n"),
    ("tracks/d1/b2/6.TXT", UP, "6,2024-03-04 09:00:00,116.0,39.0\n"),
]


def files(spark):
    return spark.createDataFrame(FILES, TRACK_FILES)


def test_only_txt_files_and_ids_from_names(spark):
    ids = {r.path: r.taxi_id for r in tracks.id_from_filename(files(spark)).collect()}
    assert ids == {
        "tracks/d1/b1/0123.txt": "0123",
        "tracks/d1/b1/123.txt": "123",
        "tracks/d1/b2/0123.txt": "0123",
        "tracks/d1/b2/empty.txt": "empty",
    }


def test_scan_tracks_keeps_raw_fields(spark):
    rows = {(r.path, r.line_no): r for r in tracks.scan_tracks(files(spark)).collect()}
    first = rows[("tracks/d1/b1/0123.txt", 1)]
    assert (first.n_fields, first.f1, first.f4) == (4, "9", "39.9")
    assert ("tracks/d1/b1/0123.txt", 3) not in rows and ("tracks/d1/b1/0123.txt", 13) not in rows
    short = rows[("tracks/d1/b1/0123.txt", 6)]
    assert (short.n_fields, short.f4) == (3, None)
    assert rows[("tracks/d1/b1/0123.txt", 12)].f3 == " 116.3"
    assert len([k for k in rows if k[0] == "tracks/d1/b1/0123.txt"]) == 12


def test_scan_tolerant_accepts_and_rejects(spark):
    rows = {r.line_no: r for r in tracks.scan_tolerant(files(spark)).filter(F.col("path") == "tracks/d1/b1/0123.txt").collect()}
    accepted = sorted(n for n, r in rows.items() if r.accepted)
    assert accepted == [1, 2, 5, 14]
    assert all(rows[n].reason for n in rows if n not in accepted)
    assert rows[5].longitude == -116.2 and rows[5].latitude == 39.8 and rows[5].taxi_id == "0123"
    assert rows[4].taxi_id is None and rows[4].ts is None


def test_normalize_timestamps_is_strict(spark):
    got = {r.line_no: (r.ts_text, r.ts) for r in tracks.normalize_timestamps(files(spark)).filter(F.col("path") == "tracks/d1/b1/0123.txt").collect()}
    assert got[1] == ("2024-03-04 08:00:00", dt.datetime(2024, 3, 4, 8, 0, 0))
    assert got[4] == ("timestamp", None)
    assert got[8][1] is None and got[9][1] is None


def test_rejects_and_report(spark):
    rejects = {(r.path, r.line_no): r.line for r in tracks.track_rejects(files(spark)).collect()}
    assert set(n for p, n in rejects if p == "tracks/d1/b1/0123.txt") == {4, 6, 7, 8, 9, 10, 11, 12}
    assert rejects[("tracks/d1/b1/0123.txt", 4)] == "taxi_id,timestamp,longitude,latitude"
    report = {r.path: r for r in tracks.track_file_report(files(spark)).collect()}
    r = report["tracks/d1/b1/0123.txt"]
    assert (r.lines, r.accepted, r.rejected) == (12, 4, 8)
    assert r.first_ts == dt.datetime(2024, 3, 4, 7, 59) and r.last_ts == dt.datetime(2024, 3, 4, 8, 8)
    e = report["tracks/d1/b2/empty.txt"]
    assert (e.lines, e.accepted, e.rejected, e.first_ts) == (0, 0, 0, None)


def test_order_by_time_ranks_by_time_path_and_line(spark):
    for cfg in (FleetConfig(), FleetConfig(chunk_rows=1)):
        got = [(r.seq, r.path, r.line_no) for r in tracks.order_by_time(files(spark), cfg).filter(F.col("taxi_id") == "0123").orderBy("seq").collect()]
        assert got == [
            (1, "tracks/d1/b1/0123.txt", 5),
            (2, "tracks/d1/b1/0123.txt", 1),
            (3, "tracks/d1/b1/0123.txt", 2),
            (4, "tracks/d1/b2/0123.txt", 1),
            (5, "tracks/d1/b1/0123.txt", 14),
        ]


def test_load_replaces_on_rerun(spark, scratch):
    for _ in range(2):
        pings = load_tracks(files(spark), f"{scratch}/pings", f"{scratch}/rejects")
    assert pings.count() == 6
    assert spark.read.parquet(f"{scratch}/rejects").count() == 8


def test_read_track_folder_reads_only_txt_files(spark, scratch):
    import os

    from fleetpulse.sources.tables import read_track_folder

    for path, _, content in FILES:
        full = os.path.join(scratch, "uploads", path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as f:
            f.write(content)
    files = read_track_folder(spark, os.path.join(scratch, "uploads"))
    # Zero-byte files get no read split from Spark's file sources, so they are absent here.
    assert sorted(r.path for r in files.collect()) == sorted(p for p, _, c in FILES if p.endswith(".txt") and c)
    got = {(r.path, r.line_no): r.accepted for r in tracks.scan_tolerant(files).collect()}
    want = {(r.path, r.line_no): r.accepted for r in tracks.scan_tolerant(spark.createDataFrame(FILES, TRACK_FILES)).collect()}
    assert got == want
