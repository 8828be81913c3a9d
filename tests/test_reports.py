"""Status rules on made-up report records, and the report stream against itself in one batch."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldwork.functions.columns import csv_fields
from fieldwork.operators import health as H
from fieldwork.streaming import reports as R

DAY = dt.date(2024, 3, 10)
SCHEMA = ("archive string, archive_name string, site_id string, report_date date, kind string, member string, "
          "line_no int, fields array<string>, header_fields array<string>, first_landed_at timestamp")


@pytest.fixture
def records(spark):
    """Report records of one site; the lines are made up for the test."""
    def make(kind, *lines, days=None, header=()):
        rows = []
        for n, line in enumerate(lines):
            day = days[n] if days else DAY
            rows.append((f"a{day}", f"a{day}", "S1", day, kind, "m.csv", n, line, list(header), dt.datetime(2024, 3, 11)))
        return spark.createDataFrame(rows, SCHEMA)
    return make


def test_replication_ages_and_short_line(records):
    line = lambda at: ["CN=x", "y", "dc1.a.org", "DC2", "z", "0", at, "ok"]
    got = H.replication_status(records("DCReplication", line("3/13/2024 1:00:00 AM"), line("3/12/2024 11:00:00 PM"),
                                       line("3/9/2024 6:00:00 PM"), ["DC1", "only"])).collect()
    assert [(r.days, r.status) for r in got[:3]] == [(3, "Red"), (2, "Yellow"), (-1, "Green")]
    assert (got[3].host_a, got[3].days, got[3].status) == (None, None, None)


def test_certificate_and_patch_bounds(records):
    line = lambda at: ["web1.a.org", "CN=i", "O=o", "L=l", "S=s", "C=c", at, "x", "y", "z"]
    got = H.certificate_status(records("ServerCertStatus", line("12/31/2024 1:00:00 AM"), line("7/1/2024 1:00:00 AM"),
                                       line("4/1/2024 1:00:00 AM"), ["web2"])).collect()
    assert [r.status for r in got] == ["Green", "Yellow", "Red", None] and got[0].issuer == "CN=i,O=o,L=l,S=s,C=c"
    header = ["Client", "Updates", "Failed", "LastSync", "NeededUpdateTitles", "FailedUpdateTitles"]
    got = H.patch_status(records("WSUSServerStatus", *(["h.a.org", "20", n, "3/9/2024 1:00:00 AM", "", ""] for n in ("16", "15", "5")),
                                 ["h2", "3"], header=header)).collect()
    assert [r.status for r in got] == ["Red", "Yellow", "Green", None] and got[3].updates == 3


def test_counts_and_disks_survive_short_lines(records):
    assert [(r.label, r["count"]) for r in H.count_report(records("ECRReport", ["err", "h", "7"], ["err"])).collect()] == [("ERR", 7), ("ERR", None)]
    assert {r.status for r in H.disk_status(records("DiskSpace", ["h", "C:", "os", "100", "5"], ["h", "D:"])).collect()} == {"Red", None}


def test_job_that_never_succeeds_has_the_same_age_every_week(records, spark):
    days = [DAY + dt.timedelta(weeks=k) for k in range(3)]
    rows = records("Filesystem_Backup", *(["h", "job", "x", f"{d.month}/{d.day}/2024 3:00:00 AM", "failed", "y"] for d in days), ["h"], days=[*days, DAY])
    got = H.backup_status(rows).filter("job IS NOT NULL").collect()
    assert [(r.days, r.status) for r in got] == [(6, "Yellow")] * 3
    state = spark.createDataFrame([], R.BACKUP_STATE_SCHEMA)
    streamed = []
    for day in days:
        found, _, state = R.backup_step(rows.filter((F.col("report_date") == F.lit(day)) & (F.col("line_no") < 3)), state)
        streamed += [r.days for r in found.collect()]
    assert streamed == [6, 6, 6]


def test_fields_split_on_commas_outside_quotes(spark):
    lines = {"a,b": ["a", "b"], "": [""], ",a,": ["", "a", ""], '"x,y",z': ["x,y", "z"], '"say ""hi""",2': ['say "hi"', "2"],
             '1,"two\nlines",3': ["1", "two\nlines", "3"], '"open,b': ['"open,b']}
    rows = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r.line: r.f for r in rows.select("line", csv_fields("line").alias("f")).collect()} == lines


def test_stream_gives_the_same_rows_however_files_fall_into_batches(spark, small_root, tmp_path):
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{small_root}/report_lines.parquet").repartition(3).write.parquet(landing)
    read = {"lines": R.ingested_lines, "disk": R.disk_changes, "backup": R.backup_ages}
    found = {}
    for files in (None, 1):
        out = str(tmp_path / f"out{files}")
        R.run_report_stream(spark, landing, small_root, out, max_files_per_trigger=files)
        found[files] = {k: Counter(map(str, f(spark, out).collect())) for k, f in read.items()}
    assert found[1] == found[None] and found[None]["lines"]


def test_files_that_mention_a_server(spark):
    landed = dt.datetime(2024, 3, 11)
    file = lambda member, *lines, at=landed: [("reports/2024/AA/AA_2024-03-10_x_SW1.zip", member, n, line, at) for n, line in enumerate(lines)]
    # Made up for the test, with one unreadable document.
    rows = [*file("DiskSpace.csv", "Server", "nv0100dc01.ops.example,C:"), *file("in/ECRReport.csv", "# junk dc01"),
            *file("other.csv", "WEB1"), *file("Inventory.xml", "<a><b n='x'>", "on DC01</b></a>"), *file("tag.xml", "<DC01 dc01='1'/>"),
            *file("value.xml", "<a b='my-dc01'/>"), *file("broken.xml", "<a>DC01"), *file("late.csv", "dc01", at=dt.datetime(2024, 4, 1)),
            ("reports/2024/ZZ/ZZ_2024-03-10_x_SW1.zip", "DiskSpace.csv", 0, "dc01", landed)]
    args = (spark.createDataFrame(rows, "archive string, member string, line_no int, line string, landed_at timestamp"),
            spark.createDataFrame([("DiskSpace",), ("ECRReport",)], "kind string"),
            spark.createDataFrame([("AA", "S1")], "code string, site_id string"))
    got = H.files_mentioning(*args, "DC01").collect()
    assert {(r.member, r.kind) for r in got} == {
        ("DiskSpace.csv", "DiskSpace"), ("in/ECRReport.csv", "ECRReport"), ("Inventory.xml", None), ("value.xml", None)}
    assert {(r.site_id, r.report_date) for r in got} == {("S1", DAY)} and len(got) == 4
    assert [r.member for r in H.files_mentioning(*args, "WEB").collect()] == ["other.csv"]
