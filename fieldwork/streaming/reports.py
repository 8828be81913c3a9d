"""Report archives as a stream: keyed report lines, disk change and backup
age kept up to date as archives land.

One Structured Streaming query reads the landing folder (Parquet files of
``report_lines`` rows) and hands every micro-batch to :func:`process_batch`
through ``foreachBatch``.  Everything a batch writes goes to a folder of its
own, ``.../batch_id=N``, in overwrite mode, so a batch that is replayed after
a failure or restart rewrites exactly what it wrote before: the stream's
checkpoint plus these folders give exactly-once results.

* **Idempotent append.**  An archive registry (archive, first landing)
  grows with every batch; lines that landed later than their archive's first
  landing are copies and are dropped, so an archive that lands again adds
  nothing.
* **Archives spread over batches.**  When more lines of a first landing
  arrive, the batches since the one that began the archive are worked out
  again together with the new lines, and the new result takes their place.
  The outcome is the same however the landed files fall into batches.
* **Keyed state across runs.**  Disk health remembers, per (host, site,
  drive), the latest report date applied and the free space then; backup
  age remembers, per (host, site, job), the latest report date applied and
  the last successful attempt.  Each batch
  writes a new full version of its state table; a batch reads the newest
  version written by an earlier batch.  State holds one small row per key.
* **Late rows.**  A row whose report date is older than the latest one
  already applied to its key (from state or from an earlier landing in the
  same batch) goes to a late table and leaves the state alone.

Within a batch, rows are ordered per key by landing, archive name, member
and line; all work is ``groupBy``/window/join over the batch, partitioned by
the state key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.columns import elapsed_days
from fieldwork.operators import health as H
from fieldwork.sources.lookup import lookup_docs, report_kinds, site_codes
from fieldwork.sources.tables import SCHEMAS

DISK_KEYS = ["host", "site_id", "drive"]
BACKUP_KEYS = ["host", "site_id", "job"]
LAND_ORDER = ["first_landed_at", "archive_name", "member", "line_no"]
READ_ORDER = ["report_date", "archive_name", "member", "line_no"]
BACKUP_DEFAULT_DAYS = 6

MEMBER_COLUMNS = ["archive", "site_id", "report_date", "kind", "member", "line_no", "fields"]
DISK_COLUMNS = ["site_id", "report_date", "host", "drive", "free", "status", "change"]
BACKUP_COLUMNS = ["site_id", "report_date", "host", "job", "result", "days", "status"]


# ---------------------------------------------------------------- versioned tables

def _list_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a folder under ``path`` (a directory listing, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _standing(spark: SparkSession, out: str, before: int | None = None) -> dict[int, int]:
    """Batches whose results stand, newest first, each with the first batch that it replaces."""
    written = _list_versions(spark, f"{out}/spans")
    if before is not None:
        written = [v for v in written if v < before]
    if not written:
        return {}
    spans = spark.read.schema(f"{SPAN_SCHEMA}, batch_id long").option("basePath", f"{out}/spans").parquet(
        *[f"{out}/spans/batch_id={v}" for v in written])
    begins = {r["batch_id"]: r["begins"] for r in spans.collect()}  # one number a batch
    standing, limit = {}, written[-1] + 1
    for v in reversed(written):
        if v < limit:
            standing[v] = limit = begins[v]
    return standing


def _read_before(spark: SparkSession, out: str, table: str, batch_id: int, schema: str, latest_only: bool) -> DataFrame:
    """Rows that stood before ``batch_id`` (all of them, or the newest version)."""
    versions, path = sorted(_standing(spark, out, batch_id)), f"{out}/{table}"
    if not versions:
        return spark.createDataFrame([], schema)
    if latest_only:
        return spark.read.schema(schema).parquet(f"{path}/batch_id={versions[-1]}")
    return spark.read.schema(schema).parquet(*[f"{path}/batch_id={v}" for v in versions])


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_all(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    """All rows of ``table`` that stand."""
    return _read_before(spark, out, table, 1 << 62, schema, latest_only=False)


REGISTRY_SCHEMA = "archive string, first_landed_at timestamp"
DISK_STATE_SCHEMA = "host string, site_id string, drive string, last_date date, last_free long"
BACKUP_STATE_SCHEMA = ("host string, site_id string, job string, last_date date, "
                       "last_success timestamp")
SPAN_SCHEMA = "begins long"


# ---------------------------------------------------------------- stateful steps

def _late_flag(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``late`` when a row's report date is older than the newest already
    applied to its key: from state (``last_date``) or from earlier landings
    of the batch.  A late row never raises that maximum, so the running
    maximum over all earlier rows is the maximum over applied ones."""
    w = Window.partitionBy(*keys).orderBy(*LAND_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("last_date"), F.max("report_date").over(w))
    return rows.withColumn("late", F.coalesce(F.col("report_date") < seen, F.lit(False)))


def disk_step(members: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(on-time disk rows with change, late rows, new full state)."""
    rows = H.judge_disk(H.disk_rows(members)).join(state, DISK_KEYS, "left")
    rows = _late_flag(rows, DISK_KEYS)
    on_time = rows.filter(~F.col("late"))
    w = Window.partitionBy(*DISK_KEYS).orderBy(*READ_ORDER)
    prev = F.coalesce(F.lag("free").over(w), F.col("last_free"))
    on_time = on_time.withColumn("change", F.coalesce(prev - F.col("free"), F.lit(0)).cast("long"))
    late = rows.filter(F.col("late")).select(*[c for c in DISK_COLUMNS if c != "change"])
    last = on_time.groupBy(*DISK_KEYS).agg(
        F.max_by(F.struct("report_date", "free"), F.struct(*READ_ORDER)).alias("s"))
    updated = last.select(*DISK_KEYS, F.col("s.report_date").alias("last_date"), F.col("s.free").alias("last_free"))
    new_state = state.join(updated, DISK_KEYS, "left_anti").unionByName(updated)
    return on_time.select(*DISK_COLUMNS), late, new_state


def backup_step(members: DataFrame, state: DataFrame,
                default_days: int = BACKUP_DEFAULT_DAYS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(on-time backup rows with age and status, late rows, new full state)."""
    rows = H.backup_rows(members).join(state, BACKUP_KEYS, "left")
    rows = _late_flag(rows, BACKUP_KEYS)
    on_time = rows.filter(~F.col("late"))
    ok = F.col("result") == "succeeded"
    w = Window.partitionBy(*BACKUP_KEYS).orderBy(*READ_ORDER)
    prior = F.last(F.when(ok, F.col("attempted_at")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    last = F.coalesce(prior, F.col("last_success"), F.date_sub("report_date", default_days).cast("timestamp"))
    days = F.when(ok, F.lit(0)).otherwise(elapsed_days(F.col("attempted_at"), last)).cast("long")
    on_time = on_time.withColumn("days", days).withColumn("status", H.backup_age_status(days, ok))
    late = rows.filter(F.col("late")).select("site_id", "report_date", "host", "job", "result")
    agg = on_time.groupBy(*BACKUP_KEYS).agg(
        F.max("report_date").alias("batch_date"),
        F.max_by(F.when(ok, F.col("attempted_at")), F.when(ok, F.struct(*READ_ORDER))).alias("batch_success"))
    merged = agg.join(state, BACKUP_KEYS, "left").select(
        *BACKUP_KEYS, F.greatest("batch_date", "last_date").alias("last_date"),
        F.coalesce("batch_success", "last_success").alias("last_success"))
    new_state = state.join(agg.select(*BACKUP_KEYS), BACKUP_KEYS, "left_anti").unionByName(merged)
    return on_time.select(*BACKUP_COLUMNS), late, new_state


# ---------------------------------------------------------------- the stream

def _first_to_rework(batch: DataFrame, batch_id: int, out: str) -> int:
    """The batch itself, or the earliest one that began an archive whose first landing goes on in ``batch``."""
    spark, begins = batch.sparkSession, batch_id
    standing = _standing(spark, out, batch_id)
    if standing:
        known = spark.read.schema(f"{REGISTRY_SCHEMA}, batch_id long").option("basePath", f"{out}/archives").parquet(
            *[f"{out}/archives/batch_id={v}" for v in standing])
        more = batch.groupBy("archive").agg(F.min("landed_at").alias("landed_at")).join(known, "archive") \
            .filter("landed_at <= first_landed_at").agg(F.min("batch_id")).first()[0]
        begins = batch_id if more is None else standing[more]
    return begins


def process_batch(batch: DataFrame, batch_id: int, out: str, sites: DataFrame, kinds: DataFrame) -> None:
    """Everything one micro-batch of landed lines changes (see module doc)."""
    spark = batch.sparkSession
    _write(batch, f"{out}/landed", batch_id)
    begins = _first_to_rework(batch, batch_id, out)
    lines = spark.read.schema(SCHEMAS["report_lines"]).parquet(
        *[f"{out}/landed/batch_id={v}" for v in _list_versions(spark, f"{out}/landed") if begins <= v <= batch_id])
    registry = _read_before(spark, out, "archives", begins, REGISTRY_SCHEMA, latest_only=False)
    # A file that is delivered again brings the very same lines.
    lines = lines.dropDuplicates(["archive", "member", "line_no", "landed_at"])
    fresh = lines.join(registry.select("archive"), "archive", "left_anti")
    classified = H.classify_lines(fresh, kinds)
    members = H.keyed_members(classified, sites).persist()
    try:
        _write(members.select(*MEMBER_COLUMNS), f"{out}/lines", batch_id)
        _write(fresh.groupBy("archive").agg(F.min("landed_at").alias("first_landed_at")), f"{out}/archives", batch_id)
        disk_state = _read_before(spark, out, "disk_state", begins, DISK_STATE_SCHEMA, latest_only=True)
        rows, late, state = disk_step(members, disk_state)
        _write(rows, f"{out}/disk", batch_id)
        _write(late, f"{out}/disk_late", batch_id)
        _write(state, f"{out}/disk_state", batch_id)
        backup_state = _read_before(spark, out, "backup_state", begins, BACKUP_STATE_SCHEMA, latest_only=True)
        rows, late, state = backup_step(members, backup_state)
        _write(rows, f"{out}/backup", batch_id)
        _write(late, f"{out}/backup_late", batch_id)
        _write(state, f"{out}/backup_state", batch_id)
        _write(spark.createDataFrame([(begins,)], SPAN_SCHEMA), f"{out}/spans", batch_id)  # last: now the batch stands
    finally:
        members.unpersist()


def run_report_stream(spark: SparkSession, landing: str, lookup_root: str, out: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``landing`` and stop (``availableNow``).

    Progress lives in ``{out}/_checkpoint``; calling this again later, after
    more files have landed, continues where the last run stopped.
    """
    docs = lookup_docs(spark, lookup_root)
    sites = site_codes(docs).cache()
    kinds = report_kinds(docs).cache()
    reader = spark.readStream.schema(SCHEMAS["report_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    handler: Callable[[DataFrame, int], None] = lambda df, bid: process_batch(df, bid, out, sites, kinds)
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """Keyed report lines appended so far."""
    schema = ("archive string, site_id string, report_date date, kind string, member string, "
              "line_no int, fields array<string>")
    return read_all(spark, out, "lines", schema).select(*MEMBER_COLUMNS)


def disk_changes(spark: SparkSession, out: str) -> DataFrame:
    schema = ("site_id string, report_date date, host string, drive string, free long, status string, "
              "change long")
    return read_all(spark, out, "disk", schema).select(*DISK_COLUMNS)


def backup_ages(spark: SparkSession, out: str) -> DataFrame:
    schema = ("site_id string, report_date date, host string, job string, result string, days long, "
              "status string")
    return read_all(spark, out, "backup", schema).select(*BACKUP_COLUMNS)


def late_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Rows set aside as late by ``disk`` or ``backup``."""
    schema = {"disk": "site_id string, report_date date, host string, drive string, free long, status string",
              "backup": "site_id string, report_date date, host string, job string, result string"}[table]
    return read_all(spark, out, f"{table}_late", schema)
