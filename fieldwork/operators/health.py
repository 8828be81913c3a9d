"""Server-report health rules.

Archives of CSV reports arrive as line tables ``(archive, member, line_no,
line, landed_at)``.  :func:`keyed_members` turns those lines into records
keyed by site, report date and report kind; the ``*_status`` functions turn
the records of one kind into a typed health table.

Shuffles: keying needs one exchange on ``archive`` (first landing, header and
multi-line record assembly all reuse it); stateful rules (disk change, last
successful backup) partition by their host key, which holds one row per
report and so stays small however many reports a site sends.
"""

from __future__ import annotations

from collections.abc import Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.columns import (clean_text, csv_fields, elapsed_days, host_label,
                                         parse_report_time)

ARCHIVE_PATTERN = r"_SW[12]\.zip$"
DATE_IN_NAME = r"_(\d{4}-\d{2}-\d{2})_"


def archive_keys(df: DataFrame) -> DataFrame:
    """Add ``archive_name``, site ``code`` and ``report_date`` parsed from the archive path."""
    name = F.regexp_extract("archive", r"([^/]+)$", 1)
    return (df.withColumn("archive_name", name)
            .withColumn("code", F.substring_index(name, "_", 1))
            .withColumn("report_date", F.try_to_date(F.regexp_extract(name, DATE_IN_NAME, 1), "yyyy-MM-dd")))


def report_kind(member: str = "member") -> F.Column:
    """Member stem, or its first two ``_`` tokens when the stem carries a suffix."""
    stem = F.regexp_extract(F.col(member), r"([^/]+?)(\.[^./]*)?$", 1)
    tokens = F.split(stem, "_")
    two = F.when(F.size(tokens) >= 2, F.concat_ws("_", F.slice(tokens, 1, 2)))
    return F.struct(stem.alias("stem"), two.alias("two"))


def first_landing(lines: DataFrame) -> DataFrame:
    """Keep only the first landing of every archive; later copies add nothing."""
    w = Window.partitionBy("archive")
    return lines.withColumn("first_landed_at", F.min("landed_at").over(w)) \
        .filter(F.col("landed_at") == F.col("first_landed_at"))


def with_kind(keyed: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add ``kind``, the report kind that a member's name stands for; null for other members."""
    k = report_kind()
    known = kinds.select(F.collect_set("kind").alias("kinds"))
    kind = (F.when(F.array_contains("kinds", k["stem"]), k["stem"])
            .when(F.array_contains("kinds", k["two"]), k["two"]))
    return keyed.crossJoin(F.broadcast(known)).withColumn("kind", kind).drop("kinds")


def _xml_mentions(needle: str, ignore_case: bool):
    @F.pandas_udf("boolean")
    def mentions(documents: pd.Series) -> pd.Series:
        def found(document: str) -> bool:
            try:
                nodes = list(ElementTree.fromstring(document).iter())
            except (ElementTree.ParseError, ValueError):
                return False
            texts = (t for node in nodes for t in (node.text, node.tail, *node.attrib.values()) if t)
            return any(needle in (t.lower() if ignore_case else t) for t in texts)
        return documents.map(found).astype(bool)
    return mentions


def files_mentioning(lines: DataFrame, kinds: DataFrame, sites: DataFrame, server: str) -> DataFrame:
    """(archive, member, site_id, report_date, kind) of every member that mentions ``server``.

    A ``.csv`` member does if a line contains the name, an ``.xml`` member if a
    text or an attribute value does; XML that cannot be read mentions nothing.
    Case is ignored, except that ``WEB``, a common part of words, must stand in capitals.
    """
    ignore_case = server.upper() != "WEB"
    needle = server.lower() if ignore_case else "WEB"
    landed = first_landing(lines).filter(F.col("archive").rlike(ARCHIVE_PATTERN))
    name = F.lower("member")
    line = F.lower("line") if ignore_case else F.col("line")
    plain = landed.filter(name.endswith(".csv") & line.contains(needle)).select("archive", "member").distinct()
    documents = landed.filter(name.endswith(".xml")).groupBy("archive", "member").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    marked = documents.select("archive", "member", F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("document")) \
        .filter(_xml_mentions(needle, ignore_case)("document")).select("archive", "member")
    return with_kind(archive_keys(plain.unionByName(marked)), kinds).join(F.broadcast(sites), "code").select(
        "archive", "member", "site_id", "report_date", "kind")


def classify_lines(lines: DataFrame, kinds: DataFrame) -> DataFrame:
    """Key every member line and mark header, blank, junk and continuation lines.

    ``kinds`` is the one-column table of report kinds (a handful of rows).
    Adds ``kind`` (null for members that are not reports), ``is_header``,
    ``is_blank``, ``is_junk``, ``record_line`` (line_no where the record
    starting this line begins) and ``header``.
    """
    keyed = archive_keys(first_landing(lines).filter(F.col("archive").rlike(ARCHIVE_PATTERN)))
    keyed = with_kind(keyed, kinds)
    w = Window.partitionBy("archive", "member").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    keyed = keyed.withColumn("q", quotes)
    open_before = F.coalesce(F.sum("q").over(before), F.lit(0)) % 2 == 1
    keyed = keyed.withColumn("continues", open_before & (F.col("line_no") > 0))
    blank = F.trim("line") == ""
    junk = ~F.col("continues") & ~blank & (F.trim("line").startswith("#") | ~F.col("line").contains(","))
    keyed = (keyed.withColumn("is_header", F.col("line_no") == 0)
             .withColumn("is_blank", blank & ~F.col("continues"))
             .withColumn("is_junk", junk & (F.col("line_no") > 0))
             .withColumn("record_line", F.max(F.when(~F.col("continues"), F.col("line_no"))).over(
                 w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("header", F.first(F.when(F.col("line_no") == 0, F.col("line")), ignorenulls=True)
                         .over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return keyed.drop("q")


def keyed_members(classified: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per report record of a known site: the keyed member table.

    ``fields`` is the quote-aware comma split; a quoted field that runs onto
    following lines is joined to them with a newline.
    """
    body = classified.filter(F.col("kind").isNotNull() & ~F.col("is_header") & ~F.col("is_blank")
                             & ~F.col("is_junk"))
    single = body.filter(~F.col("continues"))
    cont = body.filter(F.col("continues"))
    keys = ["archive", "member", "record_line"]
    joined = (cont.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("more"))
              .select(*keys, F.transform("more", lambda x: x["line"]).alias("more")))
    rec = single.join(joined, keys, "left").withColumn(
        "record", F.when(F.col("more").isNull(), F.col("line"))
        .otherwise(F.concat_ws("\n", F.array("line"), F.col("more"))))
    rec = rec.join(F.broadcast(sites), "code")
    return rec.select("archive", "archive_name", "site_id", "report_date", "kind", "member", "line_no",
                      csv_fields("record").alias("fields"), csv_fields("header").alias("header_fields"),
                      "first_landed_at")


def _status(days: F.Column, rules: Sequence[tuple[F.Column, str]], default: str) -> F.Column:
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(days.isNotNull(), expr.otherwise(default))


def _kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(F.col("kind") == kind)


def replication_status(members: DataFrame) -> DataFrame:
    """Replication age in days past the report date: >= 3 Red, 2 Yellow, else Green.

    Field 0 may hold extra commas, so the fields are addressed from the end.
    """
    f = F.col("fields")
    at = parse_report_time(F.try_element_at(f, F.lit(-2)))
    days = elapsed_days(at, F.col("report_date"))
    return _kind(members, "DCReplication").select(
        "site_id", "report_date",
        host_label(F.try_element_at(f, F.lit(-6))).alias("host_a"), host_label(F.try_element_at(f, F.lit(-5))).alias("host_b"),
        days.alias("days"),
        _status(days, [(days >= 3, "Red"), (days == 2, "Yellow")], "Green").alias("status"))


def count_report(members: DataFrame) -> DataFrame:
    f = F.col("fields")
    return _kind(members, "ECRReport").select(
        "site_id", "report_date", F.upper(F.trim(F.get(f, 0))).alias("label"), host_label(F.get(f, 1)).alias("host"),
        F.trim(F.get(f, 2)).try_cast("long").alias("count"))


def certificate_status(members: DataFrame) -> DataFrame:
    """Days to expiry: > 180 Green, > 90 Yellow, else Red."""
    f = F.col("fields")
    exp = parse_report_time(F.try_element_at(f, F.lit(-4)))
    days = elapsed_days(exp, F.col("report_date"))
    return _kind(members, "ServerCertStatus").select(
        "site_id", "report_date", host_label(F.get(f, 0)).alias("host"),
        F.array_join(F.slice(f, 2, 5), ",").alias("issuer"), exp.alias("expires_at"), days.alias("days"),
        _status(days, [(days > 180, "Green"), (days > 90, "Yellow")], "Red").alias("status"))


def _by_name(name: str) -> F.Column:
    pos = F.array_position(F.col("header_fields"), name)
    return F.when(pos > 0, F.get(F.col("fields"), pos.cast("int") - 1))


def patch_status(members: DataFrame) -> DataFrame:
    """Failed updates: > 15 Red, > 5 Yellow, else Green; fields located by header name."""
    failed = F.trim(_by_name("Failed")).try_cast("long")
    return _kind(members, "WSUSServerStatus").select(
        "site_id", "report_date", host_label(_by_name("Client")).alias("host"),
        F.trim(_by_name("Updates")).try_cast("long").alias("updates"), failed.alias("failed"),
        parse_report_time(_by_name("LastSync")).alias("last_sync"),
        clean_text(_by_name("NeededUpdateTitles")).alias("needed_titles"),
        clean_text(_by_name("FailedUpdateTitles")).alias("failed_titles"),
        _status(failed, [(failed > 15, "Red"), (failed > 5, "Yellow")], "Green").alias("status"))


def disk_rows(members: DataFrame) -> DataFrame:
    f = F.col("fields")
    return _kind(members, "DiskSpace").select(
        "archive", "archive_name", "member", "line_no", "site_id", "report_date",
        host_label(F.get(f, 0)).alias("host"), F.trim(F.get(f, 1)).alias("drive"), F.trim(F.get(f, 2)).alias("label"),
        F.trim(F.get(f, 3)).try_cast("long").alias("size"), F.trim(F.get(f, 4)).try_cast("long").alias("free"),
        "first_landed_at")


def judge_disk(df: DataFrame) -> DataFrame:
    """Free ratio > 0.20 Green, > 0.10 Yellow, else Red, judged before rounding.

    A size of zero or less gives ratio 1, used 0 and Green.
    """
    pos = F.col("size") > 0
    ratio = F.when(pos, F.col("free") / F.col("size")).otherwise(F.lit(1.0))
    used = F.when(pos, F.col("size") - F.col("free")).otherwise(F.lit(0))
    status = F.when(ratio > 0.20, "Green").when(ratio > 0.10, "Yellow").otherwise("Red")
    return (df.withColumn("used", used.cast("long"))
            .withColumn("status", F.when(F.col("size").isNotNull(), status))
            .withColumn("free_ratio", F.bround(ratio, 3)))


def change_since_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], col: str,
                      out: str = "change") -> DataFrame:
    """Previous minus current value per key (positive = consumed); 0 on first sight."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(out, F.coalesce(F.lag(col).over(w) - F.col(col), F.lit(0)).cast("long"))


DISK_ORDER = ("report_date", "archive_name", "member", "line_no")


def disk_status(members: DataFrame) -> DataFrame:
    rows = judge_disk(disk_rows(members))
    rows = change_since_last(rows, ["host", "site_id", "drive"], DISK_ORDER, "free")
    return rows.select("site_id", "report_date", "host", "drive", "label", "size", "free", "used",
                       "free_ratio", "status", "change")


def backup_rows(members: DataFrame) -> DataFrame:
    f = F.col("fields")
    return _kind(members, "Filesystem_Backup").select(
        "archive", "archive_name", "member", "line_no", "site_id", "report_date",
        host_label(F.get(f, 0)).alias("host"), F.trim(F.get(f, 1)).alias("job"),
        parse_report_time(F.get(f, 3)).alias("attempted_at"), F.trim(F.try_element_at(f, F.lit(-2))).alias("result"),
        "first_landed_at")


def backup_age_status(days: F.Column, succeeded: F.Column) -> F.Column:
    """``succeeded`` is Green; else > 15 Critical, > 9 Red, > 5 Yellow, else Green."""
    return (F.when(succeeded, "Green").when(days > 15, "Critical").when(days > 9, "Red")
            .when(days > 5, "Yellow").when(days.isNotNull(), "Green"))


def backup_status(members: DataFrame, default_days: int = 6) -> DataFrame:
    """Age of the last successful backup at each attempt.

    The last success is the most recently read ``succeeded`` attempt of the
    same (host, site, job), reading in report date, archive and line order.
    Before any success, the attempt's own report date minus ``default_days``
    stands in.
    """
    rows = backup_rows(members)
    ok = F.col("result") == "succeeded"
    w = Window.partitionBy("host", "site_id", "job").orderBy(*DISK_ORDER)
    prior = F.last(F.when(ok, F.col("attempted_at")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    last = F.coalesce(prior, F.date_sub("report_date", default_days).cast("timestamp"))
    days = F.when(ok, F.lit(0)).otherwise(elapsed_days(F.col("attempted_at"), last)).cast("long")
    return rows.select("site_id", "report_date", "host", "job", "attempted_at", "result",
                       days.alias("days"), backup_age_status(days, ok).alias("status"))


def missing_reports(classified: DataFrame, sites: DataFrame, kinds: DataFrame) -> DataFrame:
    """A ``Missing`` / 9999 placeholder for each report kind absent on a
    (site, report date) that has at least one report member."""
    seen = (classified.filter(F.col("kind").isNotNull()).join(F.broadcast(sites), "code")
            .select("site_id", "report_date", "kind").distinct())
    days = seen.select("site_id", "report_date").distinct()
    grid = days.crossJoin(F.broadcast(kinds.select("kind").distinct()))
    gap = grid.join(seen, ["site_id", "report_date", "kind"], "left_anti")
    return gap.select("site_id", "report_date", "kind", F.lit("Missing").alias("status"),
                      F.lit(9999).cast("long").alias("value"), F.lit(True).alias("is_missing"))


def archive_audit(lines: DataFrame, classified: DataFrame, sites: DataFrame) -> DataFrame:
    """Per archive: first landing, number of landings, report members read,
    lines skipped as blank or junk, and ``processed`` / ``unknown_site``."""
    landings = lines.groupBy("archive").agg(F.min("landed_at").alias("first_landed_at"),
                                            F.countDistinct("landed_at").alias("landings"))
    work = (classified.join(F.broadcast(sites.select("code", F.lit(True).alias("known"))), "code", "left")
            .filter(F.col("kind").isNotNull()))
    read = work.groupBy("archive").agg(
        F.countDistinct("member").alias("members"),
        F.count(F.when(F.col("is_blank") | F.col("is_junk"), 1)).alias("skipped_lines"),
        F.max(F.coalesce("known", F.lit(False))).alias("known"))
    names = archive_keys(landings).join(F.broadcast(sites.select("code", F.lit(True).alias("site_known"))),
                                        "code", "left")
    out = names.join(read, "archive", "left")
    known = F.coalesce(F.col("site_known"), F.lit(False))
    return out.select(
        "archive", "first_landed_at", "landings",
        F.when(known, F.coalesce("members", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("members"),
        F.when(known, F.coalesce("skipped_lines", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("skipped_lines"),
        F.when(known, "processed").otherwise("unknown_site").alias("status"))
