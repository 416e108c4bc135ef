"""From delivered feed lines to one current reading per district, date and gauge.

The feed is append-only: whole files are re-sent, revision files re-deliver
readings with a later ``received_at``, and provisional ``forecast`` values are
later replaced by ``final`` ones.  A reading's identity is
``(adm2_pcode, trimmed date text, station_id)``; per identity the line with the
latest ``(received_at, file_id, line_no)`` wins.  The merge is an aggregate
(a max over a struct led by that key) with partial aggregation, so it
combines map-side (a re-sent file costs no shuffle volume beyond one row per
identity and partition) and the result does not depend on the order in which
files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.parsing import (is_tag_row, parse_date, parse_decimal,
                                         parse_integer, trimmed)
from panelcast.operators.ordering import with_scalars
from panelcast.session import checkpointed

IDENTITY = ["district_code", "raw_date", "station_id"]
ARRIVAL_ORDER = ["received_at", "file_id", "line_no"]

CURRENT_COLUMNS = ["district_code", "raw_date", "station_id", "date", "rfh",
                   "version", "received_at", "file_id"]


def data_lines(raw: DataFrame) -> DataFrame:
    """Drop the tag rows that head every delivered file."""
    return raw.filter(~is_tag_row("date"))


def typed_lines(raw: DataFrame) -> DataFrame:
    """Type every data line; bad fields become NULL and are flagged.

    Copies of a line (same ``file_id`` and ``line_no``) are kept here; callers
    that count lines drop them.
    """
    lines = data_lines(raw)
    return lines.select(
        "file_id", "line_no", "received_at",
        F.col("adm2_pcode").alias("district_code"),
        F.col("adm2_en").alias("district_name"),
        parse_date("date").alias("date"),
        parse_decimal("rfh").alias("rfh"),
        parse_integer("n_pixels").alias("n_pixels"),
        "version", "station_id",
        trimmed("date").alias("raw_date"),
        F.col("date").alias("raw_date_text"),
        F.col("rfh").alias("raw_rfh"),
    ).withColumns({
        "date_ok": F.col("date").isNotNull(),
        "rfh_ok": F.col("rfh").isNotNull(),
    })


INGEST_COLUMNS = ["file_id", "line_no", "received_at", "district_code",
                  "district_name", "date", "rfh", "n_pixels", "version",
                  "station_id", "date_ok", "rfh_ok"]


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One typed row per delivered line; copies of a line count once."""
    return typed_lines(raw).dropDuplicates(["file_id", "line_no"])


def _latest(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per identity, the line with the largest arrival key.

    ``max`` over a struct led by the arrival key (received_at, file_id,
    line_no) picks that line: a line is unique in its arrival key, so the
    payload fields that follow only meet their exact copies.  One struct is
    half the aggregation buffer of ``max_by(payload, key)``.
    """
    payload = ["date", "rfh", "version"]
    latest = F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *payload)).alias("kept")
    return (lines.groupBy(*IDENTITY).agg(latest)
            .select(*IDENTITY, "kept.*").select(*columns))


def current_readings(raw: DataFrame) -> DataFrame:
    """One current reading per (district code, trimmed date text, gauge).

    A later delivery replaces an earlier one even when its value is invalid;
    exact copies collapse because they carry the same arrival key.
    """
    return _latest(typed_lines(raw), CURRENT_COLUMNS)


STORED_COLUMNS = [*CURRENT_COLUMNS, "line_no"]


def current_from_lines(lines: DataFrame) -> DataFrame:
    """Latest line per identity from typed lines, keeping ``line_no`` so that
    later merges can still break ties inside a delivery file."""
    return _latest(lines, STORED_COLUMNS)


def merge_current(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new readings or typed lines into a stored current-readings table.

    Both sides carry the stored columns (current readings plus ``line_no``).
    Merging is a max over the arrival key, so it is idempotent (re-merging a
    delivery changes nothing) and the order of merges never matters.
    """
    both = stored.select(*STORED_COLUMNS).unionByName(updates.select(*STORED_COLUMNS))
    return current_from_lines(both)


# --- cleaning policies -------------------------------------------------------

def clean_strict(current: DataFrame) -> DataFrame:
    """Readings with a valid date and a valid value."""
    return (current.filter(F.col("date").isNotNull() & F.col("rfh").isNotNull())
            .select("district_code", "date", "station_id", "rfh"))


def clean_zero_fill(current: DataFrame) -> DataFrame:
    """Readings with a valid date; a missing or bad value counts as 0."""
    return (current.filter(F.col("date").isNotNull())
            .select("district_code", "date", "station_id",
                    F.coalesce("rfh", F.lit(0.0)).alias("rfh")))


def clean_value_only(current: DataFrame) -> DataFrame:
    """Every reading whatever its date; a missing or bad value counts as 0."""
    return current.select("district_code", "raw_date", "date", "station_id",
                          F.coalesce("rfh", F.lit(0.0)).alias("rfh"))


POLICIES = {
    "strict": clean_strict,
    "zero_fill": clean_zero_fill,
    "value_only": clean_value_only,
}


def clean(current: DataFrame, policy: str) -> DataFrame:
    """Apply a cleaning policy by name: strict, zero_fill or value_only."""
    return POLICIES[policy](current)


# --- reports -----------------------------------------------------------------

def quarantine_report(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Per delivered file: data lines and lines with each kind of defect."""
    lines = distinct_lines(raw)
    # District codes are one row each; a left join with an existence flag keeps
    # the scan of the facts single-pass and lets the planner pick broadcast
    # only when the boundary table is small.
    codes = districts.select(F.col("district_code").alias("_code"),
                             F.lit(True).alias("_known"))
    flagged = lines.join(codes, lines["district_code"] == codes["_code"], "left")
    return (flagged.groupBy("file_id")
            .agg(F.min("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("data_lines"),
                 F.count_if(F.col("date").isNull()).alias("bad_date"),
                 F.count_if(F.col("rfh").isNull()).alias("bad_value"),
                 F.count_if(F.col("district_code").isNull()).alias("null_code"),
                 F.count_if(F.col("district_code").isNotNull()
                            & F.col("_known").isNull()).alias("unknown_code")))


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Distinct data lines with a bad date or value, with their raw text."""
    return (typed_lines(raw)
            .filter(~F.col("date_ok") | ~F.col("rfh_ok"))
            .dropDuplicates(["file_id", "line_no"])
            .select("file_id", "line_no", "received_at", "district_code",
                    F.col("raw_date_text").alias("raw_date"),
                    F.col("raw_rfh"), "date_ok", "rfh_ok"))


def invalid_value_report(current: DataFrame, first: int = 5) -> DataFrame:
    """Count readings with a missing or non-numeric value; list the first few.

    The listing is a top-k (``first`` rows) so it plans as a partial
    ``TakeOrderedAndProject``; the count is a separate global aggregate joined
    on as one row.
    """
    bad = current.filter(F.col("rfh").isNull())
    order = [F.col("district_code").asc_nulls_first(),
             F.col("raw_date").asc_nulls_first(),
             F.col("station_id").asc_nulls_first()]
    top = bad.select("district_code", "raw_date", "station_id").orderBy(*order).limit(first)
    total = bad.agg(F.count(F.lit(1)).alias("bad_count"))
    # ``top`` holds at most ``first`` rows, so numbering it in one task is fine.
    numbered = top.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (with_scalars(numbered, total)
            .select("position", "district_code", "raw_date", "station_id", "bad_count"))


def unmatched_codes(current: DataFrame, districts: DataFrame) -> DataFrame:
    """Codes with readings but no boundary, and boundaries without readings."""
    # One row per code, used on both sides: stored once.
    per_code = checkpointed(current.filter(F.col("district_code").isNotNull())
                            .groupBy("district_code").agg(F.count(F.lit(1)).alias("readings")))
    codes = districts.select("district_code")
    no_boundary = (per_code.join(codes, "district_code", "left_anti")
                   .select("district_code", F.lit("no_boundary").alias("side"), "readings"))
    no_readings = (codes.join(per_code, "district_code", "left_anti")
                   .select("district_code", F.lit("no_readings").alias("side"),
                           F.lit(0).cast("long").alias("readings")))
    return no_boundary.unionByName(no_readings)


def attach_district_names(strict: DataFrame, districts: DataFrame) -> DataFrame:
    """Left-join each strict reading to its boundary's name (code equality)."""
    names = districts.select("district_code", "district_name")
    return strict.join(names, "district_code", "left").select(
        "district_code", "date", "station_id", "rfh", "district_name")


def with_feed_names(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Feed lines with their boundary's name where their file has no names at all
    (``has_names`` is false)."""
    names = districts.select(F.col("district_code").alias("adm2_pcode"), "district_name")
    own = F.when(F.col("has_names"), F.col("adm2_en")).otherwise(F.col("district_name"))
    return lines.join(names, "adm2_pcode", "left").withColumn("adm2_en", own).drop("district_name", "has_names")
