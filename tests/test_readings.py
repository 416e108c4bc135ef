"""Parsing, the merge of deliveries, and the three cleaning policies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.functions.parsing import parse_date, parse_decimal, parse_integer
from panelcast.operators import readings as R
from panelcast.operators import summaries as S
from tests.helpers import T0, feed


def test_parsers_accept_only_exact_shapes(spark):
    texts = ["2020-01-01", " 2020-01-11 ", "2020-02-30", "31/12/2019", "2020-1-05", "",
             None, "2020-01-01\n", "#date"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_date("t")).collect()]
    assert got == [dt.date(2020, 1, 1), dt.date(2020, 1, 11), None, None, None, None,
                   None, None, None]
    # Made-up dirty values of the kinds the feed delivers.
    values = ["12.5", " 3 ", "-9999", "NaN", "n/a", "trace", "1.5.2", "", "  ", None,
              "1e3", "1e999", "1d", "inf", "+0.5", ".5"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string")
           .select(parse_decimal("v")).collect()]
    assert got == [12.5, 3.0, -9999.0, None, None, None, None, None, None, None,
                   1000.0, None, None, None, 0.5, None]
    ints = [r[0] for r in spark.createDataFrame([("12",), (" 7",), ("1.0",), ("x",)], "v string")
            .select(parse_integer("v")).collect()]
    assert ints == [12, 7, None, None]


POLICY_ROWS = [("2020-01-01", "A", "10"), ("2020-01-11", "A", "abc"), ("bad", "A", "50"),
               ("2020-01-21", "A", "30"), ("2020-02-01", "A", "")]


def _mean(df):
    return df.agg(F.avg("rfh")).first()[0]


def test_three_policies_give_three_means(spark):
    current = R.current_readings(feed(spark, POLICY_ROWS))
    assert _mean(R.clean_strict(current)) == 20.0
    assert _mean(R.clean_zero_fill(current)) == 10.0
    assert _mean(R.clean_value_only(current)) == 18.0
    report = R.invalid_value_report(current).collect()
    assert [r["raw_date"] for r in report] == ["2020-01-11", "2020-02-01"]
    assert {r["bad_count"] for r in report} == {2}


def test_later_delivery_wins_even_when_invalid(spark):
    first = feed(spark, [("2020-01-01", "A", "10"), ("2020-01-11", "A", "20")], file_id=1)
    revision = feed(spark, [("2020-01-01", "A", "n/a"), ("2020-01-11", "A", "25")],
                    file_id=2, received_at=T0 + dt.timedelta(days=30))
    rows = {r["raw_date"]: r["rfh"] for r in
            R.current_readings(first.unionByName(revision)).collect()}
    assert rows == {"2020-01-01": None, "2020-01-11": 25.0}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_ignores_order_copies_and_partitioning(spark):
    early = feed(spark, [("2020-01-01", "A", "1"), ("2020-01-01", "B", "2"),
                         ("2020-01-01", "C", "3", "G1"), ("2020-01-01", "C", "4", "G2")],
                 file_id=1)
    late = feed(spark, [("2020-01-01", "A", "5"), ("2020-01-01", None, "6")],
                file_id=7, received_at=T0 + dt.timedelta(days=400))
    resent = early
    base = _rows(R.current_readings(early.unionByName(late)))
    shuffled = early.unionByName(late).unionByName(resent).repartition(5).orderBy(F.rand(3))
    assert _rows(R.current_readings(shuffled)) == base
    stored = R.current_from_lines(R.typed_lines(early))
    merged = R.merge_current(stored, R.current_from_lines(R.typed_lines(late)))
    again = R.merge_current(merged, R.current_from_lines(R.typed_lines(resent)))
    assert _rows(again.select(*R.CURRENT_COLUMNS)) == base


def test_tag_rows_never_count_and_copies_count_once(spark, scratch):
    lines = feed(spark, [("2020-01-01", "A", "1"), ("bad", None, "x")])
    copies = lines.unionByName(lines)
    report = R.quarantine_report(copies, spark.createDataFrame(
        [("A",)], "district_code string")).collect()[0]
    assert (report["data_lines"], report["bad_date"], report["bad_value"],
            report["null_code"], report["unknown_code"]) == (2, 1, 1, 1, 0)


def test_climatology_weights_and_zero_months(spark):
    rows = [("2020-01-01", "A", "0"), ("2020-02-01", "A", "0"),
            ("2020-01-01", "B", "10"), ("2020-07-01", "B", "40")]
    strict = R.clean_strict(R.current_readings(feed(spark, rows)))
    got = {(r["district_code"], r["month"]): r["month_weight"]
           for r in S.month_weights(S.district_climatology(strict)).collect()}
    assert got == {("A", 1): 1.0, ("A", 2): 1.0, ("B", 1): 0.25, ("B", 7): 1.0}


def test_coverage_counts_missing_dekads(spark):
    rows = [("2020-01-01", "A", "1"), ("2020-01-21", "A", "1"), ("2020-02-11", "A", "1"),
            ("2020-02-11", "A", "2", "G1"), ("2020-02-15", "A", "1")]
    strict = R.clean_strict(R.current_readings(feed(spark, rows)))
    r = S.district_coverage(strict).collect()[0]
    # Dekad starts Jan 1, 11, 21, Feb 1, 11 and 15 is not one; Jan 11 and Feb 1 are missing.
    assert (r["readings"], r["dates"], r["missing_dekads"]) == (5, 4, 2)


def test_quantiles_within_one_percent_rank(spark):
    rows = [(f"{2000 + i // 36}-{(i // 3) % 12 + 1:02d}-{[1, 11, 21][i % 3]:02d}", "A",
             str((i * 37) % 1000)) for i in range(3000)]
    strict = R.clean_strict(R.current_readings(feed(spark, rows)))
    values = sorted(r["rfh"] for r in strict.collect())
    n = len(values)
    got = S.approx_district_quantiles(strict).collect()[0]
    import math
    for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == got[col]]
        assert any(abs(p - target) <= 0.01 * n for p in positions)
