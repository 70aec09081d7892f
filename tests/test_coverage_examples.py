"""The interest panel on hand-worked rows."""

import datetime as dt

from tallyspark.plans import coverage


def _panel(spark):
    return spark.createDataFrame([("1", "07-2018"), ("1", None), ("2", "08-2018"), ("2", "08-2018"), (None, None), ("3", "")],
                                 "interest_id STRING, month_year STRING")


def test_cleaning_counts_the_rows_it_drops(spark, tmp_path):
    kept = coverage.write_clean_interest_metrics(_panel(spark), str(tmp_path / "kept"), str(tmp_path / "dropped"))
    july, august = dt.date(2018, 7, 1), dt.date(2018, 8, 1)
    assert sorted((r.interest_id, r.month_year) for r in kept.collect()) == [("1", july), ("2", august), ("2", august)]
    assert spark.read.parquet(str(tmp_path / "dropped")).first().dropped_rows == 3


def test_missing_month_comes_first(spark):
    got = [tuple(r) for r in coverage.records_per_month(_panel(spark)).collect()]
    assert got == [(None, 3), (dt.date(2018, 7, 1), 1), (dt.date(2018, 8, 1), 2)]


def _covered(spark):
    """Ten interests: nine have three months, one of them with a repeated row, and the last has one month twice."""
    rows = [(str(i), dt.date(2020, m, 1)) for i in range(9) for m in (1, 2, 3)]
    rows += [("0", dt.date(2020, 1, 1)), ("9", dt.date(2020, 2, 1)), ("9", dt.date(2020, 2, 1))]
    return spark.createDataFrame(rows, "interest_id STRING, month_year DATE")


def test_coverage_figures_on_hand_worked_rows(spark):
    clean = _covered(spark)
    assert sorted(r.interest_id for r in coverage.present_every_month(clean).collect()) == [str(i) for i in range(9)]
    assert sorted((r.total_months, r.interests, r.cumulative_interests, float(r.cumulative_pct))
                  for r in coverage.coverage_distribution(clean).collect()) == [(1, 1, 10, 100.0), (3, 9, 9, 90.0)]
    assert [tuple(r) for r in coverage.coverage_cutoff(clean).collect()] == [(3, 1, 2, 9)]
    assert [tuple(r) for r in coverage.coverage_cutoff(clean, 95).collect()] == [(1, 0, 0, 10)]
    assert sorted(tuple(r) for r in coverage.interests_after_cutoff(clean).collect()) == [(dt.date(2020, m, 1), 9) for m in (1, 2, 3)]
    assert {r.month_year.month: r.interests for r in coverage.interests_after_cutoff(clean, 95).collect()} == {1: 9, 2: 10, 3: 9}


def test_keys_of_panel_and_lookup(spark):
    lookup = spark.createDataFrame([(1, dt.datetime(2020, 2, 15)), (7, dt.datetime(2020, 1, 1)), (7, dt.datetime(2020, 1, 1))],
                                   "id BIGINT, created_at TIMESTAMP_NTZ")
    clean = _covered(spark)
    assert {r.side: r.ids for r in coverage.orphan_keys(clean.where("interest_id != '7'"), lookup).collect()} == {"panel_only": 8, "lookup_only": 1}
    assert tuple(coverage.lookup_key_counts(lookup).first()) == (2, 3)
    assert tuple(coverage.metrics_before_creation(clean, lookup.where("id = 1")).first()) == (2, 1)
