"""Column helpers on small hand-made values, including exact halves and odd text."""

from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.functions import id_list, leading_decimal, leading_integer, missing_as_null, pct, rounded_ratio


def test_rounded_ratio_is_exact_at_halves(spark):
    rows = [(201, 200), (-201, 200), (1, 8), (1, 3), (2, 3), (5, 0), (None, 3), (1005, 1000)]
    df = spark.createDataFrame(rows, "n BIGINT, d BIGINT")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2)).collect()]
    assert got == [1.01, -1.01, 0.13, 0.33, 0.67, None, None, 1.01]


def test_pct_on_cents(spark):
    df = spark.createDataFrame([(Decimal("0.05"), Decimal("0.40"))], "a DECIMAL(10,2), b DECIMAL(10,2)")
    assert df.select(pct("a", "b", 2, scale=2)).first()[0] == 12.5


def test_missing_markers_become_null(spark):
    df = spark.createDataFrame([(" null ",), ("",), ("NULL",), (None,), (" x ",)], "t STRING")
    assert [r[0] for r in df.select(missing_as_null("t")).collect()] == [None, None, None, None, "x"]


def test_id_list_parsing(spark):
    rows = [("2, 6",), ("2,6",), (" 4 ",), ("null",), ("",), (None,), ("1,,2",), ("2, 2",), ("3, x",)]
    df = spark.createDataFrame(rows, "t STRING")
    got = [r[0] for r in df.select(id_list("t")).collect()]
    assert got == [[2, 6], [2, 6], [4], [], [], [], [1, 2], [2, 2], [3]]


def test_leading_numbers(spark):
    df = spark.createDataFrame([("12.4km",), ("12.4 km",), ("12",), ("20km",), ("abc",), ("120 mins",),
                                ("32minute",)], "t STRING")
    got = df.select(leading_decimal("t"), leading_integer("t")).collect()
    assert [r[0] for r in got] == [12.4, 12.4, 12.0, 20.0, None, 120.0, 32.0]
    assert [r[1] for r in got] == [12, 12, 12, 20, None, 120, 32]


def test_scale_settings_size_partitions_from_input():
    from tallyspark.session import scale_settings
    small = scale_settings(10 * 2**20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * 2**40)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert scale_settings(50 * 2**30)["spark.sql.shuffle.partitions"] == "200"
    assert scale_settings(500 * 2**30)["spark.sql.shuffle.partitions"] == "2000"
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)
