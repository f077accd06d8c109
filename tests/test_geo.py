import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.geo import great_circle_miles, in_box

CASES = [
    ((40.730468, -73.997701), (40.758996, -73.978679), 2.2108),
    ((0, 0), (0, 1), 69.1703),
    ((0, 179.5), (0, -179.5), 69.1703),
    ((0, 0), (90, 0), 6225.3291),
    ((0, 0), (0, 180), 12450.6582),
    ((40.27, 0), (40.27, 0), 0.0),
]


def test_known_distances(spark):
    rows = [tuple(float(v) for v in (*a, *b)) for a, b, _ in CASES]
    df = spark.createDataFrame(rows, "la1 double, lo1 double, la2 double, lo2 double")
    got = [r["m"] for r in df.select(great_circle_miles("la1", "lo1", "la2", "lo2").alias("m")).collect()]
    for value, (_, _, expected) in zip(got, CASES):
        assert abs(value - expected) < 1e-3


def test_null_point_gives_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "la1 double, lo1 double, la2 double, lo2 double")
    assert df.select(great_circle_miles("la1", "lo1", "la2", "lo2").alias("m")).first()["m"] is None


coord = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(coord, coord), min_size=20, max_size=40))
def test_symmetric_bounded_never_nan(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs] + [(a[0], a[1], a[0], a[1]) for a, _ in pairs]
    df = spark.createDataFrame(rows, "la1 double, lo1 double, la2 double, lo2 double")
    out = df.select(great_circle_miles("la1", "lo1", "la2", "lo2").alias("ab"),
                    great_circle_miles("la2", "lo2", "la1", "lo1").alias("ba")).collect()
    for r in out:
        assert not math.isnan(r["ab"]) and 0.0 <= r["ab"] <= 12450.66
        assert abs(r["ab"] - r["ba"]) < 1e-6


def test_box_bounds_inclusive_and_null_fails(spark):
    df = spark.createDataFrame([(40.0, -74.0), (41.5235, -72.6406), (None, None), (42.0, -74.0)],
                               "lat double, lon double")
    got = [r["b"] for r in df.select(in_box("lat", "lon", -75.1914, 39.7088, -72.6406, 41.5235).alias("b")).collect()]
    assert got == [True, True, False, False]
