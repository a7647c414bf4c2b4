"""Column functions: addresses, rounding, classes, projections and shape measures."""

import ipaddress
import math

import pytest
from pyspark.sql import functions as F

from netreach.functions import ip as ipf
from netreach.functions.columns import right_closed_class, round_half_even, utc_date, weighted_mean
from netreach.functions.geo import shape_measures, tm_forward, tm_inverse


ADDRESSES = ["192.0.2.77", " 10.3.7.9", "2001:DB8:0:5::1", "2001:db8:2d00:d:0:0:0:84", "::", "::1",
             "::ffff:1.2.3.4", "fe80:0:0:1:0:0:0:1", "1:0:0:2:0:0:0:3", "junk", "unknown", "256.1.1.1",
             "010.1.1.1", "1.2.3", "1::2::3", "", "2001:db8::/48", "abcd:ef01:2345:6789:abcd:ef01:2345:6789",
             "0:0:0:0:0:0:0:0", "2001:0db8:0000:0000:0001:0000:0000:0001"]


def expected_address(text):
    try:
        a = ipaddress.ip_address(text.strip())
    except ValueError:
        return (None, None, None)
    bits = 24 if a.version == 4 else 48
    net = ipaddress.ip_network(f"{a}/{bits}", strict=False).network_address

    def canon(x):
        return f"::ffff:{x.ipv4_mapped}" if x.version == 6 and x.ipv4_mapped else x.compressed

    return (canon(a), a.version, canon(net))


def test_address_normalisation_matches_ipaddress(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "ip_address string")
    out = ipf.normalize_addresses(df, "ip_address", keep_invalid=True).collect()
    got = {r.ip_address: (r.ip, r.version, r.subnet) for r in out}
    for a in ADDRESSES:
        assert got[a] == expected_address(a), a


def test_subnet_ignores_letter_case(spark):
    df = spark.createDataFrame([("2001:DB8:AB:5::1",), ("2001:db8:ab:5::1",)], "ip_address string")
    subnets = {r.subnet for r in ipf.normalize_addresses(df, "ip_address").collect()}
    assert subnets == {"2001:db8:ab::"}


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.0635,), (2.5,), (None,)], "v double")
    rows = df.select(round_half_even("v", 3).alias("r"), round_half_even("v", 0).alias("z")).collect()
    assert [r.r for r in rows] == [0.062, 0.064, 2.5, None]
    assert rows[2].z == 2.0


def test_right_closed_class_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (0.50001,), (25.0,), (25.1,), (1000.0,), (1000.1,)], "v double")
    assert [r.c for r in df.select(right_closed_class("v").alias("c")).collect()] == [1, 1, 2, 5, 6, 8, None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.sql("SELECT TIMESTAMP'2023-03-01 02:00:00 UTC' AS t")
        assert str(df.select(utc_date("t").alias("d")).first().d) == "2023-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weighted_mean_keeps_weight_of_missing_answer(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 1.0), (0, 2.0)], "x int, w double")
    r = df.agg(weighted_mean("x", "w").alias("m"), weighted_mean("x", "w", nulls="skip").alias("s")).first()
    assert r.m == pytest.approx(0.25)
    assert r.s == pytest.approx(1 / 3)


def test_projection_round_trip_and_origin(spark):
    df = spark.createDataFrame([(-88.0 - 20 / 60, 36 + 40 / 60), (-87.58, 41.80), (-89.1, 38.2)], "lon double, lat double")
    x, y = tm_forward("lon", "lat")
    p = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon2, lat2 = tm_inverse("x", "y")
    rows = p.select("lon", "lat", "x", "y", lon2.alias("lon2"), lat2.alias("lat2")).collect()
    assert rows[0].x == pytest.approx(300000.0, abs=1e-6) and rows[0].y == pytest.approx(0.0, abs=1e-6)
    assert rows[1].x == pytest.approx(362608, abs=2) and rows[1].y == pytest.approx(570163, abs=2)
    for r in rows:
        assert r.lon2 == pytest.approx(r.lon, abs=1e-9) and r.lat2 == pytest.approx(r.lat, abs=1e-9)


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def test_shape_measures_with_hole(spark):
    geom = [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]
    df = spark.createDataFrame([(geom,)], "geom array<array<array<struct<x:double,y:double>>>>")
    m = df.select(shape_measures("geom").alias("m")).first().m
    assert m.area == pytest.approx(15.0)
    assert m.cx == pytest.approx((16 * 2 - 1 * 1.5) / 15)
    assert (m.xmin, m.ymin, m.xmax, m.ymax) == (0, 0, 4, 4)
    assert math.isclose(m.cy, m.cx)


def test_addresses_are_parsed_once_where_invalid_ones_are_dropped(spark, capsys):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "ip_address string")
    ipf.normalize_addresses(df, "ip_address").where("version = 4").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_networks_are_parsed_once_where_invalid_ones_are_dropped(spark, capsys):
    df = spark.createDataFrame([("192.0.2.0/24",), ("junk",)], "cidr string")
    df.withColumn("n", ipf.network_info("cidr")).where("n.version is not null").select("n.length", "n.prefix").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_address_info_agrees_with_ipaddress_on_odd_text(spark):
    from netreach.functions.ip import address_info, parse_address

    texts = ["1.2.3.4", " 10.20.30.40 ", "\t192.0.2.77\n", "01.2.3.4", "256.1.1.1", "1.2.3", "1.2.3.4.5",
             "0.0.0.0", "255.255.255.255", "1.2.3.04", "1.2.3.4/24", "١.2.3.4", " 1.2.3.4",
             "::ffff:1.2.3.4", "2001:DB8:0:5::1", "2001:0db8:0000:0000:0000:0000:0000:0001", "fe80::1%eth0",
             "unknown", "", "  ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for bits in (24, 20):
        got = {r.t: (r.a.version, r.a.ip, r.a.subnet, r.a.bits)
               for r in df.select("t", address_info("t", v4_bits=bits).alias("a")).collect()}
        for t in texts:
            assert got[t] == parse_address(t, v4_bits=bits), (t, bits)
