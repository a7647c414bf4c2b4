"""Brand statistics of the attributed pings against plain SQL over the same rows.

The attributed rows come from the checked attribution job and are registered
in DuckDB as ``attributed_pings`` (the normalised rows as ``pings``); each statement in ``netreach.plans.ipgeo``
states what its job returns.
"""

import os

import duckdb
import pytest

from netreach.plans import ipgeo
from tests.compare import assert_same_rows, duck_rows, spark_rows

JOBS = {
    "geolocation_error": (ipgeo.geolocation_error, ipgeo.GEOLOCATION_ERROR_SQL),
    "subnet_error_by_tract": (ipgeo.subnet_error_by_tract, ipgeo.SUBNET_ERROR_BY_TRACT_SQL),
    "error_cdf": (ipgeo.error_cdf, ipgeo.ERROR_CDF_SQL),
    "subnet_occupancy": (ipgeo.subnet_occupancy, ipgeo.SUBNET_OCCUPANCY_SQL),
    "active_subnet_rows": (ipgeo.active_subnet_rows, ipgeo.ACTIVE_SUBNET_ROWS_SQL),
    "daily_brand_share": (ipgeo.daily_brand_share, ipgeo.DAILY_BRAND_SHARE_SQL),
    "error_hotspots": (ipgeo.error_hotspots, ipgeo.ERROR_HOTSPOTS_SQL),
    "address_shares": (ipgeo.address_shares, ipgeo.ADDRESS_SHARES_SQL),
    "subnet_activity": (ipgeo.subnet_activity, ipgeo.SUBNET_ACTIVITY_SQL),
}


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.fixture(scope="module")
def attributed(spark):
    cache = {}

    def get(folder):
        if folder not in cache:
            con = duckdb.connect()
            # the attributed rows, with the vendor coordinates carried along
            frame = ipgeo.attributed(spark, folder, extra=["mm_lat", "mm_lon"]).toPandas()
            con.register("attributed_pings", frame)
            con.execute(f"CREATE VIEW tracts AS SELECT * FROM '{folder}/tracts.parquet'")
            con.register("pings", ipgeo.load_pings(spark, folder).toPandas())
            cache[folder] = con
        return cache[folder]

    return get


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_statistic_matches_statement(spark, attributed, name, folder):
    job, sql = JOBS[name]
    want_cols, want = duck_rows(attributed(folder), sql)
    got_cols, got = spark_rows(job(spark, folder))
    assert_same_rows(got_cols, got, want_cols, want)
