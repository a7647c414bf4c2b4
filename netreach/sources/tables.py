"""Declared schemas of the study tables and a reader that applies them.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading with a
declared schema skips inference, fixes the types the jobs rely on and lets
Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_XY = "struct<x:double,y:double>"
_SIDE = "struct<bitrate:string,avg_loss:string,latency:string,frame_rate:string,resolution:string>"

SCHEMAS: dict[str, str] = {
    "tracts": (
        "geoid bigint, state int, county int, tract int, name string, place string, "
        "population bigint, households bigint, n_broadband bigint, n_computer bigint, "
        "adults_25 bigint, n_ba bigint, n_black bigint, n_hispanic bigint, children bigint, "
        f"children_no_internet bigint, median_income double, geom array<array<array<{_XY}>>>"
    ),
    "filings": (
        "block_code bigint, provider_id bigint, dba_name string, state_abbr string, tech_code int, "
        "consumer int, max_ad_down double, max_ad_up double, max_cir_down double, max_cir_up double"
    ),
    "units": "unit_id bigint, geog_type string, longitude double, latitude double",
    "httpget": (
        "unit_id bigint, dtime timestamp, target string, address string, fetch_time bigint, "
        "bytes_total bigint, bytes_sec bigint, warmup_time bigint, sequence int, threads int, "
        "successes smallint, failures smallint, location_id int"
    ),
    "datausage": (
        "unit_id bigint, dtime timestamp, cust_wired_tx_bytes bigint, cust_wired_rx_bytes bigint, "
        "cust_wifi_tx_bytes bigint, cust_wifi_rx_bytes bigint"
    ),
    "device_pings": (
        "identifier string, local_date_time string, classification string, ip_address string, "
        "duration bigint, bump_count bigint, lat double, lon double, x bigint, y bigint, geoid bigint, "
        "night boolean, out_of_home boolean, mm_lat double, mm_lon double, mm_acc double, "
        "ip2loc_lat double, ip2loc_lon double, mm_ip_dist double, gps_ip_dist double, gps_mm_dist double"
    ),
    "netblocks": (
        "block_id bigint, cidr string, bits int, organization string, dba string, fetched_at timestamp"
    ),
    "ap_sightings": (
        "mac string, ssid string, auth_mode string, first_seen timestamp, channel int, rssi int, "
        "lat double, lon double, altitude_m double, accuracy_m double, type string"
    ),
    "cps_people": (
        "hrhhid bigint, pulineno int, gestfips int, gtco int, gtcbsa int, gtmetsta int, prtage int, "
        "prpertyp int, perrp int, hrhtype int, puelgflg int, pesex int, ptdtrace int, peeduca int, "
        "hefaminc int, peinhome int, peinwork int, peinschl int, peincafe int, peintrav int, "
        "peinlico int, peinelho int, peinothr int, pelaptop int, pedesktp int, pemphone int, "
        "peemail int, petextim int, pesocial int, pevideo int, peconfer int, petelewk int, "
        "pefinanc int, peusesvc int, heinhome int, heinwork int, heinschl int, heincafe int, "
        "heintrav int, heinlico int, heinelho int, heinothr int, hemphone int, helaptop int, "
        "hedesktp int, hehomte1 int, hemobdat int, heprinoh int, pwsswgt double, pwprmwgt double, "
        "hwhhwgt double, hhwgt_rep array<double>"
    ),
    "ipums_people": (
        "serial bigint, pernum int, perwt double, hhwt double, statefip int, countyfip int, "
        "met2013 int, gq int, sex int, age int, hispan int, racblk int, racwht int, educ int, "
        "poverty int, hhincome bigint, inctot bigint, cinethh int, cihispeed int, cidatapln int, "
        "cilaptop int, cismrtphn int"
    ),
    "shaping_log": "ts bigint, rig string, duration double, dl double, ul double, latency double, loss double",
    "meeting_qos": (
        "meeting_id string, instance int, rig string, "
        f"user_qos array<struct<date_time:string,video_input:{_SIDE},video_output:{_SIDE}>>"
    ),
    "feature_files": "file_name string, content string",
    "wardrive_files": "file_name string, content string",
    "streets": f"street_id bigint, highway string, geom array<{_XY}>",
    "speed_tiles": (
        "tile_id bigint, quarter string, network string, avg_d_kbps bigint, avg_u_kbps bigint, "
        f"avg_lat_ms bigint, tests bigint, devices bigint, geom array<array<array<{_XY}>>>"
    ),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema, optionally a column subset."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df
