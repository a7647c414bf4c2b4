"""Address jobs checked against a brute-force version built on Python's ``ipaddress``.

Every distinct address text of the pings and every registry block are checked:
canonical text, version and /24 or /48 network, then the longest-prefix block
of each subnet found by testing every block.
"""

import ipaddress
import json
import os

import pyarrow.parquet as pq
import pytest

from netreach.plans import ipgeo


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def parse(text):
    if text is None:
        return None
    s = text.strip()
    if "%" in s or "/" in s:
        return None
    try:
        return ipaddress.ip_address(s)
    except ValueError:
        return None


def subnet_of(ip):
    bits = 24 if ip.version == 4 else 48
    return str(ipaddress.ip_network(f"{ip}/{bits}", strict=False).network_address)


def expected_assignments(folder):
    texts = set(pq.read_table(f"{folder}/device_pings.parquet", columns=["ip_address"]).column(0).to_pylist())
    out = {}
    for t in texts - {None}:
        ip = parse(t)
        out[t] = (None, None, None) if ip is None else (str(ip), ip.version, subnet_of(ip))
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_assign_subnets_matches_ipaddress(spark, folder):
    got = {r.ip_address: (r.ip, r.version, r.subnet) for r in ipgeo.assign_subnets(spark, folder).collect()}
    want = expected_assignments(folder)
    assert set(got) == set(want)
    bad = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not bad, list(bad.items())[:5]


def expected_blocks(folder):
    rows = pq.read_table(f"{folder}/netblocks.parquet", columns=["block_id", "cidr", "organization"]).to_pylist()
    blocks = []
    for r in rows:
        try:
            net = ipaddress.ip_network(r["cidr"].strip(), strict=False)
        except (ValueError, AttributeError):
            continue
        blocks.append((net, r["block_id"], r["organization"]))
    return blocks


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_cidr_match_is_longest_prefix(spark, folder):
    blocks = expected_blocks(folder)
    subnets = {v[2] for v in expected_assignments(folder).values() if v[2] is not None}
    got = {r.subnet: (r.block_id, r.bits, r.organization) for r in ipgeo.cidr_match(spark, folder).collect()}
    assert set(got) == subnets
    for s in subnets:
        addr = ipaddress.ip_address(s)
        inside = [(b[0].prefixlen, -b[1], b) for b in blocks if b[0].version == addr.version and addr in b[0]]
        if not inside:
            assert got[s] == (None, None, None), s
            continue
        best = max(inside)[2]
        assert got[s] == (best[1], best[0].prefixlen, best[2]), s


def test_the_latest_registry_response_counts(spark):
    response = lambda cidr, name, at: (json.dumps({"network": {"cidr": cidr, "organization": {"name": name}}, "fetched_at": at}),)
    saved = [response("10.1.0.0/16", "Old", "2023-01-01T00:00:00Z"), response("10.1.0.0/16", "New", "2023-02-01T00:00:00Z"),
             response("10.2.0.0/16", "Undated", None), response("10.2.0.0/16", "Dated", "2020-01-01T00:00:00Z"),
             response("10.3.0.0/16", "B", None), response("10.3.0.0/16", "A", None),
             response('["10.4.0.0/16", "10.5.0.0/16"]', "Both", None), response(None, "None", None), ("junk",)]
    for rows in (saved, saved[::-1]):
        found = ipgeo.response_blocks(spark.createDataFrame(rows, "body string").repartition(3)).collect()
        assert {r.cidr: r.organization for r in found} == {
            "10.1.0.0/16": "New", "10.2.0.0/16": "Dated", "10.3.0.0/16": "A", "10.4.0.0/16": "Both", "10.5.0.0/16": "Both"}
