"""IPv4 and IPv6 address text, parsed in Arrow batches.

``address_info`` is a vectorised (pandas) UDF that turns address text into
``struct<version, ip, subnet, bits>``: the IP version, the canonical text
(dotted decimal; RFC 5952 compressed lower-case IPv6, IPv4-mapped addresses as
``::ffff:a.b.c.d``), the network at a prefix length without its suffix, and
the address as a fixed-width string of bits, used as an equi-join key for
prefix matching. Text that does not parse gives NULL in every field.

Parsing runs in Python once per distinct text within each Arrow batch; all
joins and aggregation over the results stay in the JVM. The functions are marked
as nondeterministic: Spark would otherwise move filters on their results below
them and parse every row once more for each filter, in a Python process of its own.
"""

from __future__ import annotations

import ipaddress
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS_SCHEMA = "version int, ip string, subnet string, bits string"


def _canonical(addr: ipaddress.IPv4Address | ipaddress.IPv6Address) -> str:
    if addr.version == 6 and addr.ipv4_mapped is not None:
        return f"::ffff:{addr.ipv4_mapped}"
    return addr.compressed


def parse_address(text: str | None, v4_bits: int = 24, v6_bits: int = 48):
    """(version, canonical ip, network text, bit string) of address text, or Nones.

    IPv4 must be four decimal octets 0-255 without leading zeros; IPv6 any of the
    RFC 4291 text forms in any case. Surrounding spaces are ignored.
    """
    if text is None:
        return (None, None, None, None)
    t = text.strip()
    if "%" in t:  # a zone id names an interface of one machine and is no part of the address
        return (None, None, None, None)
    try:
        addr = ipaddress.ip_address(t)
    except ValueError:
        return (None, None, None, None)
    width = 32 if addr.version == 4 else 128
    host_bits = width - (v4_bits if addr.version == 4 else v6_bits)
    net = type(addr)(int(addr) >> host_bits << host_bits)
    return (addr.version, _canonical(addr), _canonical(net), format(int(addr), f"0{width}b"))


def parse_network(text: str | None):
    """(version, prefix length, prefix bits) of 'address/length' text, host bits ignored."""
    if text is None or "/" not in text:
        return (None, None, None)
    try:
        net = ipaddress.ip_network(text.strip(), strict=False)
    except ValueError:
        return (None, None, None)
    width = net.max_prefixlen
    bits = format(int(net.network_address), f"0{width}b")[: net.prefixlen]
    return (net.version, net.prefixlen, bits)


def address_info(text: str | Column, v4_bits: int = 24, v6_bits: int = 48) -> Column:
    """struct<version, ip, subnet, bits> of an address text column."""

    @F.pandas_udf(ADDRESS_SCHEMA)
    def _info(s: pd.Series) -> pd.DataFrame:
        seen: dict = {}
        rows = []
        for v in s:
            key = v if isinstance(v, str) else None
            if key not in seen:
                seen[key] = parse_address(key, v4_bits, v6_bits)
            rows.append(seen[key])
        return pd.DataFrame(rows, columns=["version", "ip", "subnet", "bits"]).astype(
            {"version": "Int32"})

    return _info.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def network_info(text: str | Column) -> Column:
    """struct<version, length, prefix> of a 'address/length' column (prefix as bits)."""

    @F.pandas_udf("version int, length int, prefix string")
    def _net(s: pd.Series) -> pd.DataFrame:
        rows = [parse_network(v if isinstance(v, str) else None) for v in s]
        return pd.DataFrame(rows, columns=["version", "length", "prefix"]).astype(
            {"version": "Int32", "length": "Int32"})

    return _net.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def normalize_addresses(df: DataFrame, text: str, ip: str = "ip", version: str = "version",
                        subnet: str | None = "subnet", v4_bits: int = 24, v6_bits: int = 48,
                        keep_invalid: bool = False, bits: str | None = None) -> DataFrame:
    """Add canonical ``ip``, ``version`` and ``subnet`` (and optionally the bit string)."""
    out = df.withColumn("_addr", address_info(text, v4_bits, v6_bits))
    if not keep_invalid:
        out = out.where(F.col("_addr.version").isNotNull())
    out = out.withColumn(ip, F.col("_addr.ip")).withColumn(version, F.col("_addr.version"))
    if subnet:
        out = out.withColumn(subnet, F.col("_addr.subnet"))
    if bits:
        out = out.withColumn(bits, F.col("_addr.bits"))
    return out.drop("_addr")


# Private and unique-local ranges, as leading bits of the address bit string:
# 10.0.0.0/8, 172.16.0.0/12 (IPv4) and fc00::/7 (IPv6).
PRIVATE_PREFIXES = {4: ("00001010", "101011000001"), 6: ("1111110",)}


def is_private_bits(bits: Column, version: Column) -> Column:
    v4 = F.lit(False)
    for pre in PRIVATE_PREFIXES[4]:
        v4 = v4 | bits.startswith(pre)
    v6 = F.lit(False)
    for pre in PRIVATE_PREFIXES[6]:
        v6 = v6 | bits.startswith(pre)
    return F.coalesce(F.when(version == 4, v4).when(version == 6, v6), F.lit(False))
