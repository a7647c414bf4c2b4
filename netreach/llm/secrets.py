"""Find credentials in documents and tell copied examples from live ones.

A pattern alone can't tell the key of a tutorial, which thousands of documents
repeat, from a key that somebody leaked. The scan counts for every candidate
value in how many repositories, and by how many owners, it occurs in the whole
corpus. A value that many owners share is an example; a random-looking value of
one owner is taken to be live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netreach.llm.text import row_key
from netreach.session import join_groups, save_table

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "bare")

ASSIGN = re.compile(
    r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
    r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
BARE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

SHORTEST_ASSIGNED = 12
BARE_BITS = 3.5

CANDIDATES = "array<struct<start:int,end:int,kind:int,value:string>>"


def looks_random(value: str, bits: float = BARE_BITS) -> bool:
    """Whether letters and digits mix and the characters carry ``bits`` bits each."""
    if value.isalpha() or not any(map(str.isalpha, value)) or not any(map(str.isdigit, value)):
        return False
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) >= bits


def candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, digest of the value) of every candidate, in order.

    Positions count code points; the end is exclusive. The span of an assignment
    runs from its name to the end of its value. ``bare`` candidates are
    random-looking strings outside all other spans.
    """
    text = text or ""
    found = [(m.start(), m.end(), 0, m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_ASSIGNED]
    found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for start, end, _, _ in found)
    at = 0
    for m in BARE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if not (at < len(taken) and taken[at][0] < m.end()) and looks_random(m[0]):
            found.append((m.start(), m.end(), 3, m[0]))
    return sorted((start, end, kind, hashlib.sha256(value.encode()).hexdigest()[:32])
                  for start, end, kind, value in found)


def _candidates(text: Column) -> Column:
    @F.pandas_udf(CANDIDATES)
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("start", "end", "kind", "value"), c)) for c in candidates(text)])
    return of(text)


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text",
         keep: tuple[str, ...] = ("doc_id",), example_owners: int = 3) -> DataFrame:
    """The secrets of every row of ``docs``: the columns ``keep`` and ``secrets``.

    ``secrets`` is an array, in order of position, of start, end, kind (a word of
    KINDS), repositories and owners (how many in the corpus hold the value) and
    live. A value counts as an example, not live, once ``example_owners`` owners
    have it. ``bare`` strings, which no name or form marks as secrets, are only
    reported if they are live.

    A null or empty text has no secrets. A null owner or repository counts as one
    more owner or repository. Repeated rows each give a row. An empty table gives
    an empty result.
    """
    # The texts are searched once. Rows get a number in the saved table, which
    # tells repeated rows apart and is stable, as it is read back from files.
    found = save_table(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
        F.coalesce(F.col(f"`{repository}`").cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit("")).alias("owner"),
        _candidates(F.col(f"`{text}`")).alias("found"),
        F.monotonically_increasing_id().alias("row")), "secret-candidates")
    spans = found.select("row", "repository", "owner", F.explode("found").alias("span"))
    # Two steps, so that a value which a third of all documents repeat is first
    # counted by owner and repository.
    use = (spans.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1).alias("one"))
           .groupBy("value", "owner").agg(F.count("one").alias("repositories"))
           .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")))
    kinds = F.array(*map(F.lit, KINDS))
    judged = (join_groups(spans.select("row", "span", F.col("span.value").alias("value")), use, ["value"])
              .withColumn("live", F.col("owners") < example_owners)
              .where((F.col("span.kind") < KINDS.index("bare")) | F.col("live"))
              .groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("span.start").alias("start"), F.col("span.kind").alias("order"),
                  F.col("span.end").alias("end"), F.get(kinds, F.col("span.kind")).alias("kind"),
                  "repositories", "owners", "live"))).alias("secrets")))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return found.select("row", "kept").join(judged, "row", "left").select(
        "kept.*", F.coalesce("secrets", none).alias("secrets"))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text",
           length: str = "n_chars", example_owners: int = 3) -> DataFrame:
    """``docs`` with each live secret replaced by ``[secret]``.

    Examples that many owners share stay readable, for they are part of what
    documentation teaches. The columns stay as they are, apart from the text and,
    where there is one, the column ``length`` of its code points. Null texts stay
    null. Every row is kept, repeated rows too.
    """
    key = row_key(F.col(f"`{repository}`"), F.col(f"`{text}`")).alias("key")
    marked = docs.select(key, F.col(f"`{repository}`").alias("id"), F.col(f"`{owner}`").alias("owner"),
                         F.col(f"`{text}`").alias("text"))
    live = (scan(marked, "id", "owner", "text", ("key",), example_owners)
            .select("key", F.filter("secrets", lambda s: s["live"]).alias("secrets"))
            .where(F.size("secrets") > 0).dropDuplicates(["key"]))
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key).join(live, "key", "left")
    whole = F.col("doc")[text]
    # The text between the spans, each span but the first starting where the one
    # before ended; spans may overlap.
    cut = F.aggregate(
        F.col("secrets"), F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda so_far, s: F.when(s["end"] <= so_far["at"], so_far).otherwise(F.struct(
            F.when(s["start"] < so_far["at"], so_far["done"]).otherwise(
                F.concat(so_far["done"], F.substring(whole, so_far["at"] + 1, s["start"] - so_far["at"]),
                         F.lit("[secret]"))).alias("done"), s["end"].alias("at"))),
        lambda end: F.concat(end["done"], F.substring(whole, end["at"] + 1, F.length(whole))))
    clean = F.when(F.col("secrets").isNull(), whole).otherwise(cut)
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c not in (text, length)]
    out = joined.select(*columns, clean.alias(text),
                        *([F.length(clean).cast(docs.schema[length].dataType).alias(length)]
                          if length in docs.columns else []))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
