"""Document fingerprints by winnowing, in built-in functions alone.

A text is read as short tokens: words, cut after four characters, and single
characters of scripts that put no spaces between words. Every run of ``GRAM``
tokens is hashed, and of every ``WINDOW`` successive hashes the smallest is
kept, the rightmost if several are equal. Any passage of GRAM + WINDOW - 1 tokens
that two texts share therefore leaves at least one hash in both fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 4

_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
TOKEN = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,4}}"

# A hash and its position share one long: 36 bits of hash above 27 bits that
# count down, so that the smallest long is the smallest hash furthest right.
_POSITION_BITS = 27
_LAST = (1 << _POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every run of ``length`` successive values; fewer values are one run.

    Runs are put together from two shorter ones, so that each value is read a few
    times however long the runs are. The two may overlap.
    """
    done = 1
    while done < length:
        step = min(done, length - done)
        values = _let(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), combine))
        done += step
    return _let(values, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - (length - 1), F.lit(1))))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """array<struct<position:int,hash:bigint>> of the kept hashes, by position.

    Positions count tokens from 0. Case is ignored. Each token is hashed once, and the
    hash of a gram rolls on from those of its parts. A text of fewer tokens than a
    gram has one hash, that of all its tokens; null, empty and blank texts have
    none. Equal texts have equal fingerprints. A text of more than 134 million tokens
    is an error.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    grams = _runs(F.transform(tokens, lambda t: F.xxhash64(t)), gram, lambda a, b: F.xxhash64(a, b))
    placed = F.transform(grams, lambda h, i: F.shiftleft(
        F.shiftrightunsigned(h, _POSITION_BITS + 1), _POSITION_BITS).bitwiseOR(F.lit(_LAST) - i))
    placed = _let(placed, lambda p: F.when(F.size(p) > _LAST, F.raise_error(F.lit("text has too many tokens"))).otherwise(p))
    kept = F.array_distinct(_runs(placed, window, lambda a, b: F.least(a, b)))
    return F.transform(kept, lambda x: F.struct(
        (F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST))).cast("int").alias("position"),
        F.shiftright(x, _POSITION_BITS).alias("hash")))


def hashes(prints: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(prints, lambda p: p["hash"]))


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared part of two sets of hashes over the sum of both sizes (0 to 1).

    Two empty sets are alike (1).
    """
    sizes = F.size(a) + F.size(b)
    return F.when(sizes == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / sizes)


def as_text(hashes: Column) -> Column:
    """The hashes in hexadecimal digits, nine each, one after another."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 9, "0")), "")


def with_next(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row with the document after it in descending order of ids.

    Returns id, text, prints, next_text and next_prints, where prints is the text's
    fingerprint. After the last document comes the first again. Rows with a null id come last, and rows with equal ids are
    ordered by a hash of the text. A table of one row has that row next.

    The texts are shuffled once, to ranges of ids whose upper edges are ids of the
    table. The only row that a range needs from another, the one on the edge
    below it, is sent to both.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    # Only the edges reach the driver: one id for each shuffle partition.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)] + [1.0]
    edges = rows.agg(F.percentile_approx("id", shares, max(10_000, 20 * n))).first()[0]
    edges = sorted(set(edges or [0]))
    steps = [1 << i for i in reversed(range(len(edges).bit_length()))]
    ids = F.array(*map(F.lit, edges)) if len(edges) < 1000 else F.from_json(F.lit(str(edges)), "array<bigint>")

    # How many edges lie below the id, by binary search.
    below = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(ids, at + step - 1) < F.col("id"), at + step).otherwise(at))
    on_edge = F.get(ids, F.col("range")) == F.col("id")
    after = F.when(F.col("range") == len(edges) - 1, F.lit(0)).otherwise(F.col("range") + 1)
    dealt = rows.withColumn("range", below).select("id", "text", F.explode(F.when(on_edge, F.array(
        F.struct(F.lit(False).alias("guest"), F.col("range").alias("range")),
        F.struct(F.lit(True).alias("guest"), after.alias("range")))).otherwise(F.array(
            F.struct(F.lit(False).alias("guest"), F.col("range").alias("range"))))).alias("to"))
    # One range a partition: hashed range numbers would leave some partitions empty and others with several.
    dealt = (dealt.select("id", "text", "to.guest", "to.range").repartitionById(len(edges), F.col("range"))
             .withColumn("prints", fingerprint(F.col("text"))))
    order = Window.partitionBy("range").orderBy("guest", F.col("id").desc_nulls_last(), F.xxhash64("text"))
    return (dealt.withColumns({"next_text": F.lead("text").over(order), "next_prints": F.lead("prints").over(order)})
            .where(~F.col("guest")).select("id", "text", "prints", "next_text", "next_prints"))
