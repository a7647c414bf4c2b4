import random

import pytest
from pyspark.sql import functions as F

from netreach.operators.labels import last_matching
from netreach.plans import availability, ipgeo

RULES = "place int, substring string, label string"


@pytest.mark.parametrize("most_chars", [10**9, 0], ids=["automaton", "join"])
def test_the_last_of_many_rules_wins(spark, most_chars):
    draw = random.Random(7)
    word = lambda n: "".join(draw.choices("abcÉ🙂", k=n))
    rules = [(i, word(draw.randint(1, 9)), None if i % 100 == 0 else f"brand {i}") for i in range(5000)]
    rules += [(5000, rules[4000][1], "again"), (5001, None, "none"), (5002, "no such thing", "unused")]
    names = [word(draw.randint(1, 12)) for _ in range(500)] + ["", None, "zz", rules[4000][1], rules[4000][1], "ab" * 3000]
    found = last_matching(spark.createDataFrame([(n,) for n in names], "name string").repartition(3), "name",
                          spark.createDataFrame(rules, RULES).repartition(3), ["place"], most_chars)
    expected = {name: next((label for _, part, label in reversed(rules) if name is not None and part is not None and part in name), None)
                for name in names}
    rows = found.collect()
    assert len(rows) == len(expected)
    assert {r.name: r.label for r in rows} == expected


@pytest.mark.parametrize("most_chars", [10**9, 0], ids=["automaton", "join"])
def test_an_empty_substring_fits_every_name(spark, most_chars):
    names = spark.createDataFrame([("x",), ("yx",), (None,)], "name string")
    rules = spark.createDataFrame([(0, "yx", "before"), (1, "", "any"), (2, "y", "after")], RULES)
    find = lambda rules: {r.name: r.label for r in last_matching(names, "name", rules, ["place"], most_chars).collect()}
    assert find(rules) == {"x": "any", "yx": "after", None: None}
    assert find(rules.limit(0)) == {"x": None, "yx": None, None: None}


def test_agrees_with_the_chain_of_rules_for_registry_names(spark, data_dir):
    blocks = spark.read.parquet(f"{data_dir}/sf0.01/netblocks.parquet")
    rules = spark.createDataFrame([(i, *rule) for i, rule in enumerate(ipgeo.BRAND_RULES)], RULES)
    found = last_matching(blocks, "organization", rules, ["place"])
    chain = ipgeo.brand_of(F.col("organization"), F.lit(None))
    assert found.where(~chain.eqNullSafe(F.col("label"))).count() == 0
    assert found.where(F.col("label").isNotNull()).count() > 5


def test_footprints(spark):
    rows = [(170310101001000, 1, " Oakline Net"), (170310101001001, 1, "Net Oakline"), (170310102001000, 2, "Oak Co"),
            (170310102001000, 2, "Oak Co "), (170310102001000, 2, "Oak Co"), (170310102001000, 3, None), (170310102001000, 3, "  "),
            (170310102001000, 4, "Elm")]
    clean = spark.createDataFrame(rows, "geoid long, provider long, dba string")
    rules = spark.createDataFrame([(0, "Oak", "Oak"), (1, "Oakline", "Oakline")], RULES)
    found = availability.brand_footprints_of(clean, rules, ["place"]).collect()
    assert sorted(map(tuple, found)) == [("Oak", 1, 1, 1, 1), ("Oakline", 2, 1, 2, 1)]
