import random

import xxhash

from netreach.llm import simhash
from netreach.llm.components import components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes) > 0)


def classes(links, nodes):
    """The least member of each node's class, by a plain search."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    least = {}
    for n in sorted(nodes):
        todo = [n] if n not in least else []
        while todo:
            x = todo.pop()
            if x not in least:
                least[x] = n
                todo += near[x]
    return least


def test_fingerprints(texts):
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_long_texts_are_hashed_across_blocks(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(5000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "blocks", lambda t: [t[i:i + 7 * 40] for i in range(0, len(t), 280)])
    cut = [text[i:i + 280] for i in range(0, len(text), 280)]
    if all(c[-1] == " " or c[0] == " " for c in cut):
        assert simhash.fingerprint(text) == whole
    monkeypatch.setattr(simhash, "blocks", lambda t: (w + " " for w in t.split()))
    assert simhash.fingerprint(text) == whole


def prints(seed, centres=12, around=40):
    """Fingerprints in dense and thin groups, some pairs exactly three or four bits apart."""
    rng = random.Random(seed)
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(around):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                value ^= 1 << bit
            out.add(value)
    return [x - (1 << 64) if x >> 63 else x for x in out]


def test_links_connect_as_all_pairs_do_with_and_without_crowds(spark):
    values = prints(1)
    pairs = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    expected = classes(pairs, values)
    for crowd in (20_000, 35, 3):
        links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long").repartition(3), crowd)
        assert classes([tuple(r) for r in links.collect()], values) == expected


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (5, 5), (300, 301), (301, 300)]
    rng.shuffle(links)
    nodes = {x for a, b in links if a != b for x in (a, b)}
    found = components(spark.createDataFrame(links + [(7, None)], "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == classes([x for x in links if x[0] != x[1]], nodes)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_and_what_is_kept(spark, docs_of):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base, "a"), (4, base + " end", "a"), (4, base + " end", "a"), (7, "something else entirely here", "b"),
            (None, base, "c"), (2, None, "d"), (3, "", "d"), (None, " ", "d")]
    docs = docs_of(rows)
    groups = sorted(((r.id, r.component) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert groups == sorted([(9, 4), (4, 4), (4, 4), (7, 7), (None, 4), (2, 2), (3, 2), (None, 2)], key=str)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 7]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_columns_with_the_names_the_operator_uses(docs_of):
    docs = docs_of(["one two three four", "five six"]).selectExpr("*", "'x' AS key", "1 AS print", "2 AS id", "3 AS doc")
    assert sorted(map(str, simhash.keep_one(docs).collect())) == sorted(map(str, docs.collect()))
