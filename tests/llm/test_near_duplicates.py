"""SimHash groups, vector groups and component search against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm import near_vectors, simhash
from ledgerloom.llm.components import component_roots


def groups(nodes, linked):
    """The smallest node that each node reaches, by plain search."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_components_of_chains_stars_and_random_links(spark):
    pick = random.Random(3)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)]
    links += [(pick.randrange(200, 400), pick.randrange(200, 400)) for _ in range(150)] + [(5, 5), (None, 7)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "node long, root long")).collect()}
    pairs = {p for p in links if None not in p} | {p[::-1] for p in links if None not in p}
    label = groups({n for p in pairs for n in p}, lambda a, b: (a, b) in pairs)
    assert found == {n: root for n, root in label.items() if n != root}


def test_a_component_with_most_links_is_found_beside_small_ones(spark):
    star = spark.range(1, 4000).selectExpr("id AS node", "0L AS root")
    pairs = spark.range(5000, 9000, 2).selectExpr("id AS node", "id + 1 AS root")
    found = {r.node: r.root for r in component_roots(star.unionAll(pairs)).collect()}
    assert found == {n: 0 for n in range(1, 4000)} | {n + 1: n for n in range(5000, 9000, 2)}


def slow_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(pick.choices(words, k=120)) for _ in range(60)]
    texts += [t.replace(t.split()[9], "CHANGED", 1) for t in texts[:20]] + texts[:5] + ["", None, " \n", "one", "ONE two"]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    found = {r.doc_id: (r.print, r.component_id) for r in simhash.simhash_components(docs).collect()}
    prints = {k: slow_fingerprint(t) for k, t, _ in rows}
    label = groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {k: (p % 2**64, c) for k, (p, c) in found.items()} == {k: (prints[k], label[k]) for k in prints}
    kept = {r.doc_id for r in simhash.drop_near_copies(docs).collect()}
    assert kept == {k for k in label if label[k] == k}


def test_large_groups_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_GROUP_ROWS", 16)
    values = [(1 << a) | (1 << b) for a in range(20) for b in range(a)] + [0xFFFF << 40]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "print long"), 4)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert set(values) - set(roots) == {min(values), 0xFFFF << 40}


def vectors(rng, groups_=12, size=15, width=16):
    middles = rng.normal(size=(groups_, width))
    close = np.repeat(middles, size, axis=0) + rng.normal(scale=0.05, size=(groups_ * size, width))
    return np.concatenate([close, rng.normal(size=(100, width))]).tolist()


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "REGION_ROWS", 60)
    monkeypatch.setattr(near_vectors, "PART_ROWS", 50)
    rows = vectors(np.random.default_rng(1))
    rows += [rows[0]] * 4
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    units = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    label = groups(range(len(rows)), lambda a, b: near[a, b])
    expected = int(near.sum()) - len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.97 * expected
    assert all(found[k].n_links <= near[k].sum() - 1 for k in range(len(rows)))
    assert {k: found[k].component_id for k in range(len(rows))} == label
    assert all(found[k].kept and found[k].n_links == 0 for k in range(len(rows), len(rows) + len(odd)))


def found_links(spark, rows):
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    found = [r.n_links for r in near_vectors.near_duplicate_vectors(table).collect()]
    return sum(found) / (int((units @ units.T >= 0.9).sum()) - len(rows))


def test_separate_groups_of_many_near_copies_keep_their_links(spark):
    rng = np.random.default_rng(2)
    rows = np.repeat(rng.normal(size=(18, 64)), 100, axis=0) + rng.normal(scale=0.1, size=(1800, 64))
    assert found_links(spark, rows) == 1


def test_rare_links_are_found_across_many_regions(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "REGION_ROWS", 60)
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(6000, 64))
    rows = np.concatenate([rows, rows[:60] + rng.normal(scale=0.45, size=(60, 64))])
    assert found_links(spark, rows) >= 0.98


def test_an_empty_vector_table_gives_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>").withColumn("node", F.lit(1))
    assert near_vectors.near_duplicate_vectors(table).count() == 0
