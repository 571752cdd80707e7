"""Fingerprints, links and groups against a brute-force comparison of all pairs."""

import random

import pytest
import xxhash

from trialframe.llm import components, simhash


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_groups_equal_all_pairs(documents):
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    texts = [None, "", " ", "one", "One two", "a b c", "a b c d", "a\tB  C"]
    for _ in range(25):
        edited = list(base)
        edited[rng.randrange(300)] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [" ".join(base)] * 3 + [" ".join(rng.choice(words) for _ in range(200)) for _ in range(10)]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    groups = brute_groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == groups


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("crowded", [1, 1000])
def test_links_join_everything_close(spark, max_bits, crowded):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centres for k in range(6) for _ in range(3)})
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), max_bits, crowded).collect()
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_bits
    assert all(near(r.a, r.b) for r in links)
    linked = {(r.a, r.b) for r in links}
    assert brute_groups(signed, lambda a, b: (a, b) in linked) == brute_groups(signed, near)


def test_one_document_of_each_group_stays(documents):
    docs = documents([(7, "a b c"), (5, "A B  C"), (6, "other words here"), (None, "x y z")])
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 5, 6]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_an_id_with_two_texts_loses_only_the_copy(documents):
    docs = documents([(1, "a b c"), (5, "a b c"), (5, "other words here"), (None, "A b c"), (None, "x y z")])
    left = sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(docs).collect())
    assert left == [(0, "x y z"), (1, "a b c"), (5, "other words here")]


def test_fingerprint_of_a_text_longer_than_a_stretch_of_hashes():
    rng = random.Random(8)
    text = " ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(70_000))
    assert simhash.fingerprint(text.encode()) == brute_fingerprint(text)


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_growing_table_passes_through_the_driver(spark, documents):
    prints = spark.createDataFrame([(i,) for i in range(40)], "print bigint")
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a bigint, b bigint")
    texts = documents(["a b c d", "a b c d", "e f g h"])
    for table in (simhash.near_links(prints), components._to_smallest(links, True), components._to_smallest(links, False),
                  simhash.near_duplicates(texts)):
        plan = executed(table)
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_dropped_rows_are_found_without_the_driver(documents):
    left = simhash.drop_near_duplicates(documents(["a b c d", "a b c d", "e f g h"]))
    plan = executed(left)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]
