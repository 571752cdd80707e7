"""Merkle manifests against trees built in memory."""

import hashlib
import zlib

import pytest

from trialframe.llm.merkle import folded, merkle_proofs, proof_digest, record_digest, tampering_report

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes, fanout=3):
    """The root of a list of digests, and for each of them the digests beside it, level by level."""
    beside, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in own[i]:
                    beside[leaf].append(([nodes[k] for k in run if k < i], [nodes[k] for k in run if k > i]))
        own = [[leaf for i in run for leaf in own[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], beside


def expected(rows, fanout=3):
    """By row: leaf, subroot, root, proof digest."""
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf_of(row[0], row[3], row[2], row[4], row[1])))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names]
    root, above = climb([subroot for subroot, _ in trees], fanout)
    out = []
    for name, (subroot, beside), upper in zip(names, trees, above):
        for (known, doc_id, leaf), steps in zip(sorted(groups[name]), beside):
            proof = digest(*(d for before, after in steps + upper for d in before + after))
            out.append((doc_id if known else None, leaf, subroot, root, proof))
    return sorted(out, key=str)


def some_rows(sizes):
    """Made-up documents: group i has sizes[i] rows, the first group is null; some fields are null too."""
    rows = []
    for group, size in enumerate(sizes):
        for i in range(size):
            n = len(rows) * 37 % 1009
            rows.append((n, None if n % 11 == 0 else f"line {n}\nü" + "\n" * (n % 3), None if n % 7 == 0 else "en",
                         None if group == 0 else f"s{'Zéa'[group % 3]}{group}", None if n % 5 == 0 else n))
    return rows


@pytest.mark.parametrize(("sizes", "fanout"), [([1], 3), ([0, 1], 3), ([2], 3), ([28, 1, 9, 10, 3], 3), ([1, 1, 1, 1, 1], 3), ([0, 90], 3), ([5, 17], 2)])
def test_proofs_match_trees_in_memory(spark, sizes, fanout):
    rows = some_rows(sizes)
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(5)
    leaves = docs.select("doc_id", "source", record_digest(*[docs[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("leaf"),
                         docs["text"].alias("root"))
    found = merkle_proofs(leaves, fanout=fanout)
    again = found.select("row.doc_id", "row.leaf", "subroot", "root", proof_digest(found["path"]), folded(found["row.leaf"], found["path"])).collect()
    assert sorted((tuple(r)[:5] for r in again), key=str) == expected(rows, fanout)
    assert all(r[5] == r[3] for r in again)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "en", "s", 1), (1, "a", "en", "s", 1), (1, "b", "en", "s", 1), (None, "a", None, None, None), (None, None, None, "s", None)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    leaves = docs.select("doc_id", "source", record_digest(*[docs[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("leaf"))
    found = merkle_proofs(leaves)
    result = found.select("row.doc_id", "row.leaf", "subroot", "root", proof_digest(found["path"])).collect()
    assert sorted(map(tuple, result), key=str) == expected(rows)


def test_lost_line_breaks_are_noticed(spark, scratch_dir):
    rows = some_rows([4, 30, 7])
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{scratch_dir}/documents.parquet")
    result = {r.doc_id: r for r in tampering_report(spark, scratch_dir).collect()}
    assert len(result) == len(rows)
    for doc_id, text, *_ in rows:
        changed = zlib.crc32(str(doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert result[doc_id].verified is not changed
        assert (result[doc_id].folded_root == result[doc_id].root) is not changed


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{scratch_dir}/documents.parquet")
    assert tampering_report(spark, scratch_dir).collect() == []
