"""The manifest against a tree built row by row, on small made-up tables."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest

from churnwise.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Top of a tree, and per leaf its siblings before and after it on each level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, place):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            proof.append((run[:at % 16], run[at % 16 + 1:]))
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        place = [at // 16 for at in place]
    return nodes[0], proofs


def expected(rows):
    key = lambda r: (r[1] is not None, (r[1] or "").encode())
    leaf = lambda r: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r])
    trees = [sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in group)) for _, group in groupby(sorted(rows, key=key), key)]
    tops = [climb([r[2] for r in tree]) for tree in trees]
    root, upper = climb([top for top, _ in tops])
    return sorted((r[2], top, root, digest(*[d for left, right in proof + above for d in left + right]))
                  for tree, (top, proofs), above in zip(trees, tops, upper) for r, proof in zip(tree, proofs))


@pytest.mark.parametrize("sources", [1, 3, 20])
def test_manifest_equals_a_tree_built_by_hand(spark, sources):
    rows = [(i * 7 % 601, f"s{i % sources if i % 3 else 0}", "en", i, f"text É {i}") for i in range(600)]
    rows += [(700, None, None, None, None), (701, None, "", 0, ""), (702, "", "en", 1, "x"), (703, "alone", "en", 1, "x"),
             (704, "s0", "en", 1, "x" * 50_000), (704, "s0", "en", 2, "y"), (704, "s0", "en", 2, "y"), (None, "s0", "en", 2, "y")]
    docs = spark.createDataFrame([(*r, "more", 1) for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, child0 string, tree int")
    found = merkle.dataset_manifest(docs).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    assert all(r.verified for r in found)


def test_changed_rows_no_longer_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, "Text", "text" if i % 4 == 0 else "Text") for i in range(40)],
                                 "doc_id long, source string, lang string, n_chars long, text string, arrived string")
    found = merkle.dataset_manifest(docs, received={"text": "arrived"}).collect()
    assert {r.doc_id for r in found if not r.verified} == set(range(0, 40, 4))
    assert len({r.root for r in found}) == 1


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    row = merkle.dataset_manifest(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert merkle.dataset_manifest(docs.limit(0)).count() == 0
