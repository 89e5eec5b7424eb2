"""The document manifest against trees built in memory, on made-up rows."""

from hashlib import sha256

import pytest

from ledgerflow.llm import merkle

ROWS = "doc_id bigint, source string, lang string, n_chars bigint, text string, received_text string, tree string"


def digest(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def steps(tree, i):
    for level in tree[:-1]:
        start = i // 8 * 8
        yield level[start:i], level[i + 1:start + 8]
        i //= 8


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 100, 513])
def test_positions_follow_completion_order(leaves):
    log, pending = [], {}
    for i in range(leaves):
        level, index = 0, i
        log.append((0, i))
        while merkle.nodes_at(level, leaves) > 1:
            pending[level] = pending.get(level, 0) + 1
            if pending[level] < 8 and index + 1 < merkle.nodes_at(level, leaves):
                break
            pending[level], level, index = 0, level + 1, index // 8
            log.append((level, index))
    assert [merkle.position(level, index, leaves) for level, index in log] == list(range(len(log)))


@pytest.mark.parametrize("builder_levels", [1, 4])
def test_audit_equals_plain_trees(spark, monkeypatch, builder_levels):
    monkeypatch.setattr(merkle, "BUILDER_LEVELS", builder_levels)
    sizes = {None: 1, "": 3, "de": 70, "en": 600, "é": 8, "=": 9}
    rows = [(1000 * k + i, None if i % 5 == 0 else "s", lang, i if i % 7 else None, None if i == 2 else f"T{i}é" * (i % 4),
             "changed" if i % 3 == 0 else None if i == 2 else f"T{i}é" * (i % 4), "x")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    got = {r.doc_id: r for r in merkle.audit_documents(spark.createDataFrame(rows, ROWS).repartition(5)).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = [r for r in rows if r[2] == lang]
        trees[lang] = (own, levels([digest(map(field, r[:5])) for r in own]))
    top = levels([tree[-1][0] for _, tree in trees.values()])
    assert len(got) == len(rows)
    for place, (own, tree) in enumerate(trees.values()):
        for i, r in enumerate(own):
            path = [*steps(tree, i), *steps(top, place)]
            folded = digest(map(field, (*r[:4], r[5])))
            for before, after in path:
                folded = digest([*before, folded, *after])
            siblings = digest(x for before, after in path for x in before + after)
            assert tuple(got[r[0]])[1:] == (tree[0][i], tree[-1][0], top[-1][0], siblings, folded, r[4] == r[5])


def test_odd_rows(spark):
    row = (1, "s", "en", 3, "abc", "abc", "x")
    got = merkle.audit_documents(spark.createDataFrame([row, row, (None, *row[1:5], None, "x"), (1, *row[1:4], "abd", "abd", "x")], ROWS)).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, False), (1, True), (1, True), (1, True)]
    assert merkle.audit_documents(spark.createDataFrame([], ROWS)).count() == 0
    one = merkle.audit_documents(spark.createDataFrame([row], ROWS)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest([])
