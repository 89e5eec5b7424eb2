"""Removal of repeated passages against a plain scan of all windows, on made-up texts."""

import random

import pytest

from ledgerflow.llm import repeats, words

TABLE = "doc_id bigint, text string, first string"


def plain(rows, window):
    """Words kept of each row, judged window by window in order of document and place."""
    seen, out = {}, []
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        found = (text or "").split(" ") if (text or "").strip() else []
        for p in range(len(found) - window + 1):
            seen.setdefault(tuple(found[p:p + window]), (i, p))
    for i, text in rows:
        found = (text or "").split()
        stay = [True] * len(found)
        for p in range(len(found) - window + 1):
            if i is not None and seen[tuple(found[p:p + window])] != (i, p):
                stay[p:p + window] = [False] * window
        out.append((i, len(found), stay.count(False), " ".join(w for w, s in zip(found, stay) if s)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abé한") for _ in range(2))
    passages = [[word() for _ in range(rnd.randrange(5, 60))] for _ in range(12)]
    rows = [(None, " ".join(passages[0] * 2)), (1, None), (2, ""), (3, "one"), (4, "x " * 90 + "x"), (5, "A a " * 20 + "A")]
    for i in range(80):
        parts = [rnd.choice(passages) if rnd.random() < 0.6 else [word() for _ in range(rnd.randrange(1, 30))] for _ in range(5)]
        rows.append((100 - i, " ".join(w for part in parts for w in part)))
    rows += [(200 + i, " ".join(passages[1] + passages[2])) for i in range(40)]
    rows.append((300, " ".join(word() for _ in range(5000)) + " " + " ".join(passages[3])))
    return rows


@pytest.mark.parametrize("window, chunk", [(20, 1 << 20), (20, 300), (3, 1 << 20), (7, 2000)])
def test_equals_a_plain_scan(spark, texts, monkeypatch, window, chunk):
    # Small chunks make buckets go on from one chunk to the next.
    reader = words.WordReader.read

    def small(self, column):
        for start in range(0, len(column), max(1, chunk // 100)):
            for part in reader(self, column.slice(start, max(1, chunk // 100))):
                part.first_row += start
                yield part

    monkeypatch.setattr(words.WordReader, "read", small)
    table = spark.createDataFrame([(*r, "x") for r in texts], TABLE).repartition(3)
    got = sorted(map(tuple, repeats.drop_repeats(table, window).collect()), key=str)
    assert got == plain(texts, window)


def test_equal_rows_keep_their_words_and_spaces_are_ignored(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text, ""), (1, text, ""), (2, text.replace(" ", "\n\t "), ""), (3, "a " + text, "")]
    got = sorted(map(tuple, repeats.drop_repeats(spark.createDataFrame(rows, TABLE)).collect()))
    assert got == [(1, 30, 0, text), (1, 30, 0, text), (2, 30, 30, ""), (3, 31, 30, "a")]
    assert repeats.drop_repeats(spark.createDataFrame([], TABLE)).count() == 0
