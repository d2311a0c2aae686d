"""The ready-made corpus queries on small tables made up here, against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from rainscape.llm import queries

DOCUMENTS = "text string, doc_id long, lang string, source string, line string, lost int"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def save_documents(spark, folder, texts):
    save(spark, folder, "documents", [(t, i, None, "x", "y", 1) for i, t in enumerate(texts)], DOCUMENTS)


def test_repeated_lines(spark, folder):
    shared = "Ä line that documents share"
    texts = [
        None, "", "short\nshort", f"{shared}\nown line of four\n{shared}", f" \t{shared.replace('A', 'a').upper().replace('Ä', 'Ä')}\r\nend\n",
        f"{shared}\n{shared}\n\nlast", "ninechars\nten chars!", "ninechars\nTEN CHARS! ", "äöüäöüäöü", "äöüäöüäöü", "äöüäöüäöüß", "äöüäöüäöüß",
        "long " * 50_000 + "\n" + shared, "\n" * 3000, "a line with odd space  ", "a line with odd space",
    ]
    save_documents(spark, folder, texts)
    fold = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[fold(line)].add(i)
    want = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < 10 or min(holders[fold(x)]) == i]
        want.append((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert [row[2] for row in want] == [0, 0, 0, 0, 1, 2, 0, 1, 0, 0, 0, 1, 1, 0, 0, 0]
    assert sorted(map(tuple, queries.repeated_lines(spark, folder).collect())) == want


def test_repeated_lines_of_odd_rows(spark):
    from rainscape.llm.repeated_lines import drop_repeated_lines

    line = "the same long line"
    rows = [(line, None), (line, 2), (line, 2), (line, 3), (line, 4), (line, None)]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    found = drop_repeated_lines(docs, min_docs=3).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.text) for r in found) == [
        (0, 0, line), (0, 0, line), (2, 0, line), (2, 0, line), (3, 1, ""), (4, 1, "")
    ]
    assert {r.n_dropped for r in drop_repeated_lines(docs, min_docs=4).collect()} == {0}
    assert drop_repeated_lines(docs.limit(0)).count() == 0
