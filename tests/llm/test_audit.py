"""The filter audit against a count of every document in every order."""

import re
from itertools import permutations

import pytest

from ordgrove.llm.audit import audit_orders, failure_counts

LONG = " ".join(f"word{i}" for i in range(250))
# Made-up texts that fail different filters.
DOCS = [
    (5, LONG, "web"),
    (7, LONG, "web"),
    (9, LONG, None),
    (1, None, "web"),
    (2, "", "news"),
    (3, "SHORT one", "web"),
    (4, LONG + " 5 % $", "news"),
    (6, "so so " * 300, "web"),
    (8, "GOOD " + LONG.upper(), ""),
    (10, "SHORT one", "web"),
    (None, LONG, "web"),
    (11, "ÄÖ  x\t\ty\x0bz " + LONG, "news"),
]
LABELS = [(5, 1, 0), (7, 1, 1), (3, 0, 1), (4, 1, None), (10, None, 1), (99, 1, 1), (9, 1, 0), (9, 0, 0)]


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier,
    }


def by_hand():
    good, toxic = {d for d, q, _ in LABELS if q == 1}, {d for d, _, t in LABELS if t == 1}
    seen, parts = set(), {}
    for doc, text, part in sorted(DOCS, key=lambda d: (d[0] is None, d[0] or 0)):
        parts.setdefault(part or "", []).append((fails(text or "", seen), doc in good, doc in toxic))
        seen.add(text or "")
    rows = {}
    for part, docs in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, x in enumerate(order, 1):
                out = [d for d in left if d[0][x]]
                left = [d for d in left if not d[0][x]]
                shapley[x] += len(out)
                redundant = sum(d[0][x] for d in docs) - len(out)
                unique = sum(d[0][x] and sum(d[0].values()) == 1 for d in docs)
                rows[part, "".join(order), step] = [len(left), len(out), redundant, unique, sum(d[1] for d in out), sum(d[2] for d in out)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string, source string")
    return docs, spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")


def test_every_order_is_followed(tables):
    found = {tuple(r[:3]): list(r[3:]) for r in audit_orders(failure_counts(*tables)).collect()}
    assert found == by_hand()


def test_no_documents_give_no_rows(tables):
    docs, labels = tables
    assert audit_orders(failure_counts(docs.limit(0), labels)).count() == 0


def test_repeated_rows_and_other_columns(spark, tables):
    docs, labels = tables
    one = docs.where("doc_id = 5").selectExpr("*", "1 AS n", "2 AS failed", "3 AS quality", "4 AS part", "5 AS digest")
    counts = {r.failed: r.n for r in failure_counts(one.union(one), labels).where("n > 0").collect()}
    assert counts == {0: 1, 16: 1}
