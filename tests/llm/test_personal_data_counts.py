"""Counts and spans of personal data in a whole table against plain patterns."""

from __future__ import annotations

import hashlib
import os
import re

from ledgerlens.llm import disclosure
from ledgerlens.llm.text import documents


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str) -> list[tuple[int, int, str, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, name, m.end()) for k, (name, p, fits) in enumerate(kinds) for m in re.finditer(p, text) if fits(m))


def test_counts_equal_plain_patterns(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in documents(spark, tables).collect()}
    kinds = set()
    for row in disclosure.document_personal_data(spark, tables).collect():
        found = expected(texts[row.doc_id])
        names = [name for _, _, name, _ in found]
        kinds |= set(names)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [names.count(k) for k in ("email", "ip", "card", "phone")]
        spans = ",".join(f"{name}:{start}:{end}" for start, _, name, end in found)
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert len(kinds) == 4


def test_phones_need_no_joined_digits():
    for text in ("+1--2--3--4--5--6--7--8--9--0", "+1(2)3(4)5(6)7(8)9(0)1"):
        assert disclosure.personal_spans(text) == [(0, disclosure.KINDS.index("phone"), len(text))]


def test_texts_do_not_travel_to_the_terms(spark):
    docs = spark.createDataFrame([(1, "Write to ann@example.org")], "doc_id long, text string")  # made up
    join = disclosure.with_spans(docs).select("doc_id", "spans")._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().head()
    columns = {c.split("#")[0] for c in join.output().mkString(",").split(",")}
    assert "_found" in columns and "text" not in columns
