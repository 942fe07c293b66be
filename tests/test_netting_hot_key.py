"""Netting on a key that holds most of the rows matches a brute-force
count of the earliest matching sales, whatever the number of hash slices.

The lines are made up for the test: one customer buys the same product in
the same quantity 400 times and cancels 37 of them, mixed with other keys,
re-delivered copies and guest returns."""

import random

import pytest

from ledgerlens.operators.cleaning import clean_lines, net_cancellations, quarantined_lines


def _lines():
    rnd = random.Random(7)
    rows = []
    lid = 0
    for _ in range(400):
        lid += rnd.randint(1, 3)
        rows.append((lid, f"{lid}", "HOT", "MUG", 6, "7.0"))
    for _ in range(37):
        lid += 1
        rows.append((lid, f"C{lid}", "HOT", "MUG", -6, "7"))
    for i in range(120):
        lid += 1
        cust = rnd.choice(["1", "2.0", None])
        qty = rnd.choice([1, 2])
        inv = f"C{lid}" if rnd.random() < 0.25 else f"{lid}"
        rows.append((lid, inv, f"P{i % 5}", "CUP", -qty if inv.startswith("C") else qty, cust))
    rows += rows[:10]
    rnd.shuffle(rows)
    return rows


def _brute(rows):
    def cust(c):
        return None if c is None else str(int(float(c)))

    cancels = {}
    for lid, inv, code, _, qty, c in rows:
        if inv.startswith("C") and c is not None:
            k = (cust(c), code, abs(qty))
            cancels[k] = cancels.get(k, 0) + 1
    kept = []
    seen = {}
    for r in sorted((r for r in rows if not r[1].startswith("C")), key=lambda r: r[0]):
        lid, inv, code, _, qty, c = r
        k = (cust(c), code, qty)
        seen[k] = seen.get(k, 0) + 1
        if c is None or seen[k] > cancels.get(k, 0):
            kept.append(lid)
    return sorted(kept)


@pytest.mark.parametrize("salts", [1, 4, 32])
def test_hot_key_netting(spark, salts):
    rows = _lines()
    df = spark.createDataFrame(
        rows, "line_id bigint, invoice string, stock_code string, description string, quantity int, customer_id string"
    )
    got = sorted(r.line_id for r in net_cancellations(df, salts).collect())
    assert got == _brute(rows)


def test_lines_are_read_and_shuffled_once(spark, tmp_path, capsys):
    columns = "line_id bigint, invoice string, stock_code string, description string, quantity int, customer_id string"
    lines = spark.createDataFrame(_lines(), columns).selectExpr(
        "*", "timestamp_ntz'2023-05-04 10:00:00' AS invoice_ts", "CAST(2 AS DECIMAL(18, 4)) AS price", "'France' AS country"
    )
    lines.write.parquet(f"{tmp_path}/lines")
    clean_lines(spark.read.parquet(f"{tmp_path}/lines")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and plan.count("FileScan") == 1


def test_removed_lines_are_shuffled_once(spark, capsys):
    columns = "line_id bigint, invoice string, stock_code string, description string, quantity int, customer_id string"
    lines = spark.createDataFrame(_lines(), columns).selectExpr(
        "*", "timestamp_ntz'2023-05-04 10:00:00' AS invoice_ts", "CAST(2 AS DECIMAL(18, 4)) AS price", "'France' AS country"
    )
    quarantined_lines(lines).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
