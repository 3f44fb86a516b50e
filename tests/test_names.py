"""Name groups and mergeable loan counts against direct comparisons."""

import random
import re

from pyspark.sql import functions as F

from loanrisk.operators import loan_counts, names
from loanrisk.plans import audit_jobs
from loanrisk.testing import duckdb_rows


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(records):
    forms = {n: "".join(c for c in n.upper() if re.match(r"[^\W_]", c)) for n in records}
    group = {n: n for n in records}
    for a in records:
        for b in records:
            x, y = forms[a], forms[b]
            size = max(len(x), len(y))
            if abs(len(x) - len(y)) * 10 <= size and group[a] != group[b] and _distance(x, y) * 10 <= size:
                old = group[b]
                group = {n: group[a] if g == old else g for n, g in group.items()}
    best = {g: min((n for n in records if group[n] == g), key=lambda n: (-records[n], n)) for g in set(group.values())}
    return {(n, records[n], best[group[n]]) for n in records}


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(1)
    bases = ["First Example Bank, N.A.", "Crédit Muñoz & Söhne", "Ab", "A long institution name of many words " * 6, "Straße 9 Lending", "…", ""]
    records = {}
    for base in bases:
        for _ in range(25):
            name = list(base)
            for _ in range(rng.randrange(len(base) // 8 + 1)):
                i = rng.randrange(len(name))
                name[i : i + rng.randrange(2)] = rng.choice(["", "x", "é", "Q", " "])
            records["".join(name) if rng.random() < 0.7 else "".join(name).upper()] = rng.randrange(1, 4)
    table = spark.createDataFrame([(n,) for n, k in records.items() for _ in range(k)] + [(None,)], "name string")
    assert set(map(tuple, names.name_groups(table).collect())) == _expected(records)


def test_job_over_the_stored_names(spark, odd):
    rows = duckdb_rows(odd, "SELECT name, count(*) AS n FROM (SELECT seller_name AS name FROM origination UNION ALL SELECT servicer_name FROM origination) WHERE name IS NOT NULL GROUP BY 1")
    found = set(map(tuple, audit_jobs.servicer_name_groups(spark, odd).collect()))
    assert found == _expected(dict(zip(rows.name, map(int, rows.n))))


def _exact_spans(performance):
    loans = performance.where("loan_sequence_number IS NOT NULL").select(
        F.date_format("delivered_at", "yyyyMM").alias("month"), "loan_sequence_number"
    )
    held = {}
    for month, loan in loans.distinct().collect():
        held.setdefault(month, set()).add(loan)
    months, exact = sorted(held), {}
    for i, first in enumerate(months):
        seen = set()
        for last in months[i:]:
            seen |= held[last]
            exact[first, last] = len(seen)
    return exact


def test_loan_counts_of_every_span_are_close(spark, sf001):
    exact = _exact_spans(spark.read.parquet(f"{sf001}/performance.parquet"))
    found = {(r["first_month"], r["last_month"]): r["approx_loans"] for r in audit_jobs.mergeable_loan_counts(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[span] - n) <= 0.05 * n for span, n in exact.items())


def test_deliveries_are_added_without_the_older_ones(spark, sf001, scratch):
    performance = spark.read.parquet(f"{sf001}/performance.parquet")
    early, late = (performance.where(f"delivered_at {op} '2020-05-17'") for op in ("<", ">="))
    loan_counts.add_deliveries(performance, f"{scratch}/whole")
    for part in (early, late, late):
        loan_counts.add_deliveries(part, f"{scratch}/parts")
    whole, parts = (sorted(loan_counts.loans_by_span(spark, f"{scratch}/{t}").collect()) for t in ("whole", "parts"))
    assert whole == parts
