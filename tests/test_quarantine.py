"""Quarantine reports against a brute-force count over collected rows, and
the law that loaded plus quarantined rows are exactly the matched rows."""

from __future__ import annotations

from collections import Counter

from starmart.plans import jobs


def test_reason_counts_equal_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.table_name, r.reason): r.rows for r in jobs.quarantine_reason_counts(spark, folder).collect()}
    want = Counter()
    for table, job in (("dim_customer", jobs.customer_quarantine), ("fact_sales", jobs.sales_quarantine),
                       ("fact_after_sales", jobs.ticket_quarantine)):
        for row in job(spark, folder).collect():
            assert row.reasons == sorted(row.reasons) and row.reasons
            for reason in row.reasons:
                want[(table, reason)] += 1
    assert got == dict(want)


def test_loaded_plus_quarantined_equals_matched(spark, data_root):
    folder = f"{data_root}/odd"
    matched = jobs.sales_key_lookup_latest(spark, folder).count()
    loaded = jobs.load_fact_sales(spark, folder).count()
    quarantined = jobs.sales_quarantine(spark, folder).count()
    assert loaded + quarantined == matched
    matched = jobs.service_key_lookup(spark, folder).count()
    loaded = jobs.load_fact_after_sales(spark, folder).count()
    quarantined = jobs.ticket_quarantine(spark, folder).count()
    assert loaded + quarantined == matched
