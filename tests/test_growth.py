"""Growth of the customer dimension adds up to the dimension."""

from __future__ import annotations

import pytest

from starmart.plans import jobs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_versions_per_load_add_up(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    dim = jobs.load_dim_customer(spark, folder).collect()
    loads = jobs.customer_versions_per_load(spark, folder).collect()
    assert {r.dw_inserted_at for r in loads} == {r.dw_inserted_at for r in dim}
    assert sum(r.new_versions for r in loads) == len(dim) == max(r.total_versions for r in loads)
    assert sum(r.new_customers for r in loads) == len({r.src_customer_id for r in dim})
