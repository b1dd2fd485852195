"""Restated revenue and erasure against SQL, and what a second erasure finds."""

from __future__ import annotations

import pytest

from segmint.plans import upkeep
from segmint.plans.upkeep_sql import ERASE_CUSTOMERS_SQL, REVENUE_RESTATEMENTS_SQL
from segmint.sources.tables import load_tables
from segmint.sources.versioned import PublishStore
from tests.conftest import assert_same_rows, duck_for, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [(upkeep.revenue_restatements, REVENUE_RESTATEMENTS_SQL),
                                        (upkeep.erase_customers, ERASE_CUSTOMERS_SQL)])
def test_matches_sql(spark, query, sql, scale):
    got, want = query(spark, scale_dir(scale)), duck_for(scale_dir(scale)).execute(sql)
    assert [d[0] for d in want.description] == got.columns
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_a_second_erasure_finds_nothing(spark, tmp_path):
    tables, store = load_tables(spark, scale_dir("sf0.001")), PublishStore(spark, str(tmp_path))
    bought = tables.order_header.where("customer_id is not null").select("customer_id").limit(3).collect()
    some = spark.createDataFrame([(f"\t {r.customer_id.upper()} ",) for r in bought] * 2 + [(None,)], "customer_id string")
    first = {r.table_name: r for r in upkeep.erase(tables, some, store, "first").collect()}
    assert first["order_header"].rows_erased > 0 and first["order_detail"].rows_erased > 0
    stored = tables.replaced(**{name: store.current(name) for name in first})
    again = upkeep.erase(stored, some, store, "second").collect()
    assert {r.rows_erased for r in again} == {0}
    assert {r.table_name: r.rows_left for r in again} == {name: r.rows_left for name, r in first.items()}
