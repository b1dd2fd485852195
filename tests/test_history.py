"""The segment history against SQL, and what rebuilding and later orders may change."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from segmint.plans import history, profiles
from segmint.plans.history_sql import SEGMENT_HISTORY_SQL
from segmint.sources.tables import load_tables
from segmint.sources.versioned import PublishStore
from tests.conftest import assert_same_rows, duck_for, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, scale):
    got = history.segment_history_backfill(spark, scale_dir(scale))
    want = duck_for(scale_dir(scale)).execute(SEGMENT_HISTORY_SQL)
    assert [d[0] for d in want.description] == got.columns
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_last_date_equals_todays_queries_and_later_orders_change_no_earlier_date(spark):
    folder = scale_dir("sf0.001")
    tables = load_tables(spark, folder)
    whole = history.build_history(profiles.ProfileRun(tables)).cache()
    last = whole.join(whole.selectExpr("max(as_of) as as_of"), "as_of")
    today = profiles.run(spark, folder).labelled.select(*history.HISTORY_COLUMNS[1:])
    assert_same_rows(last.select(*today.columns).collect(), today.collect(), today.columns)
    until_2017 = tables.replaced(order_header=tables.order_header.where("order_date < '2018' or order_date is null"))
    early = history.build_history(profiles.ProfileRun(until_2017))
    assert early.agg({"as_of": "max"}).first()[0] == dt.date(2017, 12, 31)
    assert_same_rows(early.collect(), whole.where("as_of < '2018-01-01'").collect(), early.columns)


def test_rebuilding_one_date_replaces_only_its_rows(spark):
    store = PublishStore(spark, tempfile.mkdtemp(prefix="history-"))
    run = profiles.run(spark, scale_dir("sf0.001"))
    history.store_history(store, history.build_history(run), "whole")
    before = store.current(history.HISTORY_TABLE).select(*history.HISTORY_COLUMNS).collect()
    chosen = dt.date(2016, 12, 31)
    only = history.build_history(run, chosen)
    assert_same_rows(only.collect(), [r for r in before if r.as_of == chosen], only.columns)
    history.store_history(store, only.limit(3), "fix", chosen)
    after = store.current(history.HISTORY_TABLE).select(*history.HISTORY_COLUMNS).collect()
    assert sum(r.as_of == chosen for r in after) == 3
    assert sorted(r for r in after if r.as_of != chosen) == sorted(r for r in before if r.as_of != chosen)
    # A shorter history takes the place of the whole one, later dates included.
    history.store_history(store, history.build_history(run, chosen), "short")
    assert {r.as_of for r in store.current(history.HISTORY_TABLE).select("as_of").distinct().collect()} == {chosen}


def test_without_orders(spark):
    tables = load_tables(spark, scale_dir("sf0.001"))
    empty = history.build_history(profiles.ProfileRun(tables.replaced(order_header=tables.order_header.limit(0))))
    assert empty.columns == history.HISTORY_COLUMNS and empty.count() == 0
