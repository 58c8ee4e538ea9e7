"""What large jobs store, join and hold at once."""

import pytest

from shelfcast.plans import queries as Q


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_labels_are_joined_before_keys_become_a_row_per_lag(spark, root):
    plan = _plan(Q.refresh_lags(spark, root))
    assert plan.index("Generate inline") < plan.index("Join ")


def test_stock_ledger_holds_no_lists_of_whole_series(spark, root):
    assert "collect_list" not in _plan(Q.stock_ledger(spark, root))
