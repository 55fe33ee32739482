"""Reports that use the listings more than once still read and parse the pages once."""

from __future__ import annotations

import pytest

from shelfscan.operators.market import catalogue
from shelfscan.plans import market, offers, watch


def current_catalogue(spark, tables):
    return catalogue(market.listings_on_sale(spark, tables))


REPORTS = [watch.shop_price_index, offers.best_value_phones, current_catalogue]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_pages_are_read_once(spark, sf0001, report):
    plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "html#" in line for line in plan.splitlines()) <= 1
