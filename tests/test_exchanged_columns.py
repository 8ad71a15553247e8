"""Jobs over delivered lines exchange only the columns that they use, and each line once."""

from __future__ import annotations

import datetime as dt

from caudal.plans import delivery as D
from caudal.sources import feeds
from tests.conftest import data_dir


def test_unused_columns_are_dropped_before_lines_are_grouped(spark):
    bills = D.delivered_bills(feeds.consumption_feed(spark, data_dir("sf0.001")), "cidade", "consumo_m3")
    assert set(bills.columns) == {"arquivo", "linha", "cidade", "consumo_m3"}
    assert "nome_cliente" not in bills._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
