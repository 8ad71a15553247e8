"""Model tables that outlive their catalog, and edge cases of customer reports."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from caudal.plans.trends import unusual_consumption


def test_three_times_the_median_is_not_above_it(spark):
    values = ["0.300", "0.300", "0.300", "0.300", "0.300", "0.300", "0.900", "0.901"]
    rows = [("ana", "recife", "centro", f"{i + 1:02d}/2024", Decimal(v)) for i, v in enumerate(values)]
    bills = spark.createDataFrame(rows, "nome_cliente string, cidade string, bairro string, mes_referencia string, consumo_m3 decimal(18,4)")
    assert [r.consumo_m3 for r in unusual_consumption(bills).collect()] == [Decimal("0.9010")]
