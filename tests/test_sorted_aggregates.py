"""Aggregates that keep text sort their rows, so none runs over a feed where it is read."""

from __future__ import annotations

import datetime as dt

import pytest
from caudal.plans import delivery as D
from caudal.plans import identity as ID


def _plan(table) -> str:
    return table._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def lines(spark):
    # Made-up lines: the second one was delivered again a day later.
    schema = "nome_cliente string, cidade string, bairro string, arquivo string, linha long, recebido_em timestamp_ntz"
    rows = [("Ana", "Anil", "Centro", "a", 1, 1), ("ANA ", "anil", "Centro", "a", 2, 2), ("ANA ", "anil", "Centro", "a", 2, 1), ("Bia", None, "", "a", 3, 1)]
    return spark.createDataFrame([(*r[:5], dt.datetime(2024, 1, r[5])) for r in rows], schema)


def test_lines_are_sorted_only_where_their_copies_meet(lines):
    first = D.first_arrival(lines)
    assert sorted((r.linha, r.recebido_em.day) for r in first.collect()) == [(1, 1), (2, 1), (3, 1)]
    below = _plan(first).rsplit("Aggregate", 1)[1]
    assert "RepartitionByExpression" in below or "Exchange hashpartitioning(arquivo" in below


def test_records_of_one_spelling_are_counted_without_sorting_them(spark, lines):
    cutoffs = spark.createDataFrame([("ana", "Anil - Centro")], "nome_cliente string, localidade string")
    registry = spark.createDataFrame([(7, "A na", "anil", "centro")], "id_cliente long, nome string, cidade string, bairro string")
    found = ID.customer_identity_resolution(lines, cutoffs, registry)
    rows = {r.identidade: (r.nome, r.id_cliente, r.numeros_cadastro, r.linhas_conta, r.linhas_corte) for r in found.collect()}
    assert rows == {"ana|anil|centro": ("a na", 7, 1, 3, 1), "bia||": ("bia", None, 0, 1, 0)}
    assert "HashAggregate" in _plan(found).rsplit("Union", 1)[0].splitlines()[-2]
