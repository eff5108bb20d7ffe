"""Influence of users against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from tabulon.operators.graph import friend_influence, passed_on
from tabulon.plans import graphs
from tabulon.session import materialize
from tabulon.sources.files import parse_adjacency, read_table


def dense_influence(rows: list[tuple[int, list[int]]]) -> dict[int, float]:
    """The exact solution of the linear equations."""
    links = {(u, f) for u, friends in rows for f in friends if f != u}
    users = sorted({u for link in links for u in link})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    passed = np.zeros((n, n))
    for u, f in links:
        passed[at[f], at[u]] = 1
    listed = passed.sum(axis=0)
    passed = np.where(listed > 0, passed / np.maximum(listed, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


GRAPHS = {
    "hub": [(i, [0, i + 1]) for i in range(1, 60)] + [(0, [5]), (5, [5]), (7, [1, 2, 3]), (7, [3, 4])],
    "ring": [(i, [(i + 1) % 30]) for i in range(30)] + [(3, [40, 41])],
    "separate pairs": [(1, [2]), (2, [1]), (3, [4]), (5, [5])],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_of_small_graphs(spark, name):
    found = friend_influence(spark.createDataFrame(GRAPHS[name], "id long, friends array<long>")).collect()
    want = dense_influence(GRAPHS[name])
    assert {r["user"]: r["influence"] for r in found} == pytest.approx(want, rel=1e-3) and len(found) == len(want)


def test_influence_of_messy_lists(spark, sf_dir):
    lists = [tuple(r) for r in parse_adjacency(read_table(spark, sf_dir, "adjacency_lines"), "line").collect()]
    found = graphs.friend_influence(spark, sf_dir).collect()
    want = dense_influence(lists)
    assert {r["user_id"]: r["influence"] for r in found} == pytest.approx(want, rel=1e-3) and len(found) == len(want)
    assert sum(r["influence"] for r in found) == pytest.approx(1, rel=1e-3)


def test_nobody_has_no_influence(spark):
    found = friend_influence(spark.createDataFrame([(1, [1])], "id long, friends array<long>"))
    assert found.columns == ["user", "influence"] and found.isEmpty()


def test_rounds_do_not_send_the_users_through_the_driver(spark):
    state = materialize(spark.range(50).selectExpr("id AS user", "0.02D AS influence", "false AS alone"), "state")
    shares = materialize(spark.range(50).selectExpr("id AS user", "(id + 1) % 50 AS friend", "1D AS part"), "shares")
    found = passed_on(state, shares)
    assert {r["received"] for r in found.collect()} == {0.02}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
