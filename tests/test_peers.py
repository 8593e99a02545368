"""Firm peers against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from dealstar.operators import deals as deal_ops
from dealstar.operators.current import current_deals
from dealstar.operators.peers import nearest_profiles
from dealstar.sources.tables import read_clean


def true_sums(shares, k: int) -> tuple[dict[str, float], dict[tuple[str, str], float]]:
    """The sum of each firm's ``k`` best similarities, and every similarity."""
    rows = shares.toPandas().fillna({"sector": "\0", "stage": "\0"})
    table = rows.pivot_table(index="firm_id", columns=["sector", "stage"], values="share", fill_value=0.0)
    unit = table.to_numpy() / np.linalg.norm(table.to_numpy(), axis=1, keepdims=True)
    alike = unit @ unit.T
    names = table.index.to_list()
    pairs = {(a, b): alike[i, j] for i, a in enumerate(names) for j, b in enumerate(names) if i != j}
    np.fill_diagonal(alike, 0)
    return dict(zip(names, np.sort(alike, axis=1)[:, -k:].sum(axis=1), strict=True)), pairs


@pytest.mark.parametrize(("options", "least"), [({}, 1 - 1e-9), ({"cell_rows": 20}, 0.98), ({"cell_rows": 20, "max_pivots": 1}, 1 - 1e-9)])
def test_peers_reach_the_best_sum(spark, sf001, options, least):
    shares = deal_ops.strategy_shares(current_deals(read_clean(spark, sf001, "deal_feed")), read_clean(spark, sf001, "sector_lookup")).cache()
    best, pairs = true_sums(shares, 5)
    found = nearest_profiles(shares, **options).collect()
    assert len({(r["firm_id"], r["peer_id"]) for r in found}) == len(found)
    for r in found:
        assert abs(r["similarity"] - pairs[r["firm_id"], r["peer_id"]]) < 1e-6
    assert sum(r["similarity"] for r in found) >= least * sum(best.values())


def test_many_equal_profiles_and_lonely_firms(spark):
    """Made-up firms: eight of one kind, of whom each needs five others, and one without a match."""
    rows = [(f"F{i}", None, "Seed", 1.0) for i in range(8)] + [("F8", "Seed", None, 1.0)]
    found = nearest_profiles(spark.createDataFrame(rows, "firm_id string, sector string, stage string, share double")).collect()
    for i in range(8):
        own = [r for r in found if r["firm_id"] == f"F{i}"]
        assert sorted(r["rank"] for r in own) == [1, 2, 3, 4, 5] and len({r["peer_id"] for r in own} - {f"F{i}", "F8"}) == 5
    assert len(found) == 40
    none = spark.createDataFrame([], "firm_id string, sector string, stage string, share double")
    assert nearest_profiles(none).count() == 0
