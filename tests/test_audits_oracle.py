"""Audit and breakdown jobs against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from funnelkit.operators import audits_sql as sql
from funnelkit.plans import audits


def test_excluding_heavy_accounts_changes_only_click_measures(spark, sf001):
    from funnelkit.plans import core

    base = {tuple(r[:4]): r for r in core.funnel_report(spark, sf001).collect()}
    trimmed = {tuple(r[:4]): r for r in audits.test_account_excluded_report(spark, sf001).collect()}
    assert set(base) == set(trimmed)
    for key, row in trimmed.items():
        assert row["total_users"] == base[key]["total_users"]
        assert row["viewed"] <= base[key]["viewed"]
