"""Resolve the current contents of published tables. Shared by SQL callers and dashboard pages for consistency."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from stonetrade.jobs import incremental
from stonetrade.jobs.refresh import SILVER_TABLES
from stonetrade.operators import facts, opportunities, vulnerability
from stonetrade.storage.releases import ReleaseLog
from stonetrade.storage.tables import TableStore

_FACT_DERIVED_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gold_export_fact": lambda fact: fact,
    "gold_annual_totals": facts.annual_totals,
    "gold_destination_ranking": facts.destination_ranking,
    "hhi_destination": lambda fact: vulnerability.hhi_destination(
        vulnerability.index_components(fact)
    ),
    "hhi_product": lambda fact: vulnerability.hhi_product(
        vulnerability.index_components(fact)
    ),
    "seasonality": lambda fact: vulnerability.seasonality(
        vulnerability.index_components(fact)
    ),
    "vulnerability_index": vulnerability.vulnerability_index,
    "latest_year_exports": opportunities.latest_year_exports,
}


class CurrentTables:
    """Snapshot of the published tables, pinned to the latest release at construction. In-progress jobs are not visible.

    If later batches were applied only to the incremental fact table, the export-derived gold tables
    are served as views over it. Only `reconcile_fob` then still reflects the last release.
    """

    def __init__(self, gold: TableStore, silver: TableStore | None = None):
        release = ReleaseLog(gold).newest_version()
        self._gold = gold.at_release(release)
        self._silver = silver and silver.at_release(release)
        self._fact_is_ahead = incremental.is_newer_than_rebuild(self._gold)

    def gold_names(self) -> list[str]:
        return sorted(
            {
                *self._gold.names(),
                *(_FACT_DERIVED_TABLES if self._fact_is_ahead else ()),
            }
        )

    def read(self, name: str) -> DataFrame:
        if name == incremental.FACT_TABLE:
            return self._incremental_fact
        if self._fact_is_ahead:
            if name in _FACT_DERIVED_TABLES:
                return _FACT_DERIVED_TABLES[name](self._incremental_fact.drop("is_new"))
            if name == "silver_monthly_fx":
                return incremental.read_rates(self._gold)
            if name == "opportunity_radar":
                markets = opportunities.markets_from_radar(self._gold.read(name))
                return opportunities.opportunity_radar(
                    markets, self.read("latest_year_exports")
                )
        return (
            self._silver if self._silver and name in SILVER_TABLES else self._gold
        ).read(name)

    @cached_property
    def _incremental_fact(self) -> DataFrame:
        return incremental.read_fact(self._gold)
