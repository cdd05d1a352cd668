"""Maintain the current-state export table by upserting the latest values for each key."""

from functools import partial

from pyspark.sql import DataFrame

from stonetrade.functions.months import MONTH_PARTITION, with_month_partition
from stonetrade.operators.revisions import batch_totals, newest_figures, upserted
from stonetrade.storage.scratch import materialized
from stonetrade.storage.tables import TableStore

CURRENT_TABLE = "current_exports"


def merge_export_batches(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Upsert complete bronze batches into the current-state table and return it.

    Only the affected month partitions are rewritten. The merge is idempotent, and a late-arriving
    older batch never overwrites newer values.
    """
    with materialized(with_month_partition(batch_totals(bronze))) as updates:
        store.merge(
            CURRENT_TABLE,
            updates,
            partial(upserted, newest=newest_figures),
            MONTH_PARTITION,
        )
    return store.read(CURRENT_TABLE).drop(MONTH_PARTITION)
