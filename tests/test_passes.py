"""Tests for bronze scan counts per query. Price outlier repair needs two scans; no other step should add one."""

import pytest

from stonetrade.plans.catalog import named_queries
from stonetrade.plans.layers import Layers
from tests.comparing import assert_matches_sql

SCAN_COUNTS = {
    "compare_years": 2,
    "executive_summary": 2,
    "opportunity_radar": 2,
    "overview_default_slice": 2,
    "trade_lane_spells": 2,
    "year_to_date_movers": 2,
    "price_headline": 1,
}


@pytest.fixture
def passes(spark, monkeypatch):
    """Return an accumulator that counts full scans of the bronze export and bulletin tables."""
    scan_count = spark.sparkContext.accumulator(0.0)
    original_table = Layers.table

    def read_instrumented_table(layers, name):
        df = original_table(layers, name)
        if name not in ("bronze_exports", "bronze_bulletins"):
            return df
        row_weight = 1 / df.count()

        # Filters are not pushed down past mapInArrow, so this counts every record in every scan.
        def count_scans(batches):
            for batch in batches:
                scan_count.add(row_weight * batch.num_rows)
                yield batch

        return df.mapInArrow(count_scans, df.schema)

    monkeypatch.setattr(Layers, "table", read_instrumented_table)
    return scan_count


# The lower threshold makes the statistics too large to auto-broadcast, as they would be on a large table.
@pytest.mark.parametrize("broadcast_limit", ["10m", "1k"])
@pytest.mark.parametrize("name", SCAN_COUNTS)
def test_query_has_no_redundant_bronze_scans(
    spark, sample_dir, set_conf, passes, name, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    assert_matches_sql(named_queries()[name](spark, sample_dir), sample_dir, name)
    assert passes.value == pytest.approx(SCAN_COUNTS[name])
