"""Input tables and output locations for the named queries."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stonetrade.errors import MissingDataError
from stonetrade.functions.shaping import with_shuffle_reuse
from stonetrade.jobs.current import CurrentTables
from stonetrade.operators import (
    cleaning,
    currency,
    facts,
    opportunities,
    prices,
    vulnerability,
)
from stonetrade.schemas import BRONZE_TABLES
from stonetrade.sources import SOURCES
from stonetrade.sources.base import read_table
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.scratch import scratch_folder
from stonetrade.storage.tables import TableStore


class Layers:
    """Silver, gold and metric tables as non-materialized views over the bronze tables in `data_dir`.

    Queries that only sum the fact table use `exports` or `valued_exports` instead, which gives the
    same totals and avoids a shuffle on the fact table's nine keys.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    @cached_property
    def bronze_exports(self) -> DataFrame:
        return self.table("bronze_exports")

    @cached_property
    def filters(self) -> DataFrame:
        return self.table("dashboard_filters")

    @cached_property
    def valid_exports(self) -> DataFrame:
        """Export records that pass validation, before the outlier repair."""
        return cleaning.valid_exports(self.bronze_exports)

    @cached_property
    def exports(self) -> DataFrame:
        """Exports after outlier repair, at whichever grain is cheapest to read."""
        return cleaning.repair_price_outliers(self.valid_exports)

    def outlined_exports(self, *keys: str) -> tuple[DataFrame, DataFrame]:
        """Return `exports` and a DataFrame of the combinations of `keys` it contains.

        The combinations are computed in the same pass as the price statistics, avoiding an extra bronze scan.
        """
        stats, distinct_keys = cleaning.price_stats_and_distinct_keys(
            self.valid_exports, keys
        )
        return (
            cleaning.repair_price_outliers(self.valid_exports, stats=stats),
            distinct_keys,
        )

    def for_rereading(self, df: DataFrame) -> DataFrame:
        """Enable shuffle reuse on a projection of an aggregate view, so repeated reads in one query are cheap."""
        return with_shuffle_reuse(df)

    @cached_property
    def valued_exports(self) -> DataFrame:
        """`exports` with their value in local currency."""
        return currency.with_local_currency_value(self.exports, self.rates)

    @cached_property
    def dollar_fact(self) -> DataFrame:
        return facts.dollar_fact(self.exports)

    @cached_property
    def rates(self) -> DataFrame:
        return currency.monthly_fx(self.table("bronze_fx"))

    @cached_property
    def ranking(self) -> DataFrame:
        return facts.destination_ranking(self.exports)

    @cached_property
    def index(self) -> DataFrame:
        return vulnerability.vulnerability_index(self.exports)

    @cached_property
    def radar(self) -> DataFrame:
        latest_exports = opportunities.latest_year_exports(
            *self.outlined_exports("year")
        )
        return opportunities.opportunity_radar(
            self.table("target_markets"), latest_exports
        )

    @cached_property
    def industry(self) -> DataFrame:
        return SOURCES["industry"].decode(self.table("industry_responses"))

    @cached_property
    def production(self) -> DataFrame:
        return cleaning.mineral_production(self.table("bronze_production"))

    @cached_property
    def bulletins(self) -> DataFrame:
        return cleaning.normalize_bulletins(self.table("bronze_bulletins"))

    @cached_property
    def prices(self) -> DataFrame:
        return prices.product_prices(self.bulletins)

    @cached_property
    def yoy(self) -> DataFrame:
        return prices.price_yoy(self.prices)


def _stored_table_property(name: str, *drop_columns: str) -> cached_property:
    def read(layers: "PublishedLayers") -> DataFrame:
        df = layers.current.read(name)
        return df.drop(*drop_columns) if drop_columns else df

    return cached_property(read)


class PublishedLayers(Layers):
    """`Layers` backed by the lake's current published tables, avoiding recomputation from bronze.

    Bronze is also read from the lake. Manually maintained reference tables and any sources missing
    from the lake are read from `data_dir`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lake_dir: str):
        super().__init__(spark, data_dir)
        self._bronze = BronzeStore(spark, f"{lake_dir}/bronze")
        self.current = CurrentTables(
            *(output_store(spark, lake_dir, layer) for layer in ("gold", "silver"))
        )

    def table(self, name: str) -> DataFrame:
        source_by_table = {table: source for source, table in BRONZE_TABLES.items()}
        bronze_df = (
            self._bronze.scan(source_by_table[name])
            if name in source_by_table
            else None
        )
        return super().table(name) if bronze_df is None else bronze_df

    @cached_property
    def industry(self) -> DataFrame:
        bronze_df = self._bronze.scan("industry")
        return super().industry if bronze_df is None else bronze_df

    def outlined_exports(self, *keys: str) -> tuple[DataFrame, DataFrame]:
        return self.exports, self.exports.select(*keys)

    def for_rereading(self, df: DataFrame) -> DataFrame:
        return df

    @cached_property
    def radar(self) -> DataFrame:
        try:
            return self.current.read("opportunity_radar")
        except MissingDataError:
            return super().radar

    exports = _stored_table_property("gold_export_fact", "fx_rate", "fob_brl")
    valued_exports = _stored_table_property("gold_export_fact")
    dollar_fact = _stored_table_property("gold_export_fact", "fx_rate", "fob_brl")
    rates = _stored_table_property("silver_monthly_fx")
    totals = _stored_table_property("gold_annual_totals")
    ranking = _stored_table_property("gold_destination_ranking")
    index = _stored_table_property("vulnerability_index")
    production = _stored_table_property("silver_mineral_production")
    bulletins = _stored_table_property("silver_bulletins")
    prices = _stored_table_property("gold_product_prices")
    yoy = _stored_table_property("price_yoy")
    upgrading = _stored_table_property("upgrading_ratio")


def open_layers(spark: SparkSession, data_dir: str, lake_dir: str | None) -> Layers:
    """Return the tables published under `lake_dir` if given, otherwise views over the bronze tables in `data_dir`."""
    return (
        PublishedLayers(spark, data_dir, lake_dir)
        if lake_dir
        else Layers(spark, data_dir)
    )


def is_before_latest_batch(bronze_df: DataFrame) -> Column:
    """Return a predicate matching the rows of `bronze_df` from batches before the latest."""
    return F.col("batch_id") < F.lit(bronze_df.agg(F.max("batch_id")).first()[0])


def output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch directory."""
    return output_dir or scratch_folder(spark)


def output_store(spark: SparkSession, output_dir: str | None, layer: str) -> TableStore:
    """Return the table store for `layer` under `output_root`."""
    return TableStore(spark, f"{output_root(spark, output_dir)}/{layer}")
