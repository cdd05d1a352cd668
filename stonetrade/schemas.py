"""Explicit schemas for all inputs. No job infers a schema from files.

Landed and bronze tables keep their source field names; English names start at silver.
"""

# The ten business columns of an export record.
EXPORT_FIELDS = {
    "year": "bigint",
    "month": "bigint",
    "country_code": "string",
    "country_name": "string",
    "continent": "string",
    "ncm_code": "string",
    "ncm_desc": "string",
    "state": "string",
    "metric_fob": "double",
    "metric_kg": "double",
}

_EXPORTS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in EXPORT_FIELDS.items()
)
_FX_DDL = "data date, usd_brl double"
_INDUSTRY_DDL = "ano bigint, producao_ton bigint, empregos_diretos bigint, valor_producao_brl bigint"
_PRODUCTION_DDL = "ano bigint, substancia string, producao_ton bigint, valor_brl bigint, preco_medio_ton bigint"
_BULLETINS_DDL = (
    "mes string, produto string, fob_usd string, volume_m2 string, preco_m2_usd string"
)
_LINEAGE_DDL = "source string, ingested_at timestamp_ntz, batch_id string"
_FETCH_DDL = "http_status int, fetched_at timestamp_ntz"

# Bronze schemas, keyed by source. The leading columns trace a row to its source response; they
# are null in imported batches.
BRONZE_SCHEMAS = {
    "trade": f"request_id bigint, record_no int, attempt int, {_EXPORTS_DDL}, {_LINEAGE_DDL}",
    "fx": f"response_id bigint, record_no int, {_FX_DDL}, {_LINEAGE_DDL}",
    "industry": f"response_id bigint, record_no int, {_INDUSTRY_DDL}, {_LINEAGE_DDL}",
    "production": f"page_id bigint, record_no int, {_PRODUCTION_DDL}, {_LINEAGE_DDL}",
    "bulletins": f"bulletin_id bigint, page int, grid_no int, row_no int, {_BULLETINS_DDL}, {_LINEAGE_DDL}",
}

# Schemas of the tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "trade_responses": f"request_id bigint, attempt int, {_FETCH_DDL}, body string",
    "fx_responses": f"response_id bigint, {_FETCH_DDL}, body string",
    "industry_responses": f"response_id bigint, {_FETCH_DDL}, body string",
    "production_pages": f"page_id bigint, {_FETCH_DDL}, html string",
    "bulletin_pages": f"bulletin_id bigint, page int, mes string, {_FETCH_DDL}, grids array<array<array<string>>>",
    "bronze_exports": f"{_EXPORTS_DDL}, {_LINEAGE_DDL}",
    "bronze_fx": f"{_FX_DDL}, {_LINEAGE_DDL}",
    "bronze_production": f"{_PRODUCTION_DDL}, {_LINEAGE_DDL}",
    "bronze_bulletins": f"{_BULLETINS_DDL}, {_LINEAGE_DDL}",
    "target_markets": "pais string, mercado_bi_usd double, crescimento_anual double, risco_geopolitico double",
    "dashboard_filters": (
        "filter_id bigint, years array<int>, countries array<string>, descriptions array<string>, "
        "products array<string>, categories array<string>, statuses array<string>"
    ),
}

# Maps each source to the data directory table that holds its historical bronze batches.
BRONZE_TABLES = {
    "trade": "bronze_exports",
    "fx": "bronze_fx",
    "production": "bronze_production",
    "bulletins": "bronze_bulletins",
}
