"""Small tables for tests to build on. All names and figures here are made up."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stonetrade.schemas import TABLE_SCHEMAS
from stonetrade.sources.base import table_path

NOON = datetime(2024, 2, 5, 12)

FACT_SCHEMA = (
    "year int, month int, year_month string, country_code string, country_name string, continent string, "
    "tariff_code string, tariff_desc string, state string, fob_usd double, weight_kg double, fob_brl double"
)
PRICE_SCHEMA = (
    "year_month string, product string, volume_m2 double, fob_usd double, price double"
)


def make_arrow_table(schema, rows):
    """Rows, as dictionaries or tuples, under a DDL schema or the schema of a named table."""
    fields = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(fields.names, row))
            for row in rows
        ],
        fields,
    )


def make_df(schema, rows):
    """`arrow_table` as a DataFrame."""
    declared = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), declared
    )


def write_tables(folder, **tables):
    """Make a data folder with one Parquet file per table."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(folder, name))
    return str(folder)


def add_file(folder, name, rows):
    """Add one file to a table that is a folder."""
    table = Path(table_path(folder, name))
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table / f"part-{len(list(table.iterdir()))}.parquet",
    )


def export(fob=100.0, kg=10.0, **changes):
    """A bronze export record."""
    labels = {
        "country_code": "001",
        "country_name": "Alba",
        "continent": "North",
        "state": "AA",
    }
    product = {
        "ncm_code": "68020000",
        "ncm_desc": "Slab",
        "metric_fob": fob,
        "metric_kg": kg,
    }
    return {
        "year": 2024,
        "month": 1,
        **labels,
        **product,
        **lineage("trade"),
        **changes,
    }


def make_fx_quote(day, rate, **changes):
    """A bronze exchange-rate row."""
    return {
        "data": day and date.fromisoformat(day),
        "usd_brl": rate,
        **lineage("fx"),
        **changes,
    }


def make_bulletin_line(product, fob="100", volume="10", month="2024-01"):
    """A bronze bulletin line."""
    return {
        "mes": month,
        "produto": product,
        "fob_usd": fob,
        "volume_m2": volume,
        **lineage("bulletins"),
    }


def lineage(source):
    return {"batch_id": "b1", "source": source, "ingested_at": NOON}


def make_sale(
    fob,
    year=2024,
    month=1,
    country="Alba",
    product="Slab",
    state="AA",
    kg=1.0,
    **changes,
):
    """A fact row whose codes are its names."""
    return {
        "year": year,
        "month": month,
        "year_month": None if None in (year, month) else f"{year}-{month:02}",
        "country_code": country,
        "country_name": country,
        "continent": "North",
        "tariff_code": product,
        "tariff_desc": product,
        "state": state,
        "fob_usd": float(fob),
        "weight_kg": float(kg),
        "fob_brl": 5.0 * fob,
        **changes,
    }


def make_fact_df(*sales):
    return make_df(FACT_SCHEMA, sales)


def make_price_df(*prices):
    """A price table from (year_month, product, price)."""
    return make_df(
        PRICE_SCHEMA,
        [(month, product, 1.0, price, price) for month, product, price in prices],
    )


def make_trade_body(*records):
    return json.dumps({"data": {"list": list(records)}})


def make_trade_record(**changes):
    return {
        "year": 2024,
        "month": 1,
        "ncmCode": "68020000",
        "metricFOB": 100,
        "metricKG": 10,
        **changes,
    }


def make_landed_row(status=200, **columns):
    """A landed row."""
    return {"http_status": status, "fetched_at": NOON, **columns}


def make_attempt(request_id, number, body, status=200):
    return make_landed_row(status, request_id=request_id, attempt=number, body=body)


def make_html_table(*rows):
    cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in cells) + "</table>"


def generate_dirty_tables(seed=7):
    """All input tables, small, with faults and oddities that the sample data lacks."""
    chance = random.Random(seed)

    def sometimes(usual, *oddities):
        return chance.choice(oddities) if chance.random() < 0.08 else usual

    def record():
        year = chance.choice([2019, 2021, 2022, 2023, 2024])
        kg = float(chance.randint(1, 10**5))
        code = chance.randrange(6)
        country = chance.randrange(14)
        price = (
            0.125
            if code == 0
            else chance.lognormvariate(code, 0.2) * sometimes(1, 1, 1, 100)
        )
        batch = chance.randrange(8)
        return export(
            sometimes(price * kg, None, 0.0, -5.0, float("nan"), float("inf")),
            sometimes(kg, None, 0.0, -1.0, float("nan"), float("inf")),
            year=sometimes(year, None),
            month=sometimes(chance.randint(1, 12 if year < 2024 else 7), None, 0, 13),
            country_code=sometimes(f"{country:03}", None, ""),
            country_name=sometimes(
                f"País {country}", None, "", "Côte d'Or", "PAÍS 1", "a\\b", "😀", "Ａ"
            ),
            continent=sometimes(f"Zone {country % 3}", None, "Zone 0"),
            ncm_code=sometimes(f"6802000{code}", None, ""),
            ncm_desc=sometimes(f"Stone {code // 2}", None, "", "x" * 2000),
            state=sometimes(chance.choice(["AA", "BB", "CC"]), None, ""),
            batch_id=f"2024070{batch}_000000",
            ingested_at=datetime(2024, 7, 1) + timedelta(days=40 * batch),
        )

    def printed():
        return sometimes(
            f"{chance.uniform(1, 5000):.2f}".replace(".", chance.choice(".,")),
            None,
            "",
            "0",
            "-3",
            " 1.234,5 ",
        )

    def month():
        return sometimes(
            f"{chance.randint(2022, 2024)}-{chance.randint(1, 12):02}",
            "2023-13",
            "2023-00",
            "soon",
            "",
        )

    def product():
        return sometimes(
            chance.choice(
                ["Granito BRUTO", "Drawn tile", "Bloco", "Mármore", "Ardósia"]
            ),
            None,
            "",
            "Marmore",
        )

    def status():
        return sometimes(200, None, 304, 404, 500)

    exports = [record() for _ in range(1500)]
    second_load = [
        {**row, "batch_id": "20240703_000001"}
        for row in exports
        if row["batch_id"] == "20240703_000000"
    ]
    days = [
        date(2021, 3, 1) + timedelta(days=chance.randrange(1100)) for _ in range(70)
    ]
    fx_body = json.dumps(
        [
            {"d": "5/1/2024", "v": "4.9"},
            {"d": "31/12/2017", "v": 3.3},
            {"d": "06/01/2024", "v": "4,9"},
        ]
    )
    industry_body = json.dumps(
        [
            {"ano": "Year", "empregos_diretos": "Jobs"},
            {"ano": "2020", "empregos_diretos": 12},
        ]
    )
    trade_bodies = [
        make_trade_body(make_trade_record(), make_trade_record(year=2017)),
        make_trade_body(),
        make_trade_body({}),
        "<html>",
        None,
        "[]",
    ]
    return {
        "bronze_exports": exports + second_load[::-1],
        "bronze_fx": [
            make_fx_quote(
                sometimes(day.isoformat(), None),
                sometimes(chance.uniform(4, 6), None, float("nan")),
                batch_id=f"b{n % 3}",
            )
            for n, day in enumerate(days)
        ],
        "bronze_production": [
            {
                "ano": sometimes(chance.randint(2018, 2024), None),
                "substancia": sometimes("Granito", None, ""),
                "producao_ton": sometimes(7, None, 0),
                "valor_brl": 9,
                **lineage("production"),
            }
            for _ in range(60)
        ],
        "bronze_bulletins": [
            make_bulletin_line(product(), printed(), printed(), month())
            for _ in range(400)
        ],
        "trade_responses": [
            copy
            for n in range(45)
            for copy in [
                make_attempt(n // 3, n % 3 + 1, chance.choice(trade_bodies), status())
            ]
            * chance.randint(1, 2)
        ],
        "fx_responses": [
            make_landed_row(
                status(), response_id=n, body=sometimes(fx_body, None, "{}")
            )
            for n in range(12)
        ],
        "industry_responses": [
            make_landed_row(
                status(), response_id=n, body=sometimes(industry_body, "[]")
            )
            for n in range(12)
        ],
        "production_pages": [
            make_landed_row(
                status(),
                page_id=n,
                html=sometimes(
                    make_html_table(["ano", "producao_ton"], [2024, "1,500"]), None
                ),
            )
            for n in range(12)
        ],
        "bulletin_pages": [
            make_landed_row(
                status(),
                bulletin_id=n // 2,
                page=n % 2 + 1,
                mes=month(),
                grids=sometimes(
                    [
                        None,
                        [["header"], None, [], [product(), printed(), printed(), None]],
                    ],
                    None,
                    [],
                ),
            )
            for n in range(40)
        ],
        "target_markets": [
            (
                name,
                chance.uniform(0.01, 0.2) if n else 0.0,
                chance.uniform(-0.1, 0.1),
                chance.random(),
            )
            for n, name in enumerate(
                [
                    "País 2",
                    "país 1",
                    "Pa_s 3",
                    "c%or",
                    "a\\b",
                    "Nowhere",
                    "Pais 4",
                    "_",
                    "",
                ]
            )
        ],
        "dashboard_filters": [
            (1, None, None, None, None, None, None),
            (2, [], [], [], [], [], []),
            (3, [None], [None], None, [None], None, [None]),
            (
                4,
                [2023, 2023, None],
                ["País 1", "Côte d'Or", "", None],
                [],
                ["Bloco", "", "Bloco"],
                ["RAW", None],
                ["MATURE"],
            ),
            (
                5,
                [2024],
                None,
                ["Stone 1", "stone 0", ""],
                None,
                ["PROCESSED"],
                ["UNEXPLORED", "UNEXPLORED", "mature"],
            ),
            (
                6,
                [2019, 2021],
                [],
                None,
                ["Mármore"],
                [],
                ["DEVELOPING", "UNDEREXPLORED"],
            ),
        ],
    }
