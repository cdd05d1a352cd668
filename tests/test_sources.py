"""Tests for the source decoders, using synthetic and often deliberately malformed responses."""

import json
import re
from datetime import date
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stonetrade.errors import MissingDataError
from stonetrade.sources import bulletins, fx, industry, production, trade
from stonetrade.sources.base import read_markets, read_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import (
    make_attempt,
    make_landed_row,
    make_df,
    make_html_table,
    make_trade_body,
    make_trade_record,
)

PRODUCTION_COLUMNS = [
    "ano",
    "substancia",
    "producao_ton",
    "valor_brl",
    "preco_medio_ton",
]

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(0, 9) | st.sampled_from(["", "6802", "é"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["data", "list", "ncmCode", "body", "complete"]),
        children,
        max_size=3,
    ),
    max_leaves=8,
)


def make_responses_df(table, *bodies):
    texts = [
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    ]
    return make_df(
        table,
        [
            make_landed_row(response_id=index, body=text)
            for index, text in enumerate(texts)
        ],
    )


def make_pages_df(*pages):
    return make_df(
        "production_pages",
        [make_landed_row(page_id=index, html=html) for index, html in enumerate(pages)],
    )


def test_first_valid_attempt_is_loaded_once():
    second_attempt = make_attempt(
        1,
        2,
        make_trade_body(make_trade_record(metricFOB=2), make_trade_record(metricFOB=2)),
    )
    attempts = [
        make_attempt(1, 3, make_trade_body(make_trade_record())),
        second_attempt,
        second_attempt,
        make_attempt(1, 1, make_trade_body(make_trade_record()), 503),
    ]
    decoded_df = trade.SOURCE.decode(make_df("trade_responses", attempts))
    assert collect_sorted_rows(decoded_df, "attempt", "record_no", "metric_fob") == [
        (2, 1, 2.0),
        (2, 2, 2.0),
    ]


def test_out_of_scope_attempt_does_not_fall_back_to_later_attempt():
    attempts = [
        make_attempt(1, 1, make_trade_body(make_trade_record(ncmCode="25150000"))),
        make_attempt(1, 2, make_trade_body(make_trade_record())),
    ]
    assert trade.SOURCE.decode(make_df("trade_responses", attempts)).isEmpty()


def test_trade_records_are_parsed_leniently_and_keep_their_position():
    body = make_trade_body(
        None,
        7,
        make_trade_record(year=2017),
        make_trade_record(
            year="2025",
            month="sigilo",
            ncmCode=68021000,
            metricFOB="12.5",
            countryName=" Itália ",
            extra={},
        ),
        make_trade_record(year=2018.0, ncmCode=68101100.0, metricFOB="n/d"),
    )
    decoded_df = trade.SOURCE.decode(
        make_df("trade_responses", [make_attempt(1, 1, body)])
    )
    assert_same_rows(
        decoded_df.select(
            "record_no", "year", "month", "ncm_code", "country_name", "metric_fob"
        ),
        [
            (4, 2025, None, "68021000", " Itália ", 12.5),
            (5, 2018, 1, "68101100", None, None),
        ],
    )


def test_trade_scope_is_configurable():
    body = make_trade_body(
        make_trade_record(ncmCode="25150000", year=2010), make_trade_record()
    )
    payloads_df = trade.first_usable_payload(
        make_df("trade_responses", [make_attempt(1, 1, body)])
    )
    assert collect_sorted_rows(
        trade.decode_trade_json(payloads_df, trade.Scope(["25"], 2000, 2030)), "year"
    ) == [(2010,)]


def reference_trade_problem(text):
    try:
        body = json.loads(text)
    except ValueError:
        return "BAD_JSON"
    if not isinstance(body, dict):
        return "BAD_JSON"
    records = body["data"].get("list") if isinstance(body.get("data"), dict) else None
    if not isinstance(records, list) or not records:
        return "NO_RECORDS"
    has_code = any(
        isinstance(record, dict) and record.get("ncmCode") is not None
        for record in records
    )
    return None if has_code else "NO_CODES"


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(json_values, min_size=25, max_size=25))
def test_trade_validation_matches_stdlib_json_parser(values):
    payloads = [
        payload
        for value in values
        for payload in (value, {"data": value}, {"data": {"list": value}})
    ]
    well_formed = [
        *map(json.dumps, payloads),
        *(make_trade_body(value) for value in values),
    ]
    texts = (
        well_formed
        + [text[:-1] for text in well_formed]
        + [text + "}" for text in well_formed]
    )
    raw_df = make_df(
        "trade_responses",
        [make_attempt(request_id, 1, text) for request_id, text in enumerate(texts)],
    )
    problems = {
        texts[request_id]: problem
        for request_id, problem in collect_sorted_rows(
            trade.validate_attempts(raw_df), "request_id", "problem"
        )
    }
    assert problems == {text: reference_trade_problem(text) for text in texts}


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.lists(json_values, max_size=4), min_size=15, max_size=15))
def test_industry_validation_accepts_only_arrays_of_objects(arrays):
    valid_df = industry.screen_responses(
        make_responses_df("industry_responses", *arrays)
    ).where("problem IS NULL")
    expected = [
        (n,)
        for n, array in enumerate(arrays)
        if len(array) > 1 and all(isinstance(element, dict) for element in array)
    ]
    assert collect_sorted_rows(valid_df, "response_id") == expected


def test_fx_fields_are_mapped_by_position():
    body = [
        {"z": "31/12/2017", "a": 3.3},
        {"z": "2/1/2018", "a": "3.27"},
        {"when": "29/02/2020", "rate": "4,5"},
    ]
    decoded_df = fx.SOURCE.decode(make_responses_df("fx_responses", body))
    assert_same_rows(
        decoded_df, [(0, 2, date(2018, 1, 2), 3.27), (0, 3, date(2020, 2, 29), None)]
    )


@pytest.mark.parametrize(
    ("element", "problem"),
    [
        ({"d": "31/02/2018", "v": 1}, "BAD_DATE"),
        ({"d": "1/1/18", "v": 1}, "BAD_DATE"),
        ({"d": None, "v": 1}, "BAD_DATE"),
        ({"v": 1, "d": "1/1/2018"}, "BAD_DATE"),
        ({"d": "1/1/2018", "v": 1, "series": "sale"}, "BAD_SHAPE"),
        ({"d": "1/1/2018"}, "BAD_SHAPE"),
        (None, "BAD_SHAPE"),
        (3, "BAD_JSON"),
    ],
)
def test_one_invalid_element_rejects_entire_fx_response(element, problem):
    validated_df = fx.screen_responses(
        make_responses_df("fx_responses", [{"d": "2/1/2018", "v": 3.2}, element])
    )
    assert collect_sorted_rows(validated_df, "problem") == [(problem,)]
    assert fx.decode_fx_json(validated_df).isEmpty()


def test_industry_header_keys_determine_columns():
    body = [
        {"ano": 2017, "producao_ton": 1},
        {"producao_ton": "5", "ano": 2018, "empregos_diretos": 9},
        {"ano": 1.5},
        {},
    ]
    decoded_df = industry.SOURCE.decode(
        make_responses_df("industry_responses", body, body[:1], [], None)
    )
    assert_same_rows(
        decoded_df,
        [(0, 1, 2018, 5, None, None), (0, 2, *[None] * 4), (0, 3, *[None] * 4)],
    )


def test_production_columns_use_first_matching_header():
    table = make_html_table(
        ["note", "producao_ton", "ano", "ano"],
        ["x", "1,234,567", "2020", "1999"],
        ["y", "1.5"],
        [],
    )
    decoded_df = production.SOURCE.decode(
        make_pages_df(table + make_html_table(["ano"], [2021]))
    )
    assert_same_rows(
        decoded_df.select("record_no", "ano", "producao_ton"),
        [(1, 2020, 1234567), (2, None, None), (3, None, None)],
    )


def test_production_html_is_parsed_leniently():
    ignored_html = f"<!-- {make_html_table(['ano'], [1])} --><script>'{make_html_table(['ano'], [2])}'</script><table-of-contents>"
    irregular_html = (
        '<TABLE summary="a > b"><THEAD><TR><TH scope=col>ano<TH>substancia</THEAD>'
    )
    irregular_html += "<tr><td>\n2020&nbsp;<td><i>A</i> &amp; B"
    decoded_df = production.SOURCE.decode(
        make_pages_df(ignored_html + irregular_html + "</TABLE>after")
    )
    assert collect_sorted_rows(decoded_df, "ano", "substancia") == [(2020, "A & B")]


def test_large_production_table_is_not_truncated():
    table = make_html_table(
        ["ano", "substancia"], *([n, "x"] for n in range(5000)), [5000, "y" * 200_000]
    )
    decoded_df = production.SOURCE.decode(make_pages_df(table))
    assert collect_sorted_rows(
        decoded_df.selectExpr("count(*)", "max(ano)", "max(length(substancia))")
    ) == [(5001, 5000, 200_000)]


def test_pages_without_a_table_are_reported():
    validated_df = production.screen_pages(
        make_pages_df(None, "<p>closed</p>", make_html_table(["ano"]))
    )
    assert_same_rows(
        validated_df.select("page_id", "problem"),
        [(0, "NO_TABLE"), (1, "NO_TABLE"), (2, "NO_RECORDS")],
    )


class FirstTableParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.rows = []
        self.tables = 0
        self.in_cell = False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tables += tag == "table"
        if self.tables == 1 and tag == "tr":
            self.rows.append([])
        if self.tables == 1 and tag in ("td", "th"):
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th")

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def test_production_decoder_matches_stdlib_html_parser(spark, larger_dir):
    raw_df = read_table(spark, larger_dir, "production_pages")
    expected = []
    for page_id, html in collect_sorted_rows(
        raw_df.where("http_status < 400"), "page_id", "html"
    ):
        rows = [
            [" ".join(cell.split()) for cell in row]
            for row in FirstTableParser(html or "").rows
        ]
        for record_no, row in enumerate(rows[1:], 1):
            cells = dict(zip(rows[0], row))
            values = {
                name: re.fullmatch(r"-?\d+", cells.get(name, "").replace(",", ""))
                for name in PRODUCTION_COLUMNS
            }
            values = {name: match and int(match[0]) for name, match in values.items()}
            expected.append(
                (
                    page_id,
                    record_no,
                    *(
                        values | {"substancia": cells.get("substancia") or None}
                    ).values(),
                )
            )
    assert expected
    assert_same_rows(production.SOURCE.decode(raw_df), expected)


def test_bulletin_decoder_skips_header_and_short_rows():
    grid = [
        ["Granito", "1", "2", "3"],
        None,
        ["short", "1", "2"],
        [" Bloco", "", None, "3", "extra"],
        [None] * 4,
    ]
    raw_rows = [
        make_landed_row(bulletin_id=1, page=1, mes="2024-01", grids=[None, [], grid]),
        make_landed_row(bulletin_id=2, page=1, mes="2024-01", grids=None),
        make_landed_row(404, bulletin_id=3, page=1, mes="2024-01", grids=[grid]),
    ]
    assert_same_rows(
        bulletins.SOURCE.decode(make_df("bulletin_pages", raw_rows)),
        [
            (1, 1, 3, 4, "2024-01", " Bloco", "", None, "3"),
            (1, 1, 3, 5, "2024-01", *[None] * 4),
        ],
    )


def test_readable_bulletin_batches_are_unioned_by_name():
    first_df = make_df("mes string, produto string", [("m", "a")])
    second_df = make_df("produto string", [("a",), ("a",)])
    assert_same_rows(
        bulletins.union_bulletins([first_df, None, second_df]),
        [("m", "a"), (None, "a"), (None, "a")],
    )
    with pytest.raises(MissingDataError):
        bulletins.union_bulletins([None])


def test_target_markets_can_be_read_from_csv(spark, tmp_path):
    csv_path = tmp_path / "markets.csv"
    header = "pais,mercado_bi_usd,crescimento_anual,risco_geopolitico\n"
    csv_path.write_text(header + '"Alba, República de",2.5,0.1,0.2\n', encoding="utf-8")
    assert collect_sorted_rows(read_markets(spark, str(csv_path))) == [
        ("Alba, República de", 2.5, 0.1, 0.2)
    ]
    csv_path.write_text(header + "Alba,large,0.1,0.2\n", encoding="utf-8")
    with pytest.raises(Exception, match=r"markets\.csv"):
        collect_sorted_rows(read_markets(spark, str(csv_path)))


@pytest.mark.parametrize(
    "leftover", [',"x":1', ',"complete":true} <html>', '],"x":[1', ",1"]
)
def test_all_json_decoders_reject_trailing_content(leftover):
    # The bodies are corrupted on purpose.
    validated_dfs = [
        trade.validate_attempts(
            make_df(
                "trade_responses",
                [make_attempt(1, 1, make_trade_body(make_trade_record()) + leftover)],
            )
        ),
        fx.screen_responses(
            make_responses_df(
                "fx_responses", '[{"day": "02/01/2024", "rate": 5}]' + leftover
            )
        ),
        industry.screen_responses(
            make_responses_df(
                "industry_responses", '[{"ano": "Year"}, {"ano": 2024}]' + leftover
            )
        ),
    ]
    assert [collect_sorted_rows(df, "problem") for df in validated_dfs] == [
        [("BAD_JSON",)]
    ] * 3


def test_codes_are_normalized_only_when_sent_as_json_numbers():
    codes = [(249.0, 6.8021e7), ("249.0", "6802.0"), ("007", "6.8021E7"), (7, 68020001)]
    body = make_trade_body(
        *(
            make_trade_record(countryCode=country_code, ncmCode=ncm_code)
            for country_code, ncm_code in codes
        )
    )
    decoded_df = trade.SOURCE.decode(
        make_df(
            "trade_responses",
            [make_attempt(1, 1, body.replace("68020001", "6.8020001E7"))],
        )
    )
    assert collect_sorted_rows(decoded_df, "country_code", "ncm_code") == [
        ("249", "68021000"),
        ("249.0", "6802.0"),
        ("7", "68020001"),
    ]


def test_character_references_may_have_any_number_of_leading_zeros():
    cell = f"&#{'0' * 30}225;&#x{'0' * 30}E9;&#{'9' * 30};"
    decoded_df = production.SOURCE.decode(
        make_pages_df(make_html_table(["ano", "substancia"], [2024, cell]))
    )
    assert collect_sorted_rows(decoded_df, "substancia") == [("áé\ufffd",)]
