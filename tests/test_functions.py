import html
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stonetrade.functions import markup, months, numeric
from stonetrade.functions.payloads import parse_json
from stonetrade.functions.text import plain_form
from tests.samples import make_df


def assert_maps(column_fn, data_type, cases):
    """Assert that `column_fn` maps each key of `cases`, in a column of type `data_type`, to its expected value."""
    results = (
        make_df(f"x {data_type}", [(input_value,) for input_value in cases])
        .select(column_fn(F.col("x")))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_is_positive_requires_finite_value_above_zero():
    cases = {
        1e-300: True,
        0.0: False,
        -1.0: False,
        math.inf: False,
        math.nan: False,
        None: None,
    }
    assert_maps(numeric.is_positive, "double", cases)


def test_round_half_up_rounds_ties_away_from_zero_despite_floating_point_error():
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        0.145 * 3: 0.44,
        1.00499: 1.0,
        math.inf: math.inf,
        None: None,
    }
    assert_maps(lambda x: numeric.round_half_up(x, 2), "double", cases)


def test_round_half_up_matches_decimal_across_magnitudes():
    rng = random.Random(1)
    decimals = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 1000
        for digits in range(1, 15)
        for _ in range(200)
    ]
    cases = {
        float(value): float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in decimals
    }
    assert_maps(lambda x: numeric.round_half_up(x, 2), "double", cases | {1e300: 1e300})
    assert_maps(
        lambda x: numeric.round_half_up(x, 2).cast("string"), "double", {-0.001: "0.0"}
    )


def test_round_half_even_rounds_ties_to_even_despite_floating_point_error():
    assert_maps(
        lambda x: numeric.round_half_even(x, 1),
        "double",
        {0.25: 0.2, 0.35: 0.4, -0.25: -0.2, 0.15 * 3: 0.4},
    )


def test_parse_printed_number():
    valid_cases = {
        "1.234,56": 1234.56,
        "1234.56": 1234.56,
        " 7 ": 7.0,
        "-1.000,5": -1000.5,
        "1.234": 1.234,
    }
    invalid_inputs = [
        "",
        "-",
        "1.234.567",
        "US$ 90",
        "1,2,3",
        "1,",
        ".5",
        "+1",
        "1e3",
        "7\n",
        "\t7",
        "٣",
        None,
    ]
    assert_maps(
        numeric.parse_printed_number,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_number():
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "4,9",
        "true",
        None,
    ]
    assert_maps(
        numeric.parse_number,
        "string",
        {"3": 3.0, " -1.5 ": -1.5, "1.2E3": 1200.0} | dict.fromkeys(invalid_inputs),
    )


def test_parse_whole_number():
    valid_cases = {
        "2018": 2018,
        "2018.0": 2018,
        "2.018e3": 2018,
        "-7": -7,
        "9007199254740993": 2**53 + 1,
    }
    invalid_inputs = ["2018.5", "1.234.567", "", "n/d", "1" * 30, "1e400", None]
    assert_maps(
        numeric.parse_whole_number,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_only_valid_month_labels_round_trip():
    cases = {"2024-01": "2024-01", "2023-12": "2023-12"} | dict.fromkeys(
        ["2024-13", "2024-00", "2024-1", "2024-01\n", ""]
    )
    assert_maps(
        lambda label: months.month_label(months.parse_month(label)), "string", cases
    )


def test_plain_form_normalizes_case_accents_and_whitespace():
    cases = {
        " MÁRMORE \n Branco": "marmore branco",
        "Mármore ": "marmore",
        "Łódź": "łodz",
        "": "",
        None: None,
    }
    assert_maps(plain_form, "string", cases)


def test_decode_entities_matches_html_unescape():
    texts = [
        "a &amp; b",
        "&amp;lt;",
        "&#225;&#xE1;&aacute;",
        "&#128512;",
        "R&D",
        "&",
        "&&amp;",
        "&unknown;",
        "&#0;",
        "&#55296;",
    ]
    assert_maps(
        markup.decode_entities, "string", {text: html.unescape(text) for text in texts}
    )


def test_cell_text_strips_tags_before_decoding_entities():
    cases = {
        "<b title='a>b'>x</b>\n&nbsp;y ": "x y",
        "&lt;b&gt;": "<b>",
        "1 < 2": "1 < 2",
        "<br/>&nbsp;": None,
    }
    assert_maps(markup.cell_text, "string", cases)


# These payloads are intentionally malformed.
@pytest.mark.parametrize(
    "body",
    ["[1", "[1] 2", "[1]]", "[1]}", "[1,]", "['1']", "[NaN]", "[01]", "", " ", None],
)
def test_parse_json_returns_null_for_malformed_input(body):
    assert_maps(
        lambda text: parse_json(text, "array<string>"),
        "string",
        {body: None, ' [1, "a"]\n': ["1", "a"]},
    )
