import math

import pytest

from stonetrade.operators import cleaning, currency, facts, quality, revisions
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import export, make_fact_df, make_df, make_fx_quote, make_sale


def bronze(*records):
    return make_df("bronze_exports", records)


def test_clean_exports_requires_tariff_code_and_finite_positive_measures():
    invalid_records = [
        export(**{measure: value})
        for measure in ("fob", "kg")
        for value in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    null_dimensions_record = export(year=None, country_name=None, state=None)
    cleaned_df = cleaning.clean_exports(
        bronze(
            *invalid_records,
            export(ncm_code=None),
            null_dimensions_record,
            export(month=3),
            export(month=3)
        )
    )
    assert_same_rows(
        cleaned_df.select("year_month", "fob_usd"),
        [(None, 100.0), ("2024-03", 100.0), ("2024-03", 100.0)],
    )


@pytest.mark.parametrize(
    ("usual", "count", "last", "repaired"),
    [
        ((10.0, 1.0), 11, (2000.0, 2.0), 185.0),
        ((1000.0, 1.0), 11, (10.0, 1.0), 917.5),
        ((10.0, 1.0), 9, (1000.0, 1.0), 1000.0),
        ((10.0, 1.0), 0, (1000.0, 1.0), 1000.0),
    ],
)
def test_outlier_fob_is_imputed_from_mean_price(usual, count, last, repaired):
    cleaned_df = cleaning.clean_exports(
        bronze(*[export(*usual)] * count, export(*last))
    )
    assert_same_rows(
        cleaned_df.select("fob_usd", "weight_kg"),
        [usual] * count + [(repaired, last[1])],
    )


def test_constant_price_has_no_outliers_despite_floating_point_error():
    bronze_df = bronze(*[export(0.1, 1.0)] * 50, export(0.3, 3.0))
    assert collect_sorted_rows(
        cleaning.unit_price_stats(cleaning.valid_exports(bronze_df)), "std_price"
    ) == [(0.0,)]
    assert quality.price_repair_audit(bronze_df).isEmpty()


def test_outlier_imputation_is_unchanged_with_broadcast_disabled(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    cleaned_df = cleaning.clean_exports(
        bronze(*[export(10.0, 1.0)] * 11, export(2000.0, 2.0))
    )
    assert collect_sorted_rows(cleaned_df, "fob_usd") == [(10.0,)] * 11 + [(185.0,)]


def test_missing_fx_rate_falls_back_to_mean_of_monthly_means():
    quotes = [
        ("2024-01-02", 4.0),
        ("2024-01-03", 4.2),
        ("2024-01-04", 4.4),
        ("2024-02-01", 5.0),
        ("2024-04-01", None),
        (None, 99.0),
    ]
    rates_df = currency.monthly_fx(
        make_df("bronze_fx", [make_fx_quote(*quote) for quote in quotes])
    )
    exports_df = make_fact_df(
        *(make_sale(100, month=month) for month in (1, 1, 3, 4, None))
    )
    assert_same_rows(
        facts.build_export_fact(exports_df, rates_df).select(
            "month", "fx_rate", "fob_brl"
        ),
        [(1, 4.2, 840.0), (3, 4.6, 460.0), (4, 4.6, 460.0), (None, 4.6, 460.0)],
    )
    assert set(
        collect_sorted_rows(
            facts.build_export_fact(exports_df, rates_df.limit(0)), "fx_rate", "fob_brl"
        )
    ) == {(None, None)}


def test_forward_fill_never_uses_future_rates():
    rates_df = make_df(
        "year_month string, fx_rate double",
        [("2024-02", 5.0), ("2024-03", None), ("2024-06", 6.0)],
    )
    filled_df = currency.forward_fill_rate(
        make_fact_df(*(make_sale(10, month=month) for month in (1, 2, 5))), rates_df
    )
    expected = [(1, None, None), (2, "2024-02", 50.0), (5, "2024-02", 50.0)]
    assert_same_rows(
        filled_df.select("month", "rate_month", "carried_fob_brl"), expected
    )


@pytest.mark.parametrize(
    ("loaded", "kept", "gap", "status"),
    [(1000.0, 990, 1.0, "OK"), (1000.0, 989, 1.1, "WARN"), (0.0, 0, None, "SKIPPED")],
)
def test_reconciliation_warns_only_when_difference_exceeds_one_percent(
    loaded, kept, gap, status
):
    reconciliation_df = quality.reconcile_fob(
        bronze(export(loaded), export(math.nan)), make_fact_df(make_sale(kept))
    )
    assert_same_rows(reconciliation_df, [(loaded, kept, gap, status)])


def test_batch_is_duplicate_only_if_rows_and_their_counts_match():
    row_a = export(country_name=None, continent="X")
    row_b = export(country_name="X", continent=None)
    batches = {
        "a": [row_a, row_a, row_b],
        "b": [row_a, row_b, row_b],
        "c": [row_b, row_a, row_a],
        "d": [row_a, row_b, row_a],
        "e": [row_a, row_b],
    }
    bronze_df = bronze(
        *(
            {**record, "batch_id": batch_id}
            for batch_id, rows in batches.items()
            for record in rows
        )
    )
    expected = [
        ("a", 1, None),
        ("b", 1, None),
        ("c", 1, "a"),
        ("d", 1, "a"),
        ("e", 0, None),
    ]
    assert_same_rows(
        quality.batch_quality(bronze_df).select("batch_id", "repeated_rows", "copy_of"),
        expected,
    )


def test_revision_history_adds_version_only_when_fob_changes_at_cent_precision():
    batch_amounts = [
        ("b1", 10.0),
        ("b2", 10.001),
        ("b3", 6.0),
        ("b3", 6.0),
        ("b4", 10.0),
    ]
    totals_df = revisions.batch_totals(
        bronze(
            *(
                export(fob, batch_id=batch_id, state=None)
                for batch_id, fob in batch_amounts
            )
        )
    )
    history_df = revisions.revision_history(totals_df).select(
        "version", "fob_usd", "valid_from", "valid_to"
    )
    assert_same_rows(
        history_df,
        [(1, 10.0, "b1", "b3"), (2, 12.0, "b3", "b4"), (3, 10.0, "b4", None)],
    )
