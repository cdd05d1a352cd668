import pytest

from stonetrade import cli
from stonetrade.plans.catalog import named_queries
from stonetrade.sources.base import table_path
from tests.comparing import assert_matches_sql, collect_sorted_rows


def test_end_to_end_from_landed_responses_to_sql_query(
    spark, untidy_dir, tmp_path, capsys
):
    bronze_arg, silver_arg, gold_arg = (
        f"--{layer}={tmp_path}/{layer}" for layer in ("bronze", "silver", "gold")
    )
    markets_arg = f"--markets={table_path(untidy_dir, 'target_markets')}"

    assert cli.main(["refresh", bronze_arg, silver_arg, gold_arg, markets_arg]) == 1
    assert "without bronze data for: trade, fx" in capsys.readouterr().err

    assert cli.main(["import-bronze", f"--data={untidy_dir}", bronze_arg]) == 0
    assert (
        cli.main(["refresh-fact", bronze_arg, gold_arg, f"--save={tmp_path}/fact"]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/fact").drop("is_new"),
        untidy_dir,
        "gold_export_fact",
    )

    assert (
        cli.main(["ingest", f"--landed={untidy_dir}", bronze_arg, "--batch-id=new"])
        == 0
    )
    assert (
        cli.main(
            [
                "run",
                f"--landed={untidy_dir}",
                f"--lake={tmp_path}",
                markets_arg,
                "--batch-id=new",
            ]
        )
        == 0
    )
    statement = "SELECT country_name FROM gold_destination_ranking WHERE year > :year AND country_name LIKE :name"
    capsys.readouterr()
    assert (
        cli.main(
            ["sql", gold_arg, statement, "--set", "year=2000", "--set", "name=%d'%"]
        )
        == 0
    )
    assert "Côte d'Or" in capsys.readouterr().out
    assert cli.main(["sql", gold_arg, "DROP VIEW gold_export_fact"]) == 1


def test_named_query_accepts_only_known_options(spark, untidy_dir, tmp_path):
    options = ["--set", "base_year=2019", "--set", "dimension=state"]
    assert (
        cli.main(
            [
                "query",
                "compare_years",
                f"--data={untidy_dir}",
                *options,
                f"--save={tmp_path}/result",
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(
        result_df.select("dimension", "base_year", "target_year").distinct()
    ) == [("state", 2019, 2024)]
    with pytest.raises(SystemExit):
        cli.main(
            ["query", "compare_years", f"--data={untidy_dir}", "--set", "colour=red"]
        )


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_dashboard_queries_accept_selection_and_comparison_options(
    spark, untidy_dir, tmp_path
):
    def run_query(name, *options):
        set_args = [f"--set={option}" for option in options]
        assert (
            cli.main(
                [
                    "query",
                    name,
                    f"--data={untidy_dir}",
                    *set_args,
                    f"--save={tmp_path}/{name}",
                ]
            )
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    top_countries_df = run_query(
        "overview_top_countries",
        """selection={"years": [2020, 2024], "countries": ["Côte d'Or"]}""",
    )
    assert collect_sorted_rows(top_countries_df, "filter_id", "country_name") == [
        (0, "Côte d'Or")
    ]
    year_options = "base_year=2019", "target_year=2021"
    totals_df = run_query("comparison_totals", *year_options)
    leaders_df = run_query("comparison_leaders", *year_options, "dimension=state")
    assert collect_sorted_rows(totals_df, "base_year", "target_year") == [(2019, 2021)]
    assert sum(row.fob_target for row in leaders_df.collect()) == pytest.approx(
        totals_df.first().total_target
    )
