"""All hosts and list entries here are synthetic test data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stonetrade.llm.url_lists import ACTIONS, flag_blocked_captures, validity_intervals

SECONDS_PER_DAY = 86_400


def make_timestamped_df(spark, rows, schema, *day_columns):
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumns(
        {
            name: F.timestamp_seconds(F.col(name) * SECONDS_PER_DAY)
            for name in day_columns
        }
    )


def make_change_log(spark, rows):
    schema = "pattern string, action string, effective_at long, expires_at long"
    return make_timestamped_df(spark, rows, schema, "effective_at", "expires_at")


def count_url_verdicts(spark, captures, changes, **options):
    capture_rows = [(url, day, day) for url, day in captures]
    captures_df = make_timestamped_df(
        spark, capture_rows, "url string, day long, fetched_at long", "fetched_at"
    )
    conflicting_df = captures_df.selectExpr(
        "*", "1 AS target", "2 AS salt", "3 AS blocked"
    )
    rows = flag_blocked_captures(conflicting_df, changes, **options).collect()
    assert all((row.target, row.salt) == (1, 2) for row in rows)
    return Counter((row.url, row.day, row.blocked, row.list_entry) for row in rows)


@pytest.mark.parametrize(
    "options", [{}, {"cell_rows": 1}], ids=["whole periods", "split periods"]
)
def test_blocked_flags_match_change_log_replay_for_each_capture(
    spark, set_conf, options
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(4)
    hosts = ["hot.test"] * 4 + [
        "a.hot.test",
        "b.a.hot.test",
        "shot.test",
        "cold.test",
        "test",
    ]
    paths = ["", "", "/x", "/x/y", "/xy"]
    changes = []
    for _ in range(150):
        day = rng.randrange(-100, 300, 5)
        expiry = rng.choice([None, None, day, day + 5, day + 100])
        changes.append(
            (rng.choice(hosts) + rng.choice(paths), rng.choice(ACTIONS), day, expiry)
        )
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-120, 420))
        for _ in range(1500)
    ]

    def replay_changes(host, path, day):
        state = {}
        for pattern, action, effective_day, expiry in sorted(
            changes, key=change_sort_key
        ):
            if effective_day <= day:
                state[pattern] = action if expiry is None or day < expiry else "remove"
        matching_entries = [
            (entry_host.count("."), len(entry_path), action == "block", pattern)
            for pattern, action in state.items()
            for entry_host, slash, entry_path in [pattern.partition("/")]
            if action != "remove"
            and f".{host}".endswith(f".{entry_host}")
            and f"{path}/".startswith(f"{slash}{entry_path}/")
        ]
        return (
            f"https://{host}{path}",
            day,
            *max(matching_entries, default=(0, 0, False, None))[2:],
        )

    def change_sort_key(change):
        return change[2], ACTIONS.index(change[1]), change[3] is None, change[3] or 0

    expected = [replay_changes(*capture) for capture in captures]
    assert count_url_verdicts(
        spark, [row[:2] for row in expected], make_change_log(spark, changes), **options
    ) == Counter(expected)


def test_handles_edge_case_urls_and_list_entries(spark):
    changes = [
        ("HTTP://*.Bad.test./", " Block", 0, None),
        ("ok.test/ads", "block", 0, None),
        ("2.3", "block", 0, None),
    ]
    changes += [
        ("gone.test", "block", 0, 50),
        (None, "block", 0, None),
        ("", "block", 0, None),
    ]
    changes += [
        ("ok.test", None, 0, None),
        ("ok.test", "block", None, None),
        ("ok.test", "frown", 0, None),
    ]
    expected = [
        (" https://me@WWW.BAD.TEST.:8080?x=/y#z", 0, True, "bad.test"),
        ("bad.test", -1, False, None),
        ("http://bad.test@ok.test/?u=bad.test", 1, False, None),
        ("//ok.test/x/..//./%61ds/1", 1, True, "ok.test/ads"),
        ("http://ok.test/%zz", 1, False, None),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 1, True, "bad.test"),
        ("http://10.1.2.3/", 1, False, None),
        ("http://bad.test", None, True, "bad.test"),
        ("http://gone.test", None, False, None),
        ("", 1, False, None),
        (None, None, False, None),
    ] * 2
    assert count_url_verdicts(
        spark, [row[:2] for row in expected], make_change_log(spark, changes)
    ) == Counter(expected)


def test_empty_tables(spark):
    assert count_url_verdicts(
        spark, [("a.test", 1)], make_change_log(spark, []).drop("expires_at")
    ) == {("a.test", 1, False, None): 1}
    assert not count_url_verdicts(
        spark, [], make_change_log(spark, [("a.test", "block", 0, None)])
    )


def test_cell_rows_must_be_positive(spark):
    with pytest.raises(ValueError, match="cell_rows"):
        count_url_verdicts(spark, [], make_change_log(spark, []), cell_rows=0)


def test_change_log_produces_disjoint_validity_intervals(spark):
    changes = [
        ("block", 1, None),
        ("allow", 2, None),
        ("remove", 100, None),
        ("block", 200, 210),
        ("block", 400, None),
    ]
    intervals = validity_intervals(
        make_change_log(spark, [("a.test", *change) for change in changes + changes])
    )
    day_intervals = intervals.select(
        "action",
        *(
            F.unix_seconds(bound) / SECONDS_PER_DAY
            for bound in ("valid_from", "valid_to")
        ),
    )
    assert set(day_intervals.collect()) == {
        ("block", 1, 2),
        ("allow", 2, 100),
        ("block", 200, 210),
        ("block", 400, None),
    }
