from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from livetally.llm.__main__ import main
from livetally.llm.url_filters import ACTIONS, filter_captures, validity_intervals
from tests.llm.corpora import create_df

# All filter lists and URLs in this module are synthetic test data.
ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz,"
    " category string"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hour)


def test_entries_are_valid_until_superseded_or_expired(spark):
    history = [
        ("a.test", "block", timestamp_at_hour(1)),
        ("A.test.", "block", timestamp_at_hour(1)),
        ("a.test", "allow", timestamp_at_hour(1)),
        ("a.test", "remove", timestamp_at_hour(5)),
        ("a.test", "block", timestamp_at_hour(100), timestamp_at_hour(110)),
        ("https://a.test/", "allow", timestamp_at_hour(200)),
        ("a.test", "shrug", timestamp_at_hour(300)),
        ("a.test", "block", None),
        (None, "block", timestamp_at_hour(0)),
    ]
    intervals_df = validity_intervals(create_df(spark, history, ENTRIES_SCHEMA))
    assert sorted(
        intervals_df.select("valid_from", "valid_to", "action").collect()
    ) == [
        (timestamp_at_hour(1), timestamp_at_hour(5), "block"),
        (timestamp_at_hour(100), timestamp_at_hour(110), "block"),
        (timestamp_at_hour(200), None, "allow"),
    ]


def test_verdicts_match_per_capture_replay_of_random_history(spark):
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]

    def random_timestamp() -> datetime:
        return timestamp_at_hour(6 * rng.randrange(80))

    history = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(ACTIONS),
            random_timestamp(),
            expiry,
        )
        for expiry in [None] * 80 + [random_timestamp() for _ in range(40)]
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), random_timestamp()) for _ in range(1500)
    ]

    def expected_verdict(host, path, fetched_at) -> str:
        latest_actions = {}
        sorted_history = sorted(
            history, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or datetime.max)
        )
        for domain, prefix, action, listed_at, expiry in sorted_history:
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{prefix}/"
            )
            if is_match and listed_at <= fetched_at:
                latest_actions[len(domain), len(prefix)] = (
                    "remove" if expiry and expiry <= fetched_at else action
                )
        active_actions = [
            action for _, action in sorted(latest_actions.items()) if action != "remove"
        ]
        return active_actions[-1] if active_actions else "unlisted"

    verdicts_df = filter_captures(
        create_df(
            spark,
            ((f"http://{host}{path}", ts) for host, path, ts in captures),
            CAPTURES_SCHEMA,
        ),
        create_df(
            spark,
            ((host + path, *rest) for host, path, *rest in history),
            ENTRIES_SCHEMA,
        ),
    )
    expected = [
        (f"http://{h}{p}", ts, expected_verdict(h, p, ts)) for h, p, ts in captures
    ]
    assert Counter(row[:3] for row in verdicts_df.collect()) == Counter(expected)
    assert {row[2] for row in expected} == {"block", "allow", "unlisted"}


def test_handles_edge_case_captures(spark):
    expected_kept = {
        ("HTTPS://user:word@WWW.Bad.Test.:8080/x?y#z", timestamp_at_hour(2)): False,
        ("bad.test?q=/", timestamp_at_hour(2)): False,
        (
            "http://" + "a." * 3000 + "bad.test" + "/b" * 3000,
            timestamp_at_hour(2),
        ): False,
        ("http://[2001:db8::1]:80/", timestamp_at_hour(2)): False,
        ("http://bad.test/", None): False,
        ("http://bad.test/", timestamp_at_hour(0)): True,
        ("http://bad.test@good.test/bad.test", timestamp_at_hour(2)): True,
        ("http://notbad.test/", timestamp_at_hour(2)): True,
        ("", timestamp_at_hour(2)): True,
        (None, None): True,
    }
    blocklist = [
        (host, "block", timestamp_at_hour(1)) for host in ("bad.test", "[2001:DB8::1]")
    ]
    entries_df = create_df(spark, blocklist, ENTRIES_SCHEMA)
    captures_df = create_df(spark, [*expected_kept] * 2, CAPTURES_SCHEMA)
    captures_df = captures_df.withColumns(
        dict.fromkeys(["moment", "held", "row", "kept"], F.lit("mine"))
    )
    rows = filter_captures(captures_df, entries_df).collect()
    assert Counter((row[:2], row.kept) for row in rows) == Counter(
        [*expected_kept.items()] * 2
    )
    assert {row.moment for row in rows} == {"mine"}
    assert filter_captures(captures_df, entries_df.limit(0)).filter(
        "kept"
    ).count() == len(rows)
    assert filter_captures(captures_df.limit(0), entries_df).isEmpty()


def test_equivalent_urls_get_same_verdict(spark, tmp_path):
    blocked = [
        "bad.test",
        "a.test/private",
        "a.test/c++/caf%C3%A9",
        "a.test/%E9",
        "a.test/x/y",
    ]
    history = [
        *((pattern, "block", timestamp_at_hour(1)) for pattern in blocked),
        ("bad.test/open", "allow", timestamp_at_hour(1)),
    ]
    verdicts = {
        "bad.test/open/./page": "allow",
        "bad.test/open/../page": "block",
        "bad.test/open/%2e%2E/page": "block",
        "%42ad%2Etest/": "block",
        "a.test/%70rivate/100%/%FF": "block",
        "a.test/../one/two/../.././private": "block",
        "a.test/private/..": "unlisted",
        "a.test/c%2b%2B/café": "block",
        "a.test/c%20%20/café": "unlisted",
        "a.test/%E9": "block",
        "a.test/%E8": "unlisted",
        "a.test/x%2fy": "unlisted",
    }
    captures = ((f"http://{url}", timestamp_at_hour(2)) for url in verdicts)
    create_df(spark, captures, CAPTURES_SCHEMA).write.parquet(
        f"{tmp_path}/captures.parquet"
    )
    create_df(spark, history, ENTRIES_SCHEMA).write.parquet(
        f"{tmp_path}/url_list.parquet"
    )
    main(["url_verdicts", str(tmp_path), f"{tmp_path}/judged"])
    rows = spark.read.parquet(f"{tmp_path}/judged").collect()
    assert {row.url.removeprefix("http://"): row.verdict for row in rows} == verdicts
