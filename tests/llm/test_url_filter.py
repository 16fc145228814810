import random

from tallyseal.llm.prefix_sweep import (
    _replicate_open_events,
    _build_sorted_events,
    find_matching_prefixes,
)
from tallyseal.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.support import (
    collect_sorted_rows,
    session_settings,
    table,
    count_rows_per_partition,
)

PAGES_SCHEMA = "page_id bigint, url string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("Example.org", "/", "block"),
        ("example.org", "/", "allow"),
        ("docs.example.org", None, "allow"),
        ("org", "/a/very/long/path/indeed", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    # Synthetic test URLs.
    cases = {
        "https://EXAMPLE.org/x?y=/z#w": ("example.org", "/x", "example.org/", "block"),
        "https://a.docs.example.org": (
            "a.docs.example.org",
            "",
            "docs.example.org",
            "allow",
        ),
        "a://docs.example.org/a/very/long/path/indeed": (
            "docs.example.org",
            "/a/very/long/path/indeed",
            "org/a/very/long/path/indeed",
            "block",
        ),
        "https://notexample.org/": ("notexample.org", "/", None, "review"),
        "https://example.org?next=http://b/": ("example.org", "", None, "review"),
        "https://É.net/": ("É.net", "/", None, "review"),
        "example.org/": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    result_df = apply_url_rules(
        table(spark, PAGES_SCHEMA, *enumerate(cases)),
        table(spark, RULE_SCHEMA, *rules),
        default="review",
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


def test_nested_rules_match_brute_force_reference(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "ab", "b", "a-b"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("xé/", k=rng.randint(0, max_path_length))
        )

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [generate_host_and_path(4, 5) for _ in range(800)] + [("a.a.b", "/xx")] * 400

    def match_brute_force(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2], len(rule[0])),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "allow")

    pages_df = table(
        spark,
        PAGES_SCHEMA,
        *((i, f"http://{host}{path}") for i, (host, path) in enumerate(urls)),
    )
    with session_settings(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            apply_url_rules(pages_df, table(spark, RULE_SCHEMA, *rules))
        )
    assert actual == [(i, *url, *match_brute_force(*url)) for i, url in enumerate(urls)]


def test_returns_all_matching_prefixes_shortest_first(spark):
    points_df = table(
        spark, "key string, point int", ("abc", 1), ("ab", 2), ("b", 3), ("", 4)
    )
    prefixes_df = table(
        spark,
        "key string, entry string",
        *((key, key) for key in ("", "a", "abc", "abd")),
    )
    result_df = find_matching_prefixes(points_df, prefixes_df)
    assert collect_sorted_rows(result_df, "point", "entries") == [
        (1, ["", "a", "abc"]),
        (2, ["", "a"]),
        (3, [""]),
        (4, [""]),
    ]


def test_broad_prefix_is_replicated_without_partition_skew(spark):
    points_df = spark.range(100_000, numPartitions=4).selectExpr(
        "concat('com.site', id) AS key", "id AS point"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        events_df = _build_sorted_events(
            points_df, table(spark, "key string, entry int", ("com.", 1))
        )
    partition_sizes = count_rows_per_partition(_replicate_open_events(events_df))
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )
