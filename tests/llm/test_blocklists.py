"""Test URL rule tables against a brute-force match of every URL with every rule. All hosts and lists are synthetic."""

import random
from itertools import product

import pytest

from marginbook.llm.blocklists import match_longest_rules, read_rules
from marginbook.llm.urls import Rule, classify_urls

RULES = "verdict string, host string, path string"
PLACES = "host string, path string"
HOSTS = [
    ".".join(labels)
    for count in (1, 2, 3)
    for labels in product(["a", "ba", "", "é"], repeat=count)
]
PATHS = [
    "",
    *(
        "/" + "".join(letters)
        for count in range(3)
        for letters in product("x/😀", repeat=count)
    ),
]


def random_rules(count: int) -> list[Rule]:
    rng = random.Random(count)
    return [
        Rule(*map(rng.choice, (["allow", "block"], HOSTS[:20], PATHS)))
        for _ in range(count)
    ]


def find_best_matching_rule(
    rules: list[Rule], host: str, path: str
) -> tuple[str, str] | None:
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_match = min(
        matches,
        key=lambda rule: (-len(str(rule)), rule.verdict == "allow", str(rule)),
        default=None,
    )
    return best_match and (str(best_match), best_match.verdict)


@pytest.mark.parametrize("count", [0, 12, 200])
def test_longest_matching_rule_takes_precedence(spark, count):
    rules = random_rules(count)
    host_paths = [*product(HOSTS, PATHS), ("a." * 5_000 + "a", "/x" * 50_000)]
    actual = match_longest_rules(
        spark.createDataFrame(host_paths * 2, PLACES),
        spark.createDataFrame(rules, RULES),
    ).collect()
    expected = [
        (*host_path, rule)
        for host_path in host_paths
        if (rule := find_best_matching_rule(rules, *host_path))
    ]
    assert sorted((row.host, row.path, tuple(row.rule)) for row in actual) == sorted(
        expected
    )


def test_rule_dataframe_and_rule_list_classify_identically(spark):
    urls = [
        None,
        "no scheme",
        *(
            f"https://{host.upper()}{path}?q"
            for host, path in product(HOSTS[:30], PATHS)
        ),
    ]
    rows = [(i, url, i % 3 == 0, "own") for i, url in enumerate(urls * 2)]
    pages_df = spark.createDataFrame(
        rows, "id long, url string, is_bad boolean, rule string"
    )
    rules = random_rules(30)
    actual_df, expected_df = (
        classify_urls(pages_df, ruleset).orderBy("id")
        for ruleset in (spark.createDataFrame(rules, RULES), rules)
    )
    assert actual_df.collect() == expected_df.collect()


def test_handles_urls_and_rules_skewed_to_one_host(spark):
    urls_df = spark.range(200_000).selectExpr(
        "id", "'videos.example' AS host", "concat('/v/', id, '/') AS path"
    )
    rules_df = urls_df.filter("id % 2 = 0").selectExpr(
        "'block' AS verdict", "host", "path"
    )
    counts_df = match_longest_rules(urls_df, rules_df).selectExpr(
        "count(*)", "count_if(rule.name = concat(host, path))"
    )
    assert tuple(counts_df.first()) == (100_000, 100_000)


def test_rules_with_nulls(spark):
    urls_df = spark.createDataFrame([("shop.example", ""), ("", "")], PLACES)
    rules_df = spark.createDataFrame(
        [("block", "Example", None), ("allow", None, "")], RULES
    )
    assert match_longest_rules(urls_df, rules_df).collect() == [
        ("shop.example", "", ("example", "block"))
    ]
    with pytest.raises(ValueError, match="2 rules"):
        match_longest_rules(
            urls_df,
            spark.createDataFrame([(None, "a", "/"), ("deny", "a", "/")], RULES),
        )


def test_read_rules_parses_common_blocklist_formats(spark, tmp_path):
    entries = {
        "Ads.Example": ("ads.example", ""),
        "  *.spam.example  # since May": ("spam.example", ""),
        "0.0.0.0\ttracker.example": ("tracker.example", ""),
        "https://forum.example/Tags/": ("forum.example", "/Tags/"),
        "192.0.2.7/files": ("192.0.2.7", "/files"),
    }
    ignored_lines = [
        "",
        "# a comment",
        "two words",
        "videos.example/watch?v=1",
        "https://app.example/#spam",
        "https:///x",
    ]
    (tmp_path / "domains").write_text(
        "\r\n".join([*ignored_lines, *entries]), encoding="utf-8"
    )
    assert read_rules(spark, str(tmp_path), "allow").collect() == [
        ("allow", *entry) for entry in entries.values()
    ]
