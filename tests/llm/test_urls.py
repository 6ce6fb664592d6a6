"""Tests for URL classification against a recursive reference implementation, on synthetic sites with crawler traps."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from marginbook.llm import queries
from marginbook.llm.path_tree import Similarity, Tally, merge_branches
from marginbook.llm.urls import Rule, TemplateSettings, classify_urls, learn_templates
from tests.llm.corpus import sort_rows, prose, with_conflicting_columns


def reference_url_parts(url: str | None) -> tuple[str, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path


def reference_branches(paths: set[str], settings: TemplateSettings) -> dict[str, tuple]:
    min_support = max(settings.min_paths, math.ceil(len(paths) * settings.min_share))
    segment_counts = Counter(
        depth_segment
        for path in paths
        for depth_segment in enumerate(path[1:].split("/"))
    )

    def generalize(depth: int, segment: str) -> str:
        stem, extension = re.fullmatch(
            r"(?s)(.*?)(\.[A-Za-z][A-Za-z0-9]{0,4}|)", segment
        ).groups()
        wildcard = ("{n}" if re.fullmatch("[0-9]+", stem) else "*") + extension
        return (
            segment
            if segment_counts[depth, segment] >= min_support or not segment
            else wildcard
        )

    patterns = {
        path: tuple(
            generalize(*depth_segment)
            for depth_segment in enumerate(path[1:].split("/"))
        )
        for path in paths
    }
    prefix_counts = Counter(
        pattern[:depth]
        for pattern in patterns.values()
        for depth in range(1, len(pattern) + 1)
    )
    branches = {}
    for path, pattern in patterns.items():
        depth = sum(
            prefix_counts[pattern[:depth]] >= min_support
            for depth in range(1, len(pattern) + 1)
        )
        branches[path] = pattern if depth == len(pattern) else (*pattern[:depth], "**")
    return branches


def tally(urls: list[tuple]) -> Tally:
    return Tally(
        sum(label is not None for *_, label in urls),
        sum(bool(label) for *_, label in urls),
    )


def group_by_segment(urls: list[tuple], depth: int) -> dict:
    """Group (branch, row ID, label) tuples by the path segment at `depth`, or under None if the branch has ended."""
    groups = defaultdict(list)
    for url in urls:
        groups[url[0][depth] if depth < len(url[0]) else None].append(url)
    return groups


def reference_branches_differ(
    left_urls: list[tuple], right_urls: list[tuple], depth: int
) -> bool:
    left = group_by_segment(left_urls, depth)
    right = group_by_segment(right_urls, depth)
    pairs = [(left_urls, right_urls), (left.pop(None, []), right.pop(None, []))]
    children_differ = (
        reference_branches_differ(left[segment], right[segment], depth + 1)
        for segment in left.keys() & right.keys()
    )
    return any(Similarity().differ(*map(tally, pair)) for pair in pairs) or any(
        children_differ
    )


def reference_templates(urls: list[tuple], depth: int = 0) -> list[list[tuple]]:
    children = group_by_segment(urls, depth)
    merged = []
    terminal_groups = [children.pop(None)] if None in children else []
    for _, child in sorted(
        children.items(), key=lambda item: (-tally(item[1]).labelled, item[0])
    ):
        similar = [
            group
            for group in merged
            if tally(child).labelled
            and not reference_branches_differ(group, child, depth + 1)
        ]
        if similar:
            similar[0] += child
        else:
            merged.append(child)
    return terminal_groups + [
        template
        for group in merged
        for template in reference_templates(group, depth + 1)
    ]


def crawl(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate (url, is_bad) pairs for two hosts, where the label depends on the host and site section."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["shop.example"] * 2 + ["wiki.example"])
        lang = rng.choice(["en", "de", "fr"])
        page_id = rng.randrange(10**6)
        slug = f"s{rng.random()}x"
        facets = "/".join(
            rng.choices(
                ["red", "blue", "big", "small", "new", "used"], k=rng.randint(1, 12)
            )
        )
        path, is_bad = rng.choice(
            [
                (f"/{lang}/news/{page_id}.html", False),
                (f"/{lang}/news/{page_id}.pdf", True),
                (f"/{lang}/user/{slug}/posts", False),
                (f"/{lang}/user/{slug}/login", True),
                (f"/{lang}/tag/{slug}/", host == "shop.example"),
                (f"/filter/{facets}", True),
            ]
        )
        urls.append((f"https://{host}{path}?visit={page_id}", is_bad))
    return urls


def labelled(urls: list[tuple[str, bool]], share: float, noise: float) -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            row_id,
            url,
            is_bad != (rng.random() < noise) if rng.random() < share else None,
        )
        for row_id, (url, is_bad) in enumerate(urls)
    ]


def make_url_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "number long, url string, is_bad boolean")


def test_unlabelled_urls_are_classified_by_host_templates(spark):
    urls = crawl(4_000, 1)
    classified = classify_urls(
        make_url_df(spark, labelled(urls, share=0.4, noise=0.05))
    ).collect()
    held_out = [
        (row.url_filter.verdict == "block", urls[row.number][1])
        for row in classified
        if row.is_bad is None
    ]
    assert not any(blocked for blocked, is_bad in held_out if not is_bad)
    assert sum(blocked == is_bad for blocked, is_bad in held_out) >= 0.98 * len(
        held_out
    )
    blocked_templates = {
        row.url_filter.template
        for row in classified
        if row.url_filter.verdict == "block"
    }
    assert any(
        re.fullmatch(r"/\(de\|en\|fr\)/.*news.*/\{n\}\.pdf", template)
        for template in blocked_templates
    )


@pytest.mark.parametrize(
    "settings", [TemplateSettings(), TemplateSettings(min_paths=1, min_share=0.03)]
)
def test_templates_match_reference(spark, settings):
    rows = labelled(crawl(900, 2), share=0.5, noise=0.25)
    urls_by_host, expected = defaultdict(list), set()
    for row_id, url, label in rows:
        host, path = reference_url_parts(url)
        urls_by_host[host].append((path, row_id, label))
    for urls in urls_by_host.values():
        branches = reference_branches({path for path, *_ in urls}, settings)
        for template in reference_templates(
            [(branches[path], *rest) for path, *rest in urls]
        ):
            counts = tally(template)
            verdict = (
                "block" if (counts.bad + 2) / (counts.labelled + 4) >= 0.75 else "allow"
            )
            expected.add(
                (
                    frozenset(row_id for _, row_id, _ in template),
                    counts.labelled,
                    counts.bad,
                    verdict,
                )
            )

    actual = defaultdict(set)
    for row in (
        classify_urls(make_url_df(spark, rows), settings=settings)
        .select("number", "url_filter.*")
        .collect()
    ):
        actual[row.host, row.template, row.labelled, row.bad, row.verdict].add(
            row.number
        )
    assert {
        (frozenset(row_ids), *key[2:]) for key, row_ids in actual.items()
    } == expected


def test_merge_pools_labels_except_for_dissimilar_or_unlabelled_branches():
    branches = {
        **{(lang, "print"): Tally(2, 2) for lang in ("de", "en", "es", "fr", "it")},
        **{(lang, "read"): Tally(20, 0) for lang in ("de", "en", "es", "fr", "it")},
        ("spam", "print"): Tally(20, 0),
        ("spam", "read"): Tally(2, 2),
        ("unseen", "print"): Tally(),
    }
    merged = merge_branches(branches.items(), Similarity())
    assert {
        template: (counts.labelled, counts.bad) for _, template, counts in merged
    } == {
        "/(de|en|es|fr|+1)/print": (10, 10),
        "/(de|en|es|fr|+1)/read": (100, 0),
        "/spam/print": (20, 0),
        "/spam/read": (2, 2),
        "/unseen/print": (0, 0),
    }


def test_differences_must_be_significant_and_exceed_tolerance():
    differ = Similarity().differ
    assert not differ(Tally(10, 4), Tally(10, 6)) and differ(
        Tally(100, 40), Tally(100, 60)
    )
    assert not differ(Tally(10**8, 40 * 10**6), Tally(10**8, 44 * 10**6))


def test_template_count_per_host_is_bounded(spark):
    path_expr = "concat_ws('/', transform(sequence(1, 9), place -> string(pmod(xxhash64(id, place), 4))))"
    urls_df = spark.range(20_000).selectExpr(
        f"concat('http://maze.example/', {path_expr}) AS url", "boolean(NULL) AS is_bad"
    )
    assert (
        learn_templates(urls_df, TemplateSettings(min_share=0.01))
        .select("template")
        .distinct()
        .count()
        == 64
    )


def test_url_parsing_and_rule_matching(spark, corpus):
    cases = {
        "http://NET/": ("net", "/", "net/", "block"),
        "http://a.example.net": ("a.example.net", "", None, "allow"),
        "http://Www.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://example.com/de/\n://org/fr/": (
            "example.com",
            "/de/\n://org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com?/de/": ("example.com", "", None, "allow"),
        "a?b://É.org/fr/#": ("É.org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = queries.url_verdicts(spark, corpus(pages=list(enumerate(cases))))
    assert [row[1:5] for row in sorted(result_df.collect())] == list(cases.values())
    assert queries.url_verdicts(spark, corpus()).isEmpty()


def test_low_quality_pages_block_their_template_unless_allowlisted(spark, corpus):
    sections = {
        "story": lambda seed: prose(80, seed),
        "calendar": lambda seed: "No events on this day.",
    }
    pages = [
        (
            f"https://a.{domain}/fr/{section}/{i}",
            f"<script>{prose(50, 0)}</script><p>{make_text(i)}",
        )
        for domain in ("com", "org")
        for section, make_text in sections.items()
        for i in range(len(section) * 100, len(section) * 100 + 8)
    ]
    pages += [("https://a.com/fr/calendar/1", None), ("https://a.com/fr/story/2", None)]
    result_df = queries.url_verdicts(
        spark, corpus(pages=[(page_id, *page) for page_id, page in enumerate(pages)])
    )
    blocked_urls = {
        pages[row.page_id][0] for row in result_df.collect() if row.verdict == "block"
    }
    assert blocked_urls == {url for url, _ in pages if "com/fr/calendar" in url}


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(spark):
    deep_url = "http://deep.example" + "/a" * 20_000
    urls = [
        None,
        "://",
        "http://a.b/c",
        f"http://{'h' * 100_000}/{'p' * 100_000}",
        *(deep_url + suffix for suffix in "xyz"),
    ]
    labels = [None] * 4 + [True] * 3
    input_df = with_conflicting_columns(
        make_url_df(spark, [(None, *row) for row in zip(urls, labels)] * 2)
    )
    tied_rules = [
        Rule("allow", "a.b"),
        Rule("block", "b", "/c"),
        Rule("allow", "b", "/c"),
        Rule("block", "a.b"),
    ]
    classified = classify_urls(
        input_df.selectExpr("*", "1 AS url_filter"), tied_rules
    ).collect()
    assert sort_rows(row[:-1] for row in classified) == sort_rows(input_df)
    verdicts = {
        row.url: (row.url_filter.rule, row.url_filter.verdict, row.url_filter.labelled)
        for row in classified
    }
    unknown = (None, "allow", 0)
    trap = (None, "block", 6)
    assert [verdicts[url] for url in urls] == [
        unknown,
        unknown,
        ("a.b/", "block", 0),
        unknown,
        trap,
        trap,
        trap,
    ]
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(input_df.limit(0), [Rule("deny", "a.b")])
