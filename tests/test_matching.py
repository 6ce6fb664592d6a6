"""Tests for project code repair, name matching and entity resolution against brute-force references."""

import random
import unicodedata
from collections import defaultdict

import pytest

from marginbook.queries import quality
from tests.builders import entry, make_project, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_spec
from tests.plain import position


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Build a dataset of short codes from a small alphabet, so most codes have several near matches."""
    rng = random.Random(2)

    def generate_code() -> str:
        return "GS1" + "".join(rng.choices("1aA-𠮷", k=rng.randint(2, 5)))

    register = [make_project(generate_code(), 1, 1) for _ in range(70)] + [
        make_project("", 1, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        iss_register=register,
        timesheet=[entry(generate_code(), 1) for _ in range(900)],
    )


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def group_hours_by(column: str, entries: list[dict]) -> dict[str, list[float]]:
    groups = defaultdict(list)
    for row in entries:
        if row[column] is not None:
            groups[row[column]].append(row["hours"])
    return groups


@pytest.mark.parametrize("data", ["sample", "awkward", "crowded", "empty"])
def test_code_repair(spark, request, data):
    data_dir = request.getfixturevalue(data)
    registered_codes = set(
        run_spec("register_load", data_dir)["project_code"].to_pylist()
    ) - {""}

    def suggest_repair(code: str) -> tuple:
        prefix_matches = [
            candidate
            for candidate in registered_codes
            if code.startswith(candidate)
            and not code[len(candidate)].encode().isalnum()
        ]
        if prefix_matches:
            return "prefix", max(prefix_matches, key=len)
        fuzzy_matches = [
            candidate
            for candidate in registered_codes
            if abs(len(candidate) - len(code)) < 2 and one_edit_apart(candidate, code)
        ]
        return (
            ("one_edit", fuzzy_matches[0])
            if len(fuzzy_matches) == 1
            else ("ambiguous" if fuzzy_matches else "none", None)
        )

    hours_by_code = group_hours_by(
        "project_code", run_spec("timesheet_load", data_dir).to_pylist()
    )
    expected = [
        (code, len(hours), sum(hours), *suggest_repair(code))
        for code, hours in hours_by_code.items()
        if code not in registered_codes
    ]
    assert_same_rows(
        collect_sorted_rows(quality.project_code_repair(spark, data_dir)), expected
    )
    if data == "crowded":
        assert {row[3] for row in expected} == {
            "prefix",
            "one_edit",
            "ambiguous",
            "none",
        }


def test_code_repair_at_length_boundaries(spark, tables):
    expected_methods = {
        "GS123": "one_edit",
        "GS1": "one_edit",
        "GS1234": "none",
        "GS12" + "名" * 20_000: "prefix",
    }
    data_dir = tables(
        iss_register=[make_project("GS12", 1, 1)],
        timesheet=[entry(code, 1) for code in expected_methods],
    )
    assert (
        dict(
            collect_sorted_rows(
                quality.project_code_repair(spark, data_dir), "project_code", "method"
            )
        )
        == expected_methods
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_name_matching(spark, request, data):
    data_dir = request.getfixturevalue(data)

    def normalize_name(text: str | None) -> str:
        return "".join(unicodedata.normalize("NFKC", text or "").lower().split())

    name_code_pairs = [
        (normalize_name(row["project_name"]), row["project_code"])
        for row in run_spec("register_load", data_dir).to_pylist()
    ]
    uncoded_entries = [
        row
        for row in run_spec("timesheet_load", data_dir).to_pylist()
        if row["project_code"] is None
    ]
    expected = []
    for text, hours in group_hours_by("project_text", uncoded_entries).items():
        match_key = normalize_name(text)
        codes = {code for name, code in name_code_pairs if name and name == match_key}
        expected.append(
            (
                text,
                len(hours),
                sum(hours),
                len(codes),
                min(codes) if len(codes) == 1 else None,
            )
        )
    assert_same_rows(
        collect_sorted_rows(quality.uncoded_entry_matching(spark, data_dir)), expected
    )


def test_department_name_repair(spark, tables, empty):
    salary_by_department = {
        "Design": 208_000.0,
        "Site A": 104_000.0,
        "site a": 62_400.0,
    }
    raw_departments = [
        "Design",
        "ＤＥＳＩＧＮ ",
        "ＤＥＳＩＧＮ ",
        "SiteA",
        "Canteen",
        "",
        None,
    ]
    data_dir = tables(
        salaries=[
            {"department": name, "annual_salary": salary}
            for name, salary in salary_by_department.items()
        ],
        timesheet=[entry("GS1", 1, department) for department in raw_departments],
    )
    assert collect_sorted_rows(quality.department_name_repair(spark, data_dir)) == [
        ("", 1, 1, 60, 0, None, None),
        ("Canteen", 1, 1, 60, 0, None, None),
        ("SiteA", 1, 1, 60, 2, None, None),
        ("ＤＥＳＩＧＮ ", 2, 2, 120, 1, "Design", 80),
    ]
    assert quality.department_name_repair(spark, empty).isEmpty()


def get_match_keys(row: dict) -> set[tuple]:
    trimmed = {
        column: (row[column] or "").strip(" ")
        for column in ("project_code", "project_name")
    }
    return {
        (column, value.encode().upper()) for column, value in trimmed.items() if value
    }


def expected_entities(data_dir: str) -> list[tuple]:
    projects = {
        position(row): row for row in run_spec("register_load", data_dir).to_pylist()
    }
    match_keys = {row_key: get_match_keys(row) for row_key, row in projects.items()}
    expected, unvisited = [], set(projects)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other for other in unvisited if match_keys[other] & match_keys[member]
            }
            unvisited -= neighbors
            component.extend(neighbors)
        codes = {member: projects[member]["project_code"] for member in component}
        expected += [
            (
                *member,
                codes[member],
                *min(component),
                len(component),
                len(set(codes.values())),
            )
            for member in component
        ]
    return expected


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_entity_resolution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        collect_sorted_rows(quality.resolve_project_entities(spark, data_dir)),
        expected_entities(data_dir),
    )


def test_long_rename_chain_resolves_to_one_entity(spark, tables):
    chain = [
        make_project(f"code {step // 2}", 1, 1, f"name {(step + 1) // 2}")
        for step in range(400)
    ]
    random.Random(1).shuffle(chain)
    singletons = [
        make_project(" ", 1, 1),
        make_project(" ", 1, 1, ""),
        make_project("é", 1, 1),
        make_project("É", 1, 1),
        make_project("name 3", 1, 1),
    ]
    data_dir = tables(gs_register=chain[:200] + singletons, iss_register=chain[200:])
    entities_df = quality.resolve_project_entities(spark, data_dir)
    assert_same_rows(collect_sorted_rows(entities_df), expected_entities(data_dir))
    assert collect_sorted_rows(entities_df.select("family_rows").distinct()) == [
        (1,),
        (400,),
    ]
