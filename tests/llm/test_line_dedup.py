import random
from collections import defaultdict

import pytest

from cartlake.llm.line_dedup import remove_boilerplate
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    get_executed_plan,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df

PAGES_SCHEMA = "doc_id long, text string, source string"


def brute_force_line_dedup(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(str.strip, (text or "").split("\n")):
            sites_by_line[line.strip()].add(site)
    cleaned_rows = []
    for doc_id, text, site in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip()]) < min_sites
        ]
        cleaned_rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                site,
                len(lines) - len(retained_lines),
            )
        )
    return cleaned_rows


@pytest.mark.parametrize("precision", [12, 8], ids=["fine sketches", "coarse sketches"])
def test_threshold_is_exact_regardless_of_sketch_precision(spark, precision):
    rng = random.Random(5)
    lines_by_site = defaultdict(list)
    for site_count in (1, 30, 400, *range(180, 221)):
        for site in rng.sample(range(400), site_count):
            lines_by_site[site] += [f"on {site_count} sites"] * rng.randint(1, 2)
    rows = [
        (site, "\n".join(lines), f"site{site}") for site, lines in lines_by_site.items()
    ]
    cleaned_df = remove_boilerplate(
        create_df(spark, rows, PAGES_SCHEMA).repartition(4),
        min_sites=200,
        precision=precision,
    )
    assert_same_rows(cleaned_df, brute_force_line_dedup(rows, 200))


@pytest.mark.parametrize("max_broadcast", [100, 0], ids=["broadcast", "joined"])
def test_remove_boilerplate_handles_edge_cases(spark, like_a_cluster, max_broadcast):
    cases = [
        ((1, "Menu\n\nown words\r\n  Menu\t\r\n", "a"), "\nown words\r\n", 2),
        ((1, "Menu\nsame id", "b"), "same id", 1),
        ((None, "menu\nMenu", None), "menu", 1),
        ((2, "Menu", "a"), "", 1),
        ((3, None, "c"), None, 0),
        ((4, "", "c"), "", 0),
        ((5, "two sites\n \n", "c"), "two sites\n \n", 0),
        ((6, "two sites\n \n", None), "two sites\n \n", 0),
        ((7, "two sites\n \n", None), "two sites\n \n", 0),
        *[((8, "one site\nMenu", "a"), "one site", 1)] * 5,
        ((9, "Menu\né\n" * 100_000, "a"), "é\n" * 100_000, 100_000),
    ]
    pages_df = with_colliding_columns(
        create_df(spark, [row for row, _, _ in cases], PAGES_SCHEMA),
        "n_lines_removed",
        "site",
    )
    cleaned_df = remove_boilerplate(pages_df, min_sites=3, max_broadcast=max_broadcast)
    assert ("Exchange" in get_executed_plan(cleaned_df)) == (max_broadcast == 0)
    actual = cleaned_df.collect()
    expected = [(row[0], *rest) for row, *rest in cases]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines_removed) for row in actual], expected
    )
    assert_colliding_columns_unchanged(actual)


@pytest.mark.parametrize("max_broadcast", [100, 0], ids=["broadcast", "joined"])
def test_article_bytes_preserves_syndicated_articles(spark, max_broadcast):
    article = "Menu\nA widely copied story.\n"
    cases = [(article, article, 0)] * 3 + [
        ("Menu\n", "", 1),
        (f"{article}Own words", "Own words", 2),
        (None, None, 0),
    ]
    rows = [
        (doc_id, text, f"site{doc_id}") for doc_id, (text, _, _) in enumerate(cases)
    ]
    options = {
        "min_sites": 3,
        "max_broadcast": max_broadcast,
        "article_bytes": len(article),
    }
    cleaned_df = remove_boilerplate(create_df(spark, rows, PAGES_SCHEMA), **options)
    assert_same_rows(
        cleaned_df.select("text", "n_lines_removed"), [case[1:] for case in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_df(spark, [], PAGES_SCHEMA)).collect() == []
