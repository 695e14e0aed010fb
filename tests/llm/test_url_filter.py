"""URL filter tests. All URLs are made up for the tests."""

import math
import random
from collections import Counter, defaultdict
from string import ascii_lowercase

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_row_counts, collect_rows, table
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import UrlRule, classify_urls

PAGES = "page_id long, url string"
LABELS = "page_id long, bad boolean"


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 20_000
    cases = [
        (
            "https://M.Example.NET/en/X?/de/",
            "m.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://net/#/en/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x://É.example.com/de/\n://",
            "É.example.com",
            "/de/\n://",
            "example.com/de/",
            "block",
        ),
        ("://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"),
        (f"http://deep.io{deep_path}", "deep.io", deep_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.net/de/", "", None, None)],
    ]
    pages_df = table(
        spark, PAGES, [(n % 2 or None, case[0]) for n, case in enumerate(cases)]
    )
    labels_df = table(spark, LABELS, [(None, True), (1, None), (1, None)])
    rules = [*URL_RULES, UrlRule("block", "org", "/fr/")]
    classified_df = classify_urls(with_conflicting_columns(pages_df), labels_df, rules)
    assert collect_row_counts(
        classified_df, "host", "path", "rule", "verdict"
    ) == Counter(case[1:] for case in cases)


def test_templates_are_generalized_merged_and_blocked_per_host(spark):
    def make_username(n):
        return "user" + "".join(chr(97 + int(digit)) for digit in str(n))

    branches = {
        ("shop.io", "/{ads|...}/{n}.html", "block"): (
            ["/ads/{n}.html", "/promo/{n}.html"],
            True,
        ),
        ("shop.io", "/{de|...}/{id}", "allow"): (["/de/{id}", "/en/{id}"], False),
        ("news.io", "/ads/{n}.html", "allow"): (["/ads/{n}.html"], False),
        ("forum.io", "/u/*/links", "block"): (["/u/{name}/links"], True),
        ("forum.io", "/u/*/posts", "allow"): (["/u/{name}/posts"], False),
        ("wiki.io", "/*/{n}", "allow"): (["/fr/{n}", "/es/{n}"], False),
    }
    pages, labels, expected = [], [], Counter()
    for expected_row, (paths, is_bad) in branches.items():
        for path, n in ((path, n) for path in paths for n in range(40)):
            labels += [(len(pages), is_bad != (n == 0))] * (n < 20)
            path = path.format(n=n, id=f"{n:x}abcdef0123456", name=make_username(n))
            pages.append((len(pages), f"https://{expected_row[0]}{path}"))
            expected[expected_row] += 1
    single_bad_page = (len(pages), "https://tiny.io/page")
    expected["tiny.io", "/*", "allow"] += 1
    pages = [*pages, single_bad_page]
    labels = [*labels, (single_bad_page[0], True)]
    classified_df = classify_urls(
        table(spark, PAGES, pages), table(spark, LABELS, labels)
    )
    assert collect_row_counts(classified_df, "host", "template", "verdict") == expected


def classify_labeled_urls(spark, labeled_urls):
    pages_df = table(
        spark, PAGES, [(n, url) for n, (url, _) in enumerate(labeled_urls)]
    )
    labels_df = table(
        spark, LABELS, [(n, is_bad) for n, (_, is_bad) in enumerate(labeled_urls)]
    )
    return classify_urls(pages_df, labels_df)


def test_merged_branches_aggregate_descendant_labels(spark):
    labeled_urls = [
        (
            f"https://blogs.io/{blog}/{section}/{n}",
            section == "casino" if n == 0 else None,
        )
        for blog in ascii_lowercase
        for section in ("casino", "posts")
        for n in range(3)
    ]
    assert collect_row_counts(
        classify_labeled_urls(spark, labeled_urls), "template", "verdict"
    ) == {
        ("/*/casino/{n}", "block"): 78,
        ("/*/posts/{n}", "allow"): 78,
    }


def test_rare_bad_segments_are_not_merged_with_allowed_branches(spark):
    labeled_urls = [
        (f"https://shop.io/{segment}", n < 10)
        for segment in ("de", "en")
        for n in range(100)
    ]
    labeled_urls += [(f"https://shop.io/pills{letter}", True) for letter in "abcdefgh"]
    assert collect_row_counts(
        classify_labeled_urls(spark, labeled_urls), "template", "verdict"
    ) == {
        ("/*", "allow"): 200,
        ("/{rare}", "block"): 8,
    }


def test_deep_paths_that_differ_at_every_level_merge_into_one_template(spark):
    labeled_urls = [
        ("https://deep.io" + f"/{segment}" * 5_000, False) for segment in "ababab"
    ]
    assert collect_row_counts(
        classify_labeled_urls(spark, labeled_urls), "template"
    ) == {("/*" * 5_000,): 6}


def compute_reference_leaves(pages, depth=0):
    """Yield the sets of page IDs that share a template, given (id, segments, label) tuples."""
    yield frozenset(page_id for page_id, segments, _ in pages if len(segments) == depth)
    descendants = [page for page in pages if len(page[1]) > depth]
    children = defaultdict(list)
    buckets = defaultdict(list)
    for page in descendants:
        children[page[1][depth]].append(page)
    for child_pages in children.values():
        base_rate = sum(page[2] for page in descendants) / len(descendants)
        n_bad = sum(page[2] for page in child_pages)
        residual = n_bad - len(child_pages) * base_rate
        is_significant = abs(residual) > 2 * math.sqrt(
            len(child_pages) * base_rate * (1 - base_rate)
        )
        buckets[
            is_significant
            and (residual > 0, max(math.ceil(4 * n_bad / len(child_pages)), 1))
        ] += child_pages
    for bucket_pages in buckets.values():
        yield from compute_reference_leaves(bucket_pages, depth + 1)


def test_template_tree_matches_level_by_level_reference(spark):
    rng, pages = random.Random(0), []
    for page_id in range(3_000):
        segments = "".join(rng.choices("abcd", k=rng.randint(1, 5)))
        bad_probability = 0.1 + 0.4 * (segments[0] == "a") + 0.4 * ("bc" in segments)
        pages.append((page_id, segments, rng.random() < bad_probability))
    labeled_urls = [
        ("https://site.io/" + "/".join(segments), is_bad)
        for _, segments, is_bad in pages
    ]
    leaves = defaultdict(set)
    for page_id, template in collect_rows(
        classify_labeled_urls(spark, labeled_urls), "page_id", "template"
    ):
        leaves[template].add(page_id)
    assert set(map(frozenset, leaves.values())) == set(
        filter(None, compute_reference_leaves(pages))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(classify_urls(table(spark, PAGES, []), table(spark, LABELS, [])))
        == []
    )
