import random
import re
from collections import Counter, defaultdict
from math import sqrt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulpay.llm import queries
from haulpay.llm.url_templates import UrlRule, classify_urls
from tests.compare import collect_rows
from tests.llm.corpus import make_dataframe, read_rows, write_table

LABELLED_URLS_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "is_spam": pa.bool_()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def test_rules_take_precedence_with_fallback_to_spam_templates(spark, tmp_path):
    long_path = "/x" * 20_000
    expected = {
        "https://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://net/es/?u=http://b.com/": ("net", "/es/", "net/es/", "block"),
        "http://a.net/ES/1": ("a.net", "/ES/1", None, "allow"),
        "http://a.net:80/fr/1": ("a.net:80", "/fr/1", None, "allow"),
        "x://É.net#/fr/": ("É.net", "", None, "allow"),
        f"http://deep.org{long_path}": ("deep.org", long_path, None, "allow"),
        "example.com/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [
        (n, url, "<p>Some plain words.</p>" if n else None)
        for n, url in enumerate(expected)
    ]
    for n in range(6):
        pages.append(
            (
                100 + n,
                f"http://junk.org/p/{n}",
                "<script>words</script><p>a$$$ b###</p>",
            )
        )
        expected[f"http://junk.org/p/{n}"] = ("junk.org", f"/p/{n}", None, "block")

    result_df = queries.url_verdicts(
        spark, write_table(tmp_path, "pages", pages, PAGES_SCHEMA)
    )
    actual = {
        row["page_id"]: tuple(row.values())[1:5] for row in collect_rows(result_df)
    }
    assert actual == {page_id: expected[url] for page_id, url, _ in pages}
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "InArrow", "Cartesian")
    )


def test_similar_branches_merge_and_impure_templates_are_rejected(spark):
    sections = {"ads": True, "promo": True, "news": False, "blog": False, "new": None}
    urls = [
        (f"a.org/{name}/{n}", is_spam)
        for name, is_spam in sections.items()
        for n in range(20)
    ]
    urls += [(f"b.org/user/{name}/posts", True) for name in "uvwxyz"]
    urls += [
        ("a.org/ads/999", None),
        ("b.org/user/unseen/posts/", None),
        ("c.org/ads/1", True),
        *[("d.org/0123456789abcdef0123/x/y/z", False)] * 5,
    ]
    rows = [(None, f"https://{url}", is_spam) for url, is_spam in urls]
    pages_df = make_dataframe(
        spark, rows, LABELLED_URLS_SCHEMA, clashing="host verdict shape is_bad"
    )
    classified_rows = collect_rows(
        classify_urls(pages_df, [], F.col("is_spam"), ["url", "host"])
    )
    actual = {
        row["url"][8:]: (row["template"], row["purity"], row["verdict"])
        for row in classified_rows
    }

    assert len(classified_rows) == len(rows)
    assert (
        actual["a.org/ads/999"]
        == actual["a.org/promo/3"]
        == ("/{dirtier}/{n}", 41 / 42, "block")
    )
    assert (
        actual["a.org/news/3"]
        == actual["a.org/blog/3"]
        == ("/{cleaner}/{n}", 1 / 42, "allow")
    )
    assert actual["a.org/new/3"] == ("/new/{n}", 1 / 2, "allow")
    assert actual["b.org/user/unseen/posts/"] == ("/user/*/posts", 7 / 8, "block")
    assert actual["c.org/ads/1"] == ("/*/*", 2 / 3, "allow")
    assert actual["d.org/0123456789abcdef0123/x/y/z"] == ("/{id}/x/y/z", 1 / 7, "allow")


def test_spam_branch_is_blocked_at_any_depth(spark):
    prefixes = ["", "/a/b/c/d/e", "/x" * 20_000]
    sections = [
        (prefix, segment) for prefix in prefixes for segment in ("spam", "news")
    ]
    urls = [
        f"https://a.org{prefix}/{segment}/{'z' * n}"
        for prefix, segment in sections
        for n in range(1, 9)
    ]
    pages_df = make_dataframe(
        spark,
        [(n, url, "spam" in url) for n, url in enumerate(urls)],
        LABELLED_URLS_SCHEMA,
    )
    is_blocked_df = classify_urls(pages_df, [], F.col("is_spam")).select(
        "page_id", F.col("verdict") == "block"
    )
    assert dict(is_blocked_df.collect()) == {
        n: "spam" in url for n, url in enumerate(urls)
    }


def side(branch_labels: list[bool], all_labels: list[bool]) -> int | None:
    if (num_others := len(all_labels) - len(branch_labels)) == 0:
        return None
    pooled_rate = sum(all_labels) / len(all_labels)
    rate_difference = (
        sum(branch_labels) / len(branch_labels)
        - (sum(all_labels) - sum(branch_labels)) / num_others
    )
    margin = 2.58 * sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / len(branch_labels) + 1 / num_others)
    )
    return (rate_difference > margin) - (rate_difference < -margin)


def reference_template_tree(urls: list[tuple], template: str = "") -> dict[int, tuple]:
    """Map each page ID to its template and purity, recursing one path level at a time.

    `urls` holds (page ID, remaining path segments, label) tuples for a single host.
    """
    leaf_labels = {
        page_id: is_spam for page_id, segments, is_spam in urls if not segments
    }
    known_labels = [is_spam for is_spam in leaf_labels.values() if is_spam is not None]
    result = dict.fromkeys(
        leaf_labels,
        (template, pytest.approx((sum(known_labels) + 1) / (len(known_labels) + 2))),
    )

    segment_counts = Counter(segments[0] for _, segments, _ in urls if segments)
    branches = defaultdict(list)
    for page_id, (first, *rest), is_spam in (url for url in urls if url[1]):
        branches[first if segment_counts[first] >= 5 else "*"].append(
            (page_id, rest, is_spam)
        )
    labels = {
        name: [is_spam for *_, is_spam in rows if is_spam is not None]
        for name, rows in branches.items()
    }
    labels = {
        name: branch_labels
        for name, branch_labels in labels.items()
        if len(branch_labels) >= 5
    }
    categories = {
        name: side(branch_labels, sum(labels.values(), []))
        for name, branch_labels in labels.items()
    }
    for name, category in categories.items():
        category_labels = [
            is_spam
            for other in labels
            if categories[other] == category
            for is_spam in labels[other]
        ]
        if side(labels[name], category_labels) == 0:
            branches[("{typical}", "{dirtier}", "{cleaner}")[category]] += branches.pop(
                name
            )
    for name, rows in branches.items():
        result |= reference_template_tree(rows, f"{template}/{name}")
    return result


def test_templates_match_reference_tree_on_sample_and_random_paths(spark, medium_dir):
    rng = random.Random(0)
    urls_by_host = defaultdict(list)
    urls = [page["url"] for page in read_rows(medium_dir, "pages")]
    paths = (
        rng.choices("abcd7", [9, 9, 3, 1, 1], k=rng.randint(1, 9)) for _ in range(900)
    )
    urls += ["/".join(["https://forks.org", *path]) for path in paths]
    labels = [
        rng.choice([None, rng.random() < 0.1 + 0.8 * ("/a/b" in url)]) for url in urls
    ]
    rows = list(zip(range(len(urls)), urls, labels))
    for page_id, url, is_spam in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        segments = re.sub("[0-9]+", "{n}", path.strip("/")).split("/")
        urls_by_host[host.lower()].append((page_id, segments, is_spam))

    classified_rows = collect_rows(
        classify_urls(
            make_dataframe(spark, rows, LABELLED_URLS_SCHEMA), [], F.col("is_spam")
        )
    )
    expected = {
        key: value
        for host_urls in urls_by_host.values()
        for key, value in reference_template_tree(host_urls).items()
    }
    assert {
        row["page_id"]: (row["template"], row["purity"]) for row in classified_rows
    } == expected


def test_handles_empty_table_and_rejects_invalid_rule(spark):
    pages_df = make_dataframe(spark, [], LABELLED_URLS_SCHEMA)
    assert (
        collect_rows(classify_urls(pages_df, queries.URL_RULES, F.col("is_spam"))) == []
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, [UrlRule("deny", "org", "/")], F.col("is_spam"))
