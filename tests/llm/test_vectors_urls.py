"""Embedding groups and URL verdicts on small made-up rows."""

from munitab.llm import urls, vectors


def test_vectors_link_within_labels_only(spark):
    near, nan = [1.0, 0.1, 0.0], float("nan")
    rows = [(1, [1.0, 0.0, 0.0], 1), (2, near, 1), (3, near, 2), (4, [0.0, 0.0, 0.0], 1), (5, None, 1),
            (6, [nan, 1.0, 0.0], 1), (7, [2.0, 0.0, 0.0], 1), (8, near, None), (9, [1.0, None, 0.0], 1),
            (10, [1.0, 0.1], 1), (11, [0.0, 1.0, 0.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(frame).collect()}
    linked = {1: (2, 1, True), 2: (2, 1, False), 7: (2, 1, False)}
    assert found == {r[0]: linked.get(r[0], (0, r[0], True)) for r in rows}
    assert vectors.near_vectors(frame.limit(0)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    cases = {
        "HTTP://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://m.example.com/EN/1": ("m.example.com", "/EN/1", "com/", "allow"),
        "http://a.net/es/#/x": ("a.net", "/es/", "net/es/", "block"),
        "http://xcom/": ("xcom", "/", None, None), "no scheme.com/": ("", "", None, None),
        "http://a.com?u=/": ("a.com", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    rows = urls.judge_urls(pages, urls.EXAMPLE_RULES).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(rows, cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or row.verdict) and row.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), urls.EXAMPLE_RULES).count() == 0
