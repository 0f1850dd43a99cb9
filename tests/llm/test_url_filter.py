import pytest

from touchback.llm.url_filter import judged, labelled_urls, train

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "www.example.org/es/good")]


def test_parts_and_rules(spark):
    urls = {1: ("HTTP://WWW.Example.ORG/es/Bad?x=/es/good#a", "www.example.org", "/es/Bad", "example.org/es/", "block"),
            2: ("https://www.example.org/es/good/1", "www.example.org", "/es/good/1", "www.example.org/es/good", "allow"),
            3: ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
            4: ("http://example.org?q=://a/b", "example.org", "", None, None),
            5: (None, "", "", None, None), 6: ("no scheme/here", "", "", None, None), 7: ("x\ny://É.org/\n/z", "É.org", "/\n/z", "org/", "allow"), 8: ("", "", "", None, None)}
    pages = spark.createDataFrame([(i, u[0], "extra") for i, u in urls.items()], "page_id long, url string, rule string")
    found = {r.page_id: r for r in judged(pages, RULES, train([])).collect()}
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (verdict or "block")  # without training every score is 0.5


def test_model_judges_hosts_that_it_has_not_seen(spark):
    model = train(labelled_urls())
    blocked = ["http://casino-lucky-win.example/a", "https://www.my-cheap-pills.example/en/1", "http://m.spam-network.example/"]
    allowed = ["http://oakstreet.example/a", "https://www.schoolbooks.example/en/1", "http://m.mountainpath.example/"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    found = [r.verdict for r in judged(pages, [], model).orderBy("page_id").collect()]
    assert found == ["block"] * 3 + ["allow"] * 3
    assert judged(pages.limit(0), RULES, model).collect() == []


def test_scores_do_not_depend_on_the_batch():
    model = train(labelled_urls())
    hosts, paths = ["a.example", "", "É.org", "cheap-pills.example", "x" * 100_000], ["/a", "", "/é\n", "", "/" + "ab" * 50_000]
    together = model.scores(hosts, paths)
    assert [float(model.scores([h], [p])[0]) for h, p in zip(hosts, paths, strict=True)] == pytest.approx(together.tolist())
    assert len(model.scores([], [])) == 0
