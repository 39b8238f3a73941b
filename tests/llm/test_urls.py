from riskloom.llm import urls

# URLs made up for the tests.
LABELLED = [(f"http://{w}{i}.example.com/a/{i}", int(w == "casino")) for w in ("casino", "garden", "museum") for i in range(20)]
LABELLED += [(None, 1), ("http://x.example.com", None)]
RULES = [("allow", "com/"), ("block", "b.com/x/"), ("allow", "a.b.com/x/")]


def judged(spark, rows, rules=()):
    pages = spark.createDataFrame([(i, u, 1, "c") for i, u in rows], "page_id long, url string, score int, host string")
    return urls.judge(pages, spark.createDataFrame(LABELLED, "url string, blocked int"), rules).collect()


def test_hosts_and_paths(spark):
    cases = {
        "HTTP://WWW.Exa-Ä.com:80/A/b?q=/c#d": ("www.exa-Ä.com:80", "/A/b"),
        "x://y?z://q/r": ("y", ""),
        "://h#/p": ("h", ""),
        "a://b/c://d/e": ("b", "/c://d/e"),
        "no scheme/path": ("", ""),
        "x\ny://h\n/p\nq": ("h\n", "/p\nq"),
        "": ("", ""),
        None: ("", ""),
    }
    rows = judged(spark, enumerate(cases))
    assert {r.page_id: (r.host, r.path) for r in rows} == dict(enumerate(cases.values()))


def test_longest_rule_wins_and_the_model_decides_the_rest(spark):
    cases = [
        ("http://a.com/q", "com/", "allow"),
        ("http://b.com/x/1", "b.com/x/", "block"),
        ("http://c.b.com/x/", "b.com/x/", "block"),
        ("http://z.a.b.com/x/1", "a.b.com/x/", "allow"),
        ("http://ab.com/x/1", "com/", "allow"),
        ("http://b.com/X/1", "com/", "allow"),
        ("http://b.com", None, "allow"),
        ("http://casino77.example.org/a/5", None, "block"),
        ("http://museum77.example.org/a/5", None, "allow"),
        ("http://" + "garden" * 20_000 + ".org/", None, "allow"),
    ]
    rows = sorted(judged(spark, enumerate(c[0] for c in cases), RULES))
    assert [(r.rule, r.verdict) for r in rows] == [c[1:] for c in cases]
    assert all(0 <= r.score <= 1 for r in rows)


def test_repeated_rows_and_empty_table(spark):
    assert len(judged(spark, [(1, None), (1, None), (None, "http://a.com/")], RULES)) == 3
    assert judged(spark, []) == []
