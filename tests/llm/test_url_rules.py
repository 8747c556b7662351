"""The automaton agrees with regular expressions, and rules follow host and path."""

import re

import numpy as np

from sendlens.llm import url_rules


def as_regex(glob):
    parts = re.split(r"(\*\*|\*)", glob)
    return re.compile("".join({"**": "(?s:.*)", "*": "[^/]*"}.get(p, re.escape(p)) for p in parts))


def test_globs_match_like_regular_expressions():
    random = np.random.default_rng(3)
    text = lambda n, letters: "".join(random.choice(list(letters), n))
    globs = ["", "*", "**", "a*b", "*a/**", "ab", "/", "a**b*"] + [
        re.sub(r"\*{3,}", "**", text(random.integers(1, 9), "ab/*")) for _ in range(80)
    ]
    strings = ["", "a", "é/a", "ab" * 400] + [text(random.integers(0, 12), "ab/") for _ in range(300)]
    got = url_rules.GlobAutomaton(globs).match([s.encode() for s in strings])
    for i, s in enumerate(strings):
        for j, g in enumerate(globs):
            assert got[i, j] == bool(as_regex(g).fullmatch(s)), (s, g)


def test_verdicts(spark):
    cases = {
        "https://Example.ORG/es/1?x=/en/": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://www.example.org/en/12": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://www.example.org/en/2#a": ("www.example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.net?u=http://a.com/de/": ("x.net", "", None, "allow"),
        "http://casino-win.example.net/en/": ("casino-win.example.net", "/en/", None, "block"),
        "no scheme/org/": ("", "", None, "allow"),
        "http://a.net/" + "b" * 5000: ("a.net", "/" + "b" * 5000, None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate(cases)]
    df = spark.createDataFrame(rows + rows[:1], "page_id long, url string, host string")
    got = sorted(map(tuple, url_rules.judge_urls(df).collect()))
    want = [(i, *v) for i, v in enumerate(cases.values())]
    assert got == sorted(want + want[:1])
    assert url_rules.judge_urls(df.limit(0)).collect() == []


def test_junk_hosts_are_known_by_their_names(spark):
    # Made-up hosts.
    junk = (
        "http://casino-win.example.net", "http://casino-win.example.net?x=1", "http://CASINO-win.example.net#a", "http://me@lucky-poker.example.net:80",
        "http://bets.example.net/a", "http://x.bet", "http://www.red-porn.example.net", "http://videos.xxx/1", "http://online-pharmacy.example.net/",
        "http://buy-cialis.example.net", "http://ads.example.net/a.gif", "http://tracking.example.net?id=1",
    )
    fine = (
        "http://specialist.example.net/", "http://alphabet.example.net", "http://adulthood.example.net/a", "http://popcorn.example.net/casino/",
        "http://essex.example.net/", "http://example.net?u=http://casino.example.net", "http://casino@example.net/", "http://uploads.example.net/",
    )
    df = spark.createDataFrame(list(enumerate(junk + fine)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(df).collect()}
    assert got == {i: "block" if i < len(junk) else "allow" for i in range(len(junk + fine))}
    # A glob with a path still counts.
    got = url_rules.judge_urls(df, blocked=("*/casino/**",)).filter("verdict = 'block'").collect()
    assert [r.path for r in got] == ["/casino/"]
