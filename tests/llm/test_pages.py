"""URL rules and main-text extraction on made-up pages."""

from __future__ import annotations

import random
import re
import time

import pytest

from meridian.llm.main_text import extract_main_text, main_text
from meridian.llm.url_rules import RuleTrie, judge_urls, split_url


def test_split_url():
    assert split_url("HTTPS://WWW.Ex.org/A?b#c") == ("www.ex.org", "/A")
    assert split_url("x://h?a/b") == ("h", "") and split_url("x://h#/b") == ("h", "")
    assert split_url(None) == split_url("no scheme/x") == ("", "")


def test_trie_finds_the_longest_rule():
    rng = random.Random(2)
    pick = lambda options, n: [rng.choice(options) for _ in range(rng.randint(1, n))]
    rules = list({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in (
        (".".join(pick("ab", 3)), "/" + "/".join(pick(["x", "xy", ""], 3))) for _ in range(40))}.values())
    trie = RuleTrie(rules)
    for _ in range(500):
        host, path = ".".join(pick("abc", 4)), "/" + "/".join(pick(["x", "xy", "xyz", ""], 4))
        fit = [(len(h + p), v == "block", v, h + p) for v, h, p in rules
               if f".{host}".endswith(f".{h}") and path.startswith(p)]
        found = trie.find(host, path)
        assert (found is None) == (not fit)
        if fit:
            longest = max(fit)
            assert (len(found[1]), found[0]) == (longest[0], longest[2])


def test_many_rules_for_one_host_slow_no_lookup():
    trie = RuleTrie([("block", "ex.org", f"/a{k:06}") for k in range(100_000)])
    began = time.perf_counter()
    for k in range(5_000):
        assert trie.find("www.ex.org", f"/a{k:06}x/y") == ("block", f"ex.org/a{k:06}")
    assert time.perf_counter() - began < 3


def test_urls_without_a_rule_get_the_default(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, None)], "page_id int, url string")
    got = judge_urls(pages, [("allow", "org", "/")], otherwise="block").collect()
    assert [tuple(r) for r in got] == [(1, "a.org", "/x", "org/", "allow"), (2, "", "", None, "block")]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><li><a>Home</a></nav>
<div class="cookie-notice">We use cookies, as everyone does, for many good reasons.</div>
<div class="has-sidebar"><div id="story"><h2>A &amp; B</h2><p>First  <b>pa</b>ragraph, with text; enough of it.
<p>Second&nbsp;one.<br>After the break, more text follows here.</div>
<div class="sidebar">Other stories, other words, and so on.</div></div>
<div><a>One</a> <a>Two</a> <a>Three</a></div><section id="comments"><p>Great read, thanks!</p></section>
<script>var t = "</p>";</script><footer>&copy; Us</footer></body></html>"""


def test_main_text_without_an_article_element():
    assert main_text(PAGE) == ("A & B First paragraph, with text; enough of it. Second one. "
                               "After the break, more text follows here.")


def test_main_text_keeps_short_cells_items_and_quotes():
    long = "A sentence of the article, with some words in it. " * 20
    parts = ["<table><tbody><tr><td>Oslo</td><td>12</td></tr><tr><td>Rome</td><td>25</td></tr></tbody></table>",
             "<ul><li>First short item</li><li>Second <b>item</b></li></ul>",
             "<div class='wrap'><blockquote><p>So it is</p></blockquote></div>"]
    links = "<ul class='more'><li><a>Another story</a></li><li><a>One more story</a></li></ul>"
    for frame in ("<article>{}</article>", "<div id='story'>{}</div>"):
        body = "".join(f"<p>{long}</p>{part}" for part in parts)
        text = main_text(f"<html><body>{links}{frame.format(body)}{links}</body></html>")
        assert text == " ".join(f"{long}{x}" for x in (
            "Oslo 12 Rome 25", "First short item Second item", "So it is"))
    apart = f"<article><div class='a'><p>{long}</p></div><div class='b'><ol><li>One step</ol></div></article>"
    assert main_text(apart) == f"{long}One step"


LONG = "A sentence of the article, with some words in it. " * 20


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div id='story'>{}</div>", "<div><div>{}</div></div>"])
@pytest.mark.parametrize("part", [
    "<div class='title'>The title</div><p>{}</p>", "<div>The title</div><div class='text'><p>{}</p></div>",
    "<section><h3>A section</h3><p>{}</p></section>", "<p>{}</p><div><p>The end.</p></div>",
    "<p>{}</p><p class='signature'>J. Doe</p>", "<p>{}</p><div class='related-work'><p>Others did so too.</p></div>"])
def test_main_text_keeps_every_block_of_the_article(frame, part):
    menu = "<nav><a>Home</a></nav><div class='box'><a>One story</a> <a>Another story</a></div>"
    text = " ".join(re.sub("<[^>]*>", " ", part.format(LONG)).split())
    assert main_text(f"<html><body>{menu}{frame.format(part.format(LONG))}<div class='site-footer'>Us</div>") == text


def test_main_text_takes_time_in_proportion_to_the_page():
    def seconds(n):
        page = "".join(f"<div id='d{i}' class='c{i}'><p id='p{i}'>Some words, and more of them.</p>" for i in range(n))
        start = time.process_time()
        assert main_text(f"<body><article>{page}").count("Some") == n
        return time.process_time() - start

    seconds(100)
    assert seconds(8000) < 16 * seconds(1000)


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<nav>x</nav>"), (4, "u", "<<p>é")],
                                  "page_id int, url string, html string")
    assert [(r.page_id, r.n_chars) for r in extract_main_text(pages).collect()][:3] == [(1, 0), (2, 0), (3, 0)]
