"""Main text of made-up pages, with and without article markup."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm.html_text import Tree, align, extract_text, main_text, match_children, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="home"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies</p></div><!-- <p>no</p> -->
<article><header><h1>Title &amp; more</h1></header><p><b>First
  <i>line</i>.<br>Next&nbsp;&lt;b&gt;<p>Second</p><div class="ad"><div>Buy</div> now</div>
<ul><li>one<li>two</ul><form><input><p>Search</p></form><p hidden>no</p><aside>Aside</aside>
<footer>By me</footer></article><section id="comments"><article><p>Nice!</p></article></section>
<footer>&copy; 2024</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE) == "Title & more\n\nFirst line. Next <b>\n\nSecond\n\none\n\ntwo"
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""
    assert main_text("just text &eacute;") == "just text é"


def test_names_like_noise_do_not_hide_an_article():
    article = ("<h2 id='social-impact'>Impact</h2><section id='related-work'><p>Others</p></section>"
               "<section id='comments'>Nice!</section><div class='share'>Share</div>")
    for tag in ("main", "article"):
        for around in ("content-sidebar-wrap", "content"):
            html = (f"<body><div class='{around}'><{tag} class='has-sidebar'>{article}</{tag}>"
                    "<div class='sidebar'>More</div></div><p>End</p></body>")
            assert main_text(html) == "Impact\n\nOthers"
    story = "<div>A story without any markup</div>"
    assert main_text(story + "<div class='comments'><article>Nice!</article></div>") == story[5:-6]


def test_a_head_without_end_hides_nothing():
    for begin in ("<html><head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<head>"):
        for story in ("<article><p>Story</p></article>", "<div>Story</div>", "Story"):
            assert main_text(begin + story) == "Story"
    assert main_text("<head><title>T</title><style>p{}</style>\n</head><p>Story") == "Story"


def test_a_form_around_the_page_counts_and_others_do_not():
    parts = "<label>Name</label><select><option>One</select><button>Send</button>"
    page_wide = f"<body><div>Top</div><form id='page'><div>A story of many words</div>{parts}<p>Its end</p></form>"
    assert main_text(page_wide) == "Top\n\nA story of many words\n\nIts end"
    for story in ("<div>A story of many words</div>", "<article>Short</article>"):
        assert main_text(f"{story}<form><p>Write to us now</p>{parts}</form>") == re.sub("<.*?>", "", story)


def test_body_names_that_differ_by_page_do_not_hide_a_template(spark):
    rows = [(i, "http://shop.example/", page(i).replace("<body", f"<body class='home story-{chr(97 + i)}'"))
            for i in range(20)]  # made-up pages
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert found == {i: f"Story {i} begins\n\nand goes on {i}" for i in range(20)}


def test_broken_and_deep_markup_keeps_its_text():
    assert main_text("<![if odd]>a<![endif]-->b<![odd [<p>c") == "abc"
    deep = read_page("<div>a" * 3_000)
    assert [text for _, _, text in deep.found] == ["a"] * 3_000
    tree = Tree(deep.nodes)
    assert align(tree, Tree.parse(str(tree))) == list(range(3_001))
    renamed = Tree((parent, "div.other") for parent, _ in deep.nodes)
    assert align(renamed, tree) == list(range(3_001))


def brute_match(a: Tree, ours: tuple, b: Tree, theirs: tuple) -> int:
    """Most nodes that two rows of siblings have in common, by trying every choice."""
    if not ours or not theirs:
        return 0
    best = max(brute_match(a, ours[1:], b, theirs), brute_match(a, ours, b, theirs[1:]))
    if a.tags[ours[0]] == b.tags[theirs[0]]:
        below = brute_match(a, tuple(a.children[ours[0]].values()), b, tuple(b.children[theirs[0]].values()))
        best = max(best, 1 + below + brute_match(a, ours[1:], b, theirs[1:]))
    return best


@pytest.mark.parametrize("seed", range(20))
def test_matching_trees_finds_the_most_common_nodes(seed):
    pick = random.Random(seed)
    a, b = (Tree((pick.randrange(n + 1) // 2, f"{pick.choice(['div', 'p', 'ul'])}.{n}") for n in range(9))
            for _ in range(2))
    top = [tuple(tree.children[0].values()) for tree in (a, b)]
    pairs = match_children(a, list(top[0]), b, list(top[1]))
    assert pairs == sorted(pairs) and all(a.tags[i] == b.tags[j] for i, j in pairs)
    below = [brute_match(a, tuple(a.children[i].values()), b, tuple(b.children[j].values())) for i, j in pairs]
    assert len(pairs) + sum(below) == brute_match(a, top[0], b, top[1])


def test_names_that_differ_by_page_do_not_hide_a_template(spark):
    rows = []
    for i in range(20):  # made-up pages
        name = f"story-{chr(97 + i)}"
        rows.append((i, "http://shop.example/", page(i).replace("class='", f"class='{name} ").replace(
            "<body>", f"<body><div class='{name}'>")))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert found == {i: f"Story {i} begins\n\nand goes on {i}" for i in range(20)}


def page(i: int) -> str:
    return (f"<html><body><div class='top'>Our shop</div><div class='text'><p>Story {i} begins</p>"
            f"<p>and goes on {i}</p></div><div class='end'><p>All rights reserved</p></div></body></html>")


def test_what_pages_of_a_host_share_is_template(spark):
    rows = [(i, f"https://Shop.example/{i}?x#y", page(i), "en") for i in range(30)]
    # one page alone on its host, a copied page, an article on a shared host, and missing values
    rows += [(50, "http://alone.example/", page(1), None), (51, "http://two.example/a", page(1), None),
             (52, "http://two.example/b", page(1), None), (53, "https://shop.example/art", PAGE, None),
             (54, None, page(2), None), (55, "https://shop.example/none", None, None), (None, "", "", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == f"Story {i} begins\n\nand goes on {i}" for i in range(30))
    whole = "Our shop\n\nStory 1 begins\n\nand goes on 1\n\nAll rights reserved"
    assert found[50] == found[51] == found[52] == whole and found[54] == whole.replace("1", "2")
    assert found[53].startswith("Title & more") and found[55] == found[None] == ""
    assert extract_text(table.limit(0)).count() == 0


def test_templates_come_from_all_pages_of_a_host(spark):
    terms = "These terms of use are longer than any story. " * 5
    bodies = {}
    for i in range(60):  # made-up pages: three layouts, one author wrote most of them
        kind, by = "abc"[i % 3], "Ann" if i % 4 else "Bob"
        bodies[i] = (f"<div class='top {kind}'>Layout {kind}</div><div class='by'>{by}</div>"
                     f"<div class='text'>Story {i} is told</div>"
                     f"<div class='terms'>{terms}</div><div class='law'>{terms}!</div>")
    rows = [(i, "http://big.example/", html) for i, html in bodies.items()]
    rows += [(100 + i, "http://copies.example/", bodies[1]) for i in range(4)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert all(found[i] == f"{'Ann' if i % 4 else 'Bob'}\n\nStory {i} is told" for i in range(60))
    assert all(found[100 + i].startswith("Layout b\n\nAnn\n\nStory 1 is told\n\nThese") for i in range(4))


def test_fixed_text_longer_than_the_articles_is_no_sign_of_copies(spark):
    terms = "These terms of use are longer than any story. " * 5
    rows = [(i, "http://terms.example/", f"<div class='text'>Story {i}</div><div class='terms'>{terms}</div>")
            for i in range(3)]  # made-up pages
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(table).collect()} == {i: f"Story {i}" for i in range(3)}
