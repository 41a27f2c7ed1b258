"""Main text of small hand-written pages."""

import time

from telestore.llm.extraction import LABELLED, article_tree, chosen, extract_text, main_text

LONG = "The council met on Tuesday to settle the plan for the new bridge, which had waited for money since the flood of last spring."
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"


def test_tree_fits_its_table():
    assert (chosen(article_tree(), LABELLED[:, :-1]) == (LABELLED[:, -1] == 1)).all()


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
      <header><p>{LONG}</p></header>{MENU}<!-- <p>old</p> --><div class="cookie-notice">{LONG}</div><div class=ad>{LONG}</div>
      <article><header><h1>Bridge  &amp; flood</h1></header><p>One.</p><p><b>{LONG}<br>Then&nbsp;more<p>A <a href="x">link</a> in\n text &lt;b&gt;
      <div class="social-share">Share this</div><form><label>Mail</label><input></form>
      <section id="comments"><p>{LONG}</p></section><ul><li>First</li><li>Second</ul></article>
      <aside><p>{LONG}</p></aside><footer>{LONG}</footer></body></html>"""
    assert main_text(page).split("\n") == ["Bridge & flood", "One.", LONG + " Then more", "A link in text <b>", "First", "Second"]


def test_marks_around_the_article_do_not_count():
    comments = f"<section id=comments><article class=comment><p>{LONG}</p></article></section>"
    for page in (f"<body class='no-sidebar'><article><p>{LONG}<p>{LONG}</article>{comments}",
                 f"<main class='has-sidebar'><div class='layout with-sidebar'><article class='share'><p>{LONG}<p>{LONG}<div class=related>{LONG}</div></article></div>{comments}</main>",
                 f"<div id='main' class='header-fixed'><aside><article><p>{LONG}</article></aside><form><article><p>{LONG}<p>{LONG}</article></form>{comments}</div>",
                 f"<body class='no-sidebar'>{MENU}<p>{LONG}<p>{LONG}"):
        assert main_text(page).split("\n") == [LONG, LONG]


def test_page_without_article_markup():
    page = f"{MENU}<h2>Bridge plan</h2><p>{LONG}<p>Short line.<p>{LONG}</p><p><a href=1>More news</a><p><a href=2>Older news</a>"
    assert main_text(page).split("\n") == ["Bridge plan", LONG, "Short line.", LONG]


def test_marked_words_stay_in_their_sentence():
    page = f"<article><p>I saw <em class='share'>this share</em> today. {LONG}<p>{LONG} <em hidden>gone</em></article>"
    assert main_text(page).split("\n") == [f"I saw this share today. {LONG}", LONG]


def test_marks_of_a_layout_around_a_page_without_article():
    inner = f"<h1>Bridge plan</h1><p>{LONG}<p>{LONG}<p>{LONG}<p>{LONG}"
    for page in (f"<div class='header-fixed'>{MENU}{inner}</div>", f"<div class='header-fixed'><div id='no-sidebar'>{inner}</div><div class=ad>Buy</div></div>"):
        assert main_text(page).split("\n") == ["Bridge plan", *[LONG] * 4]
    comments = f"<div class=comments>{f'<p>{LONG}' * 30}</div>"
    assert main_text(f"{inner}</p>{comments}").split("\n") == ["Bridge plan", *[LONG] * 4]


def test_odd_pages(spark):
    assert [main_text(p) for p in (None, "", " ", "<", "<!-- never closed", "<article><p title=x never closed")] == [""] * 6
    start = time.time()
    assert len(main_text("<article>" + "<p>word " * 50_000)) == 50_000 * 5 - 1
    main_text("<div " + "a=\" ' " * 50_000)
    main_text("<b><i>" * 20_000 + "</div>" * 20_000)
    assert time.time() - start < 10
    rows = [(1, None, None, "a"), (1, "u", "<article><p>é &eacute;", "b")]
    out = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in out) == [(1, "", 0), (1, "é é", 3)]
    assert extract_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
