"""Main text of invented pages whose article is known."""

from tidemark.llm import main_text as m

PROSE = "This is the story of a tide that came in with the wind, and of the people who were there to see it."
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">The menu is here</a></li></ul></nav>
<div class="cookie-notice">{PROSE}</div><div class="ad">{PROSE}</div>
<article class="post"><header><h1>A tide &amp; a&nbsp;wind</h1></header><p>{PROSE}<br>Next  line
<p>Short.</p><form><p>{PROSE}</p><input name=q></form><ul><li>One <b>bold</b><li>Two</ul>
<div id='comments'><p>{PROSE}</p></div><!-- <p>{PROSE}</p> --></article>
<aside>{PROSE}</aside><footer>&copy; {PROSE}</footer></body></html>"""
TEXT = f"A tide & a wind\n{PROSE} Next line\nShort.\nOne bold\nTwo"


def test_article_without_what_surrounds_it():
    assert m.main_text(PAGE) == TEXT


def test_labels_come_from_the_nearest_decided_block():
    assert m.second_pass([None, True, None, None, False, None]) == [True, True, True, False, False, False]
    assert m.second_pass([None, None]) == [True, True]
    assert m.second_pass([False, None, True]) == [False, True, True]


def test_page_without_article_element():
    links = "".join(f'<div><a href="{i}">Go to the page {i}</a></div>' for i in range(5))
    assert m.main_text(f"<body>{links}<div>More</div>{links}<div>{PROSE}</div><div>Short.</div></body>") == f"{PROSE}\nShort."


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", PAGE, "x"), (3, "u", PAGE, "x"), (4, "u", "<p>cut &amp", "x"), (5, "u", '<p "' * 2000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = sorted((tuple(r) for r in m.extract_main_text(pages).collect()), key=lambda r: r[0])
    assert out == [(1, "u", "", 0), (2, None, "", 0), *[(3, "u", TEXT, len(TEXT))] * 2, (4, "u", "cut &", 5), (5, "u", "", 0)]
    assert m.extract_main_text(pages.limit(0)).count() == 0


def test_articles_in_other_languages_stay():
    link = '<p><a href="/s">Source of this article</a></p>'
    for words in ("潮の満ち引きは月と太陽の引力によって起こる現象である。" * 4, "A tenger szintje naponta kétszer emelkedik, majd süllyed vissza. " * 3):
        assert m.main_text(f"<p>{words}</p><p>{words}</p>{link}") == "\n".join([words.strip()] * 2)
    russian = "Уровень моря поднимается и опускается два раза в день, и это зависит от луны и от солнца."
    assert m.first_pass(russian, 0.0)


def test_marks_around_the_whole_article_are_ignored():
    text = "The tide is the rise and fall of the sea, and it is caused by the moon and the sun."
    side = '<div class="newsletter">Join the list of the week</div><div id="comments"><p>' + f"{text} I was there. " * 9 + "</p></div>"
    assert m.main_text(f"<body><form id=aspnetForm><div><p>{text}</p><p>{text}</p></div>{side}</form></body>") == f"{text}\n{text}"
    widget = f'<div class="elementor-widget-container"><p>{text}</p></div>'
    assert m.main_text(f"<article>{widget * 3}</article>{side}") == "\n".join([text] * 3)
    assert m.main_text("<form><p>潮の満ち引きは月と太陽の引力によって起こる。</p></form>") == "潮の満ち引きは月と太陽の引力によって起こる。"
    assert m.main_text(f"<p>{text}</p><form>Search in the archive</form>") == text
