"""Extraction from pages that the tests make up from two templates, and from awkward markup."""

import html
import os
import re
import time

from eventide.llm import templates
from tests.llm.conftest import prose


def news(i):
    """A page with a named article and everything around and in it that is no part of one."""
    text = [f"Title {i}", prose(i, 40), prose(i + 500, 30) + " & <b>"]
    page = f"""<!DOCTYPE html><html><head><title>{text[0]}</title><style>p {{}}</style></head><body class="has-sidebar">
      <header>Site name</header><nav><a href="/">Home</a> {prose(i + 900, 90)}</nav><div class="cookie-notice">We use cookies</div>
      <article class="post"><header><h1>{text[0]}</h1></header><p>{text[1].replace(' ', '  ', 1)}<p><i>{html.escape(text[2])}</i><br>
      <div class="ad">Buy now</div><form><label>Mail</label></form><section id="comments"><p>{prose(i + 700, 60)}</p></section>
      <p class="tagline">{"Thank you for reading."}</p></article><aside>Other news</aside><footer>&copy; us</footer></body></html>"""
    return page, "\n\n".join(text)


def plain(i):
    """A page without an article element: the text is in the fullest part of the frame."""
    text = [f"Heading {i}", prose(i, 60), prose(i + 1, 50)]
    links = "".join(f'<a href="/{j}">{prose(i + j, 3)}</a> ' for j in range(30))
    page = f"""<html><body><div id="top">{links}</div><div id="story"><h2>{text[0]}</h2><p>{text[1]}</p><p>{text[2]}</p></div>
      <div id="bottom">{prose(i + 40, 4)}</div></body></html>"""
    return page, "\n\n".join(text)


def test_two_templates_and_odd_pages(spark, save):
    made = [(i, f"https://{host}.example/{i}", *page(i)) for i in range(60) for host, page in
            [(("news", news), ("plain", plain))[i % 2]]]
    odd = [(100, None, None, ""), (101, "x", "", ""), (102, "http://odd.example", "just text &eacute;", "just text é"),
           (103, "http://odd.example/2", "<p>a < b<p>c<!-- d", "a < b\n\nc"),
           (104, "http://odd.example/3", "<script>var a = '<p>no</p>'", "")]
    frame = spark.createDataFrame([row[:3] for row in made + odd], "page_id long, url string, html string")
    rows = {r.page_id: r for r in templates.page_texts(spark, save(pages=frame.withColumn("host", frame.url))).collect()}
    assert len(rows) == len(made + odd)
    for page_id, url, _, text in made + odd:
        assert (rows[page_id].url, rows[page_id].text, rows[page_id].n_chars) == (url, text, len(text))
    assert templates.page_texts(spark, save(pages=frame.limit(0))).count() == 0


def test_text_of_many_copies_stays(spark):
    """Made-up hosts: equal copies of one article, copies with new dates, and such copies among other articles."""
    def page(i, table="", date=""):
        return f"<html><body><article><h1>Title {i}</h1>{table}<p>{prose(i, 40)}</p></article><i>{date}</i></body></html>"

    table = f"<table><tr><td>{prose(7, 9)}</td></tr></table>"
    made = [("copies", page(0), f"Title 0\n\n{prose(0, 40)}")] * 25
    made += [("mixed", page(1, table, i // 2 * 2), f"Title 1\n\n{prose(7, 9)}\n\n{prose(1, 40)}") for i in range(50)]
    made += [("mixed", page(i), f"Title {i}\n\n{prose(i, 40)}") for i in range(2, 40)]
    made += [("dated", page(1, table, i), f"Title 1\n\n{prose(7, 9)}\n\n{prose(1, 40)}") for i in range(25)]
    frame = spark.createDataFrame([(i, f"http://{host}.example/{i}", text) for i, (host, text, _) in enumerate(made)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in templates.extract_articles(frame).collect()}
    assert found == {i: text for i, (_, _, text) in enumerate(made)}


def test_pages_table(spark, sf001):
    """In this table the article is one element without parts that don't belong to it."""
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    for row in templates.page_texts(spark, sf001).collect():
        inner = re.search("<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<br>", " ", re.sub("</?b>", "", part))).split())
                  for part in re.split("</?(?:h1|p)>", inner)]
        assert row.text == "\n\n".join(filter(None, blocks))


def test_wrappers_and_missing_tags(spark):
    """Made-up pages whose wrappers are named after what the page has, or whose head is never closed."""
    story = f"<h1>Title</h1><p>{prose(1, 60)}</p>"
    text = f"Title\n\n{prose(1, 60)}"
    for page in (f"<html><head><title>x</title><body><article>{story}</article><footer>us</footer></body></html>",
                 f"<head><meta charset=a><div id=top>{story}</div>",
                 f"<body><div class='layout has-sidebar'><article>{story}</article><div class=sidebar>More</div></div></body>",
                 f"<body><div class=ad-free><article>{story}</article></div><div class='ad box'>Buy</div></body>",
                 f"<body><form action=/><nav>Home</nav><div>{story}</div><select><option>1</select></form></body>",
                 f"<body><div class=menu-page>{story}</div><div class=comments><h1>Comments</h1>{prose(3, 300)}</div></body>"):
        assert templates.article_text(page, []) == text, page


def test_one_page_without_the_text_element(spark):
    """On this made-up host the heading and the lead lie outside the fullest element, and one page has another layout."""
    def page(i):
        post = f"<h1>Title {i}</h1><div class=lead>{prose(i, 9)}</div><div class=entry><p>{prose(i + 100, 60)}</p></div>"
        return (f"<html><body><div class=top>{prose(i + 200, 6)}</div><div class=post>{post}</div><div class=low>{prose(i + 300, 5)}</div></body></html>",
                f"Title {i}\n\n{prose(i, 9)}\n\n{prose(i + 100, 60)}")

    made = [page(i) for i in range(30)] + [(f"<html><body><p>{prose(999, 20)}</p></body></html>", prose(999, 20))]
    frame = spark.createDataFrame([(i, f"http://one.example/{i}", text) for i, (text, _) in enumerate(made)],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in templates.extract_articles(frame).collect()} == {i: text for i, (_, text) in enumerate(made)}


def test_broken_markup_takes_linear_time():
    for part in ("<p ", "<i>", "<div>", "</b>", "<p \"", "<!", "<div><b></i>"):
        start = time.process_time()
        templates.article_text(part * (300_000 // len(part)), [])
        assert time.process_time() - start < 10, part
