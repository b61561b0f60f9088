import time

from adreach.llm.page_text import main_text, with_main_text
from tests.llm.helpers import documents

# A made-up page with everything around an article that is not its text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var t="<p>no</p>";</script></head><body>
<header><a href=/>Site</a></header><nav><ul><li><a href="/a>b">One</a></li><li><a href=/b>Two</a></li></ul></nav>
<article><h1>A &amp; B&nbsp;</h1><!-- <p>no</p> --><p><b>First   line<br>goes on.<p>To.</p><p>Second <a href=/x>link</a> &lt;here&gt;</p>
<aside>Read more</aside></article><div class="comments"><p>I liked this text a lot and have read it three times now.</p></div>
<form><p>Your name</p><button>Send</button></form><footer>&copy; Site, all rights reserved by the makers of it.</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A & B\nFirst line goes on.\nTo.\nSecond link <here>"


def test_page_without_names():
    text = "Long paragraphs hold the text of a page that has no helpful names at all, and links do not."
    assert main_text(f"<p><a href=1>Home</a></p><p>{text}</p><p>{text}</p><p><a href=2>Next</a></p>") == f"{text}\n{text}"


def test_wrappers_do_not_hide_the_article():
    body = PAGE[PAGE.index("<header>"):]
    text = main_text(PAGE)
    for start in ('<body class="has-sidebar">', "<body><form runat=server>", '<body><div class="with-menu">',
                  '<body><form><div class="page no-sidebar">'):
        assert main_text(start + body.replace("<form>", "<div class=search>").replace("</form>", "</div>")) == text, start


def test_parts_beside_an_article_stay_out():
    # Made-up side parts whose inner elements carry the names of main parts.
    article = "<article><p>The path follows the stream for an hour and then climbs through the wood.</p></article>"
    aside = "<p>Some more words about walking that fill the space beside the article and are not part of it.</p>"
    for side in ("<aside><div class=content>{}</div></aside>", "<div class=sidebar><div class=text>{}</div></div>",
                 "<div class=comments><article class=comment-body>{}</article></div>"):
        assert main_text(f"<body>{article}{side.format(aside)}</body>") == article[12:-14], side


def test_elements_without_an_end_tag_hide_only_themselves():
    text = main_text(PAGE)
    for part in ("<datalist id=x><option value=a>Alpha<option value=b>Beta</datalist>", "<datalist><option value=a><option value=b></datalist>",
                 '<svg class="icon"/>', "<math />", "<select><option>One<option>Two</select>", "<svg viewBox='0 0 1 1'><path d=''/><text>No</text></svg>"):
        assert main_text(PAGE.replace("<article>", f"<div class=search>{part}</div><article>")) == text, part
        assert main_text(PAGE.replace("Second ", f"Second {part}")) == text, part


def test_deeply_nested_pages_take_time_in_proportion():
    depth = 100_000
    # End tags of an element that is not open, then those of the open ones.
    page = "<div>" * depth + PAGE + "</section>" * depth + "</div>" * depth
    start = time.process_time()
    assert main_text(page) == main_text(PAGE)
    assert time.process_time() - start < 10


def test_odd_pages(spark):
    pages = ["", None, "<", "<p", "<div class='x", "<script>", "&amp;", "<p>" * 3000 + PAGE, PAGE[:300], "<article>" + "word " * 50_000]
    df = documents(spark, pages, "main_text url").withColumnRenamed("text", "html")
    rows = {r["doc_id"]: r for r in with_main_text(df).collect()}
    assert len(rows) == len(pages) and rows[0]["main_text"] == rows[1]["main_text"] == "" and rows[0]["url"] == "own"
    assert len(rows[9]["main_text"]) == 249_999
    assert with_main_text(df.limit(0)).count() == 0
