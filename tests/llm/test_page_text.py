"""The article comes out whole, and nothing of the site around it."""

from html import escape

from sendlens.llm import page_text

# Made-up pages: one site with article elements, one whose articles are in plain elements.
def marked(i):
    body = [f"Title {i} & more", f"First {i} paragraph, with bold words.", f"Second <{i}>."]
    html = (
        f"<!DOCTYPE html><html><head><title>T{i}</title><script>var t='</p>';</script></head><body><header>Site</header>"
        f"<nav><ul><li><a href='/'>Home</a><li>Page {i}</ul></nav><!-- ad --><div class=\"ad\">Buy {i}</div><article>"
        f"<h1>{escape(body[0])}</h1><p>First {i}\n  paragraph, with <b>bold</b> words.<br><p>{escape(body[2])}</p>"
        f"<form>Mail me <input></form><div id=comments><p>Nice {i}!</p></div></article><aside>More {i}</aside>"
        f"<footer>&copy; site</footer></body></html>"
    )
    return html, "\n\n".join(body)


def plain(i):
    body = [f"Heading {i}", *[f"Sentence {k} of page {i}." for k in range(3 + i % 4)]]
    blocks = "".join(f"<p>{b}</p>" for b in body[1:])
    notice = "<div class=x>Opening hours: nine to five.</div>"
    html = f"<body><div class=top>Welcome</div><div class=page><h2>{body[0]}</h2>{notice}{blocks}</div><div class=cookie-notice>Ok?</div>"
    return html, "\n\n".join(body)


def test_pages(spark):
    cases = [("http://a.example/%d" % i, *marked(i)) for i in range(8)]
    cases += [("http://B.example/%d" % i, *plain(i)) for i in range(12)]
    cases += [
        (None, None, ""), ("", "", ""), ("http://c.example", "only text &amp; a < b", "only text & a < b"),
        ("http://c.example", "<script>never closed", ""), ("http://d.example", "<p>" + "word " * 50_000, ("word " * 50_000).strip()),
        ("http://e.example", "<nav>only a menu</nav>", ""), ("http://f.example", "<p title='>'>a&nbsp;b</p><p \"broken", 'a b\n\n<p "broken'),
    ]
    rows = [(i, u, h, "x") for i, (u, h, _) in enumerate(cases)]
    df = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, host string").repartition(4)
    got = page_text.extract_text(df).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        assert (row.url, row.text) == (cases[row.page_id][0], cases[row.page_id][2])
    assert page_text.extract_text(df.limit(0)).collect() == []


def test_wrapper_is_an_expression_without_alternatives():
    wrapper = page_text.new_wrapper()
    for html in ("<div>Menu</div><ul><li>a<li>b</ul>", "<div>Menu</div><ul><li>c</ul><p>note</p>"):
        page_text.align(wrapper, page_text.page_wrapper(page_text.blocks(html)))
    assert page_text.expression(wrapper) == "<div>Menu</div><ul>(<li>#</li>)+</ul>(<p>note</p>)?"


def texts(pages):
    """The texts of one host's pages."""
    wrapper = page_text.new_wrapper()
    for html in pages:
        page_text.align(wrapper, page_text.page_wrapper(page_text.blocks(html)))
    content = page_text.find_content(wrapper)
    return [page_text.main_text(page_text.blocks(html), wrapper, content) for html in pages]


def story(i):
    return [f"Story {i} begins with a first sentence of some length.", f"It goes on for a while, and ends after {i} days."]


def paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


def test_the_wrapper_chooses_between_articles_and_other_elements():
    # Made-up pages whose article elements are comments, teasers or the text itself.
    comments = lambda i: "".join(f"<article><p>Nice {i} {k}</p></article>" for k in range(2))
    for around in ("<section id=comments>%s</section>", "<div class=sidebar>%s</div>", "<div class=x>%s</div>"):
        pages = [f"<body><h1>Title {i}</h1><div class=post>{paragraphs(story(i))}</div>{around % comments(i)}" for i in range(8)]
        want = ["\n\n".join([f"Title {i}", *story(i)]) for i in range(8)]
        assert texts(pages) == want
        assert texts(pages[:1]) == want[:1]
    pages = [f"<body><div>By writer {i}, who lives in town {i}</div><article>{paragraphs(story(i))}</article>" for i in range(8)]
    assert texts(pages) == ["\n\n".join(story(i)) for i in range(8)]
    pages = [f"<body><div>{''.join(f'<article>{paragraphs(story(i + k))}</article>' for k in range(3))}</div>" for i in range(8)]
    assert texts(pages) == ["\n\n".join(line for k in range(3) for line in story(i + k)) for i in range(8)]


def test_template_text_inside_an_article_goes():
    notice = "All stories on this site are made up, and any likeness to real persons is by chance."
    pages = [f"<body><article>{paragraphs([story(i)[0], notice, story(i)[1]])}</article>" for i in range(8)]
    assert texts(pages) == ["\n\n".join(story(i)) for i in range(8)]
    # Copies of one page don't tell what is template.
    assert texts(pages[:1] * 8) == ["\n\n".join([story(0)[0], notice, story(0)[1]])] * 8


def test_headings_that_all_articles_share_stay():
    # Made-up recipes; the last heading stands over nothing but a form.
    def recipe(i):
        return [f"Soup {i}", f"A soup for {i} guests.", "Ingredients", f"{i} onions", "Salt", f"{i} carrots", "Method", f"Cook for {i} minutes."]

    def html(i):
        title, intro, first, onions, salt, carrots, second, cook = recipe(i)
        lists = f"<h2>{first}</h2><ul><li>{onions}<li>{salt}<li>{carrots}</ul><h2>{second}</h2><p>{cook}</p>"
        return f"<body><article><h1>{title}</h1><p>{intro}</p>{lists}<h2>Write to us</h2><form>Mail <input></form></article>"

    for pages in (5, 8, 40):
        assert texts([html(i) for i in range(pages)]) == ["\n\n".join(recipe(i)) for i in range(pages)]


def test_elements_without_an_end_tag_hide_only_themselves():
    # Made-up pages with omitted, missing and self-closed tags.
    lines = story(1)
    text, want = paragraphs(lines), "\n\n".join(lines)
    for html in (
        f"<html><head><title>T</title><meta charset=utf-8><body>{text}",
        f"<title>T</title><style>p{{}}</style>{text}",
        f"<head><title>never closed<body>{text}",
        f"<body><svg viewBox='0 0 1 1'/>{text}<svg><text>x</text></svg>",
        f"<body><svg><path d=''>{text}<svg><text>x</text></svg>",
        f"<body><script src='a.js'/>{text}",
        f"<body><iframe src=/a/>hidden</iframe>{text}",
        f"<body><select><option>one<option>two{text}",
        f"<body><object data=x>{text}",
    ):
        assert texts([html]) == [want], html


def test_names_of_the_layout_do_not_discard_the_article():
    menu = "<nav><a href=/>Home</a></nav>"
    for start in (
        "<div class='wrap no-sidebar'>", "<article class='post comments-open tag-social'>", "<form action=/page>", "<div class=sidebar-layout>",
        "<form><div class=with_nav><div id=comment-page>",
    ):
        pages = [f"<body>{start}{menu}{paragraphs(story(i))}<div class=comments><p>Nice {i}</p></div>" for i in range(8)]
        want = ["\n\n".join(story(i)) for i in range(8)]
        assert texts(pages) == want, start
        assert texts(pages[:1]) == want[:1], start
