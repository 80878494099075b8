import time

import pytest

from caremart.llm.html_text import main_text, main_text_report

LONG = "Birds sing in the morning, in the evening, and sometimes at night, when the moon is out."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain words", "plain words"),
        (f"<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>a &amp; b&nbsp; c</article><footer>x</footer>",
         f"Title {LONG} a & b c"),
        (f"<div id=content><h1>T</h1><p>{LONG}</p><div class='share-box'>Share</div><p>short</p></div><div class=sidebar><p>{LONG}</p></div>",
         f"T {LONG} short"),
        (f"<main><section><p>{LONG}</p></section><section><p>end</p></section></main><div class=comments><p>{LONG}{LONG}</p></div>",
         f"{LONG} end"),
        (f"<div><p>{LONG}</p><form><p>{LONG}</p></form><script>var a='<p>no</p>';</script><style>p{{}}</style></div>", LONG),
        (f"<ul><li><a href=1>{LONG}</a><li><a href=2>{LONG}</a></ul><div><p>{LONG} One<b>Two</b> three</p></div>", f"{LONG} OneTwo three"),
        (f"<article><p><b>{LONG}<br><p>next</b> one</p><p>cut &am", f"{LONG} next one cut &am"),
        (f"<article><p>{LONG}</p></artic", LONG),
        ("<article><p>Hi.</p></article>", "Hi."),
        ("<nav>menu</nav><script>x", ""),
        (f"<div class='content has-sidebar'><p>{LONG}</p><div class='ad-box'>Buy <span class=x-ad>now</span></div></div>", LONG),
        (f"<div class='layout-sidebar'><div><p>{LONG}{LONG}</p></div><div class='sidebar-left'><p>{LONG}</p></div></div>", LONG + LONG),
        ("<article>" + f"<div class='elementor-widget elementor-widget-text-editor'><p>{LONG}</p></div>" * 3 + "</article>", f"{LONG} {LONG} {LONG}"),
        (f"<div><p>{LONG}</p></div><div class='comments-area open'><p>{LONG}{LONG}</p></div>", LONG),
        (f"<div><section><p>{LONG}</p></section><section><p>end</p></section></div>", f"{LONG} end"),
        (f"<div><h1>T</h1><div><p>{LONG}{LONG}</p></div><h2>Later</h2><p>short</p><ul><li><a href=1>Next page</a></ul></div>",
         f"T {LONG}{LONG} Later short"),
        (f"<section><div><p>{LONG}</p></div></section><h2>Later</h2><section><p>end</p></section><div>Imprint</div>", f"{LONG} Later end"),
        ("</p></div>" * 3 + "<p>a<p>b", "a b"),
        (f"<form id=aspnet><div class=menu>Menu</div><article><p>{LONG}</p></article><input value=x></form>", LONG),
        (f"<form><div><p>{LONG}</p><p>end</p></div></form>", f"{LONG} end"),
        (f"<div><p>{LONG}</p></div><div><p>end</p></div><div><p>© 2024 Example</p></div><div>Imprint</div>", f"{LONG} end"),
        (f"<main><article><p>{LONG}{LONG}</p></article><article><p>end</p></article><article><a href=1>More</a></article></main>",
         f"{LONG}{LONG} end"),
        (f"<article><p>{LONG} As <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math>, it holds.</p></article>",
         f"{LONG} As a=2, it holds."),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert len(main_text("<article>" + f"<p>{LONG}</p>" * 5000)) == 5000 * (len(LONG) + 1) - 1


@pytest.mark.parametrize("broken", ["<a ", "<a <b", "<!-- ", "</", "<div class='"])
def test_broken_pages_take_no_longer_than_others(broken):
    started = time.process_time()
    assert main_text(f"<article><p>{LONG}</p></article>" + broken * (1_000_000 // len(broken))) == LONG
    main_text(f"<article><p>{LONG}</p>" + broken * (100_000 // len(broken)) + ">")
    assert time.process_time() - started < 10


def test_report(spark):
    pages = [(1, "u", f"<article>{LONG}", "extra"), (2, None, None, None), (3, "v", "", "x")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string, text string")
    rows = sorted(main_text_report(df).collect())
    assert [tuple(row) for row in rows] == [(1, "u", LONG, len(LONG)), (2, None, "", 0), (3, "v", "", 0)]
    assert main_text_report(df.limit(0)).count() == 0
