import pytest

from spillgate.llm.html_blocks import parse_page
from spillgate.llm.site_templates import extract_main_text
from tests.support import collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string, host string, blocks int"


def extract_texts(spark, rows):
    pages_df = spark.createDataFrame([(*row, "clash", 0) for row in rows], PAGES_SCHEMA)
    return collect_tuples(extract_main_text(pages_df), "page_id", "text")


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("", []),
        ("plain &amp; simple", ["plain & simple"]),
        ("<p> a\n\tb<br>c <i>d</i>e &#233;&lt;p&gt;", ["a b c de é<p>"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>kept",
            ["kept"],
        ),
        (
            "<p><b>open<br><p>next</b> on<ul><li>one<li>two</ul><table><tr><td>3<td>4",
            ["open", "next on", "one", "two", "3", "4"],
        ),
        (
            "<header>site</header><nav>menu</nav><p>story</p><aside>more</aside><form>f</form><footer>c",
            ["story"],
        ),
        (
            "<div>outside</div><article><header><h1>Head</h1></header><p>body<footer>tags</footer></article>",
            ["Head", "body"],
        ),
        (
            "<article>a <span class='ad'>buy</span>b<div class='cookieNotice'>ok</div><p hidden>h</article>",
            ["a b"],
        ),
        (
            "<article>story</article><section id='comments'><article>first!</article></section>",
            ["story"],
        ),
        (
            "<form><div class='sidebar-layout'><main><h1>Head</h1><p>teaser<article>story</article></main>",
            ["Head", "story"],
        ),
        (
            "<div class='has-sidebar'><div><a href=/>Home</a> | <a href=/n>News</a></div><p>See <a href=x>this</a>.",
            ["See this."],
        ),
        ("<div>" * 20_000 + "deep</span></b>", ["deep"]),
        (
            "<P title='a > b'>1 < 2<svg/> <![;>and&#x20;&#"
            + "0" * 5000
            + "65;&#"
            + "1" * 5000,
            ["1 < 2 and A\ufffd"],
        ),
        ("cut" + "<a " * 100_000, ["cut"]),
        ("cut" + "<!--" * 100_000, ["cut"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert parse_page(html).blocks == blocks


def test_removes_unmarked_boilerplate_only_on_host_where_it_recurs(spark):
    def make_page(page_id):
        header = f"<div class='x{page_id}'><p>Welcome<p>Open daily</div>"
        return f"{header}<div><p>Story {page_id}</p>All rights reserved</div>"

    site_pages = [
        (page_id, f"https://user@Shop.example:80/{page_id}", make_page(page_id))
        for page_id in range(3)
    ]
    small_site_pages = [
        (3, "http://small.example/", make_page(3)),
        (4, "http://small.example/", make_page(4)),
    ]
    hostless_pages = [
        (5, None, make_page(5)),
        (6, None, make_page(6)),
        (7, "not a url", make_page(7)),
    ]
    assert extract_texts(spark, site_pages + small_site_pages + hostless_pages) == [
        (
            page_id,
            (
                f"Story {page_id}"
                if page_id < 3
                else f"Welcome\nOpen daily\nStory {page_id}\nAll rights reserved"
            ),
        )
        for page_id in range(8)
    ]


def test_removes_article_boilerplate_but_keeps_quotes_and_duplicate_pages(spark):
    def make_article(page_id):
        return f"<article><p>Story {page_id}{'<p>A much quoted line' * (page_id < 4)}<p>Subscribe today</article>"

    news_pages = [
        (page_id, f"http://news.example/{page_id}", make_article(page_id))
        for page_id in range(10)
    ]
    duplicate_pages = [(20, "http://copies.example/", "<p>One story")] * 5
    assert extract_texts(
        spark, [*news_pages, *duplicate_pages, (None, "http://news.example/", None)]
    ) == [
        (None, ""),
        *(
            (page_id, f"Story {page_id}" + "\nA much quoted line" * (page_id < 4))
            for page_id in range(10)
        ),
        *[(20, "One story")] * 5,
    ]


def test_removes_low_frequency_boilerplate_on_large_host(spark):
    # Synthetic site where each section holds 3-10% of the pages.
    sizes = [12, 16, 20, 24, 28, 32, 36, 32, 40, 40, 40, 40, 40]
    sections = [section for section, size in enumerate(sizes) for _ in range(size)]

    def make_page(page_id, section):
        story = f"<div><p>Story {page_id}{'<p>A quoted line' * (page_id < 4)}</div>"
        return f"<div>Notice {section}</div><div>Offer {page_id % 25}</div>{story}<div>Imprint {section}</div>"

    site_pages = [
        (page_id, f"http://large.example/{page_id}", make_page(page_id, section))
        for page_id, section in enumerate(sections)
    ]
    assert extract_texts(
        spark, [*site_pages, (400, "http://other.example/", make_page(400, 0))]
    ) == [
        *(
            (page_id, f"Story {page_id}" + "\nA quoted line" * (page_id < 4))
            for page_id in range(400)
        ),
        (400, "Notice 0\nOffer 0\nStory 400\nImprint 0"),
    ]


def test_keeps_main_text_of_pages_that_differ_only_in_ads(spark):
    # Synthetic pages; the last 20 differ only in their ad.
    stories = [f"Story {min(page_id, 300)}" for page_id in range(320)]
    site_pages = [
        (n, "http://large.example/", f"<div>Offer {n % 20}</div><p>{story}")
        for n, story in enumerate(stories)
    ]
    assert extract_texts(spark, site_pages) == list(enumerate(stories))


def test_articles_use_higher_boilerplate_threshold(spark):
    # Synthetic articles; 20% contain the notice and 2% contain the quote.
    notice_expr = "if(id % 5 = 0, '<p>Subscribe today', '')"
    quote_expr = "if(id % 50 = 1, '<p>A quoted line', '')"
    html_expr = f"concat('<article><p>Story ', id, {notice_expr}, {quote_expr}) as html"
    pages_df = spark.range(50_000).selectExpr(
        "id as page_id", "'http://news.example/' as url", html_expr
    )
    assert collect_tuples(
        extract_main_text(pages_df).filter("page_id < 100"), "page_id", "text"
    ) == [
        (page_id, f"Story {page_id}" + "\nA quoted line" * (page_id % 50 == 1))
        for page_id in range(100)
    ]
