"""Tests for main text extraction. All pages and reader comments are synthetic."""

import re
from collections import Counter
from html import unescape
from random import Random

from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tideline.llm import jobs, steps
from tideline.llm.main_text import extract_main_text

MARKUP_CASES = {
    None: "",
    "": "",
    "just text, 1 < 2 &amp; 3 &gt; 2 &#233;&#x1F642;": "just text, 1 < 2 & 3 > 2 é🙂",
    "<P>One\n  <B>two<br><p>thr</b>ee&nbsp; four<ul><li>a<li>b</ul>": "One two\nthree four\na\nb",
    "<title>t</title><script>x='</p><p>no'</script><!-- <p>no --><p title='a>b'>yes": "yes",
    "<nav>menu</nav><main><h1>Head</h1><aside>more</aside><p>Body</main>legal": "Head\nBody",
    "<header>Site</header><article><header><h1>Head</h1></header><p>Body</p>"
    "<div class='ad-slot'>Buy</div><footer>Tags</footer></article>": "Head\nBody",
    "<article><p>Body</article><section id=comments><article><p>First!</article></section>": "Body",
    "<form><div class='has-sidebar'><h1>Head</h1><p>Body</div></form>": "Head\nBody",
    "<p>a<div hidden>b</div>c<p style='display: none'>d<p title='not hidden here'>e": "a\nc\ne",
    "<div><a>Home</a> <a>News</a> <a>Help</a></div><p>See <a href=/x/>this</a>.": "See this.",
    "<p>cut off <a href='": "cut off",
    "<div><span>" * 20_000 + "deep": "deep",
    "<p>line" * 50_000: "\n".join(["line"] * 50_000),
}

STORY = "<h2>Head</h2><p>Body</p>"
LINKS = "<ul><li><a>1</a><li><a>2</a><li><a>3</a></ul>"
TEASER = "<article><h3><a href=/next>Next</a></h3><p>Read on</p></article>"

# Markup where main content is easily misclassified as boilerplate, or vice versa.
MISLEADING_MARKUP_CASES = {
    f"<article class='post category-social-media'>{STORY}</article>"
    f"<div class='comments-area'>{'<p>Me too!' * 50}</div>": "Head\nBody",
    f"<div class='layout has-sidebar'><article>{STORY}</article></div>": "Head\nBody",
    f"<div class=sidebar-left><article>{STORY}</article><p class=sidebar>More</div>": "Head\nBody",
    f"<form><article>{STORY}</article><button>Send</button></form>Imprint": "Head\nBody",
    f"<main>{STORY}{TEASER}</main>": "Head\nBody",
    f"<main>{STORY}<article><p>More</p></article></main>": "Head\nBody\nMore",
    f"<div>{STORY}</div>{TEASER}": "Head\nBody",
    f"<article>{STORY}</article>{TEASER}<p>Imprint": "Head\nBody",
    f"<div>{STORY}</div><div class=sidebar><article><p>Other</article></div>": "Head\nBody",
    f"<article>{STORY}<section id='related-work'><p>Work</section></article>": "Head\nBody\nWork",
    "<article><div><header><h1>Head</h1></header></div><p>Body</article>": "Head\nBody",
    f"{LINKS}<article>{STORY}{LINKS}</article>": "Head\nBody\n1\n2\n3",
    "<article><p>Bo<span class=ad>Buy!</span>dy</article>": "Body",
    "<section id=comments><article><p>First!</article></section>": "",
}


def extract_page_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)
    pages_df = pages_df.withColumns(
        dict.fromkeys(("host", "template", "text"), F.lit("clash"))
    )
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def build_non_semantic_page(page_id):
    """Build a page whose boilerplate cannot be identified from tags or attributes."""
    return (
        f"<div>Banner {page_id % 2}</div><div><p>Story {page_id}, told at its full length.</p>"
        f"{'<p>A saying.</p>' * (page_id < 6)}<p>Signed, the desk.</p></div><div>Imprint</div>"
    )


def test_removes_repeated_subtrees_per_host(spark, monkeypatch):
    pages = [
        (f"https://user@A.example:80/{page_id}", build_non_semantic_page(page_id))
        for page_id in range(12)
    ]
    pages += [
        ("http://b.example/", build_non_semantic_page(20)),
        (None, build_non_semantic_page(20)),
    ]
    stories = [
        f"Story {n}, told at its full length." + "\nA saying." * (n < 6)
        for n in range(12)
    ]
    full_text = (
        "Banner 0\nStory 20, told at its full length.\nSigned, the desk.\nImprint"
    )
    assert extract_page_texts(spark, pages) == [*stories, full_text, full_text]
    monkeypatch.setattr(steps, "MAX_BROADCAST_IDS", 0)
    assert extract_page_texts(spark, pages) == [*stories, full_text, full_text]


def test_removes_small_section_banners_on_large_host(spark):
    stories = [f"Story {page_id}, told at its full length." for page_id in range(1004)]
    pages = [
        (
            f"http://a.example/{page_id}",
            f"<div>Section {page_id // 5}</div><p>{story}</p>",
        )
        for page_id, story in enumerate(stories)
    ]
    below_threshold = [f"Section 200\n{story}" for story in stories[1000:]]
    assert extract_page_texts(spark, pages) == stories[:1000] + below_threshold


def test_duplicate_pages_are_not_treated_as_template(spark):
    assert (
        extract_page_texts(spark, [("http://a.example/", "<div><p>Story</div>")] * 9)
        == ["Story"] * 9
    )


def test_handles_edge_case_and_malformed_markup(spark):
    assert extract_page_texts(spark, [(None, html) for html in MARKUP_CASES]) == list(
        MARKUP_CASES.values()
    )
    assert extract_page_texts(spark, []) == []


def test_preserves_article_in_misleading_markup(spark):
    assert extract_page_texts(
        spark, [(None, html) for html in MISLEADING_MARKUP_CASES]
    ) == list(MISLEADING_MARKUP_CASES.values())


def test_keeps_wrapped_paragraph_shared_by_few_articles(spark):
    render_page = (
        "<article><p>Story {}, told at its full length.</p>{}</article>".format
    )
    pages = [
        ("//a.example", render_page(n, "<div><p>Shared</p></div>" * (n < 5)))
        for n in range(200)
    ]
    assert (
        sum(text.endswith("\nShared") for text in extract_page_texts(spark, pages)) == 5
    )


def test_template_counts_match_brute_force(spark):
    rng = Random(0)
    probabilities = [0.8, 0.3, 0.08] * 6
    block_probs = {
        (tag, f"part {n}"): prob
        for tag in ("div", "p")
        for n, prob in enumerate(probabilities)
    }
    pages = [
        (
            host,
            f"Story {n}" + " and on" * 99,
            [b for b in block_probs if rng.random() < block_probs[b]],
        )
        for host, n_pages in {"a": 4, "b": 5, "c": 10, "d": 60}.items()
        for n in range(n_pages)
    ]
    pages_per_host = Counter(host for host, _, _ in pages)
    block_counts = Counter(
        (host, block) for host, _, blocks in pages for block in blocks
    )
    pages += pages[-1:] * 30

    def is_content(host, block):
        return block_counts[host, block] < max(
            5, 0.8 * pages_per_host[host] if block[0] == "p" else 0
        )

    def render_html(story, blocks):
        return "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in [("p", story), *blocks]
        )

    expected = [
        [story, *(b[1] for b in blocks if is_content(host, b))]
        for host, story, blocks in pages
    ]
    actual = extract_page_texts(
        spark,
        [(f"//{host}", render_html(story, blocks)) for host, story, blocks in pages],
    )
    assert actual == list(map("\n".join, expected))


def test_template_detection_extracts_articles_without_semantic_markup(spark, data_dir):
    pages_df = jobs.read_corpus_table(spark, data_dir, "pages")
    article = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    site = F.col("page_id") % 3
    section = F.col("page_id") % 4
    html = F.format_string(
        "<div>Site %s<div>Section %s</div></div>%s", site, section, article
    )
    non_semantic_df = pages_df.withColumns(
        {"url": F.format_string("//%s.example", site), "html": html}
    )
    result_df = extract_main_text(non_semantic_df).filter(
        "n_template_blocks = 2 AND n_marked_blocks = 0"
    )
    expected = extract_main_text(pages_df).select("page_id", "text").collect()
    assert_rows(result_df.select("page_id", "text"), expected)


def test_job_returns_article_text_blocks(spark, data_dir, corpus):
    def build_expected_row(page_id, url, html):
        article = re.search("(?s)<article>(.*)</article>", html)[1] if html else ""
        blocks = re.split("</?(?:p|h1|br)>", article)
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        text = "\n".join(filter(None, blocks))
        return page_id, url, text, len(text)

    result_df = jobs.page_texts(spark, data_dir).drop(
        "n_template_blocks", "n_marked_blocks"
    )
    assert_rows(
        result_df,
        [build_expected_row(*row) for row in corpus.sql("FROM pages").fetchall()],
    )
