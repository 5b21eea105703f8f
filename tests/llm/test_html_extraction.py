"""Test main-text extraction on synthetic pages, and the minimum cut against brute force."""

import html
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import html_extraction, jobs
from shelfcast.llm.html_blocks import parse_blocks
from shelfcast.llm.min_cut import find_source_side
from shelfcast.sources.small_tables import create_small_dataframe
from tests.llm.corpus import assert_rows_equal, prose, write_corpus
from tests.support import collect_column

FIRST = prose(60, 1)
SECOND = prose(45, 2)
CHATTER = prose(150, 3)
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}<p>Yes.<p><a href=/y>A source.</a></p><h2>Part</h2><p>{SECOND}</p>"
ARTICLE = f"Title\n\n{FIRST}\n\nYes.\n\nA source.\n\nPart\n\n{SECOND}"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><article>{BODY}</article><aside><p>{CHATTER}</aside>",
    f"<div id=top>{MENU}</div><div class=x1>{BODY}</div><div class=x2>© Site {MENU}</div>",
    f"<body class=has-sidebar><form><div class=with-sidebar><main>{BODY}</main>{MENU}</div></form>",
    f"<div class=post>{BODY}<div id=userComments><article class=content><p>{CHATTER}</div></div>",
    f"<nav>{MENU}<article>{BODY}<div class='ad wide'>{FIRST}</div><form>Write to us</form>",
    f"<div role=dialog><p>{FIRST}</div><table><tr><td>{MENU}<td>{BODY}</table><p hidden>{SECOND}",
    f"<div>We use cookies.</div><section>{BODY}</section><div><p>Nice one!</p><p>Thanks</p></div>",
    f"<div class=a>{BODY}</div><div class=b><h3>2 Comments</h3><p>{CHATTER}<p>{CHATTER}</div>",
    f"<main>{BODY}<section><h2>Related articles</h2><p>{CHATTER}</section></main>",
]


def extract_block_texts(page):
    return [block.text for block in parse_blocks(page)[0]]


def test_min_cut_minimizes_cost_then_source_side_size():
    rng = random.Random(0)
    for _ in range(150):
        gains = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(10)]

        def compute_cost(labels):
            cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
            return cut_weight - sum(itertools.compress(gains, labels)), sum(labels)

        expected = min(itertools.product((False, True), repeat=7), key=compute_cost)
        assert tuple(find_source_side(gains, edges)) == expected


def test_parses_markup_entities_and_whitespace():
    page = (
        "<!DOCTYPE html><title>a<b</title><SCRIPT>x = '</p><p>no'</script ><!-- <p>no -->"
        '<p title="a>b">Fish &amp;amp; ch<b>ip</b>s&nbsp;\n &#x1F600;<br>1 < 2</i><p>&lt;p&gt;'
        f"<svg><text>no</text></svg><button>no</button> &#{'9' * 5000}; &#{'0' * 5000}65;"
    )
    assert extract_block_texts(page) == ["Fish &amp; chips 😀 1 < 2", "<p> \ufffd A"]


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", "<a b='", "<div>", "</b>", "<script>", "<![x"]
)
def test_parses_malformed_markup_in_linear_time(unit):
    assert extract_block_texts("start" + unit * 30_000) == ["start"]


def test_extracts_same_article_from_all_layouts(spark, small_dir):
    corpus_weights = html_extraction.fit_block_classifier(
        spark.read.parquet(f"{small_dir}/pages.parquet")
    )
    assert corpus_weights != html_extraction.PRIOR_WEIGHTS
    pages = create_small_dataframe(
        spark, enumerate(LAYOUTS), "page_id long, html string"
    )
    pages = pages.withColumn("text", F.lit(1))
    layout_weights = html_extraction.fit_block_classifier(pages)
    for weights in (html_extraction.PRIOR_WEIGHTS, corpus_weights, layout_weights):
        extracted = html_extraction.extract_main_text(pages, weights)
        assert collect_column(extracted, "text", ["page_id"]) == [ARTICLE] * len(
            LAYOUTS
        )


def test_css_modifier_classes_do_not_mark_article_as_boilerplate(spark):
    class_names = [
        "post has-comments",
        "entry tag-social-media category-search",
        "content-with-sidebar",
    ]
    body = f"<h2>Title</h2><p>{FIRST}<h3>Comments</h3><p>{SECOND}"
    pages = [
        (f"<nav>{MENU}</nav><div class='{name}'>{body}</div>",) for name in class_names
    ]
    extracted = html_extraction.extract_main_text(
        create_small_dataframe(spark, pages, "html string")
    )
    article = f"Title\n\n{FIRST}\n\nComments\n\n{SECOND}"
    assert_rows_equal(extracted.select("text"), [(article,)] * len(class_names))


def test_extracts_exact_articles_from_supplied_pages(spark, medium_dir):
    def extract_article(page):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    expected = [
        (p.page_id, p.url, text := extract_article(p.html), len(text)) for p in pages
    ]
    assert_rows_equal(jobs.main_texts(spark, medium_dir), expected)


def test_handles_edge_case_pages(spark, tmp_path):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{FIRST}</footer>", ""),
        (FIRST, FIRST),
        (FIRST, FIRST),
        (
            "<article>" + "<p>é😀 more.</p>" * 20_000,
            "\n\n".join(["é😀 more."] * 20_000),
        ),
    ]
    data_dir = write_corpus(tmp_path, pages=[(None, None, page) for page, _ in cases])
    expected = [(None, None, text, len(text)) for _, text in cases]
    assert_rows_equal(jobs.main_texts(spark, data_dir), expected)
