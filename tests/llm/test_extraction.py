"""Main text of made-up pages: what markup decides, and what repetition on a host decides."""

from __future__ import annotations

import random
import tempfile

import pytest

from lodgekit.llm.extraction import RUN, article_parts, extract_main_text, page_blocks


def text_of(html):
    return " ".join(article_parts(page_blocks(html)[1])[0])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article>a <span class="share">Share <span>Tweet</span> more</span> b</article>', "a b"),
        ('<article><ul><li class="share">x<ul><li>y</li></ul>z</li><li>kept</li></ul></article>', "kept"),
        ('<article><p class="notice">Read our terms<p>one<p>two</article>', "one two"),
        ('<article><ul><li class="ad">Buy<li>one<li>two</ul></article>', "one two"),
        ('<article><h2 class="section-header">Head</h2><header>by A</header><p>text</article>', "Head by A text"),
        ('<header>Site</header><div class="header">Site</div><article>text</article>', "text"),
        ('<div class="with-sidebar"><main><p>text</p></main><div class="sidebar">links</div></div>', "text"),
        ("<article><p><b>bold<br><p>wo<i>r</i>d &amp; caf&eacute;\n\n x</p></article><footer>&copy;</footer>", "bold word & café x"),
        ("<article>a</b></span></div> b<!-- c --><script>'</p>'</script> d", "a b d"),
        ("<article><table><tr><td>a<td class=ad>b<tr><td>c</table>d</article>", "a c d"),
        ("<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "</article>", "deep"),
        ("", ""),
        ("no markup < 3", "no markup < 3"),
    ],
)
def test_markup(html, text):
    assert text_of(html) == text


def _covered(tokens, others):
    """Tokens inside a run of ``RUN`` tokens, or a whole shorter block, that stands on another page too."""
    size = min(RUN, len(tokens))
    runs = {tuple(b[i : i + size]) for b in others for i in range(len(b) - size + 1) if size == RUN or len(b) == size}
    return {i + k for i in range(len(tokens) - size + 1) if tuple(tokens[i : i + size]) in runs for k in range(size)}


def _run(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return extract_main_text(pages, f"{tempfile.mkdtemp()}/parsed").collect()


def test_repetition_matches_brute_force(spark):
    rng = random.Random(4)
    boilerplate = [[rng.choice("abcdefgh") + str(i) for _ in range(n)] for i, n in enumerate((3, 8, 12, 30))]
    pages = []
    for page in range(30):
        blocks = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 60))] for _ in range(3)]
        blocks += [b + [f"page{page}"] * rng.randrange(3) for b in rng.sample(boilerplate, 2)]
        rng.shuffle(blocks)
        pages.append((page, f"https://host{page % 3}.example/{page}", blocks))
    rows = [(i, url, f"<title>t{i}</title>" + "".join(f"<p>{' '.join(b)}" for b in blocks)) for i, url, blocks in pages]
    found = {r["page_id"]: r["text"] for r in _run(spark, rows)}
    removed = 0
    for i, _, blocks in pages:
        others = [b for j, _, bs in pages if j != i and j % 3 == i % 3 for b in bs]
        expected = []
        for block in blocks:
            covered = _covered(block, others)
            removed += len(covered)
            expected += [t for k, t in enumerate(block) if k not in covered]
        assert found[i] == " ".join(expected)
    assert removed > 300


def test_articles_survive_and_boilerplate_beside_them_goes(spark):
    story = " ".join(f"story{i}" for i in range(40))
    pitch = "join the club of our readers today and save money"
    rows = [
        # Copies on one host, without and with an article element.
        *((i, f"http://a.example/{i}", f"<title>Story</title><p>{story}<p>{pitch}") for i in range(3)),
        *((i, f"http://a.example/{i}", f"<title>T{i}</title><article>{story} {i}</article>") for i in range(3, 5)),
        # Text of the main element beside the article is judged by repetition.
        *((i, f"http://a.example/{i}", f"<title>T{i}</title><main><h1>Head {i}</h1><article>own {i}</article>{pitch}</main>") for i in range(5, 8)),
    ]
    found = {r["page_id"]: r["text"] for r in _run(spark, rows)}
    assert [found[i] for i in range(3, 5)] == [f"{story} {i}" for i in range(3, 5)]
    assert [found[i] for i in range(5, 8)] == [f"Head {i} own {i}" for i in range(5, 8)]
    assert [found[i] for i in range(3)] == [story] * 3


def test_odd_rows(spark):
    page = "<p>a text of its own that no other page has at all"
    rows = [(1, None, None), (None, "no host", page), (None, "no host", page), (2, "http://b.example", ""), (2, "http://b.example", page)]
    text = page[3:]
    assert sorted(r["text"] for r in _run(spark, rows)) == ["", "", text, text, text]
    assert _run(spark, []) == []
