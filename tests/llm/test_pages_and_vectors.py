"""Page texts on hand-written pages, vector links against all pairs."""

import numpy as np

from ledgerline.llm import embedding_links, page_text
from ledgerline.llm.components import component_labels


def test_article_without_what_surrounds_it():
    page = """<!doctype html><head><title>no</title><script>var a="<p>no</p>"</script></head><body>
    <header>Site</header><nav><a>Menu</a></nav><div class="cookie-notice">Cookies</div>
    <article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>word<br>next &lt;p&gt;.</p><div class=ad>Buy</div>
    <form><p>Mail</p></form><p>Two.<p>Three</p><!-- <p>no</p> --><section id="comments"><article>Reply</article></section></article>
    <aside>Side</aside><footer>Foot</footer>"""
    lines = [t for t, region in page_text.blocks(page) if region == page_text.ARTICLE]
    assert lines == ["Title & more", "One boldword next <p>.", "Two.", "Three"]


def test_template_lines_of_unmarked_pages_go(spark):
    menu, end = "<div>Home</div><div>About us</div>", "<div>All rights reserved</div>"
    page = lambda *own: f"<body>{menu}{''.join(f'<div>{x}</div>' for x in own)}{end}</body>"
    rows = [(i, f"http://h.example/a/{i}", page(f"story {i}", f"more {i}"), "clash") for i in range(6)]
    rows += [(10, "http://h.example/a/2?x=1", page("story 2", "more 2"), None), (11, None, None, None), (12, "http://[bad", "", None),
             (None, "http://other.example/", "<article>Alone</article>", None)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    want = {i: f"story {i}\nmore {i}" for i in range(6)} | {10: "story 2\nmore 2", 11: "", 12: "", None: "Alone"}
    assert {r.page_id: r.text for r in got} == want and all(r.n_chars == len(r.text) for r in got)


def test_shared_lines_are_a_longest_common_subsequence():
    assert page_text.shared_lines([b"a", b"b", b"c", b"d"], [b"b", b"x", b"d", b"a"]) == [(1, 0), (3, 2)]
    assert page_text.shared_lines([b"a", b"a"], [b"a"]) == [(0, 0)] and page_text.shared_lines([], [b"a"]) == []


def test_vector_links_match_all_pairs(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(30, 16))
    x = [(centres[i % 30] + rnd.normal(scale=0.12, size=16)).tolist() for i in range(900)]
    rows = [(i, v, None if i % 50 == 0 else i % 3) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, 1.0], 1), (904, [], 1), (905, [1.0], 1),
             (906, x[1], 1), (906, x[1], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embedding_links.link_vectors(df, threshold=0.93).collect()}
    good = [i for i, (_, v, g) in enumerate(rows) if g is not None and v and len(v) == 16 and np.isfinite(v).all() and any(v)]
    unit = np.array([rows[i][1] for i in good]) / np.linalg.norm([rows[i][1] for i in good], axis=1)[:, None]
    group = np.array([rows[i][2] for i in good])
    close = (unit @ unit.T >= 0.93) & (group[:, None] == group)
    np.fill_diagonal(close, False)
    label = np.array([rows[i][0] for i in good])
    for _ in good:
        label = np.minimum(label, np.where(close, label, 1 << 40).min(1))
    links, names = dict(zip(good, close.sum(1).tolist())), dict(zip(good, label.tolist()))
    want = {(r[0], links.get(i, 0), names.get(i, r[0]), names.get(i, r[0]) == r[0]) for i, r in enumerate(rows)}
    assert sum(links.values()) > 1000 and len(got & want) >= 0.99 * len(want)
    empty = embedding_links.link_vectors(df.limit(0))
    assert empty.count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(1000, i) for i in range(1001, 1400)] + [(7, 7), (2000, 2000)]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {i: 1000 for i in range(1000, 1400)}
