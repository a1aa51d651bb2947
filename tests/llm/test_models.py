"""Languages, neighbours and page texts on small made-up inputs."""

import time

import numpy as np

from pyspark.sql import functions as F

from storepulse.llm import language, main_text, neighbours


def test_languages_of_unseen_texts(spark):
    english = "the house and the garden were quiet that morning with nothing to do for anyone in the town"
    german = "das haus und der garten waren an diesem morgen ruhig und niemand hatte etwas in der stadt zu tun"
    profiles = language.learn_profiles(spark.createDataFrame([(english, "en"), (german, "de"), ("??", None)], "text string, lang string"))
    rows = spark.createDataFrame([("there was nothing in the house",), ("der mann hatte nichts in der stadt",), (None,), ("12 !",)], "text string")
    found = [r.x for r in rows.select(language.predict_language(F.col("text"), profiles).alias("x")).collect()]
    assert [x.lang for x in found] == ["en", "de", "und", "und"] and all(0 <= x.score <= 1 for x in found)
    assert language.nearest_language("some text", {}) == ("und", 0.0)


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 24))
    vectors[500:900] = vectors[0]  # many copies, whose ties go by id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9050, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        cosines = unit @ unit[query]
        cosines[query] = -2
        best = np.lexsort((np.arange(1500), -cosines.round(12)))[:5].tolist()
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        hits += len(set(own) & set(best))
    assert hits >= 0.9 * 5 * 30 and {r.query_id for r in found} == set(range(0, 1500, 50))
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [500, 501, 502, 503, 504]


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
      <nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Head &amp; line</h1><p>First   <b>bold</b>\n text.<p>Second &lt;one&gt;.</p></article>
      <form>Your name <input></form><div id="comments"><p>Nice article, thank you so much for it!</p></div><footer>(c)</footer>"""
    assert main_text.main_text(page) == "Head & line\nFirst bold text.\nSecond <one>."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>menu</nav>") == ""


def test_main_text_goes_on_after_asides_in_the_article():
    aside = '<div class="related-posts"><h3>More</h3><p><a href="/1">One</a></p><p><a href="/2">Two</a></p></div><form><p>Name<p>Mail<p>Go</form>'
    page = f"""<nav>menu</nav><article><h1 id="search">Search</h1><p>First part.</p>{aside}<p>Second part, which is longer.</p>
      <section id="related-work"><h2 class="notice">Related work</h2><p>Others.</p></section>{aside}<div id="search-methods">Last.</div></article>
      <div class="related-work">Elsewhere</div>"""
    assert main_text.main_text(page).split("\n") == [
        "Search", "First part.", "Second part, which is longer.", "Related work", "Others.", "Last."]


def test_main_text_without_an_article_lies_between_surge_and_dive():
    """Short lines around the text go, asides within it are bridged, and everything between stays."""
    long_ = "This paragraph goes on for long enough to be the text of a page, whatever is around it. " * 2
    aside = "<aside><p>One<p>Two<p>Three<p>Four</aside>"
    page = f"""<div>Site</div><div>Monday</div><div>12 degrees</div><div>Hello</div><h1>Title</h1><p>{long_}</p><p>Short.</p><p>{long_}</p>{aside}
      <p>{long_}</p><div>Printed at noon</div><div>All rights</div><div>reserved</div>"""
    text = long_.strip()
    assert main_text.main_text(page).split("\n") == ["Title", text, "Short.", text, text]


def test_main_text_of_odd_pages():
    comments = '<section id="comments"><h2>2 comments</h2><p>First!</p><p>Great text, I have read it twice and will do so again.</p></section>'
    assert main_text.main_text(f"<article><p>One.</p>{comments}</article><p>Between</p><article><p>Two.</p></article>") == "One.\nTwo."
    assert main_text.main_text("<article><h2 id='comments'>Comments on the law</h2><p>Text.</p></article>") == "Comments on the law\nText."
    nested = "<article>" + "<div>" * 20_000 + "deep" + "</div>" * 20_000 + "<p>end</p></article>"
    started = time.process_time()
    assert main_text.main_text(nested) == "deep\nend" and time.process_time() - started < 5
