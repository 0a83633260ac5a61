"""Embedding and web page operators on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from tripwise.llm import ann, embedding_dedup, html_extract

SCHEMA = "vec_id bigint, embedding array<float>, label int"
ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15]


def _vectors(n=600, groups=12, size=16):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((n, size))
    for g in range(groups):  # near copies, some of them at the edge of the threshold
        points[20 * g:20 * g + 20] = points[20 * g] + 0.25 * rng.standard_normal((20, size)) * rng.random((20, 1))
    points[300:330] = points[300]
    return points.astype(np.float32).astype(float)


def _frame(spark, points):
    rows = [(i, p.tolist(), int(i % 7 == 0)) for i, p in enumerate(points)]
    rows += [(len(points) + i, v, 0) for i, v in enumerate(ODD)] + [(len(points) + len(ODD), points[300].tolist(), None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    points = _vectors()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.arange(len(points)) % 7 == 0
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(points))
    while True:
        low = np.minimum(group, np.where(linked, group, len(points)).min(axis=1))
        if (low == group).all():
            break
        group = low
    for rows in (2_000, 5):  # with short lists, blocks are compared across tasks
        monkeypatch.setattr(embedding_dedup, "LIST_ROWS", rows)
        found = embedding_dedup.near_duplicates(_frame(spark, points))
        found = found.toPandas().set_index("vec_id").sort_index()
        assert found["n_links"][:len(points)].tolist() == linked.sum(axis=1).tolist()
        assert found["component_id"][:len(points)].tolist() == group.tolist()
        assert (found["n_links"][len(points):] == 0).all() and len(found) == len(points) + len(ODD) + 1
    assert embedding_dedup.near_duplicates(_frame(spark, points).where("false")).count() == 0


def test_codes_rule_out_no_link():
    rng = np.random.default_rng(3)
    for size in (1, 3, 64, 600):
        points = rng.standard_normal((40, size))
        away = rng.standard_normal((40, size))
        away -= (away * points).sum(axis=1, keepdims=True) / (points ** 2).sum(axis=1, keepdims=True) * points
        scale = np.linalg.norm(points, axis=1, keepdims=True) / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
        both = np.vstack([points, points + (size > 1) * np.tan(np.arccos(0.9301)) * scale * away])
        both /= np.linalg.norm(both, axis=1, keepdims=True)
        _, slack = codes = embedding_dedup.encode(both)
        directions = embedding_dedup.decode(codes[0], size)
        rows = np.arange(80)
        near = np.vstack([n for _, n in embedding_dedup.possible_pairs(directions, slack, rows, rows, 0.93)])
        assert near[both @ both.T >= 0.93].all()
        assert size < 64 or near.sum() < 400


def test_nearest_neighbours_find_most_of_the_true_ones(spark):
    points = _vectors(3_000)
    vectors = _frame(spark, points)
    rows = ann.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10).toPandas()
    hits = 0
    for q in range(0, len(points), 50):
        away = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        extra = len(points) + len(ODD)  # the last row is a copy of row 300
        ids, away = np.append(np.arange(len(points)), extra), np.append(away, away[300])
        keep = ids != q
        order = np.lexsort((ids[keep], away[keep]))[:10]
        own = rows[rows["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], np.append(away, 0)[np.minimum(own["vec_id"], len(points))])
        hits += len(set(own["vec_id"]) & set(ids[keep][order]))
    assert hits >= 0.9 * 10 * len(range(0, len(points), 50))
    few = vectors.where("vec_id < 4")
    assert ann.nearest(few, few).count() == 12
    assert ann.nearest(vectors.where("false"), vectors).count() == 0


def test_template_of_a_host_is_left_out(spark):
    page = ("<html><body><div class='menu'>Home</div><div id='c'><h2>Title {0}</h2><p>Text  number {0}&amp;more<br>is "
            "here <b>{1}</b></p><p>Share this</p></div><div class='comments'><p>nice {0}</p></div><p>Copyright</p>")
    rows = [(i, f"http://a.org/{i}", page.format(i, "x" * i)) for i in range(40)]
    odd = [None, "", "<p>one<p>two</", "<article><nav>n</nav>a</article><p>b", "<div>" * 3_000 + "deep", "<a '" * 5_000,
           "<div class='page has-sidebar'><div class='sidebar'>s</div><main>m</main></div>"]
    rows += [(100 + i, None, h) for i, h in enumerate(odd)] + [(100, None, None)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("host", F.lit(1))
    found = {r["page_id"]: r["text"] for r in html_extract.main_text(frame).collect()}
    assert all(found[i] == f"Title {i}\n\nText number {i}&more is here {'x' * i}".strip() for i in range(40))
    assert [found[100 + i] for i in range(5)] == ["", "", "one\n\ntwo</", "a", "deep"] and found[106] == "m"
    assert html_extract.main_text(frame.where("false")).count() == 0


def test_small_groups_still_have_all_their_neighbours(spark, monkeypatch):
    centroids = np.array([[1.0, 0.0], [50.0, 0.0], [90.0, 0.0]])
    index = ann.Index(centroids, np.array([[1, 2], [0, 2], [0, 1]]), 1.0)
    monkeypatch.setattr(ann, "fit", lambda *_: index)
    rows = [(i, [c + i / 100, 0.0]) for i, c in enumerate([1.0] * 3 + [50.0] * 4 + [90.0] * 20)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = ann.nearest(vectors, vectors.where("vec_id = 0"), k=10).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(1, 11))


def test_varying_text_decides_on_the_main_part():
    page = "<body><div><p>{}</p><p>Read our rules</p></div><article>Card {}</article>"
    assert html_extract.extract([page.format(f"text {i} " * 20, i) for i in range(5)]) == [
        (f"text {i} " * 20).strip() for i in range(5)]
    pages = ["<article>" + "".join(f"<p>part {i} {j}</p>" for j in range(i + 1)) + "<p>Read our rules</p></article>"
             for i in range(6)]
    assert html_extract.extract(pages) == ["\n\n".join(f"part {i} {j}" for j in range(i + 1)) for i in range(6)]


def test_copies_are_no_evidence_and_no_page_is_left_alone(spark):
    page = "<div><p>text {0} {0}</p></div><p>Copyright</p><script>{1}</script>"
    pages = [page.format(max(0, i - 20), i) for i in range(24)]
    assert html_extract.extract(pages) == [f"text {max(0, i - 20)} {max(0, i - 20)}" for i in range(24)]
    for n in (33, 200):
        rows = [(i, f"http://a.org/{i}", page.format(i, i)) for i in range(n)]
        found = html_extract.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
        assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"text {i} {i}" for i in range(n)}


def test_main_text_is_kept_whatever_its_element_is_called():
    for name in ("post category-social", "elementor-widget", "widget"):
        for tag in ("article", "div"):
            page = f"<{tag} class='{name}'><p>the text</p><div class='ad'>buy</div></{tag}><div class='share'>x</div>"
            assert html_extract.extract([page]) == ["the text"]


def test_deep_elements_and_long_attributes():
    deep = "<div><article>" + "<div>" * 5_000 + "a" + "</div>" * 5_000 + "b</article></div>"
    long = "<p title='" + "x > y < z " * 1_000 + "'>c</p>"
    assert html_extract.extract([deep, long]) == ["a\n\nb", "c"]


def test_the_whole_article_is_returned():
    parts = {
        "two sections": "<h1>Title {0}</h1><section><p>{1}</p></section><section><p>second {0}</p></section>",
        "a table between texts": "<p>{0}</p><table><tr><td>{1}<td>cell {0}</table><p>after {0}</p>",
        "long comments": "<p>text {0}</p><div class='comments'><p>{1}{1}{1}</p></div>",
        "shared headings": "<h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><p>{1}</p>"}
    want = {
        "two sections": "Title {0}\n\n{1}\n\nsecond {0}", "a table between texts": "{0}\n\n{1}\n\ncell {0}\n\nafter {0}",
        "long comments": "text {0}", "shared headings": "Cake {0}\n\nIngredients\n\n{0} eggs\n\nMethod\n\n{1}"}
    for name, part in parts.items():
        for tag in ("article", "div"):
            page = f"<body><h2>Our site</h2><{tag}>{part}</{tag}><h3>Contact</h3><p>Copyright</p>"
            values = [(i, " ".join([f"word{i}"] * 40)) for i in range(6)]
            assert html_extract.extract([page.format(*v) for v in values]) == [want[name].format(*v) for v in values]


def test_comments_are_kept_only_as_the_only_text():
    assert html_extract.extract(["<div class='comments'>only</div>"]) == ["only"]
    assert html_extract.extract(["<article>a<div class='comments'>" + "long " * 50 + "</div></article>"]) == ["a"]


def test_many_copies_are_split_and_keep_their_template(spark, monkeypatch):
    monkeypatch.setattr(html_extract, "ROWS", 10)
    page = "<div><p>text {0} {0}</p></div><p>Copyright</p>"
    rows = [(i, "http://a.org/", page.format(max(0, i - 195))) for i in range(200)]
    found = html_extract.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: "text {0} {0}".format(max(0, i - 195)) for i in range(200)}
    assert len(found) == 200


def test_clustered_vectors_read_few_lists_and_are_found_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(21)
    middle = rng.standard_normal((40, 8)) * 3
    points = middle[rng.integers(40, size=6_000)] + rng.standard_normal((6_000, 8)) * 0.7
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    index = ann.fit(vectors)
    homes = index.homes(points)
    sizes = np.bincount([own[0] for own in homes], minlength=len(index.centroids))
    held = np.bincount([c for own in homes for c in own], minlength=len(index.centroids))
    read = [held[lists].sum() for lists in index.probes(points[::50], sizes, 11)]
    assert sum(len(own) > 1 for own in homes) > 100  # vectors near a boundary are in several lists
    assert np.mean(read) < 0.4 * held.sum()
    monkeypatch.setattr(ann, "SHARD", 70)
    monkeypatch.setattr(ann, "ASKED", 3)
    found = ann.nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for q, own in found.items():
        away = ((points - points[q]) ** 2).sum(axis=1)
        away[q] = np.inf
        hits += len(own & set(away.argsort()[:10].tolist()))
    assert len(found) == 120 and hits >= 0.9 * 1_200
