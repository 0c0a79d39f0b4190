"""Search, deduplication, URL filter and archives on small rows, against brute force."""

import hashlib
import io
import random
import zipfile

import numpy as np
import pytest

from ledgerlake.llm import near_duplicates, url_filter, vector_search, web_archives
from ledgerlake.llm.components import components
from ledgerlake.llm.frames import may_be_among


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 99), (99, 50), (50, 3), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(10, 41)} == {10}
    assert found[50] == found[99] == 3 and found[7] == 7
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", "  ", "ab", "AB", "one two", "One  two"]
    for _ in range(6):  # made-up groups: a text, exact copies of it, and edited ones
        base = [draw.choice(vocabulary) for _ in range(120)]
        texts += [" ".join(base)] * 3
        for edits in range(1, 9):
            words = list(base)
            for at in draw.sample(range(120), edits):
                words[at] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    rows = [(i, t, i) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    names = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    found = near_duplicates.near_duplicates(docs, words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(names))
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (names[r["doc_id"]] == r["doc_id"]) for r in found)
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_neighbours_recall_and_odd_vectors(spark):
    random_vectors = np.random.default_rng(2).normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    rows += [(5000, rows[0][1]), (5001, rows[0][1]), (6000, None), (6001, [0.0] * 16), (6002, [float("nan")] * 16),
             (6003, [None] * 16), (6004, [1.0]), (None, rows[1][1])]
    items = spark.createDataFrame(rows, "id long, vector array<double>")
    found = vector_search.nearest_neighbours(items, items.where("id % 100 = 0")).toPandas()
    hits = 0
    valid = {i: np.array(v) for i, v in rows if i is not None and (i < 3000 or i in (5000, 5001))}
    ids = np.array(sorted(valid))
    vectors = np.array([valid[i] for i in ids])
    for query, own in found.groupby("query_id"):
        apart = np.sqrt(((vectors - valid[query]) ** 2).sum(1))
        apart[ids == query] = np.inf
        true = ids[np.lexsort((ids, apart))[:10]]
        hits += len(set(true) & set(own.vec_id))
        assert sorted(own["rank"]) == list(range(1, 11))
        assert all(abs(apart[np.searchsorted(ids, i)] - s) < 1e-12 for i, s in zip(own.vec_id, own.score))
    assert found.query_id.nunique() == 31 and hits >= 0.9 * 310
    assert found[(found.query_id == 0) & (found["rank"] <= 2)].sort_values("rank").vec_id.tolist() == [5000, 5001]
    assert vector_search.nearest_neighbours(items.limit(0), items).collect() == []


def test_neighbours_do_not_depend_on_the_number_of_queries(spark, monkeypatch):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(2000, 16)))]
    items = spark.createDataFrame(rows, "id long, vector array<double>")
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    many = vector_search.nearest_neighbours(items, items.where("id % 5 = 0")).where("query_id % 100 = 0").collect()
    few = vector_search.nearest_neighbours(items, items.where("id % 100 = 0")).collect()
    assert sorted(many) == sorted(few) and len(few) == 200


@pytest.mark.parametrize("block", [vector_search.BLOCK, 40])
def test_neighbours_at_mixed_density(spark, monkeypatch, block):
    """Sparse regions keep their neighbours, whether all rows or likelier buckets are searched again."""
    monkeypatch.setattr(vector_search, "BLOCK", block)
    draw = np.random.default_rng(4)
    spread = np.repeat([1.0, 1.5, 3.0], [1200, 400, 200])
    vectors = draw.normal(size=(1800, 16)) * spread[:, None] + (spread * 40)[:, None]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = vector_search.nearest_neighbours(items, items.where("id % 4 = 0")).toPandas()
    for size in (1.0, 1.5, 3.0):
        hits = []
        for query in range(0, 1800, 4):
            if spread[query] == size:
                apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
                apart[query] = np.inf
                own = found[found.query_id == query]
                assert sorted(own["rank"]) == list(range(1, 11))
                hits.append(len(set(np.argsort(apart)[:10]) & set(own.vec_id)))
        assert np.mean(hits) >= 9


def test_neighbours_with_few_items_or_many_copies(spark):
    few = spark.createDataFrame([(i, [10.0 ** i, 1.0, 0.0]) for i in range(6)], "id long, vector array<double>")
    found = vector_search.nearest_neighbours(few, few).toPandas()
    assert {q: set(own.vec_id) for q, own in found.groupby("query_id")} == {q: set(range(6)) - {q} for q in range(6)}
    draw = np.random.default_rng(6)
    vectors = np.vstack([np.repeat(draw.normal(size=(1, 16)), 700, 0), draw.normal(size=(500, 16))])
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    assert 0.5 < vector_search.fit_hashing(items).near < 5
    assert vector_search.nearest_neighbours(items, items.where("id % 50 = 0")).count() == 24 * 10


def test_url_rules_and_trees(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block", "com/fr/": "allow"}
    urls = {"http://a.Example.ORG/es/1?x=1": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://b.org/x#y": ("b.org", "/x", "org/", "allow"),
            "https://b.org": ("b.org", "", None, None),
            "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
            "ftp://notorg/a": ("notorg", "/a", None, None),
            "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row in url_filter.filter_urls(pages, rules, trees=2).collect():
        host, path, rule, verdict = list(urls.values())[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), rules).collect() == []


def test_archives_round_trip(spark):
    same = "long page ä " * 200
    html = [None, "", "short", "short", same, same, same, "<p>\r\n\r\n</p>" * 300]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://e.org/{i}\r\nX: 1", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r for r in web_archives.archived_pages(pages).collect()}
    assert sorted(found) == list(range(len(html)))
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 6) if i in (4, 5) else ("response", None))
    assert web_archives.archived_pages(pages.limit(0)).collect() == []


def test_zip_directory_with_64_bit_fields():
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w") as out:
        with out.open("archive/data.warc.gz", "w", force_zip64=True) as member:
            member.write(b"abc")
        out.writestr("packed.txt", b"z" * 100, zipfile.ZIP_DEFLATED)
    found = web_archives.members(package)
    assert [(m.name, m.stored) for m in found] == [("archive/data.warc.gz", True), ("packed.txt", False)]
    package.seek(found[0].offset)
    assert package.read(found[0].size) == b"abc"


def test_ids_are_found_by_their_bits(spark):
    rows = spark.range(40_000).selectExpr("if(id = 7, null, id) as doc_id", "'x' as text")
    found = may_be_among(rows, spark.range(0, 40_000, 8).selectExpr("id as doc_id"))
    assert found.columns == ["doc_id", "text", "likely"] and found.count() == 40_000
    assert found.where("likely and doc_id % 8 = 0").count() == 5_000
    assert found.where("likely and doc_id % 8 > 0").count() < 35_000 / 6
    assert found.where("likely and doc_id is null").count() == 0
    assert may_be_among(rows, rows.limit(0)).where("likely").count() == 0
