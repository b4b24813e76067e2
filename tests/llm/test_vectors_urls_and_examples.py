"""Clustering, address filter and fill-in-the-middle examples against plain versions, on small tables made up for the tests."""

import hashlib
import math
import re

import numpy as np
import pytest

from bazaar.llm import centroids, fill_in_middle, url_filter


def plain_clusters(rows, k=8, rounds=10):
    """(id, cluster, distance) by the textbook procedure on Python integers."""
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(vectors, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    means = [v for _, v in order[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v: min((distance(v, m), c) for c, m in enumerate(means))
    for _ in range(rounds):
        groups = [[] for _ in means]
        for _, v in vectors:
            groups[near(v)[1]].append(v)
        means = [[sum(x) // len(group) for x in zip(*group)] if group else mean for group, mean in zip(groups, means)]
    return sorted((i, near(v)[1], near(v)[0], tuple(means[near(v)[1]])) for i, v in vectors)


VECTORS = "extra string, vec_id long, embedding array<float>, cluster int"


@pytest.mark.parametrize("copies", [1, 40])
def test_clusters_match_the_plain_procedure(spark, copies, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK_ROWS", 90)
    random = np.random.default_rng(copies)
    drawn = random.normal(0, 0.2, (400 // copies, 64)).astype("f4").repeat(copies, axis=0)
    good = [(i * 7, v.tolist()) for i, v in enumerate(drawn)]
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [math.inf] + [0.5] * 63]
    rows = [("x", i, v, 1) for i, v in [*good, *((-1 - i, v) for i, v in enumerate(odd))]]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()
    want = plain_clusters(good)
    assert sorted((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found) == want
    assert {r.inertia for r in found} == {sum(row[2] for row in want)}
    for r in found:
        assert r.cluster_inertia == sum(row[2] for row in want if row[1] == r.cluster)


def test_few_equal_huge_and_no_vectors(spark):
    rows = [("x", 5, [0.25] * 64, None), ("x", 5, [0.25] * 64, None), ("x", None, [0.5] * 64, None), ("x", 9, [3e38] * 64, None)]
    found = sorted(centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS)).collect(), key=lambda r: (r.vec_id or 0, r.cluster or 0))
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == [(None, 2, 0), (5, 0, 0), (5, 0, 0), (9, None, None)]
    assert centroids.cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_repeated_subvectors_share_wide_dictionary_entries():
    vectors = np.random.default_rng(2).integers(-500, 500, (20, 64)).repeat(50, axis=0)
    blocks = centroids._blocks(vectors)
    assert [b["width"] for b in blocks] == [64]
    (own, entries, codes), = centroids._read_blocks(blocks)
    assert len(entries) == 20 and (entries[codes] == vectors).all()


# Made-up addresses: (url, host, path, rule, verdict).
ADDRESSES = [
    ("http://WWW.Example.org/es/7?x", "www.example.org", "/es/7", "example.org/es/", "block"),
    ("https://example.org/en/17#a/b", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://porn.example.org", "porn.example.org", "", None, "block"),
    ("https://casino-win.example.com/fr/1", "casino-win.example.com", "/fr/1", "com/fr/", "allow"),
    ("https://casino-win.example.com/en/1", "casino-win.example.com", "/en/1", None, "block"),
    ("https://casino.example.com/en/casino", "casino.example.com", "/en/casino", None, "allow"),
    ("https://essex.example.net/winner/1?sex=1&porn", "essex.example.net", "/winner/1", None, "allow"),
    ("https://a.example.net/x?next=http://b.org/", "a.example.net", "/x", None, "allow"),
    ("mailto:someone", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("://", "", "", None, "allow"),
]


def test_urls(spark):
    rows = [(i, row[0], "kept out") for i, row in enumerate([*ADDRESSES, ADDRESSES[0]])]
    table = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    found = sorted(url_filter.judge_urls(table).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [row[1:] for row in [*ADDRESSES, ADDRESSES[0]]]
    assert url_filter.judge_urls(table.limit(0)).count() == 0


def test_terms_match_a_search_word_by_word():
    random = np.random.default_rng(3)
    words = [*url_filter.STRICT_TERMS, *url_filter.SOFT_TERMS, "essex", "é", "12", "a"]
    for _ in range(500):
        text = "".join(str(random.choice(words)) + str(random.choice(["", "-", "/", ".", "_"])) for _ in range(5))
        want = set(re.split(r"[\W_]+", text))
        assert url_filter.terms_in(text.upper()) == (want & set(url_filter.STRICT_TERMS), want & set(url_filter.SOFT_TERMS))


def test_character_index_finds_every_character():
    random = np.random.default_rng(4)
    texts = ["", "a", "é" * 1000 + "b" * 1000 + "😀" * 1000, "".join(chr(int(c)) for c in random.choice([97, 233, 26085, 128512], 20_000)), "plain " * 9000]
    for text in texts:
        index = fill_in_middle.CharacterIndex(text.encode())
        at = np.cumsum([0, *(len(c.encode()) for c in text)])
        assert index.length == len(text) and [index.byte_of(i) for i in range(len(text) + 1)] == at.tolist()


def test_fill_in_middle(spark):
    texts = [None, "", "x", "has <S> inside", "naïve 日本 😀\n\ttext", "<P", "long é " * 30_000] + [f"text {i} é" for i in range(400)]
    rows = [(None if i == 6 else i, text, "own") for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, output string").repartition(3)
    made = fill_in_middle.fill_in_middle(table)
    found = made.withColumn("again", fill_in_middle.restored(made["output"], made["form"])).collect()
    assert len(found) == len(texts) + 1
    forms = {"plain": 0, "psm": 0, "spm": 0}
    for row in found:
        text = texts[6 if row.doc_id is None else row.doc_id] or ""
        one, two, keep, order = (int(hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        plain = not text or "<S>" in text or keep % 100 >= 90
        form = "plain" if plain else "spm" if order % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        assert (row.n, row.form, row.output, row.again) == (len(text), form, want, text)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (a, b - a))
        forms[form] += 1
    assert min(forms.values()) > 20
    assert fill_in_middle.fill_in_middle(table.limit(0)).count() == 0
