import random
import zlib

import pytest
from pyspark.sql import functions as F

from solvelog.llm import warc
from solvelog.llm.main_text import extract_main_text, main_text
from solvelog.llm.mixing import mix, repeat_counts
from solvelog.llm.multiset_hash import compare_edited, fingerprint
from solvelog.llm.tables import tokenizer_file
from solvelog.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity
from solvelog.llm.words import joined, word_hashes
from tests.helpers import scratch


def test_word_hashes_tell_words_apart():
    chance = random.Random(2)
    texts = ["".join(chance.choices("abAB \n\té,.", k=chance.choice([0, 1, 5, 30]))).encode() for _ in range(400)]
    words = [t.lower().split() for t in texts]
    hashes, counts = word_hashes([None, *texts])
    assert counts.tolist() == [0, *map(len, words)]
    for places in ((0,), (0, 1), (0, 2), (0, 1, 2, 3)):
        found, numbers = joined(hashes, counts, places)
        expected = [tuple(w[k + p] for p in places) for w in words for k in range(len(w) - places[-1])]
        assert numbers.sum() == len(found) == len(expected)
        assert len(set(zip(found.tolist(), expected))) == len(set(found.tolist())) == len(set(expected))


def fair_targets(sizes, weights, share):
    """Targets by handing out the excess again and again."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(order), {}
    while True:
        unit = left / max(1e-9, sum(weight[s] for s in free))
        full = [s for s in free if unit * weight[s] > 2 * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in free}
        for s in full:
            target[s] = 2.0 * sizes[s]
            free.discard(s)
            left -= target[s]


def test_sources_meet_their_targets(spark):
    chance = random.Random(1)
    names = ["b", "a", "Z", "é", None, "tiny", "c"]
    rows = [(k, chance.choice(names[:5]), "w " * chance.choice([0, 1, 20, 90, 700])) for k in range(900)]
    rows += [(None, "tiny", "one two"), (5000, "c", None), (5001, "c", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"size": F.lit("own"), "of": F.lit("own")})
    found = repeat_counts(docs).collect()
    sizes, taken = {}, {}
    for row in found:
        assert row["size"] == len((row["text"] or "").split()) and 0 <= row["copies"] <= 2
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
        taken[row["source"]] = taken.get(row["source"], 0) + row["size"] * row["copies"]
    targets = fair_targets(sizes, (5, 2, 1), 1.5)
    for row in found:
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(targets[row["source"]])
    assert len(found) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 2 for s in sizes)
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix(docs.repartition(5)).collect()))
    assert repeat_counts(docs.limit(0)).count() == 0


def test_archives_round_trip(spark):
    page = "<html><body><p>The same words on every page of the site, number %d.</p></body></html>"
    rows = [(k, f"http://site/{k}", page % (k // 2)) for k in range(400)]
    rows += [(900, None, None), (901, "a\r\nb", ""), (None, "x", page % 0), (902, "y", "é" * 70_000), (902, "y", "é" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    for least in (0, 10):
        archives = warc.write_archives(pages, scratch(), least).cache()
        largest = {}
        for page_id, _, html in rows:
            largest[html or ""] = max(page_id if page_id is not None else -1, largest.get(html or "", -1))
        expected = []
        for page_id, _, html in rows:
            data = (html or "").encode()
            to = None if len(data) < least or largest[html or ""] == page_id else largest[html or ""]
            expected.append((page_id, len(data), warc.payload_digest(data), "revisit" if to is not None else "response", to))
        assert sorted((tuple(r) for r in warc.read_archives(archives).collect()), key=str) == sorted(expected, key=str)
    assert warc.write_archives(pages.limit(0), scratch()).count() == 0
    path = archives.orderBy(F.desc("records")).first().path
    with open(path, "rb") as file:
        assert int.from_bytes(file.read(4), "little") == warc.DICTIONARY


#: A made-up page.
PAGE = """<html><head><title>x</title><script>if (a < b) "</p>"</script></head><body>
<div id="cookie-notice">We use cookies, please accept them all right now</div><header><a href=/>Site</a></header>
<div class="wrap"><h1>Big &amp; small</h1><p>First part with <a href=x>a link</a> and <b>more</b>&nbsp; text to read.
<p>Short.</p><ul><li>item one<li>item two</ul><p>Another line, with text to read for a while.</p>
<section class="comments"><p>I think this is a great article, thanks for writing all of it down.</p></section></div>
<aside>On the side</aside><form><input>Sign up</form><footer>&copy; me</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    expected = "Big & small\nFirst part with a link and more text to read.\nShort.\nitem one\nitem two\n"
    assert main_text(PAGE) == expected + "Another line, with text to read for a while."
    assert main_text("a < b <b>and</b> c <a href='cut o") == "a < b and c"
    assert main_text("<p>" * 5000 + "deep" + "<!-- open") == "deep"
    rows = [(1, PAGE, "old"), (2, None, None), (3, "", "old"), (3, "<p>x", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [len(r.text) for r in extract_main_text(pages).orderBy("page_id", "text").collect()] == [len(main_text(PAGE)), 0, 0, 1]


def test_main_text_in_several_sections_stays_whole():
    parts = [[f"Part {k} of {name} " + "has words to read " * size for k in range(10)] for name, size in (("one", 11), ("two", 6))]
    links = "<div><ul>" + "<li><a href=/x>Another page</a></li>" * 9 + "</ul></div>"
    for tag in ("div", "article"):
        sections = [f"<{tag}>" + "".join(f"<p>{text}</p>" for text in part) + f"</{tag}>" for part in parts]
        headline = "<div><h1>The headline</h1></div>" if tag == "div" else ""
        found = main_text(f"<body>{links}{headline}{''.join(sections)}{links}</body>").split("\n")
        assert found == ["The headline"] * (tag == "div") + [text.strip() for part in parts for text in part]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("around", ["div class='layout has-sidebar'", "div id=with-comments", "form action=/"])
def test_main_text_stays_in_a_wrapper_named_after_something_else(tag, around):
    text = "\n".join(f"Paragraph {k} of the article has a few words to read." for k in range(6))
    body = f"<{tag}><p>" + text.replace("\n", "</p><p>") + f"</p></{tag}>"
    side = "<div class=sidebar><p>Something else on the side.</p></div><div class=related><article>Read this</article></div>"
    side = side if tag != "div" else "<div class=sidebar><p>Something else on the side.</p></div>"
    assert main_text(f"<body><{around}>{body}{side}</{around.split()[0]}></body>") == text
    assert main_text(f"<body><main><{around}>{body}{side}</{around.split()[0]}></main></body>") == text


def test_main_text_leaves_out_comments_longer_than_the_article():
    comments = "<article class=comment><p>" + "I have a lot to say about this. " * 30 + "</p></article>"
    page = f"<article><p>A short piece of news.</p></article><section id=comments>{comments}</section>"
    assert main_text(page) == main_text(f"<main>{page}</main>") == "A short piece of news."


def test_fingerprints_add_up(spark):
    texts = ["a b c d\nsecond part here", "second part here\na b c d", "a b c d", "second part here", "", "a b c d\n"]
    found = fingerprint(spark.createDataFrame(list(enumerate(texts)), "k int, t string"), ["k"], "t")
    prints = {r.k: (r.strong, r.counters) for r in found.collect()}
    assert len(prints) == len(texts) and prints[0] == prints[1] != prints[2]
    for part, power in ((0, 32), (1, 48)):
        assert prints[0][part] == [(x + y) % 2**power for x, y in zip(prints[2][part], prints[3][part])]


def test_every_document_meets_the_next_one(spark, monkeypatch):
    monkeypatch.setattr("solvelog.llm.multiset_hash.BLOCK_ROWS", 7)
    chance = random.Random(4)
    texts = [" ".join(f"w{chance.randrange(300)}" for _ in range(60)) for _ in range(40)] + ["", None, "é", "é", "abcd"]
    ids = sorted(chance.sample(range(10**12), len(texts) - 5) + [1, 2, 3, 4, 5])
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in compare_edited(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        text, following, row = text or "", texts[(k + 1) % len(texts)] or "", found[ids[k]]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        digest = spark.range(1).select(F.sha2(F.lit(edited), 256)).first()[0] if k % 9 == 0 else row.edited_sha256
        assert (row.n_chars, row.edited_sha256) == (len(text), digest)
        assert (row.near_edited == 1.0) == (row.fingerprint == row.edited_fingerprint)
        if k < 39:
            assert row.near_edited > 0.5 > 0.4 > row.near_next
    assert compare_edited(docs.limit(0)).count() == 0
    alone = compare_edited(docs.where(F.col("doc_id") == ids[0])).first()
    assert alone.near_next == 1.0


def test_toxic_documents_score_higher(spark, sf_mid):
    rows = toxicity_scores(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    right = sum(a > b for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert right > 0.9 and sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(clean)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.2), (None, "", 0.3), (2, "word " * 90_000, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    weights = train_toxicity(docs, labels)
    assert [r.score for r in score_toxicity(docs, weights).collect()] == [0.5, 0.5, 0.5]


def test_pipeline_keeps_the_columns(spark, sf_small):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf_small)
        assert left.columns == docs.columns
        path = scratch()
        left.write.mode("append").parquet(path)
        docs = spark.read.parquet(path)
        assert 0.3 * before < docs.count() and (name == "mixing" or docs.count() <= before)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert tokenizer_file().endswith(".json")
