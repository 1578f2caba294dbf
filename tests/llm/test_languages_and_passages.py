"""Language prediction on held-out texts; benchmark passages against a plain search."""

import os
import random
import re

from pyspark.sql import functions as F

from flagstone.llm.decontamination import benchmark_passages, contaminated
from flagstone.llm.language_id import held_out, predicted_language, train_languages

def predict_language(docs, learned):
    return docs.select("doc_id", predicted_language(F.col("text"), learned).alias("p")).select("doc_id", "p.*")


def find_passages(docs, benchmark, **options):
    found = docs.select("doc_id", benchmark_passages(F.col("text"), benchmark, **options).alias("p"))
    return found.select("doc_id", "p.*", contaminated(F.col("p")).alias("contaminated"))


DOC = "doc_id long, text string, lang string, items string, n_words int"


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    learned = train_languages(docs.where(~held_out(F.col("doc_id"))))
    rows = predict_language(docs, learned).join(docs, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_for_languages(spark):
    rows = [(1, "der hund und die katze", "de", "", 0), (2, "the dog and the cat", "en", "", 0), (3, None, "en", "", 0),
            (4, "12 !! 34", None, "", 0), (None, "und die", None, "", 0), (2, "the dog and the cat", "en", "", 0)]
    docs = spark.createDataFrame(rows, DOC)
    got = [(r.doc_id, r.lang_pred) for r in predict_language(docs, train_languages(docs)).collect()]
    assert sorted(got, key=str) == sorted([(1, "de"), (2, "en"), (2, "en"), (3, "und"), (4, "und"), (None, "de")], key=str)
    none = predict_language(docs, train_languages(docs.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_copies_of_a_text_train_once(spark):
    texts = [("der hund und die katze", "de"), ("ein haus am see", "de"), ("the dog and the cat", "en")]
    once = train_languages(spark.createDataFrame(texts, "text string, lang string"), 2)
    often = train_languages(spark.createDataFrame(texts * 500, "text string, lang string"), 2)
    assert [*once] == [*often] == ["de", "en"]
    for lang, tree in once.items():
        assert all((a == b).all() for a, b in zip(tree.codes + tree.bits, often[lang].codes + often[lang].bits, strict=True))


def plain(doc, benchmark, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), doc or ""))
    hit, items = set(), set()
    for name, text in benchmark:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(window, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(words) - size + 1):
                if words[b:b + size] == own[a:a + size]:
                    hit.update(range(b, b + size))
                    items.add(str(name))
    return len(words), len(hit), sorted(items)


def test_passages_like_a_plain_search(spark):
    random.seed(5)
    draw = lambda n: " ".join(random.choice(["a", "B", "ç", "d1", "e,", "É"]) for _ in range(n))
    benchmark = [(k, draw(random.choice([1, 2, 3, 5, 9]))) for k in range(14, 20)] + [(3, None), (4, "..."), (14, draw(6))]
    docs = [(k, draw(random.randrange(40)), None, "x", 1) for k in range(40)] + [(40, None, None, "x", 1), (None, draw(30), None, "x", 1)]
    for pass_chars in (10_000, 12):
        found = find_passages(
            spark.createDataFrame(docs, DOC), spark.createDataFrame(benchmark, "item_id long, text string"),
            window=4, pass_chars=pass_chars).collect()
        text = {d[0]: d[1] for d in docs}
        assert len(found) == len(docs)
        for r in found:
            n_words, n_hit, items = plain(text[r.doc_id], benchmark, 4)
            assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, items)
            assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_no_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "", 0)], DOC)
    rows = find_passages(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert [(r.n_words, r.hits, r["items"]) for r in rows] == [(2, [], [])]
