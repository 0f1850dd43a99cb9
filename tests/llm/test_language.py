import random

from pyspark.sql import functions as F

from touchback.llm.language import dictionaries, identified

#: Invented word parts of three languages.
PARTS = {"aa": "ka lo mi tu re sha vo".split(), "bb": "strum ech ung pfel zwi ker".split(), "cc": "é ou eau ille ant dre".split()}


def text(lang, seed, words=60):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(PARTS[lang], k=chance.randint(1, 4))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts(spark):
    learned = table(spark, [(i, text(lang, i), lang) for i in range(40) for lang in PARTS] + [(1, None, "aa"), (2, "text without label", None), (3, "123", "none")])
    content = dictionaries(learned)
    assert sorted(content) == sorted(PARTS)
    rows = [(i, text(lang, 1000 + i, 5 + i * 20), lang) for i in range(20) for lang in PARTS]
    found = identified(table(spark, [*rows, (90, text("bb", 5, 20_000), "bb")]).withColumn("score", F.lit(1)), content)
    assert found.count() == 61 and found.where("score < 0 or score > 1").count() == 0
    joined = {(r.doc_id, r.lang_pred) for r in found.collect()}
    assert sum((i, lang) in joined for i, _, lang in rows) >= 58 and (90, "bb") in joined


def test_texts_without_letters(spark):
    rows = [(1, None, None), (2, "", None), (3, "12 34!", None), (4, "漢字", None)]
    found = {r.doc_id: r for r in identified(table(spark, rows), {"aa": b"ka lo mi", "bb": b"strum ech"}).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred in ("aa", "bb")
    assert [r.lang_pred for r in identified(table(spark, rows), {}).collect()] == ["und"] * 4


def test_common_openings_are_not_learned(spark):
    opening = "menu home contact " * 60
    rows = [(i, opening + text(lang, i, 2000), lang) for i in range(12) for lang in PARTS]
    content = dictionaries(table(spark, rows), most_texts=10, chars=500)
    assert all(raw.count(b"menu") < 60 and len(raw.decode()) <= 10 * 501 for raw in content.values())
    assert dictionaries(table(spark, rows), most_texts=10, chars=500) == content
