from pyspark.sql import functions as F

from touchback.llm.fingerprints import changes, fingerprint, likeness


def _compared(spark, pairs):
    rows = spark.createDataFrame(list(pairs), "old string, new string").select(fingerprint(F.col("old")).alias("a"), fingerprint(F.col("new")).alias("b"))
    return rows.select("a", "b", likeness(F.col("a"), F.col("b")).alias("likeness"), changes(F.col("a"), F.col("b")).alias("changes")).collect()


def test_equal_texts_and_only_those_have_equal_roots(spark, documents, awkward):
    texts = [*awkward, "a\nb", "a\n\nb", "a\n\nb\n", "a b", "a  b", "b\na", "a" * 500, "a" * 501, "a. b.", "a.b. "]
    prints = documents(texts).select("text", fingerprint(F.col("text")).alias("print")).collect()
    assert len(prints) == len(texts)
    assert len({r.print for r in prints}) == len({r.print[:64] for r in prints}) == len({r.text or "" for r in prints})


def test_changes_lead_to_the_edited_paragraphs(spark, prose):
    sections = [[prose(10 * s + p, 30) + ".\n" for p in range(4)] for s in range(3)]
    whole = "\n".join("".join(s) for s in sections)
    sections[1][2] = prose(99, 30) + ".\n"
    edited = "\n".join("".join(s) for s in sections)
    moved = "\n".join("".join(s) for s in reversed(sections))
    one, none, order, gone = _compared(spark, [(whole, edited), (whole, whole), (edited, moved), (whole, None)])
    assert [tuple(c) for c in one.changes] == [(1, 2)] and 0.8 < one.likeness < 1
    assert none.likeness == 1 and none.changes == []
    assert order.likeness < 1 and order.a != order.b
    assert gone.likeness == 0 and gone.changes == []


def test_likeness_follows_the_shared_part_of_one_long_paragraph(spark, prose):
    start = prose(1, 2000)
    half, other, empty = _compared(spark, [(start, start[:len(start) // 2] + prose(2, 1000)), (start, prose(3, 2000)), (None, "")])
    assert 0.4 < half.likeness < 0.6 and other.likeness == 0 and empty.likeness == 1


def test_no_python_on_the_way(spark, documents):
    plan = documents(["x"]).select(fingerprint(F.col("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
