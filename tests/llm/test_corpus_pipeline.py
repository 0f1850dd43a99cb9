import pytest

import corpus_pipeline
from touchback.llm.tables import with_row_ids

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path, prose, awkward):
    """A folder with made-up documents, hardly any labels, and one benchmark item."""
    item = prose(50, 40)
    texts = [*awkward, f"{prose(51, 80)} {item} {prose(52, 80)}", "password = hunter2hunter2 " + prose(53), prose(54) + " end"]
    rows = [(i, t, "en", None if i % 3 else "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, prose(54) + " end", None, "web", None), (None, None, None, None, None), rows[-1], rows[-1], (7, prose(55), "en", "web", 1)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (3, 0, 1), (5, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None), ("c", "")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), rows, item


def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, corpus):
    root, rows, item = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema.names == docs.schema.names, name
        found = [r.text for r in kept.collect()]
        if name == "near duplicates":
            # one row of every text with words, whatever its id; rows without words all stay
            assert sorted(t for t in found if (t or "").strip(" \t\n")) == sorted({r[1] for r in rows if (r[1] or "").strip(" \t\n")})
            assert len([t for t in found if not (t or "").strip(" \t\n")]) == len([r for r in rows if not (r[1] or "").strip(" \t\n")])
        elif name == "benchmark decontamination":
            assert not any(item in (t or "") for t in found) and len(found) >= len(rows) - 1
        elif name == "secret scan":
            assert not any("hunter2hunter2" in (t or "") for t in found) and len(found) == len(rows)
    assert corpus_pipeline.run(spark, root).count() > 0


def test_empty_tables(spark, corpus, tmp_path):
    root, _, _ = corpus
    none = f"{tmp_path}/none"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{none}/{name}.parquet")
    assert corpus_pipeline.run(spark, none).collect() == []


def test_row_ids_are_unique_and_keep_usable_doc_ids(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (-5, "d"), (0, "e")]
    found = [(r.doc_id, r.row_id) for r in with_row_ids(spark.createDataFrame(rows, "doc_id int, text string")).collect()]
    assert len({row for _, row in found}) == len(rows)
    assert {(1, 1), (-5, -5), (0, 0)} <= set(found) and all(row < -5 for doc, row in found if doc in (2, None))
