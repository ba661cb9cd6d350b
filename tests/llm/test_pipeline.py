"""The corpus pipeline's stages on odd rows, and the whole of it on differently split files. All texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, toxicity string"
DRAW = random.Random(8)
WORDS = ["".join(DRAW.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]


def text(n=60):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


def doc(key, body, source="web"):
    return (key, body, "en", source, len(body or ""), 7, "x")


@pytest.fixture(scope="module")
def documents():
    long = text(900)
    near = long.split()
    near[450] = "changed"
    docs = [doc(i, text(), "small" if i % 9 == 0 else "web") for i in range(40)]
    docs += [doc(50, long), doc(49, long + " "), doc(48, " ".join(near)), doc(60, None), doc(61, ""), doc(None, long), doc(62, "one", None)]
    return docs + [docs[3], docs[3]]


def stage(name):
    return dict(pipeline.STAGES)[name]


def save(df, folder, name, files):
    df.repartition(files).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(rows, documents, scratch, name):
    save(rows([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int"), scratch, "labels", 1)
    before = rows(documents, SCHEMA)
    after = stage(name)(before.sparkSession, before, scratch)
    kept = sorted((r.doc_id is None, r.doc_id or 0) for r in after.select("doc_id").distinct().collect())
    keys = [k for is_null, k in kept if not is_null]
    clean = [*range(40), 62]
    assert set(clean) <= set(keys)
    if name == "packing":
        assert all(len(r.ids) == r.length for r in after.collect())
    else:
        assert after.columns == before.columns
    if name == "exact dedup":  # the longest of equal texts, then the smallest number
        assert keys == [*range(40), 48, 49, 60, 62] and after.count() == len(kept)
    elif name == "near dedup":
        assert keys == [*range(40), 48, 60, 62] and after.count() == len(kept)
    else:
        assert set(keys) == {d[0] for d in documents} - {None}
    assert stage(name)(before.sparkSession, before.limit(0), scratch).count() == 0


def test_results_do_not_depend_on_files(rows, documents, scratch):
    results = []
    for files in (1, 5):
        folder = os.path.join(scratch, str(files))
        save(rows(documents, SCHEMA), folder, "documents", files)
        save(rows([(i, 0, 0) for i in range(20)], "doc_id long, quality int, toxic int"), folder, "labels", 1)
        packed = pipeline.run(rows([], "a int").sparkSession, folder).collect()
        results.append(sorted((r.doc_id, r.piece, r.ids) for r in packed))
    assert results[0] == results[1]
