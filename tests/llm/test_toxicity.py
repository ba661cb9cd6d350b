"""The toxicity model on held-out texts; the insults and all other words are made up for the test."""

import random

from pyspark.sql import functions as F

from logweir.llm.toxicity import fit_on, with_toxicity


def test_held_out_accuracy_and_odd_texts(rows):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    docs, labels = [], []
    for i in range(900):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(30, 300))]
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["blorfhead", "Zwunkling,", "gruxnard"]))
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 5 == 0)))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 200_000, "x"), (None, "no key", "x")]
    table = rows(docs, "doc_id long, text string, toxicity string")
    model = fit_on(table, rows([*labels, (1000, None), (None, 1)], "doc_id long, toxic int"), "doc_id", F.col("doc_id") % 4 != 2)
    scores = {r.doc_id: r.toxicity for r in with_toxicity(table, model).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(900) if i % 4 == 2]
    assert sum((scores[i] >= 0.3) == (i % 5 == 0) for i in held) / len(held) > 0.95
    assert scores[1001] == scores[1000] < 0.3


def test_without_labels_or_documents(rows):
    none = rows([], "doc_id long, text string")
    docs = rows([(1, "a")], "doc_id long, text string")
    labels = rows([], "doc_id long, toxic int")
    assert with_toxicity(docs, fit_on(docs, labels, "doc_id", F.lit(True))).first().toxicity == 0
    assert with_toxicity(none, fit_on(none, labels, "doc_id", F.lit(True))).collect() == []
