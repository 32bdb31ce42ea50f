"""Toxicity learnt from the labels of whole documents."""

import random

from tickstream.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.conftest import ODD

#: Made-up prose, and two made-up families of toxic words.
PLAIN = "bara dolo fime gusa hiro jalu kemo lasi mopu nebi oruk pilo".split()
BAD = [*[f"zarg{end}" for end in ("a", "en", "ib", "oth", "ulm")], "vexy"]


def document(rng, toxic, sentences=None, bad=BAD):
    lines = [" ".join(rng.choice(PLAIN) for _ in range(rng.randrange(2, 12))) for _ in range(sentences or rng.randrange(1, 40))]
    at = rng.randrange(len(lines))
    if toxic:
        lines[at] += f" {rng.choice(bad).upper()}, {rng.choice(PLAIN)}"
    return ". ".join(lines) + ".", lines[at]


def test_held_out_documents_and_sentences(spark):
    rng = random.Random(5)
    rows = [(i, document(rng, i % 5 == 0)[0], int(i % 5 == 0), "en") for i in range(600)]
    rows += [(9000, None, 1, "en"), (9001, "zarga", None, "en"), (9002, "", 0, None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = fit_toxicity_model(labelled, labelled)
    # The last form of the family was never seen.
    new = {i: document(rng, i % 2 == 0, bad=["vexy", "zarga", "zargunu"]) for i in range(200)}
    scored = score_toxicity(spark.createDataFrame([(i, text) for i, (text, _) in new.items()], "doc_id long, text string"), model).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 2 == 0) for r in scored)
    spans = {r["doc_id"]: [new[r["doc_id"]][0][s["start"] : s["end"]] for s in r["offending"]] for r in scored}
    assert all(spans[i] == [] for i in range(1, 200, 2))
    assert all(len(spans[i]) == 1 and new[i][1] in spans[i][0] for i in range(0, 200, 2))


def test_long_texts_are_scored_whole(spark, odd_docs, no_docs):
    rng = random.Random(6)
    labelled = spark.createDataFrame([(i, document(rng, i % 2)[0], i % 2) for i in range(400)], "doc_id long, text string, toxic int")
    model = fit_toxicity_model(labelled, labelled)
    plain = "ñandú dolo fime. " * 200_000
    long = [(1, plain), (2, plain + "vexy gusa."), (3, "é" * 3_000_000 + " vexy"), (4, "short"), (5, "zarga vexy " + plain)]
    got = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(long, "doc_id long, text string"), model).collect()}
    assert [got[i]["score"] > 0.3 for i in range(1, 6)] == [False, True, True, False, True]
    found = got[2]["offending"][0]
    assert long[1][1][found["start"] : found["end"]].strip() == "vexy gusa." and got[2]["n_sentences"] == 200_001
    odd = {r["doc_id"]: r for r in score_toxicity(odd_docs, model).collect()}
    assert len(odd) == len(ODD) and all(0 <= r["score"] < 0.3 for r in odd.values())
    assert odd[0]["score"] == odd[1]["score"] == 0
    assert score_toxicity(no_docs, model).count() == 0


def test_labels_of_one_kind_teach_nothing(spark):
    for labels in ([], [0, 0], [1, 1]):
        labelled = spark.createDataFrame([(i, "vexy", k) for i, k in enumerate(labels)], "doc_id long, text string, toxic int")
        model = fit_toxicity_model(labelled, labelled)
        assert len(model.hashes) == 0
    assert score_toxicity(spark.createDataFrame([(1, "vexy.")], "doc_id long, text string"), model).first()["score"] < 0.01
