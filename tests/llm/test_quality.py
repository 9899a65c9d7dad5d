"""The rule ensemble and the line labels: held-out accuracy, exact counts and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from hourlake.llm import jobs, line_labels, rule_ensemble


def test_both_models_agree_with_held_out_labels(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in jobs.quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in quality]
    assert np.mean([r["predicted"] == quality[r["doc_id"]] for r in scored]) > 0.95
    kept = [r for r in jobs.line_quality(spark, folder).collect() if r["doc_id"] in quality and not r["base_failed"]]
    assert np.mean([r["kept"] == (quality[r["doc_id"]] == 1) for r in kept]) > 0.95


def test_a_forest_gives_its_paths_as_rules():
    text = "Forest\n  Tree 0 (weight 1.0):\n    If (feature 0 <= 1.5)\n     If (feature 1 <= 2.0)\n      Predict: 0.0\n     Else (feature 1 > 2.0)\n      Predict: 1.0\n    Else (feature 0 > 1.5)\n     Predict: 1.0\n"
    low, high = rule_ensemble.Condition("a", False, 1.5), rule_ensemble.Condition("a", True, 1.5)
    left, right = rule_ensemble.Condition("b", False, 2.0), rule_ensemble.Condition("b", True, 2.0)
    assert rule_ensemble.tree_rules(text, ["a", "b"]) == [{low}, {low, left}, {low, right}, {high}]


def test_scores_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (None, "some words", 3.0)], "doc_id long, text string, score double")
    for labels in ([], [(1, 1)], [(1, None), (None, 0)]):
        model = rule_ensemble.fit(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert all(0 <= r["score"] <= 1 for r in rule_ensemble.score(docs, model).collect())


def test_line_counts_match_a_plain_count(spark):
    texts = [None, "", "\n\n", "a b c d e a b c d e", "one\none\n two \n two\n\n#$ é|\n", "x\n" * 500, "é" * 3000, "A. B! C?\n\na b c d e f g h i j k l"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in line_labels.judge(docs, line_labels.fit([])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i])[1:6] == expected
        assert rows[i]["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))


def test_the_line_model_learns_from_every_part_of_a_text(spark):
    plain = "These are some plain words.\n" * 40
    docs = spark.createDataFrame([(1, plain), (2, plain + "Buy this now!!!\n" * 40)], "doc_id long, text string")
    field = line_labels.train(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int"))
    assert field.weights[line_labels.FEATURES.index("exclaims")] < 0


def test_viterbi_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(2)
    for n in (1, 2, 7):
        scores, moves = rng.normal(size=n), rng.normal(size=(2, 2))
        def value(m, scores=scores, moves=moves):
            return sum(s for s, x in zip(scores, m, strict=True) if x) + sum(moves[a][b] for a, b in zip(m, m[1:], strict=False))

        best = max(([i >> k & 1 for k in range(n)] for i in range(2**n)), key=value)
        assert line_labels.viterbi(scores.tolist(), moves.tolist()) == best


def test_a_junk_line_inside_an_article_is_marked(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    field = line_labels.train(docs, labels.withColumnRenamed("quality", "label"))
    prose = [f"The {x} of the house was open, and the people in it went on with what they did." for x in ("door", "gate", "roof", "yard", "hall", "shed")]
    junk = "BUY!!! $$$ NOW### &&& CLICK*** HERE%%% !!!"  # made up for the test
    texts = ["\n".join(prose), "\n".join([*prose[:3], junk, *prose[3:]]), "\n".join([junk] * 3 + prose)]
    rows = line_labels.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), field).orderBy("doc_id").collect()
    words = len(texts[0].split())
    assert [r["content_words"] for r in rows] == [words] * 3
