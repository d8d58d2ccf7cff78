import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_rows import documents
from postlens.llm import toxicity


def test_counterfactuals_swap_and_drop_terms():
    assert toxicity.counterfactuals("A Muslim baker. Nice bread.") == ["A jewish baker. Nice bread.", "A  baker. Nice bread."]
    assert toxicity.counterfactuals("Nice bread.") == []


def made_up_texts():
    """Made-up sentences: insults mark toxic ones, which also name a group far more often than others do."""
    random.seed(1)
    fillers = ["river", "stone", "paper", "window", "garden", "music", "winter", "letter", "morning", "street"]
    texts, toxic = [], []
    for i in range(400):
        words = random.choices(fillers, k=12)
        bad = i % 4 == 0
        if bad:
            words[3] = random.choice(["grumbleton", "grumblish", "snotface"])
        if random.random() < (0.9 if bad else 0.03):
            words[7] = "muslim"
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


@pytest.fixture(scope="module")
def labelled(spark):
    texts, toxic = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([*enumerate(toxic), (0, None), (None, 1)], "doc_id long, toxic int")
    return docs, labels


def test_pairing_frees_neutral_mentions(labelled):
    docs, labels = labelled
    train, held_out = labels.where("doc_id % 5 != 0"), labels.where("doc_id % 5 = 0 AND toxic IS NOT NULL")
    paired, plain = toxicity.train(docs, train), toxicity.train(docs, train, pairing=0.0)
    neutral = "a muslim baker opened the window in the morning"
    without = neutral.replace("muslim ", "")
    pull = [np.log(model.score(neutral) / model.score(without)) for model in (paired, plain)]
    assert abs(pull[0]) < 0.2 < 1 < pull[1]
    scored = toxicity.score_texts(docs, paired).join(held_out, "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97
    assert paired.score("a grumblesome letter") > 0.5  # an inflected form that isn't in the labelled texts


def test_odd_documents(spark, labelled):
    docs = documents(spark)
    model = toxicity.train(*labelled)
    scored = toxicity.score_texts(docs, model)
    rows = scored.collect()
    assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert scored.columns == [c for c in docs.columns if c != "score"] + ["score"]
    assert len({row["score"] for row in rows if row["doc_id"] in (1, 2, 3)}) == 1
    assert toxicity.score_texts(documents(spark, empty=True), model).collect() == []


def test_one_class_gives_its_share(spark):
    labels = spark.createDataFrame([(6, 0), (2, 0)], "doc_id long, toxic int")
    assert toxicity.train(documents(spark), labels).score("x") < 0.5
    assert toxicity.train(documents(spark, empty=True), labels.limit(0)).score("x") == 0.5
