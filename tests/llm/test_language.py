import random

import numpy as np

from tests.llm.corpus import documents, odd_texts
from zonelytics.llm import language
from zonelytics.sources.readers import read_table


def test_held_out_documents_get_their_language(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held_out = docs.doc_id % 3 == 0
    model = language.fit(docs.where(~held_out))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    rows = language.identify(docs.where(held_out), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.lang_score <= 1 for r in rows)


def made_up(spark):
    """Words made up so that each language has syllables of its own."""
    rng = random.Random(4)
    syllables = {"en": "thing and of", "nl": "ij aan een", "xx": "qua zzo wyx"}
    rows = [(i, " ".join(rng.choices(s.split(), k=30)), code) for i, (code, s) in enumerate(list(syllables.items()) * 20)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_outside_the_families_and_odd_rows(spark):
    docs = made_up(spark)
    missing = spark.createDataFrame([(None, "a", "en"), (900, None, "nl"), (901, "b", None)], docs.schema)
    model = language.fit(docs.unionByName(missing))
    assert model.families == {"germanic": ["en", "nl"], "xx": ["xx"]}
    assert all(r.lang == r.lang_pred for r in language.identify(docs, model).collect())
    odd = documents(spark, odd_texts(random.Random(2)) + ["123 !?"]).withColumnRenamed("source", "lang_pred")
    rows = language.identify(odd, model).collect()
    assert [r.lang_pred == "und" for r in rows] == [True] * 3 + [False] * 7 + [True]
    assert language.identify(odd.limit(0), model).count() == 0


def test_one_language_or_none_to_learn_from(spark):
    docs = made_up(spark)
    only = language.fit(docs.where("lang = 'nl'"))
    assert {r.lang_pred for r in language.identify(docs, only).collect()} == {"nl"}
    assert language.identify(docs, language.fit(docs.limit(0))).first().lang_pred == "und"


def test_learns_when_most_rows_share_a_key(spark):
    docs = made_up(spark)
    shared = docs.where("lang = 'nl'").limit(1).crossJoin(spark.range(5000)).drop("id")
    model = language.fit(docs.unionByName(shared), per_language=5)
    rows = language.identify(docs, model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.9 * len(rows)
