"""Language identification: distances against a direct version, held-out accuracy, and odd rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import languages

# Made-up syllables, a set for each made-up language.
SYLLABLES = {"aa": "ka to ri mé su no", "bb": "ström gla vik ost ünd", "cc": "при вет мо ска да", "dd": "漢 字 仮 名 交 文"}


def _docs(seed, n, words=40):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), k=n)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4)))
    return [(i, " ".join(word(x) for _ in range(rng.randrange(1, words))).capitalize() + ".", x) for i, x in enumerate(langs)]


def _groups(text):
    """Letter groups of one to three characters within words, with the ends of words as ``_``."""
    letters = "".join(x.lower()[0] if x.isalpha() else " " for x in text)
    found = Counter()
    for word in letters.split():
        word = f"_{word}_"
        found.update(x for n in (1, 2, 3) for i in range(len(word) - n + 1) if (x := word[i : i + n]) != "_")
    return found


def _ranked(counts):
    order = lambda x: [0 if c == "_" else ord(c) for c in x]
    return sorted(counts, key=lambda x: (-counts[x], order(x)))[: languages.RANKS]


def _direct(learn, text):
    profiles = {}
    for lang in {x[2] for x in learn}:
        counts = sum((_groups(t) for _, t, x in learn if x == lang), Counter())
        profiles[lang] = {x: i for i, x in enumerate(_ranked(counts))}
    own = _ranked(_groups(text))
    if not own:
        return "und", 0.0
    distance = {k: sum(abs(i - p[x]) if x in p else languages.RANKS for i, x in enumerate(own)) for k, p in profiles.items()}
    best = min(sorted(distance), key=distance.get)
    return best, 1 - distance[best] / (len(own) * languages.RANKS)


@pytest.mark.parametrize("piece", [1 << 17, 500], ids=["one piece", "many pieces"])
def test_as_direct_version(spark, monkeypatch, piece):
    monkeypatch.setattr(languages, "PIECE_BYTES", piece)
    learn, docs = _docs(1, 60), _docs(2, 60, words=4) + [(100, "Straße İ x", None), (101, "ka ström", None)]
    profiles = languages.learn_profiles(spark.createDataFrame(learn, "doc_id long, text string, lang string"))
    found = languages._predict(profiles)(
        spark.createDataFrame(docs, "doc_id long, text string, lang string").select("doc_id", "text").coalesce(1).toArrow().to_batches()
    )
    rows = {i: (lang, score) for batch in found for i, lang, score in zip(*batch.to_pydict().values())}
    for i, text, _ in docs:
        lang, score = _direct(learn, text)
        assert rows[i] == (lang, pytest.approx(score)), text


def test_held_out_accuracy(spark):
    rows = spark.createDataFrame(_docs(3, 800), "doc_id long, text string, lang string").repartition(5)
    profiles = languages.learn_profiles(rows.where("doc_id % 3 != 1"))
    held_out = rows.where("doc_id % 3 = 1")
    right = languages.identify_languages(held_out, profiles).join(held_out, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_odd_rows(spark):
    rows = [(None, "ka to ri"), (1, None), (2, ""), (3, "12 !? \x00"), (3, "ka to"), (4, "to " * 300_000), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for clash in ("lang_pred", "score", "id", "size", "n"):
        docs = docs.withColumn(clash, F.lit("clash"))
    labelled = docs.withColumn("lang", F.when(F.col("text") != "", "aa"))
    found = languages.identify_languages(docs, languages.learn_profiles(labelled)).collect()
    assert sorted(str((r.doc_id, r.lang_pred)) for r in found) == sorted(
        str((i, "aa" if "to" in (text or "") else "und")) for i, text in rows
    )
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.lang_pred != "und") for r in found)
    assert languages.identify_languages(docs.where("false"), languages.learn_profiles(labelled)).collect() == []
    unlearnt = languages.identify_languages(docs, languages.learn_profiles(labelled.where("false"))).collect()
    assert {r.lang_pred for r in unlearnt} == {"und"} and np.isclose([r.score for r in unlearnt], 0).all()
