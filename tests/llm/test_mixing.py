"""Raking to target shares and the documents drawn from it."""

from __future__ import annotations

import random

from basketry.llm import mixing


def test_raked_weights_meet_the_targets(spark):
    cells = spark.createDataFrame(
        [(s, l, t, 100 + 37 * i * j) for i, s in enumerate(("a", "b", None)) for j, l in enumerate(("x", "y")) for t in (0, 1)],
        "source string, lang string, topic int, mass long")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.3), (None, 0.2)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 0.6), ("y", 0.4)], "lang string, target double"),
               "topic": spark.createDataFrame([(0, 0.5), (1, 0.5)], "topic int, target double")}
    raked = mixing.rake(cells, targets, keep=0.3, tolerance=1e-6).toPandas()
    total = 0.3 * raked["mass"].sum()
    assert abs(raked["weight"].sum() - total) < 1
    for name, target in targets.items():
        sums = raked.groupby(name, dropna=False)["weight"].sum() / total
        for value, share in target.collect():
            assert abs((sums[sums.index.isna()].iloc[0] if value is None else sums[value]) - share) < 0.01
    assert (raked["weight"] <= raked["mass"]).all()


def test_rare_sources_gain_and_draws_repeat(spark):
    rows = [(i, f"word{i % 7} text number{i % 11} more words", "en" if i % 3 else "fr", "big" if i % 10 else "small", 1)
            for i in range(3000)]
    rows += [(9001, None, "en", "big", 1), (9002, "", None, None, 1), (9003, "lone words", None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic int")
    first = mixing.mix_documents(docs).toPandas()
    assert 0.4 < len(first) / len(rows) < 0.6
    shares = first.groupby("source")["n_tokens"].sum() / first["n_tokens"].sum()
    assert 0.14 < shares["small"] < 0.22  # 10 % before, 18 % aimed at
    assert not {9001, 9002} & set(first["doc_id"])
    again = mixing.mix_documents(docs.repartition(5)).toPandas()
    assert set(first["doc_id"]) == set(again["doc_id"])


def test_every_document_counts_for_topics(spark):
    rng = random.Random(4)
    themes = [[f"{theme}{i}" for i in range(12)] for theme in ("sea", "law", "oven")]
    rows = [(i, " ".join(rng.choices(themes[i % 3], k=40)), "en") for i in range(6000)]
    rows += [(7000, "a word", "rare"), (7001, "x", "rare"), (7002, None, "none"), (7003, "", "empty"), (7004, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = mixing.fit_topics(docs, topics=3)
    assert set(model.means) == {"en", "rare", None}
    found = {r.doc_id: r for r in mixing.with_topics(docs, model).collect()}
    assert [found[i].n_tokens for i in range(7000, 7005)] == [2, 1, 0, 0, 1]
    assert all(len({found[i].topic for i in range(theme, 6000, 3)}) == 1 for theme in range(3))
    again = mixing.fit_topics(docs.repartition(5), topics=3)
    assert (again.centres == model.centres).all()
    other = spark.createDataFrame([(1, "b words", "unseen"), (2, None, "unseen")], docs.schema)
    assert [r.n_tokens for r in mixing.with_topics(other, model).orderBy("doc_id").collect()] == [2, 0]


def test_full_values_and_contradicting_targets(spark, caplog):
    cells = spark.createDataFrame([("a", "x", 0, 1000), ("b", "x", 1, 10), ("b", "y", 1, 90), (None, "x", 0, 300)],
                                  "source string, lang string, topic int, mass long")
    even = {m: cells.select(m).distinct().selectExpr(m, "1.0 target") for m in mixing.MARGINALS}
    found = {(r.source, r.lang): r.weight for r in mixing.rake(cells, even, keep=0.5).collect()}
    assert found["b", "x"] == 10 and found["b", "y"] == 90 and abs(found["a", "x"] - 300) < 5 and not caplog.records
    against = even | {"lang": spark.createDataFrame([("y", 1.0)], "lang string, target double")}
    weights = [r.weight for r in mixing.rake(cells, against, keep=0.5).collect()]
    assert caplog.records and all(w >= 0 for w in weights)
    assert mixing.rake(cells.limit(0), even, keep=0.5).collect() == []
