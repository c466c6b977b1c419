"""Fill-in-the-middle examples, shards and whitened vectors against brute force
and the laws they promise. All texts are made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import infilling, queries, sharding, whitening
from panelforge.sources.storage import fresh_folder

ODD = [None, "", "\n", "\n\n\n", "no line end", "a\nb", "é漢\n\r\n x y\n", "holds <M> itself\n", "almost <S\n>P>\n<\n" * 3, "x" * 100_000, "ab\n" * 50_000]


def test_examples_equal_brute_force_and_can_be_undone(spark):
    texts = [*ODD, *("".join(f"line {j}\n" for j in range(i)) for i in range(40))]
    # The columns "n" and "output" clash with those of the result.
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, output string, n int")
    made = infilling.fill_in_middle(docs, seed=3, percent=80)
    rows = made.select("*", infilling.restore(F.col("output"), F.col("form")).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        drawn = re.findall("." * 8, hashlib.sha256(f"3:{r['doc_id']}".encode()).hexdigest())
        h = [int(x, 16) for x in drawn]
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        parts = ["".join(units[:a]), "".join(units[a:b]), "".join(units[b:])]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80:
            want = ("plain", None, None, text)
        else:
            spm = h[3] % 100 < 50
            output = f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}" if spm else f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
            want = ("spm" if spm else "psm", len(parts[0]), len(parts[1]), output)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == (len(units), *want)
        assert r["back"] == text
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_examples_of_rows_without_id_or_repeated(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n"), (5, "a\nb\n"), (5, "a\nb\n")], "doc_id long, text string")
    assert sorted(Counter(infilling.fill_in_middle(docs).select("output").collect()).values()) in ([2, 2], [4])


def test_shards_match_the_mixture(spark):
    # One source holds half of all rows, some have few, one is NULL.
    source = lambda i: "big" if i % 2 else None if i % 50 == 0 else f"s{i % 7}"
    rows = [(i, source(i), f"text {i}", 1) for i in range(1003)] + [(7, "big", "copy", 1)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place int").repartition(5)
    got = sharding.assign_shards(docs, 7).select("row.*", "shard", "slot").collect()
    assert sorted(tuple(r)[:4] for r in got if r["source"]) == sorted(r for r in rows if r[1])
    slots = {k: sorted(r["slot"] for r in got if r["shard"] == k) for k in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    mixture = Counter((r["source"], r["shard"]) for r in got)
    for name, n in Counter(r[1] for r in rows).items():
        assert all(abs(mixture[name, k] - n / 7) < 2 for k in range(7))
    other = sharding.assign_shards(docs.repartition(3), 7).select("row.*", "shard", "slot").collect()
    assert Counter(other) == Counter(got)
    assert sharding.assign_shards(docs.limit(0), 7).count() == 0
    # Fewer rows than shards leave some empty.
    assert sharding.assign_shards(docs.limit(3), 7).select("slot").distinct().collect() == [(0,)]


def test_written_shards_hold_every_row_in_order(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", t) for i, t in enumerate(ODD)], "doc_id long, source string, text string")
    folder = fresh_folder(spark, "shards-test")
    sharding.write_shards(docs, 4, folder)
    stored = spark.read.parquet(folder)
    assert sorted(map(tuple, stored.select("doc_id", "source", "text").collect())) == [(i, f"s{i % 3}", t) for i, t in enumerate(ODD)]
    assert Counter(stored.select("shard", "slot").collect()) == Counter(sharding.assign_shards(docs, 4).select("shard", "slot").collect())
    with pytest.raises(ValueError, match="slot"):
        sharding.write_shards(docs.withColumn("slot", F.lit(1)), 4, folder + "-2")


def matrices():
    pick = np.random.default_rng(5)
    yield "plain", pick.integers(-300, 300, (500, 12)) + 100_000, 8
    yield "steep", (pick.normal(size=(400, 10)) * 10.0 ** np.arange(1, 6).repeat(2)).astype(int), 10
    yield "few directions", pick.integers(-9, 9, (300, 3)) @ pick.integers(-9, 9, (3, 8)), 8
    yield "equal variances", np.concatenate([np.eye(6, dtype=int), -np.eye(6, dtype=int)]) * 50, 6
    yield "repeated columns", np.tile(pick.integers(0, 50, (100, 2)), (1, 5)), 5
    yield "two rows", np.array([[1, 2, 3], [4, 4, 4]]), 3
    yield "one dimension", np.array([[1], [4], [9]]), 8


@pytest.mark.parametrize("name,x,k", list(matrices()), ids=lambda v: v if isinstance(v, str) else "")
def test_solver_equals_an_independent_decomposition(name, x, k):
    summary = whitening.merge([whitening.summarise(part) for part in np.array_split(x, 2)])
    found = whitening.solve_whitening(summary, k)
    centred = x - x.mean(0)
    values = np.linalg.svd(centred, compute_uv=False)[:k] ** 2 / len(x)
    values = values[values > 1e-20 * values[0]]
    assert found.values == pytest.approx(values, rel=1e-10)
    covariance = centred.T @ centred / len(x)
    assert np.abs(covariance @ found.directions - found.directions * found.values).max() < 1e-10 * values[0]
    white = found.apply(x)
    assert np.abs(white.T @ white / len(x) - np.eye(len(values))).max() < 1e-6


def test_whitened_table(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 2)
    pick = np.random.default_rng(6).normal(size=(200, 5)).round(3)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(pick)] + [(900, None, 0), (901, [1.0, None, 1.0, 1.0, 1.0], 0), (902, [float("inf")] * 5, 0), (903, [float("nan")] * 5, 0), (904, [0.5], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(9)
    got = whitening.whiten(table, 3, offset=1000).toPandas()
    x = np.floor(np.concatenate([pick, [[0.5, 0, 0, 0, 0]]]) * 1024).astype(int) + 1000
    assert sorted(got["vec_id"].unique()) == [*range(200), 904] and len(got) == 3 * 201
    exact = {i: int(((201 * v - x.sum(0)) ** 2).sum()) for i, v in zip([*range(200), 904], x)}
    assert all(exact[r.vec_id] == r.deviation for r in got.itertuples())
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(white.T @ white / 201 - np.eye(3)).max() < 1e-9 and got["identity_error"].max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    shares = got.groupby("component")["explained"].first()
    assert shares.to_numpy() == pytest.approx(values[:3] / values.sum(), rel=1e-9)
    for none in (table.limit(0), table.where("vec_id = 3"), table.where("vec_id >= 900 and vec_id < 904")):
        assert whitening.whiten(none, 3).count() == 0


def test_deviation_is_exact_or_null():
    x = np.array([[2**40, 0], [3, 5]])
    assert whitening.squared_deviation(x, 2, x.sum(0)) == [None, None]
    x = np.array([[2**30, 0], [3, 5]])
    assert whitening.squared_deviation(x, 2, x.sum(0)) == [int((2**30 - 3) ** 2 + 25)] * 2


def test_queries_name_what_they_made(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(ODD)], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    for r in queries.document_infilling(spark, str(tmp_path)).collect():
        assert r["restored_sha256"] == digest(ODD[r["doc_id"]])
        assert (r["output_sha256"] == r["restored_sha256"]) == (r["form"] == "plain")
    placed = queries.document_shards(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["size"] for r in placed} == {i: len((t or "").encode()) + 1 for i, t in enumerate(ODD)}
    assert {r["law"] for r in placed} == {"rows"}
