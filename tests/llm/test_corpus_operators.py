"""Corpus operators against brute force, exact round trips and held-out texts.
All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm import decontamination, personal_data, pieces, queries, repeated_passages, token_counts, token_files, toxicity, url_filter, vector_search
from panelforge.sources.storage import fresh_folder

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("n", "l", "sto", "vi", "ga")]
DOCS = "doc_id long, text string, score string"
ODD = [None, "", " ", "a", "é\u2581 漢", "x" * 5000, "it's  a\n\n test!? <|endoftext|> b"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 150) for i in range(12)]
    near = [t.replace(t.split()[70], "changed", 1) for t in base[:6]]
    return [*base, *near, *base[:3], base[7][:400] + prose(99, 60), *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The column "score" clashes with names that operators use.
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], DOCS)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_toxicity_separates_held_out_texts(spark):
    rows = [(i, prose(i, 40) + (" nasty vile" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 200"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table.where("doc_id >= 200"), model).collect()}
    assert all((s >= 0.7) == (i % 3 == 0) for i, s in scored.items())
    assert toxicity.drop_toxic(table, model, 0.7).count() == 200
    assert toxicity.score_toxicity(table.limit(0), toxicity.train(table.limit(0))).count() == 0


def test_toxicity_follows_how_often_a_word_occurs(spark):
    # A phrase made up for the test: toxic texts repeat it, half of the others
    # hold it once. Repeating it adds no n-gram that these lack.
    rows = [(i, prose(i, 40) + " ban nasty ban ban" * (9, 1, 0)[i % 3], int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 200"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table.where("doc_id >= 200"), model).collect()}
    assert all((s >= 0.7) == (i % 3 == 0) for i, s in scored.items())


def test_ngram_counts_do_not_depend_on_pieces(monkeypatch):
    texts = [prose(1, 60), None, "", "ab", "a" * 64, prose(2, 9)]
    whole = toxicity.ngram_hits(texts)
    assert whole[2][whole[0] == 4].max() == 62
    monkeypatch.setattr(toxicity, "PIECE_CHARS", 16)
    assert all((a == b).all() for a, b in zip(whole, toxicity.ngram_hits(texts), strict=True))


def test_deepest_url_entry_decides(spark):
    entries = [("allow", "com", "/"), ("block", "a.com", "/en/"), ("allow", "w.a.com", "/en/x")]
    urls = {"http://b.com/en/": "com/", "x://q.A.com/en/1?p": "a.com/en/", "x://w.a.com/en/xy": "w.a.com/en/x", "x://a.com": None, "a.com/en/": None, None: None, "": None}
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), entries).collect()
    assert {r["url"]: r["rule"] for r in found} == urls


def test_benchmark_hits_equal_brute_force(spark, docs, texts):
    items = [(1, " ".join(texts[0].split()[20:50])), (2, "changed"), (3, None), (4, texts[5].upper()), (4, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\\x00-\\x2f\\x3a-\\x60\\x7b-\\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {tuple(w[i : i + 13]) for _, t in items if (w := split(t)) for i in range(max(1, len(w) - 12))}
    for r in decontamination.benchmark_hits(docs, table).collect():
        own, hit = split(r["text"]), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                hit |= set(range(i, i + n)) if tuple(own[i : i + n]) in windows else set()
        assert (r["n_words"], r["n_hit"]) == (len(own), len(hit))
        holds = lambda w: any(tuple(own[i : i + len(w)]) == w for i in range(len(own)))
        assert r["hit_items"] == sorted({str(k) for k, t in items if (w := split(t)) and any(holds(tuple(w[i : i + 13])) for i in range(max(1, len(w) - 12)))})


def test_near_matches_pair_words_of_one_window(spark):
    # Window "rare x odd": its words stand 2 apart.
    item = spark.createDataFrame([(1, "rare x odd"), (2, "lone"), (3, None)], "item_id long, text string")
    texts = {1: "x x rare odd x", 2: "odd rare x x", 3: "rare x x x x x x odd", 4: "x rare x", 5: "rare y y odd x lone", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    known = decontamination.benchmark_words(item, "item_id", "text")
    index = decontamination.build_index(docs, known)
    near = decontamination.near_matches(index, decontamination.rarest_terms(index, known), 3)
    assert sorted(r["doc"] for r in near.collect()) == [1, 2, 5]


def test_personal_data_is_found_and_masked(spark):
    cases = {
        "mail x.y@a.example, b@c_d@e.f": ("email:5:18,email:22:29", "mail <EMAIL>, b@<EMAIL>"),
        "é 4539 1488 0343 6467, 1.2.3.400": ("card:2:21", "é <CARD>, 1.2.3.400"),
        "tel +1 (017) 555-7713.": ("phone:4:21", "tel <PHONE>."),
        "DE89 3704 0044 0532 0130 00": ("iban:0:27", "<IBAN>"),
        "123-45-6789": ("", "123-45-6789"), "ssn 123-45-6789": ("social:4:15", "ssn <SOCIAL>"), "": ("", ""), None: ("", None),
    }
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in cases], "text string"))
    rows = found.select("text", personal_data.written_spans(F.col("spans")), personal_data.mask(F.col("text"), F.col("spans"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == cases


def test_certain_kinds_equal_plain_patterns(spark):
    # Random symbols and numbers, made up for the test.
    pick = random.Random(7)
    bits = ["a", "B-", "@", "@", ".", ".", "1", "25", "300", "-", "+", "+", " ", " ", "(", "_", "é", "\n", "4539 1488 0343 6467", "1.2.3.4", "a@b.c", "+1 555 010 99"]
    texts = {i: "".join(pick.choice(bits) for _ in range(pick.choice((5, 40, 400)))) for i in range(400)}
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    found = personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    seen = set()
    for r in found.collect():
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, r["text"]) if right(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in plain] == want
        seen |= {k for k, _, _ in want}
    assert seen == set(plain)


def test_a_long_text_full_of_addresses_is_masked(spark):
    # Addresses made up for the test; the text has 2 million characters.
    n = 50_000
    line = "é mail x.y@a.example or 123-45-6789 ssn\n"
    found = personal_data.find_personal_data(spark.createDataFrame([(line * n,)], "text string"))
    row = found.select("spans", personal_data.mask(F.col("text"), F.col("spans")).alias("masked")).first()
    size = len(line)
    assert [(s["start"], s["end"]) for s in row["spans"]] == [(i * size + a, i * size + b) for a, b in ((7, 20), (24, 35)) for i in range(n)]
    assert row["masked"] == "é mail <EMAIL> or <SOCIAL> ssn\n" * n


def test_vector_search_equals_brute_force(spark):
    numbers = np.random.default_rng(1).integers(-2, 3, (300, 4)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)] + [(1000, None), (1001, [float("nan")] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.largest_products(table, F.col("vec_id") % 50 == 0, 7, factor=1.0).collect()
    for q in range(0, 300, 50):
        want = sorted((-int(numbers[q] @ numbers[i]), i) for i in range(300) if i != q)[:7]
        assert [(-r["score"], r["vec_id"]) for r in sorted(got) if r["query_id"] == q] == want
    assert vector_search.largest_products(table.limit(0), F.lit(True), 7).count() == 0


def test_pieces_spell_the_texts_again(spark, docs, texts):
    model = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, model, 3)
    for r in encoded.collect():
        scores = [s["score"] for s in r["segmentations"]]
        assert scores == sorted(scores, reverse=True) and len({tuple(s["ids"]) for s in r["segmentations"]}) == len(scores)
    for n in (0, 1):
        some = encoded.select("doc_id", F.get("segmentations", F.lit(n))["ids"].alias("ids")).where("ids is not null")
        assert all(r["text"] == (texts[r["doc_id"]] or "") for r in pieces.decode_pieces(some, model).collect())


def test_segmentations_are_the_best_of_all(texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    known = {library.id_to_piece(i).replace("\u2581", " "): i for i in range(library.get_piece_size()) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
    byte = {int(library.id_to_piece(i)[3:5], 16): i for i in range(library.get_piece_size()) if library.is_byte(i)}

    def every(rest: str):
        if not rest:
            yield 0.0, ()
        for n in range(1, len(rest) + 1):
            if rest[:n] in known:
                yield from ((s - np.log(known[rest[:n]] + 1), (known[rest[:n]], *ids)) for s, ids in every(rest[n:]))
        if rest and rest[0] not in known:
            own = tuple(byte[b] for b in rest[0].encode())
            yield from ((s - len(own) * np.log(library.get_piece_size() + 1), own + ids) for s, ids in every(rest[1:]))

    short = ["the then", "in an era", "a", "", "aaaa aaa", "\U00013000 on", "x\n\nand"]
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        lattice = pieces.Lattice(f.read(), 4)
    for text, found in zip(short, lattice.segment(short)[0]):
        listed = dict((ids, s) for s, ids in every(" " + text))
        assert np.allclose([s for s, _ in found], sorted(listed.values(), reverse=True)[:4])
        assert np.allclose([s for s, _ in found], [listed[tuple(ids.tolist())] for _, ids in found])
    both = [*short, *texts, "two  spaces \x01 and\x01", "\u2581"]
    assert lattice.segment(both)[1].to_pylist() == library.encode([t or "" for t in both])


def test_document_segmentations_hold_ids_that_spell_the_text(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_segmentations(spark, str(tmp_path))
    assert all(r["exact"] and r["n_pieces"] == len(r["segmentations"][0]["ids"]) for r in found.collect())
    each = found.select("doc_id", F.explode("segmentations.ids").alias("ids"))
    spelled = pieces.decode_pieces(each, vocabulary("piece_bpe_32k.model")).collect()
    assert len(spelled) > 2 * len(texts) and all(r["text"] == (texts[r["doc_id"]] or "") for r in spelled)


def test_token_counts_and_files_equal_the_library(spark, docs, texts):
    from tokenizers import Tokenizer

    counted = token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json")).collect()
    words = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    assert all(r["n_tokens"] == len(words.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids) for r in counted)
    folder = fresh_folder(spark, "token-files-test")
    token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), 2, folder)
    library, start = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 0
    for r in sorted(token_files.read_token_files(spark, folder, token_files.checksums, "ids_crc32 bigint").collect()):
        ids = [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_damaged_token_blocks_are_an_error():
    ids = (np.random.default_rng(2).zipf(1.3, 5000) % 40000).astype(np.uint32)
    segment = token_files.compress(ids)
    assert (token_files.expand(segment) == ids).all()
    segment["words"] = segment["words"][:400] + b"\1\2\3\4" + segment["words"][404:]
    with pytest.raises(ValueError, match="damaged"):
        token_files.expand(segment)


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(own) if s in seen for k in range(j, j + 50)}
        seen |= set(own)
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.without_repeats(docs).collect()} == want
