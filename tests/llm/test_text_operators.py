"""Corpus operators on small invented rows, compared with plain brute-force versions."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starhouse.llm import language, language_model, lines, minhash, mixing, pieces, privacy, simhash, toxicity, vectors

SCHEMA = "doc_id long, text string, lang string, source string, row string"
LONG = " ".join(f"word{i}" for i in range(3000))
BASE = "one two three four five six seven eight nine ten eleven twelve"
# Invented texts: repeated rows, nulls, blanks, a long text and near copies; the columns clash with names that operators add.
ROWS = [
    (1, f"{BASE}\nshared line", "en", "a", "x"), (2, BASE.replace("six", "SIX") + "\nown line", "en", "a", "x"),
    (2, BASE.replace("six", "SIX") + "\nown line", "en", "a", "x"), (3, f"new {BASE}\nshared line\n\nend", "en", None, None),
    (4, None, None, "b", None), (5, "", "fr", "b", None), (6, "   \n", "fr", "b", None), (None, "no id here", None, None, None),
    (7, LONG, "en", "c", None), (8, LONG + " end", "en", "c", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def by_id(df, *columns):
    return {r["doc_id"]: r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_lines_go_and_the_earliest_stays(docs):
    text = by_id(lines.drop_repeated_lines(docs), "text")
    assert text[1] == ROWS[0][1]
    assert text[2] == "own line" and text[3] == "\nend"
    assert text[4] is None and text[5] == "" and text[6] == "   \n" and text[7] == LONG
    assert text[8] == ""
    assert lines.drop_repeated_lines(docs).count() == len(ROWS) and lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_simhash_groups_match_all_pairs(docs):
    found = simhash.near_duplicates(docs).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in found}
    root = {i: i for i in prints if i is not None}
    for _ in root:
        for a, b in itertools.combinations(root, 2):
            if bin(prints[a] ^ prints[b]).count("1") <= 2:
                root[a] = root[b] = min(root[a], root[b])
    assert all(r["component_id"] == root[r["doc_id"]] for r in found if r["doc_id"] is not None)
    assert prints[4] == prints[5] == prints[6] == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values())) + 1


def test_covering_masks_cover_every_pair_of_flips():
    masks = simhash.covering_masks(2)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(64))


def test_mix_follows_the_weights_and_keeps_every_row(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 300, "big").when(F.col("id") < 500, "mid").alias("source"))
    order = [r["source"] for r in mixing.mix_sources(rows, {"big": 5, "mid": 3}, other_weight=2).orderBy("mix_block").collect()]
    assert sorted(map(str, order)) == sorted(["big"] * 300 + ["mid"] * 200 + ["None"] * 100)
    for n in range(1, 500):
        for source, share in (("big", 0.5), ("mid", 0.3), (None, 0.2)):
            assert abs(order[:n].count(source) - share * n) < 1
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_encoded_documents_keep_the_mixed_order(spark, scratch):
    # Later files are larger, and Spark reads large files first.
    sizes = [1, 40, 300, 2000]
    ids = [i for part, n in enumerate(sizes) for i in range(part * 10_000, part * 10_000 + n)]
    rows = spark.range(40_000).where(" or ".join(f"id >= {p * 10_000} and id < {p * 10_000 + n}" for p, n in enumerate(sizes)))
    rows = rows.select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartitionById(4, F.expr("cast(doc_id div 10000 as int)")).sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    assert [r["doc_id"] for r in mixed.select("doc_id").collect()] != ids
    found = corpus_pipeline.encode(spark, mixed, scratch).select("doc_id", "position").collect()
    assert [tuple(r) for r in found] == [(i, n) for n, i in enumerate(ids)]


def test_likeness_is_close_to_the_true_share_and_neighbours_are_right(docs):
    found = by_id(minhash.edited_likeness(docs), "n_chars", "near_edited", "near_next", "fingerprint")
    assert found[7][0] == len(LONG) and found[7][2] > 0.95 and found[4][3] == found[5][3]
    assert 0.5 < found[8][1] < 0.9
    assert minhash.edited_likeness(docs).count() == len(ROWS) and minhash.edited_likeness(docs.limit(0)).count() == 0


def test_surrogates_keep_kind_and_stay_distinct(spark):
    # Invented personal data and secrets.
    rows = spark.createDataFrame([
        (1, "Write to ann.lee9@mail1.example.com or +1 (212) 555-0100 from 10.1.2.3."), (2, "ann.lee9@mail1.example.com, bob@mail1.example.com"),
        (3, "Mr John Smith and Mrs Anna Smith"), (4, None), (5, "version 3.0 of 12")], "doc_id long, text string")
    text = by_id(privacy.replace_personal_data(rows, "key"), "text")
    assert "ann.lee9" not in text[1] + text[2] and "555-0100" not in text[1] and "10.1.2.3" not in text[1]
    first, second = text[2].split(", ")
    assert first in text[1] and first != second
    assert text[3].split()[2] == text[3].split()[-1] != "Smith" and text[4] is None and text[5] == "version 3.0 of 12"


def test_common_formats_are_found_and_plain_numbers_stay(spark):
    # Invented phone numbers, national ids and tokens.
    private = [
        "+12125550100", "(212)555-0100", "+1 (212) 555-0100", "212-555-0100", "+49 30 12345678", "+33 1 23 45 67 89", "01 23 45 67 89", "030 12345678",
        "(030) 12345678", "0123456789", "123-45-6789", "AB 12 34 56 C", "12345678Z", "112-233-445 95", "ghp_" + "a1B2c3D4e5F6" * 3, "sk_live_" + "a1B2" * 6, "xoxb-" + "12345-" * 4 + "ab"]
    plain = ["2024-01-31", "31.01.2024", "1,000,000", "+15 %", "4294967295", "1700000000", "0.12345678", "12-45-6789", "ghp_short", "sk-learn-is-not-a-token-name", "3 + 4", "2019-2024", "10:30"]
    rows = [(i, f"see {p} there") for i, p in enumerate(private + plain)] + [(99, "call 2125550100 now")]
    text = by_id(privacy.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"), "text", "n_replaced")
    assert [p for i, p in enumerate(private) if text[i][1] != 1 or p in text[i][0] or len(text[i][0]) != len(rows[i][1])] == []
    assert [p for i, p in enumerate(plain, len(private)) if text[i] != (rows[i][1], 0)] == []
    assert text[99][1] == 1 and "2125550100" not in text[99][0] and text[14][0].startswith("see ghp_")


def test_names_never_run_out_and_people_stay_the_same(spark, monkeypatch):
    # Invented people: more of them than two syllables make family names, and more given names than there are to draw from.
    monkeypatch.setitem(privacy.SYLLABLES, "latin", ["bar", "den"])
    letters = "abcdefghijklmnopqrst"
    people = [f"Mr Q{a}x" for a in letters] + [f"Mr J{a}n Qax" for a in letters] + [f"Ms J{a}n Qbx" for a in letters]
    rows = spark.createDataFrame(list(enumerate(people)), "doc_id long, text string")
    new = by_id(privacy.replace_personal_data(rows, "key"), "text")
    assert len(set(new.values())) == len(people) and not set(new.values()) & set(people)
    assert {new[i].split()[-1] for i in range(20, 40)} == {new[0].split()[-1]}
    assert {new[i].split()[-1] for i in range(40, 60)} == {new[1].split()[-1]}


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in pieces.with_pieces(docs, path).collect():
        assert row["lossless"] and row["piece_ids"] == (None if row["text"] is None else library.encode(row["text"]))


def test_classifiers_learn_separable_texts():
    # Invented words stand for insults.
    texts = [f"quiet morning number {i} {'blargh fool' if i % 2 else 'tea'}" for i in range(200)]
    model = toxicity.train(texts, np.arange(200) % 2)
    import pandas as pd
    assert (model.score(pd.Series(["an evening blarghs", "an evening tea"])) > 0.5).tolist() == [True, False]
    speech = language.train(["der und die das nicht"] * 9 + ["the and of that this"] * 9, ["de"] * 9 + ["en"] * 9)
    assert speech.predict(pd.Series(["und das", "that of", "12 !", None]))["lang_pred"].tolist() == ["de", "en", "und", "und"]


def test_likelihood_prefers_familiar_text(docs):
    model = language_model.fit(docs)
    familiar, strange = model.score("word12 word13"), model.score("zqxv kjq xzzq")
    assert familiar[0] == 13 and familiar[1] > strange[1] and model.score(None) == (0, 0.0)


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    near = rng.normal(size=8) + rng.normal(size=(40, 8)) * 0.2
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(near)] + [(40, near[0].tolist(), 0), (41, None, 0), (42, [0.0] * 8, 0), (43, near[1].tolist(), None)]
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.vstack([near, near[:1]]).astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([d[2] for d in data[:41]])
    links = (x @ x.T >= 0.93) & (same[:, None] == same)
    assert [found[i]["n_links"] for i in range(41)] == (links.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (41, 42, 43))


def test_long_runs_without_spaces_are_encoded(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    # Made-up runs of Chinese, Thai, emoji, digits, one letter and mixed scripts.
    runs = ["中文没有空格的句子", "ภาษาไทยไม่มีช่องว่าง", "😀🎉", "0123456789", "1", "a", "词word字", "-=_"]
    rows = spark.createDataFrame([(i, (run * 100_000)[:100_000]) for i, run in enumerate(runs)], "doc_id long, text string")
    found = by_id(pieces.with_pieces(rows, path), "piece_ids", "lossless")
    for i, run in enumerate(runs):
        assert found[i] == (library.encode((run * 100_000)[:100_000]), True)


def test_no_column_name_clashes(spark, docs, scratch):
    """Every operator and stage keeps columns that are named like its own helpers."""
    names = ["_id", "_hash", "_dropped", "_entities", "_attempts", "_file", "_before", "_total", "_toxicity", "doc", "hash", "gone", "attempts", "entities",
             "file", "start", "total", "toxicity", "rank", "file_name", "file_row"]
    wide = docs.where("doc_id is not null").dropDuplicates().withColumns({"n_chars": F.length("text").cast("long")} | {name: F.lit(name) for name in names})
    spark.createDataFrame([(1, 0), (2, 0), (3, 0), (7, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    stages = [lambda d, stage=stage: stage(spark, d, scratch) for _, stage in corpus_pipeline.STAGES]
    for step in [lambda d: privacy.replace_personal_data(d, "key"), *stages]:
        folder = f"{scratch}/{len(os.listdir(scratch))}"
        step(wide).write.parquet(folder)
        wide_again = spark.read.parquet(folder)
        assert wide_again.count() > 0 and set(wide.columns) <= set(wide_again.columns)
        assert [tuple(r) for r in wide_again.select(*names).distinct().collect()] == [tuple(names)]
        wide = wide_again.select(*wide.columns)


def test_every_link_is_found_beside_a_large_group():
    # One close group and many pairs: the group's links must not hide a lost pair.
    rng = np.random.default_rng(0)
    pairs = rng.normal(size=(400, 32))
    x = np.vstack([rng.normal(size=32) + rng.normal(size=(600, 32)) * 0.1, pairs, pairs + rng.normal(size=(400, 32)) * 0.1])
    shard = vectors.Shard.build(np.arange(len(x)), np.ones(len(x), dtype=int), x, 0.93)
    found = {(int(a), int(b)) for q, v in shard.links(shard.unit, 0.93) for a, b in zip(q, v, strict=True)}
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(shard.unit @ shard.unit.T >= 0.93)), strict=True))
    # What the graph doesn't lead to is still compared.
    shard.stray[:] = True
    assert {(int(a), int(b)) for q, v in shard.links(shard.unit, 0.93) for a, b in zip(q, v, strict=True)} == found


def test_likelihood_is_the_sum_of_the_network_and_knows_other_scripts(spark):
    # Invented sentences of common Russian words.
    texts = ["мама мыла раму и пела песню", "мама пела и мыла раму", "папа читал книгу и пил чай", "папа пил чай и читал маме песню"] * 20
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None), (100, "")], "doc_id long, text string")
    model = language_model.fit(docs)
    text = "мама читала книгу"
    direct = sum(model.forward(around)[3][np.arange(len(middle)), middle].sum() for around, middle in language_model.windows(text))
    assert model.score(text) == (len(text), pytest.approx(direct, rel=1e-3))
    assert model.score(text)[1] > model.score("аамм алатиач угикн")[1]
    rows = by_id(language_model.with_likelihood(docs, model), "likelihood")
    assert tuple(rows[99]) == tuple(rows[100]) == (0, 0.0, None) and rows[0]["n_tokens"] == len(texts[0])


def test_training_follows_every_window():
    # Windows of equal surroundings: the network must return the shares of their middles, rare ones included.
    window, n = np.array([1, 2, 3]), np.array([700, 290, 10])
    share = np.exp(language_model.train(window, n, passes=400).forward(np.array([0]))[3][0])
    assert share[[1, 2, 3]] == pytest.approx([0.7, 0.29, 0.01], abs=0.02)


def test_toxicity_is_learned_from_tables_without_the_held_out_rows(spark):
    # Invented words stand for insults. Held-out rows have wrong labels, which must not matter.
    import zlib
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    docs = spark.createDataFrame([(i, f"morning number {i} {'blargh fool' if i % 2 else 'warm tea'}") for i in range(300)] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, (i + (i in held)) % 2) for i in range(300)] + [(5000, 1), (900, None)], "doc_id long, toxic int")
    score = by_id(toxicity.with_score(docs, toxicity.fit(docs, labels)), "score")
    assert [i for i in range(300) if (score[i] >= 0.5) != i % 2] == [] and score[900] == score[901]
