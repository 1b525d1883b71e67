"""Text jobs against brute force on small rows. Names, tokens and texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.llm.automaton import compile_table
from matchlab.llm.components import components
from matchlab.llm import decontamination
from matchlab.llm.decontamination import benchmark_blocks, contamination
from matchlab.llm.language import fit_models, gram_counts, identify_language
from matchlab.llm.licenses import find_licenses
from matchlab.llm.lines import LineShard, drop_shared_lines
from matchlab.llm.near_copies import near_copy_groups, shared_sizes, shingles, signatures
from matchlab.llm.packing import ByteTokenizer, pack_documents, sum_of_squares
from matchlab.llm.quality import score_quality
from matchlab.llm.queries import vocabulary_path
from matchlab.llm.secrets import BASE_RULES, SecretScanner, find_secrets
from matchlab.llm.toxicity import Lexicon, evidence, fold, learn_lexicon, toxicity

ODD = [(90, None), (91, ""), (92, " \n "), (None, "no id here"), (93, "Ünïcode 漢字 \U0001F600 text")]
SCHEMA = "doc_id long, text string"


def docs(spark, texts, odd=True):
    rows = list(enumerate(texts)) + (ODD if odd else [])
    # Columns with names that the jobs use inside must not disturb them.
    return spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("x")).withColumn("words", F.lit(1)).withColumn("score", F.lit(2))


def prose(seed, n, words=300):
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(70, 71), (71, 70), (80, 80)], "a long, b long")
    roots = dict(map(tuple, components(links).collect()))
    assert roots == {k: 0 for k in range(1, 61)} | {71: 70}


def test_components_around_hubs(spark):
    """One hub has the smallest id of its group, the other the largest."""
    low = spark.range(2, 3001).selectExpr("1L as a", "id as b")
    high = spark.range(4000, 6000).selectExpr("9000L as a", "id as b")
    roots = dict(map(tuple, components(low.union(high)).collect()))
    assert roots == {**{n: 1 for n in range(2, 3001)}, **{n: 4000 for n in [*range(4001, 6000), 9000]}}


def test_sizes_of_shared_parts():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 9000, size)).astype(np.uint64) for size in (0, 1, 50, 3000, 8000)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets[1:]]
    assert shared_sizes(sets[1:], sets).tolist() == expected


def test_groups_among_many_near_copies_of_one_text(spark):
    """Most copies are close to the text itself, but not to one another, and some to neither."""
    rng = random.Random(3)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(1500):
        words = list(base)
        for _ in range(rng.choice([1, 2, 2, 3])):
            words[rng.randrange(60)] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    sets = [{tuple(text.split()[k:k + 5]) for k in range(56)} for text in texts]
    group = list(range(len(texts)))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, own in enumerate(sets):
        for b in range(a):
            if 10 * len(own & sets[b]) >= 8 * len(own | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    found = {k: r["component_id"] for k, r in by_id(near_copy_groups(docs(spark, texts, odd=False))).items()}
    assert found == {k: root(k) for k in range(len(texts))}
    assert 10 < len(set(found.values())) < 1400


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2 ** 63, 1000).astype(np.uint64)
    small, large, other = signatures([np.unique(pool[:800]), np.unique(pool), np.unique(pool[:3])])
    assert abs((small == large).mean() - 0.8) < 0.12
    assert np.isfinite(other).all()


def test_near_copies_match_brute_force(spark):
    texts = []
    for seed in range(4):
        base = prose(seed, 120)
        for edits in (0, 0, 1, 3, 6, 12):
            copy, rng = list(base), random.Random(f"{seed} {edits}")
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["one two", "ONE  two", "one"]
    sets = [set(shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = by_id(near_copy_groups(docs(spark, texts)))
    assert [got[k]["component_id"] for k in range(len(texts))] == root
    assert got[90]["kept"] and got[90]["n_shingles"] == 0 and got[None]["kept"]


def test_near_copies_by_width_of_shingles(spark):
    """Five scattered changes in 200 words: a similarity of 0.82 by four words, 0.77 by five."""
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join(words), " ".join("changed" + w if k % 40 == 20 else w for k, w in enumerate(words))]
    assert by_id(near_copy_groups(docs(spark, texts)))[1]["kept"]
    assert by_id(near_copy_groups(docs(spark, texts), width=4))[1]["component_id"] == 0


def test_phrases_and_notices(spark):
    from matchlab.llm.licenses import NOTICES
    changed = NOTICES["bsd"].replace("binary forms", "compiled binary forms")
    texts = ["Released under the MIT License. Again: under the mit license", "Apache License, Version 2.0", "under the mit", changed, "CC BY-NC 4.0 cc by nc"]
    got = by_id(find_licenses(docs(spark, texts)))
    assert [(got[k]["n_base"], got[k]["first_word"], got[k]["last_word"], got[k]["labels"]) for k in range(5)] == [
        (2, 1, 6, "mit"), (1, 0, 0, "apache-2"), (0, None, None, ""), (0, None, None, "bsd"), (2, 0, 5, "cc-by-nc")]
    assert got[90]["n_words"] == 0 and got[91]["labels"] == ""


def test_phrases_that_share_a_label(spark):
    phrases = {"under the mit license": "mit", "licensed as mit": "mit"}
    got = by_id(find_licenses(docs(spark, ["Under the MIT license", "Licensed as MIT"]), phrases=phrases))
    assert [(got[k]["n_base"], got[k]["labels"]) for k in (0, 1)] == [(1, "mit"), (1, "mit")]


def test_benchmark_passages_match_brute_force(spark):
    items = [" ".join(prose(7, 40)), "only three words", None, ""]
    texts = [" ".join(prose(1, 50) + prose(7, 40)[5:25] + prose(2, 50)), "Only, three WORDS!", " ".join(prose(7, 12)), " ".join(prose(3, 900) + ["only", "three", "words"])]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    frame = docs(spark, texts)
    got = by_id(frame.select("doc_id", contamination(frame, table).alias("f")).select("doc_id", "f.*"))
    assert [(got[k]["n_hit"], got[k]["n_items"], got[k]["contaminated"]) for k in range(4)] == [(20, 1, True), (3, 1, True), (0, 0, False), (3, 1, False)]
    assert got[90]["n_words"] == 0 and not got[90]["contaminated"]


def test_a_benchmark_in_several_blocks_gives_the_same_report(spark, monkeypatch):
    items = [" ".join(prose(k, 30)) for k in range(4)]
    texts = [" ".join(prose(1, 30)[2:25] + prose(9, 20) + prose(3, 30)), " ".join(prose(9, 20) + prose(2, 30)), " ".join(prose(8, 40))]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    frame = docs(spark, texts)
    whole = by_id(frame.select("doc_id", contamination(frame, table).alias("f")).select("doc_id", "f.*"))
    monkeypatch.setattr(decontamination, "benchmark_blocks", lambda *args: benchmark_blocks(*args, chars=1))
    assert by_id(frame.select("doc_id", contamination(frame, table).alias("f")).select("doc_id", "f.*")) == whole
    assert [whole[k]["n_items"] for k in range(3)] == [2, 1, 0]


def test_a_small_benchmark_takes_one_python_step(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    found = docs.where(~contamination(docs, benchmark)["contaminated"])
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_shared_lines_stay_in_the_last_document(spark):
    line = "A line that many documents share"
    texts = [f"{line}\nown {k}\n  {line.upper()}\t" for k in range(3)] + ["short\n" * 3]
    frame = docs(spark, texts)
    got = by_id(frame.select("doc_id", drop_shared_lines(frame).alias("f")).select("doc_id", "f.*"))
    assert [(got[k]["n_dropped"], got[k]["text"]) for k in (0, 1, 3)] == [(2, "own 0"), (2, "own 1"), (0, texts[3])]
    assert got[2]["text"] == texts[2] and got[90]["text"] == "" and got[90]["n_lines"] == 1


def test_perfect_hash_holds_each_key_once():
    rng = np.random.default_rng(3)
    keys = rng.integers(-2 ** 62, 2 ** 62, (5000, 2))
    shard = LineShard.load(LineShard.build(keys[:4000], np.arange(4000), np.arange(4000)).dump())
    assert sorted(shard.hashed.slots(keys[:4000])) == list(range(4000))
    found, keeper = shard.keeper(keys)
    assert found[:4000].all() and (keeper[:4000] == np.arange(4000)).all() and not found[4000:].any()


@pytest.mark.parametrize("seed", range(20))
def test_scanner_finds_what_regular_expressions_find(seed):
    rng = random.Random(seed)
    parts = ["token", "secret", "api_key", "PassWord", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGHIJ0123", "deadbeef0123", "é", "x.y", "漢"]
    text = "".join(rng.choice(parts) for _ in range(300))
    expected = []
    for k, rule in enumerate(BASE_RULES):
        for m in re.finditer(f"(?P<head>{rule.head})(?P<body>{rule.body})", text, re.A | (re.I if rule.ignore_case else 0)):
            if len(m["body"]) >= rule.least:
                expected.append((m.start(), k, m.end()))
    assert SecretScanner(BASE_RULES).scan(text) == sorted(expected)


def test_automaton_is_minimal():
    seen, todo = [], [compile_table([("(ab|cb)+", False)], anywhere=False, reverse=False)]
    while todo:
        row = todo.pop()
        if row is not None and not any(row is x for x in seen):
            seen.append(row)
            todo += row[:256]
    assert len(seen) == 3


def test_secrets_of_odd_rows(spark):
    found = by_id(docs(spark, ['é token = "abcdef0123456789"']).select("doc_id", find_secrets().alias("f")))
    assert [(s["kind"], s["start"], s["end"]) for s in found[0]["f"]] == [("assign", 2, 27), ("hex", 11, 27)]
    assert found[90]["f"] == []


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(prose(k, n)) for k, n in enumerate((5, 40, 700, 90, 300))] + ["a  b \n\n c\t ", "it's 12 o'clock", "one<|endoftext|>two", "a b  <|endoftext|> \n<|endoftext|>", "<|endoftext"]
    pieces = pack_documents(docs(spark, texts), vocabulary_path(), sequence=256).toPandas()
    for doc, text in list(enumerate(texts)) + ODD:
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces["doc_id"].isna() if doc is None else pieces["doc_id"] == doc].sort_values("start")
        assert own["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    order = pieces.sort_values(["sequence_id", "offset"])
    ends = order.groupby("sequence_id")["length"].cumsum()
    assert (order["offset"] == ends - order["length"]).all() and ends.max() <= 256


def test_sum_of_squares_fills_sequences():
    assert list(sum_of_squares([6, 4, 10, 4, 6], 10)) == [(0, 0), (0, 6), (1, 0), (2, 0), (2, 4)]


def test_tokenizer_keeps_runs_of_blanks():
    with open(vocabulary_path(), "rb") as file:
        tokenizer = ByteTokenizer(file.read())
    for text in ("a b", "a   b", "a\n\nb  ", "  "):
        assert tokenizer.full.decode(tokenizer.ids(text)) == text and tokenizer.ids(text) == tokenizer.full.encode_ordinary(text)


def test_languages_on_held_out_texts(spark):
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["krz", "ash", "uk"]}
    rng = random.Random(5)
    rows = [(k, "".join(rng.choice(sounds[lang]) + rng.choice(["", " "]) for _ in range(40)), lang) for k in range(60) for lang in sounds]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_models(gram_counts(table.where("doc_id < 40"), "text", "lang"))
    right = table.where("doc_id >= 40").select("lang", identify_language(table, models).alias("f"))
    assert right.where("lang = f.lang_pred").count() == 40
    frame = docs(spark, ["balomi balo"])
    odd = by_id(frame.select("doc_id", identify_language(frame, models).alias("f")))
    assert odd[0]["f"]["lang_pred"] == "aa" and odd[90]["f"]["lang_pred"] == "und" and odd[92]["f"]["score"] == 0
    assert fit_models(gram_counts(table.limit(0), "text", "lang")) is None


def test_lexicon_folds_and_excepts():
    assert fold("1DIOT idiot!") == " idiot "
    lexicon = Lexicon({" idiot": 2.0, " idiotic": 0.0}, 0.1)
    assert evidence("an іdi0t", lexicon, lexicon.matcher())[0] == pytest.approx(1.8)
    assert evidence("idiotic", lexicon, lexicon.matcher())[0] == pytest.approx(-0.1)


def test_learned_scores_on_held_out_documents(spark):
    texts = [" ".join(prose(k, 60) + ["zornig"] * (k % 3 == 0)) + ("!!" if k % 2 else "") * 60 for k in range(240)]
    texts = [t.replace("w", "word" + "abcdefghij"[k % 10]) for k, t in enumerate(texts)]
    frame = docs(spark, texts)
    labels = spark.createDataFrame([(k, k % 3 == 0, 1 - k % 2) for k in range(160)], "doc_id long, toxic boolean, quality int").withColumn("toxic", F.col("toxic").cast("int"))
    found = by_id(frame.select("doc_id", toxicity(frame, learn_lexicon(frame, labels)).alias("p")))
    assert all((found[k]["p"] > 0.5) == (k % 3 == 0) for k in range(160, 240)) and found[90]["p"] < 0.5


@pytest.mark.parametrize("job", [near_copy_groups, find_licenses, lambda d: pack_documents(d, vocabulary_path()),
                                 lambda d: d.select(drop_shared_lines(d)), lambda d: score_quality(d, d.select("doc_id", F.lit(1).alias("quality")))])
def test_empty_tables(spark, job):
    assert job(docs(spark, [], odd=False)).count() == 0
