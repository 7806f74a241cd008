"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.functions import components
from cellforge.functions.components import connected_components
from cellforge.llm import (
    graded_quality,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    piece_tokenizer,
    quality_rules,
    sharding,
    transcripts,
    vector_search,
)
from cellforge.llm.word_arrays import distinct_words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "the of and to in is for that with on as by from at or are this be it an".split()


def sentence(rng: random.Random, n: int, words: list[str] = WORDS) -> str:
    return " ".join(rng.choice(words) + rng.choice(["", "", "x", "ing", "ed"]) for _ in range(n))


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    plain = [sentence(rng, rng.randrange(1, 200)) for _ in range(30)]
    odd = [None, "", " ", "\n\n", "\t a b \n", "one", "a b c a b c a b c", "x" * 5000, "😀 é ß\r\nÉ", "a <|endoftext|> b<|endoftext|>", "UPPER CASE WORDS " * 30]
    return [*plain, *odd, plain[0], plain[0], sentence(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, blanks and copies; the extra columns bear names that results use."""
    rows = [(i, t, "en" if i % 2 else None, "own", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n_words long").repartition(3).cache()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measurements_equal_a_plain_count(docs):
    found = {r["doc_id"]: r for r in quality_rules.with_ledger(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        own, ledger = words(text), found[i]["ledger"]
        windows = Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
        repeated = {k + j for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert (ledger["n_words"], ledger["word_chars"]) == (len(own), sum(map(len, own)))
        assert (ledger["n_repeat_words"], ledger["n_dup_lines"]) == (len(repeated), len(lines) - len(set(lines)))
        assert bool(ledger["failed"] & 1) == (len(own) < 50)
        assert found[i]["kept"] == "own"


def test_ablation_counts_what_only_one_rule_rejects(docs):
    ledger = quality_rules.with_ledger(docs)
    failed = [r["ledger"]["failed"] for r in ledger.collect()]
    for r in quality_rules.ablations(ledger).collect():
        bit, mask = quality_rules.mask_of([r["rule"]]), quality_rules.mask_of(quality_rules.POLICIES[r["policy"]])
        assert r["failed"] == sum(bool(f & bit) for f in failed)
        assert r["only_this_rule"] == sum(f & mask == bit for f in failed)


def test_edit_distance_band_equals_the_full_distance(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(1500):
        left = [rng.choice("abé") for _ in range(rng.randrange(40))]
        right = left.copy()
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(right) + 1)
            right[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "é"])
        pairs.append(("".join(left), "".join(right)))
    frame = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        near = line_dedup.within_edits(F.col("a"), F.col("b"), edits)
        assert frame.filter(near != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_near_lines_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcd") for _ in range(rng.randrange(20, 40))) for _ in range(20)]
    lines = []
    for _ in range(300):
        line = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            line[rng.randrange(len(line))] = rng.choice(["a", "b", "", "cd"])
        lines.append("".join(line))
    frame = spark.createDataFrame(list(enumerate(dict.fromkeys(lines))), "at long, line string").cache()
    found = {r["at"] for r in line_dedup.repeats_of_earlier(frame).collect()}
    pairs = frame.alias("x").join(frame.alias("y"), F.expr("y.at < x.at and levenshtein(x.line, y.line) <= 2"), "left_semi")
    assert found == {r["at"] for r in pairs.collect()} and found


def test_near_lines_with_dot_leaders_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    dots = "." * 8
    # The third is the second with one letter more before the dots and another one after them.
    lines = [f"abcdefgh{dots}ijklmnop", f"qrstuvw.{dots}.xyzabcd", f"qrsktuvw.{dots}.xykabcd"]
    for _ in range(400):
        line = list(rng.choice(["abcdefg", "hijklmn"]) + "." * rng.randrange(12, 15) + rng.choice(["opqrstu", "vwxyzab"]))
        for at in (rng.randrange(6), -1 - rng.randrange(6)):
            line[at] = rng.choice(["", line[at], "k", line[at] + "k"])
        lines.append("".join(line))
    frame = spark.createDataFrame(list(enumerate(dict.fromkeys(lines))), "at long, line string").cache()
    found = {r["at"] for r in line_dedup.repeats_of_earlier(frame).collect()}
    pairs = frame.alias("x").join(frame.alias("y"), F.expr("y.at < x.at and levenshtein(x.line, y.line) <= 2"), "left_semi")
    assert found == {r["at"] for r in pairs.collect()} and found


def test_repeated_lines_go_and_the_first_stays(spark):
    line = "a line that is long enough to be compared"
    rows = [(1, f"{line}\nshort\nshort"), (2, f"own words in the second text\n{line}"), (3, line.replace("long", "lonk")), (4, None), (4, "")]
    out = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    found = {(r["doc_id"], r["text"], r["n_equal"], r["n_near"]) for r in out.collect()}
    assert found == {(1, f"{line}\nshort", 1, 0), (2, "own words in the second text", 1, 0), (3, "", 0, 1), (4, None, 0, 0), (4, "", 0, 0)}


def test_short_lines_go_when_equal_but_not_when_near_and_blank_ones_stay(spark):
    rows = [(1, "Share\n\nfirst text\n \t"), (2, "Share\n\nShore\n \t\nfirst text"), (3, "Share\nfirst text")]
    out = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    found = {(r["doc_id"], r["text"], r["n_equal"], r["n_near"]) for r in out.collect()}
    assert found == {(1, rows[0][1], 0, 0), (2, "\nShore\n \t", 2, 0), (3, "", 2, 0)}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts: list[str | None] = [None, "", "two words", "Two  WORDS"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 150))]
        for _ in range(rng.randrange(1, 9)):
            copy = base.copy()
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 40
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in near_duplicates.near_duplicates(frame).collect():
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), group[i], group[i] == i)


def test_near_copies_among_texts_with_a_long_template_are_found(spark):
    rng = random.Random(10)
    template = [f"t{i}" for i in range(174)]
    texts, n = [], 1500
    for i in range(n // 2):  # 170 shingles of the template and 30 others, of which a pair shares 3
        shared = [f"s{i}-{k}" for k in range(3)]
        texts += [" ".join([*template, *shared, *(f"o{i}-{side}-{k}" for k in range(27))]) for side in "ab"]
    order = rng.sample(range(n), n)
    frame = spark.createDataFrame([(order[i], text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(frame).collect()}
    assert found == {order[i]: min(order[i], order[i ^ 1]) for i in range(n)}


@pytest.mark.parametrize("chunk", [1 << 16, 60])
def test_components_of_a_long_chain_and_a_star(spark, monkeypatch, chunk):
    monkeypatch.setattr(components, "CHUNK", chunk)
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)] + [(5000, 5000), (1, 0)]
    random.Random(5).shuffle(links)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(301)}


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    spoken = {"en": WORDS, "de": "der die und das ist nicht ein zu von mit auf für wird".split(), "el": "και το να είναι δεν από με για".split()}
    rows = [(lang, sentence(rng, 40, own)) for lang, own in spoken.items() for _ in range(20)]
    profiles = language_id.learn(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    asked = [(lang, sentence(rng, 30, own)) for lang, own in spoken.items() for _ in range(10)]
    asked += [("und", None), ("und", ""), ("und", "12 % 3")]
    out = language_id.with_language(spark.createDataFrame(asked, "lang string, text string"), profiles).collect()
    assert all(r["language"]["name"] == r["lang"] and 0 <= r["language"]["score"] <= 1 for r in out)
    untaught = language_id.learn(spark.createDataFrame([], "lang string, text string"))
    assert {r["language"]["name"] for r in language_id.with_language(spark.createDataFrame(asked, "lang string, text string"), untaught).collect()} == {"und"}


def test_packed_pieces_restore_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in made_up_texts()]
    out = packing.pack_documents(docs.coalesce(1), f"{TOKENIZERS}/byte_bpe_50k.tiktoken").toPandas()
    for doc, pieces in out.sort_values("start").groupby("doc_id"):
        assert pieces["doc_tokens"].eq(len(ids[doc])).all() and pieces["length"].sum() == len(ids[doc])
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert [len(x) // 4 for x in pieces["ids"]] == pieces["length"].tolist()
        assert b"".join(pieces["ids"]) == ids[doc].tobytes()
    assert set(out["doc_id"]) == set(range(len(ids)))
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 1024
    assert out["sequence_id"].nunique() * 1024 - sum(map(len, ids)) < 1024


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    rows = spark.createDataFrame([(i % 7 or None, "row") for i in range(1003)], "id int, slot string").repartition(5)
    out = sharding.shuffle_to_shards(rows, 8, slot_block_rows=30).toPandas()
    assert len(out) == 1003 and set(out["shard"]) == set(range(8))
    sizes = out.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in out.groupby("shard"))
    assert sharding.shuffle_to_shards(rows.filter("false"), 8).count() == 0


def test_count_matrix_keeps_both_margins():
    matrix = np.array(sharding.count_matrix([5, 0, 1000, 37], 6, seed=1))
    assert matrix.sum(axis=1).tolist() == [5, 0, 1000, 37] and np.ptp(matrix.sum(axis=0)) <= 1


def test_pieces_equal_the_library_and_decode_back(spark, docs):
    import sentencepiece

    model_file = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = piece_tokenizer.encode(F.col("text"), model_file)
    for r in docs.select("text", ids.alias("ids")).withColumn("back", piece_tokenizer.decode(F.col("ids"), model_file)).collect():
        assert r["ids"] == (None if r["text"] is None else model.encode(r["text"])) and r["back"] == r["text"]
    rng, pieces = random.Random(7), piece_tokenizer.Pieces(model_file)
    parts = ["a", "the ", " ", "  ", "\n", "é", "日本", "𝔘", "<0x0A>", "</s>", "in", "er", "0", ".", " " * 37]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pieces.encode(text).tolist() == model.encode(text)


def test_new_words_are_encoded_together():
    import sentencepiece

    model_file = f"{TOKENIZERS}/piece_bpe_32k.model"
    rng, pieces = random.Random(8), piece_tokenizer.Pieces(model_file)
    texts = [None, "", *(" ".join("".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 6))) for _ in range(50)) for _ in range(200))]
    ids, counts = pieces.encode_all(texts)
    expected = sentencepiece.SentencePieceProcessor(model_file=model_file).encode([t or "" for t in texts])
    assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert not pieces.words  # none had to be encoded one by one


def test_words_with_equal_hashes_stay_apart():
    chars = np.frombuffer("abbaabab".encode("utf-32-le"), np.uint32)
    example, word = distinct_words(chars, np.array([0, 2, 4, 6]), base=1)  # the hash ignores the order of characters
    assert chars[np.arange(0, 8, 2)[example[word]]].tolist() == chars[::2].tolist()


def test_search_equals_comparing_everything(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 16)).round(1)
    vectors[100:180] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(frame.filter("vec_id % 20 = 0"), frame, k=5).toPandas().sort_values(["query_id", "rank"])
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        assert own["vec_id"].tolist() == best and np.allclose(own["score"], scores[best])
    assert found["query_id"].nunique() == 20


def test_grades_of_unseen_texts(spark):
    rng = random.Random(9)
    kinds = [(0, ["%%%", "&&&", "x"]), (1, [*WORDS, "vile"]), (2, WORDS)]
    rows = [(g, sentence(rng, 60, own)) for g, own in kinds for _ in range(80)]
    model = graded_quality.learn(spark.createDataFrame([*rows, (None, "x")], "grade int, text string"))
    asked = [(g, sentence(rng, 60, own)) for g, own in kinds for _ in range(20)] + [(None, None), (None, "")]
    out = graded_quality.with_quality(spark.createDataFrame(asked, "grade int, text string"), model).collect()
    right = [round(r["quality"]["grade"]) == r["grade"] for r in out if r["grade"] is not None]
    assert sum(right) >= 0.9 * len(right)
    assert all(0 <= r["quality"]["tails"][1] <= r["quality"]["tails"][0] <= 1 for r in out)


def test_turns_are_found_where_markers_are_missing(spark):
    # made-up chats in two marker styles; the third turn has no marker in some, nor in the asked one
    rows = []
    for user, assistant in (("User: ", "Assistant: "), ("Q: ", "A: ")):
        text = f"{user}what is it?\n{assistant}a long answer\nwith a second line\n{user}and why?\n{assistant}because"
        roles = ["user", "assistant", "assistant+", "user", "assistant"]
        rows += [(text, roles), (text, roles), (text.replace(f"{user}and", "and"), roles)]
    model = transcripts.learn(spark.createDataFrame(rows, "text string, roles array<string>"))
    asked = spark.createDataFrame([("Human: who?\nAI: me\nand you?\nAI: well",), ("",), (None,)], "text string")
    found = asked.select(transcripts.turns(F.col("text"), model).alias("turns"), "text").collect()
    assert [tuple(t) for t in found[0]["turns"]] == [("user", "who?"), ("assistant", "me"), ("user", "and you?"), ("assistant", "well")]
    assert found[1]["turns"] == [] and found[2]["turns"] is None
