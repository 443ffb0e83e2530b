"""Corpus operators on rows made up here, against results worked out by hand
or by a plain brute-force version."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerkit.llm import (
    decontamination,
    fingerprints,
    language,
    lines,
    mixing,
    near_duplicates,
    secrets,
    sharding,
    substrings,
    toxicity,
)

from .conftest import passage


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_shards_are_contiguous_balanced_and_gapless(documents):
    docs = documents(*[(i, "x" * (i * 37 % 101)) for i in range(200)], (200, None), (201, ""), (None, "odd"), (5, "again"))
    rows = sharding.shard_by_bytes(docs.withColumn("Shard", F.lit("old")), 7, sharding.document_bytes()).toPandas()
    assert len(rows) == 204 and list(rows.columns).count("shard") == 1 and "Shard" not in rows
    ordered = rows.sort_values(["doc_id", "shard"], na_position="first")
    assert ordered["shard"].is_monotonic_increasing
    sizes = rows.assign(size=rows["text"].fillna("").str.len() + 16).groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 116
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_texts_are_not_shuffled_for_their_places(documents):
    docs = documents(*[(i // 2, f"text {i}") for i in range(50)])
    dealt = sharding.shard_by_bytes(docs, 4, sharding.document_bytes())
    assert "hashpartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.text for r in dealt.collect()) == sorted(r.text for r in docs.collect())


def test_empty_tables_give_empty_results(documents):
    none = documents((1, "a")).where("false")
    labelled = none.select("text", F.lit(1).alias("toxic"))
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (
        sharding.shard_by_bytes(none, 3, sharding.document_bytes()),
        mixing.mix(none, mixing.count_words()),
        decontamination.contamination(none, items),
        lines.drop_common_lines(none),
        substrings.drop_repeated_passages(none),
        secrets.scan_secrets(none),
        toxicity.score_toxicity(none, labelled),
        near_duplicates.near_duplicate_groups(none),
        language.identify_language(none, none),
    ):
        assert result.count() == 0


def test_targets_stop_at_the_limit_and_reshare_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # 450 words: a stops at 20 and the null source (weight 5) at 180; b and c share 250 by 2 to 1.
    assert got["a"] == 20 and got[None] == pytest.approx(180)
    assert got["b"] == pytest.approx(250 * 2 / 3) and got["c"] == pytest.approx(250 / 3)


def test_mix_meets_targets_and_repeats_itself(documents):
    docs = documents(*[(i, passage(0, 5 + i % 20), "abc"[i % 3]) for i in range(900)], (900, None, None), (901, "", "a"))
    first, second = (by_id(mixing.mix(docs, mixing.count_words()), "copies", "target", "source", "text") for _ in range(2))
    assert first == second and len(first) == 902
    for source in "abc":
        rows = [r for r in first.values() if r[2] == source]
        taken = sum(copies * len((text or "").split()) for copies, _, _, text in rows)
        assert abs(taken - rows[0][1]) <= 24 and max(r[0] for r in rows) <= 2


def test_decontamination_finds_every_shared_window(documents, spark):
    items = spark.createDataFrame(
        [(1, passage(0, 30)), (2, "Short, ITEM here"), (3, None), (4, "..."), (None, passage(50, 20))], "item_id long, text string"
    )
    docs = documents(
        (1, "intro " + passage(4, 13) + " end"),
        (2, "intro " + passage(4, 12) + " end"),
        (3, passage(900, 100) + " short item HERE!"),
        (4, None),
        (5, ""),
        (6, passage(0, 30)),
        (7, passage(0, 30)),
    )
    got = by_id(decontamination.contamination(docs, items), "n_words", "n_hit", "items", "contaminated")
    assert got[1] == (15, 13, ["1"], True)
    assert got[2] == (14, 0, [], False)
    assert got[3] == (103, 3, ["2"], False)
    assert got[4] == got[5] == (0, 0, [], False)
    assert got[6] == got[7] == (30, 30, ["1"], True)


def test_common_lines_go_and_others_stay(documents):
    docs = documents(*[(i, f" Footer\t\nown {i}\n\nown {i}") for i in range(9)], (9, "footer"), (10, None), (11, "nine\nfooters"))
    got = by_id(lines.drop_common_lines(docs), "kept_text", "n_lines", "n_dropped")
    assert got[0] == ("own 0\n\nown 0", 4, 1) and got[9] == ("", 1, 1)
    assert got[10] == ("", 1, 0) and got[11] == ("nine\nfooters", 2, 0)


def test_repeated_passages_match_brute_force(documents):
    rng = np.random.default_rng(1)
    pool = [passage(i * 100, 70) for i in range(6)]
    texts = [" ".join([passage(5000 + 90 * i, 30), pool[rng.integers(6)], pool[rng.integers(6)][:450], "tail"]) for i in range(40)]
    texts += [texts[3], None, "", passage(0, 49), passage(0, 50)]
    got = by_id(substrings.drop_repeated_passages(documents(*enumerate(texts))), "kept_text", "n_removed")
    seen = set()
    for i, text in enumerate(texts):
        words, own = (text or "").split(), set()
        keep = [True] * len(words)
        for j in range(len(words) - 49):
            own.add(window := tuple(words[j : j + 50]))
            if window in seen:
                keep[j : j + 50] = [False] * 50
        seen |= own
        assert got[i] == (" ".join(w for w, k in zip(words, keep) if k), keep.count(False))


def test_fingerprints_estimate_similarity(documents):
    texts = [passage(0, 400), passage(100, 400), passage(0, 400), "two words", None, ""]
    prints = documents(*enumerate(texts)).select("doc_id", fingerprints.fingerprint("text").alias("p"))
    pairs = prints.alias("x").join(prints.alias("y"), F.col("x.doc_id") != F.col("y.doc_id"))
    pairs = pairs.select(F.col("x.doc_id").alias("i"), F.col("y.doc_id").alias("j"), F.col("x.p").alias("p"), F.col("y.p").alias("q"))
    got = {(r.i, r.j): r.near for r in pairs.select("i", "j", fingerprints.likeness("p", "q").alias("near")).collect()}
    assert got[0, 2] == 1 and got[4, 5] == 1 and got[0, 4] == 0
    assert got[0, 1] == pytest.approx(296 / 496, abs=0.15) and got[0, 3] < 0.15


def test_secrets_keep_owned_tokens_and_leave_out_shared_ones(documents):
    # Invented keys.
    own, copied, shared = "Zk3vQ9xLm2Rt7Yb1Nc5W", "Hh1Ii2Jj3Kk4Ll5Mm6Nn", "Aa1Bb2Cc3Dd4Ee5Ff6Gg"
    docs = documents(
        (1, f"é password = hunter22 {own}", "a"), (2, f"see {shared}", "a"), (3, f"see {shared}", "b"),
        *[(10 + i, f"see {shared} in text {i}", f"owner{i}") for i in range(10)],
        *[(20 + i, f"see {copied}", f"owner{i}") for i in range(12)],  # one text, copied
        (40, f"{own} again", "b"),
        (4, "AKIA" + "Z" * 16 + " token: abc " + "0f" * 12, "a"), (5, None, None),
    )
    got = by_id(secrets.scan_secrets(docs), "secrets")
    spans = {i: [(s.kind, s.start, s.end) for s in r[0]] for i, r in got.items()}
    assert spans == {
        1: [("assign", 2, 21), ("token", 22, 42)], 2: [], 3: [], 4: [("access", 0, 20), ("hex", 32, 56)], 5: [],
        **{10 + i: [] for i in range(10)}, **{20 + i: [("token", 4, 24)] for i in range(12)}, 40: [("token", 0, 20)],
    }


def test_assigned_values_are_found_where_they_stand_bare(documents):
    # Invented keys. "sample77" is assigned too, but so many hold it that it is an example.
    docs = documents(
        (1, "password = hunter22.", "a"), (2, "so I typed hunter22. Then (hunter22)", "b"), (3, "hunter222 or xhunter22", "b"),
        (4, "token: changeme", "a"), (5, "changeme soon, abc123 too", "b"), (6, "secret=sample77", "a"),
        *[(10 + i, f"text {i} has sample77", f"owner{i}") for i in range(10)],
    )
    got = by_id(secrets.scan_secrets(docs), "secrets")
    spans = {i: [(s.kind, s.start, s.end, s.owners) for s in r[0]] for i, r in got.items() if r[0]}
    assert spans == {
        1: [("assign", 0, 20, 2)], 2: [("known", 11, 19, 2), ("known", 27, 35, 2)], 4: [("assign", 0, 15, 1)], 6: [("assign", 0, 15, 11)],
    }


def test_document_scan_counts_base_spans_and_lists_all(documents, tmp_path, spark):
    # Invented keys.
    texts = ["é token = abc123def and " + "0f" * 12, "saw abc123def", None, ""]
    documents(*enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(secrets.scan_documents(spark, str(tmp_path)), "n_assign", "n_access", "n_hex", "base_sha256", "spans", "most_owners")
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    base = "assign:2:19,hex:24:48"
    assert got == {0: (1, 0, 1, digest(base), base, 1), 1: (0, 0, 0, digest(""), "known:4:13", 1), 2: (0, 0, 0, digest(""), "", 0), 3: (0, 0, 0, digest(""), "", 0)}


def test_terms_count_beside_digits_and_chance_words_are_no_terms(documents):
    # "grumble" stands in for abuse.
    lexicon = toxicity.FuzzyLexicon({"grumble": 2.0})
    assert toxicity.text_features("grumble_1 x", lexicon, {})[0] == 2.0
    # Each "few" word is in five texts, toxic ones by chance: too little among so many words.
    draw = random.Random(1)
    stem = lambda i: "few" + "".join(chr(97 + int(d)) for d in f"{i:04}")
    texts = [[f"own{chr(97 + i % 26)}{chr(97 + i // 26)}"] + ["grumble"] * (i % 2) for i in range(200)]
    for i in range(3000):
        for at in draw.sample(range(200), 5):
            texts[at].append(stem(i))
    labelled = documents(*[(i, " ".join(t)) for i, t in enumerate(texts)]).select("text", (F.col("doc_id") % 2).alias("toxic"))
    assert set(toxicity.learn_lexicon(labelled)) == {"grumble"}


def test_misspelled_terms_are_found():
    lexicon = toxicity.FuzzyLexicon({"grumble": 2.0, "snark": 1.0})
    assert [lexicon.find(w) for w in ("grumble", "grmble", "grumblee", "gxumble", "snrak", "snar", "grum")] == [
        "grumble", "grumble", "grumble", "grumble", None, "snark", None,
    ]


def test_toxicity_learns_from_labels(documents):
    # "grumble" stands in for abuse.
    rows = [(i, passage(i, 30) + (" you GRUMBLE" if i % 2 else "")) for i in range(60)]
    labelled = documents(*rows).select("text", (F.col("doc_id") % 2).alias("toxic"))
    docs = documents((1, "plain words"), (2, "what a grumbel and grumbl"), (3, None), (4, ""), (5, "grumble"))
    got = {i: s for i, (s,) in by_id(toxicity.score_toxicity(docs, labelled), "score").items()}
    assert got[5] > 0.5 and got[2] > 0.5 and max(got[1], got[3], got[4]) < 0.5


def test_copies_of_a_toxic_text_do_not_crowd_out_terms(documents):
    # "grumble" stands in for abuse; "rare..." are the words of one text that was copied often.
    letters = [a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    copied = " ".join(f"rare{x}" for x in letters)
    rows = [(i, f"text{letters[i]} plain" + (" grumble" if i % 2 else "")) for i in range(60)] + [(2 * i + 101, copied) for i in range(40)]
    labelled = documents(*rows).select("text", (F.col("doc_id") % 2).alias("toxic"))
    assert set(toxicity.learn_lexicon(labelled)) == {"grumble"}
    # In different texts the same words are terms, all of them.
    varied = [(2 * i + 101, f"{copied} {letters[i]}") for i in range(40)]
    labelled = documents(*rows[:60], *varied).select("text", (F.col("doc_id") % 2).alias("toxic"))
    assert set(toxicity.learn_lexicon(labelled)) == {"grumble", *copied.split()}


def test_near_duplicates_match_brute_force(documents):
    rng = np.random.default_rng(4)
    base = passage(0, 120).split()
    texts = []
    for i in range(60):
        words = list(base)
        for j in rng.integers(0, 120, i % 12):
            words[j] = f"edit{i}"
        texts.append(" ".join(words))
    # Two texts that are like each other, but not enough like the one all were edited from.
    apart = [f"apart{j}" if j % 8 == 0 else word for j, word in enumerate(base)]
    texts += [" ".join(apart), " ".join([*apart[:-1], "end"])]
    texts += [texts[0].upper(), None, "", "one", "One", passage(900, 40)]
    got = by_id(near_duplicates.near_duplicate_groups(documents(*enumerate(texts)), shingle=2), "component_id", "kept", "n_shingles")
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert got == {i: (r, r == i, len(sets[i])) for i, r in enumerate(root)}


def test_one_row_of_each_near_duplicate_group_stays(documents, spark):
    one, two, three, four = (passage(i, 60) for i in (0, 100, 200, 300))
    docs = documents(
        (1, one), (2, f"{one} end"), (2, two),  # an ID with two texts, one of them a near copy
        (3, three), (3, three), (None, three), (None, f"{three} end"),
        (None, four), (None, four), (4, ""), (4, ""), (5, ""), (6, None), (6, None),
    )
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr)
    assert got == sorted([(1, one), (2, two), (3, three), (None, four), (4, ""), (5, ""), (6, None)], key=repr)


def test_language_on_held_out_texts(documents):
    rng = np.random.default_rng(2)
    speak = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(60))
    parts = {"aa": ["ka", "to", "mi", "ne"], "bb": ["schr", "ung", "keit", "ö"]}
    rows = [(i, speak(parts["ab"[i % 2] * 2])) for i in range(120)]
    docs = documents(*rows, (120, None), (121, "12 34 !"), (122, "")).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    got = by_id(language.identify_language(docs, docs.where("doc_id < 80")), "lang_pred")
    right = sum(got[i][0] == ("aa", "bb")[i % 2] for i in range(80, 120))
    assert right >= 38 and {got[i][0] for i in (120, 121, 122)} == {"und"}
    assert not re.search(r"[^\W\d_]", "12 34 !")


def test_every_labelled_language_is_learned(documents, monkeypatch):
    learned, train = [], language.train
    monkeypatch.setattr(language, "train", lambda rows: learned.append(rows["lang"].value_counts().to_dict()) or train(rows))
    monkeypatch.setattr(language, "LEARN_ROWS", 40)
    rare = F.when(F.col("doc_id") < 2, "cc").when(F.col("doc_id") < 300, "bb").otherwise("aa")
    docs = documents(*[(i, passage(i, 5)) for i in range(1000)]).withColumn("lang", rare)
    language.identify_language(docs, docs)
    assert learned == [{"aa": 19, "bb": 19, "cc": 2}]


def test_mixing_stage_keeps_columns_of_any_name(spark, documents):
    rows = documents(*[(i, passage(i, 120), f"s{i % 3}") for i in range(30)], (99, None), (98, ""))
    named = rows.withColumns({c: F.lit(f"own {c}") for c in ("target", "copy", "copies", "source_size", "size", "row")})
    mixed = corpus_pipeline.mix_sources(spark, named, "")
    assert mixed.columns == named.columns
    assert {tuple(r) for r in mixed.select("target", "copy", "copies", "source_size", "size", "row").collect()} == {
        tuple(f"own {c}" for c in ("target", "copy", "copies", "source_size", "size", "row"))
    }


def test_secret_scan_keeps_texts_and_columns(documents):
    rows = documents((1, "token = abcdef123"), (2, None)).withColumn("spans", F.lit("own"))
    found = {r.doc_id: r for r in secrets.scan_secrets(rows).collect()}
    assert found[1].text == "token = abcdef123" and found[1].spans == "own" and [s.kind for s in found[1].secrets] == ["assign"]
    assert found[2].text is None and found[2].secrets == []


def test_edited_copies_meet_beyond_their_hub(spark):
    # Made-up copies of one text, each edited on its own, and copies of copies; compared with all pairs.
    draw = random.Random(5)
    base = [f"w{draw.randrange(3000)}" for _ in range(90)]
    texts = []
    for i in range(220):
        words = list(draw.choice(texts).split() if texts and i % 4 == 0 else base)
        for _ in range(draw.randint(0, 9)):
            at, kind = draw.randrange(len(words)), draw.random()
            words[at : at + (kind < 0.8)] = [] if 0.6 < kind < 0.8 else [f"w{draw.randrange(3000)}"]
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = near_duplicates.near_duplicate_groups(docs, shingle=2).select("doc_id", "component_id").collect()
    assert dict(map(tuple, got)) == dict(enumerate(root))
    assert 10 < len(set(root)) < 200
