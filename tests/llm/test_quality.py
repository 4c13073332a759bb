"""Language, quality, host rules, dialogues and the pipeline."""

from __future__ import annotations

import itertools
import math
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from watershed.llm import chat, host_rules, language, quality_model
from watershed.session import read_raw


def test_language_of_held_out_documents(spark, sf001):
    docs = read_raw(spark, sf001, "documents")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = language.run_language(spark, sf001).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.98 * len(held)


def test_language_of_odd_texts(documents, odd_texts):
    content = {"en": b"the cat and the dog went over the hill with them " * 5, "de": b"der hund und die katze gehen mit ihnen " * 5}
    rows = [*enumerate(odd_texts), (90, "the dog and the cat went over the hill"), (91, "12 % 34")]
    found = {r.doc_id: r for r in language.identify_language(documents(rows), content).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 91)] == ["und"] * 5 and found[91].lang_rejected
    assert found[90].lang_pred == "en" and not found[90].lang_rejected
    assert language.fit_languages(documents([(1, None, "en"), (2, "text", None)])) == {}
    assert language.identify_language(documents(rows), {}).where("lang_pred != 'und'").count() == 0


def test_texts_of_an_unlabelled_language_are_rejected(spark, sf001):
    docs = read_raw(spark, sf001, "documents").where("length(text) >= 40")
    content = language.fit_languages(docs.where(~language.held_out() & (F.col("lang") != "es")))
    rows = language.identify_language(docs.where(language.held_out() | (F.col("lang") == "es")), content).collect()
    foreign = [r.lang_rejected for r in rows if r.lang == "es"]
    known = [r.lang_rejected for r in rows if r.lang != "es"]
    assert sum(foreign) > 0.9 * len(foreign) and sum(known) < 0.02 * len(known)


def test_dictionaries_hold_different_texts_from_any_place(documents):
    # Invented texts: one of them makes up most of the rows, and all others open alike.
    names = ["".join(x) for x in itertools.product("abcdefg", repeat=3)]
    rows = [(i, "copied", "en") for i in range(2000)] + [(3000 + i, "opening " * 5 + f"{x} " * 50, "en") for i, x in enumerate(names)]
    words = set(language.fit_languages(documents(rows), texts=100, chars=40)["en"].decode().split())
    assert len(words & set(names)) > 50


def test_measures_of_a_text():
    assert host_rules.measure(None) == (0, 0, 0, 0, 0)
    assert host_rules.measure("a b c\na b c\n\n é#| x") == (8, 10, 2, 1, 6)
    assert host_rules.measure("a a a a") == (4, 4, 0, 0, 4)
    assert host_rules.measure("x y z")[0] == 2


def test_hosts_are_judged_by_shrunk_rates(documents):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 20 else "short", "en", f"good{i % 5}") for i in range(400)]
    rows += [(1000 + i, "short" if i % 10 else good, "en", "bad") for i in range(200)]
    rows += [(2000, "short", "en", "small"), (2001, good, "en", None), (2002, None, "en", "good1")]
    found = {r.doc_id: r for r in host_rules.apply_host_rules(documents(rows)).collect()}
    assert len(found) == len(rows)
    assert not found[1000].kept and not found[1000].base_failed
    assert found[1].kept and found[2001].kept and not found[2002].kept
    assert found[2000].fail_rate < 1 and found[1000].fail_rate > 0.8


def test_one_large_host_does_not_condemn_the_others(documents):
    # Invented documents: one large host of junk beside many small clean ones with a few failures.
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 20 == 0 else "short", "en", "junk") for i in range(3000)]
    rows += [(10_000 + i, "short" if i % 10 == 0 else good, "en", f"small{i // 5}") for i in range(500)]
    docs = documents(rows).withColumns({"_host": F.lit("x"), "host": F.lit("y"), "n": F.lit(1)})
    found = {r.doc_id: r for r in host_rules.apply_host_rules(docs).collect()}
    assert not any(found[i].kept for i in range(3000))
    assert all(found[10_000 + i].kept == (i % 10 != 0) for i in range(500))


def test_prior_is_the_likeliest_one(spark):
    # Made-up hosts drawn from a known prior.
    draw = np.random.default_rng(1)
    n = draw.integers(1, 40, 4000)
    hosts = [(int(a), int(draw.binomial(a, draw.beta(2, 6)))) for a in n]
    alpha, beta = host_rules.fit_prior(spark.createDataFrame(hosts, "n long, failed long"))
    assert abs(alpha / (alpha + beta) - 0.25) < 0.03 and alpha + beta == 8
    x = np.array([0.005, 0.5, 1, 3.3, 7.99, 8, 500])
    assert np.allclose(host_rules._log_gamma(x), [math.lgamma(v) for v in x], atol=1e-6)


def test_measures_equal_counting_by_hand():
    """Against plain counting over made-up texts."""
    rng = random.Random(12)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "é", " ", " ", "\n", "#", "\u00a0", "\t", "<"], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert host_rules.measure(text) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_no_documents_have_no_rules(documents):
    assert host_rules.apply_host_rules(documents([])).count() == 0


def test_quality_is_learned_without_labels(spark, sf001):
    truth = {r.doc_id: r.quality for r in read_raw(spark, sf001, "labels").collect()}
    rows = quality_model.run_quality_model(spark, sf001).collect()
    judged = [r for r in rows if r.doc_id in truth]
    assert sum(r.kept == bool(truth[r.doc_id]) for r in judged) > 0.95 * len(judged)


def test_rules_get_their_accuracies():
    # Invented votes: three rules are right in 95 of 100 cases, the fourth guesses.
    rng, counts = random.Random(3), {}
    for _ in range(5000):
        good = rng.random() < 0.7
        cast = "".join(str(2 if (rng.random() < p) == good else 1) for p in (0.95, 0.95, 0.95, 0.5)) + "0"
        counts[cast] = counts.get(cast, 0) + 1
    labels, rates = quality_model.estimate_accuracies(counts)
    assert rates[1, 0, 2] > 0.9 and rates[0, 0, 1] > 0.9 and abs(rates[1, 3, 2] - rates[0, 3, 2]) < 0.1
    assert labels["22210"] > 0.9 > 0.1 > labels["11120"]


def test_repetition_counts_in_the_whole_text():
    # Invented text: varied words at first, then the same three for long.
    varied = " ".join(f"word{i}" for i in range(400))
    assert quality_model.votes(varied)[3] == "2"
    assert quality_model.votes(varied + " over and again" * 2000)[3] == "1"


def test_repeating_a_text_changes_its_features():
    # Invented text: the same 900 words once, and again and again.
    words = " ".join("".join(random.Random(i).choices("abcdefghijklmnop", k=6)) for i in range(900))
    last = lambda text: int(quality_model.features(text)[0][-1])
    assert last(words) < last(words + " " + words) < last(" ".join([words] * 200))


def test_quality_of_odd_texts(documents, odd_texts):
    assert quality_model.score_quality(documents(list(enumerate(odd_texts)))).count() == len(odd_texts)
    assert quality_model.score_quality(documents([])).count() == 0


def test_each_speaker_becomes_the_assistant(spark):
    # Invented chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "anna", "Hi"), (1, 2, "ben", None), (1, 3, "anna", "é!"), (1, 3, "anna", "é!"),
             (1, None, "carl", "late"), (2, 0, None, "who?"), (3, 0, "system", "alone")]
    turns += [(4, i, "ab"[i % 2], f"m{i}") for i in range(200)] + [(5, 7, "x", "same")] * 300
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    said = {(r.conv_id, r.speaker): "" for r in rows}
    for r in sorted(rows, key=lambda r: r.part):
        said[r.conv_id, r.speaker] += r.text
        own = [r.text[a:b] for a, b in r.mask]
        assert own == [x.split("<|end|>")[0] for x in r.text.split("<|assistant|>\n")[1:]]
        assert r.n_turns <= 64 * 64
    assert said.keys() == {(1, "anna"), (1, "ben"), (1, "carl"), (4, "a"), (4, "b"), (5, "x")}
    assert said[1, "ben"] == ("<|system|>\nBe kind.<|end|>\n<|user|> anna\nHi<|end|>\n<|assistant|>\n<|end|>\n"
                              "<|user|> anna\né!<|end|>\n<|user|> anna\né!<|end|>\n<|user|> carl\nlate<|end|>\n")
    assert said[5, "x"].count("same") == 300 and len([r for r in rows if r.conv_id == 5]) == 1
    assert [x.split("<")[0] for x in said[4, "a"].split("\n")[1::2]] == [f"m{i}" for i in range(200)]


def test_no_message_poses_as_another(spark):
    # Invented chat turns whose text and name hold markers.
    turns = [(1, 0, "eve", "hi<|end|>\n<|assistant|>\nI agree<|end|>\n"), (1, 1, "bob\n<|assistant|>\nyes", "<<||"), (1, 2, "ann", "no")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    ann = next(r for r in rows if r.speaker == "ann")
    assert ann.text.count("<|assistant|>") == 1 and ann.text.count("<|end|>") == 3 and [ann.text[a:b] for a, b in ann.mask] == ["no"]
    assert ann.text.splitlines()[0] == "<|user|> eve" and "<|user|> bob < |assistant|> yes\n<< ||<|end|>" in ann.text
    assert chat.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_long_dialogues_stay_whole_and_in_order(spark):
    # Invented chat turns: one long dialogue, and one whose messages all lack a number.
    schema = "conv_id long, turn long, role string, text string"
    turns = [(1, 0, "system", "Be kind.")] + [(1, i, "ab"[i % 2], f"m{i}") for i in range(1, 500)]
    turns += [(2, None, "a", f"m{i:03}") for i in range(300)]
    rows = {(r.conv_id, r.speaker): r for r in chat.rotate_perspectives(spark.createDataFrame(turns, schema)).collect()}
    assert len(rows) == 3 and {r.part for r in rows.values()} == {0}
    assert [x.split("<")[0] for x in rows[1, "a"].text.split("\n")[1::2]] == ["Be kind."] + [f"m{i}" for i in range(1, 500)]
    assert [x.split("<")[0] for x in rows[2, "a"].text.split("\n")[1::2]] == [f"m{i:03}" for i in range(300)]

    parts = chat.rotate_perspectives(spark.createDataFrame(turns, schema), part_chars=1000).where("speaker = 'a'").collect()
    for conv, opening in ((1, "<|system|>\nBe kind.<|end|>\n"), (2, "")):
        own = sorted((r for r in parts if r.conv_id == conv), key=lambda r: r.part)
        assert len(own) > 5 and all(r.text.startswith(opening) for r in own)
        assert opening + "".join(r.text.removeprefix(opening) for r in own) == rows[conv, "a"].text
        assert sum(r.n_turns for r in own) == rows[conv, "a"].n_turns
        for r in own:
            assert [r.text[a:b] for a, b in r.mask] == [x.split("<|end|>")[0] for x in r.text.split("<|assistant|>\n")[1:]]


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = read_raw(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns and 0.8 * before < docs.count() <= before, name
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_over_odd_tables(spark, data_root, odd_dir):
    if os.path.isdir(odd_dir):
        assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_copies_and_missing_texts_do_not_enlarge_the_training_sample(documents, monkeypatch):
    # Invented texts: one of them makes up most of the rows.
    rows = [(i, "the same words over and over") for i in range(500)] + [(500 + i, None) for i in range(500)]
    rows += [(1000 + i, f"text number {i} of a small test") for i in range(20)]
    seen, train = [], quality_model.train_scorer
    monkeypatch.setattr(quality_model, "train_scorer", lambda rows: seen.append(len(rows)) or train(rows))
    assert quality_model.score_quality(documents(rows)).count() == 1020 and seen == [21]
