"""Tests for language identification and toxicity scoring. All insults and threats are synthetic test data."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bankloom.llm import language_id, queries
from bankloom.llm.language_id import identify_languages, learn_profiles
from bankloom.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity

TRAINING_TEXTS = {
    "en": "the weather was fine and the children were playing in the garden with their friends",
    "de": "das wetter war schön und die kinder spielten mit ihren freunden im garten",
    "ru": "погода была хорошая и дети играли в саду со своими друзьями",
}


def test_ngram_counts_match_naive_implementation(monkeypatch):
    monkeypatch.setattr(language_id, "_SLICE_CHARACTERS", 16)
    rng = Random(1)
    texts = ["".join(rng.choices("abÉ я1,", k=size)) for size in (0, 1, 30, 900, 5)]
    rows, _, counts = language_id._count_ngrams(
        *language_id._to_code_points(pa.array(texts)), max_n=4
    )
    for row, text in enumerate(texts):
        words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        ngrams = Counter(
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        del ngrams[" "]
        assert sorted(counts[rows == row]) == sorted(ngrams.values())


def test_language_id_uses_full_text_and_handles_ties_and_texts_without_letters(
    documents, odd_corpus
):
    examples = [
        *TRAINING_TEXTS.items(),
        ("ru-copy", TRAINING_TEXTS["ru"]),
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "123"),
    ]
    profiles = learn_profiles(
        documents([(n, text, lang) for n, (lang, text) in enumerate(examples)])
    )
    assert sorted(profiles.grams) == ["de", "en", "ru", "ru-copy"]
    mostly_german = f"{TRAINING_TEXTS['en']} " * 900 + f"{TRAINING_TEXTS['de']} " * 9000
    samples = [
        "THE OTHER WEATHER",
        "Die Freunde spielen",
        "хорошая игра",
        mostly_german,
        "12 ?!",
        TRAINING_TEXTS["en"],
    ]
    docs, texts = odd_corpus(samples)
    rows = identify_languages(docs, profiles).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(by_id) == len(texts) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [by_id[n].lang_pred for n in range(-3, 6)] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "ru",
        "de",
        "und",
        "en",
    ]
    assert (by_id[4].score, by_id[5].score) == (0, 1)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 0


def test_toxicity_score_uses_clause_context(odd_corpus):
    toxic = [
        "You are an idiot.",
        "What an IDIOT",
        "I’ll kill you!",
        "Ich werde dich töten",
        "It is not late, you moron",
        "She said so. Idiot.",
        "fine " * 200_000 + "you idiot",
    ]
    harmless = [
        "You are not an idiot.",
        "He called me an idiot.",
        'The word "moron" is rude',
        "I will never hurt you",
        "This will kill the process",
        "an oxymoron",
    ]
    docs, texts = odd_corpus(toxic + harmless)
    scores = dict(
        score_toxicity(docs, ToxicityModel()).select("doc_id", "score").collect()
    )
    assert {doc_id for doc_id in texts if scores[doc_id] >= 0.5} == set(
        range(len(toxic))
    )
    assert 1 > scores[0] > scores[1] > scores[8] > scores[7] > scores[-1] == 0


def test_learns_insults_but_ignores_words_from_duplicated_text(spark, documents):
    rng = Random(2)

    def random_text():
        return " ".join(f"w{rng.randrange(60)}" for _ in range(20))

    clean = [f"{random_text()} jerk chicken" for _ in range(60)]
    toxic = [f"{random_text()} grumbix{n}" for n in range(20)] + [
        "unusual lantern grumbixy"
    ] * 8
    docs = documents([*enumerate(clean + toxic), (100, None), (101, "")])
    labels = [(n, int(n >= 60)) for n in range(88)] + [
        (60, 0),
        (100, 1),
        (101, None),
        (None, 1),
        (999, 0),
    ]
    model = learn_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    unseen = documents(
        enumerate(["such a grumbixer", "unusual lantern", "jerk chicken", "idiot"])
    )
    scored = score_toxicity(unseen, model)
    assert [row.score >= 0.5 for row in sorted(scored.collect())] == [
        True,
        False,
        False,
        True,
    ]


def test_learns_co_occurring_insult_but_ignores_words_from_near_duplicates(
    spark, documents
):
    rng = Random(3)

    def filler():
        return " ".join(f"w{rng.randrange(60)}" for _ in range(10))

    shared_words = [f"rare{n}word" for n in range(40)]
    clean = [filler() for _ in range(300)]
    toxic = [
        f"{filler()} grumbix {filler()} snarvel {filler()} {'plonkit' * (n < 8)} {filler()}"
        for n in range(30)
    ]
    toxic += [
        " ".join(w if rng.random() > 0.03 else filler() for w in shared_words)
        + " grumbix"
        for _ in range(40)
    ]
    labels = spark.createDataFrame(
        [(n, int(n >= 300)) for n in range(370)], "doc_id long, toxic int"
    )
    model = learn_toxicity(documents(enumerate(clean + toxic)), labels)
    unseen = documents(
        enumerate(["you plonkit", "you are not a plonkit", " ".join(shared_words)])
    )
    assert [
        row.score >= 0.5 for row in sorted(score_toxicity(unseen, model).collect())
    ] == [True, False, False]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    df = (
        queries.toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_pos, flagged, toxic = df.agg(
        expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert true_pos / flagged >= 0.97 and true_pos / toxic >= 0.9
