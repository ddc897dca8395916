import pytest

from cohortscope.llm.language import held_out, identify_language, learn_languages

# Invented languages: syllables that only one of them uses, so labels are certain.
SYLLABLES = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ü"], "cc": ["tion", "the", "ing", "ed"]}


@pytest.fixture(scope="module")
def labelled(spark):
    import random

    rng = random.Random(3)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
    rows = [(i, " ".join(word(lang) for _ in range(rng.randint(5, 80))), lang) for i, lang in enumerate(list(SYLLABLES) * 200)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(labelled):
    model = learn_languages(labelled.where(~held_out()))
    found = identify_language(labelled.where(held_out()), model, ["doc_id", "lang"]).collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) >= 0.99 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, labelled):
    model = learn_languages(labelled)
    odd = [(1, None), (2, ""), (3, "12 %% 3"), (4, "tion the ing " * 50_000), (None, "schung erung"), (4, "bami")]
    rows = identify_language(spark.createDataFrame(odd, "score long, text string"), model, []).collect()
    assert [(r.lang_pred, r.rejected) for r in rows[:3]] == [("und", True)] * 3
    assert [r.lang_pred for r in rows[3:]] == ["cc", "bb", "aa"]


def test_learning_without_labels_and_with_one(spark, labelled):
    none = learn_languages(labelled.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert none.predict("tion the")[0] == "und"
    one = learn_languages(labelled.where("lang = 'aa'"))
    assert one.predict("bami lotu")[::3] == ("aa", False)
    assert identify_language(labelled.limit(0), one, ["doc_id"]).count() == 0


def test_random_letters_are_rejected_and_short_texts_stay(labelled):
    import random

    rng, model = random.Random(5), learn_languages(labelled.where(~held_out()))
    noise = [" ".join("".join(rng.choices("fjkpqvwxyz", k=6)) for _ in range(60)) for _ in range(50)]  # made up
    assert sum(model.predict(t)[3] for t in noise) >= 45
    short = [" ".join(r.text.split()[:5]) for r in labelled.where(held_out()).collect()]
    assert sum(model.predict(t)[3] for t in short) <= 0.01 * len(short)
