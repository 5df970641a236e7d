import random

from courtline.llm import spelling

WORDS = "word string, n long"


def edits(word, alphabet):
    for k in range(len(word) + 1):
        yield word[:k] + word[k + 1:]
        for letter in alphabet:
            yield word[:k] + letter + word[k:]
            yield word[:k] + letter + word[k + 1:]


def brute_force(words, min_ratio=2):
    alphabet, out = {c for w in words for c in w}, {}
    for word, n in words.items():
        near = {e for e in edits(word, alphabet) if e in words and e != word}
        form = min(near, key=lambda w: (-words[w], w), default=None)
        out[word] = (form if form and words[form] >= min_ratio * n else None, n, len(near))
    def root(word):
        return root(out[word][0]) if out[word][0] else word
    return {(w, f, root(w), n, near, words[f] if f else None) for w, (f, n, near) in out.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(11)
    words = {"".join(rng.choices("abcé", k=rng.choice([1, 2, 5, 6, 7, 8]))): rng.choice([3, 4, 7, 20, 90, 400]) for _ in range(1500)}
    words |= {"x" * k: 3 * k for k in range(5, 40)} | {"straße" + "lang" * 60 + end: 5 for end in ("", "e", "n", "en")}
    got = [tuple(r) for r in spelling.spelling_variants(spark.createDataFrame([*words.items()], WORDS)).collect()]
    assert len(got) == len(words)
    assert set(got) == brute_force(words)


def test_words_without_neighbours_and_no_words(spark):
    got = spelling.spelling_variants(spark.createDataFrame([("alone", 3), ("ÿÀÿÀÿ", 9)], WORDS)).collect()
    assert {tuple(r) for r in got} == {("alone", None, "alone", 3, 0, None), ("ÿÀÿÀÿ", None, "ÿÀÿÀÿ", 9, 0, None)}
    assert spelling.spelling_variants(spark.createDataFrame([], WORDS)).count() == 0


def test_word_counts(spark):
    texts = [None, "", "Hello, HELLO heLLo2 ÉCOLE École école", "école " * 5000, "hell hell hell", "École"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("hello", 3), ("école", 5001), ("École", 3)}
