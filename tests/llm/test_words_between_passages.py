"""Words between two repeated passages stay, and an id with two texts is no obstacle."""

from __future__ import annotations

from shopsight.llm.paragraphs import repeated_passages, without_passages


def _words(name: str, n: int) -> str:
    """Made-up words, each of them only once."""
    return " ".join(f"{name}{i}" for i in range(n))


def test_unique_words_between_copies_stay(spark):
    first, second, between = _words("left", 60), _words("right", 60), "only here stand these six words"
    texts = [(1, f"{_words('a', 90)} {first} {second} {_words('b', 90)}"),
             (2, f"{_words('c', 90)} {first} {between} {second} {_words('d', 90)}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in without_passages(docs, repeated_passages(docs)).collect()}
    assert left == {1: texts[0][1].split(), 2: f"{_words('c', 90)} {between} {_words('d', 90)}".split()}


def test_one_id_with_two_texts(spark):
    passage = _words("word", 80)
    texts = [(1, passage), (2, "short text"), (2, f"{_words('e', 90)} {passage} {_words('f', 90)}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = sorted(r.text.split() for r in without_passages(docs, repeated_passages(docs)).collect())
    assert left == sorted([passage.split(), ["short", "text"], f"{_words('e', 90)} {_words('f', 90)}".split()])
