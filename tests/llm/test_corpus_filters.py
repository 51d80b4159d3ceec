"""Filters between raw documents and training sequences: unknown languages and near-duplicate rows."""

from __future__ import annotations

import pyarrow as pa
from tokenizers import Tokenizer

from shopsight.llm.language_id import identify_language, train_language_model
from shopsight.llm.simhash import one_per_component
from shopsight.llm.tokens import tokenizer_path, word_store

# Made-up sentences for the test.
ENGLISH = [f"the {a} of the house was {b} when they came back from the old town" for a in ("door", "roof", "garden") for b in ("open", "wet", "quiet")]
SPANISH = [f"la {a} de la casa estaba {b} cuando ellos volvieron del pueblo viejo" for a in ("puerta", "ventana", "sala") for b in ("abierta", "mojada", "fría")]
OTHERS = [
    "talon ovi oli auki kun he palasivat vanhasta kaupungista myöhään illalla yhdessä",
    "drzwi domu były otwarte, gdy wrócili ze starego miasta późnym wieczorem",
    "当他们从老城回来的时候房子的门是开着的",
]


def test_texts_in_unlabelled_languages_are_unfamiliar(spark):
    rows = [(i, t, lang) for lang, texts in (("en", ENGLISH), ("es", SPANISH)) for i, t in enumerate(texts)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    own = ["the garden was quiet", "la ventana de la casa", "open door", *ENGLISH, *SPANISH]
    texts = spark.createDataFrame([(t, True) for t in own] + [(t, False) for t in [*OTHERS, "", None, "123"]], "text string, known boolean")
    found = texts.select("text", "known", identify_language(model).alias("found")).collect()
    assert [r.text for r in found if r.found.familiar != r.known] == []


def test_exactly_one_row_of_each_component_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [
        (1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "c"),  # one component with repeated rows
        (3, "quite another text about ships and harbours in the north", "d"), (3, text, "e"),  # one id, two texts
        (None, "only rows without an id hold these few words here", "f"), (None, "only rows without an id hold these few words here", "f"),
        (7, None, "g"), (8, "", "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, root string")
    kept = one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.root for r in kept.collect()) == ["a", "d", "f", "g"]
    assert one_per_component(docs.limit(0)).count() == 0


def test_unlike_words_with_equal_hashes_keep_their_own_ids():
    # The Thue-Morse word and its complement have equal polynomial hashes modulo 2**64.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    store = word_store(tokenizer_path("word_bpe_49k.json"))
    for texts in ([words[0]], [words[1]], [f"{words[0]} and {words[1]}", "", words[1]]):
        ids, at = store.text_ids(pa.array(texts))
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want
