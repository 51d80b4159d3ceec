"""What the corpus pipeline's stages keep and write."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shopsight.llm.tokens import tokenizer_path


def test_sequences_hold_the_token_ids(spark):
    # Made-up texts.
    texts = {1: "A short text.", 2: "many words " * 3000}
    pieces = corpus_pipeline.packed(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "")
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = pieces.orderBy("doc_id", "start").collect()
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(r.ids for r in rows if r.doc_id == doc_id), "<u4")
        assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, 1]
