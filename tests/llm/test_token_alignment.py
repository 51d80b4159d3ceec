"""Token alignment against both tokenizers run on whole texts, with every link counted one by one."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopsight.llm.bpe import byte_letters
from shopsight.llm.token_alignment import alignment_statistics
from shopsight.llm.tokens import tokenizer_path

TEXTS = [
    None, "", " ", "  ", "\n", "plain words, and some more words.", "  two  blanks \n\n and\t tabs \n x", "naïve Überraschung ñandú",
    "<|endoftext|> stays text <s> </s> <unk>", "a \u2581 mark", "\u2581", "日本語 テキスト　全角", "emoji 😀😀 ok", "\u00a0 x\u2009 y\u3000 z \x1c w \x85 v",
    "def f(x):\n    return x ** 2  # 12345 6789\r\n", "plain words, and some more words.", "words " * 500, "=" * 999 + " " * 77 + "end",
    "it's we'll I'd 'S don't", "\x00 nul", "ﬁ ligature ① ½", "ПРИВЕТ мир как дела", "x" * 5000,
]


def by_links(texts):
    """The statistics of each text, from whole encodings and plain loops."""
    path = tokenizer_path("byte_bpe_50k.json")
    a_model = Tokenizer.from_file(path)
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    with open(path, encoding="utf-8") as f:
        names = {i: t for t, i in json.load(f)["model"]["vocab"].items()}
    letters = byte_letters()

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("\u2581", " ").encode()

    groups_of = []
    for text in texts:
        groups, whole = [], (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in names[i])) for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, b_bytes(i)) for i in b_model.encode(text or "")]
        if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
            ends = []
            for side in (a, b):
                at, here = 0, []
                for _, x in side:
                    at += len(x)
                    here.append(at)
                ends.append(here)
            last = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                groups.append(tuple([i for (i, _), e in zip(s, es) if last < e <= end] for s, es in zip((a, b), ends)))
                last = end
        groups_of.append(groups)
    links = [[(x, y) for ga, gb in groups for x in ga for y in gb] for groups in groups_of]
    count = Counter(pair for of_text in links for pair in set(of_text))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for groups, of_text in zip(groups_of, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(of_text),
            sum(count[p] == highest[p[0]] for p in of_text), sum(count[p] for p in of_text),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


def test_alignment_by_links(spark):
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int")
    found = {r.doc_id: tuple(r)[1:] for r in alignment_statistics(docs, *paths).collect()}
    assert len(found) == len(TEXTS)
    for i, expected in enumerate(by_links(TEXTS)):
        assert found[i] == expected, TEXTS[i][:50] if TEXTS[i] else TEXTS[i]
    assert alignment_statistics(docs.limit(0), *paths).count() == 0
