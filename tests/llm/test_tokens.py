"""SentencePiece encoding and token alignment against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from custodia.llm import alignment, sentence_pieces
from custodia.llm.byte_bpe import read_ranks

SCHEMA = "doc_id long, text string, id string, groups string"
# Made-up texts: nothing, white space of all kinds, space marks, control characters and long runs.
ODD_TEXTS = [None, "", " ", "  \n ", "▁", "a▁b", "a\t  b", "!\x1c \x85c", "\x00x", "<s><0x0A></s><|endoftext|>",
             "it's é́ 漢字😀", "a " * 3000, "x" * 5000, "word.\nNext word,  then\n\n  more ", "same text", "same text"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def random_texts(n: int) -> list[str]:
    rng = random.Random(7)
    signs = "abeTh  \n\t▁.,0é漢😀<>\x1c\x85"
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(n)]


def frame(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, text, "other", "other") for i, text in enumerate(texts)], SCHEMA)


def test_agenda_gives_the_ids_of_the_library(model):
    codec = sentence_pieces.Codec(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = random_texts(5000) + [t for t in ODD_TEXTS if t]
    encoded = codec.encode(texts)
    assert [ids for ids, _ in encoded] == library.encode(texts)
    assert not any(corrected for _, corrected in encoded)
    for text in texts[:500]:
        # The heap for long segments must agree with the list for short ones.
        normal = library.normalize(text)
        assert codec._merge_long(normal) == codec._merge_word(normal)


def test_forgetting_segments_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KNOWN_SEGMENTS", 5)
    codec, library = sentence_pieces.Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in random_texts(200):
        assert codec.encode([text])[0][0] == library.encode(text)


def test_piece_digests_and_round_trip(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = frame(spark, ODD_TEXTS)
    rows = {r.doc_id: r for r in sentence_pieces.round_trip(docs, model).collect()}
    texts = {r.doc_id: r.text for r in sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
        assert texts[i] == library.decode(ids)
    assert sentence_pieces.round_trip(docs.limit(0), model).count() == 0


def plain_groups(text: str | None, first: Tokenizer, second, model_bytes: list[bytes], first_bytes: dict[int, bytes]
                 ) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text, by comparing every end of one tokenization with every end of the other."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    a_bytes, b_bytes = [first_bytes[i] for i in a], [model_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    out, start = [], 0
    for end in [e for e in a_ends if e in b_ends]:
        out.append(([i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
        start = end
    return out


def test_alignment_equals_a_plain_comparison(spark, ranks, model, tmp_path):
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    # The byte-level alphabet: visible characters stand for themselves, the others follow from code point 256.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    alphabet = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    first_bytes = {i: bytes(alphabet[c] for c in token) for token, i in first.get_vocab().items()
                   if token != "<|endoftext|>"}
    pieces = [second.id_to_piece(i) for i in range(second.piece_size())]
    piece_bytes = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(pieces)]

    texts = ODD_TEXTS + random_texts(400)
    docs = frame(spark, texts)
    expected = [plain_groups(t, first, second, piece_bytes, first_bytes) for t in texts]
    assert sum(map(bool, expected)) > 100
    found = {r.doc_id: [(g.first, g.second) for g in r.groups] for r in alignment.align(docs, ranks, model).collect()}
    assert [found[i] for i in range(len(texts))] == expected

    links = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    rows = {r.doc_id: r for r in alignment.link_statistics(spark, docs, ranks, model, str(tmp_path)).collect()}
    for i, groups in enumerate(expected):
        ends = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert tuple(rows[i])[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
            sum(links[e] == highest[e[1]] for e in ends), sum(links[e] for e in ends),
            sha256(text.encode()).hexdigest() if groups else "")


def test_rare_pairs_are_joined_like_frequent_ones(spark, ranks, model, tmp_path, monkeypatch):
    docs = frame(spark, random_texts(200) + ["same text"] * 100)
    usual = sorted(alignment.link_statistics(spark, docs, ranks, model, str(tmp_path / "a")).collect())
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 20)
    assert sorted(alignment.link_statistics(spark, docs, ranks, model, str(tmp_path / "b")).collect()) == usual


def test_alignment_of_an_empty_table(spark, ranks, model, tmp_path):
    docs = frame(spark, ODD_TEXTS).limit(0)
    assert alignment.link_statistics(spark, docs, ranks, model, str(tmp_path)).count() == 0
