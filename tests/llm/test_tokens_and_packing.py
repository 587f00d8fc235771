"""Token files and packed sequences against whole-text encoding. Texts are made up."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from feedmart.llm import tokens
from feedmart.llm.packing import OpenSequences, cut_documents, pack_documents
from feedmart.llm.token_files import TokenFile, read_manifest, read_token_files, write_token_files
from feedmart.llm.tokens import END_ID, WordEncoder, default_tokenizer, encoder

ODD = [None, "", " \n\t", "One, two; THREE!", "It's 'street' don't", "été ÉTÉ é H̱a", "ΣΑΣ ΟΔΟΣ",
       "a\x1cb c d", "<|endoftext|> <|ENDOFTEXT|>", "42 4-2 _x_", "word " * 9000, "One, two; THREE!"]


def expected(text):
    ids = Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, END_ID], dtype="<u4")


def test_words_encode_like_whole_texts():
    end = np.array([END_ID], dtype="<u4").tobytes()
    for text, ids in zip(ODD, encoder(default_tokenizer()).encode(ODD)):
        assert ids + end == expected(text).tobytes(), text


def test_letters_that_change_with_case_encode_like_whole_texts():
    rng = random.Random(2)
    letters = [chr(c) for c in range(0x80, 0x1F000) if chr(c).isalpha() and chr(c).lower() != chr(c)]
    letters += [c for c in letters if len(c.lower()) > 1] * 500
    words = ["BİLGİSİ.", "TARİHİ,", "(İ)"] + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 5))) + rng.choice(".,;:!?)\" ") for _ in range(3000)]
    rows = [" ".join(words[i:i + 3]) for i in range(0, len(words), 3)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for text, ids in zip(rows, encoder(default_tokenizer()).encode(rows)):
        assert ids == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes(), text


def test_a_full_cache_keeps_its_first_words_and_the_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 60)
    monkeypatch.setattr(tokens, "KEPT_WORDS", 20)
    monkeypatch.setattr(tokens, "GROUP", 1)
    rng = random.Random(3)
    rows = ["of the, and"] + [" ".join("".join(rng.choices("abcdeé", k=4)) + rng.choice(["", ",", ")."]) for _ in range(25)) for _ in range(20)]
    small = WordEncoder(default_tokenizer())
    for text, ids in zip(rows, small.encode(rows), strict=True):
        assert ids + np.array([END_ID], dtype="<u4").tobytes() == expected(text).tobytes(), text
        assert {b"of", b"the,", b"and"} <= small.words.keys()


def test_token_files_give_back_every_document(spark, texts, tmp_path):
    order = list(range(len(ODD)))
    random.Random(1).shuffle(order)
    docs = texts([(i, ODD[i], "x") for i in order], "doc_id long, text string, tokens string")
    write_token_files(docs, str(tmp_path / "t"), length=16)
    rows = sorted(map(tuple, read_token_files(spark, str(tmp_path / "t")).collect()))
    start = 0
    for (doc, begin, n, crc), text in zip(rows, ODD, strict=True):
        ids = expected(text)
        assert (begin, n, crc) == (start, len(ids), zlib.crc32(ids)), doc
        start += n


def test_sequences_are_equal_length_with_masked_padding(spark, texts, tmp_path):
    write_token_files(texts([(1, "one two three"), (2, "four")]).coalesce(1), str(tmp_path / "t"), length=4)
    stored = np.concatenate([expected("one two three"), expected("four")])
    got = []
    for row in read_manifest(spark, str(tmp_path / "t")).orderBy("shard").collect():
        shard = TokenFile(f"{tmp_path}/t/{row.file}")
        for i in range(-(-row.tokens // 4)):
            ids, mask = shard.sequence(i)
            assert len(ids) == len(mask) == 4
            got += ids[mask].tolist()
    assert got == stored.tolist()


def test_empty_tables(spark, texts, tmp_path):
    write_token_files(texts([]), str(tmp_path / "t"))
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0
    assert pack_documents(texts([])).count() == 0


def test_packing_places_every_piece_once(texts):
    rows = [(i, ODD[i % len(ODD)]) for i in range(60)]
    pieces = pack_documents(texts(rows)).collect()
    assert sorted(p[:5] for p in map(tuple, pieces)) == sorted(map(tuple, cut_documents(texts(rows)).collect()))
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(by_sequence) <= 1.1 * sum(p.length for p in pieces) / 4096 + 1


def test_fullest_sequence_closes_first():
    bins = OpenSequences(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 8)]
