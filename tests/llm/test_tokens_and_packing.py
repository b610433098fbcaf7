import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from solvelog.llm.packing import lay_out, least_squares, pack_documents, window_fills
from solvelog.llm.tables import lasting, releasing, tokenizer_file
from solvelog.llm.token_files import FrameReader, read_documents, read_token_files, write_token_files
from solvelog.llm.files import open_random
from solvelog.llm import tokens
from solvelog.llm.tokens import KnownWords, TextEncoder
from tests.helpers import scratch

ODD = [None, "", " \n ", "one", "One, two. they're I'M <|endoftext|> x", "é́ İ. ß\x1c\xa0", "word " * 9000]
SCHEMA = "doc_id long, text string, length string, offset int"


def whole_ids(texts):
    found = Tokenizer.from_file(tokenizer_file()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [one.ids + [2] for one in found]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    chance = random.Random(5)
    parts = list("aB.,'sRe 1́éİΣς\xa0\x1c \n\t\x85ßﬁ»-") + ["<|endoftext|>", "<|ENDOFTEXT|>", " they're", ".,"]
    texts = ["".join(chance.choices(parts, k=chance.choice([0, 1, 3, 8, 30]))) for _ in range(3000)]
    encode = TextEncoder(tokenizer_file(name), 2, most_words=500)
    library = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in encode([t.encode() for t in texts])] == [x.ids + [2] for x in library]


def test_new_plain_words_share_one_call(monkeypatch):
    encode, apart = TextEncoder(tokenizer_file(), 2), []
    alone = encode._encode
    monkeypatch.setattr(encode, "_encode", lambda texts, *more: apart.extend(texts) or alone(texts, *more))
    assert [np.frombuffer(x, "<u4").tolist() for x in encode([b"Several plain words"])] == whole_ids(["Several plain words"])
    assert apart == []


def test_least_squares_finds_the_best_mix():
    matrix = np.array([[1.0, 0, 2], [1, 1, 0], [0, 1, 1]])
    assert np.allclose(least_squares(matrix, matrix @ [3, 0, 2]), [3, 0, 2])
    assert np.allclose(least_squares(matrix, np.array([-1.0, 2, 0])), [0, 1, 0])
    assert (window_fills(16).sum(1) == 16).all()


@pytest.mark.parametrize("count", [0, 1, 2, 40, 3000])
def test_layout_covers_every_token_once_with_little_padding(count):
    lengths = np.maximum(1, np.random.default_rng(count).lognormal(6, 1.3, count).astype(int))
    pieces = lay_out(lengths)
    covered, filled = {}, {}
    for document, start, length, sequence, offset in sorted(pieces.tolist()):
        assert length > 0 and start == covered.get(document, 0)
        covered[document] = start + length
        filled.setdefault(sequence, []).append((offset, length))
    assert covered == dict(enumerate(lengths.tolist()))
    padding = 0
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
        padding += 4096 - end if end & (end - 1) else 0
    assert padding <= 0.001 * lengths.sum() + 16


def test_pieces_hold_the_documents(spark):
    docs = spark.createDataFrame([(k, t, "other", 7) for k, t in enumerate(ODD)] + [(None, "x", None, 1)], SCHEMA)
    pieces = pack_documents(docs, tokenizer_file(), block_tokens=5000).orderBy("doc_id", "start").collect()
    texts = {}
    for piece in pieces:
        texts[piece.doc_id] = texts.get(piece.doc_id, b"") + piece.ids
        assert piece.length * 4 == len(piece.ids)
    assert [np.frombuffer(texts[k], "<u4").tolist() for k in range(len(ODD))] == whole_ids(ODD)
    assert np.frombuffer(texts[None], "<u4").tolist() == whole_ids(["x"])[0]
    assert pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_token_files_round_trip(spark):
    rows = [(k * 3 - 6, t, "other", 7) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows[::-1] + [(None, "x", None, 1)], SCHEMA).repartition(3)
    files = write_token_files(docs, tokenizer_file(), scratch()).cache()
    found = read_token_files(files).orderBy("start").select("doc_id", "start", F.crc32("ids").alias("crc"))
    expected, start = [], 0
    for doc_id, ids in zip([None, *(r[0] for r in rows)], whole_ids(["x", *ODD])):
        expected.append((doc_id, start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(row) for row in found.collect()] == expected
    asked = {}
    for row in files.collect():
        asked |= read_documents(row.path, [3, 12, 99])
    assert {k: v.tolist() for k, v in asked.items()} == {3: whole_ids(["one"])[0], 12: whole_ids(ODD)[6]}


def test_damaged_frames_are_found(spark):
    docs = spark.createDataFrame([(1, "some text", "", 0)], SCHEMA)
    path = write_token_files(docs, tokenizer_file(), scratch()).first().path
    with open(path, "r+b") as file:
        file.seek(os.path.getsize(path) - 12)  # in the last frame's checksum
        file.write(b"\0\0\0")
    with open_random(path) as source, pytest.raises(ValueError):
        frames = FrameReader(source)
        [frames[k] for k in range(len(frames))]


def test_what_a_task_does_not_use_is_dropped():
    made = []
    held = lasting(lambda name: made.append(name) or name)
    using = releasing(lambda rows: (held("a") + row for row in rows))
    other = releasing(lambda rows: iter(rows))
    assert [*using("xy"), *using("z")] == ["ax", "ay", "az"] and made == ["a"]
    assert [*other("x"), *using("y")] == ["x", "ay"] and made == ["a", "a"]


def test_known_words_are_not_learned_again():
    learned = []
    known = KnownWords(lambda words: learned.extend(words.to_pylist()) or words.cast(pa.large_binary()), most=3)
    for words in (["a", "b"], ["b", "c"], ["d", "a"], ["a", "b", "d"]):
        assert known(pa.array(words)).to_pylist() == [word.encode() for word in words]
    assert learned == ["a", "b", "c", "d", "b"]  # with the fourth word, all but "d" and "a" were dropped


def test_texts_come_as_arrow_arrays_in_groups(monkeypatch):
    monkeypatch.setattr(tokens, "GROUP_BYTES", 20)
    found = TextEncoder(tokenizer_file(), 2)(pa.array([t and t.encode() for t in ODD], pa.binary()).slice(1))
    assert next(found) == np.array(whole_ids([""])[0], "<u4").tobytes()
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == whole_ids(ODD[2:])
