import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordsmith.llm.bpe import BytePairModel, decode_ids, encode_texts
from recordsmith.llm.token_blocks import BLOCK, pack, unpack
from recordsmith.llm.token_cache import TextEncoder
from recordsmith.llm.token_files import _encoder, read_token_files, write_token_files
from recordsmith.session import workspace_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as file:
    DEFINITION = file.read()
MODEL = BytePairModel(DEFINITION)
ENCODER = TextEncoder(MODEL.encode_chunks, cached=50)

# Texts made up to be awkward.
ODD_TEXTS = [
    "", " ", "\n\t", "a" * 3000, "hahaha" * 500, "<|endoftext|>x <|startoftext|>", "É\u0301 e\u0301 İstanbul ΣΑΣ \u3000x\x1cy\x85z",
    "they're I'LL 'S 12 345", "漢字🙂e\u0301<|endoftext|>\u0301", "word " * 5000,
]


def ids_of(text: str) -> list[int]:
    return LIBRARY.encode(text, add_special_tokens=False).ids


def check(text: str) -> None:
    ids = ENCODER.encode([text])[0]
    assert np.frombuffer(ids, "<u4").tolist() == ids_of(text)
    assert MODEL.decode(ids) == LIBRARY.decode(ids_of(text), skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts_encode_as_the_library_does(text):
    check(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abehintsABÉéσς0123 \n\t'.,<|>漢🙂\u0301\u00a0"), max_size=40) | st.text(max_size=20))
def test_any_text_encodes_as_the_library_does(text):
    check(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("abehintsABÉéσςİ0123 \n\t'.,<|>漢🙂\u0301\u00a0"), max_size=40) | st.text(max_size=20), max_size=5))
def test_words_encoded_together_have_the_ids_they_have_alone(texts):
    texts = [*texts, *ODD_TEXTS]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in _encoder(DEFINITION).encode(texts)] == list(map(ids_of, texts))


def test_a_word_before_a_full_stop_is_not_encoded_again():
    asked = []

    def encode(chunks):
        asked.extend(chunks)
        return [c.encode() for c in chunks]

    encoder = TextEncoder(encode, parted=True)
    assert encoder.encode(["one two", "One. two, two. 3. ..", "two."]) == [b"onetwo", b"One.two,two.3...", b"two."]
    assert sorted(asked) == sorted(["one", "two", "One", ".", ",", "3.", ".."])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), max_size=3 * BLOCK), st.integers(0, 600), st.integers(0, 600))
def test_blocks_return_every_id_and_every_slice(ids, start, length):
    coded = pack(np.array(ids, "<u4"))
    assert unpack(coded).tolist() == ids
    assert unpack(coded, start, start + length).tolist() == ids[start : start + length]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", b"x") for i, t in enumerate([*ODD_TEXTS, None])] + [(3, "again", "other", b"x"), (None, "no key", "other", b"x")]
    return spark.createDataFrame(rows[::-1], "doc_id int, text string, decoded_text string, ids binary")


def test_encoding_a_table(spark, docs):
    coded = encode_texts(docs, FILE)
    got = sorted((r.doc_id is None, r.doc_id or 0, np.frombuffer(r.token_ids, "<u4").tolist()) for r in coded.collect())
    assert got == sorted((r.doc_id is None, r.doc_id or 0, ids_of(r.text or "")) for r in docs.collect())
    both = coded.select("doc_id", "token_ids", "decoded_text").join(decode_ids(coded, FILE).withColumnRenamed("decoded_text", "text"), "doc_id")
    assert both.filter("doc_id <> 3 and decoded_text <> text").isEmpty()
    assert encode_texts(docs.limit(0), FILE).count() == 0


def test_token_files_hold_all_documents_in_order(spark, docs):
    path = f"{workspace_dir(spark)}/token-files-test"
    write_token_files(docs, path, FILE)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(ODD_TEXTS) + 1), 3])]
    at = 0
    for r in rows:
        assert r.start == at and r.token_ids[-4:] == b"\1\0\0\0"
        at += len(r.token_ids) // 4
    whole = {r.doc_id: r.token_ids for r in rows if r.doc_id != 3}
    for i, text in enumerate(ODD_TEXTS):
        if i != 3:
            assert zlib.crc32(whole[i]) == zlib.crc32(np.array([*ids_of(text), 1], "<u4").tobytes())
    write_token_files(docs.limit(0), f"{path}-empty", FILE)
    assert read_token_files(spark, f"{path}-empty").count() == 0
