"""Token ids against the tokenizers library, and searches in packed token files against plain lists."""

import functools
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flagstone.llm.byte_bpe import byte_bpe, encode_documents
from flagstone.llm.token_files import read_token_files, write_token_files
from flagstone.llm.wavelet import WaveletFile, pack
from flagstone.llm.word_tokens import read_tokenizer_file, word_tokens
from flagstone.session import scratch_path

LIBRARY = functools.lru_cache(Tokenizer.from_str)
FOLDER = os.environ["TOKENIZER_DIR"]
# invented texts with unusual spacing, marks, letters and the text of added tokens
TEXTS = ["", " ", "a", "Hello, world!  Two  spaces\n\n\tand tabs\r\n", "don't WE'LL it's 'tis 's", "x\x1cy\x1d z\x85w\xa0v",
         "été été ΣΣ 你好 \U0001f600‍\U0001f600", "a<|endoftext|>b  <|endoftext|>  c<|startoftext|>",
         "   leading", "trailing   ", "1234567 12,345.67 a1b2", "...!!?? ab., cd.|", "zzzzzzzzzzzzzzzzzzzzzzzz" * 9, "İİ ẞ", "<|ENDOFTEXT|>,"]
LETTERS = st.text(st.sampled_from(list("abcdeghinorstTHE .,'!\n\t19\x1c\xa0é́你|<>")), max_size=60)


@pytest.fixture(scope="module")
def word_spec():
    return read_tokenizer_file(os.path.join(FOLDER, "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def byte_spec():
    return read_tokenizer_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def same_words(spec, texts):
    flat, size = word_tokens(spec).flat(texts)
    library = LIBRARY(spec)
    for text, ids in zip(texts, np.split(flat, np.cumsum(size)[:-1])):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def same_bytes(spec, texts):
    library, bpe = LIBRARY(spec), byte_bpe(spec)
    for text, ids in zip(texts, bpe.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, repr(text)
        assert bpe.decode(ids) == library.decode(expected, skip_special_tokens=False), repr(text)


def test_odd_texts(word_spec, byte_spec):
    same_words(word_spec, TEXTS)
    same_bytes(byte_spec, TEXTS)


@settings(max_examples=200, deadline=None)
@given(st.lists(LETTERS, min_size=1, max_size=4))
def test_any_text(word_spec, byte_spec, texts):
    same_words(word_spec, texts)
    same_bytes(byte_spec, texts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=300))
def test_wavelet_searches(values):
    file = WaveletFile(pack(np.array(values, np.uint32), [1], np.array([len(values)])))
    assert file.tokens().tolist() == values
    for at in range(0, len(values), 7):
        token = values[at]
        assert file.token(at) == token
        assert file.count(token, 3, max(3, at)) == values[3:max(3, at)].count(token)
        places = [k for k, v in enumerate(values) if v == token]
        assert [file.place(token, k) for k in range(len(places))] == places
    with pytest.raises(IndexError):
        file.place(71_000, 0)


def test_token_files(spark, word_spec):
    rows = [(k * 3 % 17, TEXTS[k % len(TEXTS)] or None, "x", 1) for k in range(17)] + [(None, "no id", "x", 2), (5, "again", "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens int")
    shards = write_token_files(docs, scratch_path(spark, "tokens"), word_spec, 2, shard_tokens=60)
    assert shards.count() > 2
    got = sorted(read_token_files(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got]).tolist()[:-1]]
    library = Tokenizer.from_str(word_spec)
    expected = sorted(library.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == expected


def test_encode_documents(spark, byte_spec):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(None, None), (3, TEXTS[3])]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), byte_spec).collect()
    assert len(got) == len(rows)
    library = Tokenizer.from_str(byte_spec)
    for row in got:
        text = TEXTS[row.doc_id] if row.doc_id is not None else ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text).ids and row.decoded == text


def test_no_documents(spark, word_spec, byte_spec):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(none, scratch_path(spark, "tokens"), word_spec, 2)).count() == 0
    assert encode_documents(none, byte_spec).count() == 0
