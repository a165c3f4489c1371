"""BPE tokens against the tiktoken library, through appends and edits too."""

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortkit.llm.byte_bpe import SPLIT_PATTERN, EditableText, Tokenizer, Vocabulary
from cohortkit.llm.queries import encoded_documents

BITS = ["'", "r", "e", "l", "s", " ", "  ", "\n", "a", "the", "é", "ü", "漢", "1", "--", "\t", "'ll", "ing", "😀", " "]


def rank_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def both(request):
    with open(rank_file(request.param), "rb") as file:
        vocabulary = Vocabulary(file.read())
    return vocabulary, tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.rank, special_tokens={})


def test_equals_the_library_on_odd_texts(both):
    vocabulary, library = both
    rng = random.Random(1)
    texts = ["", " ", "<|endoftext|>", "a" * 5000, "-" * 5000, " " * 5000, "ab1" * 2000,
             "".join(rng.choices("abcdefghij", k=20_000))]
    texts += ["".join(rng.choices(BITS, k=rng.randint(0, 30))) for _ in range(2000)]
    for text in texts:
        tokens = vocabulary.encode(text)[0].tolist()
        assert tokens == library.encode_ordinary(text)
        assert vocabulary.decode(tokens).decode() == text


def test_every_token_alone_is_encoded_as_the_library_does(both):
    vocabulary, library = both
    for token in list(vocabulary.rank)[::17]:
        text = token.decode(errors="ignore")
        assert vocabulary.encode(text)[0].tolist() == library.encode_ordinary(text)


def test_appends_and_edits_keep_the_encoding_exact(both):
    vocabulary, library = both
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices(BITS, k=rng.randint(0, 25)))
        editable = EditableText(vocabulary, text)
        for _ in range(5):
            new = "".join(rng.choices(BITS, k=rng.randint(0, 4)))
            start = rng.choice([len(text), rng.randint(0, len(text))])
            end = rng.randint(start, min(len(text), start + 5))
            editable.append(new) if start == len(text) else editable.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert (editable.text, editable.tokens()) == (text, library.encode_ordinary(text))


def test_known_words_are_not_split_again(both):
    vocabulary, library = both
    vocabulary.encode("to be, or not to be")
    split, vocabulary.split = vocabulary.split, None
    try:
        assert vocabulary.encode("to or be, not be")[0].tolist() == library.encode_ordinary("to or be, not be")
    finally:
        vocabulary.split = split


def test_encoding_stays_exact_when_words_are_forgotten(both, monkeypatch):
    vocabulary, library = both
    monkeypatch.setattr("cohortkit.llm.byte_bpe.KNOWN_CHARS", 0)
    vocabulary.encode("to be, or not to be")
    assert vocabulary.encode("to be  or else")[0].tolist() == library.encode_ordinary("to be  or else")
    assert " not" not in vocabulary.known and "to" in vocabulary.known


def test_texts_are_cut_by_other_patterns_too():
    pattern = r"\S+\s*|\s+"  # spaces go with the word before them
    with open(rank_file("byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = Vocabulary(file.read(), pattern)
    library = tiktoken.Encoding("other", pat_str=pattern, mergeable_ranks=vocabulary.rank, special_tokens={})
    for text in ("to be, or  not \n to be", " a b ", ""):
        assert vocabulary.encode(text)[0].tolist() == library.encode_ordinary(text)


def test_a_byte_without_token_is_named():
    with pytest.raises(ValueError, match="byte 98"):
        Vocabulary(base64.b64encode(b"a") + b" 0").encode("ab")


def test_columns(spark):
    tokenizer = Tokenizer(spark, rank_file("byte_bpe_50k.tiktoken"))
    rows = spark.createDataFrame([(1, "to be, or not"), (2, None), (3, ""), (3, "")], "n int, text string")
    got = (rows.select("n", tokenizer.encode(F.col("text")).alias("ids"))
           .select("n", "ids", tokenizer.decode(F.col("ids")).alias("bytes")).orderBy("n").collect())
    assert [(len(r.ids), bytes(r.bytes)) for r in got] == [(5, b"to be, or not"), (0, b""), (0, b""), (0, b"")]


def test_documents_come_back_whole(spark, sf0001):
    text = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", text)
    rows = encoded_documents(spark, sf0001).join(documents, "doc_id").collect()
    assert len(rows) == documents.count() and all(r.decoded_sha256 == r.text_sha256 for r in rows)
