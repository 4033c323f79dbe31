"""Token ids and counts against the tokenizer libraries, on odd and very long texts."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import byte_bpe, queries, token_counts

ODD_TEXTS = [
    None, "", " ", "\n\n  \n", "it's we've 'v e", "a  b\t\tc \r\n d", "übermäßig 日本語 12 345!?", "<|endoftext|> x<|endoftext|>",
    "x" * 5000, " " * 3000 + "y", "?!" * 2000, "é\x1cb\x85c　d", "word " * 4000, "a'" * 900 + "re", "tail  ",
]


def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(folder(), "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.mark.parametrize("leaf", [1, 7, 64, 1000])
def test_joined_halves_equal_the_encoding_in_one_piece(ranks, leaf):
    codec = byte_bpe.ByteBpe(ranks, leaf_chars=leaf)
    for text in filter(None, ODD_TEXTS):
        text = text if leaf > 7 else text[:400]
        ids = codec.encode(text)
        assert ids.tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_columns_round_trip_and_keep_repeated_rows(spark, ranks):
    rows = spark.createDataFrame([(t, "extra") for t in ODD_TEXTS + ODD_TEXTS[:3]], "text string, ids string")
    coded = rows.select("text", byte_bpe.encode_text(F.col("text"), ranks).alias("coded"))
    back = coded.select("text", byte_bpe.decode_ids(F.col("coded"), ranks).alias("data")).collect()
    assert len(back) == len(ODD_TEXTS) + 3
    assert all(bytes(row.data).decode() == (row.text or "") for row in back)
    verified = rows.select(byte_bpe.encode_text(F.col("text"), ranks).alias("ids"), byte_bpe.encode_and_verify(F.col("text"), ranks).alias("both"))
    assert all(row.both.exact and row.both.ids == row.ids for row in verified.collect())


def test_counts_equal_the_library(spark, monkeypatch):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    kind = token_counts.read_tokenizer(spark, path)
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(ODD_TEXTS)], "id int, text string")
    rows = rows.union(rows.limit(3)).withColumn("row", F.lit("x")).withColumn("n_tokens", F.lit(-1))
    monkeypatch.setattr(token_counts, "FREQUENT", 5)  # so that most pre-tokens are joined
    counted = token_counts.token_counts(rows, kind)
    assert counted.columns == ["id", "row", "n_tokens"] and counted.count() == len(ODD_TEXTS) + 3
    assert {r.id: r.n_tokens for r in counted.collect()} == {
        k: len(library.encode(t or "", add_special_tokens=False)) for k, t in enumerate(ODD_TEXTS)
    }


def test_pre_tokens_part_where_the_library_parts_them():
    library = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    counter = token_counts.PreTokenizer(library.to_str())
    for first in range(0, 0xD800, 64):
        text = "".join(f"a{chr(code)}{chr(code)}b " for code in range(first, first + 64))
        expected = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        pieces = counter.pre_tokens(text)
        assert pieces == expected


def test_jobs_accept_an_empty_table(spark, tmp_path):
    folder()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.encoded_documents(spark, str(tmp_path)).count() == 0
    assert queries.document_token_counts(spark, str(tmp_path)).count() == 0
    assert queries.document_secrets(spark, str(tmp_path)).count() == 0
