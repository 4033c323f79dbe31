"""Token counts of whole texts without their ids.

A byte-level BPE never merges across pre-tokens, so a text has as many tokens as its pre-tokens
have together.  Each distinct pre-token of the corpus is encoded once; its size is joined to the
frequencies of every text that holds it, and a text's count is the sum.  No ids are kept.

The most frequent pre-tokens make up most of every text.  Their sizes are known to all tasks, so only the
rare ones are shuffled.  Which ones those are is taken from a sample and changes no count.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import texts_of
from ledgerloom.session import cut_lineage

# Unicode White_Space, which the tokenizer's \s stands for; the regex library's own \s has more.
WHITE_SPACE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)
# Characters that every Unicode version sorts alike: up to Cyrillic, dashes and quotes, kana, common
# ideographs.  Texts with others are parted by the tokenizer itself, whose Unicode version decides.
SETTLED = ((0, 0x052F), (0x2010, 0x2027), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5))
UNSETTLED = regex.compile("[^" + "".join(regex.escape(chr(a)) + "-" + regex.escape(chr(b)) for a, b in SETTLED) + "]")
# Sizes of so many frequent pre-tokens, taken from about so many texts, go to every task.
FREQUENT = 300_000
SAMPLED_TEXTS = 5000
ENCODED_AT_ONCE = 20_000


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, from any file system Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]).decode()


class PreTokenizer:
    """Splits texts into the pieces that the tokenizer encodes on their own."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def pre_tokens(self, text: str) -> list[str]:
        """The pieces of a text without special tokens."""
        if UNSETTLED.search(text):
            return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return PRE_TOKEN.findall(text)

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """How often each pre-token occurs, and how many special tokens the text spells out."""
        if self.special is None or not self.special.search(text):
            return Counter(self.pre_tokens(text)), 0
        parts = self.special.split(text)
        found: Counter = Counter()
        for part in parts:
            found.update(self.pre_tokens(part))
        return found, len(parts) - 1

    def sizes(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece."""
        return [len(encoded) for encoded in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _pre_tokenizer(tokenizer_json: str) -> PreTokenizer:
    """One per Python worker: the library doesn't return all memory of those let go."""
    return PreTokenizer(tokenizer_json)


@lru_cache(maxsize=1)
def _frequent(sizes: bytes) -> dict[str, int]:
    return pickle.loads(sizes)


def _with_sizes(pieces: DataFrame, tokenizer_json: str) -> DataFrame:
    """Distinct pre-tokens (``piece``) with their number of tokens, ``size``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ENCODED_AT_ONCE):
                some = batch.slice(first, ENCODED_AT_ONCE)
                sizes = _pre_tokenizer(tokenizer_json).sizes(some.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes, pa.int64())], ["piece", "size"])

    return pieces.mapInArrow(measure, "piece string, size long")


def _pieces(texts: DataFrame, tokenizer_json: str, frequent: bytes) -> DataFrame:
    """``(row, piece, n)``: how often each pre-token occurs in each text.  The ``frequent`` ones are
    summed at once and give one row without ``piece``, where ``n`` counts tokens."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer, known = _pre_tokenizer(tokenizer_json), _frequent(frequent)
        for batch in batches:
            rows, pieces, counts = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                found, tokens = pre_tokenizer.frequencies(text)
                for piece, n in found.items():
                    size = known.get(piece)
                    if size is None:
                        rows.append(row)
                        pieces.append(piece)
                        counts.append(n)
                    else:
                        tokens += size * n
                rows.append(row)
                pieces.append(None)
                counts.append(tokens)
                if len(rows) >= ENCODED_AT_ONCE:
                    yield _batch(rows, pieces, counts)
                    rows, pieces, counts = [], [], []
            yield _batch(rows, pieces, counts)

    return texts.mapInArrow(split, "row long, piece string, n long")


def _batch(rows: list[int], pieces: list[str | None], counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(pieces, pa.string()), pa.array(counts, pa.int64())], ["row", "piece", "n"])


def token_counts(table: DataFrame, tokenizer_json: str, text_column: str = "text", name: str = "n_tokens") -> DataFrame:
    """``table`` with the tokens of each whole text, as the tokenizer's library counts them without
    added tokens.  The texts themselves are left out of the result.

    A null or empty text has none.  A special token spelled out in a text counts as one.  Repeated rows
    are counted each; an existing column ``name`` is replaced.
    """
    numbered = table.withColumn("_row", F.monotonically_increasing_id())
    texts = numbered.select(F.col("_row").alias("row"), F.col(f"`{text_column}`").alias("text"))
    portion = max(1, table.count() // SAMPLED_TEXTS)
    sample = texts.where(F.pmod(F.xxhash64("text", "row"), F.lit(portion)) == 0)
    often = _pieces(sample, tokenizer_json, pickle.dumps({})).where("piece is not null").groupBy("piece").agg(F.sum("n").alias("n"))
    often = _with_sizes(often.orderBy(F.desc("n"), "piece").limit(FREQUENT).select("piece"), tokenizer_json).toPandas()
    found = cut_lineage(_pieces(texts, tokenizer_json, pickle.dumps(dict(zip(often["piece"], often["size"].tolist())))))
    rare = found.where("piece is not null")
    sizes = _with_sizes(rare.select("piece").distinct(), tokenizer_json)
    tokens = rare.join(sizes, "piece").select("row", (F.col("n") * F.col("size")).alias("n"))
    sums = found.where("piece is null").select("row", "n").unionByName(tokens).groupBy("row").agg(F.sum("n").alias(name))
    others = numbered.drop(text_column, name)
    return others.join(sums.withColumnRenamed("row", "_row"), "_row").drop("_row")
