"""Aligned tokens against the libraries' own tokens and a search over sets of offsets."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment as ta

from .conftest import prose

TEXTS = [
    "Hello world", prose(1, 50), None, "", "  two  spaces\n\n\ttab ", "é漢字🙂 naïve", "<|endoftext|> <s> </s>", "▁ mark", "x" * 3000,
    "don't 12345 o'clock", prose(1, 50), "\x00\x01", prose(2, 5000),
]


def test_gallop_finds_every_rank():
    rng = np.random.default_rng(3)
    for n in (1, 2, 50, 999):
        ends = np.cumsum(rng.integers(1, 9, n))
        wanted = np.unique(np.append(rng.integers(1, ends[-1] + 1, rng.integers(0, 60)), ends[-1]))
        assert (ta.gallop(wanted, ends) == np.searchsorted(ends, wanted)).all()


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    return docs.select("*", ta.aligned("text", ta.share_tokenizers(spark)).alias("tokens")).cache()


def test_tokens_are_those_of_the_libraries(found):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, ta.BYTE_FILE))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECE_FILE))
    tables = ta.load_tokenizers()
    for row in found.collect():
        tokens = row.tokens
        if not tokens.first:
            assert not row.text or "▁" in row.text or "\x00" in row.text or not tokens.second
            continue
        assert tokens.first == byte_level.encode(" " + row.text, add_special_tokens=False).ids
        assert tokens.second == pieces.encode(row.text)
        ends = [np.cumsum([len(table[i]) for i in ids]) for ids, table in ((tokens.first, tables.first_bytes), (tokens.second, tables.second_bytes))]
        both = sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
        for own, sizes in zip(ends, (tokens.first_sizes, tokens.second_sizes)):
            assert own[np.cumsum(sizes) - 1].tolist() == both


def test_link_counts_and_weights(spark, found):
    summed = found.select("doc_id", "tokens", ta.summary("tokens").alias("s")).cache()
    links = {}
    for r in summed.collect():
        at = [np.cumsum(s) - 1 for s in (r.tokens.first_sizes, r.tokens.second_sizes)]
        links[r.doc_id] = [(r.tokens.first[i], r.tokens.second[j]) for i, j in zip(*at)]
    count = Counter(pair for own in links.values() for pair in own)
    counts = ta.link_counts(summed.select("s.links"))
    assert {(r.first_id, r.second_id): r.n for r in counts.collect()} == count
    best = Counter()
    for (_, second), n in count.items():
        best[second] = max(best[second], n)
    weights = summed.select("doc_id", ta.link_weights("s.links", ta.share_counts(counts)).alias("w")).collect()
    for r in weights:
        own = links[r.doc_id]
        assert r.w.count_sum == sum(count[x] for x in own) and r.w.n_best == sum(count[x] == best[x[1]] for x in own)
    nothing = summed.where(F.lit(False))
    assert nothing.select(ta.link_weights("s.links", ta.share_counts(ta.link_counts(nothing.select("s.links"))))).collect() == []
