"""Token counts equal the length of each whole text's encoding."""

from __future__ import annotations

import pytest

from celltrace.llm import token_counts, vocabulary
from tests.conftest import data_dir

DEFINITION = vocabulary.vocabulary_file("word_bpe_49k.json")

# Made-up texts: special strings, contractions, odd white space, combining marks.
TEXTS = ["", None, "It's a <|endoftext|> b<|startoftext|>c", "x" * 3000, "ÀÉ  ǅ İstanbul ß", "e ́ é é", "a\x1cb　c d",
         "don't 'STOP' 12345 !!??", "word " * 3000, "word " * 2048, "\n\t "]


@pytest.mark.parametrize("most_common", [0, 3, 300_000])
def test_counts_equal_whole_encodings(spark, most_common):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(0, "again", 1), (0, "again", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    tokenizer = vocabulary.load_tokenizer(DEFINITION)
    want = [(i, len((t or "").encode()), n, n > 2048) for i, t, _ in rows
            for n in [len(tokenizer.encode(t or "", add_special_tokens=False).ids)]]
    got = [tuple(r) for r in token_counts.count_tokens(docs, DEFINITION, most_common=most_common).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_corpus_sample_and_no_documents(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").limit(150)
    tokenizer = vocabulary.load_tokenizer(DEFINITION)
    rows = docs.collect()
    got = token_counts.count_tokens(spark.createDataFrame(rows, docs.schema), DEFINITION).collect()
    assert sorted(r["n_tokens"] for r in got) == sorted(len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in rows)
    assert token_counts.count_tokens(docs.limit(0), DEFINITION).collect() == []
