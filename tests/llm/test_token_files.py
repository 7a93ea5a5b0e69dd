"""Token files: ids equal to encoding each text whole, read back from the files."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from celltrace.llm import token_files, vocabulary

DEFINITION = vocabulary.vocabulary_file("byte_bpe_50k.json")

# Made-up texts with white space of many kinds, special strings and long runs.
TEXTS = ["", None, "one", " lead", "trail ", "a  b   c", "x \n y\n  z \n", "é  　ü", "\x1c \x1d", "it's <|endoftext|> here",
         "#" * 5000, "word " * 3000, "tab\t \tdone", "\n\n", "   ", "日本語 テキスト", "a ́b"]


def expected(text: str | None) -> list[int]:
    return vocabulary.load_tokenizer(DEFINITION).encode(text or "", add_special_tokens=False).ids + [2]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab'st1#  \n\t\r 　\x1cé<|>")), max_size=24))
def test_pieces_encode_like_the_whole_text(text):
    got = token_files.encoder(DEFINITION, "I")([text])[0]
    assert np.frombuffer(got, "<u4").tolist() == expected(text)[:-1]


def test_words_with_marks_encode_each_word_once(monkeypatch):
    # Made-up words and marks; the tokenizer as a whole is asked for the marks only.
    texts = [f"{w}{m}{end}" for w in ("Straße", " élan", "word", "\nLine", " I") for m in ("", ".", ",###", "(_)", "'s", "'", "<|", "×", "1") for end in ("", " x", "\n")]
    asked = []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.model = tokenizer, tokenizer.model

        def encode_batch_fast(self, pieces, **options):
            asked.extend(pieces)
            return self.tokenizer.encode_batch_fast(pieces, **options)

    whole = vocabulary.load_tokenizer(DEFINITION)
    monkeypatch.setattr(token_files, "load_tokenizer", lambda definition: Counting(whole))
    got = token_files.encoder.__wrapped__(DEFINITION, "I")(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [expected(t)[:-1] for t in texts]
    assert not [p for p in asked if p.strip().isalpha()] and len(asked) == len(set(asked))


def test_files_round_trip(spark, tmp_path):
    rows = [(i * 3 - 6, t, "s") for i, t in enumerate(TEXTS)] + [(None, "no id", "s"), (3, "again", "s"), (3, "again", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    folder = str(tmp_path / "tokens")
    shards = token_files.write_token_files(docs, DEFINITION, folder, 2, length=16, shard_bytes=4000)
    assert shards.count() > 2
    got = token_files.read_token_files(shards, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert [r["start"] for r in got] == [sum(x["n_tokens"] for x in got[:i]) for i in range(len(got))]
    want = sorted((i if i is not None else -99, len(e), zlib.crc32(np.array(e, "<u4").tobytes()))
                  for i, t, _ in rows for e in [expected(t)])
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -99, r["n_tokens"], r["ids_crc32"]) for r in got) == want
    files = sorted(glob.glob(os.path.join(folder, "*.tokens.arrow")))
    ids, mask = token_files.sequence(token_files.open_sequences(files[0]), 0)
    assert len(ids) == len(mask) == 16 and not ids.flags.owndata


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.tokenized(docs).collect() == []
