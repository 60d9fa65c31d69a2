"""Token files and token totals against direct encoding."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.texts import ODD, documents, prose, saved
from tidemark.llm import token_counts, token_files
from tidemark.llm.tokens import default_tokenizer, encoder, tokenizer_content

TEXTS = [*ODD, "a  b\n\nc \n d", "it's we'll, don't", " x　y\r\n", "<|endoftext|> is text", "a <|endoftext|> b\n<|endoftext|>", " lead", "trail ", "1,234.5 %",
         "tab\tand\x85next", "é combining", " ".join(prose(1, 3000))]


def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_files_give_back_every_id(spark, tmp_path):
    base = saved(spark, tmp_path / "in", documents=documents(spark, TEXTS).orderBy("text"))
    rows = sorted(token_files.token_index(spark, base).collect())
    ids = [[*i, 0] for i in encoded(TEXTS)]
    assert [r.n_tokens for r in rows] == [len(i) for i in ids]
    assert [r.start for r in rows] == [0, *np.cumsum([len(i) for i in ids])[:-1]]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]


def test_the_name_of_an_added_token_gives_its_id():
    coder = encoder(tokenizer_content(default_tokenizer()))
    assert np.frombuffer(coder.encode("a <|endoftext|> b"), "<u4").tolist() == [64, 220, 50256, 275]


def test_real_texts(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    sizes = {r.doc_id: r.n_tokens for r in token_files.token_index(spark, small_dir).collect()}
    assert sizes == {k: len(i) + 1 for k, i in zip(texts, encoded(texts.values()), strict=True)}


def test_empty_table(spark, tmp_path):
    base = saved(spark, tmp_path / "in", documents=documents(spark, []))
    assert token_files.token_index(spark, base).collect() == []
    assert token_counts.document_token_totals(spark, base).collect() == []


def test_totals_follow_inserts_deletes_and_revisions(spark, tmp_path):
    store, columns = str(tmp_path / "store"), "doc_id long, source string, lang string, tokenizer string, tokens long"
    old = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7)], columns)
    new = spark.createDataFrame([(1, "a", "en", "v1", 12)], columns)

    def totals():
        return {tuple(r)[:2]: tuple(r)[3:] for r in token_counts.totals(spark, store).collect()}

    token_counts.commit(store, "one", token_counts.changes(old))
    token_counts.commit(store, "one", token_counts.changes(old))
    assert totals() == {("a", "en"): (2, 15), (None, None): (1, 7)}
    token_counts.commit(store, "two", token_counts.changes(new, old))
    assert totals() == {("a", "en"): (1, 12)}
