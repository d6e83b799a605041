"""Test that write tasks retried after a partial failure produce complete output with no duplicates."""

from contextlib import contextmanager

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer

from basketwave.llm import token_store, warc
from basketwave.llm.queries import STORE_VOCABULARY
from basketwave.llm.tasks import published
from basketwave.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import PAGES_SCHEMA, collect_by_id, generate_text, table


def make_flaky_publisher():
    """Return a publisher that, on a task's first attempt, commits one file and then fails while writing dummy bytes to another."""

    @contextmanager
    def publish(path):
        with published(path) as stream:
            yield stream
        if not TaskContext.get().attemptNumber():
            with published(path) as stream:
                stream.write(b"torn")
                raise OSError("the executor is gone")

    return publish


def test_archives_contain_each_page_exactly_once_after_retry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "published", make_flaky_publisher())
    pages = {n: generate_text(n, 100) for n in range(60)}
    pages_df = table(
        spark, [(n, None, html) for n, html in pages.items()], PAGES_SCHEMA
    )
    warc.write_archives(pages_df, str(tmp_path), segment_bytes=200, archive_bytes=3000)
    assert list(tmp_path.glob(".draft-*"))
    actual = collect_by_id(warc.read_archives(spark, str(tmp_path)), "page_id")
    assert {n: row.payload.decode() for n, row in actual.items()} == pages


def test_token_store_contains_each_document_exactly_once_after_retry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "published", make_flaky_publisher())
    texts = [generate_text(n, 30) for n in range(200)]
    tokenizer_path = get_tokenizer_path(STORE_VOCABULARY)
    store = token_store.TokenStore(spark, str(tmp_path)).write(
        table(spark, enumerate(texts)), tokenizer_path
    )
    assert list(tmp_path.glob("shards/.draft-*"))
    token_bytes = b"".join(
        row.ids
        for row in sorted(store.documents().collect(), key=lambda row: row.start)
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        token_id for encoding in encodings for token_id in [*encoding.ids, 0]
    ]
