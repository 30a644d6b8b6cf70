"""Archives, token files and the language network against plain counterparts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from immunolake.llm import language_id, token_store, warc
from immunolake.llm.token_ids import tokenizer_path

PAGES = "page_id long, url string, html string, shard string"


def test_archived_pages_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    payloads = [None, "", "é" * 499, "é" * 500, "x" * 999, "y" * 1000, "\r\n\r\n" * 300, "z" * 50_000]
    rows = [(i, rng.choice([None, "", f"http://a/{i}", "http://a/ b\n"]), rng.choice(payloads), "") for i in range(300)]
    rows += rows[:20] + [(500, "http://a/500", "y" * 1000, "")] * 2
    largest = defaultdict(int)
    for page_id, _, html, _ in rows:
        largest[html] = max(largest[html], page_id)

    def wanted(page_id, html):
        payload = (html or "").encode()
        revisits = len(payload) >= 1000 and page_id != largest[html]
        return (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisits else "response",
                largest[html] if revisits else None)

    manifest = warc.write_warc(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"), shards=3, file_bytes=5000)
    assert Counter(map(tuple, warc.read_warc(manifest, str(tmp_path / "a")).collect())) == Counter(
        wanted(r[0], r[2]) for r in rows)
    files = manifest.collect()
    assert max(f.number for f in files) > 0 and sum(f.records for f in files) == len(rows)
    for f in files:  # a file is closed by the record that takes it over the size
        assert f.bytes == (tmp_path / "a" / f.file).stat().st_size
        assert f.bytes > 5000 or f.number == max(g.number for g in files if g.shard == f.shard)


def test_archives_of_no_pages_and_of_a_used_folder(spark, tmp_path):
    folder, none = str(tmp_path / "none"), spark.createDataFrame([], PAGES)
    assert warc.read_warc(warc.write_warc(none, folder), folder).count() == 0
    with pytest.raises(AnalysisException):
        warc.write_warc(none, folder)


def test_single_documents_and_small_blocks_of_token_files(spark, tmp_path, monkeypatch):
    texts = [" ".join(["tok"] * n) for n in (0, 1, 5, 4000, 2, 0, 900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    manifest = token_store.write_tokens(docs, str(tmp_path), tokenizer_path())
    for row in manifest.collect():
        whole = list(token_store.read_file(str(tmp_path), row.file))
        assert len(whole) == row.documents
        assert [next(token_store.read_file(str(tmp_path), row.file, only=i)) for i in range(len(whole))] == whole
        monkeypatch.setattr(token_store, "BLOCK_BYTES", 30)
        assert list(token_store.read_file(str(tmp_path), row.file)) == whole
        monkeypatch.undo()


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    hidden = language_id.HIDDEN
    shapes = [(3 * hidden, 256), (3 * hidden, hidden)] * 2 + [(3, 2 * hidden), (3, 1)]
    network = language_id.ByteNetwork(["a", "b", "c"], [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes])
    windows, labels = rng.integers(97, 105, (12, 6)).astype(np.uint8), rng.integers(0, 3, 6)

    def loss() -> float:
        return -np.log(network.positions(windows)[0][:, labels, np.arange(6)].astype(float)).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        kept, length = weights.copy(), np.linalg.norm(gradient)
        sides = []
        for step in (0.02, -0.02):
            weights[:] = kept + step * gradient / length
            sides.append(loss())
        weights[:] = kept
        assert (sides[0] - sides[1]) / 0.04 == pytest.approx(length, rel=0.02)
