"""The columns that the corpus queries return, in their order, and their digests against plain code."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_duplicates import components, made_up_documents, removed_bytes
from trailmart.llm import queries

COLUMNS = {
    queries.document_quality: "doc_id held_out score predicted",
    queries.page_verdicts: "page_id host path rule verdict trust distrust",
    queries.document_tokens: "doc_id n_bytes n_tokens over_limit",
    queries.document_toxicity: "doc_id held_out score predicted spans",
    queries.documents_without_repeats: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.document_components: "doc_id n_shingles component_id kept",
    queries.benchmark_leaks: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.document_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept ratio",
    queries.vector_code_digests: "vec_id code error label_error codebooks_sha256",
    queries.whole_document_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
}


@pytest.mark.parametrize("query", COLUMNS)
def test_columns_keep_their_order(spark, data_root, query):
    assert query(spark, f"{data_root}/sf0.001").columns == COLUMNS[query].split()


@pytest.fixture(scope="module")
def docs():
    return made_up_documents(5) | {900: "long " * 3000}


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """A folder with made-up documents and, as benchmark items, pieces of them."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(items(docs).items()), "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def items(docs):
    long = [t for t in docs.values() if t and len(t.split()) > 40]
    return {"b": " ".join(long[0].split()[3:20]), "a": " ".join(long[5].split()[:12]), "c": "One", "d": None, "e": "never there"}


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_token_counts_equal_those_of_the_tokenizer(spark, docs, folder):
    encode = tokenizer("word_bpe_49k.json").encode
    count = lambda text: len(encode(text or "", add_special_tokens=False).ids)
    want = {d: (len((t or "").encode()), count(t), count(t) > 2048) for d, t in docs.items()}
    assert rows_of(queries.document_tokens(spark, folder)) == want


def test_digests_of_documents_without_repeats(spark, docs, folder):
    want = {}
    for doc_id, removed in removed_bytes(docs, 100).items():
        data = (docs[doc_id] or "").encode()
        want[doc_id] = (len(data), len(removed), sum(i - 1 not in removed for i in removed),
                        sha256(bytes(b for i, b in enumerate(data) if i not in removed)))
    assert rows_of(queries.documents_without_repeats(spark, folder)) == want


def test_components_keep_their_first_document(spark, docs, folder):
    want = {d: (size, first, d == first) for d, (size, first) in components(docs, 2, 80).items()}
    assert rows_of(queries.document_components(spark, folder)) == want


def test_leaks_equal_a_search_of_every_window(spark, docs, folder):
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = {}
    for doc_id, text in docs.items():
        own, hit, found = words(text), set(), set()
        for name, item in ((n, words(t)) for n, t in items(docs).items()):
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(name)
        want[doc_id] = (len(own), len(hit), len(found), sha256(",".join(sorted(found)).encode()), bool(hit))
    assert rows_of(queries.benchmark_leaks(spark, folder)) == want


@pytest.mark.parametrize("query, end", [(queries.packed_sequences, 1), (queries.whole_document_sequences, 0)])
def test_pieces_hold_every_token_once(spark, docs, folder, query, end):
    encode = tokenizer("byte_bpe_50k.json").encode
    pieces = sorted(query(spark, folder).collect(), key=lambda r: (r.doc_id, r.start))
    reached = dict.fromkeys(docs, 0)
    ids = {d: encode(t or "", add_special_tokens=False).ids + [end] for d, t in docs.items()}
    for r in pieces:
        assert r.start == reached[r.doc_id]
        reached[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4").tobytes())
    assert reached == {d: len(i) for d, i in ids.items()}
