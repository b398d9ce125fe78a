import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stormledger.llm import chunks, queries
from stormledger.llm.corpus import resolve_tokenizer_path
from stormledger.llm.token_counts import BytePairEncoder, count_tokens
from tests.comparing import ordered
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *" \n\t\r'.1aé\xa0 ́",
    "  ",
    "the",
    "'s",
    "ΟΣ",
    "<|endoftext|>",
    "<|",
    "aaaa",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), BytePairEncoder(tokenizer_json)


def expected_counts(rows, max_tokens):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    for doc_id, text in rows:
        count = len(tokenizer.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), count, count > max_tokens


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=20))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, counts = chunks.ChunkCache(encoder.encode).ids(
        pa.array(["skipped", *texts])[1:]
    )
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_encodes_each_chunk_once_until_full(monkeypatch):
    encode_calls = []

    def fake_encode(texts):
        encode_calls.append(texts)
        return np.array([len(text) for text in texts]), np.ones(len(texts), np.int64)

    cache = chunks.ChunkCache(fake_encode)
    assert cache.counts(pa.array(["a bb bb", "", "a"])).tolist() == [3, 0, 1]
    assert cache.ids(pa.array(["a ccc bb"]))[0].tolist() == [1, 4, 3]
    monkeypatch.setattr(chunks, "_CACHE_BYTES", 0)
    assert cache.ids(pa.array(["a bb"]))[0].tolist() == [1, 3]
    assert encode_calls == [["a", " bb"], [" ccc"], ["a", " bb"]]


def test_edge_cases_long_texts_and_token_limit(spark):
    rng = random.Random(10)
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 20,
        "a " * 21,
        generate_text(rng, 100_000),
        generate_text(rng, 5_000).replace(" ", ""),
        "a" * 100_001,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    assert ordered(count_tokens(documents(spark, rows), path, 20)) == ordered(
        expected_counts(rows, 20)
    )
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(resolve_tokenizer_path(queries.COUNTING_TOKENIZER)).read_text("utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError):
        BytePairEncoder(json.dumps(config))


def test_sample_documents_match_reference_counts(spark, small_dir):
    rows = queries.read(spark, small_dir).select("doc_id", "text").collect()
    assert ordered(queries.document_tokens(spark, small_dir)) == ordered(
        expected_counts(rows, 2_048)
    )
