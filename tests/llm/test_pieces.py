import hashlib
import os
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from marketlake.llm import jobs, pieces
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_rows, write_corpus
from tests.support import get_physical_plan, sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "a",
    "aa",
    "the",
    "ing",
    "\n",
    "\r",
    "=",
    "-",
    "<s>",
    "<0x41>",
    "é",
    "\U0001f9ea",
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.load_model(jobs.PIECE_MODEL)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(library, model, texts):
    expected = library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert model.decode(encoded).to_pylist() == [
        library.decode(ids) for ids in expected
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([1, 2, 35, 172, 198, 29871])),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(library, model, id_lists):
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


@pytest.mark.parametrize("length", [17, 199, 200, 5_000])
def test_encodes_long_words_and_repeated_characters(library, model, length):
    random_word = "".join(random.Random(length).choices("etaoinshr", k=length))
    texts = [
        " " * length,
        "=" * length,
        "ab" * length,
        random_word,
        " " * length + random_word,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


def test_job_matches_sentencepiece_on_sample_and_edge_case_rows(
    spark, library, medium_data, tmp_path
):
    rows = read_rows(medium_data) + EDGE_CASE_ROWS
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        ] += 1
    result_df = jobs.encode_and_decode(spark, write_corpus(tmp_path, documents=rows))
    assert Counter(sorted_rows(result_df)) == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_id_columns_round_trip_and_invalid_ids_decode_as_unknown(spark, model):
    docs = make_documents(spark, [(1, " Grüße,  世界"), (2, None)]).withColumn(
        "ids", pieces.encode(col("text"), model)
    )
    assert sorted_rows(docs.select("doc_id", pieces.decode(col("ids"), model))) == [
        (1, " Grüße,  世界"),
        (2, ""),
    ]
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 99_999],)], "ids array<int>"
    )
    assert sorted_rows(invalid_ids_df.select(pieces.decode(col("ids"), model))) == [
        ("",),
        (" ⁇ " * 3,),
    ]
    assert pieces.tokenize(make_documents(spark, []), model).collect() == []
