import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, load, to_tuples, read_parquet_rows
from zvirka.llm import jobs, recipe
from zvirka.llm.tables import get_tokenizer_path
from zvirka.llm.token_store import read_token_store, write_token_store
from zvirka.llm.word_encoder import WordEncoder

ROWS = [(7 * i % 400, generate_text(i, 30)) for i in range(400)] + [
    (500, "Say <|endoftext|>, it's... e\u0301!"),
    *EDGE_CASE_ROWS,
]
FRAGMENTS = [
    *"aZ'sé\u0301Σр語😀1.,!?|< \t\n\x0b\x1c\x85\u00a0\u2003",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(texts, name=recipe.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def write(spark, folder, rows, end_id=2):
    write_token_store(
        documents(spark, rows),
        str(folder),
        get_tokenizer_path(recipe.WORD_TOKENIZER),
        end_id,
        shard_text_bytes=200_000,
    )
    return folder


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("tokens") / "a store", ROWS)


@pytest.fixture(scope="module", params=[recipe.WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, WordEncoder(tokenizer.to_str(), 2)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, store):
    stored_rows = sorted(
        to_tuples(read_token_store(spark, str(store))), key=lambda row: row[1]
    )
    doc_ids, starts, token_ids = zip(*stored_rows)
    assert list(doc_ids) == sorted(
        (i for i, _ in ROWS), key=lambda i: (i is None, i or 0)
    )
    assert list(starts) == [0, *accumulate(map(len, token_ids[:-1]))]
    expected = zip((i for i, _ in ROWS), reference_token_ids(text for _, text in ROWS))
    assert sorted(zip(doc_ids, token_ids), key=repr) == sorted(expected, key=repr)


def test_filtered_read_returns_only_matching_documents(spark, store):
    filtered_df = read_token_store(spark, str(store), "doc_id IN (7, 21)").select(
        "doc_id", "ids"
    )
    assert_rows_equal(
        filtered_df,
        list(
            zip(
                (7, 21),
                reference_token_ids([generate_text(1, 30), generate_text(3, 30)]),
            )
        ),
    )


def test_shards_are_plain_zstd_and_dictionary_improves_compression(store):
    dictionary = zstandard.ZstdCompressionDict(
        read_parquet_rows(store / "manifest")[0]["dictionary"]
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    index = read_parquet_rows(store / "index")
    shards = {path.name: path.read_bytes() for path in (store / "shards").iterdir()}
    assert len(shards) > 1
    decompressed = (
        decompressor.stream_reader(io.BytesIO(data), read_across_frames=True).read()
        for data in shards.values()
    )
    assert sum(map(len, decompressed)) == 2 * sum(row["n_tokens"] for row in index)
    frames = [
        shards[row["file"]][row["offset"] :][: row["length"]]
        for row in index
        if row["doc_id"] in range(400)
    ]
    without_dictionary = (
        zstandard.compress(decompressor.decompress(frame)) for frame in frames
    )
    assert sum(map(len, frames)) < 0.9 * sum(map(len, without_dictionary))


@pytest.mark.parametrize(
    ("position", "complaint"), [(10, "dictionary"), (-1, "checksum")]
)
def test_detects_corrupted_shard(spark, tmp_path, position, complaint):
    [shard] = (write(spark, tmp_path, [(1, "some words")]) / "shards").iterdir()
    data = bytearray(shard.read_bytes())
    data[position] ^= 1  # Flip one bit to corrupt the shard.
    shard.write_bytes(data)
    with pytest.raises(PythonException, match=complaint):
        read_token_store(spark, str(tmp_path)).collect()


def test_supports_32_bit_token_ids_and_ignores_orphaned_shards(spark, tmp_path):
    write(spark, tmp_path, [(1, "")], end_id=70_000)
    (tmp_path / "shards" / "00000000-lost.zst").write_bytes(b"half a file")
    assert_rows_equal(read_token_store(spark, str(tmp_path)), [(1, 0, [70_000])])


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    assert read_token_store(spark, str(write(spark, tmp_path, []))).isEmpty()
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, [(1, "new")])


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=20,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    encoded = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    assert encoder.by_word
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    encoder = WordEncoder(tokenizer.to_str(), 4)
    assert not encoder.by_word
    [encoded] = encoder.encode(pa.array([b"one, two"])).to_pylist()
    assert np.frombuffer(encoded, "<u4").tolist() == tokenizer.encode("one, two").ids


def test_job_matches_reference_tokenizer(spark, small_data):
    doc_ids, texts = zip(
        *sorted(to_tuples(load(small_data, "documents").select(["doc_id", "text"])))
    )
    token_ids = reference_token_ids(texts)
    checksums = (
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    )
    expected = zip(
        doc_ids, [0, *accumulate(map(len, token_ids))], map(len, token_ids), checksums
    )
    assert_rows_equal(jobs.stored_token_checksums(spark, small_data), list(expected))


@pytest.mark.parametrize("n_words", [500, 5_000])
def test_trains_dictionary_regardless_of_text_length(spark, tmp_path, n_words):
    store = write(spark, tmp_path, [(i, generate_text(i, n_words)) for i in range(60)])
    (manifest,) = read_parquet_rows(store / "manifest")
    assert (
        len(manifest["dictionary"]) > 30_000
        and zstandard.ZstdCompressionDict(manifest["dictionary"]).dict_id()
    )
