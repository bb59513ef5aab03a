import random
import struct
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import col

from helpside.llm import queries
from helpside.llm.batches import BATCH_BYTES_SETTING
from helpside.llm.piece_lattice import decode, encode
from helpside.llm.piece_model import load_piece_model
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_corpus, words

NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def model():
    return load_piece_model(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        queries.tokenizer_file(queries.PIECE_MODEL)
    )


def write_unigram_model(
    path, scores: dict[str, float], squeezes_spaces: bool = False
) -> str:
    """Write a unigram model with synthetic scores in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    entries = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    ]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    normalizer = encode_field(3, b"\x18\x01\x20" + bytes([squeezes_spaces]))
    path.write_bytes(b"".join(entries) + unigram_with_byte_fallback + normalizer)
    return str(path)


@pytest.fixture
def small_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 7)
    spark.conf.set(BATCH_BYTES_SETTING, 1000)
    yield
    spark.conf.unset(conf_key)
    spark.conf.unset(BATCH_BYTES_SETTING)


def round_trip(spark, rows, model, **options) -> list:
    encoded_df = encode(
        make_corpus(spark, rows), model, ["doc_id", "text", "block", "ids"], **options
    )
    results = encoded_df.withColumn("decoded", decode(col("ids"), model)).collect()
    assert to_multiset(results, "doc_id", "text") == Counter(rows)
    assert all(
        row.decoded == (row.text or "") and row.block == "extra" for row in results
    )
    return results


def test_bpe_ids_match_sentencepiece(spark, model, library):
    rng = random.Random(0)
    pieces = model.pieces["piece"].to_pylist()
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(400)]
    texts += ["".join(rng.choices("aaeeltn  .-=\n", k=60)) for _ in range(300)]
    texts += [
        f"a{char * n}{suffix}"
        for char in " =a"
        for n in range(40)
        for suffix in ("", "b")
    ]
    for row in round_trip(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, (-1, "a▁b")], model
    ):
        assert row.ids == library.encode(row.text or "") or "▁" in row.text


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    pieces = {
        *"abc▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(90)),
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
    path = write_unigram_model(tmp_path / "model", scores)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(path)
    texts = ["".join(rng.choices("aabbcc  é", k=length % 50)) for length in range(300)]
    for row in round_trip(spark, list(enumerate(texts)), load_piece_model(path)):
        # Ignore order: segmentations with the same pieces tie on score, so either is valid.
        assert sorted(row.ids) == sorted(reference_tokenizer.encode(row.text))


def test_long_spans_without_safe_split_point_match_sentencepiece(spark, model, library):
    # Synthetic separator lines and letter sequences.
    rng = random.Random(0)
    texts = [char * n for char in "=-. a" for n in (511, 512, 513, 600, 5001)]
    texts += [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("acgt", "enä")
        for n in (2000, 50_000)
    ]
    for row in round_trip(spark, list(enumerate(texts)), model):
        assert row.ids == library.encode(row.text)


def test_unigram_model_encodes_long_spans_without_chunking(spark, tmp_path):
    scores = {
        "▁": -1,
        "a": -4,
        "b": -4,
        "aba": -2.5,
        "bab": -2.25,
        "aéa": -1,
        "aaaaaaa": -3,
    }
    path = write_unigram_model(tmp_path / "model", scores)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(path)
    texts = ["ab" * 900, "a" * 7000, "aé" * 400]
    for row in round_trip(spark, list(enumerate(texts)), load_piece_model(path)):
        assert sorted(row.ids) == sorted(reference_tokenizer.encode(row.text))


def test_multi_batch_blocks_match_sentencepiece(spark, model, library, small_batches):
    rng, vocabulary = random.Random(0), words(0, 300)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.choice([0, 0, 1, 40])))
        for _ in range(600)
    ]
    for row in round_trip(spark, list(enumerate(texts)), model, block_bytes=5000):
        assert row.ids == library.encode(row.text)


def test_rejects_model_with_lossy_normalization(tmp_path):
    with pytest.raises(ValueError):
        load_piece_model(
            write_unigram_model(tmp_path / "model", {"a": -1}, squeezes_spaces=True)
        )


def test_decode_handles_special_invalid_and_missing_ids(spark, model, library):
    cases = [
        ([1, *library.encode("Hi you"), 2, 99_999, -1],),
        ([3 + 0xC3],),
        ([],),
        (None,),
    ]
    decoded_df = spark.createDataFrame(cases, "ids array<int>").select(
        decode(col("ids"), model)
    )
    assert [row[0] for row in decoded_df.collect()] == ["Hi you", "�", "", None]


def test_sample_corpus_ids_match_sentencepiece(spark, data_dir, library):
    texts = dict(queries.read_corpus(spark, data_dir)["doc_id", "text"].collect())
    rows = queries.sentencepiece_ids(spark, data_dir).collect()
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip for row in rows)


def test_encode_handles_empty_input_and_null_text(spark, model):
    assert encode(make_corpus(spark, []), model).collect() == []
    assert encode(make_corpus(spark, [(1, None)]), model).collect() == [(1, [])]
