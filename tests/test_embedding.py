import random
import sys
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from embedmill.models import (
    EncoderConfig,
    OnnxEncoder,
    OrderProbeEncoder,
    PieceSumEncoder,
    SavedModelEncoder,
    Vocabulary,
)
from embedmill.models.encoder import encode, encode_and_average
from embedmill.operators.embedding import (
    embed_documents,
    embed_features,
    embed_sentences,
    embed_tokenized,
    embed_with_models,
    encode_sentences,
)
from embedmill.operators.features import document_features, split_sentences, tokenize
from embedmill.operators.pooling import mean_pool
from tests.brute_force import field, probe_vector
from tests.compare import assert_same_rows, plan_nodes, collect_rows

TOKEN_LISTS = pa.list_(pa.int32())


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    words = "The It cat plays running café dog . . ! \n".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(80)]
    texts += ["It runs. " * 300, "cat " * 700, None, " "]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, summary string")


def test_document_embedding_is_mean_of_sentence_embeddings(spark, config):
    texts = ["The cat plays. It runs!", "It runs!", " ", None]
    embedded_df = embed_documents(
        spark.createDataFrame([(t,) for t in texts], "summary string"), config
    )
    assert [row[1:] for row in collect_rows(embedded_df)] == [
        (2, [0.3671875, -0.2734375, 0.08984375, 0.453125]),
        (1, [0.2890625, -0.4296875, 0.859375, 0.140625]),
        (0, None),
        (0, None),
    ]


def test_all_operators_use_configured_abbreviations(spark, config):
    custom_config = replace(config, prefixes=("plays",), name="own")
    documents = spark.createDataFrame([("The cat plays. It runs!",)], "summary string")
    expected = list(probe_vector([2, 6, 7, 8, 9, 4, 12, 13, 9, 5, 3], 4))
    results = [
        embed_documents(documents, custom_config),
        embed_sentences(documents, custom_config),
    ]
    results.append(embed_with_models(documents, [custom_config]))
    assert [row[-1] for result in results for row in collect_rows(result)] == [
        expected
    ] * 3
    with pytest.raises(ValueError, match="same abbreviations"):
        embed_with_models(documents, [config, custom_config])


def test_embedding_plan_has_one_udf_node_and_no_shuffle(documents, config):
    nodes = plan_nodes(embed_documents(documents, config))
    assert nodes.count("ArrowEvalPython") == 1 and "Exchange" not in nodes


@pytest.mark.parametrize("sentences_per_part", [3, 1024])
def test_composed_sentence_operators_match_embed_documents(
    documents, config, sentences_per_part
):
    expected = [
        row
        for row in collect_rows(embed_documents(documents, config).drop("summary"))
        if row[1]
    ]
    tokenized_df = tokenize(split_sentences(documents), config.vocabulary).repartition(
        5
    )
    pooled_df = mean_pool(
        encode_sentences(tokenized_df, config), ["doc_id"], "pooled_output", 4
    )
    assert_same_rows(pooled_df, expected)
    assert_same_rows(
        embed_tokenized(tokenized_df, config, sentences_per_part).drop("n_truncated"),
        expected,
    )


def test_multi_model_embeddings_match_single_model_embeddings(documents, config):
    reversed_vocabulary = Vocabulary(config.vocabulary.pieces[::-1])
    configs = [
        config,
        replace(config, name="short", max_seq_len=5),
        EncoderConfig(OrderProbeEncoder(2), reversed_vocabulary, width=2, name="other"),
    ]
    expected = [
        (doc_id, model_config.name, vector)
        for model_config in configs
        for doc_id, _, _, vector in collect_rows(
            embed_documents(documents, model_config)
        )
    ]
    assert_same_rows(
        embed_with_models(documents, configs).drop("summary", "n_truncated"), expected
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    docs=st.lists(
        st.lists(
            st.none() | st.lists(st.integers(0, 2**31 - 1), max_size=9), min_size=1
        )
    ),
    max_seq_len=st.integers(2, 12),
    chunk_size=st.integers(1, 5),
    batch_size=st.integers(1, 9),
)
def test_batch_and_chunk_sizes_do_not_affect_embeddings(
    config, docs, max_seq_len, chunk_size, batch_size
):
    sized_config = replace(
        config, max_seq_len=max_seq_len, chunk_size=chunk_size, batch_size=batch_size
    )
    expected = [
        np.mean(
            [probe_vector([2, *(ids or [])[: max_seq_len - 2], 3], 4) for ids in doc],
            axis=0,
        )
        for doc in docs
    ]
    actual = encode_and_average(pa.array(docs, pa.list_(TOKEN_LISTS)), sized_config)
    assert actual.tolist() == np.float32(expected).tolist()


def test_encoder_receives_deduplicated_sorted_padded_chunks(config):
    calls = []

    def recording_encoder(word_ids, mask, type_ids):
        assert (
            word_ids.dtype == mask.dtype == type_ids.dtype == np.int32
            and not type_ids.any()
        )
        calls.append((word_ids.tolist(), mask.tolist()))
        return np.zeros((len(word_ids), 4))

    sentences = pa.array([[7], [7, 8, 9, 10], None, [7], []], TOKEN_LISTS)
    encode(
        sentences,
        replace(config, encoder=recording_encoder, chunk_size=2, max_seq_len=5),
    )
    assert calls == [
        ([[2, 7, 8, 9, 3], [2, 7, 3, 0, 0]], [[1, 1, 1, 1, 1], [1, 1, 1, 0, 0]]),
        ([[2, 3]], [[1, 1]]),
    ]


def test_long_sentence_does_not_inflate_chunk_padding(config):
    shapes = []

    def recording_encoder(word_ids, mask, type_ids):
        shapes.append(word_ids.shape)
        return np.zeros((len(word_ids), 4))

    sentences = pa.array(
        [[7] * 600, *([token] * 10 for token in range(60))], TOKEN_LISTS
    )
    encode(sentences, replace(config, encoder=recording_encoder))
    assert shapes == [(1, 512), (50, 12), (10, 12)]


def test_output_width_mismatch_fails_job(documents, config):
    with pytest.raises(PythonException, match="configured width is 5"):
        embed_documents(documents, replace(config, width=5)).collect()


def write_weights(path, weights):
    columns = {
        "model_name": ["m"] * len(weights),
        "piece_no": range(len(weights)),
        "weights": list(weights),
    }
    pq.write_table(pa.table(columns), path)


def test_piece_sum_encoder_skips_padding_and_unknown_ids_and_clips_output(
    spark, tmp_path, vocabulary
):
    weights = np.float32([[i / 16, -1 / 16] for i in range(1, 15)])
    write_weights(tmp_path / "w", weights)
    config = EncoderConfig(
        PieceSumEncoder.from_table(tmp_path / "w", "m"), vocabulary, width=2
    )
    vectors = encode(pa.array([[], [13, 13], [1, -1, 14, 999]], TOKEN_LISTS), config)
    assert (vectors * 16).tolist() == [[7, -2], [16, -4], [9, -3]]


@pytest.mark.parametrize("largest_multiple", [127, 129, 4001])
def test_long_piece_sums_are_exact_for_int8_and_wider_weights(
    tmp_path, vocabulary, largest_multiple
):
    weights = (
        np.float32([[largest_multiple, -largest_multiple, i] for i in range(14)])
        / 2**22
    )
    write_weights(tmp_path / "w", weights)
    config = EncoderConfig(
        PieceSumEncoder.from_table(tmp_path / "w", "m"), vocabulary, width=3
    )
    sentences = [[7] * 510, [9, 11] * 150, [5]]
    expected = [
        weights[[2, *ids, 3]].sum(axis=0, dtype=float).tolist() for ids in sentences
    ]
    assert encode(pa.array(sentences, TOKEN_LISTS), config).tolist() == expected


def test_overwritten_model_file_is_reloaded(spark, tmp_path, vocabulary):
    for width in (2, 3):
        write_weights(tmp_path / "w", np.zeros((14, width), np.float32))
        config = EncoderConfig(
            PieceSumEncoder.from_table(tmp_path / "w", "m"), vocabulary, width
        )
        assert encode(pa.array([[7]], TOKEN_LISTS), config).shape == (1, width)


@pytest.mark.parametrize("in_steps", [False, True])
def test_embed_features_matches_embed_documents(documents, config, in_steps):
    features_df = document_features(
        documents.selectExpr("*", "'x' AS genre"), config.vocabulary
    ).drop("summary")
    columns = ["doc_id", "summary_average_embeddings"]
    embedded_df = embed_features(features_df, config, in_steps=in_steps)
    assert_same_rows(
        embedded_df.select(columns),
        collect_rows(embed_documents(documents, config).select(columns)),
    )


def build_masked_sum_model(weights: np.ndarray, ids_name: str, mask_name: str) -> bytes:
    """Build an ONNX model with int64 inputs that sums the `weights` rows of tokens whose mask is set."""

    def make_node(op_type, inputs, output, attribute=b""):
        node_fields = (
            b"".join(field(1, name) for name in inputs)
            + field(2, output)
            + field(4, op_type)
        )
        return field(1, node_fields + (attribute and field(5, attribute)))

    def make_value_info(field_number, name, element_type):
        return field(
            field_number, field(1, name) + field(2, field(1, field(1, element_type)))
        )

    shape = b"".join(field(1, size) for size in weights.shape)
    graph = [
        field(
            5, shape + field(2, 1) + field(8, "weights") + field(9, weights.tobytes())
        ),
        make_node("Gather", ["weights", ids_name], "rows"),
        make_node(
            "Cast", [mask_name], "kept", field(1, "to") + field(3, 1) + field(20, 2)
        ),
        make_node(
            "Einsum",
            ["kept", "rows"],
            "sum",
            field(1, "equation") + field(4, "bl,bld->bd") + field(20, 3),
        ),
        make_value_info(11, ids_name, 7),
        make_value_info(11, mask_name, 7),
        make_value_info(12, "sum", 1),
    ]
    return field(1, 8) + field(7, b"".join(graph)) + field(8, field(2, 17))


def test_onnx_encoder_matches_numpy_reference(documents, config, tmp_path):
    weights = np.float32(np.random.default_rng(0).integers(-9, 9, (14, 4)))
    (tmp_path / "m.onnx").write_bytes(
        build_masked_sum_model(weights, "input_ids", "attention_mask")
    )
    onnx_config = replace(
        config, encoder=OnnxEncoder.from_file(tmp_path / "m.onnx", output_name="sum")
    )
    numpy_config = replace(
        config,
        encoder=lambda ids, mask, _: (weights[ids] * mask[..., None]).sum(axis=1),
    )
    assert_same_rows(
        embed_documents(documents, onnx_config),
        collect_rows(embed_documents(documents, numpy_config)),
    )


def test_onnx_encoder_rejects_unknown_inputs(spark, tmp_path):
    (tmp_path / "m.onnx").write_bytes(
        build_masked_sum_model(np.zeros((2, 2), "f4"), "pixels", "input_mask")
    )
    with pytest.raises(ValueError, match="wants an input 'pixels'"):
        OnnxEncoder.from_file(tmp_path / "m.onnx").load()


def test_saved_model_receives_named_inputs_in_inference_mode(
    spark, config, tmp_path, monkeypatch
):
    def fake_model(feed, training):
        assert training is False
        inputs = feed["input_word_ids"], feed["input_mask"], feed["input_type_ids"]
        return {"pooled_output": config.encoder(*inputs), "sequence_output": None}

    # TensorFlow is mocked, so this tests only the adapter, not a real model.
    mock_tf = Mock(constant=np.array, **{"saved_model.load.return_value": fake_model})
    monkeypatch.setitem(sys.modules, "tensorflow", mock_tf)
    with pytest.raises(FileNotFoundError):
        SavedModelEncoder.from_folder(tmp_path)
    (tmp_path / "saved_model.pb").touch()
    saved_model_config = replace(
        config, encoder=SavedModelEncoder.from_folder(tmp_path), chunk_size=2
    )
    sentences = pa.array([[7], [7, 8, 9], None], TOKEN_LISTS)
    assert (
        encode(sentences, saved_model_config).tolist()
        == encode(sentences, config).tolist()
    )
    mock_tf.saved_model.load.assert_called_once_with(str(tmp_path))
