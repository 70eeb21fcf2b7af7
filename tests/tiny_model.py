"""A synthetic ONNX entailment model whose score increases with the word overlap between a text and a hypothesis."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single protobuf message field."""
    if isinstance(value, int):
        return _encode_varint(field_number * 8) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number * 8 + 2) + _encode_varint(len(payload)) + payload


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_field(
        1,
        b"".join(_encode_field(1, name) for name in inputs)
        + _encode_field(2, output)
        + _encode_field(4, op_type),
    )


def _weights(name: str, values: np.ndarray) -> bytes:
    shape = b"".join(_encode_field(1, size) for size in values.shape)
    data_type = _INT64 if values.dtype == np.int64 else _FLOAT
    return _encode_field(
        5,
        shape
        + _encode_field(2, data_type)
        + _encode_field(8, name)
        + _encode_field(9, values.tobytes()),
    )


def _encode_tensor(name: str, data_type: int) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, data_type))
    )


def write_tiny_model(model_dir: Path, words: list[str]) -> None:
    """Write a model, tokenizer and configuration with a vocabulary limited to ``words`` and the special tokens."""
    vocabulary = ["[PAD]", "[UNK]", "[SEP]", *words]
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(vocabulary)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "$A", "$A [SEP] $B:1", [("[SEP]", 2)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"label2id": {"NEUTRAL": 0, "ENTAILMENT": 1}})
    )

    graph = [
        _encode_node("Gather", ["one_hot", "input_ids"], "tokens"),
        _encode_node("ReduceSum", ["tokens", "token_axis"], "summed"),
        _encode_node("Squeeze", ["summed", "token_axis"], "counts"),
        _encode_node("Mul", ["counts", "counts"], "squares"),
        _encode_node("MatMul", ["squares", "to_classes"], "logits"),
        _encode_field(2, "shared_words"),
        _weights(
            "one_hot", np.eye(len(vocabulary), len(words), k=-3, dtype=np.float32)
        ),
        _weights("token_axis", np.array([1], np.int64)),
        _weights("to_classes", np.array([[0, 1]] * len(words), np.float32)),
        _encode_field(11, _encode_tensor("input_ids", _INT64)),
        _encode_field(12, _encode_tensor("logits", _FLOAT)),
    ]
    ir_version = _encode_field(1, 8)
    opset_import = _encode_field(8, _encode_field(2, 13))
    (model_dir / "model.onnx").write_bytes(
        ir_version + _encode_field(7, b"".join(graph)) + opset_import
    )
