"""Zero-shot classification with a pretrained NLI model, scoring each label by entailment of a hypothesis about it.

Follows Yin et al., "Benchmarking Zero-shot Text Classification" (EMNLP 2019).
"""

from __future__ import annotations

import importlib.util
import json
from itertools import batched
from pathlib import Path

import numpy as np

from reeltide.learning.scorers import BatchModel, BatchScorer

_OPTIONAL_PACKAGES = ("onnxruntime", "tokenizers")
# Maps each model input name to the corresponding attribute of a tokenizer encoding.
_MODEL_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}
_WINDOWS_PER_CALL = 32


def load_pretrained_scorer(
    model_dir: str, hypothesis: str = "This video is about {}.", max_tokens: int = 512
) -> BatchScorer:
    """A scorer from ``model.onnx``, ``tokenizer.json`` and ``config.json`` in a folder that every executor can open.

    A text longer than the model's ``max_tokens`` is read in overlapping windows, and each label takes its best one.
    """
    missing = [
        name for name in _OPTIONAL_PACKAGES if importlib.util.find_spec(name) is None
    ]
    if missing:
        raise ImportError(
            f"scoring with a pretrained model needs {' and '.join(missing)} on every executor"
        )

    def load_model() -> BatchModel:
        ort, tokenizers = map(importlib.import_module, _OPTIONAL_PACKAGES)
        config = json.loads(Path(model_dir, "config.json").read_text(encoding="utf-8"))
        entailment_id = {
            name.lower(): label_id for name, label_id in config["label2id"].items()
        }["entailment"]
        tokenizer = tokenizers.Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(
            max_tokens, stride=max_tokens // 8, strategy="only_first"
        )
        options = ort.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = ort.InferenceSession(f"{model_dir}/model.onnx", options)
        input_attrs = {
            node.name: _MODEL_INPUTS[node.name] for node in session.get_inputs()
        }

        def compute_entailment_logits(windows: tuple) -> np.ndarray:
            max_length = max(map(len, windows))
            for window in windows:
                window.pad(max_length, pad_id=config.get("pad_token_id", 0))
            feed = {
                name: np.array([getattr(w, attr) for w in windows], np.int64)
                for name, attr in input_attrs.items()
            }
            return session.run(None, feed)[0][:, entailment_id]

        def score_texts(texts: list[str], labels: list[str]) -> np.ndarray:
            pairs = tokenizer.encode_batch(
                [(text, hypothesis.format(label)) for text in texts for label in labels]
            )
            indexed_windows = [
                (i, window)
                for i, pair in enumerate(pairs)
                for window in (pair, *pair.overflowing)
            ]
            max_logits = np.full(len(pairs), -np.inf)
            for batch in batched(
                sorted(indexed_windows, key=lambda entry: len(entry[1])),
                _WINDOWS_PER_CALL,
            ):
                pair_indices, windows = zip(*batch, strict=True)
                np.maximum.at(
                    max_logits, list(pair_indices), compute_entailment_logits(windows)
                )
            logits = max_logits.reshape(len(texts), len(labels))
            return np.exp(logits - logits.max(axis=1, keepdims=True))

        return score_texts

    return BatchScorer(Path(model_dir).name, load_model)
