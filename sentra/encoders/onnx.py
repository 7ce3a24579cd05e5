"""Run a user-supplied transformer exported to ONNX, with mean pooling over real tokens.

The model takes ``input_ids``, ``attention_mask`` and, if it lists it,
``token_type_ids`` (int64, batch x length) and returns the last hidden layer (batch x length x dim). Padding is masked out of
the mean, so batching never changes a vector; texts are cut to ``max_tokens``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sentra.encoders.base import cached


def _session(path: str):
    import onnxruntime
    opts = onnxruntime.SessionOptions()
    opts.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(path, opts, providers=["CPUExecutionProvider"])


def _tokenizer(path: str, max_tokens: int):
    from tokenizers import Tokenizer
    tok = Tokenizer.from_file(path)
    tok.enable_truncation(max_tokens)
    tok.no_padding()
    return tok


def masked_mean(hidden: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean over the positions whose mask is 1."""
    m = mask.astype(np.float64)[:, :, None]
    return (hidden.astype(np.float64) * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1.0)


@dataclass(frozen=True)
class OnnxEncoder:
    model_path: str
    tokenizer_path: str
    dim: int
    max_tokens: int = 512
    batch_size: int = 32

    def encode(self, texts):
        sess = cached(("onnx", self.model_path), lambda: _session(self.model_path))
        tok = cached(("tok", self.tokenizer_path, self.max_tokens),
                     lambda: _tokenizer(self.tokenizer_path, self.max_tokens))
        enc = tok.encode_batch(list(texts))
        out = np.zeros((len(texts), self.dim))
        counts = np.array([len(e.ids) for e in enc], dtype=np.int64)
        order = np.argsort(counts, kind="stable")  # similar lengths share a batch
        for start in range(0, len(order), self.batch_size):
            idx = order[start:start + self.batch_size]
            width = int(counts[idx].max()) if len(idx) else 0
            ids = np.zeros((len(idx), width), dtype=np.int64)
            mask = np.zeros((len(idx), width), dtype=np.int64)
            for r, i in enumerate(idx):
                ids[r, :counts[i]] = enc[i].ids
                mask[r, :counts[i]] = 1
            inputs = {"input_ids": ids, "attention_mask": mask, "token_type_ids": np.zeros_like(ids)}
            hidden = sess.run(None, {i.name: inputs[i.name] for i in sess.get_inputs()})[0]
            out[idx] = masked_mean(hidden, mask)
        return out, counts
