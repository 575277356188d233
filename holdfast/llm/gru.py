"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from holdfast.functions.batches import logistic, row_slices

PADDING = -1

_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class AttentiveGru:
    """A binary classifier that maps a window of tokens to a logit.

    Tokens are row indices into an embedding table, and windows are right-padded with ``PADDING``. The leading axes
    of the recurrent weights are the gate (update, reset, candidate) and the direction (forward, backward).
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, n_inputs: int, n_hidden: int, rng: np.random.Generator
    ) -> AttentiveGru:
        """Create a network with randomly initialised weights."""
        weights = {
            "input": rng.normal(0, n_inputs**-0.5, (3, 2, n_inputs, n_hidden)),
            "recurrent": rng.normal(
                0, 0.3 * n_hidden**-0.5, (3, 2, n_hidden, n_hidden)
            ),
            "gate_bias": np.zeros((3, 2, 1, n_hidden)),
            "attention": np.zeros((2, n_hidden, 1)),
            "output": rng.normal(0, n_hidden**-0.5, (2, n_hidden, 1)),
            "output_bias": np.zeros(1),
        }
        return cls({name: array.astype(np.float32) for name, array in weights.items()})

    def log_odds(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each window. Embeddings are projected only once per distinct token."""
        projected = self._project(embeddings)
        logits = np.empty(len(windows))
        for batch in row_slices(len(windows), 1, _WINDOW_BATCH_SIZE):
            logits[batch] = self._pool(
                self._recur(projected, windows[batch]), windows[batch]
            )[0]
        return logits

    def gradients(
        self,
        embeddings: np.ndarray,
        windows: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> tuple[dict, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the weights and the embeddings.

        ``sample_weight`` scales each window's contribution to the loss.
        """
        weights, tape = self.weights, []
        states = self._recur(self._project(embeddings), windows, tape)
        logits, attention, token_logits = self._pool(states, windows)
        grad_logits = (
            sample_weight * (logistic(logits) - labels) / len(labels)
        ).astype(states.dtype)
        grad_token_logits = _stack_bidirectional(attention * grad_logits)[..., None]
        grad_attn_scores = _stack_bidirectional(
            attention * (token_logits + weights["output_bias"] - logits) * grad_logits
        )[..., None]
        grad_states = (
            grad_token_logits * weights["output"].mT
            + grad_attn_scores * weights["attention"].mT
        )

        grad_projected, grad_recurrent = np.empty(
            (2, len(tape), 3, *states.shape[1:]), states.dtype
        )
        grad_state = np.zeros_like(states[0])
        for step, (prev_state, (update, reset), hidden_proj, candidate) in reversed(
            list(enumerate(tape))
        ):
            grad_state += grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_projected[step, 0] = (
                grad_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            grad_projected[step, 1] = (
                grad_candidate * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_projected[step, 2] = grad_candidate
            grad_recurrent[step, :2], grad_recurrent[step, 2] = (
                grad_projected[step, :2],
                grad_candidate * reset,
            )
            grad_state = grad_state * (1 - update) + (
                grad_recurrent[step] @ weights["recurrent"].mT
            ).sum(axis=0)

        tokens = _stack_bidirectional(windows.T)
        grad_tokens = (grad_projected @ weights["input"].mT).sum(axis=1)[
            tokens != PADDING
        ]
        grad_embeddings = np.column_stack(
            [
                np.bincount(tokens[tokens != PADDING], column, len(embeddings))
                for column in grad_tokens.T
            ]
        )
        grad_weights = {
            "input": (embeddings[tokens].mT[:, None] @ grad_projected).sum(axis=0),
            "recurrent": (states[:-1].mT[:, None] @ grad_recurrent[1:]).sum(axis=0),
            "gate_bias": grad_projected.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": (states.mT @ grad_attn_scores).sum(axis=0),
            "output": (states.mT @ grad_token_logits).sum(axis=0),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_embeddings

    def _project(self, embeddings: np.ndarray) -> np.ndarray:
        """Return each token's input projection for the gates, plus a final padding row that zeroes the update gate."""
        padded = np.vstack(
            [embeddings, np.zeros((1, embeddings.shape[1]), embeddings.dtype)]
        )
        projected = padded @ self.weights["input"] + self.weights["gate_bias"]
        projected[0, :, PADDING] = -100
        return projected

    def _recur(
        self, projected: np.ndarray, windows: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return hidden states indexed by step, direction and window. Backward step 0 reads the end of the window."""
        _, _, n_rows, n_hidden = projected.shape
        table = projected.reshape(3, -1, n_hidden)
        indices = _stack_bidirectional(windows.T % n_rows) + [[0], [n_rows]]
        states = np.empty((*indices.shape, n_hidden), projected.dtype)
        state = np.zeros_like(states[0])
        for step, step_indices in enumerate(indices):
            input_proj = table.take(step_indices, axis=1)
            hidden_proj = state @ self.weights["recurrent"]
            gates = 0.5 + 0.5 * np.tanh(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
            if tape is not None:
                tape.append((state, gates, hidden_proj[2], candidate))
            state = np.add(state, gates[0] * (candidate - state), out=states[step])
        return states

    def _pool(
        self, states: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply attention pooling and return the window logits, attention weights and per-token logits."""
        heads = states @ np.concatenate(
            [self.weights["attention"], self.weights["output"]], axis=2
        )
        attn_scores, token_logits = np.moveaxis(heads[:, 0] + heads[::-1, 1], 2, 0)
        attn_scores = np.where(windows.T == PADDING, -np.inf, attn_scores)
        attention = np.exp(attn_scores - attn_scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (
            (attention * token_logits).sum(axis=0) + self.weights["output_bias"],
            attention,
            token_logits,
        )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
