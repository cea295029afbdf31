"""A factorisation machine for binary classification (Rendle, 2010).

Each feature ``i`` has a linear weight and a latent vector ``v_i``, and each pair of features adds
``(v_i . v_j) x_i x_j`` to the log odds. The sum over all pairs is half of
``|sum v_i x_i|^2 - sum |v_i x_i|^2``, which takes time linear in the number of features.

Training uses iterative parameter mixing (McDonald et al., 2010): each task trains on one shard of
the examples, the parameters are averaged, and the next round starts from the average.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluiceway.concurrency import cached
from sluiceway.llm import words as W
from sluiceway.llm.sparse import SparseRows

FEATURES = "columns ARRAY<INT>, values ARRAY<FLOAT>"
SHARD_EXAMPLES = 2_048

_MIXINGS = 3
_STEPS = 96
_STEP_EXAMPLES = 64
_WEIGHT_RATE = 0.25
_FACTOR_RATE = 0.02
_WEIGHT_RIDGE = 1e-3
_FACTOR_RIDGE = 1e-2
_STARTING_SPREAD = 0.01
# Seed the AdaGrad accumulator with this gradient so a word seen once cannot take a full step.
_STARTING_SLOPE = 0.02


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one column of ``parameters`` per feature: its weight, then its latent factors.

    A feature present in every row acts as the bias.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(cls, width: int, rank: int) -> Self:
        """Create a model with zero weights and small random factors.

        All-zero factors would have zero gradient and never update.
        """
        factors = np.random.default_rng(0).normal(0, _STARTING_SPREAD, (rank, width))
        return cls(np.vstack([np.zeros(width), factors]).astype(np.float32))

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log odds: the sum of its linear terms and pairwise interactions."""
        return self._forward(rows)[0]

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return _sigmoid(self.log_odds(rows))

    def slopes(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to ``parameters``."""
        log_odds, terms, sums = self._forward(rows)
        row_ids = rows.owners()
        errors = ((_sigmoid(log_odds) - labels) / rows.height)[row_ids] * rows.values
        gradients = [errors, *((sums[1:, row_ids] - terms[1:]) * errors)]
        width = self.parameters.shape[1]
        return np.array(
            [np.bincount(rows.columns, grad, width) for grad in gradients], np.float32
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.columns, axis=1) * rows.values.astype(float)
        sums = rows.sums(terms)
        sum_of_squares = rows.sums(np.einsum("fi,fi->i", terms[1:], terms[1:]))
        return sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2, terms, sums


def as_features(rows: SparseRows) -> pa.Array:
    """Convert ``rows`` to an Arrow struct array with the ``FEATURES`` schema."""
    return W.to_struct_array(
        columns=W.to_list_array(rows.columns.astype(np.int32), rows.bounds),
        values=W.to_list_array(rows.values.astype(np.float32), rows.bounds),
    )


def train_factorisation_machine(
    examples_df: DataFrame, count: int, width: int, rank: int
) -> FactorisationMachine:
    """Fit a factorisation machine to ``examples_df``, which has at most ``count`` rows.

    Each row has ``features`` with indices below ``width``, a boolean ``label`` and a random integer
    ``draw``. ``draw`` determines sharding and order, so the result is independent of the input
    partitioning. With no examples, every predicted probability is 0.5.
    """
    num_shards = max(math.ceil(count / SHARD_EXAMPLES), 1)
    shard_expr = f"int(pmod(draw, {num_shards})) AS shard"
    keyed_df = examples_df.selectExpr("features.*", "label", "draw", shard_expr)
    model = FactorisationMachine.untrained(width, rank)
    with cached(keyed_df.repartitionById(num_shards, "shard")) as sharded_df:
        for mixing in range(_MIXINGS):
            train_partition = partial(_train_shard, model, mixing)
            results = sharded_df.mapInArrow(
                train_partition, "parameters BINARY"
            ).collect()
            total = np.zeros_like(model.parameters)
            for (parameters,) in results:
                total += np.frombuffer(parameters, np.float32).reshape(total.shape)
            model = FactorisationMachine(total / max(len(results), 1))
    return model


def _train_shard(
    start: FactorisationMachine, mixing: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad on one shard and yield the parameters. Learning rates halve each mixing round."""
    non_empty = [batch for batch in batches if len(batch)]
    if not non_empty:
        return
    shard = pa.concat_batches(non_empty).sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    bounds = W.counts_to_offsets(shard["columns"].value_lengths().to_numpy())
    rows = SparseRows(
        bounds, *(shard[name].flatten().to_numpy() for name in ("columns", "values"))
    )
    labels = shard["label"].to_numpy(zero_copy_only=False)

    parameters = start.parameters.copy()
    rank = len(start.parameters) - 1
    learning_rates = (
        np.float32([_WEIGHT_RATE] + [_FACTOR_RATE] * rank)[:, None] / 2**mixing
    )
    l2_penalties = np.float32([_WEIGHT_RIDGE] + [_FACTOR_RIDGE] * rank)[:, None]
    squared_gradient_sum = np.full_like(parameters, _STARTING_SLOPE**2)
    order = np.random.default_rng(mixing).permutation(rows.height)
    for minibatch in np.resize(order, (_STEPS, min(_STEP_EXAMPLES, rows.height))):
        gradients = FactorisationMachine(parameters).slopes(
            rows.take(minibatch), labels[minibatch]
        )
        gradients += l2_penalties * parameters
        squared_gradient_sum += gradients**2
        parameters -= learning_rates * gradients / np.sqrt(squared_gradient_sum)
    yield pa.record_batch({"parameters": [parameters.tobytes()]})


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
