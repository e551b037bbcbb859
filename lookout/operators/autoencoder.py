"""Reconstruction networks per domain, trained data-parallel on Spark.

The network is dense ``d - h - 8 - h - d`` with ``h = max(16, 2d)``, ReLU
after the first three layers and a linear output, fitted to reproduce the
standardised features with mean squared error and Adam.

Training is one Spark job.  The rows of a domain are dealt by a seeded hash into
shards of about ``shard_rows``, and every task keeps some shards in temporary
files for all epochs and reads one at a time.  In an epoch, each shard starts from the
current parameters and Adam moments and runs mini-batch Adam over its rows.
The tasks then exchange the sums of their shards' parameters (a few hundred
numbers), weighted by rows, and all go on from the average.  Sums are taken in
pairs of neighbouring shards, pairs of pairs and so on, so the result is the same
to the last bit for any number of tasks.

A domain that fits one shard is trained by one task without any exchange.  Only
if a domain has more, the stage is a barrier stage: it starts once all its tasks
have a free slot, an exchange takes up to a second, and Spark refuses it on
clusters with dynamic allocation.
"""

from __future__ import annotations

import base64
import json
import math
import tempfile
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.operators.features import DOMAINS
from lookout.session import ship_library, task_slots


@dataclass
class AutoencoderConfig:
    epochs: int = 15
    learning_rate: float = 1e-3
    batch_size: int = 256
    bottleneck: int = 8
    hidden: int | None = None
    seed: int = 42
    shard_rows: int = 1 << 16
    max_shards: int = 64  # per domain
    tasks: int | None = None  # at most; all free slots if None
    restore_best: bool = True
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8


def layer_sizes(d: int, hidden: int | None = None, bottleneck: int = 8) -> list[int]:
    h = hidden or max(16, 2 * d)
    return [d, h, bottleneck, h, d]


def n_params(sizes: list[int]) -> int:
    return sum(a * b + b for a, b in zip(sizes[:-1], sizes[1:]))


def init_params(sizes: list[int], seed: int) -> np.ndarray:
    """Uniform in ``+-1/sqrt(fan_in)`` for weights and biases, seeded."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / math.sqrt(a)
        parts.append(rng.uniform(-bound, bound, size=a * b))
        parts.append(rng.uniform(-bound, bound, size=b))
    return np.concatenate(parts)


def unpack(theta: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    layers, i = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        w = theta[i : i + a * b].reshape(a, b)
        i += a * b
        layers.append((w, theta[i : i + b]))
        i += b
    return layers


def reconstruct(theta: np.ndarray, sizes: list[int], x: np.ndarray) -> np.ndarray:
    a = x
    layers = unpack(theta, sizes)
    for k, (w, b) in enumerate(layers):
        a = a @ w + b
        if k < len(layers) - 1:
            a = np.maximum(a, 0.0)
    return a


def row_errors(theta: np.ndarray, sizes: list[int], x: np.ndarray) -> np.ndarray:
    """Mean over positions of the squared reconstruction residual, per row."""
    if len(x) == 0:
        return np.zeros(0)
    r = reconstruct(theta, sizes, x)
    return ((r - x) ** 2).mean(axis=1)


_MEASURED_AT_ONCE = 1 << 16


def total_error(theta: np.ndarray, sizes: list[int], x: np.ndarray) -> float:
    """The sum of the rows' errors, a bounded number of rows at a time."""
    return sum(row_errors(theta, sizes, x[i : i + _MEASURED_AT_ONCE]).sum() for i in range(0, len(x), _MEASURED_AT_ONCE))


def loss_and_grad(theta: np.ndarray, sizes: list[int], x: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error over all elements of the batch and its gradient."""
    layers = unpack(theta, sizes)
    acts = [x]
    pre = []
    a = x
    for k, (w, b) in enumerate(layers):
        zk = a @ w + b
        pre.append(zk)
        a = np.maximum(zk, 0.0) if k < len(layers) - 1 else zk
        acts.append(a)
    diff = a - x
    loss = float((diff**2).mean())
    delta = 2.0 * diff / diff.size
    grads = []
    for k in range(len(layers) - 1, -1, -1):
        w, _ = layers[k]
        gw = acts[k].T @ delta
        gb = delta.sum(axis=0)
        grads.append((gw, gb))
        if k > 0:
            delta = (delta @ w.T) * (pre[k - 1] > 0)
    flat = []
    for gw, gb in reversed(grads):
        flat += [gw.ravel(), gb]
    return loss, np.concatenate(flat)


def adam_epoch(theta, m, v, t, x, rng, cfg: AutoencoderConfig, sizes):
    """One pass of shuffled mini-batch Adam over ``x``; returns the new state."""
    order = rng.permutation(len(x))
    lr, b1, b2, eps = cfg.learning_rate, cfg.beta1, cfg.beta2, cfg.eps
    for s in range(0, len(x), cfg.batch_size):
        _, g = loss_and_grad(theta, sizes, x[order[s : s + cfg.batch_size]])
        t += 1
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        m_hat = m / (1 - b1**t)
        v_hat = v / (1 - b2**t)
        theta = theta - lr * m_hat / (np.sqrt(v_hat) + eps)
    return theta, m, v, t


@dataclass
class TrainedAutoencoder:
    """Kept parameters per domain and the loss history of every epoch."""

    sizes: dict[str, list[int]]
    params: dict[str, np.ndarray]
    history: pd.DataFrame  # domain, epoch, train_loss, val_loss, best
    epoch_params: dict[str, list[np.ndarray]] = field(default_factory=dict)


_EPOCHS = "domain string, epoch int, train_loss double, val_loss double, theta array<double>"


def pairwise_sum(parts: list[np.ndarray]) -> np.ndarray:
    """The sum of a power of two of vectors, by halves; equal for any division into aligned blocks."""
    while len(parts) > 1:
        parts = [a + b for a, b in zip(parts[::2], parts[1::2])]
    return parts[0]


def _power_of_two(n: float) -> int:
    """The largest power of two up to ``n``, at least 1."""
    return 1 << max(0, int(n).bit_length() - 1)


def _holder(shard, shards: int, domain: int, tasks: int):
    """The task holding a shard: neighbours stay together, and domains with few shards start at different tasks."""
    return (shard * tasks // shards + domain) % tasks


def _train(cfg: AutoencoderConfig, sizes: dict[str, list[int]], shards: dict[str, int], tasks: int):
    """The work of one task; the holder of a domain's first shard returns its model and losses of every epoch."""
    shared = [d for d, n in shards.items() if n > 1]

    def run(batches):
        me, files = TaskContext.get().partitionId(), {}
        for frame in batches:
            for key, rows in frame.groupby(["domain", "shard", "role"]):
                if key not in files:
                    files[key] = tempfile.TemporaryFile()
                files[key].write(np.stack(rows["z"].to_numpy()).tobytes())
        mine = {d: [s for s in range(n) if _holder(s, n, DOMAINS.index(d), tasks) == me] for d, n in shards.items()}

        def stored(*key) -> np.ndarray:
            if key not in files:
                return np.zeros((0, sizes[key[0]][0]))
            files[key].seek(0)
            return np.frombuffer(files[key].read()).reshape(-1, sizes[key[0]][0])

        state = {}
        for d in shards:
            theta = init_params(sizes[d], cfg.seed + DOMAINS.index(d))
            state[d] = (theta, np.zeros_like(theta), np.zeros_like(theta), 0)
        found = []
        # The pass after the last epoch only measures its model.
        for epoch in range(1, cfg.epochs + 2):
            sums = {}
            for d, own in mine.items():
                parts = []
                for s in own:
                    train, held_back = stored(d, s, 0), stored(d, s, 1)
                    losses = [total_error(state[d][0], sizes[d], x) for x in (train, held_back)]
                    after = state[d]
                    if epoch <= cfg.epochs:
                        rng = np.random.default_rng([cfg.seed, DOMAINS.index(d), epoch, s])
                        after = adam_epoch(*after, train, rng, cfg, sizes[d])
                    parts.append(np.r_[len(train) * np.r_[after], len(train), len(held_back), losses])
                if parts:
                    sums[d] = pairwise_sum(parts)
            if shared:
                told = {d: (mine[d][0], base64.b64encode(sums[d]).decode()) for d in shared if d in sums}
                everyone = [json.loads(message) for message in BarrierTaskContext.get().allGather(json.dumps(told))]
                for d in shared:
                    blocks = sorted(m[d] for m in everyone if d in m)
                    sums[d] = pairwise_sum([np.frombuffer(base64.b64decode(text)) for _, text in blocks])
            for d, total in sums.items():
                n_train, n_val, train_loss, val_loss = total[-4:]
                if epoch > 1 and 0 in mine[d]:
                    found.append((d, epoch - 1, train_loss / max(1, n_train), val_loss / max(1, n_val), state[d][0]))
                theta, m, v = np.split(total[:-5] / max(1, n_train), 3)
                state[d] = (theta, m, v, round(total[-5] / max(1, n_train)))
        yield pd.DataFrame(found, columns=["domain", "epoch", "train_loss", "val_loss", "theta"])

    return run


def train_autoencoders(
    rows: DataFrame, train_counts: dict[str, int], cfg: AutoencoderConfig | None = None
) -> TrainedAutoencoder:
    """Fit one network on the ``train`` rows of each domain in ``train_counts``.

    ``rows`` holds ``domain, key, split, rank, z``; only train and validation
    rows are read.
    """
    cfg = cfg or AutoencoderConfig()
    spark = rows.sparkSession
    ship_library(spark)
    domains = sorted(train_counts, key=DOMAINS.index)
    dims = {r["domain"]: r["d"] for r in rows.groupBy("domain").agg(F.max(F.size("z")).alias("d")).collect()}
    sizes = {d: layer_sizes(dims[d], cfg.hidden, cfg.bottleneck) for d in domains}
    shards = {d: min(cfg.max_shards, _power_of_two(train_counts[d] / cfg.shard_rows)) for d in domains}
    tasks = _power_of_two(min(cfg.tasks or task_slots(spark), max(len(domains), *shards.values()), cfg.max_shards))
    known = F.create_map(*[F.lit(x) for d in domains for x in (d, shards[d])])
    place = F.create_map(*[F.lit(x) for d in domains for x in (d, DOMAINS.index(d))])
    first = F.floor(F.col("shard") * tasks / known[F.col("domain")])
    data = (
        rows.where(F.col("split").isin("train", "validation") & F.col("domain").isin(*domains))
        .select(
            "domain",
            F.pmod(F.xxhash64(F.lit(cfg.seed), "key"), known[F.col("domain")]).cast("int").alias("shard"),
            F.when(F.col("split") == "train", 0).otherwise(1).alias("role"),
            F.col("rank").alias("ord"),
            "z",
        )
        .repartitionById(tasks, F.pmod(first + place[F.col("domain")], F.lit(tasks)).cast("int"))
        .sortWithinPartitions("ord")
    )
    epochs = data.mapInPandas(_train(cfg, sizes, shards, tasks), _EPOCHS, barrier=max(shards.values()) > 1).toPandas()
    history, params, epoch_params = [], {}, {}
    for d in domains:
        mine = epochs[epochs["domain"] == d].sort_values("epoch")
        epoch_params[d] = [np.asarray(theta, dtype=float) for theta in mine["theta"]]
        best = int(mine["val_loss"].to_numpy().argmin()) if cfg.restore_best else cfg.epochs - 1
        params[d] = epoch_params[d][best]
        history.append(mine.drop(columns="theta").assign(best=np.arange(len(mine)) == best))
    return TrainedAutoencoder(
        sizes=sizes, params=params, history=pd.concat(history, ignore_index=True), epoch_params=epoch_params
    )


def history_frame(spark, model: TrainedAutoencoder) -> DataFrame:
    """``domain, epoch, train_loss, val_loss, best`` as a DataFrame."""
    schema = "domain string, epoch int, train_loss double, val_loss double, best boolean"
    h = model.history[["domain", "epoch", "train_loss", "val_loss", "best"]]
    return spark.createDataFrame([tuple(r) for r in h.itertuples(index=False)], schema)


def model_frame(spark, model: TrainedAutoencoder) -> DataFrame:
    """The kept parameters as a table: ``domain, epoch, sizes, params``."""
    rows = []
    for d, theta in model.params.items():
        h = model.history
        epoch = int(h[(h["domain"] == d) & h["best"]]["epoch"].iloc[0])
        rows.append((d, epoch, model.sizes[d], theta.tolist()))
    return spark.createDataFrame(rows, "domain string, epoch int, sizes array<int>, params array<double>")


def model_from_frame(df: DataFrame) -> tuple[dict[str, list[int]], dict[str, np.ndarray]]:
    """Read kept parameters back from ``model_frame`` (a few rows)."""
    sizes, params = {}, {}
    for r in df.collect():
        sizes[r["domain"]] = list(r["sizes"])
        params[r["domain"]] = np.asarray(r["params"], dtype=float)
    return sizes, params
