"""Distributed (proximal) Newton fitting of penalised, weighted logistic regressions.

Objective per model, with theta = (b, beta) and per-row class weights w_i:

    F(theta) = C * sum_i w_i * [log(1 + e^z_i) - y_i z_i] + R(theta),  z_i = b + beta . x_i

    L2:  R = 1/2 ||beta||^2      (+ 1/2 b^2 when the intercept is penalised)
    L1:  R = ||beta||_1          (+ |b| when the intercept is penalised)

Each iteration is one Spark pass over a checkpointed design frame. Inside
``mapInPandas`` every partition expands its rows into a dense NumPy block (numeric
inputs standardised per model, one-hot blocks from level indexes) and accumulates,
for every model still being fitted, the loss, gradient and Hessian of its training
rows. The per-partition sums are added entry by entry in a grouped aggregate, so no
task receives whole matrices, however many partitions there are. Only p x p numbers
per model reach the driver, where the Newton step is solved (L2) or the L1 quadratic
model is minimised by an active-set search (proximal Newton). Steps are accepted with
an Armijo backtracking test evaluated on the next pass.

Several models (all cross-validation folds and candidates) share each pass: a row
carries its fold number and contributes to every model whose held-out fold differs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.features import FeatureSpec, design_columns

MAX_ITER = 1000
ARMIJO = 1e-4
ROUNDING = float(np.finfo(float).eps)
#: Curvature, relative to the inputs' own, that rounding alone can produce.
FLAT = 1e-12


@dataclass
class LogisticTask:
    """One model to fit on the shared design frame."""

    key: object
    C: float = 1.0
    penalty: str = "l2"                       # 'l2' or 'l1'
    penalize_intercept: bool = False
    holdout: int | None = None                # rows with this fold are not used
    class_weight: dict | None = None          # {0: w0, 1: w1}; None weighs every row 1
    centers: np.ndarray | None = None         # per numeric input
    scales: np.ndarray | None = None
    # solver state
    theta: np.ndarray | None = None
    trial: np.ndarray | None = None
    step: np.ndarray | None = None
    t: float = 1.0
    f: float | None = None
    grad: np.ndarray | None = None
    hess: np.ndarray | None = None
    decrease: float = 0.0
    iterations: int = 0
    done: bool = False
    history: list = field(default_factory=list)


def _penalty_mask(task: LogisticTask, p1: int) -> np.ndarray:
    mask = np.ones(p1)
    mask[0] = 1.0 if task.penalize_intercept else 0.0
    return mask


def _reg(task: LogisticTask, theta: np.ndarray, mask: np.ndarray) -> float:
    if task.penalty == "l1":
        return float(np.sum(mask * np.abs(theta)))
    return 0.5 * float(np.sum(mask * theta * theta))


def _dense_rows(centers: np.ndarray, scales: np.ndarray, cat_sizes: list[int]):
    """Function giving the model inputs of a batch: 1, the standardised numbers, an indicator per level."""
    n_num = len(centers)

    def expand(pdf):
        x = np.zeros((len(pdf), 1 + n_num + int(sum(cat_sizes))))
        x[:, 0] = 1.0
        for i in range(n_num):
            x[:, 1 + i] = (pdf[f"n{i}"].to_numpy(dtype=float) - centers[i]) / scales[i]
        start = 1 + n_num
        for j, size in enumerate(cat_sizes):
            level = pdf[f"c{j}"].to_numpy(dtype=np.int64)
            known = np.nonzero(level >= 0)[0]
            x[known, start + level[known]] = 1.0
            start += size
        return x
    return expand


def _partial_stats(tasks_payload, centers: np.ndarray, scales: np.ndarray, cat_sizes: list[int], has_fold: bool):
    """Build the per-partition statistics function run by ``mapInPandas``.

    A batch is expanded once for all models; those that share a fold's rows get their
    margins and gradients from one matrix product each.
    """
    holdouts = np.array([-1 if holdout is None else holdout for _, _, holdout, _, _ in tasks_payload])
    thetas = np.column_stack([theta for _, theta, _, _, _ in tasks_payload])
    w0, w1 = (np.array([p[i] for p in tasks_payload]) for i in (3, 4))
    p1 = len(thetas)
    expand = _dense_rows(centers, scales, cat_sizes)

    def run(batches):
        rows, loss = np.zeros(len(holdouts)), np.zeros(len(holdouts))
        grad, hess = np.zeros((p1, len(holdouts))), np.zeros((len(holdouts), p1, p1))
        for pdf in batches:
            batch, label = expand(pdf), pdf["y"].to_numpy(dtype=float)
            fold = pdf["fold"].to_numpy(dtype=np.int64) if has_fold else np.full(len(pdf), -2)
            for f in np.unique(fold):
                models = np.nonzero(holdouts != f)[0]
                x, y = (batch[fold == f], label[fold == f][:, None]) if has_fold else (batch, label[:, None])
                z = x @ thetas[:, models]
                w = np.where(y > 0.5, w1[models], w0[models])
                e = np.exp(-np.abs(z))
                prob = np.where(z >= 0, 1.0, e) / (1.0 + e)
                rows[models] += len(x)
                loss[models] += np.sum(w * (np.maximum(z, 0.0) + np.log1p(e) - y * z), axis=0)
                grad[:, models] += x.T @ (w * (prob - y))
                root = np.sqrt(w * e) / (1.0 + e)
                for k, m in enumerate(models):
                    scaled = x * root[:, k:k + 1]
                    hess[m] += scaled.T @ scaled
        if rows.any():
            yield pd.DataFrame({
                "m": [p[0] for p in tasks_payload],
                "sums": [np.concatenate([[loss[m], rows[m]], grad[:, m], hess[m].ravel()]) for m in range(len(rows))],
            })
    return run


def _rescaling(task: LogisticTask, centers: np.ndarray, scales: np.ndarray, p1: int) -> np.ndarray:
    """Matrix from inputs standardised by ``centers`` and ``scales`` to the task's own standardised inputs."""
    to_own = np.eye(p1)
    if task.centers is not None:
        slots = np.arange(1, 1 + len(centers))
        to_own[slots, slots] = scales / task.scales
        to_own[slots, 0] = (centers - task.centers) / task.scales
    return to_own


def _evaluate(design: DataFrame, tasks: list[LogisticTask], thetas: dict, n_num: int, cat_sizes, has_fold):
    """(loss, gradient, Hessian, rows) of each task in ``thetas`` at its coefficients, in one pass."""
    p1 = 1 + n_num + int(sum(cat_sizes))
    scaled = next((t for t in tasks if t.centers is not None), None)
    centers, scales = (scaled.centers, scaled.scales) if scaled else (np.zeros(n_num), np.ones(n_num))
    to_own = {i: _rescaling(tasks[i], centers, scales, p1) if scaled else np.eye(p1) for i in thetas}
    payload = []
    for i, theta in thetas.items():
        weight = tasks[i].class_weight or {0: 1.0, 1: 1.0}
        payload.append((i, to_own[i].T @ theta, tasks[i].holdout, float(weight[0]), float(weight[1])))
    fn = _partial_stats(payload, centers, scales, list(cat_sizes), has_fold)
    sums = (design.mapInPandas(fn, "m long, sums array<double>").select("m", F.posexplode("sums").alias("i", "value"))
                  .groupBy("m", "i").agg(F.sum("value").alias("value")).toPandas())
    out = {}
    for m, entries in sums.groupby("m"):
        flat, own = entries.sort_values("i")["value"].to_numpy(), to_own[int(m)]
        out[int(m)] = (flat[0], own @ flat[2:2 + p1], own @ flat[2 + p1:].reshape(p1, p1) @ own.T, int(flat[1]))
    return out


def _face_direction(h: np.ndarray, slope: np.ndarray, lam: np.ndarray) -> tuple[np.ndarray, float]:
    """(direction, longest step) towards the minimum of 1/2 d'Hd + slope.d.

    Inputs that add up to each other, such as all levels of a category and the intercept,
    leave directions without curvature. If the slope has a part along them, that part is
    followed, without end; otherwise they are left alone and a step of 1 reaches the minimum.
    """
    size = 1.0 / np.sqrt(np.maximum(np.diag(h), np.finfo(float).tiny))
    values, vectors = np.linalg.eigh(h * size * size[:, None])
    part = -(vectors.T @ (slope * size))
    flat = values <= FLAT * max(1.0, values[-1])
    ray = size * (vectors[:, flat] @ part[flat])
    if -(slope @ ray) > 1e-6 * float(np.sum(lam * np.abs(ray))) > 0.0:
        return ray, np.inf
    return size * (vectors[:, ~flat] @ (part[~flat] / values[~flat])), 1.0


def _l1_direction(theta, g, h, lam):
    """Minimise g.d + 1/2 d'Hd + sum lam_j |theta_j + d_j| (the proximal Newton model).

    Feature-sign search: with the signs of the non-zero coefficients fixed the model is
    quadratic. Each step goes to the lowest point on the way to that quadratic's minimum,
    where coefficients may reach zero, or lets in the zero coefficient that most violates
    the optimality conditions. Every step lowers the model, so the search ends.
    """
    u, sign = theta.copy(), np.sign(theta)
    slack = 1e-9 * max(1.0, float(np.max(lam)))
    for _ in range(100 * len(u)):
        grad = g + h @ (u - theta)
        on = (sign != 0.0) | (lam == 0.0)
        if np.all(np.abs(grad + lam * sign)[on] <= slack + 1e-12 * np.abs(np.diag(h) * u)[on]):
            excess = np.where(on, 0.0, np.abs(grad) - lam)
            j = int(np.argmax(excess))
            if excess[j] <= slack:
                break
            sign[j] = -np.sign(grad[j])
            on[j] = True
        d = np.zeros(len(u))
        d[on], longest = _face_direction(h[np.ix_(on, on)], (grad + lam * sign)[on], lam[on])
        crossing = np.nonzero((u * d < 0.0) & (lam > 0.0))[0]
        steps = -u[crossing] / d[crossing]
        steps = np.append(steps[steps < longest], [longest] if np.isfinite(longest) else [])
        if not len(steps):
            break
        change = (steps * (grad @ d) + 0.5 * steps ** 2 * (d @ h @ d if np.isfinite(longest) else 0.0)
                  + (np.abs(u + steps[:, None] * d) - np.abs(u)) @ lam)
        best = int(np.argmin(change))
        if change[best] >= 0.0:
            break
        zero = crossing[-u[crossing] / d[crossing] == steps[best]]
        u = u + steps[best] * d
        u[zero] = 0.0
        sign = np.sign(u)
    return u - theta


def _direction(task: LogisticTask, mask: np.ndarray):
    C = task.C
    g = C * task.grad
    h = C * task.hess
    if task.penalty == "l1":
        d = _l1_direction(task.theta, g, h, mask)
        decrease = float(g @ d) + _reg(task, task.theta + d, mask) - _reg(task, task.theta, mask)
        return d, decrease
    gt = g + mask * task.theta
    ht = h + np.diag(mask)
    try:
        d = -np.linalg.solve(ht, gt)
    except np.linalg.LinAlgError:
        d = -np.linalg.lstsq(ht, gt, rcond=None)[0]
    return d, float(gt @ d)


def fit_logistic_tasks(design: DataFrame, spec_sizes: tuple[int, list[int]], tasks: list[LogisticTask],
                       max_iter: int = MAX_ITER, tol: float = 1e-10) -> list[LogisticTask]:
    """Fit every task on ``design`` (columns y, optional fold, n<i>, c<j>); returns them fitted.

    Iterates until each task's Newton step is below ``tol`` (relative) or ``max_iter``
    passes have run. A step that lowers the objective by less than its rounding is the last:
    over very many rows rounding alone keeps steps above ``tol``, and an L1 objective can be
    flat along a direction, where steps of any length change nothing.
    """
    n_num, cat_sizes = spec_sizes
    p1 = 1 + n_num + int(sum(cat_sizes))
    has_fold = "fold" in design.columns
    for task in tasks:
        task.theta = np.zeros(p1)
        task.trial = task.theta.copy()
        task.f = None
    masks = [_penalty_mask(t, p1) for t in tasks]
    for it in range(max_iter):
        active = {i: t.trial for i, t in enumerate(tasks) if not t.done}
        if not active:
            break
        stats = _evaluate(design, tasks, active, n_num, cat_sizes, has_fold)
        for i in active:
            task, mask = tasks[i], masks[i]
            loss, grad, hess, _ = stats.get(i, (0.0, np.zeros(p1), np.zeros((p1, p1)), 0))
            f_trial = task.C * loss + _reg(task, task.trial, mask)
            task.iterations = it + 1
            slack = 1e-12 * max(1.0, abs(task.f)) if task.f is not None else 0.0
            if task.f is not None and f_trial > task.f + ARMIJO * task.t * task.decrease + slack and task.t > 1e-12:
                task.t *= 0.5
                task.trial = task.theta + task.t * task.step
                continue
            moved = 0.0 if task.f is None else float(np.max(np.abs(task.trial - task.theta)))
            task.theta, task.f, task.grad, task.hess = task.trial, f_trial, grad, hess
            task.history.append(f_trial)
            if task.step is not None and moved <= tol * max(1.0, float(np.max(np.abs(task.theta)))):
                task.done = True
                continue
            task.step, task.decrease = _direction(task, mask)
            if float(np.max(np.abs(task.step))) <= tol * max(1.0, float(np.max(np.abs(task.theta)))):
                task.done = True
                continue
            if -task.decrease <= ROUNDING * abs(task.f):
                task.theta, task.done = task.theta + task.step, True
                continue
            task.t = 1.0
            task.trial = task.theta + task.step
    return tasks


PREDICT_SCHEMA = T.StructType([T.StructField("m", T.LongType()), T.StructField("fold", T.LongType()),
                               T.StructField("y", T.LongType()), T.StructField("p", T.DoubleType())])


def predict_held_out(design: DataFrame, spec_sizes: tuple[int, list[int]], tasks: list[LogisticTask]) -> DataFrame:
    """P(y = 1) of each task's held-out rows (fold == holdout): columns m, fold, y, p.

    ``m`` is the task's position in ``tasks``. Runs in the same vectorised code as
    fitting, so many fold models score in one narrow pass.
    """
    n_num, cat_sizes = spec_sizes
    offsets = np.cumsum([0] + list(cat_sizes))[:-1] + n_num
    width = n_num + int(sum(cat_sizes))
    payload = [(i, t.theta, t.holdout, t.centers if t.centers is not None else np.zeros(n_num),
                t.scales if t.scales is not None else np.ones(n_num)) for i, t in enumerate(tasks)]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            raw = pdf[[f"n{i}" for i in range(n_num)]].to_numpy(dtype=float) if n_num else np.zeros((len(pdf), 0))
            onehot = np.zeros((len(pdf), width - n_num))
            for j, _ in enumerate(cat_sizes):
                idx = pdf[f"c{j}"].to_numpy(dtype=np.int64)
                ok = idx >= 0
                onehot[np.nonzero(ok)[0], offsets[j] - n_num + idx[ok]] = 1.0
            fold = pdf["fold"].to_numpy(dtype=np.int64)
            y = pdf["y"].to_numpy(dtype=np.int64)
            for key, theta, holdout, centers, scales in payload:
                rows = fold == holdout
                if not rows.any():
                    continue
                z = theta[0] + ((raw[rows] - centers) / scales) @ theta[1:1 + n_num] + onehot[rows] @ theta[1 + n_num:]
                p = 0.5 * (1.0 + np.tanh(0.5 * z))
                yield pd.DataFrame({"m": key, "fold": fold[rows], "y": y[rows], "p": p})

    return design.mapInPandas(run, PREDICT_SCHEMA)


def design_frame(df: DataFrame, spec: FeatureSpec, label: str, fold: str | None = None) -> DataFrame:
    """Columns y, [fold], n<i> (raw numeric inputs), c<j> (level indexes) for the solver."""
    cols = [F.col(label).cast("long").alias("y")]
    if fold:
        cols.append(F.col(fold).cast("long").alias("fold"))
    return df.select(*cols, *design_columns(spec))


def spec_sizes(spec: FeatureSpec) -> tuple[int, list[int]]:
    return len(spec.numeric), [len(spec.levels[c]) for c in spec.categorical]


def coefficient_rows(spec: FeatureSpec, theta: np.ndarray) -> list[tuple[str, float]]:
    """(feature, coefficient) pairs: '(intercept)', numerics, then indicators."""
    names = ["(intercept)"] + spec.names()
    return list(zip(names, [float(v) for v in theta]))
