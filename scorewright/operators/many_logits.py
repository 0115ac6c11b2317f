"""Many unpenalised logits fitted side by side.

Every Newton step of all models is one pass over the same rows. A pass multiplies
each batch's design matrices with numpy and sends only sums on, a few hundred
numbers for each model and task, so neither the number of rows nor that of models
adds passes. Rows can stand for several accounts: they carry counts.

A model is a list of terms, each the product of some columns, and may be limited
to a range of periods. Terms that are constant on its rows, or that depend exactly
on the terms before them, get no coefficient.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Term = tuple[str, ...]

MAX_PASSES = 60
#: A step that promises less than this much log-likelihood ends a fit.
ENOUGH = 1e-18
#: Share of a term's variance that its predecessors leave unexplained, below which it depends on them.
DEPENDENT = 1e-10
#: A standard error this large, for a term of unit spread, means that the likelihood has no finite maximum.
SEPARATED_ERROR = 1000.0


@dataclass(frozen=True)
class Logit:
    """What to fit: terms by name, on the rows with first <= period <= last."""

    name: str
    terms: tuple[Term, ...]
    first: int | None = None
    last: int | None = None


@dataclass
class Fitted:
    """A fit. ``finite`` is false where the likelihood has no finite maximum; then only ``name`` and ``n`` count."""

    name: str
    n: float
    finite: bool
    intercept: float = math.nan
    coefficients: dict[Term, float] = field(default_factory=dict)
    std_errors: dict[Term, float] = field(default_factory=dict)
    log_likelihood: float = math.nan
    constant: list[Term] = field(default_factory=list)
    dependent: list[Term] = field(default_factory=list)

    def p_value(self, term: Term) -> float:
        """Two-sided Wald test of one coefficient."""
        return math.erfc(abs(self.coefficients[term] / self.std_errors[term]) / math.sqrt(2))


def _columns(models: list[Logit]) -> list[str]:
    return sorted({c for m in models for t in m.terms for c in t})


def _designs(batch: pa.RecordBatch, models: list[Logit]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each model with rows in the batch: its number, its rows and their design matrix."""
    values = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in _columns(models)}
    period = batch.column("period").to_numpy(zero_copy_only=False)
    for i, m in enumerate(models):
        inside = np.ones(len(period), bool)
        if m.first is not None:
            inside = (period >= m.first) & (period <= m.last)
        rows = np.flatnonzero(inside)
        if len(rows):
            yield i, rows, np.column_stack([np.ones(len(rows)), *[np.prod([values[c][rows] for c in t], axis=0) for t in m.terms]])


def _moments(batches: Iterator[pa.RecordBatch], models: list[Logit], betas: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        n, bads = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("n", "bads"))
        for i, rows, x in _designs(batch, models):
            if i not in betas:
                continue
            w, b = n[rows], bads[rows]
            eta = x @ betas[i]
            p = 1 / (1 + np.exp(-np.clip(eta, -700, 700)))
            # log p = -log(1 + e^-eta) and log(1 - p) = -log(1 + e^eta), without overflow.
            likelihood = -(b * np.logaddexp(0, -eta) + (w - b) * np.logaddexp(0, eta)).sum()
            hessian = x.T @ (x * (w * p * (1 - p))[:, None])
            part = np.concatenate(([w.sum(), b.sum(), likelihood], x.T @ (b - w * p), hessian.ravel()))
            sums[i] = sums.get(i, 0) + part
    for i, part in sums.items():
        columns = [pa.array(np.full(len(part), i), pa.int32()), pa.array(np.arange(len(part)), pa.int32()), pa.array(part)]
        yield pa.RecordBatch.from_arrays(columns, names=["model", "slot", "v"])


def _pass(rows: DataFrame, models: list[Logit], betas: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Sums of every model in ``betas``: accounts, bads, log-likelihood, gradient and information."""
    parts = rows.mapInArrow(lambda it: _moments(it, models, betas), "model int, slot int, v double")
    out = {i: np.zeros(3 + len(b) + len(b) ** 2) for i, b in betas.items()}
    for model, slot, v in parts.groupBy("model", "slot").agg(F.sum("v")).collect():
        out[model][slot] = v
    return out


def _independent(gram: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Columns to keep, constant columns and those that depend on earlier ones, from the sums of products."""
    n = gram[0, 0]
    mean = gram[0] / n
    spread = gram / n - np.outer(mean, mean)
    kept, constant, dependent = [0], [], []
    for j in range(1, len(gram)):
        others = kept[1:]
        if spread[j, j] <= DEPENDENT * gram[j, j] / n:
            constant.append(j)
            continue
        left = spread[j, j]
        if others:
            scale = np.sqrt(np.diag(spread)[others])
            within = spread[np.ix_(others, others)] / np.outer(scale, scale)
            across = spread[others, j] / scale
            left -= across @ np.linalg.lstsq(within, across, rcond=None)[0]
        (kept if left > DEPENDENT * spread[j, j] else dependent).append(j)
    return kept, constant, dependent


def fit_logits(rows: DataFrame, models: list[Logit]) -> list[Fitted]:
    """Fit all models on ``rows``: period, n, bads and the terms' columns, none of them null.

    Cache ``rows``: each Newton step reads them once."""
    betas = {i: np.zeros(len(m.terms) + 1) for i, m in enumerate(models)}
    start = _pass(rows, models, betas)
    kept, spread, fits, accepted = {}, {}, {}, {}
    for i, m in enumerate(models):
        n, bads, size = start[i][0], start[i][1], len(betas[i])
        fits[i] = Fitted(m.name, n, finite=False)
        if not 0 < bads < n:
            continue
        # With all coefficients 0, the information is a quarter of the sums of products.
        gram = 4 * start[i][3 + size :].reshape(size, size)
        kept[i], constant, dependent = _independent(gram)
        fits[i].constant, fits[i].dependent = [m.terms[j - 1] for j in constant], [m.terms[j - 1] for j in dependent]
        spread[i] = np.sqrt(np.maximum(np.diag(gram) / n - (gram[0] / n) ** 2, 0))

    def step_from(i: int, beta: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """Newton's step, the log-likelihood it promises, and the inverse information."""
        size, at = len(beta), kept[i]
        gradient, hessian = sums[3 : 3 + size][at], sums[3 + size :].reshape(size, size)[np.ix_(at, at)]
        scale = 1 / np.sqrt(np.maximum(np.diag(hessian), 1e-300))
        inverse = np.linalg.pinv(hessian * np.outer(scale, scale), hermitian=True) * np.outer(scale, scale)
        step = np.zeros(size)
        step[at] = inverse @ gradient
        return step, float(gradient @ step[at]) / 2, inverse

    def separated(i: int, inverse: np.ndarray) -> bool:
        """Whether a standard error, for a term of unit spread, is beyond what finite fits have."""
        unit = np.array([spread[i][j] if j else 1 for j in kept[i]])
        return bool((np.sqrt(np.maximum(np.diag(inverse), 0)) * unit > SEPARATED_ERROR).any())

    open_ = {i: start[i] for i in kept}
    for _ in range(MAX_PASSES):
        trial = {}
        for i, sums in open_.items():
            if i in accepted and sums[2] < accepted[i][1] - 1e-9 * abs(accepted[i][1]):
                # The step went too far: try half of it.
                beta, likelihood, step, inverse = accepted[i]
                accepted[i] = beta, likelihood, step / 2, inverse
            else:
                step, gain, inverse = step_from(i, betas[i], sums)
                accepted[i] = betas[i], sums[2], step, inverse
                if gain < ENOUGH or separated(i, inverse):
                    continue
            trial[i] = accepted[i][0] + accepted[i][2]
        if not trial:
            break
        betas |= trial
        open_ = _pass(rows, models, trial)
    for i, (beta, likelihood, _, inverse) in accepted.items():
        fit, terms = fits[i], models[i].terms
        errors = dict(zip(kept[i], np.sqrt(np.maximum(np.diag(inverse), 0)), strict=True))
        fit.finite = not separated(i, inverse) and bool(np.isfinite(beta).all())
        if fit.finite:
            fit.intercept, fit.log_likelihood = float(beta[0]), float(likelihood)
            fit.coefficients = {terms[j - 1]: float(beta[j]) for j in kept[i] if j}
            fit.std_errors = {terms[j - 1]: float(e) for j, e in errors.items() if j}
    return [fits[i] for i in range(len(models))]


def _predicted(batches: Iterator[pa.RecordBatch], models: list[Logit], betas: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, rows, x in _designs(batch, models):
            if i in betas:
                pd = np.round(1 / (1 + np.exp(-(x @ betas[i]))), 12)
                taken = [batch.column(c).take(pa.array(rows)) for c in ("period", "n", "bads")]
                names = pa.array([models[i].name] * len(rows))
                yield pa.RecordBatch.from_arrays([names, *taken, pa.array(pd)], names=["model", "period", "n", "bads", "pd"])


def predict_logits(rows: DataFrame, fits: list[Fitted], periods: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Fitted PDs of ``rows`` under every finite fit: model, period, n, bads and pd.

    ``periods`` limits a model to the rows from its first to its last period.
    PDs are rounded to 12 decimals, so that equal ones tie."""
    models = [Logit(f.name, tuple(f.coefficients), *(periods or {}).get(f.name, (None, None))) for f in fits]
    betas = {i: np.array([f.intercept, *f.coefficients.values()]) for i, f in enumerate(fits) if f.finite}
    return rows.mapInArrow(lambda it: _predicted(it, models, betas), "model string, period int, n long, bads long, pd double")
