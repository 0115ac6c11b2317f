"""Scoring with a points card: bins, WOE, points, PD and scores.

The card is compiled into SQL CASE expressions and literal maps, so
binning and scoring an account is one narrow projection inside whole-stage
code generation: no join, no shuffle and no Python worker.

Two scores exist on purpose. ``model_score`` rounds the sum of unrounded
points once; evaluation and drift use it. ``card_score`` sums each
characteristic's rounded points; cutoffs, reasons and decisions use it, since
that is what an applicant can add up from the printed card.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sql import dlit, ident, slit
from ..sources.card import Card, Characteristic

UNSEEN = -1


def attribute_sql(ch: Characteristic, value: str | None = None) -> str:
    """SQL for the bin number of the value: the Missing bin for NULL or NaN,
    ``[lower, upper)`` for numbers, exact category membership for codes; ``-1``
    when no bin fits."""
    x = value or ident(ch.name)
    missing = [b for b in ch.bins if b.is_missing]
    null_test = f"{x} IS NULL" if ch.is_categorical else f"({x} IS NULL OR isnan({x}))"
    parts = [f"CASE WHEN {null_test} THEN {missing[0].attribute if missing else UNSEEN}"]
    for b in ch.bins:
        if b.is_missing:
            continue
        if b.categories is not None:
            cond = f"{x} IN ({', '.join(slit(c) for c in b.categories)})" if b.categories else "false"
        else:
            conds = []
            if b.lower is not None:
                conds.append(f"{x} >= {dlit(b.lower)}")
            if b.upper is not None:
                conds.append(f"{x} < {dlit(b.upper)}")
            cond = " AND ".join(conds) or "true"
        parts.append(f"WHEN {cond} THEN {b.attribute}")
    parts.append(f"ELSE {UNSEEN} END")
    return "CAST(" + " ".join(parts) + " AS INT)"


def attribute_column(ch: Characteristic, value: str | None = None) -> Column:
    return F.expr(attribute_sql(ch, value))


def _lookup_sql(attr: str, values: dict[int, float | int], default: float | int, kind: str) -> str:
    """Value of the assigned bin from a literal map (folded to one constant, so
    each lookup is one call in generated code); ``default`` when absent."""
    lit = dlit if kind == "double" else (lambda v: str(int(v)))
    if not values:
        return lit(default)
    pairs = ", ".join(f"{a}, {lit(v)}" for a, v in values.items())
    return f"coalesce(try_element_at(map({pairs}), {attr}), {lit(default)})"


def woe_sql(ch: Characteristic, attr: str) -> str:
    """WOE of the assigned bin; an unseen value gets 0."""
    return _lookup_sql(attr, {b.attribute: b.woe for b in ch.bins}, 0.0, "double")


def points_raw_sql(card: Card, ch: Characteristic, attr: str) -> str:
    """Unrounded points of the assigned bin (an unseen value scores as WOE 0)."""
    values = {b.attribute: card.points_raw(ch, b.woe) for b in ch.bins}
    return _lookup_sql(attr, values, card.points_raw(ch, 0.0), "double")


def points_sql(card: Card, ch: Characteristic, attr: str) -> str:
    """Points of the assigned bin rounded half to even."""
    values = {b.attribute: int(round(card.points_raw(ch, b.woe))) for b in ch.bins}
    return _lookup_sql(attr, values, int(round(card.points_raw(ch, 0.0))), "int")


def bin_columns(card: Card) -> list[Column]:
    return [F.expr(attribute_sql(ch)).alias(f"bin_{ch.name}") for ch in card.characteristics]


def bin_sql(card: Card) -> list[str]:
    return [f"{attribute_sql(ch)} AS {ident('bin_' + ch.name)}" for ch in card.characteristics]


def logit_sql(card: Card, woe: dict[str, str]) -> str:
    terms = [dlit(card.settings.intercept)] + [f"{dlit(ch.coefficient)} * {woe[ch.name]}" for ch in card.characteristics]
    return " + ".join(terms)


def score(df: DataFrame, card: Card, keep: list[str] | None = None, shift: float | None = None,
          with_detail: bool = True) -> DataFrame:
    """Append per-characteristic ``bin_``, ``woe_`` and ``points_`` columns and
    ``pd``, ``model_score`` and ``card_score`` (and ``calibrated_pd`` with a shift).

    ``keep`` limits the input columns carried along (default: all).
    """
    keep_cols = df.columns if keep is None else keep
    kept = [ident(c) for c in keep_cols]
    binned = df.selectExpr(*kept, *bin_sql(card))
    attr = {ch.name: ident(f"bin_{ch.name}") for ch in card.characteristics}
    woe = {ch.name: woe_sql(ch, attr[ch.name]) for ch in card.characteristics}
    raw = [points_raw_sql(card, ch, attr[ch.name]) for ch in card.characteristics]
    pts = {ch.name: points_sql(card, ch, attr[ch.name]) for ch in card.characteristics}
    logit = logit_sql(card, woe)
    cols = list(kept)
    if with_detail:
        cols += [attr[ch.name] for ch in card.characteristics]
        cols += [f"{woe[ch.name]} AS {ident('woe_' + ch.name)}" for ch in card.characteristics]
        cols += [f"{pts[ch.name]} AS {ident('points_' + ch.name)}" for ch in card.characteristics]
    # PDs are rounded to 12 decimals so that equal log-odds reached through
    # different bins (equal up to float rounding) tie exactly in rank statistics.
    cols += [
        f"bround(1.0D / (1.0D + exp(-({logit}))), 12) AS pd",
        f"CAST(bround({' + '.join(raw)}, 0) AS INT) AS model_score",
        f"CAST({' + '.join(pts.values())} AS INT) AS card_score",
    ]
    if shift is not None:
        cols.append(f"bround(1.0D / (1.0D + exp(-({logit} + {dlit(shift)}))), 12) AS calibrated_pd")
    return binned.selectExpr(*cols)


def long_by_characteristic(df: DataFrame, card: Card, prefix: str, value_name: str, ids: list[str]) -> DataFrame:
    """One row per id and characteristic from the ``<prefix><name>`` columns."""
    return df.unpivot(
        ids,
        [f"{prefix}{ch.name}" for ch in card.characteristics],
        "characteristic",
        value_name,
    ).select(*ids, F.regexp_replace("characteristic", f"^{prefix}", "").alias("characteristic"), value_name)


def points_table(spark, card: Card) -> DataFrame:
    """Raw and rounded points of every card attribute, with its bin definition."""
    rows = []
    for ch in card.characteristics:
        for b in ch.bins:
            raw = card.points_raw(ch, b.woe)
            rows.append(
                (ch.name, b.attribute, b.lower, b.upper, list(b.categories) if b.categories is not None else None,
                 b.is_missing, b.woe, raw, int(round(raw)))
            )
    return spark.createDataFrame(
        rows,
        "characteristic string, attribute int, lower double, upper double, categories array<string>, "
        "is_missing boolean, woe double, points_raw double, points int",
    )


class CardScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A saveable scoring model: raw or derived fields in, scores and PDs out.

    The card travels as a JSON parameter, so ``save``/``load`` round-trips exactly
    and a loaded model compiles to the same expressions.
    """

    cardJson = Param(Params._dummy(), "cardJson", "the points card as JSON", typeConverter=TypeConverters.toString)
    withShift = Param(Params._dummy(), "withShift", "append the calibrated PD", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, cardJson: str | None = None, withShift: bool = True):
        super().__init__()
        self._setDefault(withShift=True)
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @classmethod
    def of(cls, card: Card, with_shift: bool = True) -> "CardScorer":
        return cls(cardJson=card.to_json(), withShift=with_shift)

    @property
    def card(self) -> Card:
        return Card.from_json(self.getOrDefault(self.cardJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        card = self.card
        shift = card.settings.intercept_shift if self.getOrDefault(self.withShift) else None
        return score(dataset, card, shift=shift)
