"""The frozen points card: bins, characteristics and settings.

A card is a model's parameters, a few dozen rows. It is read once to the driver
(with an explicit size check) and compiled into Column expressions, so scoring
an account is a single projection with no join and no shuffle.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path

# A points card has at most a few hundred attributes; anything larger is not a card.
MAX_CARD_ROWS = 10_000


@dataclass(frozen=True)
class Bin:
    attribute: int
    lower: float | None
    upper: float | None
    categories: tuple[str, ...] | None
    is_missing: bool
    woe: float


@dataclass(frozen=True)
class Characteristic:
    name: str
    position: int
    coefficient: float
    reason_text: str | None
    bins: tuple[Bin, ...]

    @property
    def is_categorical(self) -> bool:
        return any(b.categories is not None for b in self.bins)

    @property
    def reason(self) -> str:
        """Text shown to a declined applicant, or the name when there is no text."""
        return self.reason_text or self.name


@dataclass(frozen=True)
class Settings:
    model_version: str
    intercept: float
    base_points: int
    base_odds: float
    pdo: float
    cutoff: int
    intercept_shift: float
    band_edges: tuple[int, ...]

    @property
    def factor(self) -> float:
        return self.pdo / math.log(2.0)

    @property
    def offset(self) -> float:
        return self.base_points - self.factor * math.log(self.base_odds)


@dataclass(frozen=True)
class Card:
    characteristics: tuple[Characteristic, ...]
    settings: Settings
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.characteristics]

    def characteristic(self, name: str) -> Characteristic:
        for c in self.characteristics:
            if c.name == name:
                return c
        raise KeyError(name)

    def points_raw(self, ch: Characteristic, woe: float) -> float:
        """Unrounded points of one attribute: -(beta*woe + b0/n)*factor + offset/n."""
        s = self.settings
        n = len(self.characteristics)
        return -(ch.coefficient * woe + s.intercept / n) * s.factor + s.offset / n

    def to_json(self) -> str:
        return json.dumps(
            {
                "characteristics": [asdict(c) for c in self.characteristics],
                "settings": asdict(self.settings),
                "extra": self.extra,
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> "Card":
        d = json.loads(text)
        chars = tuple(
            Characteristic(
                name=c["name"],
                position=c["position"],
                coefficient=c["coefficient"],
                reason_text=c["reason_text"],
                bins=tuple(
                    Bin(
                        attribute=b["attribute"],
                        lower=b["lower"],
                        upper=b["upper"],
                        categories=tuple(b["categories"]) if b["categories"] is not None else None,
                        is_missing=b["is_missing"],
                        woe=b["woe"],
                    )
                    for b in c["bins"]
                ),
            )
            for c in d["characteristics"]
        )
        s = d["settings"]
        s["band_edges"] = tuple(s["band_edges"])
        return Card(chars, Settings(**s), d.get("extra", {}))


def _num(v) -> float | None:
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def _small(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CARD_ROWS + 1).collect()
    if len(rows) > MAX_CARD_ROWS:
        raise ValueError(f"{what} has more than {MAX_CARD_ROWS} rows; it is not a points card")
    return rows


def card_from_frames(bins: DataFrame, characteristics: DataFrame, settings: DataFrame) -> Card:
    """Compile the three card tables into a :class:`Card` (checked to be small)."""
    bin_rows = _small(bins, "card_bins")
    char_rows = _small(characteristics, "card_characteristics")
    set_rows = _small(settings, "card_settings")
    if len(set_rows) != 1:
        raise ValueError("card_settings must hold exactly one row")
    by_char: dict[str, dict[int, Bin]] = {}
    for r in bin_rows:
        cats = r["categories"]
        by_char.setdefault(r["characteristic"], {})[int(r["attribute"])] = Bin(
            attribute=int(r["attribute"]),
            lower=_num(r["lower"]),
            upper=_num(r["upper"]),
            categories=tuple(cats) if cats is not None else None,
            is_missing=bool(r["is_missing"]),
            woe=float(r["woe"]),
        )
    chars = []
    for r in sorted(char_rows, key=lambda r: int(r["position"])):
        name = r["characteristic"]
        bins_of = tuple(sorted(by_char.get(name, {}).values(), key=lambda b: b.attribute))
        chars.append(
            Characteristic(
                name=name,
                position=int(r["position"]),
                coefficient=float(r["coefficient"]),
                reason_text=r["reason_text"],
                bins=bins_of,
            )
        )
    s = set_rows[0]
    settings = Settings(
        model_version=s["model_version"],
        intercept=float(s["intercept"]),
        base_points=int(s["base_points"]),
        base_odds=float(s["base_odds"]),
        pdo=float(s["pdo"]),
        cutoff=int(s["cutoff"]),
        intercept_shift=float(s["intercept_shift"]),
        band_edges=tuple(int(e) for e in s["band_edges"]),
    )
    return Card(tuple(chars), settings)


def card_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.read.parquet(table_path(data_dir, "card_bins")),
        spark.read.parquet(table_path(data_dir, "card_characteristics")),
        spark.read.parquet(table_path(data_dir, "card_settings")),
    )


def load_card(spark: SparkSession, data_dir: str) -> Card:
    """Read the frozen card tables from a data folder."""
    return card_from_frames(*card_frames(spark, data_dir))
