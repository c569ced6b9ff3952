"""Suitability scoring rules shared by ranking and comparison.

Two presets exist: ``web`` (the default) and ``dashboard``, which has a higher
affordability floor, softer commute and food penalties and no budget gate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScorePreset:
    name: str
    affordability_floor: float      # score when the cost ratio exceeds 1.4
    commute_floor: float            # lower bound of the commute score
    commute_divisor: float          # cost units per commute-score point
    food_floor: float
    food_divisor: float
    budget_gate: float | None       # drop tcol > gate x budget when budget priority is High
    default_priorities: tuple[str, str, str, str]  # budget, safety, commute, food


WEB = ScorePreset("web", 20.0, 0.0, 40.0, 0.0, 80.0, 1.10, ("Medium", "Medium", "Medium", "Medium"))
DASHBOARD = ScorePreset("dashboard", 25.0, 20.0, 60.0, 20.0, 120.0, None, ("High", "High", "Medium", "Medium"))
PRESETS = {"web": WEB, "dashboard": DASHBOARD}

HIGHLY, MODERATELY, NOT_SUITABLE = "Highly Suitable", "Moderately Suitable", "Not Suitable"
CLASS_LABELS = [HIGHLY, MODERATELY, NOT_SUITABLE]


def cost_ratio(tcol: Column, budget: Column) -> Column:
    return tcol / F.greatest(budget.cast("double"), F.lit(1.0))


def affordability(tcol: Column, budget: Column, preset: ScorePreset) -> Column:
    r = cost_ratio(tcol, budget)
    return (F.when(r <= 0.8, F.lit(100.0)).when(r <= 1.0, F.lit(85.0)).when(r <= 1.2, F.lit(65.0))
            .when(r <= 1.4, F.lit(45.0)).when(r.isNotNull(), F.lit(preset.affordability_floor)))


def clamp_safety(safety: Column) -> Column:
    """Safety clamped to 0..100; an unknown safety stays unknown."""
    return F.when(safety.isNotNull(), F.greatest(F.lit(0.0), F.least(safety.cast("double"), F.lit(100.0))))


def commute_score(commute: Column, preset: ScorePreset) -> Column:
    return F.when(commute.isNotNull(), F.greatest(F.lit(preset.commute_floor),
                                                  F.lit(100.0) - commute / F.lit(preset.commute_divisor)))


def food_score(food: Column, preset: ScorePreset) -> Column:
    return F.when(food.isNotNull(), F.greatest(F.lit(preset.food_floor),
                                               F.lit(100.0) - food / F.lit(preset.food_divisor)))


def weighted_score(parts: list[Column], weights: list[Column]) -> Column:
    """(sum of part x weight) / (sum of weights), in the written order."""
    num = parts[0] * weights[0]
    for p, w in zip(parts[1:], weights[1:]):
        num = num + p * w
    den = weights[0]
    for w in weights[1:]:
        den = den + w
    return num / den.cast("double")


def suitability_label(score: Column) -> Column:
    """Label from the unrounded score; a null score has no label."""
    return F.when(score >= 75, F.lit(HIGHLY)).when(score >= 50, F.lit(MODERATELY)) \
        .when(score.isNotNull(), F.lit(NOT_SUITABLE))


def budget_fit_label(tcol: Column, budget: Column) -> Column:
    """Label by total cost against budget alone: <=0.8 Highly, <=1.2 Moderately."""
    r = cost_ratio(tcol, budget)
    return F.when(r <= 0.8, F.lit(HIGHLY)).when(r <= 1.2, F.lit(MODERATELY)).when(r.isNotNull(), F.lit(NOT_SUITABLE))
