"""Platt scaling: calibrate a classifier's raw margin into a probability."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

# L2 regularization towards the identity mapping. It only dominates the fit when examples are few or all alike.
_PRIOR_WEIGHT = 0.1
_TOLERANCE = 1e-9


def logistic(margin: float) -> float:
    """Convert log-odds to a probability."""
    return (1 + math.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters. The calibrated log-odds are `slope * margin + offset`."""

    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, histogram: Sequence[tuple[float, int, int]]) -> "Calibration":
        """Fit the slope and offset to `(margin, positives, negatives)` rows by damped Newton steps on the log loss.

        Labels are smoothed with one pseudo-example per class, so separable data does not yield probabilities of 0 or 1.
        """
        total_positives = sum(row[1] for row in histogram)
        total_negatives = sum(row[2] for row in histogram)
        pos_target = (total_positives + 1) / (total_positives + 2)
        neg_target = 1 / (total_negatives + 2)
        rows = [
            (margin, n_pos * pos_target + n_neg * neg_target, n_pos + n_neg)
            for margin, n_pos, n_neg in histogram
        ]
        model = cls()
        while True:
            slope_step, offset_step = model._newton_step(rows)
            while (
                trial := cls(model.slope - slope_step, model.offset - offset_step)
            )._loss(rows) > model._loss(rows):
                slope_step = slope_step / 2
                offset_step = offset_step / 2
            if model._loss(rows) - trial._loss(rows) < _TOLERANCE:
                return trial
            model = trial

    def log_odds(self, margin):
        """Return the calibrated log-odds. Accepts a scalar, an array or a Column."""
        return margin * self.slope + self.offset

    def _loss(self, rows: list[tuple[float, float, int]]) -> float:
        loss = _PRIOR_WEIGHT * ((self.slope - 1) ** 2 + self.offset**2) / 2
        for margin, positives, total in rows:
            logit = self.log_odds(margin)
            loss += (
                total * (max(logit, 0) + math.log1p(math.exp(-abs(logit))))
                - positives * logit
            )
        return loss

    def _newton_step(self, rows: list[tuple[float, float, int]]) -> tuple[float, float]:
        grad_slope = _PRIOR_WEIGHT * (self.slope - 1)
        grad_offset = _PRIOR_WEIGHT * self.offset
        hess_slope = _PRIOR_WEIGHT
        hess_cross = 0.0
        hess_offset = _PRIOR_WEIGHT
        for margin, positives, total in rows:
            prob = logistic(self.log_odds(margin))
            error = total * prob - positives
            variance = total * prob * (1 - prob)
            grad_slope += error * margin
            grad_offset += error
            hess_slope += variance * margin**2
            hess_cross += variance * margin
            hess_offset += variance
        determinant = hess_slope * hess_offset - hess_cross**2
        return (
            (grad_slope * hess_offset - grad_offset * hess_cross) / determinant,
            (grad_offset * hess_slope - grad_slope * hess_cross) / determinant,
        )
