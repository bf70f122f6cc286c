"""Fraud rules as values.

A rule is a name, a predicate over a scored row and a weight. The default rule
set flags an amount strictly above 50,000.00 in any currency, and a payment
time whose hour is 00 to 06 inclusive; each adds 0.50 to the risk score.
A rule whose input is NULL does not fire.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_AMOUNT = "high_amount"
NIGHT_TIME = "night_time"

DEFAULT_AMOUNT_THRESHOLD = Decimal("50000.00")
DEFAULT_NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 6)
DEFAULT_WEIGHT = Decimal("0.50")


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Callable[[], Column]
    weight: Decimal = DEFAULT_WEIGHT

    def fired(self) -> Column:
        """True when the rule fires; a NULL input counts as not firing."""
        return F.coalesce(self.predicate(), F.lit(False))


def high_amount(threshold: Decimal | str = DEFAULT_AMOUNT_THRESHOLD,
                weight: Decimal | str = DEFAULT_WEIGHT, amount: str = "amount") -> Rule:
    limit = F.lit(Decimal(str(threshold))).cast("decimal(15,2)")
    return Rule(HIGH_AMOUNT, lambda: F.col(amount) > limit, Decimal(str(weight)))


def night_time(hours: Sequence[int] = DEFAULT_NIGHT_HOURS,
               weight: Decimal | str = DEFAULT_WEIGHT, ts: str = "transaction_date") -> Rule:
    hours = sorted(set(int(h) for h in hours))
    return Rule(NIGHT_TIME, lambda: F.hour(F.col(ts)).isin(hours), Decimal(str(weight)))


def default_rules() -> list[Rule]:
    return [high_amount(), night_time()]


def risk_columns(rules: Sequence[Rule]) -> dict[str, Column]:
    """Per-rule flags plus risk_score, risk_reasons and alert_level.

    risk_score sums the weights of fired rules as decimal(3,2); risk_reasons
    joins fired rule names with commas in rule order ('' when none fires);
    alert_level is 'high' when every rule fires, 'medium' for some, 'low' for none.
    """
    flags = {r.name: F.col(f"_fired_{r.name}") for r in rules}
    score = sum((F.when(flags[r.name], F.lit(r.weight)).otherwise(F.lit(Decimal("0.00"))) for r in rules),
                F.lit(Decimal("0.00")))
    n_fired = sum((flags[r.name].cast("int") for r in rules), F.lit(0))
    return {
        "risk_score": score.cast("decimal(3,2)"),
        "risk_reasons": F.concat_ws(",", *[F.when(flags[r.name], F.lit(r.name)) for r in rules]),
        "alert_level": F.when(n_fired == len(rules), "high").when(n_fired > 0, "medium").otherwise("low"),
    }
