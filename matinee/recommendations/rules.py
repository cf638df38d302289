"""The four recommendation rules, encoded as a bitmask in the ``rules`` column."""

from dataclasses import astuple, dataclass
from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F

# Films up to this overall rank match for every customer. Ranks can tie, so more than ten films may qualify.
TOP_RANKS = 10


class Rule(IntFlag):
    CATEGORY = 1
    ACTOR = 2
    KEYWORD = 4
    TOP_TEN_OVERALL = 8

    @property
    def column(self) -> str:
        return f"{self.name.lower()}_match"

    def when(self, condition: Column) -> Column:
        """Return this rule's bit where ``condition`` is true, and 0 where it is false or null."""
        return F.when(condition, self.value).otherwise(0)

    def met(self) -> Column:
        """Return 1 if this rule's bit is set in the ``rules`` column, else 0."""
        return (F.col("rules").bitwiseAND(self.value) != 0).cast("int")


# An extra bit in the same bitmask flags a film that the customer has already rented.
WATCHED = 16


@dataclass(frozen=True)
class RuleWeights:
    """The weight that each rule contributes to a film's score."""

    category: int = 1
    actor: int = 1
    keyword: int = 1
    top_ten_overall: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0:
            raise ValueError(
                "Rule weights cannot be negative: the search relies on a rule never lowering a score."
            )

    def score(self) -> Column:
        return sum(rule.met() * weight for rule, weight in zip(Rule, astuple(self)))


def rule_flags() -> list[Column]:
    """Expand the ``rules`` bitmask into four 0/1 indicator columns."""
    return [rule.met().alias(rule.column) for rule in Rule]
