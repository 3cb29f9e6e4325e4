"""Named validation rules using SQL three-valued logic: true (pass), false (fail) or null (unknown).

Records that pass every rule are loaded, and records that fail any rule are dead-lettered. A record with an unknown
result is neither loaded nor rejected unless the rule is ``strict``. A rule reads its field from the row, or from
the ``record`` struct if given, so it can also validate array elements.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from martline.functions.logic import all_of, is_true


@dataclass(frozen=True)
class Rule:
    """A ``test`` predicate on one ``field``, with the rejection ``reason`` for records that fail it."""

    field: str
    test: Callable[[Column], Column]
    reason: str

    def outcome(self, record: Column | None = None) -> Column:
        """Evaluate the rule to true, false or null."""
        return self.test(F.col(self.field) if record is None else record[self.field])

    def strict(self) -> Rule:
        """Return a copy of this rule that treats a null result as a failure."""
        return Rule(self.field, lambda value: is_true(self.test(value)), self.reason)


def required(field: str, reason: str) -> Rule:
    """Create a rule that requires ``field`` to be non-null."""
    return Rule(field, F.isnotnull, reason)


def passes_rules(rules: Sequence[Rule], record: Column | None = None) -> Column:
    """Return true if the record passes every rule, false if it fails any, and null otherwise."""
    return all_of(rule.outcome(record) for rule in rules)


def first_failure_reason(rules: Sequence[Rule], record: Column | None = None) -> Column:
    """Return the reason for the first rule the record fails, or null if it fails none."""
    return F.coalesce(*(F.when(~rule.outcome(record), rule.reason) for rule in rules))
