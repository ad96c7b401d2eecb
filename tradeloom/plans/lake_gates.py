"""Quality gates for the lake's layers, defined as thresholds on each layer's metrics."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from tradeloom.schema import RefusedInputError

LayerMetrics = dict[str, int]

RULE_RESULT_DDL = (
    "limit_percent double, layer string, rule string, row_count bigint, bad_rows bigint, "
    "status string"
)

# For each layer and rule, the metric used as the denominator of the rule's failure rate.
_RULES = {
    "raw": {"nulls": "row_count", "types": "row_count"},
    "clean": {"dropped": "raw_rows", "ranges": "row_count"},
    "weekly": {"null_keys": "row_count"},
}


class QualityGateError(RefusedInputError):
    """A layer exceeded a threshold. That layer and all downstream layers are left unchanged."""


class RuleResult(NamedTuple):
    """The result of a rule: ``passed``, ``failed``, or ``skipped`` if its layer was not reached."""

    limit_percent: float
    layer: str
    rule: str
    row_count: int | None
    bad_rows: int | None
    status: str


@dataclass(frozen=True)
class LayerLimits:
    """The maximum percentage of rows allowed to violate each rule. A threshold of 100 never fails.

    Attributes:
        nulls: Raw rows missing a timestamp, user, symbol, quantity or price.
        types: Raw rows with a timestamp, quantity or price that cannot be parsed.
        dropped: Raw rows excluded from the clean layer, including removed duplicates.
        ranges: Clean trades with a non-positive quantity or price, or a future timestamp.
        null_keys: Weekly rows missing a user or symbol.
    """

    nulls: float = 100
    types: float = 100
    dropped: float = 100
    ranges: float = 100
    null_keys: float = 100

    def verdicts(self, reports: Mapping[str, LayerMetrics]) -> list[RuleResult]:
        """Return the result of every rule, given the reports of the layers that were reached."""
        results = []
        for layer, rules in _RULES.items():
            for rule, denominator in rules.items():
                threshold = getattr(self, rule)
                total = None
                bad_rows = None
                status = "skipped"
                if layer in reports:
                    total = reports[layer][denominator]
                    bad_rows = reports[layer][rule]
                    status = (
                        "failed"
                        if 100 * bad_rows > Decimal(str(threshold)) * total
                        else "passed"
                    )
                results.append(
                    RuleResult(float(threshold), layer, rule, total, bad_rows, status)
                )
        return results

    def enforce(self, layer: str, report: LayerMetrics) -> None:
        """Raise ``QualityGateError`` if the layer's metrics exceed a threshold."""
        if failed := [
            result
            for result in self.verdicts({layer: report})
            if result.status == "failed"
        ]:
            raise QualityGateError(f"The {layer} layer is not published: {failed}")
