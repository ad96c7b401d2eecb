"""Reconciliation checks that fail a job on a mismatch."""


class ReconciliationError(RuntimeError):
    """Raised when an actual value does not match the expected value."""


def expect_equal(check_name: str, actual: int, expected: int) -> None:
    """Raise ``ReconciliationError`` unless the two counts are equal."""
    if actual != expected:
        raise ReconciliationError(
            f"Check of {check_name} failed: found {actual}, expected {expected}"
        )
