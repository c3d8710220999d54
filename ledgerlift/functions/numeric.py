"""Safe arithmetic expressions: undefined results become null or 0 instead of an error or NaN."""


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing NaN and positive or negative infinity with null."""
    return f"CASE WHEN abs(double({value})) < double('inf') THEN double({value}) END"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, leaving infinities unchanged."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def percent(numerator: str, denominator: str) -> str:
    """Compute 100 * numerator / denominator, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Compute numerator / denominator, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def round_half_even(value: str, decimals: int) -> str:
    """Round the value for display using half-even (banker's) rounding."""
    return f"rint(({value}) * 1e{decimals}) / 1e{decimals}"
