"""Custom exceptions raised by the library."""


class InputError(ValueError):
    """Raised when input data or an argument fails validation."""


class FitError(RuntimeError):
    """Raised when a model cannot be fitted: too few rows or folds, or no convergence."""
