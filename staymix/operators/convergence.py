"""Convergence error for iterative fits, which raise rather than return an unconverged model."""


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""
