"""The error raised when an iterative solver fails to converge."""


class ConvergenceError(ArithmeticError):
    """A solver hit its iteration limit. No estimate is returned, since it could be mistaken for a converged fit."""

    def __init__(self, solver: str, steps: int):
        super().__init__(f"{solver} had not converged after {steps} steps")
