"""Convergence check for detecting model fits that stopped at the iteration limit."""

import logging

log = logging.getLogger(__name__)


def warn_if_max_iterations_reached(
    model_name: str, iterations: int, max_iter: int
) -> None:
    """Log a warning if a fit reached its iteration limit."""
    if iterations >= max_iter:
        log.warning(
            "The %s may not have converged within its %d iterations",
            model_name,
            max_iter,
        )
