"""Solve for model weights on the driver, using cross products aggregated by Spark."""

import numpy as np

from rowcast.models.summary import CONSTANT, FIRST_TERM, LABEL

# Standardised features are collinear if a linear combination of them has variance below this.
COLLINEARITY_TOLERANCE = 1e-11
# A squared error below this fraction of the label variance is floating-point noise.
EXACT_FIT_TOLERANCE = 1e-14

_MAX_SWEEPS = 200
_OPTIMALITY_TOLERANCE = 1e-10


def newton_step(
    products: np.ndarray, weights: np.ndarray, scale: np.ndarray, l1: float, l2: float
) -> tuple[float, np.ndarray]:
    """Minimise a penalised quadratic loss and return the intercept delta and the new weights.

    ``products`` holds mean cross products, with the residual of the current ``weights`` as its
    label. The penalty applies to ``weights * scale``, and terms with zero scale get zero weight.
    """
    covariance = _centre_products(products)
    nonconstant = np.flatnonzero(scale)
    hessian = _standardise_covariance(covariance, scale)
    beta = weights[nonconstant] * scale[nonconstant]
    rhs = (
        hessian @ beta
        + covariance[LABEL, FIRST_TERM + nonconstant] / scale[nonconstant]
    )
    hessian[np.diag_indices(len(nonconstant))] += l2

    new_weights = np.zeros_like(weights)
    if l1:
        new_weights[nonconstant] = (
            _solve_lasso(hessian, rhs, l1, beta) / scale[nonconstant]
        )
    else:
        new_weights[nonconstant] = _solve_least_norm(hessian, rhs) / scale[nonconstant]
    residual = products[CONSTANT, LABEL] - products[CONSTANT, FIRST_TERM:] @ (
        new_weights - weights
    )
    return float(residual / products[CONSTANT, CONSTANT]), new_weights


def has_full_rank(products: np.ndarray, scale: np.ndarray) -> bool:
    """Return True if no term is constant or a linear combination of the others."""
    return bool(scale.all()) and _is_nonsingular(
        _standardise_covariance(_centre_products(products), scale)
    )


def _is_nonsingular(hessian: np.ndarray) -> bool:
    try:
        np.linalg.cholesky(hessian - COLLINEARITY_TOLERANCE * np.eye(len(hessian)))
    except np.linalg.LinAlgError:
        return False
    return True


def _centre_products(products: np.ndarray) -> np.ndarray:
    means = products[CONSTANT]
    return products - np.outer(means, means) / means[CONSTANT]


def _standardise_covariance(covariance: np.ndarray, scale: np.ndarray) -> np.ndarray:
    nonconstant = np.flatnonzero(scale)
    submatrix = covariance[np.ix_(FIRST_TERM + nonconstant, FIRST_TERM + nonconstant)]
    return submatrix / np.outer(scale[nonconstant], scale[nonconstant])


def _solve_least_norm(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of ``hessian @ beta = rhs``."""
    if _is_nonsingular(hessian):
        return np.linalg.solve(hessian, rhs)
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    nonzero = eigenvalues > COLLINEARITY_TOLERANCE
    return eigenvectors[:, nonzero] @ (
        rhs @ eigenvectors[:, nonzero] / eigenvalues[nonzero]
    )


def _solve_lasso(
    hessian: np.ndarray, rhs: np.ndarray, l1: float, beta: np.ndarray
) -> np.ndarray:
    """Minimise ``beta @ hessian @ beta / 2 - rhs @ beta + l1 * |beta|``, starting from ``beta``.

    Each coordinate descent sweep selects an active set of non-zero weights, which are then solved
    for exactly. Sweeps alone would converge slowly because one-hot terms are nearly collinear.
    """
    hessian = hessian + COLLINEARITY_TOLERANCE * np.eye(len(beta))
    tolerance = _OPTIMALITY_TOLERANCE * np.abs(rhs).max(initial=l1)
    beta = beta.copy()
    for _ in range(_MAX_SWEEPS):
        for j, row in enumerate(hessian):
            partial_residual = rhs[j] - row @ beta + row[j] * beta[j]
            beta[j] = (partial_residual - min(max(partial_residual, -l1), l1)) / row[j]
        beta = _feature_sign_search(hessian, rhs, l1, beta)
        neg_gradient = rhs - hessian @ beta
        if (
            np.abs(neg_gradient - l1 * np.sign(beta)) <= l1 * (beta == 0) + tolerance
        ).all():
            return beta
    raise ArithmeticError("The penalised weights did not converge.")


def _feature_sign_search(
    hessian: np.ndarray, rhs: np.ndarray, l1: float, beta: np.ndarray
) -> np.ndarray:
    """Optimise the non-zero weights using feature-sign search (Lee et al., 2007).

    Each step solves for the optimum given the current signs. If that solution flips any signs, it
    picks the best of: each zero crossing, the solution with flipped weights zeroed, and the
    solution itself.
    """
    for _ in range(len(beta)):
        active = np.flatnonzero(beta)
        solution = np.zeros_like(beta)
        active_rhs = rhs[active] - l1 * np.sign(beta[active])
        solution[active] = np.linalg.solve(hessian[np.ix_(active, active)], active_rhs)
        flips = np.flatnonzero(solution * beta < 0)
        if not flips.size:
            return solution
        crossings = beta + np.outer(
            beta[flips] / (beta[flips] - solution[flips]), solution - beta
        )
        crossings[np.arange(flips.size), flips] = 0.0
        candidates = np.vstack(
            [crossings, np.where(solution * beta > 0, solution, 0.0), solution]
        )
        steps = candidates - beta
        improvements = l1 * (np.abs(beta) - np.abs(candidates)).sum(axis=1)
        improvements += ((rhs - hessian @ beta - steps @ hessian / 2) * steps).sum(
            axis=1
        )
        if improvements.max() <= 0:
            # The first zero crossing always improves the objective unless floating-point error
            # masks it, so consider only the crossings.
            improvements = improvements[: flips.size]
        beta = candidates[improvements.argmax()]
    return beta
