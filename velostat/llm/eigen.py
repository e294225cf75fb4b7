"""Leading eigenpairs of a symmetric matrix that is known only by its products.

Block Jacobi-Davidson: the wanted pairs are read off a small search space
(Rayleigh-Ritz). Those that are not exact yet are improved by approximate
solutions of their correction equations, kept orthogonal to everything found
so far, and these widen the search space. Exact pairs are locked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

# Steps of the inner solver per correction; each costs one product for all pairs.
INNER_STEPS = 4
MOST_ROUNDS = 500
# The search space restarts from its best vectors at this many times the wanted pairs.
WIDEST_SPACE = 5


def leading_eigenpairs(product: Product, size: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the ``size`` x ``size`` matrix with several columns
    at once. Pairs count as exact when their residual is down to the rounding
    error of a product.
    """
    space = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, wanted)))[0]
    images = product(space)
    locked, values = np.empty((size, 0)), np.empty(0)
    for _ in range(MOST_ROUNDS):
        theta, mix = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        mix = mix[:, ::-1]
        theta, space, images = theta[::-1], space @ mix, images @ mix
        open_pairs = wanted - len(values)
        residual = images[:, :open_pairs] - space[:, :open_pairs] * theta[:open_pairs]
        exact = np.linalg.norm(residual, axis=0) <= 8 * size * np.finfo(float).eps * max([*values, theta[0]])
        # A search space that is the whole space leaves only rounding errors.
        exact |= len(values) + space.shape[1] == size
        # Only greater ones go first, so that no eigenvalue in between is missed.
        ready = open_pairs if exact.all() else int(exact.argmin())
        locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, theta[:ready])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        keep = wanted if space.shape[1] > (WIDEST_SPACE - 1) * wanted else None
        space, images = space[:, ready:][:, :keep], images[:, ready:][:, :keep]
        best, shifts = space[:, :open_pairs - ready], theta[ready:open_pairs]
        found = np.hstack([locked, best])
        corrections = minres(lambda x: _without(found, product(x) - x * shifts), -residual[:, ready:], found)
        new = _orthonormal(corrections, np.hstack([locked, space]))
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"{wanted - len(values)} eigenpairs did not become exact in {MOST_ROUNDS} rounds")


def _without(found: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``x`` less its part in the span of the orthonormal columns ``found``."""
    return x - found @ (found.T @ x)


def _orthonormal(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the span of ``old``, which may leave fewer columns."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = _without(old, new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-8]
    return new[:, :old.shape[0] - old.shape[1]]


def minres(apply: Product, right: np.ndarray, found: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """Approximate solutions x of ``apply(x) = right``, one per column, orthogonal to ``found``.

    The minimal residual method for symmetric systems, with all columns in
    step so that each step needs one product.
    """
    tiny = np.finfo(float).tiny
    v_old, v = np.zeros_like(right), _without(found, right)
    beta = np.linalg.norm(v, axis=0)
    v = v / np.maximum(beta, tiny)
    eta, beta_old = beta.copy(), np.zeros_like(beta)
    c_old, c, s_old, s = (np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta))
    w_old, w, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        image = apply(v)
        alpha = np.sum(v * image, axis=0)
        image = image - alpha * v - beta_old * v_old
        beta_new = np.linalg.norm(image, axis=0)
        # The two rotations before turn the new column of the tridiagonal matrix; a third one zeroes its last entry.
        below, above = c * alpha - c_old * s * beta_old, s * alpha + c_old * c * beta_old
        length = np.maximum(np.hypot(below, beta_new), tiny)
        w_old, w = w, (v - above * w - s_old * beta_old * w_old) / length
        c_old, c, s_old, s = c, below / length, s, beta_new / length
        x = x + c * eta * w
        eta = -s * eta
        v_old, v, beta_old = v, image / np.maximum(beta_new, tiny), beta_new
    return x
