"""Exact characteristic polynomials of integer matrices, their real roots, and null vectors.

Everything here is exact or of a stated precision, however large the numbers: eigenvalues
that lie close together are told apart, and so are their vectors.
"""

from __future__ import annotations

import numpy as np

#: Bits of the fraction to which roots and vectors are computed.
FRACTION_BITS = 160


def primes_below(limit: int, n: int) -> list[int]:
    """The ``n`` largest primes below ``limit`` (at most 2^31)."""
    small = np.arange(2, int(limit ** 0.5) + 1)
    small = small[[all(p % q for q in range(2, int(p ** 0.5) + 1)) for p in small.tolist()]]
    found, top = [], limit
    while len(found) < n:
        width = 1 << 16
        is_prime = np.ones(width, bool)
        low = top - width
        for p in small.tolist():
            is_prime[-low % p::p] = False
        found.extend((low + np.flatnonzero(is_prime)[::-1]).tolist())
        top = low
    return found[:n]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo the prime ``p`` < 2^31, lowest power first.

    Row operations, each undone on the columns, bring the matrix to Hessenberg form, whose
    polynomial follows from those of its leading blocks.
    """
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if len(below) == 0:
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(d):
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] -= h[k, k] * blocks[k] % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            blocks[k + 1] -= below * int(h[i, k]) % p * blocks[i] % p
        blocks[k + 1] %= p
    return blocks[d]


def join_remainders(remainders: dict[int, list[int]]) -> list[int]:
    """The integers of smallest size with the given remainders, a list for each prime."""
    product = 1
    for p in remainders:
        product *= p
    sums = [0] * len(next(iter(remainders.values())))
    for p, values in remainders.items():
        others = product // p
        unit = others * pow(others, -1, p)
        sums = [s + unit * v for s, v in zip(sums, values, strict=True)]
    return [(s + product // 2) % product - product // 2 for s in sums]


def _roots_above(polynomial: list[int], a: int) -> int:
    """How many roots exceed ``a``. All roots of ``polynomial`` are real, so it is the number
    of sign changes among the coefficients of polynomial(x + a)."""
    c = list(polynomial)
    for low in range(len(c) - 1):
        for i in range(len(c) - 2, low - 1, -1):
            c[i] += a * c[i + 1]
    signs = [x > 0 for x in c if x]
    return sum(s != t for s, t in zip(signs, signs[1:]))


def _value(polynomial: list[int], a: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * a + c
    return total


def kth_root(polynomial: list[int], k: int, upper: int) -> tuple[int, int, int]:
    """The k-th largest root (k from 1, repeated roots counted) of a polynomial whose roots are
    all real and from 0 to ``upper``: the root times 2^FRACTION_BITS rounded up, how many roots
    share that value, and its number among them (from 0).

    Halving an interval isolates the root; once it holds a single root, the polynomial's sign
    tells the half.
    """
    d = len(polynomial) - 1
    scaled = [c << FRACTION_BITS * (d - i) for i, c in enumerate(polynomial)]
    low, high = -1, upper << FRACTION_BITS
    above_low, above_high = d, 0
    while high - low > 1:
        middle = (low + high) // 2
        if above_low - above_high == 1:
            value = _value(scaled, middle)
            # Right of the root the sign is that of the larger roots still to come.
            above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
        else:
            above = _roots_above(scaled, middle)
        if above >= k:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return high, above_low - above_high, k - 1 - above_high


def null_vectors(matrix: np.ndarray, root: int, n: int) -> np.ndarray:
    """``n`` orthonormal vectors v with matrix v = root v, as columns; ``root`` is the eigenvalue
    times 2^FRACTION_BITS and ``n`` its multiplicity.

    Inverse iteration: solving (matrix - root) z = b blows up exactly the parts of b that
    belong to the eigenvalue. All numbers are integers with FRACTION_BITS bits of fraction.
    """
    d, bits = len(matrix), FRACTION_BITS
    shifted = np.array([[int(x) << bits for x in row] for row in matrix], object)
    shifted[np.arange(d), np.arange(d)] -= root
    size = max(abs(x) for x in shifted.flat).bit_length()
    b = np.random.Generator(np.random.PCG64(d)).integers(1, 2**30, (d, n)).astype(object)
    for _ in range(2):
        rows = np.concatenate([shifted, b << size], axis=1)
        for k in range(d):
            pivot = k + max(range(d - k), key=lambda i: abs(rows[k + i, k]))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or 1
            factor = (rows[k + 1:, k] << bits) // rows[k, k]
            rows[k + 1:, k:] -= factor[:, None] * rows[k, k:] >> bits
        z = np.zeros((d, n), object)
        for k in range(d - 1, -1, -1):
            rest = (rows[k, k + 1:d, None] * z[k + 1:]).sum(axis=0) if k < d - 1 else 0
            z[k] = ((rows[k, d:] << bits) - rest) // rows[k, k]
        largest = np.array([max(abs(x) for x in column) for column in z.T], object)
        b = (z << 60) // largest
    basis, upper = np.linalg.qr(b.astype(np.float64))
    return basis * np.where(np.diag(upper) < 0, -1.0, 1.0)
