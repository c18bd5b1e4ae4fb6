"""Eigenvalues and eigenvectors of small symmetric matrices of whole numbers, beyond double precision.

The characteristic polynomial is exact: it is computed modulo many primes through a
Hessenberg form and put together by the Chinese remainder theorem.  Its roots are isolated
by counting: all are real, so the number of them above ``a`` is exactly the number of sign
changes in the polynomial's expansion at ``a``.  Roots closer together than the wanted
precision count as one root of higher multiplicity.  Components come from inverse iteration
towards the null space of ``matrix - root``, in fixed-point numbers of Python.

The cost depends on the number of dimensions only.
"""

from __future__ import annotations

from math import comb

import numpy as np

#: Bits to which each root is known, relative to itself.
ROOT_BITS = 80
#: Fraction bits of the fixed-point numbers in inverse iteration.
FIXED_BITS = 224


def primes_below(top: int, product: int) -> list[int]:
    """Primes under ``top``, the largest first, until their product exceeds ``product``."""
    small = np.flatnonzero(np.bincount(np.r_[0, 1, *[np.arange(p * p, int(top**0.5) + 2, p) for p in range(2, int(top**0.25) + 2)]]) == 0)
    found, total, n = [], 1, top - 1 - top % 2
    while total <= product:
        if (n % small).all():
            found.append(n)
            total *= n
        n -= 2
    return found


def _powers(base: np.ndarray, p: np.ndarray) -> np.ndarray:
    """The inverse of ``base`` modulo each prime: ``base ** (p - 2)``."""
    out, exponent = np.ones_like(base), p - 2
    while exponent.any():
        out = np.where(exponent & 1, out * base % p, out)
        base, exponent = base * base % p, exponent >> 1
    return out


def characteristic_residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The coefficients of ``det(x - matrix)`` modulo each prime (rows), the constant one first."""
    d, p = len(matrix), np.array(primes, dtype=np.int64)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    every, wide = np.arange(len(p)), p[:, None, None]
    for k in range(1, d - 1):
        # Bring a row with a pivot up for each prime (the same with columns), and clear what is below.
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[every, k], h[every, pivot] = h[every, pivot], h[every, k]
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], h[every, :, k]
        factor = h[:, k + 1 :, k - 1] * _powers(h[:, k, k - 1], p)[:, None] % p[:, None]
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None, :] % wide) % wide
        for i in range(d - k - 1):
            h[:, :, k] = (h[:, :, k] + h[:, :, k + 1 + i] * factor[:, i, None]) % p[:, None]
    # Polynomials of the leading blocks, each from those before it.
    blocks = np.zeros((d + 1, len(p), d + 1), dtype=np.int64)
    blocks[0, :, 0] = 1
    for k in range(1, d + 1):
        new = np.zeros_like(blocks[0])
        new[:, 1:] = blocks[k - 1, :, :-1]
        new = (new - h[:, k - 1, k - 1, None] * blocks[k - 1] % p[:, None]) % p[:, None]
        below = np.ones_like(p)
        for i in range(1, k):
            below = below * h[:, k - i, k - i - 1] % p
            new = (new - (below * h[:, k - i - 1, k - 1] % p)[:, None] * blocks[k - i - 1] % p[:, None]) % p[:, None]
        blocks[k] = new
    return blocks[d]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """The coefficients of ``det(x - matrix)``, the constant one first, for a positive semidefinite matrix of Python integers."""
    d = len(matrix)
    trace = int(sum(matrix[i, i] for i in range(d)))
    # Coefficients are sums of products of roots, which are largest if all roots are equal.
    largest = max(comb(d, k) * trace**k // d**k for k in range(d + 1)) + 1
    primes = primes_below(1 << 31, 2 * largest)
    residues = characteristic_residues(matrix, primes)
    total = 1
    for q in primes:
        total *= q
    weights = [(total // q) * pow(total // q, -1, q) for q in primes]
    values = (sum(int(r) * w for r, w in zip(residues[:, k], weights, strict=True)) % total for k in range(d + 1))
    return [v - total if 2 * v > total else v for v in values]


def _roots_above(polynomial: list[int], a: int) -> int:
    """How many roots are greater than ``a``, with multiplicity; for polynomials with real roots only."""
    c, d = list(polynomial), len(polynomial) - 1
    signs = []
    for i in range(d + 1):
        for k in range(d - 1, i - 1, -1):
            c[k] += a * c[k + 1]
        if c[i]:
            signs.append(c[i] > 0)
    return sum(x != y for x, y in zip(signs, signs[1:], strict=False))


def _value(polynomial: list[int], a: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * a + c
    return total


def positive_roots(polynomial: list[int], most: int) -> tuple[list[tuple[int, int]], int]:
    """The ``most`` largest positive roots with multiplicities, the largest first, as whole numbers; and how many bits to shift them down by."""
    zero = next(i for i, c in enumerate(polynomial) if c)
    c = polynomial[zero:]
    d = len(c) - 1
    if not d:
        return [], 0
    # 1 / (the least root) is at most the sum of 1 / root, the quotient of the last two coefficients.
    shift = max(0, ROOT_BITS + 1 + abs(c[1]).bit_length() - abs(c[0]).bit_length())
    c = [x << shift * (d - k) for k, x in enumerate(c)]
    top = 1 << (abs(c[d - 1]).bit_length() + 1)
    found: list[tuple[int, int]] = []
    intervals = [(0, top, d, 0)]  # roots over low and up to high: those above low, those above high
    while intervals and sum(m for _, m in found) < most:
        low, high, above_low, above_high = intervals.pop()
        count = above_low - above_high
        if not count:
            continue
        if count == 1:  # one simple root, where the sign changes
            sign = _value(c, high) > 0
            if _value(c, high) == 0:
                found.append((high, 1))
                continue
            while high - low > 1 and high - low > high >> ROOT_BITS:
                middle = (low + high) // 2
                value = _value(c, middle)
                low, high = (low, middle) if value == 0 or (value > 0) == sign else (middle, high)
            found.append((high, 1))
        elif high - low <= max(1, high >> ROOT_BITS):
            found.append((high, count))
        else:
            middle = (low + high) // 2
            above = _roots_above(c, middle)
            intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found, shift


def null_vectors(matrix: np.ndarray, root: int, shift: int, count: int) -> np.ndarray:
    """``count`` unit vectors (rows) that span the null space of ``matrix - root / 2**shift``."""
    d, one = len(matrix), 1 << FIXED_BITS
    size = int(sum(matrix[i, i] for i in range(d)))
    a = (matrix << FIXED_BITS) // size
    a[np.arange(d), np.arange(d)] -= (root << FIXED_BITS) // (size << shift)
    order = np.arange(d)
    for k in range(d):  # triangular factors, with the multipliers kept below the diagonal
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1
        if k + 1 < d:
            a[k + 1 :, k] = (a[k + 1 :, k] << FIXED_BITS) // a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :]) >> FIXED_BITS
    found: list[np.ndarray] = []
    for n in range(count):
        v = np.array([one * (1 + (i * (2 * n + 3)) % 7) for i in range(d)], dtype=object)
        for _ in range(3):
            v = v[order]
            for k in range(d - 1):
                v[k + 1 :] -= a[k + 1 :, k] * v[k] >> FIXED_BITS
            for k in range(d - 1, -1, -1):
                v[k] = (v[k] << FIXED_BITS) // a[k, k]
                v[:k] -= a[:k, k] * v[k] >> FIXED_BITS
            v = (v << FIXED_BITS) // int(max(abs(v)))
            for other in found:
                v = v - other * int((v * other).sum()) // int((other * other).sum())
        found.append(v)
    rows = np.array([[float(x / one) for x in v] for v in found])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def largest_components(matrix: np.ndarray, most: int) -> tuple[list[float], np.ndarray]:
    """The ``most`` largest positive eigenvalues of a positive semidefinite matrix of Python integers, as
    shares of its trace, and their unit eigenvectors (rows)."""
    roots, shift = positive_roots(characteristic_polynomial(matrix), most)
    trace = int(sum(matrix[i, i] for i in range(len(matrix))))
    values, rows = [], [np.zeros((0, len(matrix)))]
    for root, count in roots:
        values += [root / (trace << shift)] * count
        rows.append(null_vectors(matrix, root, shift, count))
    return values[:most], np.concatenate(rows)[:most]
