"""Banded bit-parallel edit distance as a Spark SQL expression (Myers, 1999; Hyyrö, 2003)."""

from sluiceway.functions.arrays import let

MAX_LIMIT = 30

_BINARY_SEARCH_STEPS = (
    f"array({', '.join(str(1 << bit) for bit in reversed(range(30)))})"
)


def edit_distance(left: str, right: str, limit: int) -> str:
    """Build SQL for the code point edit distance of two string columns, capped at ``limit + 1``.

    The common prefix and suffix are stripped first. They do not affect the distance, and they make
    up most of the text in near-duplicates.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"a band fits one integer only for limits from 0 to {MAX_LIMIT}"
        )
    prefix_len = _bisect_max_length(
        "shorter", f"substr({left}, size + 1, step) = substr({right}, size + 1, step)"
    )
    suffix_len = _bisect_max_length(
        "shorter - head",
        f"substr({left}, -size - step, step) = substr({right}, -size - step, step)",
    )
    # Append the same sentinel to both strings so neither is empty. The distance is unchanged.
    rows, cols = (
        f"split(substr({text}, head + 1, length({text}) - head - tail) || '.', '')"
        for text in (left, right)
    )
    distance = _banded_edit_distance("down", "across", limit)
    min_len = f"least(length({left}), length({right}))"
    bindings = {
        "shorter": min_len,
        "head": prefix_len,
        "tail": suffix_len,
        "down": rows,
        "across": cols,
    }
    for name, value in reversed(bindings.items()):
        distance = let(value, name, distance)
    return distance


def _bisect_max_length(upper_bound: str, can_extend: str) -> str:
    """Build a SQL binary search for the largest ``size`` up to ``upper_bound``.

    ``can_extend`` is a predicate that tests whether ``size`` can grow by ``step``.
    """
    next_size = f"if(size + step <= {upper_bound} AND {can_extend}, size + step, size)"
    return f"aggregate({_BINARY_SEARCH_STEPS}, 0, (size, step) -> {next_size})"


def _banded_edit_distance(left: str, right: str, limit: int) -> str:
    """Build SQL for the edit distance between two arrays, capped at ``limit + 1``.

    Only diagonals within ``limit`` of the main diagonal are computed. Each column of the DP matrix
    is two bit vectors with one bit per diagonal: ``rises`` and ``falls`` hold the positive and
    negative vertical deltas. ``edits`` tracks the diagonal that ends in the last cell. It never
    decreases, so the computation short-circuits once it exceeds the limit.
    """
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    upper_mask = (1 << limit) - 1
    matches = " | ".join(
        f"if(get({left}, place + {bit - limit}) = symbol, {1 << bit}L, 0L)"
        for bit in range(width)
    )
    diagonal_zero = f"((((equal & band.rises) + band.rises) ^ band.rises) | equal | band.falls) & {band_mask}L"
    horizontal_pos = "(band.falls | ~(level | band.rises))"
    next_state = f"""named_struct(
        'rises', ((level & band.rises) | ~(shiftright(level, 1) | {horizontal_pos})) & {band_mask}L,
        'falls', shiftright(level, 1) & {horizontal_pos},
        'edits', band.edits + 1 - getbit(level, {limit} + size({left}) - size({right})))"""
    initial_state = f"""named_struct(
        'rises', {band_mask ^ upper_mask}L, 'falls', {upper_mask}L, 'edits', abs(size({left}) - size({right})))"""
    step = let(
        f"{right}[place]",
        "symbol",
        let(matches, "equal", let(diagonal_zero, "level", next_state)),
    )
    return f"""aggregate(sequence(0, size({right}) - 1), {initial_state},
        (band, place) -> if(band.edits > {limit}, band, {step}),
        band -> least(band.edits, {limit + 1}))"""
