"""SQL builders for per-row array operations that must avoid quadratic cost in the array length."""


def let(body: str, /, **values: str) -> str:
    """Return SQL for ``body`` with each of ``values`` evaluated once, in order, and bound to its name.

    Catalyst inlines a column's expression into any lambda that uses it, which would re-evaluate it for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Return SQL for an array's inclusive prefix scan with an associative ``combine`` (a running sum by default).

    Appending to an array copies it, so this uses a Hillis-Steele scan with doubling strides: O(n log n) in total.
    """
    combine_expr = combine.format("so_far[place - reach]", "own")
    strides = "transform(sequence(0, int(log2(size(elements) + 1))), bits -> shiftleft(1, bits))"
    scan_step = (
        f"transform(so_far, (own, place) -> IF(place < reach, own, {combine_expr}))"
    )
    return let(
        f"aggregate({strides}, elements, (so_far, reach) -> {scan_step})",
        elements=values,
    )
