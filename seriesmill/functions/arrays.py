"""Order-aware array operations on the records of a single payload row.

A payload arrives as one value, so its records are already colocated and ordered. Processing them
as arrays avoids the shuffle and sort that a window over exploded records would need. The argument
``values`` is always the name of an array column.
"""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so that ``value`` is evaluated only once.

    Aggregating an empty array passes the initial value to the finish function without copying it or the result.
    """
    return f"aggregate(array(), {value}, (start, item) -> start, {name} -> {body})"


def first_non_null_index(values: str) -> str:
    """Return the index of the first non-null element, or the array size if there is none."""
    position = f"array_position(transform({values}, item -> item IS NOT NULL), true)"
    return f"IF(get({values}, 0) IS NOT NULL, 0, int(pmod({position} - 1, size({values}) + 1)))"


def forward_fill(values: str) -> str:
    """Fill nulls with the previous non-null element: ``[null, 7, null, 8]`` becomes ``[null, 7, 7, 8]``.

    Each non-null element is repeated up to the next one, which takes linear time regardless of gap length.
    """
    run_starts = f"array_compact(transform({values}, (item, i) -> IF(i = 0 OR item IS NOT NULL, i, NULL)))"
    run = f"array_repeat({values}[start], coalesce(get(starts, k + 1), size({values})) - start)"
    filled = let(
        "starts", run_starts, f"flatten(transform(starts, (start, k) -> {run}))"
    )
    return f"IF(exists({values}, item -> item IS NULL), {filled}, {values})"


def keep_last_occurrences(values: str) -> str:
    """Null out all but the last occurrence of each element: ``[7, 8, 7]`` becomes ``[null, 8, 7]``."""
    sorted_entries = f"sort_array(transform({values}, (item, i) -> named_struct('item', item, 'i', i)))"
    masked_entry = "named_struct('i', entry.i, 'item', IF(entry.item = get(ordered, k + 1).item, NULL, entry.item))"
    deduplicated = let(
        "ordered",
        sorted_entries,
        f"sort_array(transform(ordered, (entry, k) -> {masked_entry})).item",
    )
    return (
        f"IF(size(array_distinct({values})) < size({values}), {deduplicated}, {values})"
    )


def count_below(values: str, limit: str) -> str:
    """Count the elements less than ``limit`` in a sorted, non-empty array, using binary search."""
    bits = f"sequence(int(log2(size({values}) + 0.5)), 0)"
    candidate = "found + shiftleft(1, bit)"
    return f"aggregate({bits}, 0, (found, bit) -> IF(get({values}, {candidate} - 1) < {limit}, {candidate}, found))"
