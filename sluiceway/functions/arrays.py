"""SQL expressions for array columns."""

from collections.abc import Sequence


def let(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def first_per_key(structs: str, keys: Sequence[str]) -> str:
    """Sort ``structs`` and deduplicate by the leading fields ``keys``, keeping the smallest."""
    key_changed = " OR ".join(f"item.{key} != ordered[place - 1].{key}" for key in keys)
    deduped = f"filter(ordered, (item, place) -> if(place = 0, true, {key_changed}))"
    return let(f"sort_array({structs})", "ordered", deduped)


def count_at_most(items: str, value: str, max_size: int) -> str:
    """Count the sorted ``items`` that are at most ``value``, using binary search."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_size, 1).bit_length()))
    )
    next_count = (
        f"if(get({items}, _passed + _step - 1) <= {value}, _passed + _step, _passed)"
    )
    return f"aggregate(array({steps}), 0, (_passed, _step) -> {next_count})"


def join_with_commas(items: str) -> str:
    """Join the items into a comma-separated string, preserving their order."""
    return f"array_join(CAST({items} AS ARRAY<STRING>), ',')"


def sorted_difference(items: str, excluded: str) -> str:
    """Return the distinct items not in ``excluded``, sorted ascending and joined by commas."""
    return join_with_commas(f"sort_array(array_except({items}, {excluded}))")


def occurrence_counts(items: str) -> str:
    """Build (item, uses, holders) structs that sum to each item's occurrence and row counts.

    Both counts can then be computed in a single aggregation with a map-side combine.
    """
    return f"""concat(
        transform({items}, item -> named_struct('item', item, 'uses', 1, 'holders', 0)),
        transform(array_distinct({items}),
                  item -> named_struct('item', item, 'uses', 0, 'holders', 1)))"""
