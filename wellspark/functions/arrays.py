"""Array column functions that operate within a row and need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions import ColumnOrName


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark may otherwise inline an expensive expression into a lambda and recompute it per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def zip_with_previous(items: ColumnOrName) -> Column:
    """Map each element to a struct of ``item`` and ``previous`` (null for the first element)."""

    def pair_elements(arr: Column) -> Column:
        return F.transform(
            arr,
            lambda item, i: F.struct(
                item.alias("item"), F.get(arr, i - 1).alias("previous")
            ),
        )

    return evaluate_once(items, pair_elements)


def split_before(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Split an array into subarrays, starting a new one at each element matching ``predicate``."""

    def split_array(arr: Column) -> Column:
        starts = F.transform(arr, lambda item, i: F.when((i == 0) | predicate(item), i))
        bounds = zip_with_previous(
            F.concat(F.array_compact(starts), F.array(F.size(arr)))
        )
        return F.transform(
            F.filter(bounds, lambda pair: pair["previous"].isNotNull()),
            lambda pair: F.slice(
                arr, pair["previous"] + 1, pair["item"] - pair["previous"]
            ),
        )

    return evaluate_once(items, split_array)
