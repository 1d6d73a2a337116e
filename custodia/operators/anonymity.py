"""Statistics in which every row covers a least number of persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.operators.facilities import broadcast_if_small
from custodia.operators.stats import join_null_safe
from custodia.sources import cut_lineage


def anonymous_groups(
    rows: DataFrame, person: str, keys: list[str], withhold: list[str], least: int, **figures: Column
) -> DataFrame:
    """Groups of rows by `keys` that cover at least `least` distinct persons.

    Rows of smaller groups are grouped again with the first column of `withhold`
    set to null, then with the second one too, and so on. So rare combinations
    are coarsened, not dropped; what is too rare even then is left out. `withheld`
    tells how many columns a group lacks, `persons` counts its persons, and
    `figures` are aggregates over its rows. Null is a value of its own. A row
    counts in one group only.
    """
    left, published = cut_lineage(rows), None
    for withheld in range(len(withhold) + 1):
        if withheld:
            column = withhold[withheld - 1]
            left = left.withColumn(column, F.lit(None).cast(left.schema[column].dataType))
        sized = left.groupBy(*keys).agg(F.count_distinct(person).alias("persons"), *[f.alias(n) for n, f in figures.items()])
        # As many rows as there are combinations of categories.
        large = cut_lineage(sized.filter(F.col("persons") >= least).select(*keys, F.lit(withheld).alias("withheld"), "persons", *figures))
        published = large if published is None else published.unionByName(large)
        if withheld < len(withhold):
            left = cut_lineage(join_null_safe(left, broadcast_if_small(large.select(*keys)), keys, "left_anti"))
    return published
