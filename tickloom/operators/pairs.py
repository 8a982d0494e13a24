"""All-pairs generation for reports that output one row per pair of items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct

TILES_PER_SIDE = 8


def build_unique_pairs(
    items: DataFrame, key: str, tiles_per_side: int = TILES_PER_SIDE
) -> DataFrame:
    """Return each pair of items once, as structs ``a`` and ``b``, where ``a < b`` on the unique column ``key``.

    ``items`` must already be reduced to one small row per item. The pair matrix is tiled by a hash of the key and
    joined tile by tile, so nothing is broadcast and no task processes all items.
    """
    item_tile = pmod(F.hash(key), lit(tiles_per_side))
    all_tiles = explode(sequence(lit(0), lit(tiles_per_side - 1)))
    item = struct(*items.columns)
    left = items.select(
        item.alias("a"), item_tile.alias("tile_row"), all_tiles.alias("tile_column")
    )
    right = items.select(
        item.alias("b"), all_tiles.alias("tile_row"), item_tile.alias("tile_column")
    )
    pairs = left.join(right.hint("merge"), ["tile_row", "tile_column"])
    return pairs.filter(col("a")[key] < col("b")[key]).select("a", "b")
