"""Partition pairwise comparisons within arbitrarily large groups into tiles of bounded size.

Each group's members are hashed into blocks. A tile compares a block with itself or one other block,
so each pair is compared exactly once. Members marked ``settled`` are already resolved among
themselves and are compared only with unsettled members, so a large settled cluster has linear cost.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from creditweir.llm.arrays import Ragged
from creditweir.llm.tasks import Batches, rebatch_by_group
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join

_TILE_KEYS = ["group", "low_block", "high_block"]


def assign_blocks(members: DataFrame, weight_expr: str) -> DataFrame:
    """Add ``block`` and ``blocks_met`` to rows with ``text_id``, ``group`` and ``settled``.

    ``weight_expr`` is SQL for the fraction of a block that a member occupies. Unsettled blocks are
    numbered first, so each member is compared with blocks 0 to ``blocks_met``, exclusive.
    """

    def build_block_count_expr(condition: str) -> str:
        return f"least(ceil(sum(if({condition}, {weight_expr}, 0))), count_if({condition}))"

    block_counts = aggregate(
        members,
        ["group"],
        open=build_block_count_expr("NOT settled"),
        closed=build_block_count_expr("settled"),
    )
    return lookup_join(members, block_counts.filter("open > 0"), ["group"]).selectExpr(
        *members.columns,
        "if(settled, open, 0) + pmod(xxhash64(text_id), if(settled, closed, open)) AS block",
        "if(settled, open, open + closed) AS blocks_met",
    )


def map_tiles(
    members: DataFrame,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, Ragged], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each batch of complete tiles and its tile boundaries.

    ``members`` must be the output of ``assign_blocks``. Rows within a tile are sorted by
    ``sort_cols`` and include the tile's ``low_block`` and ``high_block``.
    """
    replicated_df = members.selectExpr(
        "*", "explode(sequence(0, blocks_met - 1)) AS other"
    ).selectExpr(
        "*", "least(block, other) AS low_block", "greatest(block, other) AS high_block"
    )

    def process_partition(batches: Batches) -> Batches:
        for batch, tiles in rebatch_by_group(batches, _TILE_KEYS):
            yield from func(batch, tiles)

    partitioned_df = replicated_df.drop("settled", "blocks_met", "other").repartition(
        *_TILE_KEYS
    )
    return partitioned_df.sortWithinPartitions(*_TILE_KEYS, *sort_cols).mapInArrow(
        process_partition, schema
    )
