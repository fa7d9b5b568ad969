"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files recorded in a manifest. A minimum-cost flow from the current
sizes to the new capacities determines how many bytes move between shards. Each transfer is a block
of rows from the end of its source shard, and only files that overlap such a block are rewritten.
Existing files are never modified, so the old manifest stays valid and a failed run can be retried.

Text is never shuffled. The plan has one entry per file, like Spark's own file listing.
"""

import re
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    expr,
    octet_length,
    struct,
)

from daybook.llm.flow import Network
from daybook.llm.frames import content, materialize, unnest_columns, nest_columns

MANIFEST_SCHEMA = "file string, shard int, first_slot long, n_rows long, n_bytes long"
ROWS_PER_CHUNK = 4096


class ShardFile(NamedTuple):
    """A manifest entry for a file whose rows start at position ``first_slot`` in ``shard``."""

    file: str
    shard: int
    first_slot: int
    n_rows: int
    n_bytes: int


class Transfer(NamedTuple):
    """A move of ``n_bytes`` from the ``source`` shard to the ``target`` shard."""

    source: int
    target: int
    n_bytes: int


def row_size() -> Column:
    """Return the text's UTF-8 byte length plus one, so null and empty texts have nonzero size."""
    return octet_length(content()).cast("long") + 1


def build_manifest(spark: SparkSession, path: str) -> list[ShardFile]:
    """Build a manifest for a plain Parquet table, with one shard per file in file name order."""
    df = spark.read.parquet(path)
    file_stats = _collect_file_stats(df) or {df.inputFiles()[0]: (0, 0)}
    return [
        ShardFile(file, shard, 0, *file_stats[file])
        for shard, file in enumerate(sorted(file_stats))
    ]


def equal_capacities(manifest: Sequence[ShardFile], n_shards: int) -> list[int]:
    """Return shard capacities that sum to the corpus size and differ by at most one byte."""
    base_size, remainder = divmod(sum(entry.n_bytes for entry in manifest), n_shards)
    return [base_size + (shard < remainder) for shard in range(n_shards)]


def plan_transfers(
    shard_sizes: Mapping[int, int],
    capacities: Sequence[int],
    get_zone: Callable[[int], Hashable] = lambda shard: 0,
) -> list[Transfer]:
    """Plan transfers that minimise total bytes moved, breaking ties by cross-zone bytes.

    A byte costs 0 to stay in its shard, 1 to reach its zone's hub, and 1 more to cross the backbone
    to another hub. Routing through hubs keeps the network size linear in the number of shards.
    """
    total = sum(shard_sizes.values())
    if total > sum(capacities):
        raise ValueError(
            f"the capacities hold {sum(capacities)} bytes, but there are {total}"
        )
    network, out_edges, in_edges = Network(), {}, {}
    for shard, size in sorted(shard_sizes.items()):
        network.connect("corpus", ("old", shard), size)
        network.connect(("old", shard), ("new", shard), size)
        out_edges[shard] = network.connect(
            ("old", shard), ("hub", get_zone(shard)), size, cost=1
        )
    for shard, capacity in enumerate(capacities):
        in_edges[shard] = network.connect(
            ("hub", get_zone(shard)), ("new", shard), capacity
        )
        network.connect(("new", shard), "placed", capacity)
    for zone in dict.fromkeys(map(get_zone, [*out_edges, *in_edges])):
        network.connect(("hub", zone), "backbone", total, cost=1)
        network.connect("backbone", ("hub", zone), total)
    network.send("corpus", "placed")

    supply = {shard: edge.flow for shard, edge in out_edges.items()}
    demand = {shard: edge.flow for shard, edge in in_edges.items()}
    return [
        *_flows_to_transfers(supply, demand, get_zone),
        *_flows_to_transfers(supply, demand, lambda shard: 0),
    ]


def reshard(
    spark: SparkSession,
    manifest: Sequence[ShardFile],
    capacities: Sequence[int],
    output_path: str,
    get_zone: Callable[[int], Hashable] = lambda shard: 0,
) -> list[ShardFile]:
    """Write the changed files and the new manifest to a new directory at ``output_path``.

    Rows are never split. Each is assigned by its byte midpoint, so a shard can deviate from its
    capacity by half a row at either end of a transfer. Assignment depends only on position, so null
    or duplicate ids and any number of duplicate texts need no special handling. All columns are
    preserved regardless of name, and an empty table produces no transfers.
    """
    shard_sizes = Counter()
    for entry in manifest:
        shard_sizes[entry.shard] += entry.n_bytes
    splits = _plan_file_splits(
        manifest, shard_sizes, plan_transfers(shard_sizes, capacities, get_zone)
    )
    affected_files = {file for file, _, _ in splits}
    entries = [entry for entry in manifest if entry.file not in affected_files]
    if affected_files:
        entries += _rewrite_files(
            _read(spark, sorted(affected_files)), splits, f"{output_path}/data"
        )

    next_slot, new_manifest = Counter(), []
    for entry in sorted(entries, key=lambda entry: entry.shard):
        new_manifest.append(entry._replace(first_slot=next_slot[entry.shard]))
        next_slot[entry.shard] += entry.n_rows
    _create_small_df(spark, new_manifest, MANIFEST_SCHEMA).write.parquet(
        f"{output_path}/manifest"
    )
    return new_manifest


def load_manifest(spark: SparkSession, path: str) -> list[ShardFile]:
    """Load the manifest that :func:`reshard` wrote under ``path``, as input for the next run."""
    rows = (
        spark.read.parquet(f"{path}/manifest").orderBy("shard", "first_slot").collect()
    )
    return [ShardFile(*row) for row in rows]


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a resharded corpus, adding each row's ``shard`` and consecutive ``slot`` within it."""
    rows_df = _with_row_location(
        _read(spark, [entry.file for entry in load_manifest(spark, path)])
    )
    joined_df = rows_df.join(spark.read.parquet(f"{path}/manifest"), "file")
    return unnest_columns(
        joined_df.withColumn("slot", col("first_slot") + col("index")), "shard", "slot"
    )


def _flows_to_transfers(
    supply: dict[int, int], demand: dict[int, int], get_zone: Callable[[int], Hashable]
) -> Iterator[Transfer]:
    """Convert each hub's flows to transfers, decrementing ``supply`` and ``demand`` in place."""
    targets_by_zone = defaultdict(deque)
    for shard in filter(demand.get, demand):
        targets_by_zone[get_zone(shard)].append(shard)
    for source in supply:
        targets = targets_by_zone[get_zone(source)]
        while supply[source] and targets:
            n_bytes = min(supply[source], demand[targets[0]])
            yield Transfer(source, targets[0], n_bytes)
            supply[source] -= n_bytes
            demand[targets[0]] -= n_bytes
            if not demand[targets[0]]:
                targets.popleft()


def _plan_file_splits(
    manifest: Sequence[ShardFile],
    shard_sizes: Mapping[int, int],
    transfers: Sequence[Transfer],
) -> list[tuple[str, int, int]]:
    """Return ``(file, byte offset, target shard)`` for each block of every file that loses rows."""
    retained_bytes = dict(shard_sizes)
    outgoing_ranges = defaultdict(list)
    for source, target, n_bytes in reversed(transfers):
        outgoing_ranges[source].append(
            (retained_bytes[source] - n_bytes, retained_bytes[source], target)
        )
        retained_bytes[source] -= n_bytes

    splits, shard_offsets = [], Counter()
    for file, shard, _, _, n_bytes in manifest:
        file_start = shard_offsets[shard]
        file_end = shard_offsets[shard] + n_bytes
        shard_offsets[shard] = file_end
        if file_end > max(retained_bytes[shard], file_start):
            for block_start, block_end, target in [
                (0, retained_bytes[shard], shard),
                *outgoing_ranges[shard],
            ]:
                if max(block_start, file_start) < min(block_end, file_end):
                    splits.append((file, max(block_start - file_start, 0), target))
    return splits


def _rewrite_files(
    df: DataFrame, splits: list[tuple[str, int, int]], output_path: str
) -> list[ShardFile]:
    spark = df.sparkSession
    rows_df = _with_row_location(df)
    splits_df = materialize(
        _create_small_df(spark, splits, "file string, byte long, shard int")
    )
    candidate_blocks = F.filter(
        "blocks", lambda block: block["first_row"] <= col("index")
    )
    joined_df = rows_df.join(
        materialize(_assign_blocks(rows_df.drop("row"), splits_df)), "file"
    )

    partition_col = "shard"
    while partition_col in map(str.lower, df.columns):
        partition_col = f"new_{partition_col}"
    output_df = joined_df.withColumn(
        partition_col, array_max(candidate_blocks)["shard"]
    ).select("row.*", partition_col)
    output_df.write.partitionBy(partition_col).parquet(output_path)

    file_stats = _collect_file_stats(
        spark.read.schema(output_df.schema).parquet(output_path)
    )
    shard_pattern = re.compile(r"=(\d+)/[^/]+$")
    return [
        ShardFile(
            file, int(shard_pattern.search(unquote(file))[1]), 0, *file_stats[file]
        )
        for file in sorted(file_stats)
    ]


def _assign_blocks(rows_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return each file's ``blocks`` as ``(first_row, shard)``, assigning rows by byte midpoint.

    Running totals are computed per chunk of rows, so no task processes all rows of a large file.
    """
    chunked_df = rows_df.withColumn("chunk", expr(f"index div {ROWS_PER_CHUNK}"))
    chunk_sizes_df = chunked_df.groupBy("file", "chunk").agg(
        F.sum("size").alias("size")
    )
    chunk_offset = F.sum("size").over(
        Window.partitionBy("file").orderBy("chunk")
    ) - col("size")
    running_size = F.sum("size").over(
        Window.partitionBy("file", "chunk").orderBy("index")
    )
    midpoint = col("before") + running_size - col("size") / 2
    offsets_df = chunked_df.join(
        chunk_sizes_df.select("file", "chunk", chunk_offset.alias("before")),
        ["file", "chunk"],
    )

    file_splits_df = splits_df.groupBy("file").agg(
        collect_list(struct("byte", "shard")).alias("cuts")
    )
    last_split = array_max(
        F.filter("cuts", lambda split: split["byte"] <= col("middle"))
    )
    return (
        offsets_df.withColumn("middle", midpoint)
        .join(file_splits_df, "file")
        .groupBy("file", last_split["shard"].alias("shard"))
        .agg(F.min("index").alias("first_row"))
        .groupBy("file")
        .agg(collect_list(struct("first_row", "shard")).alias("blocks"))
    )


def _read(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read Parquet files, converting the URIs Spark reports to the glob patterns it expects."""
    patterns = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
    return spark.read.option("recursiveFileLookup", "true").parquet(*patterns)


def _with_row_location(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return nest_columns(
        df, file=metadata["file_path"], index=metadata["row_index"], size=row_size()
    )


def _collect_file_stats(df: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the row count and byte count of each non-empty file."""
    stats_df = _with_row_location(df).groupBy("file").agg(count("*"), F.sum("size"))
    return {file: (n_rows, n_bytes) for file, n_rows, n_bytes in stats_df.collect()}


def _create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(pd.DataFrame(rows), schema).coalesce(1)
