"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. One shuffle builds an inverted index of the shingles that documents share.
3. Two matching documents share a posting list that is among the shortest of both (prefix
   filtering). Each such list is assigned to the block of its minimum member, so every matching
   pair falls within some block.
4. In each block, a DivideSkip search finds the documents that reach the required overlap.

Large blocks are split into shards. To group documents, a few anchors are replicated to every shard
of their block, and only documents that fail to connect to them need a cross-shard search. The cost
of a near-duplicate group is therefore linear in its size, and no match is missed.

A document's set holds the distinct shingles of its full text, with ASCII letters lowercased. A text
shorter than a shingle yields one shingle; a null or blank text has an empty set and never matches.
Rows that share a ``doc_id`` are deduplicated, keeping the maximum text. Rows with a null id never
match. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from tokenmeter.llm.divide_skip import divide_skip
from tokenmeter.llm.frames import join_lookup, deduplicate_by_doc_id
from tokenmeter.llm.shingles import build_shared_postings, summarize_shingle_sets
from tokenmeter.operators.components import connected_components
from tokenmeter.operators.skew import with_group_minimum
from tokenmeter.sources.folders import checkpointed

_NUM_ANCHORS = 16
_SHARD_KEYS = ("block", "shard")


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and task sizing. The sizing options never affect the result.

    Attributes:
        percent: The Jaccard threshold: the minimum intersection as a percentage of the union.
        width: The number of words per shingle.
        postings_per_task: The number of postings inverted per task, at about 60 bytes of memory each.
        shard_documents: The approximate number of a block's documents indexed per task.
        shard_postings: The approximate number of a block's postings indexed per task.
    """

    percent: int = 80
    width: int = 5
    postings_per_task: int = 2_000_000
    shard_documents: int = 256
    shard_postings: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Matches are followed transitively. ``component_id`` is the minimum id in the document's
    connected component, which includes the document itself.
    """
    shingle_sets, blocks = _build_sets_and_blocks(documents, config)
    roots = connected_components(_find_spanning_edges(blocks, config))
    with_roots = join_lookup(
        shingle_sets, roots.toDF("representative", "root"), ["representative"], "left"
    )
    component_id = F.coalesce("root", "representative").alias("component_id")
    return with_roots.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group of near duplicates."""
    groups = find_near_duplicate_groups(documents, config)
    duplicate_ids = checkpointed(
        groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    rows = deduplicate_by_doc_id(documents).select("doc_id", F.struct("*").alias("row"))
    return join_lookup(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's representative.

    The first DataFrame has ``doc_id``, a greater ``peer_id`` and their ``jaccard`` similarity, for
    representatives only. The second maps each ``doc_id`` to its ``representative``. The pair count
    is quadratic in the size of a group; ``find_near_duplicate_groups`` avoids that cost.
    """
    shingle_sets, blocks = _build_sets_and_blocks(documents, config)

    def search_shard(probes: pa.Table, members: pa.Table) -> pa.Table:
        index = _ShardIndex(config.percent)
        for member in _iter_profile_rows(members):
            index.add(member, member["doc_id"])
        matches = [
            (probe["doc_id"], peer_id, jaccard)
            for probe in _iter_profile_rows(probes)
            for peer_id, jaccard in index.linked_groups(probe).items()
            if probe["doc_id"] < peer_id
        ]
        return _to_arrow_table(
            matches, doc_id=pa.int64(), peer_id=pa.int64(), jaccard=pa.float64()
        )

    members = blocks.withColumn("shard", _shard_id())
    pairs = _cogroup_probes_with_shards(blocks, members, config).applyInArrow(
        search_shard, "doc_id long, peer_id long, jaccard double"
    )
    return pairs.distinct(), shingle_sets.select("doc_id", "representative")


def _build_sets_and_blocks(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    texts = deduplicate_by_doc_id(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    summaries = checkpointed(summarize_shingle_sets(texts, config.width))
    has_id = F.col("doc_id").isNotNull()
    with_min_id = with_group_minimum(
        summaries.drop("scouted"), ["fingerprint"], "doc_id", ["doc_id"], "least"
    )
    is_matchable = has_id & (F.col("n_shingles") > 0)
    representative = F.when(is_matchable, F.col("least")).otherwise(F.col("doc_id"))
    shingle_sets = checkpointed(
        with_min_id.select(
            "doc_id", "n_shingles", representative.alias("representative")
        )
    )
    postings = build_shared_postings(
        texts.where(has_id), summaries, config.width, config.postings_per_task
    )
    set_sizes = shingle_sets.where(F.col("doc_id") == F.col("representative")).drop(
        "representative"
    )
    return shingle_sets, _assign_blocks(
        checkpointed(_build_profiles(postings, set_sizes, config.percent)), config
    )


def _build_profiles(
    postings: DataFrame, set_sizes: DataFrame, percent: int
) -> DataFrame:
    """Build the weighted posting lists and ``prefix`` of each document that shares enough to match.

    With a document's lists ordered shortest first, the first one it shares with a match must leave
    enough weight for the required overlap: ``percent`` of its set size, or more if it is the
    smaller document of the pair.
    """
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.desc("length"), F.desc("list_id")
    )
    remaining_weight = F.sum("weight").over(
        longest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    in_prefix = 100 * F.col("remaining") >= percent * F.col("n_shingles")
    in_host_prefix = (100 + percent) * F.col("remaining") >= 2 * percent * F.col(
        "n_shingles"
    )
    prefix_entry = F.struct(
        "list_id", F.when(in_host_prefix, F.col("doc_id")).alias("host")
    )
    return (
        postings.join(set_sizes, "doc_id")
        .groupBy("doc_id", "n_shingles", "length", "list_id")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("remaining", remaining_weight)
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.collect_list("list_id").alias("lists"),
            F.collect_list("weight").alias("weights"),
            F.collect_list(F.when(in_prefix, prefix_entry)).alias("prefix"),
        )
        .where(F.size("prefix") > 0)
    )


def _assign_blocks(profiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign profiles to blocks of two or more, with each block's ``members`` and ``shards`` counts.

    ``is_host`` flags documents that can be the smaller side of a matching pair in that block.
    """
    prefixes = profiles.select(
        "doc_id", F.size("lists").alias("postings"), F.inline("prefix")
    )
    with_block = with_group_minimum(prefixes, ["list_id"], "host", ["doc_id"], "block")
    members = checkpointed(
        with_block.where(F.isnotnull("block"))
        .groupBy("block", "doc_id", "postings")
        .agg(F.bool_or(F.isnotnull("host")).alias("is_host"))
    )
    block_sizes = members.groupBy("block").agg(
        F.count("*").alias("members"),
        _task_count(F.col("postings"), config).alias("shards"),
    )
    candidate_blocks = checkpointed(block_sizes.where(F.col("members") > 1))
    with_sizes = join_lookup(
        members.drop("postings"), candidate_blocks, ["block"], "inner"
    )
    return with_sizes.join(profiles.drop("prefix"), "doc_id")


def _task_count(num_postings: Column, config: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of tasks a group of documents needs."""
    tasks_by_doc_count = F.count("*") / config.shard_documents
    return F.ceil(
        F.greatest(tasks_by_doc_count, F.sum(num_postings) / config.shard_postings)
    )


def _shard_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "shards")


def _all_shard_ids() -> Column:
    return F.sequence(F.lit(0), F.col("shards") - 1)


def _find_spanning_edges(blocks: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return enough ``(node, peer)`` edges to preserve the similarity graph's connected components.

    Every shard indexes the anchors first, so all find the same largest anchor group. Documents
    that connect to this core group are marked ``settled``. Any edge still missing has an unsettled
    endpoint and a host endpoint, so the smaller of those two sets is used to probe all shards.
    """

    def cluster_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("anchor", "descending"), ("doc_id", "ascending")])
        index, num_anchors, core_idx = (
            _ShardIndex(config.percent),
            sum(rows["anchor"].to_pylist()),
            0,
        )
        for row_number, member in enumerate(_iter_profile_rows(rows), 1):
            index.connect(member)
            if row_number == num_anchors:
                core_idx = index.groups.index(
                    Counter(index.groups).most_common(1)[0][0]
                )
        in_core = [
            num_anchors > 0 and group_id == index.groups[core_idx]
            for group_id in index.groups
        ]
        flagged_rows = rows.append_column("settled", pa.array(in_core))
        return flagged_rows.append_column("peer", pa.array(index.groups, pa.int64()))

    def search_shard(probes: pa.Table, members: pa.Table) -> pa.Table:
        index = _ShardIndex(config.percent)
        for member in _iter_profile_rows(members):
            index.add(member, member["peer"])
        edges = [
            (probe["doc_id"], peer_id)
            for probe in _iter_profile_rows(probes)
            for peer_id in index.linked_groups(probe)
        ]
        return _to_arrow_table(edges, node=pa.int64(), peer=pa.int64())

    is_anchor = F.pmod(F.hash("doc_id"), "members") < _NUM_ANCHORS
    shard_ids = F.when(is_anchor, _all_shard_ids()).otherwise(F.array(_shard_id()))
    sharded = blocks.withColumn("shard", F.explode(shard_ids)).withColumn(
        "anchor", is_anchor
    )
    schema = (
        StructType(list(sharded.schema)).add("settled", "boolean").add("peer", "long")
    )
    clustered = checkpointed(
        sharded.groupBy(*_SHARD_KEYS).applyInArrow(cluster_shard, schema)
    )
    local_edges = clustered.select(F.col("doc_id").alias("node"), "peer")
    multi_shard_members = clustered.where(
        (F.col("shards") > 1) & (F.col("shard") == _shard_id())
    )
    is_unsettled = ~F.col("settled")
    is_host = F.col("is_host")
    unsettled_blocks = checkpointed(
        multi_shard_members.groupBy("block")
        .agg(
            F.count_if(is_unsettled).alias("strays"), F.count_if(is_host).alias("hosts")
        )
        .where(F.col("strays") > 0)
    )
    if unsettled_blocks.isEmpty():
        return local_edges
    is_probe = F.when(F.col("strays") <= F.col("hosts"), is_unsettled).otherwise(
        is_host
    )
    probes = join_lookup(
        multi_shard_members, unsettled_blocks, ["block"], "inner"
    ).where(is_probe)
    cross_shard_edges = _cogroup_probes_with_shards(
        probes, multi_shard_members, config
    ).applyInArrow(search_shard, "node long, peer long")
    return local_edges.union(cross_shard_edges)


def _cogroup_probes_with_shards(
    probes: DataFrame, members: DataFrame, config: SimilarityConfig
) -> PandasCogroupedOps:
    """Cogroup each shard of a block with each batch of the block's probes, both bounded in size."""
    num_batches = _task_count(F.size("lists"), config).alias("batches")
    batch_counts = checkpointed(probes.groupBy("block").agg(num_batches))
    probe_side = join_lookup(probes, batch_counts, ["block"], "inner").withColumns(
        {
            "shard": F.explode(_all_shard_ids()),
            "batch": F.pmod(F.xxhash64("doc_id"), "batches"),
        }
    )
    build_side = join_lookup(members, batch_counts, ["block"], "inner").withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1))
    )
    # Both sides share a lineage; re-aliasing the columns avoids ambiguous references.
    left, right = (
        side.toDF(*side.columns).groupBy(*_SHARD_KEYS, "batch")
        for side in (probe_side, build_side)
    )
    return left.cogroup(right)


class _ShardIndex:
    """An inverted index over one shard that tracks each document's group."""

    def __init__(self, percent: int) -> None:
        self.groups: list[int] = []
        self._percent = percent
        self._sizes: list[int] = []
        self._lists: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, profile: dict, group_id: int) -> None:
        """Index a document as a member of ``group_id``."""
        for list_id in profile["lists"]:
            self._lists[list_id].append(len(self.groups))
        self.groups.append(group_id)
        self._sizes.append(profile["n_shingles"])

    def connect(self, profile: dict) -> None:
        """Index a document and merge it with all matching groups under the minimum id."""
        matches = self.linked_groups(profile)
        min_id = min([profile["doc_id"], *matches])
        if matches.keys() - {min_id}:
            self.groups = [
                min_id if group_id in matches else group_id for group_id in self.groups
            ]
        self.add(profile, min_id)

    def linked_groups(self, profile: dict) -> dict[int, float]:
        """Map each group that a document matches to the Jaccard similarity of its first match."""
        set_size = profile["n_shingles"]
        groups = self.groups
        matches = {}

        def next_unmatched(member_idx: int) -> int:
            while member_idx < len(groups) and groups[member_idx] in matches:
                member_idx += 1
            return member_idx

        posting_lists = zip(map(self._lists.get, profile["lists"]), profile["weights"])
        min_peer_size = max(
            min(self._sizes, default=0), -(-self._percent * set_size // 100)
        )
        min_overlap = -(
            -self._percent * (set_size + min_peer_size) // (100 + self._percent)
        )
        for member_idx, overlap in divide_skip(
            posting_lists, min_overlap, next_unmatched
        ):
            union_size = set_size + self._sizes[member_idx] - overlap
            if 100 * overlap >= self._percent * union_size:
                matches[groups[member_idx]] = overlap / union_size
        return matches


def _iter_profile_rows(table: pa.Table) -> Iterator[dict]:
    """Yield each profile row as a dict. Converting via NumPy is much faster for list columns."""
    for values in zip(*(column.to_numpy() for column in table.columns)):
        yield {name: value.tolist() for name, value in zip(table.column_names, values)}


def _to_arrow_table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(column_types)))
